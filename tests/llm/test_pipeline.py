"""The pipeline from documents to packed windows, and archives that were damaged. All texts are made up."""

import random
import struct

import pytest
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from sheetqc.llm.tables import settled
from sheetqc.llm.warc import read_archives, record, write_archives

SYLLABLES = {"aa": ["kra", "plo", "stri", "vek"], "bb": ["ñao", "éui", "aió", "oue"]}


def prose(seed, lang, n=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of tables: 400 clean or toxic texts, and rows for each stage to drop or keep."""
    folder = str(tmp_path_factory.mktemp("tables"))
    toxic = [i for i in range(400) if i % 4 == 0]
    texts = {i: prose(i, "ab"[i % 2] * 2) + " slurword badword" * (i in toxic) for i in range(400)}
    item = prose(9000, "aa", 40)
    copy = texts[7].split()
    texts |= {500: texts[5], 501: " ".join([*copy[:30], "changed", *copy[31:]]), 502: f"{prose(502, 'aa')} {item} {prose(503, 'aa')}",
              503: None, 504: "", 505: "12 34 !", 506: prose(506, "bb", 20_000), 507: prose(507, "aa") + " slurword badword"}
    rows = [(i, t, "ab"[i % 2] * 2 if i < 400 else None, 0.5, 1) for i, t in texts.items()] + [(None, prose(600, "aa"), None, 0.5, 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, label int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_its_documents_only(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, left = docs.columns, {r[0] for r in docs.select("doc_id").collect()}
    toxic = {i for i in range(400) if i % 4 == 0} | {507}
    gone = {"language": {503, 504, 505}, "toxicity": toxic, "near_duplicates": {500, 501}, "decontamination": {502}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = settled(stage(spark, docs, tables), name)
        kept = {r[0] for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and left - kept == gone[name], name
        left = kept


def test_pipeline_packs_what_is_left(spark, tables):
    pieces = corpus_pipeline.run(spark, tables)
    whole = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("all"))
    assert whole.where("n != all").isEmpty()
    assert {r[0] for r in whole.select("doc_id").collect()} == {i for i in range(400) if i % 4} | {506, None}


def test_pipeline_without_rows(spark, tables, out_dir):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{out_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, out_dir).count() == 0


def test_damaged_archives_are_reported(spark, out_dir):
    good = record(1, "http://x/", b"<p>payload</p>", None, "2024-01-01T00:00:00Z")
    cases = {"good": (good, None), "header": (good.replace(b"WARC-Type", b"WARC-Tope"), "bad record header"),
             "length": (good[:-4] + b"x" + good[-4:], "record length differs from its header"),
             "payload": (good.replace(b"<p>payload", b"<p>PAYLOAD"), "payload differs from its digest")}
    compress = zstandard.ZstdCompressor().compress
    for name, (data, _) in cases.items():
        with open(f"{out_dir}/{name}", "wb") as f:
            f.write(compress(good) + compress(data))
    with open(f"{out_dir}/cut", "wb") as f:
        f.write(compress(good) + compress(good)[:-9])
    with open(f"{out_dir}/no-frame", "wb") as f:
        f.write(compress(good) + struct.pack("<I", 7) * 9)
    paths = spark.createDataFrame([(f"{out_dir}/{name}",) for name in (*cases, "cut", "no-frame")], "path string")
    found = {}
    for r in read_archives(paths, out_dir).collect():
        found.setdefault(r["path"].rsplit("/", 1)[1], []).append(r["problem"])
    assert all(problems[0] is None and len(problems) == 2 for problems in found.values())
    assert {name: found[name][1] for name in cases} == {name: problem for name, (_, problem) in cases.items()}
    assert found["cut"][1] == "archive ends within a record" and found["no-frame"][1]


def test_pages_that_share_an_id_and_no_pages(spark, out_dir):
    pages = spark.createDataFrame([(1, "u", "same"), (1, "v", "same"), (2, "w", "same"), (None, "x", "same"), (None, "y", "alone")], "page_id long, url string, html string")
    rows = read_archives(write_archives(pages, out_dir), out_dir).collect()
    assert sorted((r["url"], r["record_type"], r["refers_to"]) for r in rows) == [
        ("u", "response", None), ("v", "response", None), ("w", "revisit", 1), ("x", "revisit", 1), ("y", "response", None)]
    assert read_archives(write_archives(pages.limit(0), out_dir), out_dir).count() == 0
