"""Operators on pages and embeddings. All pages and vectors are made up."""

import base64
import hashlib

import numpy as np

from sheetqc.llm.embedding_dedup import near_vectors
from sheetqc.llm.url_filter import judge_urls
from sheetqc.llm.warc import read_archives, write_archives


def test_rules_decide_before_the_trees(spark):
    urls = ["http://A.Example.ORG/en/x?q=1", "http://example.org/en/1", "http://b.example.org/es/", "http://c.com/fr/a", "http://c.com/de/a#b",
            "http://notorg/", "no scheme", None, "", "http://x.org?y=/z", "http://d.net/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r["page_id"]: r for r in judge_urls(pages).collect()}
    assert [found[i]["rule"] for i in range(11)] == ["org/", "example.org/en/1", "example.org/es/", "com/fr/", "com/de/", None, None, None, None, None, None]
    assert [found[i]["verdict"] for i in range(5)] == ["allow", "block", "block", "allow", "block"]
    assert (found[0]["host"], found[0]["path"]) == ("a.example.org", "/en/x") and (found[9]["host"], found[9]["path"]) == ("x.org", "")
    assert all(r["verdict"] in ("allow", "block") for r in found.values())
    assert judge_urls(pages.limit(0)).count() == 0


def test_archives_give_back_every_page(spark, out_dir):
    html = ["<p>a</p>", None, "", "<p>a</p>", "é" * 200_000, *[f"<p>page {i}</p>" * 20 for i in range(300)]]
    pages = spark.createDataFrame([(10 - i if i < 5 else i + 20, f"http://x/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    rows = {r["page_id"]: r for r in read_archives(write_archives(pages, out_dir), out_dir).collect()}
    assert len(rows) == len(html) and all(r["problem"] is None for r in rows.values())
    assert (rows[10]["record_type"], rows[10]["refers_to"]) == ("revisit", 7) and (rows[9]["record_type"], rows[9]["refers_to"]) == ("revisit", 8)
    for page_id, _, text in pages.collect():
        data = (text or "").encode()
        assert rows[page_id]["payload_bytes"] == len(data)
        assert rows[page_id]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert rows[page_id]["record_type"] == "revisit" or bytes(rows[page_id]["payload"]) == data


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16))
    vectors = [(c + rng.normal(size=16) * s).tolist() for c in centres for s in (0, 0.1, 0.2, 0.3, 0.4, 0)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, vectors[0], None), (904, [None] * 16, 1), (905, [], 1), (906, [1.0, 2.0], 1)]
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: r["n_links"] for r in near_vectors(frame).collect()}
    unit = np.array(vectors, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.arange(120)[:, None] % 2 == np.arange(120) % 2) & ~np.eye(120, dtype=bool)
    assert sum(found[i] for i in range(120)) >= 0.9 * linked.sum() > 0
    assert all(found[i] <= linked[i].sum() for i in range(120)) and all(found[i] == 0 for i, *_ in odd)
    assert near_vectors(frame.limit(0)).count() == 0
