"""Added rules, previews of cut-off dates and linked data, on rows made up here."""

from pyspark.sql import functions as F

from sheetqc.plans.checks import all_violations
from sheetqc.plans.linked_data import n_triples, statements
from sheetqc.plans.own_rules import OWN_RULES
from sheetqc.plans.preview import count_by_threshold
from sheetqc.plans.quality_control import BLANKED, filter_sheets, run_quality_control
from sheetqc.plans.rulepack import ENVO_PREFIX
from sheetqc.plans.workspace import LazyTables, Workspace

from .helpers import sheet


def workspace(spark, sheets, catalogue=()):
    schema = "LogsheetType string, LogsheetTab string, LogsheetColumnTitle string, DataTypeOut string, Requirement string, BaseURI string, position long"
    return Workspace(spark, LazyTables(list(sheets), sheets.__getitem__), lambda: spark.createDataFrame([(*c, i) for i, c in enumerate(catalogue)], schema))


def test_added_rules_report_and_repair_beside_the_shipped_ones(spark, out_dir):
    sampling = sheet(spark, ["source_mat_id", "depth", "comm_samp", "collection_date"], [
        ("a", "1,5", " Micro", ""), ("A", "1,5,2", "MACRO", ""), ("a ", "15", "meio", ""), ("NA", "1,\n5", "huge", ""), (" b", "٣,5", None, "")])
    measured = sheet(spark, ["source_mat_id"], [("a",), ("NA",), ("c",), (" b",)])
    observatory = sheet(spark, ["so_id", "tot_depth_water_col"], [("Bay So", "50")])
    ws = workspace(spark, {"ss": sampling, "sm": measured, "so": observatory})
    run_quality_control(ws, f"{out_dir}/plain", habitat="sediment")
    run_quality_control(ws, f"{out_dir}/own", habitat="sediment", more_rules=OWN_RULES)
    plain, own = (spark.read.parquet(f"{out_dir}/{run}/violations") for run in ("plain", "own"))
    added = F.col("diagnosis").isin("decimal comma", "community case", "unmeasured sample")
    assert {(r["diagnosis"], r["row"], r["value"], r["repair"]) for r in own.where(added).collect()} == {
        ("decimal comma", 1, "1,5", "1.5"), ("community case", 1, "Micro", "micro"), ("community case", 2, "MACRO", "macro"),
        ("unmeasured sample", 2, "A", None)}
    assert sorted(map(str, own.where(~added).collect())) == sorted(map(str, plain.collect()))
    repaired = spark.read.parquet(f"{out_dir}/own/transformed/sediment_sampling").orderBy("_row").collect()
    assert [(r["depth"], r["comm_samp"]) for r in repaired[:3]] == [("1.5", "micro"), ("1,5,2", "macro"), ("15", "meio")]
    reported = spark.read.option("header", True).csv(f"{out_dir}/own/report").where("Diagnosis = 'unmeasured sample'")
    assert [r["Row"] for r in reported.collect()] == ["2"]


def test_preview_equals_runs_at_each_date(spark):
    columns = ["source_mat_id", "collection_date", "arr_date_hq", "ship_date"]
    late = ("2021-01-01", "2021-01-02")  # arrives before it is shipped: one finding, besides that on the id
    water = sheet(spark, columns, [("a", "2021-03-01", *late), ("a", "2021-02-28", *late), ("b", "soon", *late), ("c", "2021-04-30T10:00", None, None), ("", "", "", "")])
    sediment = sheet(spark, columns, [("a", "2021-02-10", *late), ("b", "2021-03-31", *late)], site="S2")
    measured = [("a", "bad"), ("b", "bad"), ("c", "bad"), (None, "bad"), ("", "bad"), ("zz", "bad"), ("", "")]
    sheets = {"ws": water, "ss": sediment, "wm": sheet(spark, ["source_mat_id", "biomass"], measured), "sm": sheet(spark, ["source_mat_id", "biomass"], measured, site="S3"),
              "wo": sheet(spark, ["wa_id"], [("Bay Wa",)], site="S4"), "so": sheet(spark, ["so_id", "organization_edmoid"], [("Bay So", "x")], site="S2")}
    ws = workspace(spark, sheets)
    got = {(str(r["threshold"]), r["_site"]): tuple(r)[2:] for r in count_by_threshold(ws, "2021-02-01", "2021-05-01").collect()}
    assert len(got) == 4 * 4
    for threshold in ("2021-02-01", "2021-03-01", "2021-04-01", "2021-05-01"):
        filtered = filter_sheets(ws.sheets, threshold)
        kept = {a: {r["_site"]: r["count"] for r in df.where(~F.col(BLANKED)).groupBy("_site").count().collect()} for a, df in filtered.items() if BLANKED in df.columns}
        found = all_violations(ws, {a: df.drop(BLANKED) for a, df in filtered.items()}).select("_site", "repair").collect()
        for site in ("S1", "S2", "S3", "S4"):
            mine = [r["repair"] for r in found if r["_site"] == site]
            rows = [sum(kept[a].get(site, 0) for a in tab) for tab in (("ws", "ss"), ("wm", "sm"))]
            assert got[threshold, site] == (*rows, len(mine), mine.count(None)), (threshold, site)


def test_sheets_become_statements(spark):
    catalogue = [("water", "sampling", "depth", "xsd:float", "optional", None), ("water", "sampling", "collection_date", "xsd:date", "optional", None),
                 ("water", "sampling", "protocol", "xsd:anyURI", "optional", "http://x.org/"), ("water", "measured", "count", "xsd:integer", "optional", None)]
    sampling = sheet(spark, ["source_mat_id", "depth", "collection_date", "protocol", "env_material"], [
        ("a", "5", "2021-02-30", "p1", "sea [ENVO:2]; mud [ENVO:01]; sea [ENVO:2]"), ("a", "deep", "2021-02-28", "urn:p|2", "sea"), ("b", "NA", None, "p 3", None)])
    sampling = sampling.withColumn("_loaded_at", F.when(F.col("_row") == 1, "2024-06-01").otherwise("2024-05-01").cast("timestamp"))
    measured = sheet(spark, ["source_mat_id", "count", "notes"], [("a", "12", 'say "hi"\\\n'), ("c", "1.5", "x\r\ny"), (None, "+3", None)])
    sheets = {"ws": sampling, "wm": measured, "wo": sheet(spark, ["wa_id"], [("Bay Wa",)])}
    found = statements(sheets, workspace(spark, sheets, catalogue))
    rows = [tuple(r) for r in found.collect()]
    text = "xsd:string"
    expected = {"urn:row:ws:1": [("source_mat_id", "a", text), ("depth", "5", "xsd:float"), ("collection_date", "2021-02-30", text), ("protocol", "http://x.org/p1", None),
                                 ("env_material", ENVO_PREFIX + "2", None), ("env_material", ENVO_PREFIX + "01", None)],
                "urn:row:ws:2": [("source_mat_id", "a", text), ("depth", "deep", text), ("collection_date", "2021-02-28", "xsd:date"), ("protocol", "urn:p|2", None), ("env_material", "sea", text)],
                "urn:row:ws:3": [("source_mat_id", "b", text), ("protocol", "p 3", text)],
                "urn:row:wm:1": [("source_mat_id", "a", text), ("count", "12", "xsd:integer"), ("notes", 'say "hi"\\', text)],
                "urn:row:wm:2": [("source_mat_id", "c", text), ("count", "1.5", text), ("notes", "x\r\ny", text)],
                "urn:row:wm:3": [("count", "+3", "xsd:integer")], "urn:row:wo:1": [("wa_id", "Bay Wa", text)]}
    flat = [(s, f"urn:column:{c}", o, t) for s, cells in expected.items() for c, o, t in cells]
    assert sorted(map(str, rows)) == sorted(map(str, [*flat, ("urn:row:wm:1", "urn:sample", "urn:row:ws:1", None)]))
    lines = {r["value"] for r in n_triples(found).collect()}
    assert {'<urn:row:wm:1> <urn:column:notes> "say \\"hi\\"\\\\"^^<http://www.w3.org/2001/XMLSchema#string> .',
            '<urn:row:wm:2> <urn:column:notes> "x\\r\\ny"^^<http://www.w3.org/2001/XMLSchema#string> .',
            "<urn:row:ws:2> <urn:column:protocol> <urn:p\\u007C2> .", "<urn:row:wm:1> <urn:sample> <urn:row:ws:1> ."} <= lines
    assert all("\n" not in line for line in lines)
