"""Publication, id suggestions and context history on rows made up here, and against plain loops."""

import datetime

from pyspark.sql import functions as F

from sheetqc.operators.authority import names_without_key, suggest_keys
from sheetqc.operators.rules import CONTEXT_DEPTH, CONTEXT_SITE_ID
from sheetqc.operators.violations import VIOLATION_COLUMNS
from sheetqc.plans import checks
from sheetqc.plans.history import findings_over_time, replay_context_changes
from sheetqc.plans.publication import published_measurements
from sheetqc.plans.quality_control import repair_logsheets
from sheetqc.plans.publication import publish_measurements
from sheetqc.plans.rulepack import ENVO_PREFIX
from sheetqc.plans.workspace import LazyTables, Workspace, open_workspace

from .helpers import sheet


def workspace(spark, sheets, catalogue=()):
    schema = "LogsheetType string, LogsheetTab string, LogsheetColumnTitle string, DataTypeOut string, Requirement string, BaseURI string, position long"
    return Workspace(spark, LazyTables(list(sheets), sheets.__getitem__), lambda: spark.createDataFrame([(*c, i) for i, c in enumerate(catalogue)], schema))


def test_measurements_meet_the_newest_version_of_their_sample(spark):
    columns = ["source_mat_id", "collection_date", "depth", "scientific_name", "env_material"]
    sampling = sheet(spark, columns, [
        ("a", "2021-01-01", "5", "Zea", "sea [ENVO:2]; mud [ENVO:01]; sea [ENVO:2]"), ("a", "2021-01-02", "1e999", "NA", "mud"), ("a", "2021-02-30", " 7.5 ", "Abies", "x"),
        (None, "2021-01-03", "1", "Picea", "x"), ("b", "2021-01-04T10:00", "1,5", None, f"{ENVO_PREFIX}1")])
    sampling = sampling.withColumn("_loaded_at", F.when(F.col("_row") == 1, "2024-06-01").otherwise("2024-05-01").cast("timestamp"))
    measured = sheet(spark, ["source_mat_id", "ph", "nitrate_count", "meas_notes"], [
        ("a ", "8.1", "12", None), ("b", "-1e999", "99999999999999999999", None), ("zz", "<0.1", "1.0", None), ("NA", "7", "+3", None), ("", "NA", None, "\t")])
    observatory = sheet(spark, ["wa_id", "tot_depth_water_col"], [("Bay  Wa ", "50")])
    ws = workspace(spark, {"ws": sampling, "wm": measured, "wo": observatory})
    rows = {r["_row"]: r for r in published_measurements(ws.sheets, "water", ws).collect()}
    assert set(rows) == {1, 2, 3, 4} and all(r["site_id"] == "Bay  Wa" and r["table"] == "wm" for r in rows.values())
    sample = [(r["source_mat_id"], r["collection_date"], r["depth"], r["scientific_name"], r["env_material"]) for _, r in sorted(rows.items())]
    uris = [ENVO_PREFIX + n for n in ("2", "01", "2")]
    assert sample == [("a", datetime.date(2021, 1, 1), 5.0, "Zea", uris), ("b", None, None, None, None), ("zz", None, None, None, None), (None, None, None, None, None)]
    assert [(r["ph"], r["nitrate_count"], r["temp"]) for _, r in sorted(rows.items())] == [(8.1, 12, None), (None, None, None), (None, None, None), (7.0, 3, None)]


def test_published_terms_are_those_of_the_repaired_sheets(spark, data_root):
    folder = f"{data_root}/sf0.001"
    published = publish_measurements(spark, folder)
    assert published.select("table", "_row").distinct().count() == published.count() > 0
    repaired = {r[0] for r in repair_logsheets(spark, folder).where("column = 'env_material'").select("new_value").collect()}
    terms = {";".join(r[0]) for r in published.where("env_material is not null").select("env_material").collect()}
    assert terms and terms <= repaired


def test_names_suggest_their_ids(spark):
    columns = ["orcid", "person"]
    names = ["Lee, Ann", "ann   LEE", "Ann Lee", "Lee, Ann, Dr", "Énna Lee", "Nobody", None, "Bo", ","]
    raw = sheet(spark, columns, [("NA", n) for n in names] + [("known", "Ann Lee")])
    authority = spark.createDataFrame([("2", "Ann Lee"), ("10", "ANN  lee"), ("3", "énna lee"), ("4", "Enna Lee"), ("5", "Bo")], "key string, label string")
    found = suggest_keys(names_without_key(raw, "ws", [("orcid", "person")]), authority, persons=True)
    assert {r["row"]: (r["name"], r["candidates"]) for r in found.collect()} == {
        1: ("Lee, Ann", ["10", "2"]), 2: ("ann   LEE", ["10", "2"]), 3: ("Ann Lee", ["10", "2"]), 5: ("Énna Lee", ["3"]), 8: ("Bo", ["5"])}
    taxa = suggest_keys(names_without_key(raw, "ws", [("orcid", "person")]), spark.createDataFrame([("7", "lee, ann")], "key string, label string"), persons=False)
    assert [(r["row"], r["candidates"]) for r in taxa.collect()] == [(1, ["7"])]
    assert names_without_key(raw, "ws", [("orcid", "absent")]) is None


def test_suggestions_of_a_workspace_leave_out_rows_with_an_id(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = checks.suggest_missing_ids(spark, folder)
    assert found.columns == ["table", "row", "column", "name", "candidates"]
    assert found.count() == found.select("table", "row", "column").distinct().count() > 0
    used = open_workspace(spark, folder).sheets["ws"].select(F.col("_row").alias("row"), "tax_id")
    assert found.where("table = 'ws' and column = 'tax_id'").join(used, "row").where("trim(tax_id) rlike '^[0-9]+$'").isEmpty()


def day(n):
    return datetime.datetime(2024, 1, 1) + datetime.timedelta(days=n)


def plain_history(rows, landings, message):
    """Day by day, what a row's context makes of it; ``message`` maps (cells, value) to a message or None."""
    out = []
    for row, site, loaded, *cells in rows:
        times = sorted({loaded} | {t for s, _, t, _ in landings if s == site and t > loaded})
        since = before = None
        for t in [*times, None]:
            if t is not None:
                known = [(u, n, v) for s, n, u, v in landings if s == site and u <= t]
                now = message(cells, max(known)[2] if known else None)
            if t is None or now != before:
                if before is not None:
                    out.append((row, before, since, t))
                since, before = t, now
    return sorted(out, key=str)


def test_history_equals_a_plain_loop_over_landings(spark):
    # (site, number, time, depth); two landings share a time, some repeat the one before.
    depths = [("S1", 1, day(2), "10"), ("S1", 2, day(4), "10"), ("S1", 3, day(6), "30"), ("S1", 4, day(6), "20"), ("S1", 5, day(9), None), ("S1", 6, day(12), "ca. 5"), ("S1", 7, day(15), "20"), ("S2", 8, day(3), "1")]
    rows = [(1, "S1", day(0), "15"), (2, "S1", day(5), "25"), (3, "S1", day(6), "25"), (4, "S2", day(1), "1.5"), (5, "S3", day(1), "9"), (6, "S1", day(20), "99"), (7, "S1", day(1), None)]
    sampling = spark.createDataFrame(rows, "_row long, _site string, _loaded_at timestamp, depth string")
    landings = spark.createDataFrame(depths, "_site string, _row long, _loaded_at timestamp, tot string")
    found = findings_over_time(sampling, "ws", landings, "depth", CONTEXT_DEPTH, F.col("tot"), F.lit(None))

    def too_deep(cells, bound):
        number = bound is not None and bound.isdigit() and cells[0] is not None and float(cells[0]) > float(bound)
        return f"depth must be less than or equal to tot_depth_water_col ({bound})" if number else None

    got = sorted([(r["row"], r["extended_diagnosis"], r["since"], r["until"]) for r in found.collect()], key=str)
    assert got == plain_history(rows, depths, too_deep) and len(got) > 6


def test_history_of_sample_ids(spark):
    names = [("S1", 1, day(2), ""), ("S1", 2, day(4), "Bay_Wa"), ("S1", 3, day(8), "Bay"), ("S1", 4, day(9), "")]
    rows = [(1, "S1", day(0), "MBN_Bay_Wa_210608_3um_1"), (2, "S1", day(5), None), (3, "S9", day(5), "MBN__210608_3um_1"), (4, "S9", day(5), "x")]
    sampling = spark.createDataFrame([(*r, "2021-06-08", "3.0", "1") for r in rows], "_row long, _site string, _loaded_at timestamp, source_mat_id string, collection_date string, size_frac_up string, replicate string")
    landings = spark.createDataFrame(names, "_site string, _row long, _loaded_at timestamp, id string")
    found = findings_over_time(sampling, "ws", landings, "source_mat_id", CONTEXT_SITE_ID, F.col("id"), F.lit(""))

    def message(cells, site):
        expected = f"MBN_{site or ''}_210608_3um_1"
        return "source_mat_id is missing" if cells[0] is None else f"source_mat_id should match ^{expected}$" if cells[0] != expected else None

    got = sorted([(r["row"], r["extended_diagnosis"], r["since"], r["until"]) for r in found.collect()], key=str)
    assert got == plain_history(rows, names, message)


def test_findings_that_still_stand_are_those_of_today(spark, data_root):
    folder = f"{data_root}/sf0.001"
    replayed = replay_context_changes(spark, folder)
    assert replayed.where("since >= until").isEmpty()
    columns = [c for c in VIOLATION_COLUMNS if c != "repair"]
    today = checks.check_depth(spark, folder).union(checks.check_source_mat_id(spark, folder)).select(columns)
    # The last landing of a site reads as its context row.
    standing = replayed.where("until is null").select(columns)
    assert standing.exceptAll(today).isEmpty() and today.exceptAll(standing).isEmpty()
