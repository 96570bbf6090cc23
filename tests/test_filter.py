import pytest
from pyspark.sql import functions as F

from sheetqc.operators.cleaning import clean, mask_from_date
from sheetqc.operators.relations import hot_keys, mask_orphans, orphan_flags
from sheetqc.plans.quality_control import check_threshold, filter_sheets

from .helpers import sheet


def test_mask_from_date_blanks_on_and_after(spark):
    s = sheet(spark, ["collection_date", "x"],
              [("2021-12-31", "a"), ("2022-01-01", "b"), ("", "c"), ("2022-03-04T10:00", "d"), ("garbage", "e"), (None, "f")])
    got = {r["_row"]: (r["_blanked"], r["x"]) for r in mask_from_date(s, "collection_date", "2022-01-01", "_blanked").collect()}
    assert got == {1: (False, "a"), 2: (True, ""), 3: (False, "c"), 4: (True, ""), 5: (False, "e"), 6: (False, "f")}


def test_mask_orphans_exact_keys(spark):
    parent = sheet(spark, ["source_mat_id", "collection_date"], [("A", "2021-01-01"), ("B", "2023-01-01")])
    parent = mask_from_date(parent, "collection_date", "2022-01-01")
    child = sheet(spark, ["source_mat_id", "v"], [("A ", "1"), ("A", "2"), ("", "3"), ("B", "4"), (None, "5"), ("a", "6")])
    got = {r["_row"]: (r["_o"], r["v"]) for r in mask_orphans(child, parent, "source_mat_id", "_o").collect()}
    # B was blanked, so '' is a parent key and the empty and null keys survive.
    assert got == {1: (True, ""), 2: (False, "2"), 3: (False, "3"), 4: (True, ""), 5: (False, "5"), 6: (True, "")}


def test_empty_key_is_orphan_without_blanked_parent(spark):
    parent = sheet(spark, ["source_mat_id", "collection_date"], [("A", "2021-01-01")])
    child = sheet(spark, ["source_mat_id", "v"], [("", "1")])
    flagged = filter_sheets({"ws": parent, "wm": child}, "2022-01-01")["wm"].collect()
    assert [r["_blanked"] for r in flagged] == [True]


def test_drop_empty_rows_keeps_numbers(spark):
    s = sheet(spark, ["a", "b"], [("x", None), ("NA", " "), ("", "y")])
    assert [r["_row"] for r in clean(s).orderBy("_row").collect()] == [1, 3]


def test_threshold_must_be_a_date():
    assert check_threshold("2024-01-01") == "2024-01-01"
    for bad in ("2024-1-1", "2024-02-30", "01/01/2024", "", None):
        with pytest.raises(ValueError):
            check_threshold(bad)


def test_rows_of_one_key_spread_over_the_tasks(spark):
    rows = spark.range(40_000).selectExpr("id AS _row", "'S1' AS _site", "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 5 = 0 THEN null ELSE concat('k', id) END AS k")
    assert set(hot_keys(rows.selectExpr("coalesce(k, '') AS k"), "k")) == {"hot", ""}
    assert hot_keys(rows.where("false"), "k") == []
    parent = spark.range(0, 40_000, 3).selectExpr("CASE WHEN id = 0 THEN 'hot' ELSE concat('k', id) END AS k")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        flagged = orphan_flags(rows, parent, "k").withColumn("task", F.spark_partition_id())
        got = flagged.groupBy("task").count().collect()
        wrong = flagged.where("orphan != (k IS NULL OR (k != 'hot' AND _row % 3 != 0))").count()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert wrong == 0 and sum(r["count"] for r in got) == 40_000
    assert max(r["count"] for r in got) < 1.5 * 40_000 / len(got)
