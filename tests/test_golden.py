"""The small water-only workspace of the design notes, end to end."""

from pyspark.sql import functions as F

from sheetqc.plans.quality_control import run_quality_control
from sheetqc.plans.rulepack import EDMO_PREFIX, ENVO_PREFIX
from sheetqc.plans.workspace import LazyTables, Workspace

from .helpers import sheet


def _workspace(spark):
    obs = sheet(spark, ["wa_id", "tot_depth_water_col", "organization_edmoid"], [("Bay Wa", "50", "12; 007")])
    sampling = sheet(
        spark,
        ["source_mat_id", "collection_date", "size_frac_up", "replicate", "depth", "env_material"],
        [
            ("NET_Bay_Wa_210608_3um_1", "2021-06-08", "3.0", "1", "10", "sea [ENVO:00002149]"),
            ("NET_Bay_Wa_220101_3um_1", "2022-01-01", "3", "1", "99", "junk"),
            ("wrong", "2021-07-01", "3", "2", "60", "sea"),
        ],
    )
    measured = sheet(spark, ["source_mat_id", "ph"],
                     [("NET_Bay_Wa_210608_3um_1", "NA"), ("NET_Bay_Wa_220101_3um_1", "8.1"), ("orphan", "7.9")])
    sheets = {"wo": obs, "ws": sampling, "wm": measured}
    declared = [(a, c) for a, df in sheets.items() for c in df.columns if not c.startswith("_")]
    catalogue = spark.createDataFrame(
        [("water", {"wo": "observatory", "ws": "sampling", "wm": "measured"}[a], c, "xsd:string", "optional", None, i + 1)
         for i, (a, c) in enumerate(declared)],
        "LogsheetType string, LogsheetTab string, LogsheetColumnTitle string, DataTypeOut string, "
        "Requirement string, BaseURI string, position long",
    )
    empty_pages = spark.createDataFrame([], "key string, html string")
    empty_responses = spark.createDataFrame([], "key string, status int, body string")
    return Workspace(spark, LazyTables(list(sheets), sheets.__getitem__), lambda: catalogue,
                     lambda: empty_pages, lambda: empty_responses)


def test_golden_run(spark, out_dir):
    report = run_quality_control(_workspace(spark), f"{out_dir}/run", "2022-01-01", "water", id_prefix="NET")
    violations = spark.read.parquet(f"{out_dir}/run/violations")
    out_dir = f"{out_dir}/run"
    got = sorted((r["table"], r["row"], r["column"], r["diagnosis"], r["repair"]) for r in violations.collect())
    assert got == [
        ("wo", 1, "organization_edmoid", "organization edmoid error", f"{EDMO_PREFIX}12;{EDMO_PREFIX}7"),
        ("ws", 1, "env_material", "envo term error", f"{ENVO_PREFIX}00002149"),
        ("ws", 3, "depth", "illegal depth", None),
        ("ws", 3, "env_material", "envo term error", None),
        ("ws", 3, "source_mat_id", "source_mat_id error", None),
    ]
    assert sorted(r["Row"] for r in report.collect()) == [3, 3, 3]
    transformed = {a: spark.read.parquet(f"{out_dir}/transformed/{n}") for a, n in
                   (("wo", "water_observatory"), ("ws", "water_sampling"), ("wm", "water_measured"))}
    assert {a: df.count() for a, df in transformed.items()} == {"wo": 1, "ws": 2, "wm": 1}
    assert transformed["wm"].first()["ph"] is None
    assert transformed["wo"].first()["organization_edmoid"] == f"{EDMO_PREFIX}12;{EDMO_PREFIX}7"
    report_csv = spark.read.option("header", True).csv(f"{out_dir}/report")
    assert report_csv.count() == 3
    assert report_csv.where(F.col("Diagnosis") == "illegal depth").first()["Value"] == "60"
