import datetime

from pyspark.sql import functions as F

from sheetqc.plans.quality_control import filter_sheets
from sheetqc.streaming.filter_cascade import KEY_GROUPS, cascade_status, start_filter_cascade
from sheetqc.streaming.row_checks import landing_stream, row_findings, start_row_checks

T = [datetime.datetime(2024, 5, d) for d in range(1, 5)]
S_SCHEMA = "_row long, _site string, _loaded_at timestamp, source_mat_id string, collection_date string"
M_SCHEMA = "_row long, _site string, _loaded_at timestamp, source_mat_id string, ph string"


def _land(df, path):
    for t in sorted({r["_loaded_at"] for r in df.select("_loaded_at").collect()}):
        df.where(F.col("_loaded_at") == F.lit(t)).coalesce(1).write.mode("append").parquet(path)


def test_cascade_stream_equals_batch_with_late_parents(spark, tmp_path):
    sampling = spark.createDataFrame(
        [(1, "S1", T[0], "A", "2021-01-01"), (2, "S1", T[2], "B", "2021-02-01"),
         (3, "S1", T[3], "C", "2025-01-01"), (4, "S1", T[1], None, "2021-03-01")], S_SCHEMA)
    # Hot key: most children share key A; some children arrive before their parent B.
    children = [(i, "S1", T[i % 3], "A", "7") for i in range(1, 40)]
    children += [(100, "S1", T[0], "B", "7"), (101, "S1", T[1], "", "7"), (102, "S1", T[0], "Z", "7"),
                 (103, "S1", T[1], "A ", "7"), (104, "S1", T[0], None, "7")]
    measured = spark.createDataFrame(children, M_SCHEMA)
    _land(sampling, str(tmp_path / "ws"))
    _land(measured, str(tmp_path / "wm"))
    streams_s = {"water": landing_stream(spark, str(tmp_path / "ws"), sampling.schema)}
    streams_m = {"water": landing_stream(spark, str(tmp_path / "wm"), measured.schema)}
    q = start_filter_cascade(spark, streams_s, streams_m, "2024-01-01", str(tmp_path / "events"),
                             str(tmp_path / "checkpoint"), salts=4)
    q.awaitTermination()
    got = sorted((r["_row"], r["blanked"]) for r in cascade_status(spark, str(tmp_path / "events")).collect())
    batch = filter_sheets({"ws": sampling, "wm": measured}, "2024-01-01")["wm"]
    expected = sorted((r["_row"], r["_blanked"]) for r in batch.collect())
    assert got == expected
    assert dict(got)[100] is False and dict(got)[102] is True and dict(got)[103] is True


def test_row_checks_count_late_and_repeated_deliveries_once(spark, tmp_path):
    schema = "_row long, _site string, _loaded_at timestamp, samp_store_date string, ship_date string"
    june, march, july = (datetime.datetime(2024, m, 1) for m in (6, 3, 7))
    first = spark.createDataFrame([(1, "S1", june, "2021-05-02", "2021-05-01")], schema)
    late = spark.createDataFrame([(2, "S1", march, "2021-05-02", "2021-05-01"), (1, "S2", march, "2021-05-02", "2021-05-01")], schema)
    again = spark.createDataFrame([(1, "S1", july, "2021-05-02", "2021-05-01")], schema)
    for part in (first, late, again):
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
    contexts = {"water": spark.createDataFrame([], "_site string, _ctx_site_id string, _ctx_tot_depth string")}
    query = start_row_checks(spark, {"ws": str(tmp_path / "landing")}, {"ws": first.schema}, {}, contexts,
                             str(tmp_path / "findings"), str(tmp_path / "checkpoint"), habitat="water")
    query.awaitTermination()
    found = row_findings(spark, str(tmp_path / "findings")).where("diagnosis like 'ship_date_after%'")
    assert sorted(r["row"] for r in found.collect()) == [1, 1, 2]


def test_cascade_keeps_a_bounded_number_of_states(spark, tmp_path):
    keys = [(i, "S1", T[0], f"sample {i}") for i in range(1, 2001)]
    sampling = spark.createDataFrame([(*k, "2021-01-01") for k in keys], S_SCHEMA)
    measured = spark.createDataFrame([(*k, "7") for k in keys], M_SCHEMA)
    streams = []
    for name, df in (("ws", sampling), ("wm", measured)):
        _land(df, str(tmp_path / name))
        streams.append({"water": landing_stream(spark, str(tmp_path / name), df.schema)})
    q = start_filter_cascade(spark, *streams, "2024-01-01", str(tmp_path / "events"), str(tmp_path / "checkpoint"))
    q.awaitTermination()
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in q.recentProgress if p["stateOperators"]) <= KEY_GROUPS
    assert cascade_status(spark, str(tmp_path / "events")).where("not blanked").count() == 2000


def test_row_checks_read_a_delivery_of_several_files_at_once(spark, tmp_path):
    rows = [(i, "S1", T[i % 4], "2021-05-02", "2021-05-01") for i in range(1, 13)]
    landed = spark.createDataFrame(rows, "_row long, _site string, _loaded_at timestamp, samp_store_date string, ship_date string")
    landed.repartition(6).write.parquet(str(tmp_path / "landing"))
    contexts = {"water": spark.createDataFrame([], "_site string, _ctx_site_id string, _ctx_tot_depth string")}
    query = start_row_checks(spark, {"ws": str(tmp_path / "landing")}, {"ws": landed.schema}, {}, contexts,
                             str(tmp_path / "findings"), str(tmp_path / "checkpoint"), habitat="water", files_per_batch=6)
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [12]
