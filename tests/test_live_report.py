"""The streamed report and the comparison of runs, on rows made up here."""

from sheetqc.operators.comparison import compare_findings
from sheetqc.plans.quality_control import run_quality_control
from sheetqc.plans.workspace import LazyTables, Workspace
from sheetqc.streaming.quality_report import LiveReport
from sheetqc.streaming.row_checks import landing_stream

from .helpers import sheet

CATALOGUE = "LogsheetType string, LogsheetTab string, LogsheetColumnTitle string, DataTypeOut string, Requirement string, BaseURI string, position long"


def page(name):
    return f"<title>Taxonomy browser ({name})</title>"


def test_report_follows_late_samples_and_second_answers(spark, tmp_path):
    catalogue = spark.createDataFrame([("water", "measured", "temp", "xsd:float", "optional", None, 1)], CATALOGUE)
    sampling = sheet(spark, ["source_mat_id", "collection_date", "tax_id", "scientific_name"], [("MBN_Bay_210608_um_", "2021-06-08", "7", "Zea"), ("late", "2024-06-08", "7", "Zea"), ("MBN_Bay_210609_um_", "2021-06-09", "8", "Abies")])
    measured = sheet(spark, ["source_mat_id", "temp"], [("MBN_Bay_210608_um_", "warm"), ("MBN_Bay_210609_um_", "cold"), ("late", "hot"), (None, "mild")])
    observatory = sheet(spark, ["wa_id", "contact_orcid"], [("Bay", "1")])
    pages = spark.createDataFrame([("7", page("Zea mays")), ("7", page("Zea")), ("8", page("Picea"))], "key string, html string")
    no_persons = spark.createDataFrame([], "key string, status int, body string")

    def workspace(sheets, some_pages):
        return Workspace(spark, LazyTables(list(sheets), sheets.__getitem__), lambda: catalogue, lambda: some_pages, lambda: no_persons)

    # What arrives before each report: measured rows first, one row twice, a second answer last.
    steps = [{"wm": measured, "ws": sampling.where("_row = 1")}, {"pages": pages.limit(1)}, {"ws": sampling.where("_row <= 2"), "wm": measured.where("_row = 1")},
             {"pages": pages.where("html like '%(Zea)%'")}, {"ws": sampling.where("_row = 3"), "pages": pages.where("key = '8'")}]
    for name, df in (("wm", measured), ("ws", sampling), ("pages", pages)):
        df.limit(0).write.parquet(str(tmp_path / name))
    reports, changes = [], []
    for step in steps:
        for name, df in step.items():
            df.coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        live = LiveReport(workspace({"wo": observatory}, pages), str(tmp_path / "state"))
        assert reports or live.current().select("LogsheetTab").distinct().count() == 1  # nothing read yet: the observatory alone
        stream = {name: landing_stream(spark, str(tmp_path / name), df.schema) for name, df in (("wm", measured), ("ws", sampling), ("pages", pages))}
        for query in live.start({"ws": stream["ws"], "wm": stream["wm"]}, {"taxon": [stream["pages"]]}):
            query.awaitTermination()
        report, changed = live.publish()
        reports.append(sorted((r["Column"], r["Value"]) for r in report.collect()))
        changes.append(sorted((r["Column"], r["Value"], r["n"]) for r in changed.collect()))
    person, temp = ("contact_orcid", "1"), ("temp", "warm")
    assert reports == [[person, temp], [person, ("scientific_name", "Zea"), temp], [person, ("scientific_name", "Zea"), ("temp", "mild"), temp],
                       [person, ("temp", "mild"), temp], [person, ("scientific_name", "Abies"), ("temp", "cold"), ("temp", "mild"), temp]]
    assert changes[1:4] == [[("scientific_name", "Zea", 1)], [("temp", "mild", 1)], [("scientific_name", "Zea", -1)]]

    whole = run_quality_control(workspace({"ws": sampling, "wm": measured, "wo": observatory}, pages), str(tmp_path / "batch"))
    assert whole.exceptAll(report).isEmpty() and report.exceptAll(whole).isEmpty()


def test_findings_of_two_runs_add_up(spark):
    schema = "diagnosis string, table string, column string, row long, value string, extended_diagnosis string"
    before = spark.createDataFrame([("d", "ws", "c", 1, "x", "m")] * 3 + [("d", "ws", "c", 2, None, "m"), ("d", "ws", "e", 2, "y", "old")], schema)
    after = spark.createDataFrame([("d", "ws", "c", 1, "x", "m")] * 2 + [("d", "ws", "c", 3, "z", "m"), ("d", "ws", "e", 2, "y", "new")], schema)
    assert sorted(tuple(r)[2:] for r in compare_findings(before, after).collect()) == [
        ("c", 1, "x", 2, 1, 0), ("c", 2, None, 0, 1, 0), ("c", 3, "z", 0, 0, 1), ("e", 2, "y", 1, 0, 0)]
    assert compare_findings(before.limit(0), after.limit(0)).count() == 0
