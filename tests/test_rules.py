from pyspark.sql import functions as F

from sheetqc.functions import sql
from sheetqc.operators.repairs import id_list_repair, term_list_repair
from sheetqc.operators.rules import Sheet
from sheetqc.operators.validate import validate
from sheetqc.plans.rulepack import (
    BIOMASS_PATTERN,
    EDMO_PREFIX,
    ENVO_MARKER,
    ENVO_PREFIX,
    PY_FLAGS,
    biomass_check,
    logsheet_rules,
    select_rules,
)

from .helpers import evaluate_sql, one_column, sheet

E, T = EDMO_PREFIX, ENVO_PREFIX


def test_biomass(spark):
    df = one_column(spark, ["algae 1.5E-3", "junk; algae 2", "algae", "algae 1e3", "12", "a 1;\nb 2", "x\n1", "\nx 1"],
                    "biomass")
    f = biomass_check(Sheet("wm", ["biomass"]), "water")[0]
    got = [r[0] for r in df.orderBy("_row").select(F.expr(f.failed)).collect()]
    assert got == [False, False, True, True, True, False, False, True]


def test_biomass_single_item_form_agrees_with_full_pattern(spark):
    values = ["algae 1.5E-3", "junk; algae 2", "a 1; b 2; c 3E+4", "algae", "12", "a b c 1.2.3", "x 1|2", "a  7 ;  "]
    full = evaluate_sql(spark, values, sql.rlike("c", PY_FLAGS + BIOMASS_PATTERN))
    f = biomass_check(Sheet("wm", ["biomass"]), "water")[0]
    fast = evaluate_sql(spark, values, f"NOT ({f.failed.replace('`biomass`', 'c')})")
    assert full == fast


def test_id_list_repair(spark):
    got = evaluate_sql(spark, ["12; 007", "12;", "1.0", "1,2", E + "12", "-007;+5"], id_list_repair("c", E))
    assert got == [f"{E}12;{E}7", None, None, None, None, f"{E}-7;{E}5"]


def test_term_list_repair(spark):
    values = ["sea [ENVO:00000447]; x [ENVO_01]", "sea", "sea [ENVO:abc]", "sea [ENVO:1];", "00000447"]
    got = evaluate_sql(spark, values, term_list_repair("c", ENVO_MARKER, T))
    assert got == [f"{T}00000447;{T}01", None, None, None, None]


def _run(spark, alias, columns, rows, names, contexts=None, authorities=None):
    rules = select_rules(logsheet_rules("all", "NET"), names, local_only=authorities is None)
    v = validate({alias: sheet(spark, columns, rows)}, rules, None, contexts, authorities)
    return sorted((r["row"], r["column"], r["diagnosis"], r["value"]) for r in v.collect())


def test_date_order_equal_passes(spark):
    rows = [("2021-01-02", "2021-01-01"), ("2021-01-01", "2021-01-01"), ("2021-01-01", "2021-01-02"),
            ("bad", "2021-01-02"), (None, "2021-01-02")]
    got = _run(spark, "ws", ["ship_date", "samp_store_date"], rows, {"ship_date_after_samp_store_date"})
    assert got == [(3, "ship_date", "ship_date_after_samp_store_date", "2021-01-01")]


def test_comm_samp_exact_membership(spark):
    rows = [("micro",), ("Micro",), ("meso",), ("BLANK",), ("macro ",), ("NA",)]
    got = _run(spark, "ss", ["comm_samp"], rows, {"comm_samp"})
    assert [g[0] for g in got] == [2, 3, 4]


def test_person_pairing_one_way(spark):
    rows = [("0000-0001", None), (None, "Ann"), ("0000-0002", "Bo")]
    got = _run(spark, "wo", ["contact_orcid", "contact_name"], rows, {"contact_orcid"})
    assert got == [(1, "contact_orcid", "orcid error", "0000-0001")]


def test_depth_and_sample_id(spark):
    obs = sheet(spark, ["wa_id", "tot_depth_water_col"], [("Bay Wa", "100")])
    from sheetqc.operators.validate import contexts_from

    contexts = contexts_from({"wo": obs})
    cols = ["source_mat_id", "collection_date", "size_frac_up", "replicate", "depth"]
    rows = [
        ("NET_Bay_Wa_210608_200um_1", "2021-06-08", "200.0", "1", "100"),
        ("NET_Bay_Wa_210608_200um_1", "2021-06-08", "200", "1", "101"),
        ("x", "2021-06-08", "0.2", "2", "9"),
        (None, "2021-06-08", "3", "1", "ca. 5"),
    ]
    got = _run(spark, "ws", cols, rows, {"depth", "source_mat_id"}, contexts)
    assert got == [
        (2, "depth", "illegal depth", "101"),
        (3, "source_mat_id", "source_mat_id error", "x"),
        (4, "source_mat_id", "source_mat_id error", None),
    ]


def test_upper_bound_text_order(spark):
    from sheetqc.operators.rules import upper_bound_check

    df = one_column(spark, ["100", "101", "9"], "depth").withColumn("b", F.lit("100"))
    number = upper_bound_check(Sheet("ws", ["depth", "b"]), "depth", "b", "b", "d")[0]
    text = upper_bound_check(Sheet("ws", ["depth", "b"]), "depth", "b", "b", "d", compare="text")[0]
    rows = df.orderBy("_row")
    assert [r[0] for r in rows.select(F.expr(number.failed)).collect()] == [False, True, False]
    assert [r[0] for r in rows.select(F.expr(text.failed)).collect()] == [False, True, True]


def test_membership_against_a_vocabulary_table(spark):
    from sheetqc.operators.rules import membership_violations

    vocab = spark.createDataFrame([("micro",), ("meio",), ("macro",), ("blank",), ("micro",)], "term string")
    df = sheet(spark, ["comm_samp"], [("micro",), ("Micro",), (" macro ",), ("NA",), ("meso",)])
    got = sorted((r["row"], r["value"]) for r in membership_violations(df, "ss", "comm_samp", vocab, "comm_samp error").collect())
    assert got == [(2, "Micro"), (5, "meso")]
