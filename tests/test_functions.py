from sheetqc.functions import sql
from sheetqc.operators.schema import ColumnSpec, type_check

from .helpers import evaluate_sql


def test_normalize_tokens_and_unicode_space(spark):
    values = [" NA ", "nan", "ΝΑ", "\t", " x　", "na", "NaN", "N/A", None, "", " a b "]
    got = evaluate_sql(spark, values, sql.normalized("c"))
    assert got == [None, None, None, None, "x", "na", "NaN", "N/A", None, None, "a b"]


def test_normalize_is_idempotent(spark):
    values = [" NA ", "  x \x1f", "nan ", "  ", "keep  me", " NA "]
    once = evaluate_sql(spark, values, sql.normalized("c"))
    twice = evaluate_sql(spark, once, sql.normalized("c"))
    assert once == twice


def test_strict_date(spark):
    values = ["2021-06-08", "2020-02-30", "2020-6-1", "2021-13-01", "08/06/2021", "2021-06-08T10:00", "2024-02-29", "0000-01-01"]
    got = evaluate_sql(spark, values, f"{sql.strict_date('c')} IS NOT NULL")
    assert got == [True, False, False, False, False, False, True, False]


def _type(t, base=None):
    return ColumnSpec("ws", "c", t, True, (base or "nan").lower(), base, 1)


def _passes(spark, t, values, base=None):
    ok, _ = type_check(_type(t, base), "c")
    return evaluate_sql(spark, values, ok)


def test_integer(spark):
    assert _passes(spark, "xsd:integer", ["007", "+5", "-3", "1.0", "1e2", "abc", "1_0"]) == [
        True, True, True, False, False, False, False]


def test_float(spark):
    assert _passes(spark, "xsd:float", ["1", "1.", ".5", "-2.5e-3", "1E5", "NaN", "inf", "1,5", "12 C", "1d"]) == [
        True, True, True, True, True, False, False, False, False, False]


def test_boolean(spark):
    assert _passes(spark, "xsd:boolean", ["TRUE", "False", "1", "0", "yes", "no", "F"]) == [
        True, True, True, True, False, False, False]


def test_datetime(spark):
    values = ["2021-06-08T10:00", "2021-06-08T10:00+01:00", "2021-06-08T10:00+0200", "2021-06-08T10:00-05:30",
              "2021-06-08T10:00:00", "2021-06-08 10:00", "2021-06-08T10:00+01:00+01:00", "2021-02-30T10:00",
              "2021-06-08T24:00"]
    assert _passes(spark, "xsd:datetime", values) == [True, True, True, True, False, False, False, False, False]


def test_range(spark):
    passing = ["1-2", "0.2 - 3", "1-inf"]
    failing = ["5-5", "3-1", "-1-2", "1e-3-2", "5", "a-b", "1-nan"]
    assert _passes(spark, "range", passing + failing) == [True] * 3 + [False] * 7


def test_list(spark):
    assert _passes(spark, "xsd:list", ["a;b", "a,b"]) == [True, False]


def test_uri_and_repair(spark):
    spec = _type("xsd:anyuri", "HTTPS://Protocols.Example.org/")
    ok, repair = type_check(spec, "c")
    values = ["https://x.org/a", "urn:isbn:1", "prot-1", "has space", "http://a b"]
    assert evaluate_sql(spark, values, ok) == [True, True, False, False, False]
    assert evaluate_sql(spark, values, repair)[2:] == ["HTTPS://Protocols.Example.org/prot-1", None, None]
