"""Properties of the jobs on the smallest workspace."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from sheetqc.functions import sql
from sheetqc.operators.cleaning import mask_from_date
from sheetqc.operators.validate import validate
from sheetqc.plans.rulepack import logsheet_rules
from sheetqc.plans.workspace import LazyTables, open_workspace

from .helpers import evaluate_sql


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_results_do_not_depend_on_partitioning(spark, data_root):
    ws = open_workspace(spark, os.path.join(data_root, "sf0.001"))
    again = {a: ws.sheets[a].repartition(7, "_site") for a in ws.sheets}
    one = validate(ws.sheets, logsheet_rules("all"), ws.specs, ws.contexts(), ws.authorities)
    other = validate(LazyTables(list(again), again.__getitem__), logsheet_rules("all"), ws.specs,
                     ws.contexts(again), ws.authorities)
    assert _rows(one) == _rows(other)


def test_masking_keeps_rows_and_metadata(spark, data_root):
    ws = open_workspace(spark, os.path.join(data_root, "sf0.001"))
    raw = ws.sheets["ws"]
    masked = mask_from_date(raw, "collection_date", "2020-01-01")
    assert masked.count() == raw.count()
    assert _rows(masked.select("_row", "_site", "_loaded_at")) == _rows(raw.select("_row", "_site", "_loaded_at"))


texts = st.text(alphabet=st.sampled_from(list("ab ;,\t  NAanΝΑ\n")), max_size=8)


@settings(max_examples=15, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20))
def test_normalisation_is_idempotent_and_strips(spark, values):
    once = evaluate_sql(spark, values, sql.normalized("c"))
    assert evaluate_sql(spark, once, sql.normalized("c")) == once
    for raw, out in zip(values, once):
        stripped = raw.strip()
        assert out == (None if stripped in ("", "nan", "NA", "ΝΑ") else stripped)
