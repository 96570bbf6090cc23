from sheetqc.operators.authority import orcid_authority, percent_encode, taxon_authority

from .helpers import evaluate_sql


def test_taxon_labels(spark):
    # Stored pages made up for the test.
    pages = spark.createDataFrame(
        [
            ("1", "<html><title>Browser (marine metagenome)</title></html>"),
            ("2", "<title>Browser (Aus (Bus) cus)</title>"),
            ("3", "<title>Browser (A &amp; B)</title>"),
            ("4", "<html><body>Service unavailable</body></html>"),
            ("5", "<title>Taxonomy browser</title>"),
            ("6", "<title>Browser (One)</title>"),
            ("6", "<title>Browser (Two)</title>"),
            ("7", "<title>Browser (Same)</title>"),
            ("7", "<title>Browser (Same)</title>"),
            ("8", None),
        ],
        "key string, html string",
    )
    got = {r["key"]: r["label"] for r in taxon_authority(pages).collect()}
    assert got == {"1": "marine metagenome", "2": "Aus", "3": "A & B", "7": "Same"}


def test_orcid_labels(spark):
    # Registry answers made up for the test.
    ok = '{"person":{"name":{"given-names":{"value":"Ann"},"family-name":{"value":"Lee"}}}}'
    no_family = '{"person":{"name":{"given-names":{"value":"Bo"},"family-name":null}}}'
    rows = [("a", 500, ""), ("a", 200, ok), ("b", 404, '{"error":"not found"}'), ("c", 200, no_family),
            ("d", 200, "not json"), ("e", 429, ok)]
    responses = spark.createDataFrame(rows, "key string, status int, body string")
    got = {r["key"]: r["label"] for r in orcid_authority(responses).collect()}
    assert got == {"a": "Ann Lee"}


def test_percent_encoding(spark):
    got = evaluate_sql(spark, ["12 3", "a+b*c~d/é"], "c")
    df_values = evaluate_sql(spark, got, "c")
    from pyspark.sql import functions as F

    from .helpers import one_column

    df = one_column(spark, df_values)
    enc = [r[0] for r in df.orderBy("_row").select(percent_encode(F.col("c"))).collect()]
    assert enc == ["12%203", "a%2Bb%2Ac~d%2F%C3%A9"]
