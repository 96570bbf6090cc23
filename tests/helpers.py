from pyspark.sql import functions as F


def one_column(spark, values, name="c"):
    """A frame with one string column ``name`` and a 1-based ``_row``."""
    rows = [(i + 1, "S1", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"_row long, _site string, `{name}` string")


def evaluate_sql(spark, values, expr):
    """Evaluate a SQL expression over a column ``c`` holding ``values``; results in input order."""
    df = one_column(spark, values)
    return [r[0] for r in df.orderBy("_row").select(F.expr(expr)).collect()]


def sheet(spark, columns, rows, site="S1", start=1):
    """A raw sheet with the given text columns plus landing metadata."""
    data = [(start + i, site) + tuple(r) for i, r in enumerate(rows)]
    schema = "_row long, _site string, " + ", ".join(f"`{c}` string" for c in columns)
    return spark.createDataFrame(data, schema).withColumn("_loaded_at", F.current_timestamp())
