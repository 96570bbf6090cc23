import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from sheetqc.operators.cleaning import number_rows


def test_number_rows_matches_a_window_rank(spark):
    rnd = random.Random(7)
    ids = rnd.sample(range(1, 50_000), 3000)
    # One hot site holding most rows, plus a few small ones.
    rows = [(i, "HOT" if rnd.random() < 0.7 else f"S{rnd.randint(1, 9)}") for i in ids]
    df = spark.createDataFrame(rows, "_row long, _site string")
    got = number_rows(df, bucket_rows=257).select("_row", "pos")
    brute = df.select("_row", F.row_number().over(Window.partitionBy("_site").orderBy("_row")).alias("pos"))
    assert got.exceptAll(brute).count() == 0
    assert brute.exceptAll(got).count() == 0
