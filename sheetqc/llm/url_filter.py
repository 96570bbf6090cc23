"""Allow and block verdicts for URLs: rules first, boosted trees for what no rule covers.

The URLs that rules decide are the labelled examples. Gradient-boosted trees learn from them what
the rules cannot list: length, depth, digits, entropy, parameters and how often a host's suffix is
blocked. Everything runs as DataFrame expressions and Spark's own tree learner.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetqc.llm.tables import settled

RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
TRAINING_ROWS = 20_000  # about as many labelled URLs, chosen by hash, teach the trees
PRIOR_WEIGHT = 20  # URLs of average behaviour that every suffix starts with
TREES, DEPTH = 12, 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SUFFIXES = {
    "top": "substring_index(host, '.', -1)",
    "site": "substring_index(host, '.', -2)",
    "section": "concat(substring_index(host, '.', -1), '/', get(split(path, '/', 3), 1))",
}
LEXICAL = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_labels": "size(split(host, '[.]'))",
    "depth": "length(path) - length(replace(path, '/', ''))",
    "digit_ratio": "length(regexp_replace(url, '[^0-9]', '')) / greatest(length(url), 1)",
    "hyphens": "length(host) - length(replace(host, '-', ''))",
    "parameters": "if(instr(url, '?') = 0, 0, size(split(substring_index(substr(url, instr(url, '?') + 1), '#', 1), '&')))",
    "entropy": """-aggregate(transform(array_distinct(split(url, '')), c -> (length(url) - length(replace(url, c, ''))) / greatest(length(url), 1)),
                  0D, (total, share) -> total + if(share > 0, share * log2(share), 0D))""",
}


def split_url(urls: DataFrame) -> DataFrame:
    """``urls`` with ``host`` and ``path``, both empty for a null ``url`` or one without ``://``."""
    rest = F.expr("if(instr(url, '://') > 0, substr(url, instr(url, '://') + 3), '')")
    part = lambda i: F.coalesce(F.regexp_extract(rest, "^([^/?#]*)([^?#]*)", i), F.lit(""))
    return urls.withColumns({"host": F.translate(part(1), UPPER, LOWER), "path": part(2)})


def matching_rule(rules: dict[str, str]) -> F.Column:
    """(length, rule, verdict) of the longest rule that fits ``host`` and ``path``, or null.

    A rule ``name/start`` fits the host ``name`` and its subdomains where the path begins with
    ``/start``. Of two rules of one length the alphabetically last wins."""
    fits = []
    for rule, verdict in rules.items():
        name, slash, start = rule.partition("/")
        host = (F.col("host") == name) | F.col("host").endswith("." + name)
        found = F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(host & F.col("path").startswith(slash + start), found))
    return F.greatest(*fits, F.lit(None), F.lit(None))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` (``allow`` or
    ``block``) and ``block_probability`` (null where a rule decides) for each row of ``pages``.

    ``pages`` needs ``page_id`` and ``url``; others are not read. A null or malformed URL has an
    empty host and is judged by the trees like any other. Equal URLs get equal verdicts. If the
    rules label no URL, or all alike, the others get that one verdict, ``allow`` if there is none.
    """
    judged = split_url(pages.select("page_id", "url")).withColumn("fit", matching_rule(rules))
    judged = judged.select("page_id", F.coalesce("url", F.lit("")).alias("url"), "host", "path", "fit.rule", "fit.verdict")
    blocked = F.col("verdict") == "block"
    total, blocks = judged.where("verdict is not null").agg(F.count("*"), F.coalesce(F.sum(blocked.cast("long")), F.lit(0))).first()
    if blocks in (0, total):
        only = F.lit("block" if total else "allow") if blocks else F.lit("allow")
        return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", only).alias("verdict"), F.lit(None).cast("double").alias("block_probability"))

    chosen = F.pmod(F.xxhash64("page_id", "url"), F.lit(1 << 30)) < int(min(1.0, training_rows / total) * (1 << 30))
    examples = settled(judged.where("verdict is not null").where(chosen).select("url", "host", "path", blocked.cast("double").alias("label")), "labelled-urls")
    suffixes = {}
    for name, key in SUFFIXES.items():  # no larger than the examples, so safe to broadcast
        counts = examples.groupBy(F.expr(key).alias(name)).agg(F.count("*").alias("n"), F.sum("label").alias("blocked")).where(f"{name} is not null")
        rate = (F.col("blocked") + PRIOR_WEIGHT * blocks / total) / (F.col("n") + PRIOR_WEIGHT)
        suffixes[name] = settled(counts.select(name, rate.alias(f"{name}_rate"), F.log1p("n").alias(f"{name}_size")), "suffixes")
    usual = {f"{name}_rate": blocks / total for name in suffixes} | {f"{name}_size": 0.0 for name in suffixes}
    assembler = VectorAssembler(inputCols=[*LEXICAL, *usual], outputCol="features")

    def described(urls: DataFrame) -> DataFrame:
        urls = urls.withColumns({n: F.coalesce(F.expr(e).cast("double"), F.lit(0.0)) for n, e in LEXICAL.items()} | {n: F.expr(e) for n, e in SUFFIXES.items()})
        for name, table in suffixes.items():
            urls = urls.join(F.broadcast(table), name, "left")
        return assembler.transform(urls.fillna(usual))

    learner = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1)
    trees = learner.fit(settled(described(examples).select("features", "label"), "url-features"))
    scored = trees.transform(described(judged)).withColumn("p", vector_to_array("probability")[1])
    verdict = F.coalesce("verdict", F.when(F.col("p") >= 0.5, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), F.when(F.col("rule").isNull(), F.col("p")).alias("block_probability"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for the URLs of all pages."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
