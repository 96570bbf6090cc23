"""From crawled documents to packed training windows.

Documents without a recognisable language go, then toxic ones, near copies and those that hold a
benchmark item; what is left is packed. Every stage is written before the next one reads it.

All stages but the last return the columns of their documents unchanged, whatever further columns there are.
Rows without ``doc_id`` and rows that repeat one are judged like any other. Texts that are null, empty or
without a letter have no language, so the first stage drops them. Empty tables give no windows; without labels
no document is toxic, and without benchmark items none holds one.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from sheetqc.llm.decontamination import drop_contaminated
from sheetqc.llm.language_id import keep_identified
from sheetqc.llm.minhash import drop_near_duplicates
from sheetqc.llm.packing import TOKENIZER_FILE, pack_documents
from sheetqc.llm.tables import settled
from sheetqc.llm.toxicity import drop_toxic


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the documents with ``lang`` teach; whole texts are read."""
    return keep_identified(docs)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, by a classifier learned from the labels. A score of exactly 0.5 stays."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest ``doc_id``."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in their training windows."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("language", language),
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), name)
    return docs
