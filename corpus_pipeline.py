"""From raw documents to packed training sequences, in five stages.

Every stage works on all that the one before has kept. What it returns is
written as Parquet and read again, so a lost executor costs at most one stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.decontaminate import remove_items
from linewise.llm.near_copies import similarity_classes
from linewise.llm.packing import pack
from linewise.llm.pii import mask_personal_data
from linewise.llm.quality import learn_rules, score_quality
from linewise.llm.queries import GOOD_FROM
from linewise.session import fresh_dir, table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules, learned from the labels, do not reject."""
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    ensemble = learn_rules(docs.select("doc_id", "text").join(labels, "doc_id").select("text", "quality"))
    return score_quality(docs, ensemble, out="_score").where(F.col("_score") >= GOOD_FROM).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each class of near copies."""
    first = similarity_classes(docs.select("doc_id", "text")).where("doc_id = class_id")
    return docs.join(first.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items; what is mostly benchmark text goes."""
    return remove_items(docs, table(spark, folder, "benchmark"))


def private_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with placeholders for personal data."""
    return mask_personal_data(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 2,048 tokens, as the pieces of documents they hold."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", good_documents),
    ("near copies", distinct_documents),
    ("benchmark", clean_documents),
    ("personal data", private_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
