"""Preparing a training corpus in stages.

Each stage takes (spark, docs, data_dir), where ``docs`` has the columns of the
``documents`` table, and returns the documents it keeps. ``run`` writes every
stage's result as Parquet and reads it again for the next, so a stage that fails
can be repeated from there.

Documents without an id can't be rejected by their id: the first two stages keep
them. Other columns of ``docs`` stay as they are, whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehealth.llm.decontaminate import find_passages
from tablehealth.llm.mixing import mix_sources
from tablehealth.llm.near_duplicates import near_duplicates
from tablehealth.llm.quality_classifier import quality_scores
from tablehealth.llm.secret_scan import redact_secrets
from tablehealth.llm.selection import one_row_per_id, without_ids
from tablehealth.sources.tables import new_run_dir, table_path

#: Documents that are less likely to be good than this are rejected.
MIN_QUALITY = 0.3


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the classifier, learnt from ``labels``, rejects."""
    scores = quality_scores(docs, _read(spark, data_dir, "labels"))
    return without_ids(docs, scores.where(F.col("quality_score") < MIN_QUALITY).select("doc_id").distinct())


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every class of near-duplicates, the one with the smallest
    id. Texts are told apart by id and text, so several texts under one id are each
    judged by themselves, and rows that repeat both are one document."""
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("text", "doc_id"))
    keyed = docs.withColumn("__key", key)
    ids = keyed.where("__key is not null").select(F.col("__key").alias("key"), "doc_id").distinct()
    classes = near_duplicates(keyed, "__key").distinct().withColumnRenamed("__key", "key").join(ids, "key").checkpoint()
    kept = classes.groupBy("class_id").agg(F.min(F.struct("doc_id", "key")).alias("first")).select("first.key")
    dropped = classes.select("key").join(kept, "key", "left_anti")
    return one_row_per_id(without_ids(keyed, dropped, "__key"), "__key").drop("__key")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of ``benchmark``."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = find_passages(rows, _read(spark, data_dir, "benchmark"))
    return found.where(F.size("passages") == 0).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the secrets in every text; ``n_chars`` follows the new text."""
    masked = redact_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the mixed corpus."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = _read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage_{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
