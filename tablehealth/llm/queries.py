"""The text operators applied to the corpus tables of a data folder.

The functions that take (spark, data_dir) read whole tables and return one row
for each document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehealth.llm import (
    chat_format,
    collocations,
    decontaminate,
    filter_audit,
    language_id,
    mixing,
    near_duplicates,
    personal_data,
    quality_classifier,
    quality_rules,
    repeated_passages,
    secret_scan,
    subword_pieces,
)
from tablehealth.llm.selection import sent_if_small
from tablehealth.sources.tables import table_path


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _fold(column: str, folds: int) -> Column:
    """A fixed split of the rows by the checksum of their id."""
    return F.crc32(F.col(column).cast("string")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document. A quarter of the documents is
    held out: the model never sees their language."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _fold("doc_id", 4) == 2
    model = language_id.fit(docs.where(~held_out))
    found = language_id.predict(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule counts of every document and whether it is kept. Trusted texts
    are all those labelled as good and not toxic."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    good = _read(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id").distinct()
    flagged = docs.join(sent_if_small(good.withColumn("trusted", F.lit(True))), "doc_id", "left")
    ratios = quality_rules.log_ratios(quality_rules.ngram_counts(flagged, "text", "trusted"))
    return quality_rules.judge(docs, "text", ratios).select("doc_id", "verdict.*")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learnt from the labels of four
    fifths of the documents."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _fold("doc_id", 5) == 0
    labels = _read(spark, data_dir, "labels").select("doc_id", "quality").where(~held_out)
    scores = quality_classifier.quality_scores(docs, labels)
    score = F.col("quality_score")
    return scores.select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.3).cast("int").alias("predicted")
    )


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and edits."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, _read(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.inline("passages"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages of at least fifty words that a document shares with another."""
    return repeated_passages.repeated_passages(_read(spark, data_dir, "documents"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates.near_duplicates(_read(spark, data_dir, "documents"))


def _spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("bigint")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts of the known formats, a checksum of
    their spans, and all spans, those found by their randomness included."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs).select("doc_id", "secrets")
    secrets = F.col("secrets")
    known = F.filter(secrets, lambda s: s.kind != "entropy")
    return found.select(
        "doc_id",
        *[_count(secrets, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(_spans(known), 256).alias("base_sha256"),
        _spans(secrets).alias("spans"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document: counts of the known formats, a
    checksum of their spans, and all spans, those found by context included."""
    found = personal_data.personal_spans(_read(spark, data_dir, "documents"))
    spans = F.col("spans")
    known = F.filter(spans, lambda s: s.kind != "context")
    return found.select(
        "doc_id",
        *[_count(spans, kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(_spans(known), 256).alias("base_sha256"),
        _spans(spans).alias("spans"),
    )


def formatted_conversations(messages: DataFrame) -> DataFrame:
    """Digests of every conversation of ``messages`` (conv_id, turn, role,
    text), formatted as training text and read back from it."""
    rows = messages.select("conv_id", "turn", "role", "text")
    return chat_format.conversation_digests(chat_format.format_messages(chat_format.text_parts(rows)))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "source")
    mix = F.col("mix")
    return mixing.plan_mix(docs).select(
        "doc_id", mix["size"].alias("size"), "mix.source_size", "mix.target", (mix["size"] * mix["copies"]).alias("taken")
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of every language whose words belong together, best first."""
    return collocations.collocations(_read(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of every document's ids under a SentencePiece model, and of the
    text that the ids stand for. The model is ``piece_bpe_32k.model`` in the folder
    that TOKENIZER_DIR names, unless a path is given."""
    model = subword_pieces.read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    tokens = subword_pieces.decode_ids(subword_pieces.encode_texts(docs, model), model)
    ids = F.col("token_ids")
    return tokens.select(
        "doc_id",
        F.size(ids).cast("bigint").alias("n_tokens"),
        F.sha2(subword_pieces.packed_ids(ids), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from the documents of each language, in every order."""
    return filter_audit.audit_filters(spark, table_path(data_dir, "documents"), _read(spark, data_dir, "labels"))
