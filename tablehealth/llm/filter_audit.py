"""How the filters of a corpus interact: what each one removes in every order.

A text that fails several filters is removed by whichever comes first, so the worth
of a filter depends on its place. The audit counts, for each part of the corpus, the
texts by the set of filters that they fail, and derives all orders from these counts.

The corpus is read as a stream of micro-batches, everything present and then stop. One
filter needs more than the text itself: a text is a copy if a smaller id has the same.
A state keyed by text keeps the smallest id seen so far with the filters it fails. Every
text is counted as a copy at first, and the one with the smallest id is put right; when a
later batch brings a smaller id, the earlier correction is retracted. So the counts
are right after every batch, whatever the order in which ids arrive.

State and counts are kept per batch and committed once: a stopped audit goes on where it
was, and one with new files reads only those. Copies are combined before they are
shuffled, so a text that a third of all rows share makes one row for each task.

Defined results: a NULL text is an empty one. Documents without a language are the part
``''``. Documents without an id count as the last ones; of several rows with the same
text and the smallest id, one is no copy. Documents without a label are neither good nor
toxic. A corpus without documents has no parts. Other columns are not read.
"""

from __future__ import annotations

import math
import os
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablehealth.functions.exprs import quote
from tablehealth.llm.textarrays import bound_batches, repeated, span_sums, text_blocks
from tablehealth.sources.tables import is_folder, new_run_dir, shared_dir
from tablehealth.streaming.batches import BatchTable

#: A: few words. B: few different words. C: many capitals. D: symbols. E: a copy.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PCT = 50
MAX_CAPITALS_PCT = 3
SYMBOLS = b"#$%&*|"
COPY = 1 << FILTERS.index("E")
#: The corpus is read in about this many micro-batches, so reading the state again for
#: each of them stays a small part of the work at any size.
BATCHES = 4

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True
_STATE = "k1 bigint, k2 bigint, id bigint, part string, failed int, good boolean, toxic boolean"
_COUNTS = "part string, failed int, good boolean, toxic boolean, n bigint"
_CELL = ["part", "failed", "good", "toxic"]


def failed_filters(texts: pa.Array) -> pa.Array:
    """The filters that each text fails by itself, one bit each."""
    parts = []
    for block in text_blocks(texts):
        _, _, firsts = block.words()
        words = np.diff(firsts)
        _, later = repeated(block.word_hashes(), np.repeat(np.arange(block.size), words))
        capitals = block.count((block.data >= ord("A")) & (block.data <= ord("Z")))
        characters = block.count((block.data & 0xC0) != 0x80)
        rules = [
            words < MIN_WORDS,
            100 * (words - span_sums(later, firsts)) < MIN_DISTINCT_PCT * words,
            100 * capitals > MAX_CAPITALS_PCT * characters,
            block.count(_IS_SYMBOL[block.data]) > 0,
        ]
        parts.append(sum(rule.astype(np.int32) << bit for bit, rule in enumerate(rules)))
    return pa.array(np.concatenate(parts or [np.zeros(0, np.int32)]), pa.int32())


def _first_ids(rows: DataFrame) -> DataFrame:
    """The row with the smallest id of every text."""
    least = F.min(F.struct("id", *_CELL)).alias("least")
    return rows.groupBy("k1", "k2").agg(least).select("k1", "k2", "least.*")


def _sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_CELL).agg(F.sum("n").alias("n"))


def _counted(rows: DataFrame, copy: bool, n: int) -> DataFrame:
    """``rows`` as changes of the counts, as copies or not."""
    failed = F.col("failed").bitwiseOR(COPY) if copy else F.col("failed")
    return rows.select("part", failed.alias("failed"), "good", "toxic", F.lit(n).cast("bigint").alias("n"))


def _changes(rows: DataFrame, state: BatchTable) -> tuple[DataFrame, DataFrame]:
    """What a batch changes: the texts with a new smallest id, and the counts."""
    first = _first_ids(rows)
    if not state.folders():
        lowered, replaced = first, None
    else:
        known = state.read().select("k1", "k2", F.struct("id", *_CELL).alias("known"))
        both = first.join(known, ["k1", "k2"], "left").where("known is null or id < known.id").checkpoint()
        lowered, replaced = both.drop("known"), both.where("known is not null").select("known.*")
    counts = _counted(rows, True, 1).union(_counted(lowered, True, -1)).union(_counted(lowered, False, 1))
    if replaced is not None:
        counts = counts.union(_counted(replaced, False, -1)).union(_counted(replaced, True, 1))
    return lowered, _sums(counts)


def count_failures(stream: DataFrame, labels: DataFrame, out_dir: str, id_column: str = "doc_id") -> DataFrame:
    """Read a stream of documents (id, text, lang) to its end and count them by part, the
    filters they fail, and their ``labels`` (id, quality, toxic). Called again with
    the same ``out_dir``, it goes on with what is new."""
    spark = stream.sparkSession
    shared_dir(spark)
    bound_batches(spark)
    state = BatchTable(spark, os.path.join(out_dir, "texts"), _STATE, _first_ids)
    counts = BatchTable(spark, os.path.join(out_dir, "counts"), _COUNTS, _sums)
    flags = labels.groupBy(F.col(quote(id_column)).alias("label_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stream.select(
        F.xxhash64(text).alias("k1"),
        F.xxhash64(F.lit(1), text).alias("k2"),
        F.coalesce(F.col(quote(id_column)).cast("bigint"), F.lit((1 << 63) - 1)).alias("id"),
        F.coalesce("lang", F.lit("")).alias("part"),
        F.arrow_udf(failed_filters, "int")("text").alias("failed"),
    )

    def save(batch: DataFrame, batch_id: int) -> None:
        if state.has(batch_id):
            return
        known = [F.coalesce(flag, F.lit(False)).alias(flag) for flag in ("good", "toxic")]
        joined = batch.join(flags, F.col("id") == F.col("label_id"), "left")
        lowered, changes = _changes(joined.select("k1", "k2", "id", "part", "failed", *known).checkpoint(), state)
        # The state comes last: while it lacks the batch, a replay finds it as it was.
        counts.add(changes, batch_id)
        state.add(lowered, batch_id)

    writer = rows.writeStream.foreachBatch(save).trigger(availableNow=True)
    writer.option("checkpointLocation", os.path.join(out_dir, "checkpoint")).start().awaitTermination()
    return counts.read() if counts.folders() else spark.createDataFrame([], _COUNTS)


def filter_orders(counts: DataFrame) -> DataFrame:
    """What every filter does at its place in every order of the filters, from the
    counts of ``count_failures``. One row per part, filter_order and step, with the
    number of texts: kept after the step and removed by it; redundant, failing its
    filter but removed before; unique_fails, failing no other filter; good_lost and
    toxic_lost among the removed; and shapley, what the filter removes in all orders."""
    orders = ",".join(map("".join, permutations(FILTERS)))
    names = f"array({', '.join(map(repr, FILTERS))})"
    cells = counts.select("*", F.expr(f"filter({names}, (name, bit) -> getbit(failed, bit) = 1)").alias("fails"))
    ordered = cells.select("*", F.explode(F.split(F.lit(orders), ",")).alias("filter_order")).withColumn(
        "removed_at", F.expr("array_min(transform(fails, name -> instr(filter_order, name)))")
    )
    steps = ordered.select("*", F.posexplode(F.split("filter_order", "(?<=.)(?=.)")).alias("place", "filter"))
    steps = steps.withColumn("step", F.col("place") + 1)
    measures = {
        "kept": "removed_at is null or removed_at > step",
        "removed": "removed_at = step",
        "redundant": "removed_at < step and array_contains(fails, filter)",
        "unique_fails": "size(fails) = 1 and fails[0] = filter",
        "good_lost": "removed_at = step and good",
        "toxic_lost": "removed_at = step and toxic",
    }
    sums = [F.expr(f"sum(if({rule}, n, 0))").alias(name) for name, rule in measures.items()]
    found = steps.groupBy("part", "filter_order", "step", "filter").agg(*sums)
    shapley = F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley")
    return found.select("part", "filter_order", "step", *measures, shapley)


def read_documents(spark: SparkSession, path: str, batches: int = BATCHES) -> DataFrame:
    """A table of documents, a folder of files or a single file, as a stream of about
    ``batches`` micro-batches."""
    table = spark.read.parquet(path)
    files = max(1, math.ceil(len(table.inputFiles()) / batches))
    reader = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", files)
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path)
    return reader.option("pathGlobFilter", name).parquet(folder)


def audit_filters(spark: SparkSession, path: str, labels: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The audit of all documents at ``path``. With an ``out_dir`` it goes on there."""
    folder = out_dir or new_run_dir(spark, "filter_audit")
    return filter_orders(count_failures(read_documents(spark, path), labels, folder))
