"""Names that differ by a typing error or two.

Two names within two edits become equal once at most two characters are taken out of
each, whichever the edits were. So each name is listed under all texts that remain when
up to two characters are left out, and only names under a common text are compared. Names
that share a first name or a long part don't meet for that alone, which keeps the
groups small without any limit on them, and no pair is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehealth.functions.exprs import quote

MAX_EDITS = 2


def _shortened(texts: Column) -> Column:
    """Every text of an array with each of its characters left out in turn."""

    def without_one(text: Column) -> Column:
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array())
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    return F.array_distinct(F.flatten(F.transform(texts, without_one)))


def similar_names(df: DataFrame, name: str, member: str) -> DataFrame:
    """All pairs of names at most ``MAX_EDITS`` insertions, removals and replacements of
    characters apart. Names are compared in lower case without white space around
    them; empty ones and NULL are left out.

    Columns: name_a, name_b (the greater one), distance, accounts_a, accounts_b (the
    distinct values of ``member`` with that name).
    """
    text = F.lower(F.regexp_replace(F.col(quote(name)), r"(?U)^\s+|\s+$", ""))
    members = df.select(text.alias("name"), F.col(quote(member)).alias("member")).where("name <> ''").distinct()
    names = members.groupBy("name").agg(F.count("member").alias("accounts"))
    once = _shortened(F.array("name"))
    kept = F.array_union(F.array("name"), F.array_union(once, _shortened(once)))
    listed = names.select("name", F.explode(F.array_distinct(F.transform(kept, lambda t: F.xxhash64(t)))).alias("rest"))
    first, second = listed.withColumnRenamed("name", "name_a"), listed.withColumnRenamed("name", "name_b")
    distance = F.levenshtein("name_a", "name_b", MAX_EDITS)
    pairs = first.join(second, "rest").where("name_a < name_b").select("name_a", "name_b").distinct()
    close = pairs.withColumn("distance", distance).where("distance > 0")
    return (
        close.join(names.select(F.col("name").alias("name_a"), F.col("accounts").alias("accounts_a")), "name_a")
        .join(names.select(F.col("name").alias("name_b"), F.col("accounts").alias("accounts_b")), "name_b")
        .select("name_a", "name_b", "distance", "accounts_a", "accounts_b")
    )
