"""Connected components of a graph given as a table of links.

Labels spread along the links, and every round also replaces a label by the
label of its own node, which halves the remaining distance on long chains. Each
round is one aggregate over the links, combined before its shuffle, so a node
with very many links costs one partial row per task; rounds are cut by
checkpoints in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehealth.sources.tables import shared_dir


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row for each linked node with the smallest node of its component.
    Columns: node, component. Links with a NULL end are ignored."""
    shared_dir(links.sparkSession)
    pairs = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    edges = pairs.select(F.explode(F.expr("array(struct(a, b), struct(b as a, a as b))")).alias("e")).select("e.*")
    edges = edges.distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    labels = labels.select("node", F.least("node", "near").alias("component")).checkpoint()
    while True:
        reached = (
            edges.join(labels, edges["b"] == labels["node"])
            .groupBy("a")
            .agg(F.min("component").alias("reached"))
            .select(F.col("a").alias("node"), "reached")
        )
        lower = labels.join(reached, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "reached").alias("middle")
        )
        jump = labels.select(F.col("node").alias("middle"), F.col("component").alias("jumped"))
        after = (
            lower.join(jump, "middle", "left")
            .select("node", "before", F.coalesce(F.least("middle", "jumped"), "middle").alias("component"))
            .checkpoint()
        )
        labels = after.select("node", "component")
        if after.where("component <> before").isEmpty():
            return labels


def linked_groups(df: DataFrame, member: str, link: Column) -> DataFrame:
    """Members connected through shared values of ``link``, in chains of any
    length. Each value links its members to the least one of them, so a value
    that very many share makes no more links than it has members. Columns: the
    member, group_id (the least member of the group), group_size."""
    shared = df.select(F.col(member).alias("member"), link.alias("link")).where("link IS NOT NULL AND member IS NOT NULL")
    shared = shared.distinct()
    least = shared.groupBy("link").agg(F.min("member").alias("least"), F.count("*").alias("n")).where("n > 1")
    links = shared.join(least, "link").where("member <> least").select("member", "least")
    groups = connected_components(links, "member", "least")
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias(member), F.col("component").alias("group_id"), "group_size"
    )
