"""Connected components of records, linked directly or by shared keys.

Records that share a key value (for instance a normalised name) are linked. Instead of
emitting every pair of records that share a key, which is quadratic in a hot key, every
record is linked once to its key's smallest record: a star per key. Each round a record
takes the smallest label among its neighbours, then its label's own label (pointer
jumping), so long chains shrink quickly. The loop ends when no label changes. Both steps
are joins and grouped minima that combine map-side, and labels are checkpointed every
round: lineage stays short and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.session import scratch_root


def edge_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every record of an edge list with the smallest id of its component.

    Edges are undirected; repeated edges, edges to itself and edges with a NULL end are
    harmless. Returns ``id, component`` for each id that occurs in a complete edge.
    """
    scratch_root(edges.sparkSession)
    pairs = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).dropna()
    links = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = links.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("label")).checkpoint()
    while True:
        near = (links.join(labels, links["b"] == labels["id"]).groupBy("a")
                .agg(F.min("label").alias("near")))
        lower = (labels.join(near, labels["id"] == near["a"])
                 .select("id", "label", F.least("label", "near").alias("lower")))
        targets = labels.select(F.col("id").alias("lower"), F.col("label").alias("jump"))
        after = (lower.join(targets, "lower", "left")
                 .select("id", "label", F.least("lower", F.coalesce("jump", "lower")).alias("new"))).checkpoint()
        labels = after.select("id", F.col("new").alias("label"))
        if after.where(F.col("new") != F.col("label")).isEmpty():
            return labels.withColumnRenamed("label", "component")


def connected_components(
    records: DataFrame,
    memberships: DataFrame,
    id_col: str = "id",
    key_col: str = "key",
) -> DataFrame:
    """Label each record with the smallest record id of its component.

    ``records`` holds one row per record id; ``memberships`` one row per (record id, key)
    link, keys being comparable values (NULL keys are ignored). Records that share a key
    are in one component, transitively. Returns ``id, component``.
    """
    member = memberships.select(F.col(id_col).alias("id"), F.col(key_col).alias("key")).where(
        F.col("key").isNotNull())
    heads = member.groupBy("key").agg(F.min("id").alias("head"))
    labels = edge_components(member.join(heads, "key"), "id", "head")
    ids = records.select(F.col(id_col).alias("id")).distinct()
    return ids.join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def component_sizes(components: DataFrame) -> DataFrame:
    """Each record with its component and the component's number of records."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component")
