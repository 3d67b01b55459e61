"""Clusters of clean rows that are probably one order.

Two rows are linked when they share a real row_id (not NULL, not the
placeholder 0) or have equal content.  Clusters are the connected
components.  Rather than emit every pair of rows within a shared id, the
graph is kept bipartite: one node per distinct content, one per id, and an
edge per distinct (content, id).  Components come from min-label
propagation between the two sides plus pointer jumping, which needs about
log(diameter) rounds; each round's labels are written to the shared
folder and read back, so lineage stays short, a lost executor costs one
round, and size estimates restart from the real data every round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import CLEAN_COLUMNS
from tillroll.session import materialise

# Columns that make two rows the same content.
CONTENT_COLUMNS = (
    "date",
    "customer_segment_raw",
    "order_amount_old",
    "cost",
    "hour_of_day",
    "payment_method",
)


def content_key(cols=CONTENT_COLUMNS) -> Column:
    """A 128-bit content fingerprint (two independent 64-bit hashes), NULL-aware."""
    parts = []
    for c in cols:
        parts += [F.col(c), F.col(c).isNull()]
    return F.struct(
        F.xxhash64(*parts).alias("h1"),
        F.xxhash64(F.lit("second-hash"), *parts).alias("h2"),
    )


def connected_labels(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Component label (smallest content node) of every content node.

    edges: (_c, _i) distinct pairs between content nodes and id nodes.
    nodes: (_c) every content node, including those without edges.
    """
    labels = materialise(nodes.select("_c", F.col("_c").alias("_l")), "cluster-labels")
    while True:  # labels only fall, so this ends
        id_label = edges.join(labels, "_c").groupBy("_i").agg(F.min("_l").alias("_il"))
        pulled = edges.join(id_label, "_i").groupBy("_c").agg(F.min("_il").alias("_nl"))
        stepped = labels.join(pulled, "_c", "left").select(
            "_c", F.least("_l", F.coalesce("_nl", "_l")).alias("_l"), F.col("_l").alias("_old")
        )
        # Pointer jumping: take the label of one's label.
        target = stepped.select(F.col("_c").alias("_t"), F.col("_l").alias("_tl"))
        jumped = stepped.join(target, stepped["_l"] == target["_t"], "left").select(
            "_c",
            F.least("_l", F.coalesce("_tl", "_l")).alias("_l"),
            "_old",
        )
        new = jumped.withColumn("_changed", F.col("_l") != F.col("_old")).drop("_old")
        new = materialise(new, "cluster-labels")
        labels = new.select("_c", "_l")
        if new.where("_changed").limit(1).count() == 0:
            return labels


def duplicate_clusters(clean: DataFrame) -> DataFrame:
    """Every clean row with the size of its cluster and the cluster's smallest real id.

    Only ids on several rows can link different contents, so the components are
    sought among their rows alone.  All other contents are clusters by themselves.
    """
    real_id = F.when(F.col("row_id") != 0, F.col("row_id"))
    size = [F.count(F.lit(1)).alias("cluster_size"), F.min("_i").alias("cluster_row_id")]
    rows = materialise(clean.select(*CLEAN_COLUMNS), "cluster-rows")
    rows = rows.select("*", content_key().alias("_c"), real_id.alias("_i"))
    keys = rows.select("_c", "_i")
    shared = keys.where(F.col("_i").isNotNull()).groupBy("_i").count().where(F.col("count") > 1)
    shared = materialise(shared.select("_i"), "cluster-ids")
    edges = materialise(keys.join(shared, "_i", "left_semi").distinct(), "cluster-edges")
    labels = connected_labels(edges, edges.select("_c").distinct())
    linked = labels.join(keys.join(labels, "_c").groupBy("_l").agg(*size), "_l").drop("_l")
    linked = materialise(linked, "cluster-sizes")
    alone = keys.groupBy("_c").agg(*size).where(F.col("cluster_size") > 1).join(linked, "_c", "left_anti")
    several = materialise(alone.unionByName(linked), "cluster-sizes")
    single = F.col("cluster_size").isNull()
    return rows.join(several, "_c", "left").select(
        *CLEAN_COLUMNS,
        F.coalesce("cluster_size", F.lit(1)).cast("bigint").alias("cluster_size"),
        F.when(single, F.col("_i")).otherwise(F.col("cluster_row_id")).alias("cluster_row_id"),
    )
