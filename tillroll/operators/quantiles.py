"""Exact and approximate quantiles that never gather a group in one task.

Spark's built-in exact `percentile` keeps every distinct value of a group in
one hash map and merges it in one task.  For a column with millions of
distinct amounts that is one huge task.  `exact_quantiles` instead:

1. counts rows per distinct (group, value): a map-side combined shuffle,
   so a value repeated a billion times is one row;
2. cuts each group's distinct values into `buckets` ranges with a bounded
   approximate quantile sketch;
3. takes running counts inside each bucket (one task per bucket) and adds
   each bucket's offset, computed from the small table of bucket totals;
4. picks the value at the two ranks around q * (n - 1) and interpolates.

The result is exact; only the work split is approximate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir, join_small

_ALL = "_all"


def _group_cols(by: Sequence[str]) -> list[str]:
    return list(by) if by else [_ALL]


def _with_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df if by else df.withColumn(_ALL, F.lit(0))


def exact_quantiles(
    df: DataFrame,
    value: str,
    quantiles: Sequence[float],
    by: Sequence[str] = (),
    buckets: int = 128,
    weight: str | None = None,
    count: str | None = None,
) -> DataFrame:
    """Exact linear-interpolation quantiles of `value`, per group of `by`.

    Output: the `by` columns, `quantile` and `value`, one row per group with
    non-NULL values and per quantile.  The value at q is the one at position
    q * (n - 1) of the sorted values, interpolated between neighbours.  With
    `weight`, each input row stands for that many (whole) values.  With `count`,
    a column of that name holds the group's number of non-NULL values.
    """
    by = list(by)
    keys = _group_cols(by)
    checkpoint_dir(df.sparkSession)
    w = F.lit(1) if weight is None else F.col(weight).cast("bigint")
    data = _with_group(df, by).select(*keys, F.col(value).cast("double").alias("_v"), w.alias("_w"))
    # The histogram is read several times below; materialise it once in the
    # shared checkpoint folder (it has one row per distinct value, not per row).
    hist = (
        data.where(F.col("_v").isNotNull())
        .groupBy(*keys, "_v")
        .agg(F.sum("_w").alias("_c"))
        .checkpoint(eager=True)
    )
    probs = [i / buckets for i in range(1, buckets)]
    splits = hist.groupBy(*keys).agg(
        F.percentile_approx("_v", probs, 10_000).alias("_splits"),
        F.sum("_c").alias("_n"),
    )
    bucketed = join_small(hist, splits, keys).withColumn(
        "_b", F.size(F.filter("_splits", lambda s: s < F.col("_v")))
    )
    within = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bucketed = bucketed.select(
        *keys, "_b", "_v", "_c", "_n", F.sum("_c").over(within).alias("_run")
    )
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        bucketed.groupBy(*keys, "_b")
        .agg(F.sum("_c").alias("_bt"))
        .select(*keys, "_b", F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_off"))
    )
    ranked = join_small(bucketed, offsets, [*keys, "_b"]).select(
        *keys,
        "_v",
        "_n",
        (F.col("_off") + F.col("_run") - F.col("_c")).alias("_start"),
        (F.col("_off") + F.col("_run")).alias("_end"),
    )
    targets = F.array(
        *[
            F.struct(
                F.lit(float(q)).alias("q"),
                F.floor(F.lit(float(q)) * (F.col("_n") - 1)).alias("lo"),
                F.ceil(F.lit(float(q)) * (F.col("_n") - 1)).alias("hi"),
                (F.lit(float(q)) * (F.col("_n") - 1)).alias("pos"),
            )
            for q in quantiles
        ]
    )

    def holds(rank):
        return (F.col("_start") <= rank) & (rank < F.col("_end"))

    hits = ranked.select(
        *keys,
        "_v",
        "_n",
        "_start",
        "_end",
        F.explode(
            F.filter(targets, lambda t: holds(t["lo"]) | holds(t["hi"]))
        ).alias("t"),
    ).select(
        *keys,
        "_n",
        F.col("t.q").alias("quantile"),
        F.col("t.pos").alias("_pos"),
        F.col("t.lo").alias("_lo"),
        F.when(holds(F.col("t.lo")), F.col("_v")).alias("_vlo"),
        F.when(holds(F.col("t.hi")), F.col("_v")).alias("_vhi"),
    )
    out = hits.groupBy(*keys, "quantile").agg(
        F.max("_vlo").alias("_vlo"),
        F.max("_vhi").alias("_vhi"),
        F.first("_pos").alias("_pos"),
        F.first("_lo").alias("_lo"),
        F.first("_n").alias("_n"),
    )
    frac = F.col("_pos") - F.col("_lo")
    value_col = F.when((frac == 0) | (F.col("_vlo") == F.col("_vhi")), F.col("_vlo")).otherwise(
        F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * frac
    )
    counted = [F.col("_n").alias(count)] if count else []
    return out.select(*by, "quantile", value_col.alias("value"), *counted)


def approx_quantiles(
    df: DataFrame,
    value: str,
    quantiles: Sequence[float],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Quantiles with rank error at most n / accuracy, from a bounded sketch."""
    by = list(by)
    keys = _group_cols(by)
    qs = [float(q) for q in quantiles]
    agg = _with_group(df, by).groupBy(*keys).agg(
        F.percentile_approx(F.col(value).cast("double"), qs, accuracy).alias("_vals")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_vals").alias("v"))
    return agg.select(*by, F.explode(pairs).alias("p")).select(
        *by, F.col("p.q").alias("quantile"), F.col("p.v").alias("value")
    )
