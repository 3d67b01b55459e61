"""Approximate answers from bounded-memory sketches.

These avoid a full shuffle of distinct values: HyperLogLog++ for distinct
counts, and a frequent-items summary followed by an exact recount of the
few candidates for heavy hitters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.cleaning import CLEAN_COLUMNS


def row_fingerprint(cols) -> Column:
    """A 64-bit hash of a row that tells NULL apart from every value.

    xxhash64 skips NULL inputs, so each column is paired with its NULL flag;
    otherwise (NULL, 'x') and ('x', NULL) would hash alike.
    """
    parts = []
    for c in cols:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts)


def approx_distinct_rows(
    df: DataFrame, cols=CLEAN_COLUMNS, rsd: float = 0.005, keep: Column | None = None
) -> DataFrame:
    """Estimated number of distinct rows over `cols`, NULLs equal, without a shuffle of rows.

    `keep` restricts the count to rows where it is true.  It is applied inside
    the sketch (rows not kept add no hash), not as a filter, so the
    expressions it shares with `cols` are evaluated once per row.
    """
    fp = row_fingerprint(cols)
    if keep is not None:
        fp = F.when(keep, fp)
    return df.agg(F.approx_count_distinct(fp, rsd).cast("bigint").alias("distinct_rows"))


def frequent_values(
    df: DataFrame, col: str, count_name: str, support: float = 0.01, slack: float = 0.1
) -> DataFrame:
    """Values holding at least `support` of the rows, with their exact counts.

    Pass 1 keeps a bounded frequent-items summary per partition (Spark's
    freqItems, at a slightly lower support so no heavy value is missed).  Pass
    2 counts only those candidates, plus NULL, exactly; the candidate list is
    at most 1 / support values, so it is broadcast as an IN list.  Values
    between (1 - slack) * support and support may be reported too.
    """
    threshold = support * (1.0 - slack / 2)
    candidates = df.stat.freqItems([col], support * (1.0 - slack)).first()[0]
    candidates = [c for c in candidates if c is not None]
    keep = F.col(col).isNull()
    if candidates:
        keep = keep | F.col(col).isin(candidates)
    # Rows that are not candidates fall into one extra group, so the
    # grand total comes from the same small aggregate.
    counts = df.groupBy(keep.alias("_candidate"), F.when(keep, F.col(col)).alias(col)).agg(
        F.count(F.lit(1)).alias(count_name)
    )
    total = F.sum(count_name).over(Window.partitionBy())
    return (
        counts.withColumn("_n", total)
        .where(F.col("_candidate") & (F.col(count_name) >= F.col("_n") * F.lit(threshold)))
        .select(col, count_name)
    )
