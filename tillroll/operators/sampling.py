"""Fixed-size random samples per group in one pass.

Rows are ranked by a random key. Spark keeps at most k rows of a group in each
input partition before it shuffles them, so a month that holds a third of all
orders never meets in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(df: DataFrame, by: Sequence[str], k: int, seed: int = 7) -> DataFrame:
    """Exactly min(k, n) rows of each group of `by`, drawn uniformly without replacement."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy("_key"))
    ranked = df.withColumn("_key", F.rand(seed)).withColumn("_rank", rank)
    return ranked.where(F.col("_rank") <= k).drop("_key", "_rank")
