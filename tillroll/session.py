"""Session helpers: the shared checkpoint folder, written tables, and joins with side tables."""

from __future__ import annotations

import os
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session.

    Uses the folder set on the SparkContext, else `spark.checkpoint.dir`.  If
    neither is set, a folder inside the session's warehouse is used; on a cluster
    the warehouse must then be shared storage.
    """
    path = spark.sparkContext.getCheckpointDir()
    if path:
        return path
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_tillroll_checkpoints")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), *parts)


def materialise(df: DataFrame, *parts: str) -> DataFrame:
    """Write df as parquet under the shared checkpoint folder and read it back.

    Like checkpoint(), this cuts lineage and survives lost executors.  It
    also resets the optimizer's size estimate to the written file size:
    a checkpoint keeps the estimate of the plan it replaced, and in loops
    that join a table with itself that estimate grows without bound.
    """
    path = work_path(df.sparkSession, "materialised", *parts, uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def join_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join an aggregated side table on columns that both have, NULL keys equal.

    The side table is written first, so that Spark knows its size in bytes and
    broadcasts it only below its own threshold.
    """
    side = materialise(small, "side-tables")
    if not on:
        return big.crossJoin(side)  # without keys the side table is a single row
    names = {c: f"_side_{c}" for c in on}
    side = side.withColumnsRenamed(names)
    equal = reduce(and_, [big[c].eqNullSafe(side[names[c]]) for c in on])
    return big.join(side, equal, how).drop(*names.values())
