"""The batch job: raw log -> clean_table -> KPI report, quality report, quarantine.

Each entry point writes its result as a table at a caller-given location
(replacing an earlier run) and returns the table read back, so downstream
readers see the written data and not a re-computation of the plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG, CleaningConfig
from tillroll.functions.rules import RULE_NAMES, rule_flags, rules_pass
from tillroll.operators import cleaning as C
from tillroll.operators import kpis as K
from tillroll.operators import recovery as R
from tillroll.operators.profiling import PROFILED_COLUMNS, count_where
from tillroll.session import materialise


def write_table(df: DataFrame, name: str, path: str, partitions: int | None = None) -> DataFrame:
    """Write df as table `name` stored at `path`, replacing any earlier version."""
    spark = df.sparkSession
    out = df if partitions is None else df.coalesce(partitions)
    out.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    # A temp view of this name would hide the table and show an earlier dataset.
    spark.catalog.dropTempView(name)
    spark.catalog.refreshTable(name)
    return spark.read.parquet(path)


def publish_stages(raw: DataFrame, cfg: CleaningConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Expose the three silver stages as temp views, re-runnably."""
    parsed = C.silver_parsed(raw)
    normalised = C.silver_normalised(parsed, cfg)
    filtered = C.silver_filtered(normalised, cfg)
    stages = {
        "silver_parsed": parsed,
        "silver_normalised": normalised,
        "silver_filtered": filtered,
    }
    for name, df in stages.items():
        df.createOrReplaceTempView(name)
    return stages


def build_clean_table(
    raw: DataFrame,
    path: str,
    name: str = "clean_table",
    cfg: CleaningConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Clean and deduplicate the raw log into table `name` at `path`."""
    publish_stages(raw, cfg)
    return write_table(C.clean_rows(raw, cfg), name, path)


def publish_views(raw: DataFrame, cfg: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Publish the stages, clean_table and kpi_1..kpi_10 as temp views; read the KPIs back by SQL.

    For SQL users: every stage and KPI is then queryable by name, and
    re-running replaces the views.
    """
    spark = raw.sparkSession
    publish_stages(raw, cfg)
    clean = C.clean_rows(raw, cfg)
    clean.createOrReplaceTempView("clean_table")
    publish_kpis(spark.table("clean_table"), cfg)
    return spark.sql(" UNION ALL ".join(f"SELECT * FROM kpi_{i}" for i in range(1, 11)))


def publish_kpis(clean: DataFrame, cfg: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Expose kpi_1 .. kpi_10 as temp views and return them stacked.

    The small summary is materialised once and shared by nine of the views.
    """
    summary = K.materialised_summary(clean, cfg)
    parts = {
        "kpi_1": K.kpi_average_order_value(summary),
        "kpi_2": K.kpi_gross_margin(summary),
        "kpi_3": K.kpi_return_rate(summary),
        "kpi_4": K.kpi_median_order_amount(clean),
        "kpi_5": K.kpi_return_rate_by_payment(summary),
        "kpi_6": K.kpi_high_value_gmv_share(summary),
        "kpi_7": K.kpi_below_target_margin_rate(summary),
        "kpi_8": K.kpi_top_gmv_month(summary),
        "kpi_9": K.kpi_latest_mom_gmv_growth(summary),
        "kpi_10": K.kpi_max_payment_share_shift(summary),
    }
    for name, df in parts.items():
        df.createOrReplaceTempView(name)
    return reduce(DataFrame.unionByName, parts.values())


def build_kpi_report(
    raw: DataFrame,
    clean_path: str,
    report_path: str,
    clean_name: str = "clean_table",
    report_name: str = "kpi_report",
    cfg: CleaningConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The whole job: build clean_table, then write the stacked ten-KPI report."""
    clean = build_clean_table(raw, clean_path, clean_name, cfg)
    report = publish_kpis(clean, cfg)
    return write_table(report, report_name, report_path, partitions=1)


def _check(name: str, value, item=None) -> F.Column:
    return F.struct(
        F.lit(name).alias("check"),
        (item if item is not None else F.lit(None)).cast("string").alias("item"),
        value.cast("bigint").alias("value"),
    )


def quality_checks(raw: DataFrame, cfg: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every diagnostic of the cleaning job as (check, item, value) rows.

    Three passes over the log: one global aggregate for the scalar counts, one
    grouping-sets aggregate for the three value frequencies, and the distinct
    count of valid rows.
    """
    typed = F.struct(*[e.alias(n) for n, e in zip(C.PARSED_COLUMNS, C.parsed_exprs())])
    t = raw.select(*PROFILED_COLUMNS, typed.alias("_typed"))
    flags = rule_flags(cfg, prefix="_typed.")
    scalars = t.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[count_where(F.col(c).isNull()).alias(f"null_{c}") for c in PROFILED_COLUMNS],
        count_where(F.col("_typed.parsed_dt").isNull()).alias("date_parse_failures"),
        *[count_where(flags[n]).alias(n) for n in RULE_NAMES],
        F.count(F.when(rules_pass(cfg, prefix="_typed."), F.lit(1))).alias("kept_after_filter"),
    )
    scalar_names = (
        ["total_rows"] + [f"null_{c}" for c in PROFILED_COLUMNS] + ["date_parse_failures"]
        + list(RULE_NAMES) + ["kept_after_filter"]
    )
    scalar_rows = scalars.select(
        F.explode(F.array(*[_check(n, F.col(n)) for n in scalar_names])).alias("r")
    ).select("r.*")

    # The three value frequencies share one pass: grouping sets over the raw
    # tier, the raw method and the repaired tier computed in the same projection.
    from tillroll.functions.parsing import clean_tier_text, repair_typos

    sides = raw.select(
        "customer_segment",
        "payment_method",
        repair_typos(clean_tier_text("customer_segment"), cfg.typos).alias("customer_segment_raw"),
    )
    grouped = sides.groupingSets(
        [["customer_segment"], ["payment_method"], ["customer_segment_raw"]],
        "customer_segment", "payment_method", "customer_segment_raw",
    ).agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("n"))
    # grouping_id bits: customer_segment 4, payment_method 2, customer_segment_raw 1.
    freq = grouped.select(
        F.when(F.col("_gid") == 3, F.lit("segment_raw"))
        .when(F.col("_gid") == 5, F.lit("payment_method"))
        .otherwise(F.lit("segment_normalised")).alias("check"),
        F.when(F.col("_gid") == 3, F.col("customer_segment"))
        .when(F.col("_gid") == 5, F.col("payment_method"))
        .otherwise(F.col("customer_segment_raw")).alias("item"),
        F.col("n").cast("bigint").alias("value"),
    )
    distinct_rows = (
        C.clean_rows(raw, cfg)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.explode(F.array(_check("distinct_rows", F.col("n")))).alias("r"))
        .select("r.*")
    )
    return reduce(DataFrame.unionByName, [scalar_rows, freq, distinct_rows])


def build_quality_report(
    raw: DataFrame, path: str, name: str = "quality_report", cfg: CleaningConfig = DEFAULT_CONFIG
) -> DataFrame:
    return write_table(quality_checks(raw, cfg), name, path)


def quarantine_rejected_rows(
    raw: DataFrame, path: str, name: str = "quarantine", cfg: CleaningConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Write every rejected raw row, with its failed rules, beside clean_table."""
    return write_table(C.rejected_rows(raw, cfg), name, path)


def recover_rejected_rows(
    raw: DataFrame,
    clean: DataFrame,
    recovered_path: str,
    quarantine_path: str,
    recovered_name: str = "recovered_orders",
    quarantine_name: str = "unrecovered_rows",
    cfg: CleaningConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Read rejected rows again; write the recovered orders, and what still fails, as two tables.

    `clean` is the clean table, which stays as it is.  The rejected rows are written
    once on the way, so the log is read and parsed a single time for both tables.
    """
    reread = materialise(R.reread_rejected(raw, cfg), "reread-rows")
    recovered, failing = R.split_recovered(reread, clean, cfg)
    write_table(failing, quarantine_name, quarantine_path)
    return write_table(recovered, recovered_name, recovered_path)
