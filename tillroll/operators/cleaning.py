"""The cleaning job: raw log -> parsed -> normalised -> filtered -> clean rows.

Each stage is a projection or a filter over the previous one, so Catalyst
fuses the first three into one scan-side stage.  The only shuffle is the
final deduplication, which hashes on all eight clean columns: a hot row_id
(such as the placeholder 0) is spread by the other seven columns.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG, CleaningConfig
from tillroll.functions.parsing import (
    clean_tier_text,
    day_text,
    lenient_double,
    lenient_int,
    parse_mixed_date,
    repair_typos,
)
from tillroll.functions.rules import RULE_NAMES, rule_flags, rules_pass
from tillroll.sources.tables import ORDER_COLUMNS

# Columns of the clean table, in order.
CLEAN_COLUMNS = (
    "row_id",
    "date",
    "customer_segment_raw",
    "order_amount_old",
    "cost",
    "is_return",
    "payment_method",
    "hour_of_day",
)

PARSED_COLUMNS = (
    "row_id",
    "parsed_dt",
    "customer_segment_raw",
    "order_amount_old",
    "cost",
    "is_return",
    "payment_method",
    "hour_of_day",
)

NORMALISED_COLUMNS = ("row_id", "parsed_dt", "date") + CLEAN_COLUMNS[2:]


def parsed_exprs() -> list:
    """Typed expressions over the raw columns, in PARSED_COLUMNS order."""
    return [
        F.col("row_id").cast("bigint"),
        parse_mixed_date("date"),
        clean_tier_text("customer_segment"),
        lenient_double("order_amount_old"),
        lenient_double("cost"),
        lenient_int("is_return"),
        F.col("payment_method").cast("string"),
        lenient_int("hour_of_day"),
    ]


def silver_parsed(raw: DataFrame) -> DataFrame:
    """Type every raw row; unreadable values become NULL, no row is dropped."""
    return raw.select(*[e.alias(n) for n, e in zip(PARSED_COLUMNS, parsed_exprs())])


def silver_normalised(
    parsed: DataFrame, cfg: CleaningConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add the dd-MM-yyyy day text, repair tier typos, null out bad return flags."""
    return parsed.select(
        "row_id",
        "parsed_dt",
        day_text("parsed_dt").alias("date"),
        repair_typos("customer_segment_raw", cfg.typos).alias("customer_segment_raw"),
        "order_amount_old",
        "cost",
        F.when(F.col("is_return").isin(*cfg.return_flag_values), F.col("is_return"))
        .alias("is_return"),
        "payment_method",
        "hour_of_day",
    )


def silver_filtered(
    normalised: DataFrame, cfg: CleaningConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Keep rows passing every validation rule; repeats are kept."""
    return normalised.filter(rules_pass(cfg))


def dedupe_clean(filtered: DataFrame) -> DataFrame:
    """One row per distinct eight-column row, NULLs equal."""
    return filtered.select(*CLEAN_COLUMNS).distinct()


def equal_rows_together(rows: DataFrame, cols=CLEAN_COLUMNS) -> DataFrame:
    """Shuffle rows by `cols` before they are grouped by them.

    Nearly all rows are distinct.  Grouped where they are read, each reading task
    would keep its whole part of the log in one hash table, without making it smaller.
    """
    return rows.repartition(*cols)


def normalise(raw: DataFrame, cfg: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw rows straight to silver_normalised."""
    return silver_normalised(silver_parsed(raw), cfg)


def clean_rows(raw: DataFrame, cfg: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw rows to the deduplicated clean rows, as a lazy DataFrame.

    Equal to dedupe_clean(silver_filtered(...)), but each row is parsed once.
    A filter before the deduplication would be pushed into the scan and
    evaluate every parse expression a second time beside the projection.
    Whether a row passes the rules is a function of its eight clean columns,
    so the rows are grouped first and each group is kept if it passes; a
    filter on an aggregate result stays above it.
    """
    return (
        equal_rows_together(normalise(raw, cfg))
        .groupBy(*CLEAN_COLUMNS)
        .agg(F.bool_and(rules_pass(cfg)).alias("_passes"))
        .where(F.col("_passes"))
        .select(*CLEAN_COLUMNS)
    )


def rejected_rows(raw: DataFrame, cfg: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw rows failing at least one rule, exactly as stored, with a flag per rule.

    Together with silver_filtered this splits the raw rows in two.  The typed
    values ride in a struct beside the untouched raw columns, so the rules see
    the same values as the filter without a second scan.
    """
    typed = F.struct(*[e.alias(n) for n, e in zip(PARSED_COLUMNS, parsed_exprs())])
    flags = rule_flags(cfg, prefix="_typed.")
    return (
        raw.select(*ORDER_COLUMNS, typed.alias("_typed"))
        .select(*ORDER_COLUMNS, *[flags[n].alias(n) for n in RULE_NAMES])
        .filter(reduce(operator.or_, [F.col(n) for n in RULE_NAMES]))
    )


# Reference SQL (DuckDB dialect) over a `txn_log` table, used by the tests as
# an independent statement of each stage.
_BLANKS_SQL = "' ' || chr(9) || chr(160)"
_NUMBER_SQL = (
    r"'[ \t]*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|(?i:nan|inf|infinity))[ \t]*'"
)


def _double_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_NUMBER_SQL}) THEN TRY_CAST({c} AS DOUBLE) END"


def _int_sql(c: str) -> str:
    return f"TRY_CAST(round({_double_sql(c)}) AS INTEGER)"


def silver_parsed_sql(source: str = "txn_log", keep: tuple[str, ...] = ()) -> str:
    """The parse stage over `source`, carrying the extra columns `keep` in front."""
    extra = "".join(f"{c}, " for c in keep)
    return f"""
SELECT
  {extra}row_id,
  CAST(COALESCE(
    CASE WHEN regexp_full_match(d, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
         THEN try_strptime(d, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(d, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')
         THEN try_strptime(d, '%d-%m-%Y') END) AS DATE) AS parsed_dt,
  lower(trim(customer_segment, {_BLANKS_SQL})) AS customer_segment_raw,
  {_double_sql("order_amount_old")} AS order_amount_old,
  {_double_sql("cost")} AS cost,
  {_int_sql("is_return")} AS is_return,
  payment_method,
  {_int_sql("hour_of_day")} AS hour_of_day
FROM (SELECT *, trim(replace(date, '.', '-'), {_BLANKS_SQL}) AS d FROM {source})
"""


def silver_normalised_sql(source: str = "txn_log", keep: tuple[str, ...] = ()) -> str:
    """The normalise stage over `source`, carrying the extra columns `keep` in front."""
    extra = "".join(f"{c}, " for c in keep)
    return f"""
SELECT
  {extra}row_id,
  parsed_dt,
  strftime(parsed_dt, '%d-%m-%Y') AS date,
  CASE regexp_replace(customer_segment_raw, '^([a-z]*)[^a-z]', '\\1')
    WHEN 'standrad' THEN 'standard'
    WHEN 'premuim' THEN 'premium'
    WHEN 'platnum' THEN 'platinum'
    ELSE customer_segment_raw END AS customer_segment_raw,
  order_amount_old,
  cost,
  CASE WHEN is_return IN (0, 1) THEN is_return END AS is_return,
  payment_method,
  hour_of_day
FROM ({silver_parsed_sql(source, keep)})
"""


SILVER_PARSED_SQL = silver_parsed_sql()
SILVER_NORMALISED_SQL = silver_normalised_sql()

SILVER_FILTERED_SQL = f"""
SELECT * FROM ({SILVER_NORMALISED_SQL})
WHERE parsed_dt IS NOT NULL
  AND order_amount_old >= 5.0
  AND cost > 0
  AND is_return IS NOT NULL
  AND hour_of_day BETWEEN 0 AND 23
"""

CLEAN_TABLE_SQL = f"""
SELECT DISTINCT row_id, date, customer_segment_raw, order_amount_old, cost,
       is_return, payment_method, hour_of_day
FROM ({SILVER_FILTERED_SQL})
"""


# Single-step operators, for composing custom pipelines with df.transform.
# silver_parsed and silver_normalised apply the same expressions in one
# projection each.

def parse_mixed_dates(df: DataFrame, col: str = "date", out: str = "parsed_dt") -> DataFrame:
    """Add `out`: the day text of `col` read year-first or day-first, else NULL."""
    return df.withColumn(out, parse_mixed_date(col))


def standardise_text(df: DataFrame, col: str = "customer_segment", out: str = "customer_segment_raw") -> DataFrame:
    """Add `out`: `col` with outer blanks removed and lower-cased."""
    return df.withColumn(out, clean_tier_text(col))


def safe_cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns leniently: 'double' reads decimal text, 'int' rounds it; failures are NULL."""
    casts = {"double": lenient_double, "int": lenient_int}
    return df.withColumns({c: casts[t](c) for c, t in types.items()})


def format_dates(df: DataFrame, col: str = "parsed_dt", out: str = "date") -> DataFrame:
    """Add `out`: the DATE `col` as zero-padded dd-MM-yyyy text."""
    return df.withColumn(out, day_text(col))


def repair_category_typos(
    df: DataFrame, col: str = "customer_segment_raw", mapping: dict[str, str] | None = None
) -> DataFrame:
    """Replace values of `col` whose lookup key is a known typo by their canonical tier."""
    typos = DEFAULT_CONFIG.typos if mapping is None else mapping
    return df.withColumn(col, repair_typos(col, typos))


def null_out_of_domain(df: DataFrame, col: str, allowed) -> DataFrame:
    """Set `col` to NULL where it is not one of `allowed`."""
    return df.withColumn(col, F.when(F.col(col).isin(*allowed), F.col(col)))
