"""Cleaning configuration read from the tier rule table instead of code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG, CleaningConfig

# A rule table is configuration; refuse to read one beyond this many rows.
MAX_RULE_ROWS = 10_000


def config_from_rules(rules: DataFrame, base: CleaningConfig = DEFAULT_CONFIG) -> CleaningConfig:
    """Build a CleaningConfig from (tier, typos, margin_floor, miss_at_floor, high_value).

    The rule table is a small configuration table; its size is checked before
    it is read into the driver.
    """
    n = rules.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    if n > MAX_RULE_ROWS:
        raise ValueError(f"rule table has {n} rows; at most {MAX_RULE_ROWS} expected")
    typos: dict[str, str] = {}
    floors: dict[str, float] = {}
    at_floor: list[str] = []
    high_value: list[str] = []
    for r in rules.orderBy("tier").collect():
        if r["tier"] is None:
            continue
        for typo in r["typos"] or []:
            typos.setdefault(typo, r["tier"])
        if r["margin_floor"] is not None:
            floors[r["tier"]] = float(r["margin_floor"])
        if r["miss_at_floor"]:
            at_floor.append(r["tier"])
        if r["high_value"]:
            high_value.append(r["tier"])
    return CleaningConfig(
        typos=typos,
        margin_floors=floors,
        miss_at_floor=tuple(at_floor),
        high_value_tiers=tuple(high_value),
        min_order_amount=base.min_order_amount,
        min_hour=base.min_hour,
        max_hour=base.max_hour,
        return_flag_values=base.return_flag_values,
    )
