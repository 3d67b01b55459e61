"""Validation rules of the cleaning step, shared by the filter and diagnostics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG, CleaningConfig

RULE_NAMES = ("bad_date", "bad_amount", "bad_cost", "bad_return_flag", "bad_hour")


def rule_checks(cfg: CleaningConfig = DEFAULT_CONFIG, prefix: str = "") -> dict[str, Column]:
    """Each rule as a predicate over typed columns; NULL means unknown.

    Keys name the flag a failing row gets.  `prefix` addresses the typed
    columns inside a struct, such as '_typed.'.
    """
    def col(name: str) -> Column:
        return F.col(prefix + name)

    return {
        "bad_date": col("parsed_dt").isNotNull(),
        "bad_amount": col("order_amount_old") >= F.lit(cfg.min_order_amount),
        "bad_cost": col("cost") > F.lit(0.0),
        "bad_return_flag": col("is_return").isin(*cfg.return_flag_values),
        "bad_hour": col("hour_of_day").between(cfg.min_hour, cfg.max_hour),
    }


def rule_flags(cfg: CleaningConfig = DEFAULT_CONFIG, prefix: str = "") -> dict[str, Column]:
    """True where a row fails the rule; a NULL input fails."""
    return {
        name: ~F.coalesce(check, F.lit(False))
        for name, check in rule_checks(cfg, prefix).items()
    }


def rules_pass(cfg: CleaningConfig = DEFAULT_CONFIG, prefix: str = "") -> Column:
    """True where a row passes every rule."""
    out = None
    for check in rule_checks(cfg, prefix).values():
        check = F.coalesce(check, F.lit(False))
        out = check if out is None else out & check
    return out
