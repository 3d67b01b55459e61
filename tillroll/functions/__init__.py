"""Column expressions shared by the operators; all built-in Spark functions."""

from tillroll.functions.formatting import kpi_text, round_half_away
from tillroll.functions.parsing import (
    clean_tier_text,
    day_text,
    lenient_double,
    lenient_int,
    month_key_from_day_text,
    parse_mixed_date,
    repair_typos,
    typo_lookup_key,
)
from tillroll.functions.rules import rule_flags, rules_pass

__all__ = [
    "clean_tier_text",
    "day_text",
    "kpi_text",
    "lenient_double",
    "lenient_int",
    "month_key_from_day_text",
    "parse_mixed_date",
    "repair_typos",
    "round_half_away",
    "rule_flags",
    "rules_pass",
    "typo_lookup_key",
]
