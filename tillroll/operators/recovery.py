"""Bring back rejected orders whose values can be read by further known spellings."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG, CleaningConfig
from tillroll.functions.parsing import day_text, lenient_double, normalised_day_text, repair_typos, strip_blanks
from tillroll.functions.rules import RULE_NAMES, rule_flags, rules_pass
from tillroll.operators.cleaning import CLEAN_COLUMNS, PARSED_COLUMNS, parsed_exprs
from tillroll.sources.tables import ORDER_COLUMNS

# Return flags written as words, in lower case.
RETURN_WORDS = {"true": 1, "yes": 1, "y": 1, "false": 0, "no": 0, "n": 0}

# Further day forms: what the text looks like, how to rewrite it, and the date pattern to read it by.
DAY_FORMS = (
    (r"^([0-9]{4}/[0-9]{1,2}/[0-9]{1,2})$", "$1", "yyyy/M/d"),
    (r"^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})$", "$1", "M/d/yyyy"),
    (r"^([0-9]{1,2}-[0-9]{1,2}-)([0-9]{2})$", "$120$2", "d-M-yyyy"),
    (r"(?s)^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})T.*$", "$1", "yyyy-M-d"),
)


def reread_date(c: str) -> Column:
    """Slashes with the year or the month first, two-digit years of this century, a time behind the day."""
    text = normalised_day_text(c)
    reads = [
        F.when(text.rlike(shape), F.try_to_date(F.regexp_replace(text, shape, rewrite), pattern))
        for shape, rewrite, pattern in DAY_FORMS
    ]
    return F.coalesce(*reads)


def reread_amount(c: str) -> Column:
    """A leading dollar sign and thousands commas."""
    text = F.regexp_replace(strip_blanks(c), r"^\$", "")
    return lenient_double(F.regexp_replace(text, r",(?=[0-9]{3}(?![0-9]))", ""))


def reread_flag(c: str) -> Column:
    """Yes and no, in words or by their first letter."""
    words = F.create_map(*[F.lit(x) for pair in RETURN_WORDS.items() for x in pair])
    return F.element_at(words, F.lower(strip_blanks(c)))


def reread_rejected(raw: DataFrame, cfg: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """The rows that the cleaning rules reject, read again: raw columns, `_typed`, and a flag per rule.

    Only values that were left NULL are read by the further spellings.
    """
    first = dict(zip(PARSED_COLUMNS, parsed_exprs()))
    first["is_return"] = F.when(first["is_return"].isin(*cfg.return_flag_values), first["is_return"])
    typed = raw.select(*ORDER_COLUMNS, F.struct(*[e.alias(n) for n, e in first.items()]).alias("_first"))
    further = {
        "parsed_dt": reread_date("date"),
        "order_amount_old": reread_amount("order_amount_old"),
        "cost": reread_amount("cost"),
        "is_return": reread_flag("is_return"),
    }
    again = [
        F.coalesce(F.col(f"_first.{n}"), further[n]).alias(n) if n in further else F.col(f"_first.{n}").alias(n)
        for n in PARSED_COLUMNS
    ]
    rejected = typed.where(~rules_pass(cfg, "_first.")).select(*ORDER_COLUMNS, F.struct(*again).alias("_typed"))
    flags = rule_flags(cfg, prefix="_typed.")
    return rejected.select("*", *[flags[n].alias(n) for n in RULE_NAMES])


def split_recovered(
    reread: DataFrame, clean: DataFrame, cfg: CleaningConfig = DEFAULT_CONFIG
) -> tuple[DataFrame, DataFrame]:
    """(recovered orders, rows that still fail) of reread_rejected.

    Recovered orders have the columns of the clean table `clean`, and none of its rows; equal ones
    count once.  Rows that still fail are as stored, with the rules they fail.
    """
    fails = reduce(or_, [F.col(n) for n in RULE_NAMES])
    orders = reread.where(~fails).select("_typed.*").withColumns({
        "date": day_text("parsed_dt"), "customer_segment_raw": repair_typos("customer_segment_raw", cfg.typos),
    })
    orders = orders.select(*CLEAN_COLUMNS).distinct()
    known = clean.select(*[F.col(c).alias(f"_{c}") for c in CLEAN_COLUMNS])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CLEAN_COLUMNS])
    return orders.join(known, same, "left_anti"), reread.where(fails).drop("_typed")
