"""Configuration of the cleaning rules and KPI parameters.

Every operator takes its constants from a :class:`CleaningConfig` so that a
team can change a floor or a typo without touching the operators.  The
defaults are the rule set of the retail transaction log this library was
built for.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Known tier misspellings and the canonical tier each one repairs to.
DEFAULT_TYPOS: dict[str, str] = {
    "standrad": "standard",
    "premuim": "premium",
    "platnum": "platinum",
}

# Target gross margin per tier.  A tier listed in DEFAULT_MISS_AT_FLOOR
# already misses its target when the margin equals the floor; the others
# miss only below it.
DEFAULT_MARGIN_FLOORS: dict[str, float] = {
    "standard": 0.40,
    "premium": 0.30,
    "platinum": 0.25,
}
DEFAULT_MISS_AT_FLOOR: tuple[str, ...] = ("platinum",)

# Tiers whose GMV counts as high-value.
DEFAULT_HIGH_VALUE_TIERS: tuple[str, ...] = ("premium", "platinum")

# Characters stripped from both ends of text values: space, tab, no-break space.
OUTER_BLANKS = " \t\u00a0"


@dataclass(frozen=True)
class CleaningConfig:
    """Parameters of the parse, repair, validation and KPI steps."""

    typos: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_TYPOS))
    margin_floors: dict[str, float] = field(
        default_factory=lambda: dict(DEFAULT_MARGIN_FLOORS)
    )
    miss_at_floor: tuple[str, ...] = DEFAULT_MISS_AT_FLOOR
    high_value_tiers: tuple[str, ...] = DEFAULT_HIGH_VALUE_TIERS
    min_order_amount: float = 5.0
    min_hour: int = 0
    max_hour: int = 23
    return_flag_values: tuple[int, ...] = (0, 1)

    @property
    def known_tiers(self) -> tuple[str, ...]:
        return tuple(self.margin_floors)


DEFAULT_CONFIG = CleaningConfig()
