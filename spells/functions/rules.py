"""Episode rules: what makes a day qualify, what makes it special, how many
of each a run needs, and which extreme it reports.

A heatwave and a coldwave are two presets of one ``Rule``; custom rules use
the same operators.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPARISONS = {">=": operator.ge, ">": operator.gt, "<=": operator.le, "<": operator.lt}
_DAY_COLUMNS = ("daily_max", "daily_min")
_EXTREMES = {"max_daily_max": ("max", "daily_max"), "min_daily_min": ("min", "daily_min")}


@dataclass(frozen=True)
class Test:
    """A comparison of one day column with a number, e.g. ``daily_max >= 25``.
    A null value never passes."""

    column: str
    op: str
    value: float

    def __post_init__(self) -> None:
        if self.column not in _DAY_COLUMNS:
            raise ValueError(f"unknown day column {self.column!r}; use one of {_DAY_COLUMNS}")
        if self.op not in _COMPARISONS:
            raise ValueError(f"unknown comparison {self.op!r}; use one of {sorted(_COMPARISONS)}")

    def column_expr(self) -> Column:
        """Boolean column; null when the tested value is null."""
        return _COMPARISONS[self.op](F.col(self.column), F.lit(float(self.value)))

    def holds(self) -> Column:
        """Boolean column, false when the tested value is null."""
        return F.coalesce(self.column_expr(), F.lit(False))


@dataclass(frozen=True)
class Rule:
    """An episode rule.

    ``extreme`` is ``max_daily_max`` (hottest day of the run) or
    ``min_daily_min`` (coldest night of the run).
    """

    name: str
    qualifies: Test
    special: Test
    min_days: int = 5
    min_special: int = 3
    extreme: str = "max_daily_max"
    special_label: str = "Number of special days"
    extreme_label: str = "Extreme temperature"

    def __post_init__(self) -> None:
        if self.extreme not in _EXTREMES:
            raise ValueError(f"unknown extreme {self.extreme!r}; use one of {sorted(_EXTREMES)}")

    def extreme_agg(self, column: str | None = None) -> Column:
        func, col = _EXTREMES[self.extreme]
        c = F.col(column or col)
        return F.max(c) if func == "max" else F.min(c)

    @property
    def extreme_column(self) -> str:
        return _EXTREMES[self.extreme][1]

    @property
    def hottest_first(self) -> bool:
        """True when a larger extreme is more extreme."""
        return _EXTREMES[self.extreme][0] == "max"

    def with_criteria(self, min_days: int, min_special: int) -> "Rule":
        return Rule(self.name, self.qualifies, self.special, min_days, min_special,
                    self.extreme, self.special_label, self.extreme_label)


# Preset thresholds, in degrees Celsius:
#   heatwave: days with daily_max >= 25, of which >= 3 with daily_max >= 30 (tropical), >= 5 days
#   coldwave: days with daily_max < 0, of which >= 3 with daily_min < -10 (high frost), >= 5 days
HEATWAVE = Rule(
    name="heatwave",
    qualifies=Test("daily_max", ">=", 25.0),
    special=Test("daily_max", ">=", 30.0),
    min_days=5,
    min_special=3,
    extreme="max_daily_max",
    special_label="Number of tropical days",
    extreme_label="Max temperature",
)
COLDWAVE = Rule(
    name="coldwave",
    qualifies=Test("daily_max", "<", 0.0),
    special=Test("daily_min", "<", -10.0),
    min_days=5,
    min_special=3,
    extreme="min_daily_min",
    special_label="Number of high frost days",
    extreme_label="Min temperature",
)
PRESETS = (HEATWAVE, COLDWAVE)


def rule_by_name(name: str) -> Rule:
    """The preset called ``name``; raises for any other name."""
    for rule in PRESETS:
        if rule.name == name:
            return rule
    raise ValueError(f"unknown rule {name!r}; use one of {[r.name for r in PRESETS]}")


def rule_from_spec(spec: dict) -> Rule:
    """Build a rule from plain values, e.g. ``{"name": "warm", "qualifies":
    ("daily_max", ">=", 20), "special": ("daily_max", ">=", 28), "min_days": 3,
    "min_special": 1, "extreme": "max_daily_max"}``. Raises on an unknown
    column, comparison or extreme."""
    return Rule(
        name=spec["name"],
        qualifies=Test(*spec["qualifies"]),
        special=Test(*spec["special"]),
        min_days=int(spec.get("min_days", 5)),
        min_special=int(spec.get("min_special", 3)),
        extreme=spec.get("extreme", "max_daily_max"),
    )
