"""Episodes at hundreds of temperature limits at once.

As the limit of a rule is relaxed, more days qualify: runs only grow and join,
and an episode never stops being one. So the runs at all limits are nested, and
one pass over a station's days, in the order in which they begin to qualify,
yields the episodes at every limit. No day is copied for each limit.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spells.functions.rules import COLDWAVE, HEATWAVE, Rule, Test

#: Lowest and highest limit of each rule, in tenths of a degree.
LIMITS = {HEATWAVE: (200, 400), COLDWAVE: (-200, 50)}
LIMIT_SCHEMA = "station string, rule string, limit_tenths int, episodes long, episode_days long, longest long"


def _first_step(test: Test, offset: int) -> Column:
    """The step at which a test against limit plus offset (in tenths) begins to
    hold. Steps count up as the limit is relaxed: they are the limit itself for
    a test for lower values, and its negative for one for higher values."""
    value = F.col(test.column)
    near = F.floor(value * 10)
    # The highest tenth that isn't above the value, compared as doubles.
    tenths = F.when((near + 1) / F.lit(10.0) <= value, near + 1).when(near / F.lit(10.0) > value, near - 1).otherwise(near)
    if test.op == ">=":
        return offset - tenths
    if test.op == "<":
        return tenths + 1 - offset
    raise ValueError(f"a moving limit needs a test with >= or <, not {test.op!r}")


def _counter(limits: Mapping[Rule, tuple[int, int]]) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    by_name = {rule.name: (rule, bounds) for rule, bounds in limits.items()}

    def count(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
        rule, (low, high) = by_name[key[1]]
        sign = -1 if rule.qualifies.op == ">=" else 1
        first, last = sorted((sign * low, sign * high))
        place = (days["day"] - days["day"].min() + 1).to_numpy()
        size = int(place.max()) + 2
        begins = np.maximum(days["qualifies"].to_numpy(), first)
        severe = np.maximum(days["special"].fillna(last + 1).to_numpy().astype(np.int64), begins)  # only days of a run can be special
        steps, places = np.concatenate([begins, severe]), np.concatenate([place, place])
        is_special = np.repeat([False, True], len(place))
        order = np.lexsort((is_special, steps))
        order = order[steps[order] <= last]
        run = list(range(size))  # leads to the first day of the run that a day is in
        length, special = [0] * size, [0] * size
        episodes = covered = longest = 0
        table = np.zeros((last - first + 1, 3), dtype=np.int64)

        def run_of(day: int) -> int:
            while run[day] != day:
                run[day] = day = run[run[day]]
            return day

        def is_episode(at: int) -> bool:
            return length[at] >= rule.min_days and special[at] >= rule.min_special

        for step, day, marks in zip(steps[order].tolist(), places[order].tolist(), is_special[order].tolist()):
            parts = [run_of(day)] if marks else [run_of(d) for d in (day - 1, day, day + 1) if d == day or length[run_of(d)]]
            for part in parts:
                if is_episode(part):
                    episodes, covered = episodes - 1, covered - length[part]
            head = parts[0]
            if marks:
                special[head] += 1
            else:
                length[day] = 1
                for part in parts[1:]:
                    run[part] = head
                    length[head] += length[part]
                    special[head] += special[part]
            if is_episode(head):
                episodes, covered, longest = episodes + 1, covered + length[head], max(longest, length[head])
            table[step - first] = episodes, covered, longest
        # Steps at which nothing changes are like the one before.
        changed = np.zeros(len(table), dtype=np.int64)
        at = np.unique(steps[order] - first)
        changed[at] = at
        table = table[np.maximum.accumulate(changed)]
        found = np.flatnonzero(table[:, 0])
        return pd.DataFrame({
            "station": key[0], "rule": rule.name, "limit_tenths": sign * (found + first), "episodes": table[found, 0],
            "episode_days": table[found, 1], "longest": table[found, 2],
        })

    return count


def episode_limits(days: DataFrame, limits: Mapping[Rule, tuple[int, int]] = LIMITS) -> DataFrame:
    """Per station, rule and limit with at least one episode: how many there
    are, their days together and the longest. The limit takes every tenth of a
    degree between the given ones; the test for special days keeps its distance
    from it. A group holds one station's days, at most 366 a year, which must
    be one row a date."""
    tests = F.array(*(
        F.struct(
            F.lit(rule.name).alias("rule"), _first_step(rule.qualifies, 0).alias("qualifies"),
            _first_step(rule.special, round(10 * (rule.special.value - rule.qualifies.value))).alias("special"),
        ) for rule in limits
    ))
    tagged = days.select("station", F.unix_date("date").alias("day"), F.inline(tests)).filter("qualifies is not null")
    return tagged.groupBy("station", "rule").applyInPandas(_counter(limits), LIMIT_SCHEMA)
