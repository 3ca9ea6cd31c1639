"""Small builders of test DataFrames."""

from __future__ import annotations

import datetime as dt



DAY_SCHEMA = "station string, date date, daily_max double, daily_min double"
RAW_SCHEMA = "DTG string, LOCATION string, TX_DRYB_10 string, TN_DRYB_10 string"


def days(spark, start: str, maxima, minima=None, station: str = "260_T_a"):
    """Consecutive days from ``start``; a ``"-"`` maximum leaves the date out."""
    d0 = dt.date.fromisoformat(start)
    minima = minima if minima is not None else [0.0] * len(maxima)
    rows = []
    for i, (hi, lo) in enumerate(zip(maxima, minima)):
        if hi == "-":
            continue
        rows.append((station, d0 + dt.timedelta(days=i),
                     None if hi is None else float(hi), None if lo is None else float(lo)))
    return spark.createDataFrame(rows, DAY_SCHEMA)


def episode_tuples(df):
    return sorted(
        (r["from_date"].isoformat(), r["to_date"].isoformat(), r["duration"], r["special_days"], r["extreme_temp"])
        for r in df.collect()
    )


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


