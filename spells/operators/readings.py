"""Raw string rows to typed readings, and readings to daily extremes.

All functions take and return DataFrames and add no shuffle of their own
except ``daily_extremes``, whose grouping is combined map-side before the
exchange (about 144 ten-minute readings shrink to one row per station day).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spells.functions.parsing import parse_reading_time, parse_temperature, station_code

READING_COLUMNS = ("station", "ts", "date", "tx", "tn")
DAY_COLUMNS = ("station", "date", "daily_max", "daily_min")


def _station_set(stations: Iterable[str] | str | None) -> list[str] | None:
    if stations is None:
        return None
    return [stations] if isinstance(stations, str) else list(stations)


def station_filter(raw: DataFrame, stations: Iterable[str] | str, location: str = "location") -> DataFrame:
    """Raw rows whose location, with surrounding spaces removed, equals one of
    ``stations`` exactly (case-sensitive). All columns are kept."""
    codes = _station_set(stations)
    return raw.filter(station_code(location).isin(codes))


def with_reading_time(raw: DataFrame, dtg: str = "dtg") -> DataFrame:
    """Add ``ts`` (timestamp_ntz) and ``date`` parsed from the reading time."""
    ts = parse_reading_time(dtg)
    return raw.withColumn("ts", ts).withColumn("date", F.to_date(F.col("ts")))


def drop_undated(raw: DataFrame, dtg: str = "dtg") -> DataFrame:
    """Rows whose reading time parses; all columns unchanged, repeats kept."""
    return raw.filter(parse_reading_time(dtg).isNotNull())


def clean_readings(
    raw: DataFrame,
    stations: Iterable[str] | str | None = None,
    *,
    location: str = "location",
    dtg: str = "dtg",
    tx: str = "tx_dryb_10",
    tn: str = "tn_dryb_10",
    keep: Iterable[str] = (),
    base_year: int = 2000,
) -> DataFrame:
    """Typed readings: ``station, ts, date, tx, tn`` (plus ``keep`` columns).
    Two-digit years lie in the hundred years from ``base_year``.

    Rows without a station or a parseable time are dropped; rows whose
    temperatures are missing stay. Repeated rows stay repeated.
    """
    codes = _station_set(stations)
    # As an exploded array, each time is parsed once; a plain column would be
    # parsed again for every filter on the time or date.
    ts = F.explode(F.array(parse_reading_time(dtg, base_year)))
    out = raw.select(
        *[F.col(k) for k in keep],
        station_code(location).alias("station"),
        ts.alias("ts"),
        parse_temperature(tx).alias("tx"),
        parse_temperature(tn).alias("tn"),
    ).filter(F.col("station").isNotNull() & F.col("ts").isNotNull())
    if codes is not None:
        out = out.filter(F.col("station").isin(codes))
    return out.select(
        *list(keep), "station", "ts", F.to_date("ts").alias("date"), "tx", "tn"
    )


def daily_extremes(readings: DataFrame, keys: Iterable[str] = ("station",)) -> DataFrame:
    """One row per key and date: the highest ``tx`` and lowest ``tn``.

    Nulls are ignored; a day with only nulls gives nulls. Grouping on
    (key, date) spreads even a dominant station over all reducers.
    """
    keys = list(keys)
    return readings.groupBy(*keys, "date").agg(
        F.max("tx").alias("daily_max"), F.min("tn").alias("daily_min")
    )


def daily_series_sorted(days: DataFrame, key: str = "station") -> DataFrame:
    """Daily rows in (station, date) order with ``day_index``, the 1-based
    position of the date within its station.

    The global order comes from a range-partitioned sort; the position is
    a window over one station's days, which are at most 366 per year.
    """
    w = Window.partitionBy(key).orderBy("date")
    return (
        days.withColumn("day_index", F.row_number().over(w).cast("bigint"))
        .orderBy(key, "date")
    )


def daily_coverage(readings: DataFrame) -> DataFrame:
    """Per station and date: distinct reading times, and how many of them
    carry a ``tx`` and a ``tn``. Repeated readings of one time count once."""
    per_time = readings.groupBy("station", "date", "ts").agg(
        F.max(F.col("tx").isNotNull().cast("int")).alias("has_tx"),
        F.max(F.col("tn").isNotNull().cast("int")).alias("has_tn"),
    )
    return per_time.groupBy("station", "date").agg(
        F.count("*").alias("readings"),
        F.sum("has_tx").cast("bigint").alias("with_tx"),
        F.sum("has_tn").cast("bigint").alias("with_tn"),
    )


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Station times delivered more than once, with the number of distinct
    (tx, tn) versions (a null equals a null) and the spread of ``tx``."""
    versions = readings.groupBy("station", "ts", "tx", "tn").agg(F.count("*").alias("n"))
    return (
        versions.groupBy("station", "ts")
        .agg(
            F.sum("n").cast("bigint").alias("copies"),
            F.count("*").alias("versions"),
            F.min("tx").alias("tx_low"),
            F.max("tx").alias("tx_high"),
        )
        .filter(F.col("copies") >= 2)
        .select(
            "station", "ts", "copies", "versions",
            (F.col("versions") > 1).alias("conflicting"), "tx_low", "tx_high",
        )
    )


def dedup_days(day_rows: DataFrame) -> DataFrame:
    """One row per station and date of a daily archive: the largest
    ``daily_max`` and smallest ``daily_min`` ignoring nulls and NaN, the number
    of input rows, and whether those rows disagree (null equals null, NaN
    equals NaN)."""
    def finite(c: str):
        return F.when(~F.isnan(F.col(c)), F.col(c))

    def differs(c: str):
        # Spark compares NaN equal to NaN, so min != max only for real differences.
        mixed_nulls = (F.count(c) > 0) & (F.count(c) < F.count("*"))
        return F.coalesce(mixed_nulls | (F.max(c) != F.min(c)), F.lit(False))

    return day_rows.groupBy("station", "date").agg(
        F.max(finite("daily_max")).alias("daily_max"),
        F.min(finite("daily_min")).alias("daily_min"),
        F.count("*").alias("copies"),
        (differs("daily_max") | differs("daily_min")).alias("conflicting"),
    )
