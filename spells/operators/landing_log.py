"""State of landing runs, read from the landing log.

The log is an append-only table of ``started``, ``failed`` and ``done``
events per archive member. Rows come in no order and ``log_id`` says nothing
about time, so every answer is an aggregate per member over event times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Among events logged at the same latest time, done wins over failed and
# failed over started.
STATUS_PRIORITY = {"started": 1, "failed": 2, "done": 3}


def _priority(status: str = "status"):
    out = None
    for name, rank in STATUS_PRIORITY.items():
        out = F.when(F.col(status) == name, rank) if out is None else out.when(F.col(status) == name, rank)
    return out.otherwise(0)


def landing_status(log: DataFrame) -> DataFrame:
    """Per archive and member: month, whether it is landed, attempts,
    failures, and the latest event's status and time."""
    latest = F.max(F.struct(F.col("logged_at").alias("at"), _priority().alias("p"), F.col("status").alias("s")))
    agg = log.groupBy("archive", "member").agg(
        F.max("month").alias("month"),
        F.max(F.col("status") == "done").alias("landed"),
        F.count_if(F.col("status") == "started").alias("attempts"),
        F.count_if(F.col("status") == "failed").alias("failures"),
        latest.alias("_last"),
    )
    return agg.select(
        "archive", "member", "month", "landed", "attempts", "failures",
        F.col("_last.s").alias("last_status"), F.col("_last.at").alias("last_at"),
    )


def restart_pending(log: DataFrame) -> DataFrame:
    """Members started at least once and never done: what a restart must land
    again, with the latest start and whether any attempt failed."""
    agg = log.groupBy("archive", "member").agg(
        F.max("month").alias("month"),
        F.max(F.when(F.col("status") == "started", F.col("logged_at"))).alias("last_started"),
        F.max(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "done").alias("_done"),
    )
    return agg.filter(F.col("last_started").isNotNull() & (F.col("_done") == 0)).select(
        "archive", "member", "month", "last_started", "failed"
    )


def landed_members(log: DataFrame) -> DataFrame:
    """Distinct (archive, member) with a done event."""
    return log.filter(F.col("status") == "done").select("archive", "member").distinct()
