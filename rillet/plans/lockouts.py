"""Replay logins under an account lockout, to see whom it would stop."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rillet.operators.ordered import prefix_sum, previous_row
from rillet.plans.logins import login_events

# Two failures closer than this lock an account, for so long.
FAILURES_WITHIN_S, LOCKED_S = 2, 900
# Seconds of one user's attempts that are put in order by one task.
ATTEMPT_BUCKET_S = 86_400


class Lockout:
    """Goes through attempts in order and tells what the lock does: a row for attempts with at least one lock."""

    def __init__(self):
        self.user = self.locked_at = self.first_lock = self.failed_at = None
        self.locks = self.blocked = self.blocked_logins = 0

    def eval(self, attempt: Row) -> None:
        self.user, at = attempt["user_id"], attempt["event_time"]
        if self.locked_at is not None and at - self.locked_at < LOCKED_S:
            self.blocked += 1
            self.blocked_logins += attempt["event_type"] == "success"
            return
        failed = attempt["event_type"] == "fail"
        if failed and self.failed_at is not None and at - self.failed_at < FAILURES_WITHIN_S:
            self.locks += 1
            self.locked_at = at
            self.first_lock = self.first_lock or at
            self.failed_at = None
        else:
            self.failed_at = at if failed else None

    def terminate(self) -> Iterator[tuple]:
        if self.locks:
            yield self.user, self.locks, self.blocked, self.blocked_logins, self.first_lock


def lockouts(attempts: DataFrame) -> DataFrame:
    """Per user with a lock: ``locks``, ``blocked`` attempts, ``blocked_logins`` among them and ``first_lock``.

    What happens after a pause as long as a lock doesn't depend on what was before. So a user's attempts are cut at such
    pauses, and the pieces are replayed apart from each other.
    """
    order = ["event_time", "log_id"]
    bucket = F.floor(F.col("event_time") / F.lit(ATTEMPT_BUCKET_S)).cast("long")
    rows = previous_row(attempts.select("user_id", "event_type", *order), ["user_id"], order, ["event_time"], bucket)
    starts = F.coalesce(F.col("event_time") - F.col("prev_event_time") >= LOCKED_S, F.lit(True)).cast("long")
    rows = prefix_sum(rows.withColumn("_starts", starts), ["user_id"], order, "_starts", "_piece", bucket).select("user_id", "event_type", *order, "_piece")
    replay = F.udtf(Lockout, returnType="user_id long, locks long, blocked long, blocked_logins long, first_lock long")
    found = replay(rows.asTable().partitionBy("user_id", "_piece").orderBy(*order))
    return found.groupBy("user_id").agg(*(F.sum(c).alias(c) for c in ("locks", "blocked", "blocked_logins")), F.timestamp_seconds(F.min("first_lock")).alias("first_lock"))


def login_lockout_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many attempts a lockout after two quick failures would stop, and how many real logins it would hit."""
    return lockouts(login_events(spark, base_dir))
