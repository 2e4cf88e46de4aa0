"""Time expressions. All of them assume the session time zone is UTC (see ``rillet.session``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of a second-precision timestamp, exactly as the logs write it.
SECOND_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
SECOND_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# Date and time of day in ISO 8601, in UTC.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]00:?00)?\z"
# The one form of times that archives accept.
SECOND_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"
# Hour label of the page-view reports.
HOUR_LABEL_FORMAT = "yyyy-MM-dd HH:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_second_ts(text) -> Column:
    """Timestamp of text written exactly as ``yyyy-MM-dd HH:mm:ss`` and naming a real UTC time.

    Anything else (other separators, missing seconds, impossible dates) gives null.
    """
    t = _col(text)
    return F.when(t.rlike(SECOND_TEXT_PATTERN),
                  F.try_to_timestamp(t, F.lit(SECOND_TEXT_FORMAT)))


def iso_ts(text) -> Column:
    """Timestamp of an ISO-8601 UTC time such as ``2026-03-02T10:11:12Z``; null for any other text."""
    t = _col(text)
    return F.when(t.rlike(ISO_UTC_PATTERN), F.try_to_timestamp(t))


def second_utc_ts(text) -> Column:
    """Timestamp of text written exactly as ``yyyy-MM-ddTHH:mm:ssZ`` and naming a real time; null for any other text."""
    t = _col(text)
    return F.when(t.rlike(SECOND_UTC_PATTERN), F.try_to_timestamp(t))


def epoch_millis_ts(c) -> Column:
    return F.timestamp_millis(_col(c))


def hour_label(ts) -> Column:
    """``yyyy-MM-dd HH:00`` label of a timestamp."""
    return F.date_format(_col(ts), HOUR_LABEL_FORMAT)
