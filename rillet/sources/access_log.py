"""Access-log lines: tab-separated ``epoch_ms, phone, flag, ip, client, domain, flow, status``.

Parsing is a projection over the raw ``(line_id, line)`` rows, so it runs inside the scan's
whole-stage code and needs no shuffle. Valid and rejected lines come from the same expressions,
so they always partition the input exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.time import epoch_millis_ts

ACCESS_COLUMNS = ["line_id", "ts", "phone", "flag", "ip", "client", "domain", "flow", "status"]
INTEGER_TEXT = r"^-?[0-9]+\z"
# Milliseconds of the years 1 to 9999; a time outside can't be a timestamp.
MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)
DIGITS_TEXT = r"^[0-9]+\z"


def _fields(line: Column, strip_cr: bool) -> Column:
    if strip_cr:
        line = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    return F.split(line, "\t", -1)


def _is_int(c: Column, cast: str = "bigint") -> Column:
    return c.rlike(INTEGER_TEXT) & c.try_cast(cast).isNotNull()


def with_access_fields(lines: DataFrame) -> DataFrame:
    """Add ``_f`` (the fields after removing one trailing carriage return) and ``_valid``."""
    f = _fields(F.col("line"), strip_cr=True)
    d = lines.withColumn("_f", f)
    f0, f2, f6, f7 = (F.col("_f")[i] for i in (0, 2, 6, 7))
    valid = ((F.size("_f") == 8)
             & _is_int(f0) & f0.try_cast("bigint").between(*MILLIS_RANGE)
             & f2.isin("T", "F")
             & (_is_int(f6) | (f6 == "") | (f6 == "-"))
             & _is_int(f7, "int"))
    return d.withColumn("_valid", F.coalesce(valid, F.lit(False)))


def _typed(d: DataFrame) -> DataFrame:
    f = F.col("_f")
    flow = F.when(f[6].isin("", "-"), F.lit(None).cast("bigint")).otherwise(f[6].try_cast("bigint"))
    return d.select(
        "line_id",
        epoch_millis_ts(f[0].try_cast("bigint")).alias("ts"),
        f[1].alias("phone"), f[2].alias("flag"), f[3].alias("ip"), f[4].alias("client"),
        f[5].alias("domain"), flow.alias("flow"), f[7].cast("int").alias("status"))


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Valid access rows, typed: ``line_id, ts, phone, flag, ip, client, domain, flow, status``.

    A line is valid when, after removing one trailing carriage return, it has exactly 8 tab
    fields; field 0 (epoch ms) and field 7 are integers; field 2 is ``T`` or ``F``; field 6 is an
    integer, empty or ``-`` (the last two give a null flow).
    """
    d = with_access_fields(lines)
    return _typed(d.where("_valid"))


def rejected_access_lines(lines: DataFrame) -> DataFrame:
    """Lines that fail ``parse_access_lines``'s rules, with their ``line_id``: the quarantine."""
    d = with_access_fields(lines)
    return d.where(~F.col("_valid")).select("line_id", "line")



def flow_fields(lines: DataFrame) -> DataFrame:
    """``(line_id, domain, flow)`` of lines counted by the domain-traffic totals.

    These rules are looser than ``parse_access_lines``: split on tabs as is, at least 7 fields,
    field 6 written in digits only and no larger than a 64-bit number; the domain is field 5.
    """
    f = F.split(F.col("line"), "\t", -1)
    d = lines.select("line_id", f.alias("_f"))
    counted = (F.size("_f") >= 7) & F.col("_f")[6].rlike(DIGITS_TEXT) & F.col("_f")[6].try_cast("bigint").isNotNull()
    return d.where(counted).select(
        "line_id", F.col("_f")[5].alias("domain"), F.col("_f")[6].try_cast("bigint").alias("flow"))


def domain_fields(lines: DataFrame) -> DataFrame:
    """``(line_id, flag, domain)`` of lines with at least 6 tab fields."""
    f = F.split(F.col("line"), "\t", -1)
    d = lines.select("line_id", f.alias("_f"))
    return d.where(F.size("_f") >= 6).select(
        "line_id", F.col("_f")[2].alias("flag"), F.col("_f")[5].alias("domain"))
