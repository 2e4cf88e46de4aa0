"""Ordered scans per key that stay parallel when one key is huge.

A plain ``Window.partitionBy(key).orderBy(order)`` puts every row of a key into one task; with a
key holding a third of the data that task is the whole job. These helpers split each key into
*order buckets*: a bucket is any expression that never decreases along ``order`` (for an arrival
number ``seq``, ``seq div width``). The work then runs in two levels:

1. inside each ``(key, bucket)``: an ordinary window, one bounded task per bucket;
2. across buckets: one row per ``(key, bucket)`` carries the bucket's total (or last row), and a
   small window over those rows gives each bucket its carry-in from earlier buckets.

The bucket table has one row per key and bucket, so it grows with ``rows / width`` rather than
with the rows, and the results are exact: nothing is sampled or capped. The rows are already
hash-partitioned by ``(key, bucket)`` for the inner window, so joining the carry back on the same
plain columns moves only the small bucket table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "__order_bucket"
#: Column of rows that ``by_bucket`` has dealt out.
PLACE = "__place"


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def _with_key_surrogates(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Non-null stand-ins for the key columns: ``(is null, value or a default)`` per key.

    Null keys form their own group, as in ``Window.partitionBy``. Partitioning the window and
    joining the carry table on the same plain columns lets the join reuse the window's
    partitioning, so the large side is shuffled once.
    """
    names = []
    out = df
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType.simpleString()
        out = (out.withColumn(f"__kn{i}", F.col(k).isNull())
               .withColumn(f"__kv{i}", F.coalesce(F.col(k), F.lit(0).cast(dtype))))
        names += [f"__kn{i}", f"__kv{i}"]
    return out, names


def _join_carry(df: DataFrame, carry: DataFrame, group: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Attach the per-(key, bucket) carry columns ``payload`` to every row of ``df``."""
    on = list(group) + [_B]
    return df.join(carry.select(*on, *payload), on, "left")


def prefix_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: dict[str, object],
                bucket: Column, exclusive: bool = False) -> DataFrame:
    """Several running sums per key along ``order`` (unique per key) in one pass: ``values`` maps
    each output column to the column (or expression) it sums. Null values add nothing; with
    ``exclusive=True`` the current row is left out. ``bucket`` must never decrease along ``order``
    within a key."""
    outs = list(values)
    base = df.withColumn(_B, bucket)
    for i, out in enumerate(outs):
        v = values[out]
        base = base.withColumn(f"__v{i}", F.col(v) if isinstance(v, str) else v)
    base, g = _with_key_surrogates(base, keys)
    upto = -1 if exclusive else Window.currentRow
    w = Window.partitionBy(*g, _B).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, upto)
    d = base
    for i in range(len(outs)):
        d = d.withColumn(f"__local{i}", F.coalesce(F.sum(f"__v{i}").over(w), F.lit(0)))
    totals = base.groupBy(*g, _B).agg(*[F.sum(f"__v{i}").alias(f"__bt{i}") for i in range(len(outs))])
    wb = Window.partitionBy(*g).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    for i in range(len(outs)):
        totals = totals.withColumn(f"__off{i}", F.coalesce(F.sum(f"__bt{i}").over(wb), F.lit(0))).drop(f"__bt{i}")
    d = _join_carry(d, totals, g, [f"__off{i}" for i in range(len(outs))])
    for i, out in enumerate(outs):
        d = d.withColumn(out, F.col(f"__local{i}") + F.col(f"__off{i}"))
    scratch = [f"__{p}{i}" for i in range(len(outs)) for p in ("local", "off", "v")]
    return d.drop(*scratch, _B, *g)


def prefix_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value, out: str,
               bucket: Column, exclusive: bool = False) -> DataFrame:
    """Running sum of ``value`` per key along ``order`` (unique per key), including the current row.

    With ``exclusive=True`` the current row is left out. Null values add nothing.
    ``bucket`` must never decrease along ``order`` within a key.
    """
    return prefix_sums(df, keys, order, {out: value}, bucket, exclusive)


def by_bucket(df: DataFrame, bucket: Column) -> DataFrame:
    """Bring the rows of each bucket into one partition, and name the bucket in the column ``PLACE``.

    There are four times the partitions that the session has for shuffles: whole buckets spread less evenly than single
    rows, and each row is going to unfold into many."""
    n = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(PLACE, bucket).repartition(n, PLACE)


def prefix_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str,
                 bucket: Column) -> DataFrame:
    """1-based position of each row within its key along ``order`` (a skew-safe ``row_number``).

    If ``df`` comes from rows that ``by_bucket`` dealt out by the same ``bucket``, its rows aren't moved again. This pays
    where they have unfolded into many since, such as documents into words.
    """
    if PLACE in df.columns:
        return _count_in_place(df, keys, order, out, bucket)
    return prefix_sum(df, keys, order, F.lit(1).cast("long"), out, bucket)


def _count_in_place(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str, bucket: Column) -> DataFrame:
    """Put a row with the count of all earlier buckets before each bucket's rows of a key, and add up from there."""
    base = df.withColumn(_B, bucket)
    earlier = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    starts = base.groupBy(PLACE, _B, *keys).agg(F.count(F.lit(1)).alias("__n")).withColumn("__before", F.sum("__n").over(earlier))
    starts = by_bucket(starts.where("__before > 0").drop("__n", PLACE), F.col(_B))
    w = Window.partitionBy(*keys, PLACE, _B).orderBy(F.col("__before").desc_nulls_last(), *_cols(order))
    rows = base.unionByName(starts, allowMissingColumns=True).withColumn(
        out, F.sum(F.coalesce("__before", F.lit(1))).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return rows.where(F.col("__before").isNull()).withColumn(out, F.when(F.col(_B).isNotNull(), F.col(out))).drop("__before", _B, PLACE)


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                 bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``cols``: the values of the key's previous row along
    ``order`` (null for the key's first row). A skew-safe ``lag(c, 1)``."""
    base, g = _with_key_surrogates(df.withColumn(_B, bucket), keys)
    order_struct = F.struct(*_cols(order))
    w = Window.partitionBy(*g, _B).orderBy(*_cols(order))
    d = base.withColumn("__first", F.row_number().over(w) == 1)
    for c in cols:
        d = d.withColumn(f"__lag_{c}", F.lag(c, 1).over(w))
    last = base.groupBy(*g, _B).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), order_struct).alias("__last"))
    wb = Window.partitionBy(*g).orderBy(_B)
    carry = last.withColumn("__carry", F.lag("__last", 1).over(wb)).drop("__last")
    d = _join_carry(d, carry, g, ["__carry"])
    for c in cols:
        d = d.withColumn(f"{prefix}{c}",
                         F.when(F.col("__first"), F.col("__carry")[c]).otherwise(F.col(f"__lag_{c}")))
    return d.drop("__first", "__carry", _B, *g, *[f"__lag_{c}" for c in cols])


def running_max_before(df: DataFrame, order: Sequence[str], value, out: str,
                       bucket: Column, keys: Sequence[str] = ()) -> DataFrame:
    """Largest ``value`` among rows strictly earlier along ``order`` (null for the first row).

    Without ``keys`` this is a scan over the whole table (for example a watermark over arrival
    order); it still runs one task per bucket, and only the per-bucket maxima meet in one place.
    """
    val = F.col(value) if isinstance(value, str) else value
    base, g = _with_key_surrogates(df.withColumn(_B, bucket).withColumn("__v", val), keys)
    w = Window.partitionBy(*g, _B).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
    d = base.withColumn("__local", F.max("__v").over(w))
    maxima = base.groupBy(*g, _B).agg(F.max("__v").alias("__bm"))
    wb = (Window.partitionBy(*g) if g else Window.partitionBy(F.lit(0))).orderBy(_B) \
        .rowsBetween(Window.unboundedPreceding, -1)
    maxima = maxima.withColumn("__carry", F.max("__bm").over(wb)).drop("__bm")
    d = _join_carry(d, maxima, g, ["__carry"])
    return d.withColumn(out, F.greatest(F.col("__local"), F.col("__carry"))) \
        .drop("__local", "__carry", "__v", _B, *g)


def arrival_width(df: DataFrame, order_col: str, min_buckets: int = 64, max_width: int = 1_000_000) -> int:
    """A bucket width for a whole-table scan along arrival numbers ``order_col``: at least
    ``min_buckets`` buckets over the observed range, and never more than ``max_width`` arrival
    numbers per bucket. One small aggregation (min and max of one column) decides it."""
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    if lo is None:
        return 1
    span = int(hi) - int(lo) + 1
    return max(1, min(max_width, -(-span // min_buckets)))


def arrival_bucket(order_col: str, width: int) -> Column:
    """Bucket of an arrival number: consecutive ranges of ``width`` values."""
    return F.floor(F.col(order_col) / F.lit(width)).cast("long")
