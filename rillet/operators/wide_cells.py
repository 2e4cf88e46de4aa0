"""Wide-column tables as long cell tables ``(row_key, family, qualifier, value)``.

Puts, gets, scans and bulk deletes become unpivots, semi joins, grouped string builds and anti
joins; each is partitioned by row key, so no step gathers the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ["row_key", "family", "qualifier", "value"]


def reversed_key(phone, name) -> Column:
    """Row key ``reverse(phone) + '_' + name``: reversing spreads sequential phones over regions."""
    p = F.col(phone) if isinstance(phone, str) else phone
    n = F.col(name) if isinstance(name, str) else name
    return F.concat(F.reverse(p), F.lit("_"), n)


def to_cells(df: DataFrame, row_key: Column, family: str, cols: Sequence[str], version: str) -> DataFrame:
    """One cell per column of every row; when rows share a row key, the larger ``version`` wins
    each cell. Values are text; a null value leaves no cell (a wide-column store has no nulls)."""
    d = df.select(row_key.alias("row_key"), F.col(version).alias("_ver"),
                  *[F.col(c).cast("string").alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("q"), F.col(c).alias("v")) for c in cols])
    long = d.where(F.col("row_key").isNotNull()).select("row_key", "_ver", F.explode(pairs).alias("_c"))
    win = long.groupBy("row_key", F.col("_c.q").alias("qualifier")).agg(F.max_by("_c.v", "_ver").alias("value"))
    return win.where(F.col("value").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), "qualifier", "value")


def scan_rows(cells: DataFrame, sep: str = ",") -> DataFrame:
    """Per row key: the cell values ordered by family, then qualifier (byte order), joined by
    ``sep``, and the number of cells."""
    items = F.array_sort(F.collect_list(F.struct("family", "qualifier", "value")))
    g = cells.groupBy("row_key").agg(items.alias("_i"))
    return g.select("row_key", F.array_join(F.transform("_i", lambda x: x["value"]), sep).alias("values_text"),
                    F.size("_i").cast("long").alias("n_cells"))


def get_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """All cells of the row keys in ``keys`` (column ``row_key``); repeated or absent keys are fine."""
    return cells.join(keys.select("row_key").distinct(), "row_key", "left_semi")


def mutate(cells: DataFrame, puts: DataFrame, deletes: DataFrame, version: str | None = None) -> DataFrame:
    """Apply cell puts (overwriting equal ``row_key, family, qualifier``), then whole-row deletes
    (``deletes`` has column ``row_key``), which also remove cells just put. Of several puts to one
    cell the one with the largest number in column ``version`` wins; without it, the largest value."""
    number = (F.col(version) if version else F.lit(0)).cast("long")
    put = F.struct(F.lit(1).alias("put"), number.alias("version"), F.col("value"))
    stored = F.struct(F.lit(0).alias("put"), F.lit(0).cast("long").alias("version"), F.col("value"))
    tagged = (cells.select(*CELL_COLUMNS, stored.alias("_p"))
              .unionByName(puts.select(*CELL_COLUMNS, put.alias("_p"))))
    merged = tagged.groupBy("row_key", "family", "qualifier").agg(F.max_by("value", "_p").alias("value"))
    return merged.join(deletes.select("row_key").distinct(), "row_key", "left_anti").select(*CELL_COLUMNS)
