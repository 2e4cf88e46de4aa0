"""Wide-column cell operators on cells made up for the test."""

from __future__ import annotations

from rillet.operators.wide_cells import get_rows, mutate, reversed_key, scan_rows, to_cells

CELLS = "row_key string, family string, qualifier string, value string"


def test_puts_overwrite_and_deletes_remove_whole_rows(spark):
    cells = spark.createDataFrame([("r1", "info", "age", "30"), ("r1", "info", "name", "a"),
                                   ("r2", "info", "age", "40")], CELLS)
    puts = spark.createDataFrame([("r1", "info", "age", "31"), ("r2", "info", "seen", "1")], CELLS)
    deletes = spark.createDataFrame([("r2",), ("r9",)], "row_key string")
    got = sorted(tuple(r) for r in mutate(cells, puts, deletes).collect())
    assert got == [("r1", "info", "age", "31"), ("r1", "info", "name", "a")]


def test_latest_put_to_a_cell_wins(spark):
    puts = spark.createDataFrame([(n, "r1", "info", "age", str(40 - n)) for n in (3, 9, 5)], f"n long, {CELLS}").repartition(3)
    none = spark.createDataFrame([], CELLS)
    assert [r.value for r in mutate(none, puts, none, "n").collect()] == ["31"]
    assert [r.value for r in mutate(none, puts, none).collect()] == ["37"]


def test_get_and_scan(spark):
    cells = spark.createDataFrame([("r1", "info", "name", "a"), ("r1", "info", "age", "3"),
                                   ("r1", "extra", "z", "q"), ("r2", "info", "age", "4")], CELLS)
    keys = spark.createDataFrame([("r1",), ("r1",), ("nope",)], "row_key string")
    assert get_rows(cells, keys).count() == 3
    scanned = {r.row_key: (r.values_text, r.n_cells) for r in scan_rows(cells).collect()}
    assert scanned == {"r1": ("q,3,a", 3), "r2": ("4", 1)}


def test_cells_of_rows_larger_version_wins(spark):
    people = spark.createDataFrame([(1, "100", "ann", 30), (2, "100", "ann", None), (3, "200", "bob", 5)],
                                   "id long, phone string, name string, age int")
    cells = to_cells(people, reversed_key("phone", "name"), "info", ["name", "age"], "id")
    got = sorted(tuple(r) for r in cells.collect())
    assert got == [("001_ann", "info", "name", "ann"), ("002_bob", "info", "age", "5"),
                   ("002_bob", "info", "name", "bob")]
