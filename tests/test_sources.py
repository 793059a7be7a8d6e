"""Exchange files, labels with unusual text, and replaced slices of tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthcast.functions.columns import period_from_labels
from monthcast.sources import files, sinks


def test_csv_keeps_blanks_and_line_breaks(spark, tmp_path):
    names = {"plain", " both ends ", "two\nlines", 'a "quoted" one'}
    files.write_csv(spark.createDataFrame([(n,) for n in names], "name string"), str(tmp_path / "out"))
    got = files.read_csv(spark, str(tmp_path / "out"), "name string").collect()
    assert {r["name"] for r in got} == names


def test_labels_too_large_for_a_period_are_null(spark):
    rows = spark.createDataFrame([("2024", "07"), ("99999999", "1"), ("n/a", "1")], "y string, m string")
    got = rows.select(period_from_labels(F.col("y"), F.col("m")).alias("p")).collect()
    assert [r["p"] for r in got] == [202407, None, None]


def test_slices_with_new_rows_are_replaced_and_others_stay(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = lambda *pairs: spark.createDataFrame(pairs, "run string, value int")
    sinks.replace_slices(rows(("a", 1), ("a", 2), ("b", 3)), path, "run")
    sinks.replace_slices(rows(("a", 4), ("c", 5)), path, "run")
    got = {(r["run"], r["value"]) for r in sinks.read_table(spark, path).collect()}
    assert got == {("a", 4), ("b", 3), ("c", 5)}


def _files(path):
    return {str(f.relative_to(path)) for f in path.rglob("part-*.parquet")}


def test_upsert_writes_only_months_with_changes(spark, tmp_path):
    path = tmp_path / "table"
    rows = lambda *r: spark.createDataFrame(r, "unit string, period int, row_hash string, value int")
    upsert = lambda df, now: sinks.upsert_changed(str(path), df, ["unit", "period"], "row_hash", "at", now, "period")
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    upsert(rows(("a", 1, "x", 1), ("b", 1, "x", 2), ("a", 2, "x", 3)), early)
    before = _files(path)
    got = upsert(rows(("a", 1, "x", 1), ("b", 1, "y", 5), ("a", 2, "x", 3), ("a", 3, "x", 4)), late)
    assert {(r.unit, r.period, r.value, r["at"]) for r in got.collect()} == {
        ("a", 1, 1, early), ("b", 1, 5, late), ("a", 2, 3, early), ("a", 3, 4, late)}
    assert {f for f in before if "period=2" in f} == {f for f in _files(path) if "period=2" in f}
    assert not {f for f in before if "period=1" in f} & _files(path)


def test_a_failed_write_leaves_the_table_as_it_was(spark, tmp_path):
    path = str(tmp_path / "table")
    good = spark.createDataFrame([(1,), (2,)], "value int")
    sinks.overwrite_current(good, path)
    with pytest.raises(Exception, match="stopped"):
        sinks.replace_slice(good.select(F.raise_error(F.lit("stopped")).cast("int").alias("value")), path, {sinks.WHOLE: "0"})
    assert sinks.read_table(spark, path).count() == 2
    sinks.append_aligned(spark.createDataFrame([(3, "x")], "VALUE int, other string"), path)
    assert sinks.read_table(spark, path).columns == ["value"] and sinks.read_table(spark, path).count() == 3
    assert sinks.overwrite_current(good.limit(0), path).count() == 0
