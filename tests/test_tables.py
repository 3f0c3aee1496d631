"""Table versions: readers keep the old rows until a write is complete."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from procurelake.sources.tables import TableStore


def test_stopped_write_keeps_old_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert not store.exists("t")
    store.write(spark.range(3), "t")
    before = store.read("t")
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stop")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        store.write(broken, "t")
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]
    store.write(spark.range(10, 12), "t")
    assert sorted(r.id for r in store.read("t").collect()) == [10, 11]
    assert before.count() == 3


def test_overwrite_keeps_columns_that_new_rows_lack(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(spark.createDataFrame([(1, "a")], "id int, note string"), "t")
    stored = store.write_keeping_columns(spark.createDataFrame([(2, 5.0)], "id int, price double"), "t")
    assert stored.columns == ["id", "note", "price"]
    assert [tuple(r) for r in stored.collect()] == [(2, None, 5.0)]


def test_named_table_shows_the_last_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), "versions_test")
    store.write(spark.range(3), "t")
    store.write(spark.createDataFrame([("x",)], "word string"), "t")
    assert [tuple(r) for r in spark.table("versions_test.t").collect()] == [("x",)]
