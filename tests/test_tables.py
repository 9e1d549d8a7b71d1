"""Tables with a pointer: what readers see while partitions are replaced. All rows are made up for the tests."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bosun.sinks import tables
from bosun.sinks.tables import KeyedTable, PartitionedTable

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.IntegerType())])


def files(path: str) -> set[str]:
    return {str(p) for p in Path(path).rglob("*.parquet")}


def test_partitions_are_replaced_alone(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "t"), SCHEMA)
    assert table.read().count() == 0 and table.read().columns == ["id", "n", "year"]
    rows = spark.createDataFrame([("a", 1, 2025), ("b", 2, 2026)], "id string, n int, year int")
    table.replace(rows, [2025, 2026])
    table.replace(rows.where("id = 'b'").withColumn("n", F.lit(5)), [2026])
    assert {tuple(r) for r in table.read().collect()} == {("a", 1, 2025), ("b", 5, 2026)}
    table.replace(rows.limit(0), [2025])
    assert [tuple(r) for r in table.read().collect()] == [("b", 5, 2026)] and table.partitions()[2025] is None
    with pytest.raises(ValueError, match="2025"):
        table.replace(rows, [2026])


@pytest.mark.parametrize("empty", [False, True])
def test_a_write_that_stops_before_the_pointer_moves_changes_nothing(spark, tmp_path, monkeypatch, empty):
    table = PartitionedTable(spark, str(tmp_path / "t"), SCHEMA)
    rows = spark.createDataFrame([("a", 1, 2025)], "id string, n int, year int")
    table.replace(rows, [2025])

    def killed(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(tables, "replace_text", killed)
    with pytest.raises(KeyboardInterrupt):
        table.replace(rows.where(F.lit(not empty)).withColumn("n", F.lit(9)), [2025])
    assert [tuple(r) for r in table.read().collect()] == [("a", 1, 2025)]


def test_a_change_reads_and_writes_the_buckets_of_its_keys_only(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, "id", buckets=16)
    table.create(spark.range(200).select(F.col("id").cast("string"), F.lit(0).alias("n")))
    before = files(table.path)
    keys = spark.createDataFrame([("7",), ("new",)], "id string")
    touched = table.buckets_of(keys)
    read = {f"/bucket={b}/" for b in touched}
    assert all(any(b in f for b in read) for f in table.rows_of(keys).inputFiles())
    table.change(keys, lambda held: held.where("id <> '7'").union(spark.createDataFrame([("7", 1), ("new", 2)], SCHEMA)))
    assert {f.split("/bucket=")[1].split("/")[0] for f in files(table.path) - before} == {str(b) for b in touched}
    assert {tuple(r) for r in table.rows_of(keys).collect()} == {("7", 1), ("new", 2)}
    assert table.read().count() == 201 and table.read().agg(F.sum("n")).first()[0] == 3
