"""Upserts equal a plain dictionary of keys, and a stop at any write loses nothing."""

import datetime as dt
import random

import pytest
from pyspark.sql import types as T

from feira.session import new_run_dir
from feira.sources.upsert_table import UpsertTable
from feira.sources.versions import VersionedTable

SCHEMA = T.StructType([T.StructField("page", T.LongType()), T.StructField("run", T.StringType()),
                       T.StructField("row", T.LongType()), T.StructField("day", T.DateType())])
DAYS = [dt.date(2026, 3, 1), dt.date(2026, 3, 2), None]


def batches(count):
    """Made-up batches: keys with one to three rows, NULL keys, and days that change."""
    rng = random.Random(7)
    for number in range(count):
        keys = {(rng.choice([None, 1, 2, 3, 4, 5]), rng.choice([None, "a"])) for _ in range(4)}
        yield {key: [(*key, 10 * number + i, rng.choice(DAYS)) for i in range(rng.randint(1, 3))] for key in keys}


def rows_of(found):
    return sorted((tuple(r) for r in found), key=str)


def make(spark):
    return UpsertTable(spark, new_run_dir(spark, "t_upsert"), SCHEMA, ["page", "run"], "day")


def test_newest_batch_of_each_key_counts(spark):
    table, want = make(spark), {}
    assert table.read() is None
    for batch in batches(6):
        table.upsert(spark.createDataFrame([r for rows in batch.values() for r in rows], SCHEMA))
        want |= batch
        assert rows_of(table.read().collect()) == rows_of(r for rows in want.values() for r in rows)


def test_empty_batches_change_nothing(spark):
    table, empty = make(spark), spark.createDataFrame([], SCHEMA)
    table.upsert(empty)
    assert table.read().collect() == []
    table.upsert(spark.createDataFrame([(1, "a", 1, None)], SCHEMA))
    table.upsert(empty)
    assert rows_of(table.read().collect()) == [(1, "a", 1, None)]


@pytest.mark.parametrize("stopped", ["/base", "/batches"])
def test_stopped_upsert_loses_nothing_and_can_be_replayed(spark, monkeypatch, stopped):
    table = make(spark)
    old, new = [(1, "a", 1, DAYS[0]), (2, "a", 2, DAYS[0])], [(1, "a", 3, DAYS[1])]
    table.upsert(spark.createDataFrame(old, SCHEMA))
    write = VersionedTable.write

    def stop(versions, *args, **options):
        if versions.root.endswith(stopped):
            raise RuntimeError("stopped")
        return write(versions, *args, **options)

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "write", stop)
        with pytest.raises(RuntimeError):
            table.upsert(spark.createDataFrame(new, SCHEMA))
    assert rows_of(table.read().collect()) == rows_of(old if stopped == "/batches" else [old[1], new[0]])
    table.upsert(spark.createDataFrame(new, SCHEMA))
    assert rows_of(table.read().collect()) == rows_of([old[1], new[0]])


def test_small_batch_is_appended_without_rewriting_the_base(spark):
    table = make(spark)
    table.upsert(spark.range(200_000).selectExpr("id as page", "'a' as run", "id * 7919 % 100003 as row", "date'2026-03-01' as day"))
    base = table.bases.versions()
    table.upsert(spark.createDataFrame([(1, "a", -1, DAYS[1])], SCHEMA))
    assert table.bases.versions() == base and len(table.batches.versions()) == 1
    assert table.read().count() == 200_000 and table.read().where("row = -1").count() == 1


def test_rows_of_one_day_are_dealt_to_several_tasks(spark):
    table = make(spark)
    table.upsert(spark.createDataFrame([(page, "a", 0, DAYS[0]) for page in range(1000)], SCHEMA))
    assert len(table.read().inputFiles()) > 4 and table.read().count() == 1000


def test_a_large_table_is_sorted_by_more_tasks_than_there_are_shuffle_partitions(spark):
    table = make(spark)
    table.upsert(spark.createDataFrame([(page, "a", 0, DAYS[0]) for page in range(1000)], SCHEMA))
    assert len(table.read().inputFiles()) > int(spark.conf.get("spark.sql.shuffle.partitions"))
