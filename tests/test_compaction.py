"""Stored tables rewritten by day: the same rows, in few files, and never half a table."""

import glob

import pytest
from helpers import as_set, duck, sql_rows
from pyspark.sql import functions as F

from paywatch.plans import compaction, store
from paywatch.schema import SUMMARY_SCHEMA, TRANSACTION_SCHEMA
from paywatch.sources import tables


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_rows_per_day(spark, scratch, folder):
    led, summ = tables.ledger(spark, folder), tables.summary(spark, folder)
    columns = ["table_name", "day", "row_count"]
    expected = as_set(sql_rows(duck(folder), compaction.COMPACTED_ROWS_SQL), columns)
    for _ in range(2):  # running it again changes no row
        assert as_set(compaction.compact_tables(spark, scratch, led, summ).collect(), columns) == expected
        assert same_rows(store.read_ledger(spark, scratch).drop("batch_id"), led)
        assert same_rows(store.read_summary(spark, scratch).drop("batch_id"), summ)


def test_files_follow_rows_not_batches(spark, scratch, data_root):
    led = tables.ledger(spark, f"{data_root}/sf0.001")
    path = f"{scratch}/ledger"
    for i in range(12):  # as a consumer leaves it
        store.write_batch(led.where(F.pmod(F.xxhash64("transactionId"), F.lit(12)) == i), path, str(i))
    files = lambda: glob.glob(f"{store.versions_path(path)}/*/day=*/*.parquet")
    days = compaction.compact(spark, path, TRANSACTION_SCHEMA, "transactionDate").select("day").distinct().count()
    assert len(files()) == days
    assert same_rows(store.read_ledger(spark, scratch).drop("batch_id"), led)

    before = len(files())
    largest = led.groupBy(F.to_date("transactionDate")).count().agg(F.max("count")).first()[0]
    compaction.compact(spark, path, TRANSACTION_SCHEMA, "transactionDate", rows_per_file=largest // 3)
    assert len(files()) > before + days  # a large day is dealt over several files


def test_later_batches_are_read_with_the_compacted_ones(spark, scratch, data_root):
    summ = tables.summary(spark, f"{data_root}/sf0.001")
    path = store.summary_path(scratch)
    store.write_batch(summ.where("id <= 10"), path, "0")
    compaction.compact(spark, path, SUMMARY_SCHEMA, "timestamp")
    store.write_batch(summ.where("id > 10"), path, "1")
    assert same_rows(store.read_summary(spark, scratch).drop("batch_id"), summ)
    assert store.history(spark, path, SUMMARY_SCHEMA, "0").count() == summ.where("id > 10").count()


def test_a_crash_leaves_the_table_as_it_was(spark, scratch, data_root, monkeypatch):
    summ = tables.summary(spark, f"{data_root}/sf0.001")
    path = store.summary_path(scratch)
    store.write_batch(summ, path, "0")

    def crash(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as patched:
        patched.setattr(store, "publish_version", crash)
        with pytest.raises(RuntimeError):
            compaction.compact(spark, path, SUMMARY_SCHEMA, "timestamp")
    assert store.latest_version(spark, path) is None
    assert same_rows(store.read_summary(spark, scratch).drop("batch_id"), summ)
