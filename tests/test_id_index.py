"""The index of stored ids gives the same answers as the whole ledger, from few files."""

from pyspark.sql import functions as F

from paywatch.operators.ledger import stored_ids_among
from paywatch.plans import id_index, store
from paywatch.schema import TRANSACTION_SCHEMA


def ledger_rows(spark, first, last):
    return spark.range(first, last).select(
        F.concat(F.lit("txn_"), "id").alias("transactionId"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in TRANSACTION_SCHEMA.fields[1:]])


def found(spark, path, records, batch_id):
    return sorted(r[0] for r in id_index.stored_ids(spark, path, records, batch_id).collect())


def test_stored_ids_with_and_without_an_index(spark, scratch):
    path = store.ledger_path(scratch)
    store.write_batch(ledger_rows(spark, 0, 1000), path, store.SEED_BATCH)
    store.write_batch(ledger_rows(spark, 1000, 1100), path, "0")
    records = ledger_rows(spark, 990, 1210).union(ledger_rows(spark, 0, 1).withColumn("transactionId", F.lit(None).cast("string")))
    ids = lambda *ranges: sorted(f"txn_{i}" for r in ranges for i in r)
    assert found(spark, path, records, "5") == ids(range(990, 1100))
    id_index.build_index(spark, path, ids_per_bucket=50)
    assert found(spark, path, records, "5") == ids(range(990, 1100))
    # Batches that came later count, whatever their name; the batch that asks does not.
    store.write_batch(ledger_rows(spark, 1100, 1110), path, "1")
    store.write_batch(ledger_rows(spark, 1110, 1120), path, "rows-late")
    store.write_batch(ledger_rows(spark, 1200, 1210), path, "5")
    assert found(spark, path, records, "5") == ids(range(990, 1120))
    assert found(spark, path, records, "0") == ids(range(990, 1000), range(1100, 1120), range(1200, 1210))
    id_index.build_index(spark, path, ids_per_bucket=50)
    assert found(spark, path, records, "5") == ids(range(990, 1120))


def test_files_read_do_not_grow_with_the_ledger(spark, scratch):
    records = ledger_rows(spark, 5, 8)
    for i, size in enumerate((1_000, 4_000)):
        path = f"{scratch}/{i}"
        store.write_batch(ledger_rows(spark, 0, size), path, store.SEED_BATCH)
        id_index.build_index(spark, path, ids_per_bucket=100)
        rows = id_index.rows_to_search(spark, path, records, "0")
        assert rows.select(F.input_file_name()).distinct().count() <= 3
        assert rows.count() < 600
        assert stored_ids_among(rows, records).count() == 3


def test_index_of_an_empty_ledger(spark, scratch):
    path = store.ledger_path(scratch)
    store.write_batch(ledger_rows(spark, 0, 0), path, store.SEED_BATCH)
    id_index.build_index(spark, path)
    assert found(spark, path, ledger_rows(spark, 0, 3), "0") == []
