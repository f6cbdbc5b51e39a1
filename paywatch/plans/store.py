"""The monitoring tables: Parquet folders written one batch partition at a time.

Every table written by a job is partitioned by `batch_id`, and a job writes only its
own batch's partition with dynamic partition overwrite. Running a batch again, after a
failure or by mistake, rewrites the same partition with the same rows, so a retry
changes no table. A job reads history as every partition but its own.

Locations come from the caller. Jobs that are not given one use a folder under the
session's `spark.checkpoint.dir`, the shared folder the cluster names for durable
intermediate data.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paywatch.schema import SUMMARY_SCHEMA, TRANSACTION_SCHEMA

SEED_BATCH = "seed"
#: The batch of rows that are still replaced as records arrive; a compaction leaves it where it is.
OPEN_BATCH = "open-window"


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's `spark.checkpoint.dir`."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; give the job a target folder on shared storage")
    return "/".join([root.rstrip("/"), *parts])


def read_files(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at `path`, or None when there is none."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def with_batch_id(schema: StructType) -> StructType:
    return _copy(schema) if "batch_id" in schema.names else _copy(schema).add("batch_id", "string")


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at `path` with its `batch_id` column, or None when it does not exist.

    After a compaction, the rows of the batches that it covered come from its folder.
    """
    schema = schema and with_batch_id(schema)
    rows = read_files(spark, path, schema)
    version = rows is not None and latest_version(spark, path)
    if not version:
        return rows
    folder, covered = version
    later = rows.join(F.broadcast(covered), "batch_id", "left_anti")  # a row for each batch
    return read_files(spark, folder, _copy(rows.schema)).select(*rows.columns).unionByName(later)


def versions_path(path: str) -> str:
    """Where the compacted versions of the table at `path` lie."""
    return f"{path.rstrip('/')}_by_day"


def latest_version(spark: SparkSession, path: str) -> tuple[str, DataFrame] | None:
    """The folder of the table's latest complete compaction and the batches that it covers."""
    published = read_files(spark, f"{versions_path(path)}/published", "version string, published_at timestamp, batch_id string")
    latest = published and published.orderBy(F.desc("published_at"), "version").first()
    return latest and (f"{versions_path(path)}/{latest.version}", published.where(F.col("version") == latest.version).select("batch_id"))


def publish_version(path: str, version: str, batches: DataFrame) -> None:
    """Make `version` the one that readers use; a single file, so it appears at once or not at all."""
    batches.select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at"), "batch_id").coalesce(1).write.mode("append").parquet(
        f"{versions_path(path)}/published")


def exists(spark: SparkSession, path: str) -> bool:
    return read_batches(spark, path) is not None


def history(spark: SparkSession, path: str, schema, batch_id: str) -> DataFrame:
    """Rows of every batch except `batch_id`; empty with `schema` when the table is absent."""
    df = read_batches(spark, path, schema)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.where(F.col("batch_id") != batch_id).select(*schema.names)


def _latest_snapshot(spark: SparkSession, path: str, epoch: int) -> Row | None:
    snapshots = read_files(spark, path, "epoch long, slot int")
    return snapshots and snapshots.where(F.col("epoch") < epoch).orderBy(F.desc("epoch")).first()


def read_snapshot(spark: SparkSession, path: str, schema_ddl: str, epoch: int) -> DataFrame:
    """The snapshot that the latest batch before `epoch` left at `path`; empty before the first."""
    latest = _latest_snapshot(spark, path, epoch)
    if not latest:
        return spark.createDataFrame([], schema_ddl)
    return spark.read.schema(schema_ddl).parquet(f"{path}/slot={latest.slot}")


def write_snapshot(df: DataFrame, path: str, epoch: int) -> None:
    """Leave `df`, which must have rows, at `path` for the batches after `epoch`.

    Two snapshots are kept. The new one takes the place of the older, so the one that batch
    `epoch` started from stays until the next batch, and a retry finds it.
    """
    latest = _latest_snapshot(df.sparkSession, path, epoch)
    slot = 1 - latest.slot if latest else 0
    df.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite").parquet(f"{path}/slot={slot}")


def write_batch(df: DataFrame, path: str, batch_id: str) -> None:
    """Replace partition `batch_id` of the table at `path` with the rows of `df`."""
    df.drop("batch_id").write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def batch_name(rows: DataFrame, *key: str) -> str:
    """A name for the batch that `rows` are, from the number and content of their keys.

    The same rows give the same name in any order, so a job that runs again replaces its
    own partition; other rows give another name, so they never replace it.
    """
    n, total = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*key).cast("decimal(38,0)"))).first()
    return f"rows-{n}-{int(total or 0) % (1 << 64):x}" if n else "rows-0"


def _copy(schema: StructType) -> StructType:
    return StructType.fromJson(schema.jsonValue())


def ledger_path(target: str) -> str:
    return f"{target.rstrip('/')}/ledger"


def summary_path(target: str) -> str:
    return f"{target.rstrip('/')}/summary"


def create_tables(spark: SparkSession, target: str, ledger: DataFrame, summary: DataFrame) -> None:
    """Create the ledger and the summary under `target` where absent, keeping existing rows.

    A table that is absent starts from the given rows (the existing ledger and summary);
    one that exists is left as it is, so running this twice changes nothing.
    """
    if not exists(spark, ledger_path(target)):
        write_batch(ledger.select(*TRANSACTION_SCHEMA.names), ledger_path(target), SEED_BATCH)
    if not exists(spark, summary_path(target)):
        write_batch(summary.select(*SUMMARY_SCHEMA.names), summary_path(target), SEED_BATCH)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at `path` with `batch_id`; an empty frame of that shape when it has no rows."""
    df = read_batches(spark, path, schema)
    if df is None:
        return spark.createDataFrame([], _copy(schema).add("batch_id", "string"))
    return df


def read_ledger(spark: SparkSession, target: str) -> DataFrame:
    return read_table(spark, ledger_path(target), TRANSACTION_SCHEMA)


def read_summary(spark: SparkSession, target: str) -> DataFrame:
    return read_table(spark, summary_path(target), SUMMARY_SCHEMA)
