"""The ledger and summary in a relational database, through Spark's JDBC source.

Writes are batched appends (`batchsize` rows per statement round trip) from at most
`max_connections` tasks, so a large batch never opens one connection per row or
floods the database. Spark creates the table when it is absent and appends to it
otherwise. Appends are at least once: a retried batch may repeat rows unless the
table's key refuses them, so the Parquet tables in `store` are the idempotent option.
"""

from pyspark.sql import DataFrame, SparkSession


def append(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10_000, max_connections: int = 8) -> None:
    """Append the rows of `df` to `table` at `url`, creating the table when absent."""
    # A shuffle first, so that only the writing has so few tasks.
    df.repartition(max_connections).write.option("batchsize", str(batch_size)).jdbc(url, table, mode="append", properties=properties or {})


def read(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read `table`; with a numeric `partition_column` and bounds, in parallel ranges."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
