"""Row counts of the monitoring tables: the check the project's own tests make."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_health(tables: dict) -> DataFrame:
    """One row per named table: row_count (all rows) and non_empty.

    Counting a Parquet table reads only its footers.
    """
    rows = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, rows).select(
        "table_name", "row_count", (F.col("row_count") > 0).alias("non_empty")
    )


# The same result in plain SQL (DuckDB, over views named as the tables) for the tests.
TABLE_HEALTH_SQL = """
SELECT table_name, row_count, row_count > 0 AS non_empty FROM (
  SELECT 'txn_messages' AS table_name, count(*) AS row_count FROM txn_messages
  UNION ALL SELECT 'txn_requests', count(*) FROM txn_requests
  UNION ALL SELECT 'txn_ledger', count(*) FROM txn_ledger
  UNION ALL SELECT 'txn_summary', count(*) FROM txn_summary
  UNION ALL SELECT 'offset_commits', count(*) FROM offset_commits
)
"""
