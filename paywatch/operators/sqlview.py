"""Ask questions of a batch in SQL, through a temporary view.

Each micro-batch replaces the view of the previous one. Inside `foreachBatch` the
batch's own session (`df.sparkSession`) must be used.
"""

from pyspark.sql import DataFrame

#: How many payments of each type exceed 10,000, and their total. `{view}` is the view's name.
ALERTS_BY_TYPE = """
SELECT transactionType, count(*) AS alerts, sum(amount) AS total_amount
FROM {view} WHERE amount > 10000 GROUP BY transactionType
"""


def sql_view(batch: DataFrame, statement: str, view: str = "transactions") -> DataFrame:
    """Register `batch` as temporary view `view`, replacing any previous one, and run `statement`."""
    batch.createOrReplaceTempView(view)
    return batch.sparkSession.sql(statement.format(view=view))
