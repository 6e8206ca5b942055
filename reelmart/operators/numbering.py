"""Encode string keys as integer IDs, which take about a third of the space in downstream shuffles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.storage.scratch import materialize_as_parquet


class OrdinalEncoder:
    """Map each distinct value of a single-column DataFrame to an order-preserving integer ID.

    The mapping is materialized so that IDs are stable across downstream tasks.
    """

    def __init__(self, values: DataFrame):
        sorted_values = values.toDF("_value").distinct().orderBy("_value")
        self._table = materialize_as_parquet(
            sorted_values.withColumn("_number", F.monotonically_increasing_id())
        )

    def _swap(
        self, df: DataFrame, columns: tuple[str, ...], from_col: str, to_col: str
    ) -> DataFrame:
        for column in columns:
            # Force a sort-merge join: sorted values compress so well that the planner would broadcast too large a table.
            joined = df.join(
                self._table.withColumnRenamed(from_col, column).hint("merge"), column
            )
            df = joined.withColumn(column, F.col(to_col)).select(df.columns)
        return df

    def encode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the values in the given columns with their IDs. Rows with a null or unknown value are dropped."""
        return self._swap(df, columns, "_value", "_number")

    def decode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the IDs in the given columns with their original values."""
        return self._swap(df, columns, "_number", "_value")
