"""Exact column profiling for detecting drift between exports and choosing data tests."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.frames import create_small_df, union_all
from reelmart.functions.text import has_text
from reelmart.sources.tables import read_table


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, blank and distinct counts, maximum length and most frequent value per string column.

    Each table is scanned once to build value counts, from which all metrics are derived. Columns are
    identified by index until the final join to keep their names out of the shuffle.
    """
    column_metadata, unpivoted_dfs = [], []
    for table, df in tables.items():
        string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
        indexed_columns = list(enumerate(string_columns, start=len(column_metadata)))
        column_metadata += [(index, table, name) for index, name in indexed_columns]
        stack_args = ", ".join(f"{index}, `{name}`" for index, name in indexed_columns)
        unpivoted_dfs.append(
            df.selectExpr(
                f"stack({len(string_columns)}, {stack_args}) AS (column_no, value)"
            )
        )

    value, count = F.col("value"), F.col("count")
    value_counts = union_all(unpivoted_dfs).groupBy("column_no", "value").count()
    most_frequent = F.min(F.when(value.isNotNull(), F.struct(-count, value, count)))
    metrics = value_counts.groupBy("column_no").agg(
        F.sum(count).alias("row_count"),
        F.sum(F.when(value.isNull(), count)).alias("null_count"),
        F.sum(F.when(~has_text(value), count)).alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        most_frequent["count"].alias("top_count"),
    )
    column_lookup = create_small_df(
        metrics.sparkSession,
        column_metadata,
        "column_no int, table_name string, column_name string",
    )
    profile = column_lookup.join(metrics, "column_no", "left").drop("column_no")
    return profile.fillna(
        0, [metric for metric in metrics.columns if metric.endswith("_count")]
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column in the prior and current exports to detect drift and choose data tests.

    Returns one row per table and column, with exact null, blank and distinct counts, the maximum
    length, and the most frequent value with its count.
    """
    table_names = ("titles_prior", "credits_prior", "titles_raw", "credits_raw")
    return profile_text_columns(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )
