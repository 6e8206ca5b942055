"""Checks for distribution drift between exports, which row-level tests cannot detect."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.text import blank_to_null, parse_distinct_entries
from reelmart.models.views import parse_valid_score, parse_valid_year
from reelmart.operators.merge import compare_row_counts
from reelmart.quality.declarations import WARN
from reelmart.quality.testing import PASS
from reelmart.sources.tables import Export, read_both_exports

# The catalogue changes slowly, so day-over-day drift above this threshold suggests a bad export.
MAX_DRIFT = 0.05
_COLUMN_KEY = ["table_name", "column_name"]


def _explode_buckets(
    df: DataFrame, table: str, buckets: dict[str, Column]
) -> DataFrame:
    """Unpivot the per-column bucket arrays and explode them to one row per ``bucket``."""
    arrays = [
        array.cast("array<string>").alias(column) for column, array in buckets.items()
    ]
    unpivoted = df.select(*arrays).unpivot([], list(buckets), "column_name", "buckets")
    return unpivoted.select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.explode_outer("buckets").alias("bucket"),
    )


def export_buckets(export: Export) -> DataFrame:
    """Bucket the values of an export's monitored columns. Null, invalid and empty values share one bucket."""
    title_buckets = {
        "type": F.array("type"),
        "age_certification": F.array(blank_to_null("age_certification")),
        "release_year": F.array(F.floor(parse_valid_year() / 10)),
        "genres": parse_distinct_entries("genres"),
        "production_countries": parse_distinct_entries("production_countries"),
        "imdb_score": F.array(F.floor(parse_valid_score("imdb_score"))),
        "tmdb_score": F.array(F.floor(parse_valid_score("tmdb_score"))),
    }
    titles = _explode_buckets(export.titles, "titles_raw", title_buckets)
    return titles.union(
        _explode_buckets(export.credits, "credits_raw", {"role": F.array("role")})
    )


def drift(
    old_buckets: DataFrame, new_buckets: DataFrame, max_drift: float = MAX_DRIFT
) -> DataFrame:
    """Compute the per-column total variation distance between two :func:`export_buckets` results."""
    counts = compare_row_counts(old_buckets, new_buckets)
    # Safe to broadcast: one row per monitored column, regardless of export size.
    totals = counts.groupBy(_COLUMN_KEY).agg(
        F.sum("old_rows").alias("old_total"), F.sum("new_rows").alias("new_total")
    )
    share_diff = F.abs(
        F.try_divide("new_rows", "new_total") - F.try_divide("old_rows", "old_total")
    )
    column_drift = (
        counts.join(F.broadcast(totals), _COLUMN_KEY)
        .groupBy(_COLUMN_KEY)
        .agg(
            F.count_if(F.col("old_rows") == 0).alias("new_buckets"),
            F.count_if(F.col("new_rows") == 0).alias("gone_buckets"),
            (F.sum(share_diff) / 2).alias("drift"),
        )
    )
    return column_drift.withColumn(
        "status", F.when(F.col("drift") <= max_drift, PASS).otherwise(WARN)
    )


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn on day-over-day distribution drift in types, genres, countries, years, scores or roles.

    Returns one row per column. ``drift`` is the fraction of today's values that would have to change bucket
    (a value, a decade or an integer score) to match yesterday's distribution. ``status`` is ``warn`` if
    drift exceeds 5% or one export is empty. Added and removed buckets are also counted.
    """
    return drift(*map(export_buckets, read_both_exports(spark, data_dir)))
