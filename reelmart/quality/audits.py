"""Audits for data quality issues that the declared tests do not cover."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.frames import union_all
from reelmart.functions.numbers import is_number, is_unconvertible
from reelmart.functions.text import has_text
from reelmart.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR
from reelmart.models.stage import DETAIL_NUMERIC_TYPES, SCORE_NUMERIC_TYPES
from reelmart.models.views import filter_named_credits
from reelmart.schemas import ACTOR, SOURCE_COLUMNS
from reelmart.sources.csv_syntax import ends_inside_quotes, field_count, header_names
from reelmart.sources.landing import WAIT_HOURS
from reelmart.sources.tables import read_table
from reelmart.storage.scratch import materialize_as_parquet

MIN_VOLUME_SHARE = 0.5


def audit_deliveries(files: DataFrame, records: DataFrame) -> DataFrame:
    """Report late arrival, schema drift and malformed record counts for each landed file."""
    expected_columns = F.coalesce(
        *[
            F.when(F.col("source_name") == source, F.lit(list(columns)))
            for source, columns in SOURCE_COLUMNS.items()
        ]
    )
    deadline_micros = (
        F.unix_date("run_date").cast("bigint") * MICROS_PER_DAY
        + WAIT_HOURS * MICROS_PER_HOUR
    )
    source_files = files.where(F.col("source_name").isin(*SOURCE_COLUMNS))
    file_checks = source_files.withColumn(
        "names", header_names(F.col("header_line"))
    ).select(
        "file_id",
        (F.unix_micros("arrived_at") > deadline_micros).alias("late"),
        F.array_join(
            F.sort_array(F.array_except(expected_columns, "names")), ","
        ).alias("missing_columns"),
        F.array_join(
            F.sort_array(F.array_except("names", expected_columns)), ","
        ).alias("extra_columns"),
        F.size("names").alias("width"),
    )

    # Pre-aggregate by parse issue and field count so a very large file does not skew the join on file_id.
    text = F.col("record_text")
    parse_issue = F.when(~has_text(text), "blank").when(
        ends_inside_quotes(text), "unclosed"
    )
    counts = records.groupBy(
        "file_id", parse_issue.alias("unreadable"), field_count(text).alias("fields")
    ).count()
    fields, width = F.col("fields"), F.col("width")
    category = F.coalesce(
        "unreadable",
        F.when(fields < width, "short").when(fields > width, "long").otherwise("good"),
    )

    def sum_or_zero(count: Column) -> Column:
        return F.coalesce(F.sum(count), F.lit(0))

    category_totals = [
        sum_or_zero(F.when(category == name, F.col("count"))).alias(f"{name}_records")
        for name in ("blank", "unclosed", "short", "long", "good")
    ]
    by_file = file_checks.join(counts, "file_id", "left").groupBy(
        "file_id", "late", "missing_columns", "extra_columns"
    )
    return by_file.agg(
        sum_or_zero(F.col("count")).alias("record_count"), *category_totals
    )


def audit_volume_changes(
    files: DataFrame, records: DataFrame, min_share: float = MIN_VOLUME_SHARE
) -> DataFrame:
    """Compare each file's record count with the maximum for its source over the previous seven days.

    A full export truncated at a record boundary is valid CSV and passes every test, but loading it
    would remove most of a raw table's rows. Only a volume check can detect this.
    """
    counts = (
        records.where(has_text("record_text"))
        .groupBy("file_id")
        .agg(F.count("*").alias("records"))
    )
    source_files = files.where(F.col("source_name").isin(*SOURCE_COLUMNS)).select(
        "file_id", "source_name", "run_date"
    )
    # Window partitions stay small: one row per file, not per record.
    prior_week = (
        Window.partitionBy("source_name")
        .orderBy(F.unix_date("run_date"))
        .rangeBetween(-7, -1)
    )
    volumes = source_files.join(counts, "file_id", "left").fillna({"records": 0})
    with_peak = volumes.withColumn("recent_peak", F.max("records").over(prior_week))
    share = F.try_divide("records", "recent_peak")
    return with_peak.withColumns(
        {"peak_share": share, "cut_short": F.coalesce(share < min_share, F.lit(False))}
    )


def find_cast_failures(titles: DataFrame) -> DataFrame:
    """Return each distinct value that would fail a numeric cast in staging, with the reason and frequency."""
    invalid_exprs = [
        F.when(is_unconvertible(column, data_type), F.col(column)).alias(column)
        for column, data_type in (DETAIL_NUMERIC_TYPES | SCORE_NUMERIC_TYPES).items()
    ]
    values = titles.select("id", "loaded_at", *invalid_exprs).unpivot(
        ["id", "loaded_at"], None, "column_name", "raw_value"
    )
    problem = F.when(is_number("raw_value"), "overflow").otherwise("not_a_number")
    return (
        values.where(F.isnotnull("raw_value"))
        .groupBy("column_name", "raw_value", problem.alias("problem"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("title_count"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
    )


def find_title_credit_gaps(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """Return the ids that have credits but no staged title, or a staged title but no credits."""
    id_rows = union_all(
        [
            titles.select("id", F.isnotnull("title").alias("named")),
            credits.select("id", F.lit(True).alias("credit")),
        ]
    )
    counts = (
        id_rows.where(F.isnotnull("id"))
        .groupBy("id")
        .agg(
            F.count("named").alias("title_rows"),
            F.count("credit").alias("credit_rows"),
            F.max("named").alias("staged"),
        )
    )
    is_staged = F.col("staged")
    has_credits = F.col("credit_rows") > 0
    problem = (
        F.when(is_staged.isNull(), "unknown_title")
        .when(~is_staged & has_credits, "title_not_staged")
        .when(is_staged & ~has_credits, "no_credits")
    )
    return counts.select(
        "id", problem.alias("problem"), "title_rows", "credit_rows"
    ).where(F.isnotnull("problem"))


def find_name_collisions(credits: DataFrame) -> DataFrame:
    """Return actor names shared by multiple person ids, each with the person who has the most titles."""
    actors = (
        filter_named_credits(credits, ACTOR)
        .where(F.isnotnull("person_id"))
        .withColumnRenamed("name", "actor_name")
    )
    # Few names are shared, so filter to them first to avoid two distinct counts over all credits.
    is_shared = (F.min("person_id") != F.max("person_id")).alias("is_shared")
    shared_names = materialize_as_parquet(
        actors.groupBy("actor_name").agg(is_shared).where("is_shared")
    )
    collisions = actors.join(shared_names, "actor_name", "left_semi")

    # The subtotal row (null person_id) counts distinct titles across everyone with that name.
    by_person = collisions.groupingSets(
        [["actor_name", "person_id"], ["actor_name"]], "actor_name", "person_id"
    )
    counts = by_person.agg(F.count_distinct("id").alias("titles"))
    top_person = F.min(
        F.when(
            F.isnotnull("person_id"), F.struct(-F.col("titles"), "person_id", "titles")
        )
    )
    return counts.groupBy("actor_name").agg(
        F.count("person_id").alias("people"),
        F.max("titles").alias("titles"),
        top_person["person_id"].alias("main_person_id"),
        top_person["titles"].alias("main_titles"),
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every archived CSV file without loading it, so issues can be reported to the supplier.

    Returns one row per file: whether it missed the arrival deadline, its missing and extra header columns,
    and counts of records that are blank, have an unclosed quote, have too few or too many fields, or are valid.
    """
    return audit_deliveries(
        read_table(spark, data_dir, "csv_files"),
        read_table(spark, data_dir, "csv_records"),
    )


def delivery_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag archived CSV files with too few records to be a full export.

    Returns one row per file. ``cut_short`` is true if the file has fewer than half the records of the
    largest file from the same source in the previous seven days.
    """
    return audit_volume_changes(
        read_table(spark, data_dir, "csv_files"),
        read_table(spark, data_dir, "csv_records"),
    )


def number_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all title feed values that would fail a cast in staging, where a run stops at the first failure.

    Returns one row per numeric column and invalid value (``not_a_number`` or ``overflow``), with the
    affected row and title counts and the time the value was first loaded.
    """
    return find_cast_failures(read_table(spark, data_dir, "title_feed"))


def title_credit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ids silently dropped when joining today's credits to today's titles.

    Returns one row per unmatched id with its ``problem``: ``unknown_title`` for orphaned credits,
    ``title_not_staged`` for credits whose title has a null name, or ``no_credits`` for a staged title with none.
    """
    return find_title_credit_gaps(
        read_table(spark, data_dir, "titles_raw"),
        read_table(spark, data_dir, "credits_raw"),
    )


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the actors fact, which is keyed by name, aggregates different people together.

    Returns one row per actor name with multiple supplier person ids: the number of people and titles
    it covers, and the person with the most titles.
    """
    return find_name_collisions(read_table(spark, data_dir, "credits_raw"))
