"""Incremental tracking of when each title entered and left the catalogue, based on the daily full exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.models.stage import named_titles
from reelmart.plans.load import load_day, get_loaded_date
from reelmart.schemas import RAW_TABLES
from reelmart.sources.archive import restore_landing
from reelmart.storage.warehouse import Snapshot, Warehouse

AVAILABILITY_TABLE = "title_availability"
_SCHEMA = "id string, spell_no int, title string, first_listed date, last_listed date, exports bigint, removed_on date"


def update_availability_periods(
    periods: DataFrame, titles: DataFrame, export_date: date
) -> DataFrame:
    """Apply one export: extend or close open periods, and start one for each listed id with no open period."""
    date_sql = f"DATE '{export_date}'"
    listed = named_titles(titles).groupBy("id").agg(F.min("title").alias("listed_as"))
    is_still_listed = "removed_on IS NULL AND listed_as IS NOT NULL"
    updated = periods.join(listed, "id", "left").selectExpr(
        "id",
        "spell_no",
        f"if({is_still_listed}, listed_as, title) AS title",
        "first_listed",
        f"if({is_still_listed}, {date_sql}, last_listed) AS last_listed",
        f"exports + int({is_still_listed}) AS exports",
        f"if({is_still_listed}, NULL, coalesce(removed_on, {date_sql})) AS removed_on",
    )
    period_counts = periods.groupBy("id").agg(
        F.max("spell_no").alias("spells"), F.count("removed_on").alias("ended")
    )
    added = listed.join(period_counts, "id", "left").where("spells <=> ended")
    return updated.union(
        added.selectExpr(
            "id",
            "nvl(spells, 0) + 1",
            "listed_as",
            date_sql,
            date_sql,
            "1L",
            "date(NULL)",
        )
    )


def read_availability_periods(snapshot: Snapshot) -> DataFrame:
    """Read all stored availability periods."""
    return snapshot.read_or_empty(AVAILABILITY_TABLE, _SCHEMA)


def track_availability(warehouse: Warehouse) -> None:
    """Update the stored periods from the loaded titles, unless that export or a later one was already applied."""
    with warehouse.transaction() as tx:
        export_date = get_loaded_date(tx)
        if export_date and export_date.isoformat() > tx.progress.get(
            AVAILABILITY_TABLE, ""
        ):
            tx.replace(
                AVAILABILITY_TABLE,
                update_availability_periods(
                    read_availability_periods(tx),
                    tx.read(RAW_TABLES["titles"]),
                    export_date,
                ),
            )
            tx.progress[AVAILABILITY_TABLE] = export_date.isoformat()


def title_availability(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load every archived date and track the periods during which each title was in the catalogue.

    Returns one row per run of consecutive exports that list an id with a title: its first and last date,
    export count, latest title, and the date of the first export that omitted it. Dates that fail to
    load neither open nor close a period.
    """
    landing, _, run_dates = restore_landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    for run_date in run_dates:
        load_day(warehouse, landing, run_date)
        track_availability(warehouse)
    return read_availability_periods(warehouse.snapshot())
