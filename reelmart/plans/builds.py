"""Jobs that build individual models or the whole stage layer from the exports in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.frames import create_small_df
from reelmart.models.facts import actors_of, shares_of
from reelmart.models.lineage import (
    ACTORS,
    CREDITS,
    DETAILS,
    POPULARITY,
    SCORES,
    SHARES,
    STAGE_MODELS,
    Model,
)
from reelmart.models.stage import usable_credits
from reelmart.plans.layers import rebuild, stage_export
from reelmart.session import map_concurrently
from reelmart.sources.tables import (
    DEFAULT_TIMES,
    Export,
    RunTimes,
    read_both_exports,
    read_current_export,
)
from reelmart.storage.warehouse import Warehouse

_RECONCILIATION_SCHEMA = (
    "table_name string, rows_before bigint, rows_read bigint, "
    "rows_filtered bigint, rows_collapsed bigint, rows_written bigint"
)


def run_stage_layer(warehouse: Warehouse, export: Export) -> DataFrame:
    """Atomically overwrite all three stage tables and return a row count reconciliation for each."""
    before = warehouse.snapshot()
    with warehouse.transaction() as tx:
        stage_export(tx, export)

    # Run separate count jobs: metrics observed before a shuffle double-count when tasks rerun after executor loss.
    inputs = export.raw_tables | {"usable_credits": usable_credits(export.credits)}
    counts = map_concurrently(
        warehouse.spark, lambda name: inputs[name].count(), inputs
    )

    def reconcile_counts(model: Model) -> tuple:
        rows_read = counts[model.inputs[0]]
        rows_written = tx.row_count(model.name)
        rows_valid = counts["usable_credits"] if model is CREDITS else rows_written
        return (
            model.name,
            before.row_count(model.name),
            rows_read,
            rows_read - rows_valid,
            rows_valid - rows_written,
            rows_written,
        )

    return create_small_df(
        warehouse.spark, map(reconcile_counts, STAGE_MODELS), _RECONCILIATION_SCHEMA
    )


def _build_stage_table(warehouse: Warehouse, export: Export, model: Model) -> DataFrame:
    with warehouse.transaction() as tx:
        stage_export(tx, export, [model])
    return tx.read(model.name)


def show_details_stage(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    times: RunTimes = DEFAULT_TIMES,
) -> DataFrame:
    """Overwrite title details from the current export, with one typed row per raw row that has an id and a title.

    Year, runtime and seasons are cast to integers, a blank certification becomes null, and a list such
    as ``['drama', 'war']`` becomes ``DRAMA, WAR``. An invalid numeric value raises
    :class:`NumericConversionError` and leaves the existing table unchanged.
    """
    return _build_stage_table(
        Warehouse(spark, warehouse_dir),
        read_current_export(spark, data_dir, times),
        DETAILS,
    )


def credits_stage(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    times: RunTimes = DEFAULT_TIMES,
) -> DataFrame:
    """Overwrite the credits table with the current export's deduplicated actor and director credits.

    Names are trimmed and uppercased so that a person's credits aggregate regardless of case or
    padding. Other roles, and credits missing an id or a name, are filtered out.
    """
    return _build_stage_table(
        Warehouse(spark, warehouse_dir),
        read_current_export(spark, data_dir, times),
        CREDITS,
    )


def scores_votes_stage(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    times: RunTimes = DEFAULT_TIMES,
) -> DataFrame:
    """Overwrite scores, votes and popularity from the current export, with one typed row per raw row that has an id.

    Missing values stay null, since zeros would bias averages downward. An invalid numeric value raises
    :class:`NumericConversionError` and leaves the existing table unchanged.
    """
    return _build_stage_table(
        Warehouse(spark, warehouse_dir),
        read_current_export(spark, data_dir, times),
        SCORES,
    )


def popularity_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    times: RunTimes = DEFAULT_TIMES,
) -> DataFrame:
    """Fully refresh the popularity fact with the details and scores of each title in the current export.

    Details and scores are joined on id without filtering or deduplication, so an id that appears twice
    in the source fans out to four rows. The merge jobs reject duplicate ids instead.
    """
    export = read_current_export(spark, data_dir, times)
    with Warehouse(spark, warehouse_dir).transaction() as tx:
        stage_export(tx, export, [DETAILS, SCORES])
        rebuild(tx, [POPULARITY], export.run_at)
    return tx.read(POPULARITY.name)


def actors_dominating_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    times: RunTimes = DEFAULT_TIMES,
) -> DataFrame:
    """Fully refresh the actors fact with the current export's performance counts per actor and genre.

    Each distinct acting credit counts once per genre of its title, so two characters in one title
    count as two performances. Credits with no matching title are excluded.
    """
    return Warehouse(spark, warehouse_dir).store(
        ACTORS.name, actors_of(read_current_export(spark, data_dir, times))
    )


def content_type_share_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    times: RunTimes = DEFAULT_TIMES,
) -> DataFrame:
    """Fully refresh the share fact with the current export's movie and show counts and percentages per genre.

    Titles of any other type count only toward ``total_content``, so the two shares may not sum to 100.
    """
    return Warehouse(spark, warehouse_dir).store(
        SHARES.name, shares_of(read_current_export(spark, data_dir, times))
    )


def stage_layer_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    times: RunTimes = DEFAULT_TIMES,
) -> DataFrame:
    """Stage the prior export, overwrite it with the current one, and reconcile the current row counts.

    Returns one row per stage table, where ``rows_read`` is the sum of invalid rows filtered out,
    duplicates removed and rows written. The three tables are updated atomically.
    """
    prior, current = read_both_exports(spark, data_dir, times)
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as tx:
        stage_export(tx, prior)
    return run_stage_layer(warehouse, current)
