"""Merge any set of declared facts, validating each separately so that a rejected fact does not block the others."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelmart.errors import NumericConversionError
from reelmart.models.lineage import FACT_MODELS, STAGE_MODELS, TITLE_COUNTRIES, Model
from reelmart.plans.layers import merge_into, rebuild, build_unique_source
from reelmart.plans.load import LOADED, load_day
from reelmart.session import map_concurrently
from reelmart.sources.archive import restore_landing
from reelmart.sources.landing import run_time
from reelmart.storage.warehouse import Transaction, Warehouse

MERGED, REFUSED = "merged", "refused"
MERGE_LOG = "merge_log"
DECLARED_FACTS = (*FACT_MODELS, TITLE_COUNTRIES)
_LOG_SCHEMA = (
    "run_date date, table_name string, source_rows bigint, repeated_keys bigint, status string, "
    "inserted bigint, updated bigint, rows_after bigint"
)


class GuardedMergeResult(NamedTuple):
    """Source counts and merge outcome for one fact table."""

    source_rows: int
    repeated_keys: int
    status: str
    inserted: int = 0
    updated: int = 0


def rejected_keys_table_name(model: Model) -> str:
    """Return the name of the table that records, per run, the duplicate keys that blocked a fact's merge."""
    return f"{model.name}_refused_keys"


def _merge_if_unique(
    tx: Transaction, model: Model, run_at: datetime
) -> GuardedMergeResult:
    observation = Observation()
    keys_df = model.source_keys(tx.read, run_at).observe(
        observation, F.expr("coalesce(sum(source_rows), 0) AS rows")
    )
    duplicates_df = keys_df.where("source_rows > 1").withColumn("run_at", F.lit(run_at))
    duplicate_key_count = tx.replace_labelled(
        rejected_keys_table_name(model), run_at.isoformat(), duplicates_df
    ).rows
    if duplicate_key_count:
        return GuardedMergeResult(observation.get["rows"], duplicate_key_count, REFUSED)
    counts = merge_into(tx, model, build_unique_source(tx, model, run_at))
    return GuardedMergeResult(
        counts.inserted + counts.updated, 0, MERGED, counts.inserted, counts.updated
    )


def merge_declared_facts(
    tx: Transaction, facts: Sequence[Model], run_at: datetime
) -> dict[str, GuardedMergeResult]:
    """Upsert each fact from the stored stage tables, leaving it unchanged if its source has duplicate keys.

    Key uniqueness is checked before each fact is written, regardless of its declaration. The results
    are recorded in ``merge_log``.
    """
    results_by_model = map_concurrently(
        tx.spark, lambda model: _merge_if_unique(tx, model, run_at), facts
    )
    results = {model.name: result for model, result in results_by_model.items()}
    log_rows = [
        (run_at.date(), name, *result, tx.row_count(name))
        for name, result in results.items()
    ]
    tx.record(MERGE_LOG, run_at.isoformat(), log_rows, _LOG_SCHEMA)
    return results


def declared_fact_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    facts: Sequence[Model] = DECLARED_FACTS,
) -> DataFrame:
    """Load, stage and merge every archived date, by default into the three core facts and the title countries fact.

    Returns one row per staged date and fact: source row and duplicate key counts, status (``merged``
    or ``refused``), insert and update counts, and the resulting row count. Keys that blocked a merge
    are stored in ``<fact>_refused_keys``.
    """
    landing, _, run_dates = restore_landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    for run_date in run_dates:
        if load_day(warehouse, landing, run_date) != LOADED:
            continue
        try:
            with warehouse.transaction() as tx:
                rebuild(tx, STAGE_MODELS, run_time(run_date))
        except NumericConversionError:
            continue
        with warehouse.transaction() as tx:
            merge_declared_facts(tx, facts, run_time(run_date))
    return warehouse.snapshot().read_or_empty(MERGE_LOG, _LOG_SCHEMA)
