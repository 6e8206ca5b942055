"""Build the stage and fact layers inside a transaction so that each layer is updated atomically."""

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelmart.errors import DuplicateMergeKeyError
from reelmart.frames import union_all
from reelmart.functions.numbers import conversion_errors
from reelmart.models.facts import popularity, find_duplicate_title_ids, with_updated_at
from reelmart.models.lineage import FACT_MODELS, POPULARITY, STAGE_MODELS, Model
from reelmart.operators.merge import (
    ACTION,
    ACTIONS,
    INSERTED,
    get_changed_rows,
    classify_merge,
)
from reelmart.session import map_concurrently, run_concurrently
from reelmart.sources.tables import Export
from reelmart.storage.warehouse import Transaction

Written = TypeVar("Written")

DUPLICATE_IDS_TABLE = f"{POPULARITY.name}_repeated_ids"
REJECTED_ROWS_TABLE = f"{POPULARITY.name}_rejected"


class MergeCounts(NamedTuple):
    """Row counts for a merge. ``restamped`` rows were matched but had unchanged values.

    ``measured`` is the post-merge sum of the model's measure, if it has one and the whole table was written.
    """

    inserted: int = 0
    changed: int = 0
    restamped: int = 0
    untouched: int = 0
    rejected_keys: int = 0
    measured: int | None = None

    @property
    def updated(self) -> int:
        return self.changed + self.restamped

    @property
    def rows_before(self) -> int:
        return self.updated + self.untouched

    @property
    def rows_after(self) -> int:
        return self.rows_before + self.inserted


def rebuild(
    tx: Transaction,
    models: Sequence[Model],
    run_at: datetime,
    reader: Callable[[str], DataFrame] | None = None,
) -> None:
    """Fully refresh independent models, reading inputs with ``reader`` if given, otherwise from the warehouse."""
    with conversion_errors():
        map_concurrently(
            tx.spark,
            lambda model: tx.replace(
                model.name, model.build(reader or tx.read, run_at)
            ),
            models,
        )


def stage_export(
    tx: Transaction, export: Export, models: Sequence[Model] = STAGE_MODELS
) -> None:
    """Rebuild stage tables from an export stored outside the warehouse."""
    rebuild(tx, models, export.run_at, export.raw_tables.get)


def merge_into(tx: Transaction, model: Model, source: DataFrame) -> MergeCounts:
    """Upsert rows with unique keys into a fact table, creating it if it does not exist.

    The table is rewritten, which is cheapest when the source covers most of it, as a full export
    does. Use :func:`merge_changes` when only a few rows change.
    """
    if model.name in tx:
        merged_df = classify_merge(tx.read(model.name), source, model.key)
    else:
        merged_df = source.withColumn(ACTION, F.lit(INSERTED))
    metric_exprs = [
        f"count_if({ACTION} = '{action}') AS {action}" for action in ACTIONS
    ]
    if model.measure:
        metric_exprs.append(f"coalesce(sum({model.measure}), 0) AS measured")
    observation = Observation()
    tx.replace(
        model.name,
        merged_df.observe(observation, *map(F.expr, metric_exprs)).drop(ACTION),
    )
    return MergeCounts(**observation.get)


def change_log_table_name(model: Model) -> str:
    """Return the name of the table that logs every row :func:`merge_changes` has written to a fact."""
    return f"{model.name}_changes"


def merge_changes(tx: Transaction, model: Model, source: DataFrame) -> MergeCounts:
    """Upsert like :func:`merge_into`, but write, timestamp and log only new or changed rows."""
    changes_df = get_changed_rows(
        tx.read_or_empty(model.name, source.schema), source, model.key
    )
    observation = Observation()
    changes_df = changes_df.observe(
        observation, F.count("changed_columns").alias("changed")
    )
    log_table = change_log_table_name(model)
    part, rows_before = run_concurrently(
        tx.spark,
        lambda: tx.warehouse.write_part(log_table, changes_df),
        lambda: tx.row_count(model.name),
    )
    tx.append_part(log_table, changes_df.schema, part)
    tx.patch(model.name, tx.scan(log_table, [part]).select(source.columns), model.key)
    rows_changed = observation.get["changed"]
    return MergeCounts(
        inserted=part.rows - rows_changed,
        changed=rows_changed,
        untouched=rows_before - rows_changed,
    )


def build_unique_source(tx: Transaction, model: Model, run_at: datetime) -> DataFrame:
    """Build a fact's merge source from the stored stage tables, assuming its keys are already known to be unique."""
    if model is POPULARITY:
        # With no duplicate ids, the join does not need salting.
        return with_updated_at(popularity(*map(tx.read, model.inputs)), run_at)
    return model.build(tx.read, run_at)


def build_validated_source(
    tx: Transaction, model: Model, run_at: datetime
) -> DataFrame:
    """Build a fact's merge source from the stage tables, raising :class:`DuplicateMergeKeyError` on duplicate keys."""
    if not model.grouped_by_key:
        duplicate = (
            model.source_keys(tx.read, run_at)
            .where("source_rows > 1")
            .orderBy(*model.key)
            .first()
        )
        if duplicate:
            key = ", ".join(map(repr, duplicate[:-1]))
            raise DuplicateMergeKeyError(
                f"{model.name} would get {duplicate.source_rows} rows for the key {key}"
            )
    return build_unique_source(tx, model, run_at)


def write_popularity_with_quarantine(
    tx: Transaction, run_at: datetime, writer: Callable[[DataFrame], Written]
) -> tuple[Written, int]:
    """Call ``writer`` on the popularity source, excluding duplicate ids; return its result and the rejected id count.

    The rejected details and scores are quarantined in ``REJECTED_ROWS_TABLE`` as a union rather than
    a join, so an id with n rows takes O(n) space instead of O(n^2).
    """
    stage_dfs = {name: tx.read(name) for name in POPULARITY.inputs}
    is_rejected = F.col("source_rows") > 1
    observation = Observation()
    observed_df = find_duplicate_title_ids(*stage_dfs.values()).observe(
        observation, F.count_if(is_rejected).alias("keys")
    )
    tx.replace(DUPLICATE_IDS_TABLE, observed_df)
    duplicates_df = tx.read(DUPLICATE_IDS_TABLE)

    def write_rejected() -> None:
        combined_df = union_all(
            df.withColumn("stage_table", F.lit(name)) for name, df in stage_dfs.items()
        )
        tx.replace(
            REJECTED_ROWS_TABLE,
            combined_df.join(duplicates_df.where(is_rejected), "id").withColumn(
                "loaded_at", F.lit(run_at)
            ),
        )

    source = popularity(
        *[df.join(duplicates_df, "id", "left_anti") for df in stage_dfs.values()]
    )
    write_result, _ = run_concurrently(
        tx.spark, lambda: writer(with_updated_at(source, run_at)), write_rejected
    )
    return write_result, observation.get["keys"]


def merge_facts(
    tx: Transaction,
    run_at: datetime,
    models: Sequence[Model] = FACT_MODELS,
    set_aside_repeats: bool = False,
    changed_only: bool = False,
) -> dict[str, MergeCounts]:
    """Build and upsert facts from the stored stage tables. With ``changed_only``, write only new or changed rows.

    Rows are never deleted. A duplicate key in any fact fails the merge, except that
    ``set_aside_repeats`` quarantines the popularity fact's duplicate title ids instead.
    """
    merge_fn = merge_changes if changed_only else merge_into

    def merge_fact(model: Model) -> MergeCounts:
        if model is not POPULARITY or not set_aside_repeats:
            return merge_fn(tx, model, build_validated_source(tx, model, run_at))
        counts, rejected_keys = write_popularity_with_quarantine(
            tx, run_at, lambda source: merge_fn(tx, model, source)
        )
        return counts._replace(rejected_keys=rejected_keys)

    return {
        model.name: counts
        for model, counts in map_concurrently(tx.spark, merge_fact, models).items()
    }
