"""Quarantine invalid raw rows so that a few failures do not block an entire delivery."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.frames import quoted, union_all
from reelmart.functions.text import concat_matching_names
from reelmart.quality.declarations import (
    ACCEPTED_RANGE,
    ACCEPTED_VALUES,
    ERROR,
    NOT_NULL,
    UNIQUE,
    DataTest,
    get_tests_for_table,
)
from reelmart.quality.testing import require_passed, run_tests
from reelmart.session import map_concurrently
from reelmart.sources.tables import read_current_export
from reelmart.storage.scratch import materialize_as_parquet
from reelmart.storage.warehouse import Transaction, Warehouse

# Suffix appended to the column name to form a failure reason, by test kind, in reporting order.
REASONS = {
    NOT_NULL: "null",
    UNIQUE: "repeated",
    ACCEPTED_VALUES: "unlisted",
    ACCEPTED_RANGE: "out_of_range",
}

# Descriptive columns that help identify a quarantined row in the report.
_LABEL_AND_KIND = {"titles_raw": ("title", "type"), "credits_raw": ("name", "role")}


def get_blocking_tests(
    columns: Sequence[str], tests: Sequence[DataTest]
) -> dict[str, DataTest]:
    """Return the error-severity tests keyed by failure reason, ordered by column and then test kind."""
    sorted_tests = sorted(
        tests,
        key=lambda test: (columns.index(test.column), list(REASONS).index(test.kind)),
    )
    return {
        f"{test.column}_{REASONS[test.kind]}": test
        for test in sorted_tests
        if test.severity == ERROR
    }


def with_failure_reasons(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Add a ``reasons`` column listing the error-severity tests each row fails, or an empty string if none.

    Every row that shares a duplicated value fails the uniqueness test.
    """
    columns = df.columns
    failure_conditions = {}
    for reason, test in get_blocking_tests(columns, tests).items():
        failure_conditions[reason] = test.suspect()
        if test.kind == UNIQUE:
            duplicates = (
                df.where(test.suspect())
                .groupBy(test.column)
                .count()
                .where(F.col("count") > 1)
            )
            df = df.join(
                materialize_as_parquet(
                    duplicates.select(test.column, F.lit(True).alias(reason))
                ),
                test.column,
                "left",
            )
            failure_conditions[reason] = F.col(reason)
    return df.select(
        *map(quoted, columns),
        concat_matching_names(failure_conditions).alias("reasons"),
    )


def quarantine_table(table: str) -> str:
    """Return the name of the quarantine table for ``table``."""
    return f"{table}_quarantine"


def quarantine(tx: Transaction, raw_tables: Mapping[str, DataFrame]) -> None:
    """Write each raw table's valid rows, quarantine the invalid ones, then verify that the valid rows pass.

    Quarantined rows from other loads are preserved, as are this load's if it has already been cleaned.
    """
    outputs = {}
    for name, df in raw_tables.items():
        flagged_df = with_failure_reasons(df, get_tests_for_table(name))
        outputs[name] = flagged_df.where(F.col("reasons") == "").drop("reasons")
        outputs[quarantine_table(name)] = invalid_df = flagged_df.where(
            F.col("reasons") != ""
        )
        if quarantine_table(name) in tx:
            existing_df = tx.read(quarantine_table(name)).join(
                invalid_df.select("loaded_at").distinct(), "loaded_at", "left_anti"
            )
            outputs[quarantine_table(name)] = union_all([invalid_df, existing_df])
    map_concurrently(tx.spark, lambda name: tx.replace(name, outputs[name]), outputs)
    require_passed(run_tests(tx, {name: tx.read(name) for name in raw_tables}))


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine and report the rows in the current export that fail source tests.

    Valid and invalid rows are both stored with all their columns, and the valid rows are retested. Returns
    each quarantined row's id, its title or name as ``label``, its type or role as ``kind``, and all its
    ``reasons``, such as ``id_repeated,type_null``. Warn-severity tests never quarantine a row.
    """
    with Warehouse(spark, warehouse_dir).transaction() as tx:
        quarantine(tx, read_current_export(spark, data_dir).raw_tables)
    return union_all(
        tx.read(quarantine_table(table)).select(
            F.lit(table).alias("table_name"),
            "id",
            F.col(label_column).alias("label"),
            F.col(kind_column).alias("kind"),
            "reasons",
        )
        for table, (label_column, kind_column) in _LABEL_AND_KIND.items()
    )
