"""Run data tests and persist their results and failing records."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import cache, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.errors import DataTestError
from reelmart.frames import ROW_COUNT_COLUMN, union_all
from reelmart.quality.declarations import (
    ACCEPTED_RANGE,
    ACCEPTED_VALUES,
    CATALOGUE_TESTS,
    NOT_NULL,
    UNIQUE,
    WARN,
    DataTest,
)
from reelmart.session import map_concurrently
from reelmart.storage.warehouse import Transaction

PASS, FAIL = "pass", "fail"
RESULTS_TABLE = "test_results"
_TEST_INDEX_COLUMN = "failed_test"
_RESULTS_SCHEMA = (
    "run_at timestamp, table_name string, column_name string, test_name string, "
    "severity string, failures bigint, status string"
)

# SQL aggregate that derives each test kind's failure count from the ``count`` of candidate rows per value.
_FAILURES_BY_KIND = {
    NOT_NULL: "sum(count)",
    ACCEPTED_RANGE: "sum(count)",
    ACCEPTED_VALUES: "count(*)",
    UNIQUE: "count_if(count > 1)",
}


class Result(NamedTuple):
    """A data test and the number of rows or values that failed it."""

    test: DataTest
    failures: int

    @property
    def status(self) -> str:
        if not self.failures:
            return PASS
        return WARN if self.test.severity == WARN else FAIL


def get_tests_with_status(results: Iterable[Result], status: str) -> list[DataTest]:
    """Return the tests whose result has the given status."""
    return [result.test for result in results if result.status == status]


def get_worst_status(results: Iterable[Result]) -> str:
    """Return the most severe status among the results."""
    return max(
        (result.status for result in results),
        key=(PASS, WARN, FAIL).index,
        default=PASS,
    )


def require_passed(results: Iterable[Result]) -> None:
    """Raise :class:`DataTestError` if any test failed. Warnings are ignored."""
    failed_tests = get_tests_with_status(results, FAIL)
    if failed_tests:
        raise DataTestError(
            "failed tests: " + ", ".join(test.name for test in failed_tests)
        )


def _group_by_table(tests: Iterable[DataTest]) -> dict[str, list[DataTest]]:
    tests_by_table = defaultdict(list)
    for test in tests:
        tests_by_table[test.table].append(test)
    return tests_by_table


def _copies(df: DataFrame) -> Column:
    return F.col(ROW_COUNT_COLUMN) if ROW_COUNT_COLUMN in df.columns else F.lit(1)


def _candidate_failure_filter(tests: Iterable[DataTest]) -> Column:
    return reduce(or_, [test.suspect() for test in tests])


@cache
def _candidate_failure_exprs(tests: tuple[DataTest, ...]) -> tuple[Column, Column]:
    """Return a filter for one table's candidate failures and an expression emitting a row per matching ``test``."""

    def build_candidate_struct(test: DataTest) -> Column:
        value = F.col(test.column) if test.counts_values else F.lit(None)
        return F.when(
            test.suspect(),
            F.struct(
                F.lit(test.name).alias("test"), value.cast("string").alias("value")
            ),
        )

    return _candidate_failure_filter(tests), F.inline(
        F.array(*map(build_candidate_struct, tests))
    )


def failure_counts(
    tables: Mapping[str, DataFrame], tests: Sequence[DataTest]
) -> DataFrame:
    """Return one row per ``test`` that has candidate failures, with a failure count column for each test kind.

    Each table is scanned once, reading only the tested columns. Counts are partially aggregated before the shuffle.
    """

    def select_candidates(df: DataFrame, table_tests: Sequence[DataTest]) -> DataFrame:
        is_candidate, per_test_expr = _candidate_failure_exprs(tuple(table_tests))
        return df.where(is_candidate).select(
            per_test_expr, _copies(df).alias(ROW_COUNT_COLUMN)
        )

    tests_by_table = _group_by_table(test for test in tests if test.table in tables)
    candidates = union_all(
        select_candidates(tables[table], table_tests)
        for table, table_tests in tests_by_table.items()
    )
    value_counts = (
        candidates.where("test IS NOT NULL")
        .groupBy("test", "value")
        .agg(F.sum(ROW_COUNT_COLUMN).alias("count"))
    )
    return value_counts.groupBy("test").agg(
        *[
            F.expr(f"{count_sql} AS {kind}")
            for kind, count_sql in _FAILURES_BY_KIND.items()
        ]
    )


def count_failures(
    tables: Mapping[str, DataFrame], tests: Sequence[DataTest] = CATALOGUE_TESTS
) -> list[Result]:
    """Evaluate all tests declared for the given tables in one query.

    Rows are weighted by ``ROW_COUNT_COLUMN`` if the table has it.
    """
    tests = [test for test in tests if test.table in tables]
    if len({test.name for test in tests}) < len(tests):
        raise ValueError("a column can have only one test of each kind")
    counts_by_test = (
        {row["test"]: row for row in failure_counts(tables, tests).collect()}
        if tests
        else {}
    )
    return [
        Result(
            test,
            counts_by_test[test.name][test.kind] if test.name in counts_by_test else 0,
        )
        for test in tests
    ]


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each table in one query, weighting by ``ROW_COUNT_COLUMN`` where present."""
    counts = (
        df.agg(F.lit(name), F.sum(_copies(df))).toDF("name", "rows")
        for name, df in tables.items()
    )
    return {name: count or 0 for name, count in union_all(counts).collect()}


def get_failing_values(df: DataFrame, test: DataTest) -> DataFrame:
    """Return the distinct values that fail a uniqueness or accepted-values test, each with its ``n_records``."""
    value_counts = (
        df.where(test.suspect())
        .groupBy(test.column)
        .agg(F.sum(_copies(df)).alias("n_records"))
    )
    return (
        value_counts.where(F.col("n_records") > 1)
        if test.kind == UNIQUE
        else value_counts
    )


def _get_failing_records(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Return one table's failing rows and values, once per failed test, tagged with that test's index."""
    failure_dfs = [
        get_failing_values(df, test).withColumn(_TEST_INDEX_COLUMN, F.lit(index))
        for index, test in enumerate(tests)
        if test.counts_values
    ]
    row_tests = {
        index: test for index, test in enumerate(tests) if not test.counts_values
    }
    if row_tests:
        failed_indices = F.array_compact(
            F.array(
                *[F.when(test.suspect(), index) for index, test in row_tests.items()]
            )
        )
        failure_dfs.append(
            df.where(_candidate_failure_filter(row_tests.values())).withColumn(
                _TEST_INDEX_COLUMN, F.explode_outer(failed_indices)
            )
        )
    return union_all(failure_dfs)


def audit_table_name(test: DataTest) -> str:
    """Return the name of the audit table that holds the failures from the test's latest run."""
    return f"audit/{test.name}"


def _replace_audit_tables(
    tx: Transaction,
    df: DataFrame,
    tests: Sequence[DataTest],
    failed_tests: Sequence[DataTest],
) -> None:
    """Replace the audit tables for one table's tests, writing all failures in a single Spark job."""
    parts_by_test = {}
    if failed_tests:
        failures = _get_failing_records(df, failed_tests)
        written_parts = tx.warehouse.write_numbered_parts(
            f"audit/{failed_tests[0].table}",
            failures,
            _TEST_INDEX_COLUMN,
            len(failed_tests),
        )
        parts_by_test = dict(zip(failed_tests, written_parts))
    for test in tests:
        schema = (
            StructType([df.schema[test.column]]).add("n_records", "long")
            if test.counts_values
            else df.schema
        )
        tx.assemble(
            audit_table_name(test),
            schema,
            [parts_by_test[test]] if test in parts_by_test else [],
        )


def replace_audits(
    tx: Transaction, tables: Mapping[str, DataFrame], results: Sequence[Result]
) -> None:
    """Replace the audit table for each test in ``results``. Only tables with failures are scanned."""
    tests_by_table = _group_by_table(result.test for result in results)
    failed_by_table = _group_by_table(
        result.test for result in results if result.failures
    )
    map_concurrently(
        tx.spark,
        lambda name: _replace_audit_tables(
            tx, tables[name], tests_by_table[name], failed_by_table.get(name, [])
        ),
        tests_by_table,
    )


def run_tests(
    tx: Transaction,
    tables: Mapping[str, DataFrame],
    tests: Sequence[DataTest] = CATALOGUE_TESTS,
) -> list[Result]:
    """Run every test declared for the given tables and replace each test's audit table.

    A failing test does not stop the others.
    """
    results = count_failures(tables, tests)
    replace_audits(tx, tables, results)
    return results


def record_results(
    tx: Transaction, results: Iterable[Result], run_at: datetime
) -> None:
    """Append a run's results to the results table, overwriting any existing results for the same run."""

    def to_row(result: Result) -> tuple:
        test = result.test
        return (
            run_at,
            test.table,
            test.column,
            test.kind,
            test.severity,
            result.failures,
            result.status,
        )

    tx.record(RESULTS_TABLE, run_at.isoformat(), map(to_row, results), _RESULTS_SCHEMA)
