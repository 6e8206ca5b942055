"""Jobs that build all six models from an export, without quality gates, and run every data test on them.

The models are built in scratch space, so only test results and audits are written to the warehouse.
The popularity fact is never materialized: an id on n raw rows fans out to n squared fact rows, and
that is exactly when the tests need to finish. Each test reads a single column, so it can run on one
side of the join, weighted by the number of matching rows on the other.
"""

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.frames import create_small_df, union_all
from reelmart.models.facts import (
    prepare_popularity_inputs,
    spread_popularity,
    with_updated_at,
    uneven_title_ids,
)
from reelmart.models.lineage import ALL_TABLES, FACT_MODELS, POPULARITY
from reelmart.plans.layers import rebuild, stage_export
from reelmart.quality.declarations import (
    ACCEPTED_RANGE,
    CATALOGUE_TESTS,
    DataTest,
    get_tests_for_table,
)
from reelmart.quality.testing import (
    FAIL,
    RESULTS_TABLE,
    Result,
    audit_table_name,
    count_failures,
    count_rows,
    record_results,
    replace_audits,
    get_worst_status,
)
from reelmart.session import run_concurrently
from reelmart.sources.tables import (
    DEFAULT_TIMES,
    Export,
    RunTimes,
    read_both_exports,
    read_current_export,
)
from reelmart.storage.warehouse import Snapshot, Transaction, Warehouse

_UNEVEN_IDS = "uneven_title_ids"
_OVERVIEW_SCHEMA = (
    "table_name string, column_name string, test_name string, "
    "title_id string, text_value string, number_value double, n_records bigint"
)
_CHANGE_SCHEMA = (
    "table_name string, column_name string, test_name string, "
    "old_failures bigint, new_failures bigint, old_rows bigint, new_rows bigint, trend string"
)


class SuiteResult(NamedTuple):
    """Test results and per-table row counts for one export."""

    results: list[Result]
    row_counts: dict[str, int]

    @property
    def passed(self) -> bool:
        """Whether the export passed the suite. Warnings do not count as failures."""
        return get_worst_status(self.results) != FAIL


class DryRunBuild:
    """Build an export's models in a scratch transaction that is never committed.

    Descriptions make up most of a title row, so they are staged only with ``whole_rows`` or if a test reads them.
    """

    def __init__(self, export: Export, whole_rows: bool = False):
        self.export = export
        self.spark = export.titles.sparkSession
        self._scratch = Transaction(Warehouse(self.spark).snapshot())
        self._descriptions = whole_rows or any(
            test.column == "description" for test in CATALOGUE_TESTS
        )

    def stage(self) -> None:
        """Write the stage tables, raising if a numeric cast fails."""
        slim_export = self.export._replace(
            titles=self.export.titles.withColumn("description", F.lit(""))
        )
        stage_export(self._scratch, self.export if self._descriptions else slim_export)

    def build_facts(self) -> None:
        """Write all facts except popularity, plus the ids that fan out or drop rows in the popularity join."""
        scratch_tx = self._scratch
        other_facts = [fact for fact in FACT_MODELS if fact is not POPULARITY]
        run_concurrently(
            self.spark,
            lambda: rebuild(scratch_tx, other_facts, self.export.run_at),
            lambda: scratch_tx.replace(
                _UNEVEN_IDS, uneven_title_ids(*map(scratch_tx.read, POPULARITY.inputs))
            ),
        )

    def _tables(self) -> dict[str, DataFrame]:
        return self.export.raw_tables | {
            name: self._scratch.read(name) for name in self._scratch.tables
        }

    def check(self) -> SuiteResult:
        """Run all tests and count the rows in each table."""
        tables = self._tables()
        details, scores = prepare_popularity_inputs(
            *map(tables.get, POPULARITY.inputs), tables[_UNEVEN_IDS]
        )
        score_tests = [
            test
            for test in get_tests_for_table(POPULARITY.name)
            if test.column not in details.columns
        ]
        other_tests = [test for test in CATALOGUE_TESTS if test not in score_tests]
        unmaterialized = self.export.raw_tables | {POPULARITY.name: details}
        results, score_results, computed_counts = run_concurrently(
            self.spark,
            lambda: count_failures(tables | unmaterialized, other_tests),
            lambda: count_failures({POPULARITY.name: scores}, score_tests),
            lambda: count_rows(unmaterialized),
        )
        row_counts = {
            name: computed_counts.get(name, self._scratch.row_count(name))
            for name in ALL_TABLES
        }
        return SuiteResult(results + score_results, row_counts)

    def _suspect_popularity(self, tests: Sequence[DataTest]) -> DataFrame:
        """Return the popularity fact rows whose details or scores fail any of the given row-level tests."""
        details, scores = map(self._scratch.read, POPULARITY.inputs)

        def fails_any(df: DataFrame) -> Column:
            return reduce(
                or_,
                (test.suspect() for test in tests if test.column in df.columns),
                F.lit(False),
            )

        valid_details = details.where(~fails_any(details).eqNullSafe(True)).join(
            scores.where(fails_any(scores)), "id", "left_semi"
        )
        detail_failures = spread_popularity(details.where(fails_any(details)), scores)
        return with_updated_at(
            detail_failures.union(
                spread_popularity(valid_details, scores.where(fails_any(scores)))
            ),
            self.export.run_at,
        )

    def audit(self, tx: Transaction, results: Sequence[Result]) -> None:
        """Overwrite each test's audit table."""
        tables = self._tables()
        popularity_results = [
            result for result in results if result.test.table == POPULARITY.name
        ]
        row_results = [
            result for result in popularity_results if not result.test.counts_values
        ]
        failing_rows = self._suspect_popularity(
            [result.test for result in row_results if result.failures]
        )
        details, scores = prepare_popularity_inputs(
            *map(tables.get, POPULARITY.inputs), tables[_UNEVEN_IDS]
        )
        detail_results = [
            result
            for result in popularity_results
            if result not in row_results and result.test.column in details.columns
        ]
        audits = [
            (
                tables,
                [result for result in results if result not in popularity_results],
            ),
            ({POPULARITY.name: failing_rows}, row_results),
            ({POPULARITY.name: details}, detail_results),
            (
                {POPULARITY.name: scores},
                [
                    result
                    for result in popularity_results
                    if result not in row_results + detail_results
                ],
            ),
        ]
        run_concurrently(
            self.spark, *[partial(replace_audits, tx, *audit) for audit in audits]
        )


def build_and_test(
    warehouse: Warehouse, export: Export, audit: bool = False
) -> SuiteResult:
    """Build and test an export's models and store the results. With ``audit``, also store the failing records."""
    build = DryRunBuild(export, whole_rows=audit)
    build.stage()
    build.build_facts()
    suite_result = build.check()
    with warehouse.transaction() as tx:
        record_results(tx, suite_result.results, export.run_at)
        if audit:
            build.audit(tx, suite_result.results)
    return suite_result


def build_failure_overview(
    snapshot: Snapshot, tests: Sequence[DataTest] = CATALOGUE_TESTS
) -> DataFrame:
    """Union the audit tables of the given tests into a common schema."""

    def normalize_audit(test: DataTest) -> DataFrame:
        audit = snapshot.read(audit_table_name(test))
        columns = [
            f"'{test.table}' AS table_name",
            f"'{test.column}' AS column_name",
            f"'{test.kind}' AS test_name",
        ]
        if test.counts_values:
            return audit.selectExpr(
                *columns, f"string({test.column}) AS text_value", "n_records"
            )
        if "id" in audit.columns:
            columns.append("id AS title_id")
        if test.kind == ACCEPTED_RANGE:
            columns.append(f"double({test.column}) AS number_value")
        return audit.selectExpr(*columns, "1L AS n_records")

    failed_tests = [
        test for test in tests if snapshot.row_count(audit_table_name(test))
    ]
    return union_all(
        [
            create_small_df(snapshot.spark, [], _OVERVIEW_SCHEMA),
            *map(normalize_audit, failed_tests),
        ]
    )


def _classify_trend(
    old_failures: int, new_failures: int, old_rows: int, new_rows: int
) -> str:
    if not old_failures:
        return "broken" if new_failures else "passing"
    if not new_failures:
        return "fixed"
    return "worse" if new_failures * old_rows > old_failures * new_rows else "no_worse"


def data_test_suite(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    times: RunTimes = DEFAULT_TIMES,
) -> DataFrame:
    """Run all 40 declared data tests on today's raw, stage and fact tables.

    Returns one row per test, also stored in ``test_results``. ``failures`` counts rows for not-null and
    range tests, and distinct values for uniqueness and accepted-values tests. ``status`` is ``pass``
    if there are no failures, otherwise ``warn`` or ``fail`` depending on the test's severity.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    build_and_test(warehouse, read_current_export(spark, data_dir, times))
    return (
        warehouse.read(RESULTS_TABLE)
        .where(F.col("run_at") == times.current)
        .drop("run_at")
    )


def failure_audit(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    times: RunTimes = DEFAULT_TIMES,
) -> DataFrame:
    """Store today's data test failures so they can be investigated without rerunning the tests.

    Each test's ``audit/<table>.<column>.<kind>`` table is overwritten with its full failing rows or its
    failing values. The result lists all failures: rows by ``title_id`` and any out-of-range
    ``number_value``, and values as ``text_value`` with their row count in ``n_records``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    build_and_test(warehouse, read_current_export(spark, data_dir, times), audit=True)
    return build_failure_overview(warehouse.snapshot())


def data_test_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    times: RunTimes = DEFAULT_TIMES,
) -> DataFrame:
    """Compare test results for yesterday's and today's exports to separate regressions from known failures.

    Returns one row per test with its failure count and table row count for both days. ``trend`` is
    ``passing``, ``broken`` or ``fixed``; a test with failures on both days is ``worse`` if its failure
    rate increased, otherwise ``no_worse``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    old, new = (
        build_and_test(warehouse, export)
        for export in read_both_exports(spark, data_dir, times)
    )
    old_failures = dict(old.results)
    changes = []
    for test, failures in new.results:
        counts = (
            old_failures[test],
            failures,
            old.row_counts[test.table],
            new.row_counts[test.table],
        )
        changes.append(
            (test.table, test.column, test.kind, *counts, _classify_trend(*counts))
        )
    return create_small_df(spark, changes, _CHANGE_SCHEMA)
