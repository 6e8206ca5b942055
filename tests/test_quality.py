from collections import Counter

import pytest

from reelmart.errors import DataTestError
from reelmart.frames import create_small_df
from reelmart.models.lineage import ALL_TABLES
from reelmart.plans.layers import merge_facts, stage_export
from reelmart.plans.report import get_environment_warehouse, run_report
from reelmart.plans.suite import (
    build_and_test,
    data_test_changes,
    data_test_suite,
    failure_audit,
)
from reelmart.quality.declarations import (
    CATALOGUE_TESTS,
    DataTest,
    accepted_range,
    accepted_values,
    not_null,
    unique,
)
from reelmart.quality.drift import drift, export_buckets
from reelmart.quality.freshness import freshness
from reelmart.quality.impact import compute_bad_row_impact
from reelmart.quality.quarantine import quarantine, quarantine_table
from reelmart.quality.testing import (
    RESULTS_TABLE,
    audit_table_name,
    count_failures,
    require_passed,
    run_tests,
    get_worst_status,
)
from tests.support import credit, hours, collect_sorted_rows, title
from tests.two_days import CREDITS_1, DAY_1, TITLES_1, export, first_day


@pytest.fixture
def table(spark):
    rows = [("a", 0), ("a", 5), ("A", 10), ("b", 11), (None, None), (None, -1)]
    return {"t": create_small_df(spark, rows, "code string, size int")}


def test_catalogue_declares_forty_tests():
    counts_by_kind = Counter(test.kind for test in CATALOGUE_TESTS)
    assert counts_by_kind == {
        "not_null": 23,
        "unique": 5,
        "accepted_values": 5,
        "accepted_range": 7,
    }
    assert [test.name for test in CATALOGUE_TESTS if test.severity == "warn"] == [
        "titles_raw.title.not_null"
    ]


@pytest.mark.parametrize(
    "test, failing",
    [
        (not_null("t", "code")[0], [(None, None), (None, -1)]),
        (unique("t", "code"), [("a", 2)]),
        (unique("t", "size"), []),
        (accepted_values("t", "code", ["b"]), [("A", 1), ("a", 2)]),
        (accepted_range("t", "size", 0, 10), [(None, -1), ("b", 11)]),
        (
            accepted_range("t", "size", 0, 10, inclusive=False),
            [(None, -1), ("A", 10), ("a", 0), ("b", 11)],
        ),
        (accepted_range("t", "size", minimum=0), [(None, -1)]),
        (accepted_range("t", "size", maximum=11), []),
    ],
)
def test_each_data_test_kind_reports_expected_failures(warehouse, table, test, failing):
    with warehouse.transaction() as tx:
        (result,) = run_tests(tx, table, [test])
    assert result.failures == len(failing)
    assert collect_sorted_rows(warehouse.read(audit_table_name(test))) == failing


def test_new_run_overwrites_audit_tables(warehouse, table):
    tests = [unique("t", "code"), *not_null("t", "size")]
    audits = []
    for df in (table["t"], table["t"].where("size > 0")):
        with warehouse.transaction() as tx:
            run_tests(tx, {"t": df}, tests)
        audits.append([warehouse.read(audit_table_name(test)) for test in tests])
    for failed_audit_df, passed_audit_df in zip(*audits):
        assert (failed_audit_df.count(), passed_audit_df.count()) == (1, 0)
        assert failed_audit_df.dtypes == passed_audit_df.dtypes


def test_full_row_is_audited_for_each_failed_test(warehouse, table):
    tests = [
        *not_null("t", "code"),
        accepted_range("t", "size", 0),
        unique("t", "code"),
        unique("t", "size"),
    ]
    with warehouse.transaction() as tx:
        run_tests(tx, table, tests)
    audits = [
        collect_sorted_rows(warehouse.read(audit_table_name(test))) for test in tests
    ]
    assert audits == [[(None, None), (None, -1)], [(None, -1)], [("a", 2)], []]


def test_warnings_do_not_fail_validation(table):
    warning_results = count_failures(table, not_null("t", "code", severity="warn"))
    assert get_worst_status(warning_results) == "warn"
    require_passed(warning_results)
    with pytest.raises(DataTestError, match="t.size.not_null"):
        require_passed(warning_results + count_failures(table, not_null("t", "size")))


@pytest.mark.parametrize(
    "kind, severity",
    [
        ("odd", "warn"),
        ("unique", "fatal"),
        ("accepted_range", "warn"),
        ("accepted_values", "warn"),
    ],
)
def test_rejects_unknown_or_incomplete_declarations(kind, severity):
    with pytest.raises(ValueError):
        DataTest("t", "code", kind, severity=severity)


def test_suite_detects_invalid_rows_in_synthetic_export(spark, warehouse):
    assert not build_and_test(warehouse, first_day(spark)).passed
    results_df = warehouse.read(RESULTS_TABLE)
    assert results_df.count() == 40
    assert collect_sorted_rows(
        results_df.where("failures > 0"),
        "table_name",
        "column_name",
        "test_name",
        "failures",
        "status",
    ) == [
        ("credits_raw", "id", "not_null", 1, "fail"),
        ("credits_raw", "name", "not_null", 1, "fail"),
        ("credits_raw", "role", "accepted_values", 2, "fail"),
        ("popularity_fact", "type", "accepted_values", 1, "fail"),
        ("show_details_stage", "type", "accepted_values", 1, "fail"),
        ("titles_raw", "id", "not_null", 1, "fail"),
        ("titles_raw", "title", "not_null", 1, "warn"),
        ("titles_raw", "type", "accepted_values", 1, "fail"),
    ]


@pytest.mark.parametrize(
    "job", [data_test_suite, failure_audit, data_test_changes, run_report]
)
def test_quality_and_report_jobs_do_not_modify_existing_tables(
    spark, odd_dir, tmp_path, job
):
    warehouse = get_environment_warehouse(spark, str(tmp_path), "dev")
    with warehouse.transaction() as tx:
        stage_export(tx, first_day(spark))
        merge_facts(tx, DAY_1)
    job(spark, odd_dir, str(tmp_path if job is run_report else warehouse.root))
    snapshot = warehouse.snapshot()
    assert (
        RESULTS_TABLE in snapshot
        and {name: snapshot.tables[name] for name in ALL_TABLES if name in snapshot}
        == tx.tables
    )


def test_suite_completes_with_heavily_duplicated_id(spark, warehouse):
    """Materializing the popularity fact would produce ten billion rows."""
    daily_export = export(spark, [title("flood", imdb_score="11")])
    duplicated_df = daily_export.titles.selectExpr(
        "*", "explode(sequence(1, 100000)) AS copy"
    ).drop("copy")
    suite_run = build_and_test(warehouse, daily_export._replace(titles=duplicated_df))
    fact_failures = {
        test.name: failures
        for test, failures in suite_run.results
        if failures and "fact" in test.table
    }
    assert fact_failures == {
        "popularity_fact.id.unique": 1,
        "popularity_fact.imdb_score.accepted_range": 10**10,
    }
    assert suite_run.row_counts["popularity_fact"] == 10**10


def test_drift_is_fraction_of_values_that_changed_bucket(spark):
    old_titles = [title(key, imdb_score="7.1") for key in "abcd"]
    new_titles = [title("a", type="SHOW", imdb_score="7.9"), *old_titles[1:]]
    report_df = drift(
        *[export_buckets(export(spark, titles)) for titles in (old_titles, new_titles)]
    )
    assert collect_sorted_rows(report_df.where("drift > 0")) == [
        ("titles_raw", "type", 1, 0, 0.25, "warn")
    ]


def test_freshness_thresholds_are_exclusive_and_empty_table_is_error(spark):
    loads_df = create_small_df(
        spark, [(hours(-5),), (hours(0),)], "loaded_at timestamp"
    )
    report_df = freshness(
        {"full": loads_df, "empty": loads_df.limit(0)},
        [hours(age) for age in (-1, 25, 25.5, 49, 49.5)],
    )
    assert collect_sorted_rows(report_df, "age_hours", "status") == [
        *[(None, "error")] * 5,
        (-1, "pass"),
        (25, "pass"),
        (25.5, "warn"),
        (49, "warn"),
        (49.5, "error"),
    ]


def test_union_of_valid_and_quarantined_rows_equals_input(spark, warehouse):
    raw_tables = export(
        spark, [*TITLES_1, title("t1", type=None, release_year=None)], CREDITS_1
    ).raw_tables
    with warehouse.transaction() as tx:
        quarantine(tx, raw_tables)
    for name, raw_df in raw_tables.items():
        assert collect_sorted_rows(
            tx.read(name).unionByName(tx.read(quarantine_table(name)).drop("reasons"))
        ) == collect_sorted_rows(raw_df)
    assert collect_sorted_rows(
        tx.read(quarantine_table("titles_raw")), "id", "reasons"
    ) == [
        (None, "id_null"),
        ("t1", "id_repeated"),
        ("t1", "id_repeated,type_null,release_year_null"),
        ("t5", "type_unlisted"),
    ]
    assert (
        get_worst_status(
            count_failures({name: warehouse.read(name) for name in raw_tables})
        )
        == "warn"
    )


def test_quarantine_is_idempotent_per_load(spark, warehouse):
    def quarantine_and_get_ids(titles_df):
        with warehouse.transaction() as tx:
            quarantine(tx, {"titles_raw": titles_df})
        return collect_sorted_rows(tx.read(quarantine_table("titles_raw")), "id")

    first_load_df = export(spark, [title("good"), title("a", type=None)]).titles
    assert (
        quarantine_and_get_ids(first_load_df)
        == quarantine_and_get_ids(warehouse.read("titles_raw"))
        == quarantine_and_get_ids(first_load_df)
        == [("a",)]
    )
    assert quarantine_and_get_ids(
        export(spark, [title("b", type=None, loaded_at=hours(24))]).titles
    ) == [("a",), ("b",)]


def test_bad_row_impact_traces_invalid_titles_to_all_facts(spark):
    titles = [
        title("good", runtime="TBA"),
        title("twice", genres="['drama', 'Drama']"),
        title("twice", title=None, release_year=None),
        title("untyped", type=None, genres="['drama', 'war']"),
        title("unnamed", title=None, type="x"),
    ]
    credits = [
        credit("good", "Ann"),
        credit("good", "Bob"),
        credit("twice", "Ann"),
        credit("twice", "ann"),
    ]
    assert collect_sorted_rows(
        compute_bad_row_impact(
            export(spark, titles, [*credits, credit("untyped", "Ann")])
        )
    ) == [
        (
            "actors_dominating_fact",
            None,
            "DRAMA",
            "ANN",
            4,
            1,
            2,
            "id_repeated,type_null",
        ),
        ("actors_dominating_fact", None, "WAR", "ANN", 1, 0, 1, "type_null"),
        ("content_type_share_fact", None, "DRAMA", None, 3, 1, 1, "id_repeated"),
        (
            "popularity_fact",
            "twice",
            None,
            None,
            2,
            0,
            1,
            "id_repeated,release_year_null",
        ),
        ("popularity_fact", "untyped", None, None, 1, 0, 1, "type_null"),
    ]
