"""Test the daily run and the gated build on landing zone files. The data errors in these files are synthetic."""

import pytest

from reelmart.models.lineage import ACTORS, ALL_TABLES, FACT_MODELS, POPULARITY, SHARES
from reelmart.plans import daily
from reelmart.plans.daily import RunOptions, run_day, run_environment
from reelmart.plans.gated import build_day
from reelmart.plans.load import LOAD_LOG, get_extra_columns, load_day
from reelmart.plans.recovery import simulate_crashed_run, find_differing_tables
from reelmart.plans.report import (
    NOTIFICATIONS_TABLE,
    RUN_HISTORY,
    get_environment_warehouse,
    run_report,
)
from reelmart.quality.quarantine import quarantine
from reelmart.quality.testing import RESULTS_TABLE
from reelmart.sources.landing import run_time
from reelmart.storage.warehouse import Warehouse
from tests.support import collect_sorted_rows, write_inputs
from tests.two_days import (
    CREDITS_1,
    CREDITS_CSV,
    TITLES_1,
    TITLES_CSV,
    deliver_file,
    deliver_daily_files,
    march_date,
)

RAW = set(ALL_TABLES[:2])
STAGE = set(ALL_TABLES[2:5])
FACTS = {fact.name for fact in FACT_MODELS}


def test_malformed_file_leaves_both_raw_tables_unchanged(warehouse, landing):
    assert load_day(warehouse, landing, deliver_daily_files(landing, 1)) == "loaded"
    assert load_day(warehouse, landing, march_date(1)) == "loaded"
    assert (
        load_day(
            warehouse, landing, deliver_daily_files(landing, 2, "t2,Beta\n", 't2,"Bob')
        )
        == "load_failed"
    )
    for name in RAW:
        assert collect_sorted_rows(warehouse.read(name), "id", "loaded_at") == [
            ("t1", run_time(march_date(1)))
        ]
    load_log_df = warehouse.read(LOAD_LOG).where("source_name = 'titles'")
    assert collect_sorted_rows(
        load_log_df, "run_date", "rows_loaded", "table_rows", "table_run_date"
    ) == [
        (march_date(1), 1, 1, march_date(1)),
        (march_date(2), 0, 1, march_date(1)),
    ]


@pytest.mark.parametrize(
    "more_titles, outcome, tables",
    [
        ("t2,Beta,SHOW,1999,[],5,surplus\n", "load", set()),
        ("t2,Beta,SHOW,TBA\n", "stage", RAW),
        ("t1,Again,SHOW,1999\n", "facts", RAW | STAGE),
        ("t2,Beta,SHOW,1999,[],11\n", "tests", RAW | STAGE | FACTS),
    ],
)
def test_failed_step_aborts_run_and_preserves_earlier_output(
    warehouse, landing, more_titles, outcome, tables
):
    run = run_day(
        warehouse, landing, deliver_daily_files(landing, 1, more_titles), "prod"
    )
    assert run.outcome == outcome
    assert {name for name in ALL_TABLES if name in warehouse.snapshot()} == tables
    ((status, step, text),) = collect_sorted_rows(
        warehouse.read(NOTIFICATIONS_TABLE), "run_status", "step", "text"
    )
    assert (status, step) == ("failure", outcome)
    assert text.startswith(
        f"[prod] The run of 2024-03-01T06:00:00+00:00 failed in step {outcome}"
    )


def test_missing_file_fails_wait_step_in_target_environment_only(
    spark, landing, tmp_path
):
    deliver_file(landing, "titles", 1, TITLES_CSV)
    run = run_environment(
        spark, "staging", str(landing.root), str(tmp_path), march_date(1)
    )
    assert run.outcome == "wait" and "no credits file" in run.notice
    assert (
        NOTIFICATIONS_TABLE
        in get_environment_warehouse(spark, str(tmp_path), "staging").snapshot()
    )
    assert (
        NOTIFICATIONS_TABLE
        not in get_environment_warehouse(spark, str(tmp_path), "prod").snapshot()
    )
    with pytest.raises(ValueError, match="environment"):
        run_environment(spark, "live", str(landing.root), str(tmp_path), march_date(1))


def test_daily_run_is_idempotent(warehouse, landing):
    run_date = deliver_daily_files(landing, 1, "t2,,SHOW,1999\n")
    assert run_day(warehouse, landing, run_date).outcome == "success"
    first_snapshot = warehouse.snapshot()
    rerun = run_day(warehouse, landing, run_date)
    assert list(rerun.step_seconds) == ["wait", "load", "stage", "facts", "tests"]
    assert "40 tests ran, 1 warned" in rerun.notice
    assert find_differing_tables(first_snapshot, warehouse.snapshot()) == []
    assert [
        warehouse.read(name).count()
        for name in (NOTIFICATIONS_TABLE, RUN_HISTORY, RESULTS_TABLE)
    ] == [1, 8, 40]
    assert collect_sorted_rows(
        warehouse.read("audit/titles_raw.title.not_null"), "id", "type"
    ) == [("t2", "SHOW")]


def test_crashed_run_resumes_at_interrupted_step(spark, warehouse, landing):
    run_day(warehouse, landing, deliver_daily_files(landing, 1))
    run_date = deliver_daily_files(landing, 2, more_credits="t1,Ann,ACTOR,Villain\n")

    simulate_crashed_run(warehouse, landing, run_date, RAW, written="credits_raw")
    assert (
        len(warehouse.root.glob("credits_raw/*")) == 2
        and warehouse.read("credits_raw").count() == 1
    )

    simulate_crashed_run(warehouse, landing, run_date, FACTS, written=ACTORS.name)
    assert len(warehouse.root.glob(f"{ACTORS.name}/*")) == 2
    assert collect_sorted_rows(warehouse.read(ACTORS.name), "total_performances") == [
        (1,),
        (1,),
    ]

    resumed_run = run_day(Warehouse(spark, str(warehouse.root)), landing, run_date)
    assert list(resumed_run.step_seconds) == ["wait", "facts", "tests"]
    assert collect_sorted_rows(warehouse.read(ACTORS.name), "total_performances") == [
        (2,),
        (2,),
    ]


def test_crashed_run_restarts_after_another_date_is_loaded(warehouse, landing):
    simulate_crashed_run(
        warehouse,
        landing,
        deliver_daily_files(landing, 2, "t2,Beta,SHOW,1999\n"),
        STAGE,
        written="credits_stage",
    )
    load_day(warehouse, landing, deliver_daily_files(landing, 1))
    assert "load" in run_day(warehouse, landing, march_date(2)).step_seconds
    assert collect_sorted_rows(warehouse.read(POPULARITY.name), "id") == [
        ("t1",),
        ("t2",),
    ]


def test_empty_file_does_not_truncate_raw_tables(warehouse, landing):
    load_day(warehouse, landing, deliver_daily_files(landing, 1))
    run_date = deliver_daily_files(landing, 2)
    deliver_file(landing, "titles", 2, "", hours_late=0)
    run = run_day(warehouse, landing, run_date)
    assert run.outcome == "load" and run.notice.endswith("file 5: no content")
    assert warehouse.read("titles_raw").count() == 1


def test_unexpected_error_is_reported_and_reraised(warehouse, landing, monkeypatch):
    def raise_disk_full(*args):
        raise OSError("disk full")

    monkeypatch.setattr(daily, "rebuild", raise_disk_full)
    with pytest.raises(OSError):
        run_day(warehouse, landing, deliver_daily_files(landing, 1))
    assert collect_sorted_rows(
        warehouse.read(NOTIFICATIONS_TABLE), "run_status", "step"
    ) == [("failure", "stage")]


def test_gated_build_skips_only_tables_downstream_of_failure(warehouse, landing):
    def build_and_get_non_passing(run_date):
        build_results = build_day(warehouse, landing, run_date)
        return {
            name: result.status
            for name, result in build_results.items()
            if result.status != "passed"
        }

    assert build_and_get_non_passing(
        deliver_daily_files(landing, 1, more_credits="t1,Eve,WRITER\n")
    ) == {
        "credits_raw": "failed",
        "credits_stage": "skipped",
        ACTORS.name: "skipped",
    }
    assert collect_sorted_rows(
        warehouse.read("audit/credits_raw.role.accepted_values")
    ) == [("WRITER", 1)]
    assert build_and_get_non_passing(
        deliver_daily_files(landing, 2, "t2,Beta,SHOW,1999,['news'],TBA\n")
    ) == {
        "scores_votes_stage": "error",
        POPULARITY.name: "skipped",
    }
    assert collect_sorted_rows(warehouse.read(POPULARITY.name), "id", "updated_at") == [
        ("t1", run_time(march_date(1)))
    ]
    assert collect_sorted_rows(warehouse.read(SHARES.name), "genre") == [
        ("DRAMA",),
        ("NEWS",),
        ("WAR",),
    ]


def test_run_report_is_idempotent_and_records_step_durations(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "data", titles_raw=TITLES_1, credits_raw=CREDITS_1
    )
    for _ in range(2):
        run_report(spark, data_dir, str(tmp_path))
    history_df = get_environment_warehouse(spark, str(tmp_path), "dev").read(
        RUN_HISTORY
    )
    assert [set(row["step_seconds"]) for row in history_df.collect()] == [
        {"stage", "facts", "tests"}
    ] * 8


def test_raw_schema_evolution_is_additive_and_accepts_any_column_name(
    warehouse, landing
):
    def run_with_credits(day: int, credits_csv: str):
        deliver_file(landing, "titles", day, TITLES_CSV)
        deliver_file(landing, "credits", day, credits_csv)
        outcome = run_day(
            warehouse, landing, march_date(day), options=RunOptions(all_columns=True)
        ).outcome
        return outcome, collect_sorted_rows(warehouse.read("credits_raw"))[0][5:-1]

    edge_case_csv = 'id,name,role,Person_ID,person_id, ,"a.`b`, c",loaded_at,sent_loaded_at\nt1,Ann,WRITER,7,8,x,NA,now,then\n'
    assert run_with_credits(1, edge_case_csv) == ("tests", ("7", None, "now", "then"))
    assert run_with_credits(2, 'id,never\n"cut off') == (
        "load",
        ("7", None, "now", "then"),
    )
    with warehouse.transaction() as tx:
        quarantine(tx, {"credits_raw": tx.read("credits_raw")})
    assert run_with_credits(3, CREDITS_CSV) == ("success", (None,) * 4)
    added_columns = ["person_id", "a.`b`, c", "sent_loaded_at", "sent_sent_loaded_at"]
    assert get_extra_columns(warehouse.snapshot(), "credits") == added_columns
