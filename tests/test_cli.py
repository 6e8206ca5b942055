import json
from pathlib import Path

import pytest

from reelmart.cli import main
from reelmart.jobs import JOBS
from reelmart.reports.dimensions import title_cast_export
from reelmart.storage.warehouse import Warehouse
from tests.support import (
    credit,
    hours,
    make_input_df,
    collect_sorted_rows,
    title,
    write_inputs,
)
from tests.two_days import (
    CREDITS_1,
    CREDITS_CSV,
    TITLES_1,
    TITLES_CSV,
    deliver_daily_files,
    march_date,
)


@pytest.fixture
def run(spark, landing, tmp_path, capsys):
    """Provide a CLI runner that uses the test's directories and returns the exit code and captured output."""

    def run_command(command: str):
        args = [*command.split(), "--warehouse", str(tmp_path / "warehouses")]
        if args[0] in ("daily", "gated", "load", "watch"):
            args += ["--landing", str(landing.root)]
        return main(args), "".join(capsys.readouterr())

    return run_command


def test_layers_can_run_individually(run, landing):
    deliver_daily_files(landing, 1, "t2,Beta,SPECIAL,1999\n")
    assert run("load --date 2024-03-01") == (0, "loaded\n")
    assert [
        run(command)[0]
        for command in ("stage --date 2024-03-01", "facts --date 2024-03-01", "test")
    ] == [0, 0, 1]
    assert run("test --tables credits_raw credits_stage")[0] == 0
    assert "Beta" in run("show popularity_fact")[1]

    deliver_daily_files(landing, 2)
    exit_code, output = run("daily --date 2024-03-02")
    assert exit_code == 1 and "popularity_fact.type.accepted_values" in output
    assert "popularity_fact: 1 rows" in run("facts --date 2024-03-02 --full-refresh")[1]
    assert run("gated --date 2024-03-02")[0] == 0
    assert run("freshness")[0] == 1


def test_drop_folder_requires_only_titles_and_credits_csv(run, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/titles.csv").write_text(TITLES_CSV + "t2,Beta,SPECIAL,1999\n")
    exit_code, output = run("daily --drop-folder --date 2024-03-01")
    assert exit_code == 1 and "no credits file" in output
    assert "titles_raw has not been written" in run("stage")[1]

    (tmp_path / "landing/credits.csv").write_text(CREDITS_CSV)
    assert run("load --drop-folder")[0] == 0
    assert "titles_raw_quarantine: 1 rows" in run("quarantine")[1]
    assert [run(step)[0] for step in ("stage", "facts", "test", "freshness")] == [
        0,
        0,
        0,
        0,
    ]
    assert " 2 actors_dominating_fact\n" in run("tables")[1]
    assert all(
        Path(table_dir).is_dir() for table_dir in run("tables --folders")[1].split()
    )


def test_jobs_command_lists_names_and_descriptions(capsys):
    assert main(["jobs"]) == main(["jobs", "daily_run"]) == 0
    output = capsys.readouterr().out
    assert all(name in output for name in JOBS) and "One row per date." in output


def test_job_command_respects_store_and_run_at_options(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "data", titles_raw=TITLES_1)
    command = f"job content_type_share_fact --data {data_dir} --store {tmp_path}/kept --run-at 2024-01-02T09:00+02:00"
    assert main(command.split()) == 0
    stored_df = Warehouse(spark, f"{tmp_path}/kept").read("content_type_share_fact")
    assert set(collect_sorted_rows(stored_df, "updated_at")) == {(hours(7),)}


def test_streaming_commands_process_available_data_and_exit(
    spark, run, landing, tmp_path
):
    deliver_daily_files(landing, 1)
    assert run("watch")[0] == 0
    make_input_df(spark, "credit_feed", [credit("t1", "Bob")]).write.parquet(
        str(tmp_path / "inbox/credit_feed")
    )
    assert run(f"follow live_actor_appearances --inbox {tmp_path}/inbox")[0] == 0
    assert run("show live_actor_appearances")[1].count("BOB") == 2


def test_job_command_writes_result_to_output_path(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "data", titles_raw=TITLES_1, credits_raw=CREDITS_1
    )
    assert (
        main(
            [
                "job",
                "title_credit_gaps",
                "--data",
                data_dir,
                "--output",
                str(tmp_path / "gaps"),
            ]
        )
        == 0
    )
    gaps_df = spark.read.parquet(str(tmp_path / "gaps"))
    assert collect_sorted_rows(gaps_df) == [
        ("t5", "no_credits", 1, 0),
        ("t9", "unknown_title", 0, 1),
    ]


def test_cast_export_writes_json_lines_with_name_arrays(spark, tmp_path):
    credits = [
        credit("a", "Zoe"),
        credit("a", "a|b"),
        credit("a", "zoe", character="Twin"),
    ]
    data_dir = write_inputs(
        tmp_path / "data",
        titles_raw=[title("a", title="Two\nlines")],
        credits_raw=credits,
    )
    title_cast_export(spark, data_dir, str(tmp_path / "documents"))
    lines = [
        line
        for path in (tmp_path / "documents").glob("*.json")
        for line in path.read_text().splitlines()
    ]
    expected = {
        "id": "a",
        "title": "Two\nlines",
        "directors": [],
        "actors": ["A|B", "ZOE"],
        "performances": 3,
    }
    assert list(map(json.loads, lines)) == [expected]


def test_changed_only_writes_incremental_changes_and_reports_include_them(
    spark, run, landing, tmp_path
):
    assert run(f"daily --date {deliver_daily_files(landing, 1)}")[0] == 0
    second_date = deliver_daily_files(
        landing, 2, "t2,Beta,SHOW,1999,['war'],9.5\n", "t2,Ann,ACTOR\nt2,Bob,ACTOR\n"
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouses/dev")
    initial_parts = warehouse.snapshot().tables["actors_dominating_fact"].parts
    for command in ("daily", "daily", "facts"):
        assert run(f"{command} --date {second_date} --changed-only")[0] == 0
        changes_df = warehouse.read("actors_dominating_fact_changes")
        assert collect_sorted_rows(
            changes_df, "genre", "actor_name", "change_kind", "changed_columns"
        ) == [
            ("WAR", "ANN", "updated", "total_performances"),
            ("WAR", "BOB", "inserted", None),
        ]
    snapshot_before_reports = warehouse.snapshot()
    assert (
        snapshot_before_reports.tables["actors_dominating_fact"].parts == initial_parts
    )

    for report in ("top_actors", "genres"):
        assert run(f"report {report} --output {tmp_path}/{report}")[0] == 0
    ranks = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/top_actors"),
        "genre",
        "genre_rank",
        "actor_name",
    )
    assert ranks == [("DRAMA", 1, "ANN"), ("WAR", 1, "ANN"), ("WAR", 2, "BOB")]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/genres")) == [
        ("DRAMA", 1, 100.0, 0.0, 1, 1, "ANN", 1, 7.5, None),
        ("WAR", 2, 50.0, 50.0, 2, 3, "ANN|BOB", 2, 8.5, None),
    ]
    assert warehouse.snapshot().number == snapshot_before_reports.number


def test_reappearing_title_starts_new_availability_period(
    spark, run, landing, tmp_path
):
    for day, extra_titles in enumerate(
        ["t2,Old\n", 't2,"broken\n', "t2,Z\nt2,New\n", "t2,\n", "t2,Back\n"], 1
    ):
        run(f"load --date {deliver_daily_files(landing, day, extra_titles)}")
        assert run("availability")[0] == 0
    assert run(f"availability --output {tmp_path}/spells")[0] == 0
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/spells")) == [
        ("t1", 1, "Alpha", march_date(1), march_date(5), 4, None),
        ("t2", 1, "New", march_date(1), march_date(3), 2, march_date(4)),
        ("t2", 2, "Back", march_date(5), march_date(5), 1, None),
    ]
