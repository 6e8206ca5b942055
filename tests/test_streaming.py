import os
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reelmart.storage.scratch import materialize_as_parquet
from reelmart.storage.warehouse import Snapshot, Warehouse
from reelmart.streaming import credits, monitors, titles
from reelmart.streaming.files import (
    INGESTED_FILES,
    stream_file_ingest,
    start_file_ingestion,
)
from reelmart.streaming.runner import replay
from tests.support import (
    credit,
    hours,
    make_input_df,
    collect_sorted_rows,
    settings,
    title,
)
from tests.two_days import CREDITS_CSV, TITLES_CSV, deliver_file


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Append rows to a job's input feeds, process all available data, and return the job's output table."""

    def run_job(job, target_warehouse=warehouse, **rows_by_feed):
        for feed in job.feeds:
            make_input_df(spark, feed, rows_by_feed.get(feed, [])).write.parquet(
                f"{tmp_path}/inbox/{feed}", mode="append"
            )
        job.start(target_warehouse, f"{tmp_path}/inbox").awaitTermination()
        return target_warehouse.read(job.table)

    return run_job


class FailAfterCommit(Warehouse):
    """Fails after the warehouse commit but before the checkpoint commit, so that Spark replays the micro-batch."""

    def _publish(self, changes):
        super()._publish(changes)
        raise RuntimeError("lost the connection")


def test_replayed_batch_is_counted_once(spark, warehouse, deliver):
    job = credits.appearance_counts_job(
        make_input_df(spark, "titles_raw", [title("a")])
    )
    deliver(job, credit_feed=[credit("a", "Ann"), credit("unknown", "Ann")])
    failing_warehouse = FailAfterCommit(spark, str(warehouse.root))
    with pytest.raises(StreamingQueryException, match="lost the connection"):
        deliver(
            job, failing_warehouse, credit_feed=[credit("a", "Ann", character="Twin")]
        )
    resent_rows = [
        credit("a", " ann "),
        credit("a", "Ann", character="Twin"),
        credit("a", "Bob"),
    ]
    assert collect_sorted_rows(deliver(job, credit_feed=resent_rows)) == [
        ("DRAMA", "ANN", 2),
        ("DRAMA", "BOB", 1),
    ]


def test_titles_with_cast_failures_are_quarantined_with_failing_columns(
    warehouse, deliver
):
    input_rows = [
        title("a", runtime="44.5", imdb_score="TBA"),
        title("b", runtime="95 min", seasons="3e9"),
        title(None),
    ]
    assert collect_sorted_rows(
        deliver(titles.STAGE_TITLES_JOB, title_feed=input_rows), "id", "runtime_minutes"
    ) == [("a", 45)]
    quarantined_df = warehouse.read(titles.QUARANTINED_VERSIONS)
    assert collect_sorted_rows(quarantined_df, "id", "runtime", "faulty_columns") == [
        ("b", "95 min", "runtime,seasons")
    ]


def test_upsert_ignores_stale_versions(deliver):
    deliver(
        titles.POPULARITY_UPSERT_JOB,
        title_feed=[title("a", row_id=1, exported_at=hours(2), imdb_score="8")],
    )
    stale_rows = [
        title("a", row_id=2, exported_at=hours(1), imdb_score="1"),
        title("a", row_id=3, imdb_score="2"),
    ]
    assert collect_sorted_rows(
        deliver(titles.POPULARITY_UPSERT_JOB, title_feed=stale_rows),
        "row_id",
        "imdb_score",
    ) == [(1, 8.0)]
    tied_rows = [title("a", row_id=4, exported_at=hours(2))]
    assert collect_sorted_rows(
        deliver(titles.POPULARITY_UPSERT_JOB, title_feed=tied_rows),
        "row_id",
        "imdb_score",
    ) == [(4, None)]


def test_superseded_version_is_retracted_from_type_shares(deliver):
    shares_df = deliver(
        titles.TYPE_SHARES_JOB,
        title_feed=[title("a", row_id=1, genres="drama,war"), title("b", row_id=2)],
    )
    assert collect_sorted_rows(shares_df, "genre", "total_movies") == [
        ("DRAMA", 2),
        ("WAR", 1),
    ]
    shares_df = deliver(
        titles.TYPE_SHARES_JOB, title_feed=[title("a", row_id=3, type="SHOW")]
    )
    assert collect_sorted_rows(shares_df) == [("DRAMA", 1, 1, 2, 50.0, 50.0)]


def test_credits_are_deduplicated_regardless_of_lateness(spark, warehouse, deliver):
    credits.seed_credits(
        warehouse, make_input_df(spark, "credits_raw", [credit("a", "Ann")])
    )
    job = credits.credit_dedup_job(warehouse)
    deliver(job, credit_feed=[credit("a", "ann "), credit("a", "Ann", character="")])
    staged_df = deliver(
        job, credit_feed=[credit("a", "ANN", character="", loaded_at=hours(9000))]
    )
    assert collect_sorted_rows(staged_df, "character", "first_loaded_at") == [
        (None, None),
        ("", hours(0)),
    ]


def count_scanned_rows(df) -> int:
    """Execute a DataFrame and sum the output rows of the scan nodes in its physical plan."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


@pytest.mark.parametrize(
    "table", [credits.LIVE_CREDITS, credits.LIVE_APPEARANCES, titles.LIVE_SHARES]
)
def test_small_batch_avoids_full_table_scans(
    spark, warehouse, deliver, tmp_path, monkeypatch, table
):
    def make_large_df(feed, row):
        copies_df = make_input_df(spark, feed, [row]).selectExpr(
            "*", "explode(sequence(1, 40000)) AS copy"
        )
        key_columns = {
            name: F.col("copy").cast("string")
            for name in ("id", "name")
            if name in copies_df.columns
        }
        return copies_df.withColumns(key_columns).drop("copy")

    feed, row = (
        ("title_feed", title("7"))
        if table == titles.LIVE_SHARES
        else ("credit_feed", credit("7", "7"))
    )
    job = {
        credits.LIVE_CREDITS: credits.credit_dedup_job(warehouse),
        credits.LIVE_APPEARANCES: credits.appearance_counts_job(
            materialize_as_parquet(make_large_df("titles_raw", title("7")))
        ),
        titles.LIVE_SHARES: titles.TYPE_SHARES_JOB,
    }[table]
    make_large_df(feed, row).write.parquet(f"{tmp_path}/inbox/{feed}")
    with settings(spark, {"parquet.page.row.count.limit": 200}):
        initial_rows = collect_sorted_rows(deliver(job))

    scanned_row_counts = []
    original_read = Snapshot.read

    def counting_read(*args):
        scanned_row_counts.append(count_scanned_rows(original_read(*args)))
        return original_read(*args)

    monkeypatch.setattr(Snapshot, "read", counting_read)
    staged_genres = warehouse.snapshot().tables.get(credits.STAGED_GENRES)
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        updated_df = deliver(
            job, **{feed: [row | {"row_id": 1, "type": "SHOW", "character": "Twin"}]}
        )
    # Exclude the last read, which is the test itself reading the output table.
    assert (
        sum(scanned_row_counts[:-1]) < 4000
        and warehouse.snapshot().tables.get(credits.STAGED_GENRES) == staged_genres
    )
    assert len(set(collect_sorted_rows(updated_df)) - set(initial_rows)) == 1


def test_late_arriving_credits_update_pairing_status(deliver):
    assert (
        collect_sorted_rows(
            deliver(monitors.PAIRING_JOB, title_feed=[title("a"), title("b")]), "status"
        )
        == [("no_credits",)] * 2
    )
    credit_rows = [
        credit("a", "Ann", loaded_at=hours(6)),
        credit("b", "Bob", loaded_at=hours(6.5)),
        credit("c", None),
    ]
    paired_df = deliver(monitors.PAIRING_JOB, credit_feed=credit_rows)
    assert collect_sorted_rows(paired_df, "id", "status") == [
        ("a", "in_time"),
        ("b", "credits_late"),
        ("c", "no_title"),
    ]


def test_late_row_updates_its_event_time_window(deliver):
    deliver(
        monitors.HOURLY_QUALITY_JOB,
        credit_feed=[credit("a", "Ann"), credit("a", "Ann", loaded_at=hours(500))],
    )
    late_row = credit(
        None, "Ann", "WRITER", exported_at=hours(0.9), loaded_at=hours(501)
    )
    windows_df = deliver(monitors.HOURLY_QUALITY_JOB, credit_feed=[late_row])
    assert collect_sorted_rows(windows_df) == [
        (hours(0), 2, 1, 0, 0, 1, 1, "fail"),
        (hours(500), 1, 0, 0, 0, 0, 0, "pass"),
    ]


def test_late_arriving_load_splits_existing_gap(deliver):
    def collect_gaps_after_loads(*load_hours):
        alerts_df = deliver(
            monitors.GAP_ALERTS_JOB,
            title_feed=[title("a", loaded_at=hours(hour)) for hour in load_hours],
        )
        return collect_sorted_rows(alerts_df, "gap_hours", "status", "backlog_rows")

    assert collect_gaps_after_loads(0, 1) == []
    assert collect_gaps_after_loads(52, 53) == [(51.0, "error", 1)]
    assert collect_gaps_after_loads(26, 52) == [(26.0, "warn", 2)]


def test_landed_files_are_ingested_exactly_once(warehouse, landing):
    def run_ingestion():
        start_file_ingestion(warehouse, landing).awaitTermination()
        return collect_sorted_rows(
            warehouse.read(INGESTED_FILES), "file_id", "status", "rows_loaded"
        )

    deliver_file(landing, "titles", 1, TITLES_CSV)
    assert run_ingestion() == run_ingestion() == [(1, "loaded", 1)]
    # The truncated record is synthetic test data.
    deliver_file(landing, "credits", 1, CREDITS_CSV + 't1,"cut off')
    deliver_file(landing, "credits", 1, CREDITS_CSV, hours_late=3)
    assert run_ingestion() == [(1, "loaded", 1), (2, "rejected", 0), (3, "loaded", 1)]
    assert collect_sorted_rows(warehouse.read("credits_raw"), "file_id", "name") == [
        (3, "Ann")
    ]


def test_marker_without_data_file_does_not_block_stream(warehouse, landing):
    valid_delivery = deliver_file(landing, "titles", 1, TITLES_CSV)
    landing.announce(valid_delivery._replace(file_id=2))
    start_file_ingestion(warehouse, landing).awaitTermination()
    assert collect_sorted_rows(
        warehouse.read(INGESTED_FILES), "status", "rows_loaded"
    ) == [("loaded", 1), ("rejected", 0)]


def test_backlog_files_with_old_modification_times_are_read(spark, deliver, tmp_path):
    deliver(titles.STAGE_TITLES_JOB, title_feed=[title("new")])
    make_input_df(spark, "title_feed", [title("old")]).write.parquet(
        f"{tmp_path}/inbox/title_feed/backlog"
    )
    for path in (tmp_path / "inbox/title_feed/backlog").iterdir():
        os.utime(path, (0, path.stat().st_mtime - timedelta(days=30).total_seconds()))
    assert collect_sorted_rows(deliver(titles.STAGE_TITLES_JOB), "id") == [
        ("new",),
        ("old",),
    ]


def test_repeated_backfill_does_not_create_duplicates(spark, odd_dir, warehouse):
    first_run, second_run = (
        collect_sorted_rows(stream_file_ingest(spark, odd_dir, str(warehouse.root)))
        for _ in range(2)
    )
    assert first_run == second_run
    replay(titles.STAGE_TITLES_JOB, warehouse, odd_dir)
    with pytest.raises(ValueError, match="fed before"):
        replay(titles.STAGE_TITLES_JOB, warehouse, odd_dir)
