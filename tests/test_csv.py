"""Tests for reading landing files. The malformed and truncated CSV data is synthetic."""

import csv
import gzip
import io
from datetime import datetime, timedelta, timezone
from itertools import product
from pathlib import Path
from random import Random

import pytest

from reelmart.plans.load import (
    CHECKSUM_MISMATCH,
    REJECTED_FILES,
    append_files,
    load_credits_csv,
)
from reelmart.quality.audits import delivery_audit
from reelmart.sources.archive import restore_landing
from reelmart.sources.csv_reader import (
    NULL_TOKENS,
    TOO_MANY_FIELDS,
    UNCLOSED_QUOTE,
    read_deliveries,
)
from reelmart.sources.landing import Delivery, run_time
from tests.support import (
    collect_sorted_rows,
    sample_dir,
    settings,
    collect_sql_rows,
    write_inputs,
)
from tests.two_days import CREDITS_CSV, deliver_file, march_date


@pytest.fixture(params=["whole", "split"])
def read(request, spark, landing):
    """Parse CSV contents into (a, b, c, fault) rows, reading each file whole or in small input splits."""

    def parse(*contents, name="a.csv"):
        deliveries = [
            deliver_file(landing, "titles", 1, content, name=name)
            for content in contents
        ]
        block_bytes = (
            max(7, len(contents[0]) // 60) if request.param == "split" else 2**20
        )
        with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
            return collect_sorted_rows(
                read_deliveries(landing, deliveries, ["a", "b", "c"]).drop(
                    "file_id", "checksum"
                )
            )

    return parse


def random_field(rng: Random) -> str:
    symbols = ['"', ",", "\n", "\n", "\r\n", " ", "\\", "#", "é", "𝒜", "x"]
    text = "".join(rng.choices(symbols, k=rng.choice([0, 1, 3, 6, 90])))
    if rng.random() < 0.6:
        return '"' + text.replace('"', '""') + '"'
    return text.translate(dict.fromkeys(map(ord, ",\r\n"))).lstrip('"')[:6]


@pytest.mark.parametrize("seed", range(3))
def test_parser_matches_stdlib_csv_on_random_files(read, seed):
    rng = Random(seed)
    body = "".join(
        ",".join(random_field(rng) for _ in range(rng.randint(2, 3))) + "\n"
        for _ in range(80)
    )
    parsed = [
        [field or None for field in record]
        for record in csv.reader(io.StringIO(body, newline=""))
    ]
    expected = [(*record, *[None] * (4 - len(record))) for record in parsed]
    assert sorted(read("a,b,c\n" + body), key=repr) == sorted(expected, key=repr)


def test_quoted_special_characters_round_trip(read):
    symbols = [
        '"',
        ",",
        "\n",
        "\r",
        " ",
        "\\",
        "\0",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "\uffff",
    ]
    texts = sorted(
        "".join(text)
        for length in (1, 2, 3)
        for text in product(symbols, repeat=length)
    )
    content = io.StringIO()
    csv.writer(content, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows(
        ["ab", *zip(texts, texts)]
    )
    assert read(content.getvalue()) == [(text, text, None, None) for text in texts]


def test_columns_are_resolved_from_each_file_header(read):
    with_byte_order_mark = 'C,other,"A",a\n3,x,1,ignored\n'.encode("utf-8-sig")
    assert read(with_byte_order_mark, "b,a\r\n5,4\r\n", "a,b,c\n7,8,9") == [
        ("1", None, "3", None),
        ("4", "5", None, None),
        ("7", "8", "9", None),
    ]


def test_skips_blank_lines_but_keeps_duplicate_rows_and_headers(read):
    assert [row[:2] for row in read("a,b\n\n1\n   \n1\na,b\n")] == [
        ("1", None),
        ("1", None),
        ("a", "b"),
    ]


def test_null_tokens_require_exact_match(read):
    body = "".join(f'{token},"{token}", {token}\n' for token in NULL_TOKENS)
    assert read("a,b,c\n" + body) == [
        (None, None, f" {token}", None) for token in sorted(NULL_TOKENS)
    ]


@pytest.mark.parametrize(
    "content, fault",
    [
        ("a,b\n1,2,\n", TOO_MANY_FIELDS),
        ('a,b\n1,2\n3,"cut off', UNCLOSED_QUOTE),
        ('a,b\n1,"open ""\n3,4\n', UNCLOSED_QUOTE),
        ('a,b\n1,"open\n3,"closed"\n5,6\n', UNCLOSED_QUOTE),
        ('a,"b\n1,2\n', UNCLOSED_QUOTE),
    ],
)
def test_malformed_records_are_flagged(read, content, fault):
    assert {row[-1] for row in read(content)} - {None} == {fault}


def test_unclosed_quote_does_not_buffer_rest_of_large_file(spark, landing):
    delivery = deliver_file(landing, "titles", 1, 'a\n"open\n' + "swallowed\n" * 300)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 100}):
        assert collect_sorted_rows(
            read_deliveries(landing, [delivery], ["a"]), "a", "fault"
        ) == [(None, UNCLOSED_QUOTE)]


def test_quoted_field_can_span_many_input_splits(read):
    long_field = "line\n" * 3000
    assert read(f'a,b\n1,"{long_field}"\n2,x\n') == [
        ("1", long_field, None, None),
        ("2", "x", None, None),
    ]


@pytest.mark.parametrize("field, shuffles", [("1\n2", 1), ("1,2", 0)])
def test_single_file_is_read_in_parallel_with_at_most_one_shuffle(
    spark, landing, field, shuffles
):
    with settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": 20, "spark.sql.adaptive.enabled": False},
    ):
        df = read_deliveries(
            landing,
            [deliver_file(landing, "titles", 1, "a\n" + f'"{field}"\n' * 40)],
            ["a"],
        )
        assert collect_sorted_rows(df, "a") == [(field,)] * 40
        assert len(set(collect_sorted_rows(df.selectExpr("spark_partition_id()")))) > 1
        assert (
            df._jdf.queryExecution().executedPlan().toString().count("- Exchange ")
            == shuffles
        )


def write_archive(data_dir: Path, files: list[list[str]]) -> str:
    """Write one archived credits file per list of records and return the data directory."""
    common = dict(
        source_name="credits",
        run_date=march_date(1),
        arrived_at=run_time(march_date(1)),
        header_line="id,name",
    )
    texts = [
        (file_id, text) for file_id, records in enumerate(files) for text in records
    ]
    return write_inputs(
        data_dir,
        csv_files=[common | {"file_id": file_id} for file_id in range(len(files))],
        csv_records=[
            dict(record_id=i, file_id=file_id, record_text=text)
            for i, (file_id, text) in enumerate(texts)
        ],
    )


def test_checksum_rejects_merged_records_but_accepts_irregular_closed_quotes(
    spark, warehouse, tmp_path
):
    malformed_records = ['t1,"open', "t2,Bob", "t3,Mr 6'2\"", "t4,Cid"]
    valid_records = ['t1,"two\nlines" jr', 't2,"Doc" Brown', "t3,An\uffffn"]
    loaded = load_credits_csv(
        spark,
        write_archive(tmp_path / "data", [malformed_records, valid_records]),
        str(warehouse.root),
    )
    assert collect_sorted_rows(loaded, "file_id", "name") == [
        (1, "An\uffffn"),
        (1, "Doc Brown"),
        (1, "two\nlines jr"),
    ]
    assert collect_sorted_rows(warehouse.read(REJECTED_FILES)) == [
        (0, "credits", CHECKSUM_MISMATCH)
    ]


@pytest.mark.parametrize("block_bytes", [16, 2**20])
def test_loader_matches_audit_on_random_files(spark, warehouse, tmp_path, block_bytes):
    rng = Random(block_bytes)
    fields = [
        "",
        " ",
        "x",
        'x"',
        '"x"',
        '"x',
        '"x\ny"',
        '"x\ny" z',
        '"\n"',
        '",\n"',
        '"x""',
    ]

    def random_record() -> str:
        first = rng.choice(fields)
        # After an unclosed quote, the next quote would close the field and leave the following newline unquoted.
        candidates = (
            fields[:3] if first in ('"x', '"x""') else fields[:5] + fields[6:-1]
        )
        return ",".join(
            [first, *rng.choices(candidates, k=rng.choice([0, *[1] * 9, 2]))]
        )

    data_dir = write_archive(
        tmp_path / "data",
        [[random_record() for _ in range(rng.randint(0, 4))] for _ in range(60)],
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        loaded = collect_sorted_rows(
            load_credits_csv(spark, data_dir, str(warehouse.root)), "file_id"
        )
    audit = delivery_audit(spark, data_dir).collect()
    malformed_ids = sorted(
        (file.file_id,) for file in audit if file.unclosed_records or file.long_records
    )
    assert (
        10 < len(malformed_ids) < 50
        and collect_sorted_rows(warehouse.read(REJECTED_FILES), "file_id")
        == malformed_ids
    )
    for file in audit:
        expected = (
            0
            if (file.file_id,) in malformed_ids
            else file.short_records + file.good_records
        )
        assert loaded.count((file.file_id,)) == expected


def test_compressed_files_are_read(read):
    assert read(gzip.compress(b'a,b\n"1\n2",3\n'), name="a.csv.gz") == [
        ("1\n2", "3", None, None)
    ]


def test_malformed_file_is_recorded_as_rejected_and_loads_no_rows(warehouse, landing):
    valid = deliver_file(landing, "credits", 1, CREDITS_CSV)
    malformed = deliver_file(landing, "credits", 2, CREDITS_CSV + "1,2,3,4,5\n")
    with warehouse.transaction() as tx:
        append_files(tx, landing, [valid, malformed])
    assert collect_sorted_rows(warehouse.read("credits_raw"), "file_id", "name") == [
        (valid.file_id, "Ann")
    ]
    assert collect_sorted_rows(warehouse.read(REJECTED_FILES)) == [
        (malformed.file_id, "credits", TOO_MANY_FIELDS)
    ]


@pytest.mark.parametrize("sources", [(), ("titles",)])
def test_restored_part_files_concatenate_to_archived_content(spark, tmp_path, sources):
    data_dir = sample_dir("sf0.001")
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 23,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        _, deliveries, _ = restore_landing(
            spark, data_dir, *sources, landing_dir=str(tmp_path / "landing")
        )
    part_files = {
        file.file_id: sorted((tmp_path / "landing" / file.folder).glob("part-*"))
        for file in deliveries
    }
    archive_query = """
        SELECT file_id, header_line || chr(10) || string_agg(record_text || chr(10), '' ORDER BY record_id)
        FROM csv_files JOIN csv_records USING (file_id) GROUP BY file_id, header_line"""
    contents = dict(collect_sql_rows(data_dir, archive_query))
    assert any(len(paths) > 1 for paths in part_files.values())
    for file_id, paths in part_files.items():
        assert b"".join(map(Path.read_bytes, paths)).decode() == contents[file_id]


def test_run_selects_latest_on_time_delivery(landing):
    deliver_file(landing, "titles", 1, "early", hours_late=-9)
    deliver_file(landing, "titles", 1, "on the dot", hours_late=0)
    expected = deliver_file(
        landing, "titles", 1, "on the dot, with a greater id", hours_late=0
    )
    deliver_file(landing, "titles", 2, "for another day", hours_late=-24)
    deliver_file(landing, "credits", 1, "late", hours_late=0.001)
    assert landing.wait_for(march_date(1)) == {"titles": expected}


def test_wait_for_polls_until_both_files_arrive(landing, monkeypatch):
    now = datetime.now(timezone.utc)
    tomorrow = now.date() + timedelta(days=1)
    pending = [
        Delivery("titles", tomorrow, 1, now),
        Delivery("credits", tomorrow, 2, now),
    ]
    sleep_calls = []

    def fake_sleep(seconds):
        sleep_calls.append(seconds)
        landing.announce(pending.pop())

    monkeypatch.setattr("reelmart.sources.landing.sleep", fake_sleep)
    assert set(landing.wait_for(tomorrow)) == {"titles", "credits"}
    assert sleep_calls == [300, 300]
