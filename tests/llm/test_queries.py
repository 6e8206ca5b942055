"""Validate queries on the sample corpus against reference SQL, Python implementations or held-out labels."""

import hashlib
import re
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from reelmart.llm import corpus, queries, sql
from reelmart.llm.tokens import read_vocabulary
from tests.llm.support import collect_by_id
from tests.llm.test_outliers import reference_text_stats
from tests.llm.test_sharding import reference_shard_assignments
from tests.support import sample_dir, settings


@pytest.fixture(scope="module")
def folder():
    return sample_dir("sf0.01")


def column(folder: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table[column_name].to_pylist()))


@pytest.fixture(scope="module")
def texts(folder):
    return column(folder, "documents", "text")


@pytest.mark.parametrize("name", ["jaccard_groups", "suffix_dedup"])
def test_results_match_sql_with_broadcast_disabled(spark, folder, monkeypatch, name):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual = getattr(queries, name)(spark, folder).toArrow()
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        expected = connection.sql(getattr(sql, name.upper())).to_arrow_table()
    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by("doc_id").to_pylist() == expected.sort_by("doc_id").to_pylist()
    )


def test_outlier_rules(spark, folder, texts):
    actual = collect_by_id(queries.outlier_rules(spark, folder))
    for doc_id, text in texts.items():
        counts = reference_text_stats(text)[:5]
        assert actual[doc_id][1:7] == (
            *counts,
            counts[0] < 50 or 2 * counts[4] > counts[0],
        )
    labels = column(folder, "labels", "quality")
    assert all(
        actual[doc_id].kept == (label and not actual[doc_id].base_failed)
        for doc_id, label in labels.items()
    )


def test_byte_shards(spark, folder, texts):
    expected = [
        (
            doc_id,
            len(texts[doc_id].encode()) + 1,
            zlib.crc32(texts[doc_id].encode()),
            "bytes",
            shard,
            slot,
            None,
        )
        for doc_id, shard, slot in reference_shard_assignments(texts.items(), 8)
    ]
    assert sorted(queries.byte_shards(spark, folder).collect()) == expected


def test_license_scan(spark, folder, texts):
    phrases = {
        "cc-by": "cc by",
        "gpl": "general public license",
        "reserved": "all rights reserved",
    }
    actual = collect_by_id(queries.license_scan(spark, folder))
    for doc_id, text in texts.items():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        matches = {
            pos: label
            for pos in range(len(words))
            for label, phrase in phrases.items()
            if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
        }
        match_bounds = min(matches, default=None), max(matches, default=None)
        assert actual[doc_id][1:6] == (
            len(words),
            len(matches),
            *match_bounds,
            ",".join(sorted(set(matches.values()))),
        )
        assert set(matches.values()) <= set(actual[doc_id].labels.split(","))
        assert ("apache-2.0" in actual[doc_id].labels) == ("Apache License" in text)


def test_quality_scores_predict_held_out_labels_without_leakage(
    spark, folder, tmp_path
):
    actual = collect_by_id(queries.quality_scores(spark, folder))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in actual.items()
    )
    labels = column(folder, "labels", "quality")
    assert (
        np.mean(
            [
                actual[doc_id].predicted == label
                for doc_id, label in labels.items()
                if actual[doc_id].held_out
            ]
        )
        >= 0.97
    )

    flipped_labels = [
        (doc_id, 1 - label if actual[doc_id].held_out else label)
        for doc_id, label in labels.items()
    ]
    spark.createDataFrame(flipped_labels, corpus.SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    assert collect_by_id(queries.quality_scores(spark, str(tmp_path))) == actual


def test_vector_packing(spark, folder, texts):
    encoded = Tokenizer.from_str(read_vocabulary()).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    token_ids = {
        doc_id: np.array([*tokens.ids, 1], "<u4")
        for doc_id, tokens in zip(texts, encoded)
    }
    pieces = queries.vector_packing(spark, folder).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, checksum, total, *_ in sorted(pieces):
        assert (start, checksum, total) == (
            doc_lengths[doc_id],
            zlib.crc32(token_ids[doc_id][start : start + length]),
            len(token_ids[doc_id]),
        )
        doc_lengths[doc_id] += length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert max(sequence_lengths.values()) <= 2048 and sum(
        sequence_lengths.values()
    ) > 0.995 * 2048 * len(sequence_lengths)


def test_benchmark_leaks(spark, folder, texts):
    benchmark_items = column(folder, "benchmark", "text")
    actual = collect_by_id(queries.benchmark_leaks(spark, folder))
    assert any(row.contaminated for row in actual.values())
    for doc_id, text in texts.items():
        leaked_ids = [
            item_id
            for item_id, item in benchmark_items.items()
            if item.casefold() in text.casefold()
        ]
        assert (actual[doc_id].contaminated, actual[doc_id].item_ids) == (
            bool(leaked_ids),
            leaked_ids,
        )
