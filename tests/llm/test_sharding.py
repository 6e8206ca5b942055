import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from reelmart.llm.sharding import assign_shards, write_shards
from tests.llm.support import documents


def reference_shard_assignments(rows, num_shards):
    sizes = [
        (doc_id, len((text or "").encode()) + 1)
        for doc_id, text in sorted(rows, key=lambda row: row[0])
    ]
    total_bytes = sum(size for _, size in sizes)
    byte_offset = 0
    rows_per_shard = Counter()
    assignments = []
    for doc_id, size in sizes:
        shard = (2 * byte_offset + size) * num_shards // (2 * total_bytes)
        assignments.append((doc_id, shard, rows_per_shard[shard]))
        rows_per_shard[shard] += 1
        byte_offset += size
    return assignments


def collect_shard_assignments(docs_df, num_shards):
    assignments_df = assign_shards(docs_df, num_shards).select(
        "doc_id", "shard", "slot"
    )
    return [tuple(row) for row in assignments_df.orderBy("shard", "slot").collect()]


@pytest.mark.parametrize("shards", [1, 8, 1000])
def test_shard_assignments_match_sequential_reference(spark, shards):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.choice([None, "", "é" * rng.randint(1, 300)]))
        for doc_id in rng.sample(range(-999, 999), 500)
    ]
    rows.append((5000, "x" * 30_000))
    assert collect_shard_assignments(
        documents(spark, rows), shards
    ) == reference_shard_assignments(rows, shards)


def test_duplicate_rows_are_balanced_across_shards(spark):
    rows = [(7, "same")] * 399 + [(None, "same")]
    expected = [
        (7 if index else None, index // 100, index % 100) for index in range(400)
    ]
    assert collect_shard_assignments(documents(spark, rows), 4) == expected
    assert collect_shard_assignments(documents(spark, []), 4) == []


def test_write_shards_preserves_row_order(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, [(doc_id, "text") for doc_id in range(90)]), 3),
        str(tmp_path / "out"),
    )
    files = sorted((tmp_path / "out").glob("shard=*/*.parquet"))
    assert [
        doc_id
        for file in files
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ] == list(range(90))
