import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from reelmart.llm.corpus import SCHEMAS
from reelmart.llm.tokens import Encoder, read_vocabulary
from reelmart.storage.scratch import materialize_as_parquet
from tests.llm.support import documents, junk, prose

RNG = random.Random(1)
BENCHMARK_ITEM = prose(RNG, 40)
CLEAN_DOCS = {doc_id: prose(RNG, RNG.randint(100, 300)) for doc_id in range(200)}
# The password below is a dummy test value.
INJECTED_DOCS = {
    200: CLEAN_DOCS[0],
    201: CLEAN_DOCS[1] + " and more",
    202: f"{prose(RNG, 100)} {BENCHMARK_ITEM}",
    203: prose(RNG, 150) + " password=not-a-real-one",
    204: None,
    205: "",
    None: prose(RNG, 200),
} | {doc_id: junk(RNG, 200) for doc_id in range(300, 340)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            (doc_id, text, None, None, None)
            for doc_id, text in [
                *(CLEAN_DOCS | INJECTED_DOCS).items(),
                (5, CLEAN_DOCS[5]),
            ]
        ],
        "labels": [(doc_id, 1) for doc_id in range(150)] + [(None, 1), (150, None)],
        "benchmark": [(1, BENCHMARK_ITEM), (2, None)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            str(path / f"{name}.parquet")
        )
    return str(path)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, folder):
    docs_df = documents(spark, list((CLEAN_DOCS | INJECTED_DOCS).items())).selectExpr(
        "*", "0L AS n_chars"
    )
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize_as_parquet(
            stage(spark, docs_df, folder)
        )
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids.append(
            {row.doc_id for row in input_df.collect()}
            - {row.doc_id for row in docs_df.collect()}
        )
    assert dropped_ids == [{204, 205, *range(300, 340)}, {200, 201}, {202}, set()]
    redacted_row = docs_df.where("doc_id = 203").first()
    assert redacted_row.text.endswith(
        " password=[REDACTED]"
    ) and redacted_row.n_chars == len(redacted_row.text)


def test_pipeline_packs_exactly_the_retained_documents(spark, folder):
    texts = CLEAN_DOCS | {
        203: INJECTED_DOCS[203].replace("not-a-real-one", "[REDACTED]"),
        None: INJECTED_DOCS[None],
    }
    encoder = Encoder(read_vocabulary())
    expected = {
        doc_id: zlib.crc32(np.append(encoder.encode(text), 1).astype("<u4"))
        for doc_id, text in texts.items()
    }
    pieces = corpus_pipeline.run(spark, folder).select("doc_id", "ids_crc32").collect()
    assert dict(pieces) == expected and len(pieces) == len(expected)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, documents(spark, []), folder).collect() == []
