import pytest

from reelmart.llm import queries
from tests.outages import assert_survives_outages
from tests.support import sample_dir, settings

SHUFFLE_QUERIES = (
    queries.jaccard_groups,
    queries.outlier_rules,
    queries.suffix_dedup,
    queries.byte_shards,
    queries.chunk_dedup,
    queries.quality_scores,
    queries.vector_packing,
    queries.benchmark_leaks,
)


@pytest.mark.parametrize("query", SHUFFLE_QUERIES)
def test_results_are_unchanged_after_shuffle_output_loss(spark, query):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert_survives_outages(spark, query, sample_dir("sf0.001"))
