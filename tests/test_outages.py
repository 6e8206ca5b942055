import pytest

from reelmart.jobs import JOBS
from tests.outages import assert_survives_outages
from tests.support import sample_dir


@pytest.mark.parametrize(
    "name",
    ["raw_load", "fact_layer_merge", "actors_affected_refresh", "similar_cast_titles"],
)
def test_lost_shuffle_output_does_not_change_rows_or_counts(spark, name):
    assert_survives_outages(spark, JOBS[name], sample_dir("sf0.001"))
