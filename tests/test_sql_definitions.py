"""Check that every job with a deterministic result matches its reference SQL definition."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from reelmart.jobs import JOBS
from tests.support import assert_matches_sql, sample_dir, get_sql_definition

JOBS_WITH_SQL = [name for name in JOBS if get_sql_definition(name)]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]

# Results must not depend on these settings, so the edge-case dataset runs with non-default values.
SETTINGS = {
    "odd": {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.ansi.enabled": False,
    }
}
MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="module")
def folders(odd_dir, empty_dir) -> dict[str, str]:
    return {"sample": sample_dir("sf0.001"), "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def runs(request, spark, folders) -> dict[tuple[str, str], Future]:
    """Submit every selected test's job to a thread pool up front, since a job on small tables barely uses one core."""

    def run_job(dataset: str, job_name: str) -> DataFrame:
        session = spark.newSession()
        for key, value in SETTINGS.get(dataset, {}).items():
            session.conf.set(key, value)
        return JOBS[job_name](session, folders[dataset])

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["tables"], params["name"]) for params in selected_params]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    request.addfinalizer(lambda: pool.shutdown(cancel_futures=True))
    return {case: pool.submit(run_job, *case) for case in cases}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_job_matches_sql_definition(runs, folders, tables, name):
    assert_matches_sql(
        runs[tables, name].result(), folders[tables], get_sql_definition(name)
    )


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_job_without_sql_returns_rows_unless_input_is_empty(runs, tables, name):
    assert runs[tables, name].result().isEmpty() == (tables == "empty")
