"""Check that each job with a SQL equivalent matches DuckDB and has a scalable physical plan."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from landfall.plans import discover_jobs, get_equivalent_sql
from landfall.runtime import session_settings
from tests.support import (
    ADVERSARIAL_SETTINGS,
    assert_same_rows,
    get_physical_plan,
    run_sql,
)

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_equivalent_sql(job)]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Yield comparison futures for one export, keyed by job name.

    Jobs run concurrently because a single job leaves most cores idle on data this small.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")

    def assert_matches_sql(name):
        result_df = JOBS[name](spark, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython",
            get_physical_plan(result_df),
        )
        assert_same_rows(result_df, run_sql(data_dir, get_equivalent_sql(JOBS[name])))

    cases = (
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    selected_jobs = [
        case["name"] for case in cases if case[request.fixturename] == request.param
    ]
    settings = ADVERSARIAL_SETTINGS if request.param == "awkward" else {}
    with session_settings(spark, settings), ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(assert_matches_sql, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(comparisons, name):
    comparisons[name].result()
