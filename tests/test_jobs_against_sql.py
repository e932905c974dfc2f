"""Compare each job that has a reference SQL query against that query on typical, edge-case and empty tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from tallystar.plans.catalog import discover_jobs
from tests.support.results import assert_tables_equal, run_sql
from tests.support.sessions import SCENARIOS

JOBS = discover_jobs()
REFERENCE_QUERIES = {
    name: getattr(importlib.import_module(f"{job.__module__}_sql"), name.upper(), None)
    for name, job in JOBS.items()
}

# These jobs are randomised, approximate, iterative or need the normal distribution; see test_jobs_without_sql.
JOBS_WITHOUT_SQL = {
    "approx_distinct_clients",
    "approx_gini",
    "approx_wealth_quantiles",
    "batting_rate_shrinkage",
    "bootstrap_mean_error",
    "model_distances",
    "outcome_likelihood_fit",
    "quantile_map",
    "resonance_peak_fit",
    "stratified_sample",
    "weighted_assign",
}

FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "Scan ExistingRDD",
)


class JobResult(NamedTuple):
    rows: pa.Table
    plan: str


@pytest.fixture(scope="module", params=SCENARIOS)
def scenario(request):
    """Yield the data directory and a future per selected job. Small jobs mostly wait, so they run concurrently."""
    spark, data_dir = map(request.getfixturevalue, SCENARIOS[request.param])
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "scenario" in item.fixturenames
    ]

    def run_job(name: str) -> JobResult:
        result_df = JOBS[name](spark, data_dir)
        return JobResult(
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    pool = ThreadPoolExecutor(6)
    yield data_dir, {
        p["name"]: pool.submit(run_job, p["name"])
        for p in selected_params
        if p["scenario"] == request.param
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITHOUT_SQL]
)
def test_job_matches_reference_sql(scenario, name):
    data_dir, futures = scenario
    result = futures[name].result()
    assert_tables_equal(result.rows, run_sql(data_dir, REFERENCE_QUERIES[name]))
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in result.plan]


def test_only_listed_jobs_lack_reference_sql():
    assert {
        name for name, query in REFERENCE_QUERIES.items() if query is None
    } == JOBS_WITHOUT_SQL
