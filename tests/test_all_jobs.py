"""Tests for every job against its equivalent SQL on the sample, messy and empty datasets."""

from __future__ import annotations

import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from rollbook.catalog import JOBS, equivalent_sql
from rollbook.session import MAX_GROUP_ROWS, PAIR_TILE_ROWS
from tests.support.comparison import assert_matches_sql
from tests.support.messy import write_empty_dataset, write_messy_dataset

_SPARK_CONF_BY_DATASET = {
    "sample": {},
    # Low thresholds force small tables through the code paths used for large tables on a cluster.
    "messy": {
        MAX_GROUP_ROWS.key: 150,
        PAIR_TILE_ROWS.key: 6,
        "spark.sql.autoBroadcastJoinThreshold": 4000,
        "spark.sql.session.timeZone": "Pacific/Auckland",
    },
    "empty": {"spark.sql.ansi.enabled": "false"},
}
_FORBIDDEN_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture(scope="session")
def checks(request, session_with, small_sample, tmp_path_factory):
    """Run the selected checks concurrently, since each is mostly idle on tables this small."""
    folders = {
        "sample": small_sample,
        "messy": write_messy_dataset(small_sample, tmp_path_factory.mktemp("messy")),
        "empty": write_empty_dataset(tmp_path_factory.mktemp("empty")),
    }

    def check_job(name: str, dataset: str) -> None:
        result = JOBS[name](
            session_with(_SPARK_CONF_BY_DATASET[dataset]), folders[dataset]
        )
        assert not _FORBIDDEN_OPERATORS.search(
            result._jdf.queryExecution().executedPlan().toString()
        )
        if sql := equivalent_sql(JOBS[name]):
            assert_matches_sql(result, sql, folders[dataset])
        else:
            assert result.collect() or dataset == "empty"

    futures: dict[tuple[str, str], Future] = {}
    pool = ThreadPoolExecutor(4)
    for item in request.session.items:
        if "checks" in item.fixturenames:
            case = item.callspec.params["name"], item.callspec.params["tables"]
            futures[case] = pool.submit(check_job, *case)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", _SPARK_CONF_BY_DATASET)
def test_job_matches_equivalent_sql(checks, name, tables):
    checks[name, tables].result()
