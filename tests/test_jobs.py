"""Run every job on sample, edge-case and empty tables, comparing it with its SQL definition if it has one."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from firmweave.definitions import get_sql_definition, definition_files
from firmweave.jobs import all_jobs
from tests.comparison import assert_same_table, run_sql
from tests.conftest import LARGE_DATA_SETTINGS, new_session
from tests.tables import generate_edge_case_rows, write_tables

SETTINGS = {
    "sample": {},
    "empty": {},
    "awkward": {
        "spark.sql.session.timeZone": "Pacific/Honolulu",
        "spark.sql.ansi.enabled": "false",
    },
    "awkward and large": LARGE_DATA_SETTINGS,
}


def check_job(spark: SparkSession, job_name: str, data_dir: str) -> None:
    result_df = all_jobs()[job_name](spark, data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
    )
    if job_name in definition_files():
        assert_same_table(result_df, run_sql(get_sql_definition(job_name), data_dir))
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the selected checks, run concurrently because a single small job leaves most cores idle."""
    data_dirs = {
        "sample": f"{os.environ['TEST_DATA_DIR']}/sf0.001",
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
        ),
        "awkward and large": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=2)
        ),
    }

    def run_check(name: str, tables: str) -> None:
        check_job(new_session(spark, SETTINGS[tables]), name, data_dirs[tables])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_check, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_sql_definition_has_matching_job():
    definition_names = {
        name for name, path in definition_files().items() if path.parent.name == "sql"
    }
    assert definition_names <= all_jobs().keys()
