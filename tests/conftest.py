import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from linkloom.plans import ordering, skew
from linkloom.plans.scratch import materialize
from linkloom.queries.catalog import discover_queries
from linkloom.session import build_session
from tests.support import get_data_dir, get_physical_plan, settings

# Tests run many tiny jobs, which finish before the optimising JIT compiler would pay off.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "linkloom tests",
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.buffer.pageSize": "2m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force the large-data code paths on small inputs: salted keys, many blocks, no broadcasts."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", 3)
    large_data_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, large_data_settings):
        yield


@pytest.fixture(scope="session")
def answers(request, spark):
    """Run the queries in the selected tests' ``query`` marks concurrently in one session."""

    def run_query(name: str, scale: str):
        result = discover_queries()[name](spark, get_data_dir(scale))
        for slow_operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "EvalPython",
        ):
            assert slow_operator not in get_physical_plan(result)
        return materialize(result)

    query_args = (
        mark.args
        for item in request.session.items
        for mark in item.iter_markers("query")
    )
    with ThreadPoolExecutor(6) as pool:
        return {
            args: pool.submit(run_query, *args) for args in dict.fromkeys(query_args)
        }


@pytest.fixture
def answer(request, answers):
    """Return the result of the query named by the test's ``query`` mark."""
    name, scale = request.node.get_closest_marker("query").args
    if scale == "odd" and not os.path.isdir(get_data_dir(scale)):
        pytest.skip("the data folder has no tables with odd rows")
    return answers[name, scale].result()
