from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from ledgerwind.session import build_session, new_work_dir
from ledgerwind.sources.warehouse import Warehouse
from tests import odd_tables

_RESULT_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def side_by_side(request: pytest.FixtureRequest) -> Callable[[Callable], object]:
    """Provide a function that returns ``func(**params)`` for the current case of a parametrized test.

    Small queries leave most cores idle, so the first case runs ``func`` concurrently for all selected cases.
    """

    def get_result(func: Callable) -> object:
        if _RESULT_FUTURE_KEY not in request.node.stash:
            with ThreadPoolExecutor(6) as pool:
                for item in request.session.items:
                    if item.function is request.function:
                        item.stash[_RESULT_FUTURE_KEY] = pool.submit(
                            func, **item.callspec.params
                        )
        return request.node.stash[_RESULT_FUTURE_KEY].result()

    return get_result


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, "test-warehouse"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    return odd_tables.write(
        odd_tables.build_datasets(), tmp_path_factory.mktemp("odd"), like=small_dir
    )


@pytest.fixture(scope="session")
def extreme_dir(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    return odd_tables.write(
        odd_tables.build_datasets_with_extremes(),
        tmp_path_factory.mktemp("extreme"),
        like=small_dir,
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    return odd_tables.write(
        dict.fromkeys(odd_tables.build_datasets(), []),
        tmp_path_factory.mktemp("empty"),
        like=small_dir,
    )
