"""Shared local SparkSession and common test fixtures."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from hourmill import Warehouse, configure
from tests.support import check_named_query


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    work_dir = tmp_path_factory.mktemp("spark")
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(work_dir)
        session = (
            SparkSession.builder.master("local[8]")
            .config("spark.driver.memory", "4g")
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .config("spark.sql.shuffle.partitions", "4")
            .config("spark.sql.codegen.cache.maxEntries", "2000")
            .config("spark.python.sql.dataFrameDebugging.enabled", "false")
            .config("spark.sql.warehouse.dir", str(work_dir / "catalog"))
            .getOrCreate()
        )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(work_dir / "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    return configure(session)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.temporary(spark)


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_once(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Simulate a crash by making a function's next call raise, either before or after it runs."""

    def inject_failure(target: object, name: str, after: bool = False) -> None:
        original = getattr(target, name)

        def fail_once(*args: object, **kwargs: object) -> None:
            monkeypatch.setattr(target, name, original)
            if after:
                original(*args, **kwargs)
            raise RuntimeError("stopped")

        monkeypatch.setattr(target, name, fail_once)

    return inject_failure


@pytest.fixture(scope="module")
def sql_checks(
    request: pytest.FixtureRequest, spark: SparkSession, snapshot_folder: str
) -> Iterator[dict[str, Future]]:
    """Yield futures, keyed by query name, for the SQL comparisons of a module's selected tests.

    Scheduling overhead dominates on small tables, so several queries run concurrently.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    with ThreadPoolExecutor(3) as pool:
        yield {
            name: pool.submit(check_named_query, spark, name, snapshot_folder)
            for name in (test.callspec.params["name"] for test in tests)
        }
        pool.shutdown(cancel_futures=True)
