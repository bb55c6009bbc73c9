import os
import time
from collections import Counter
from types import SimpleNamespace

import pytest

from tests.awkward import write_edge_case_dataset
from tickloom.jobs import runlog
from tickloom.session import build_session
from tickloom.store import Store
from tickloom.store.folders import OutputFolder

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    # Allow two attempts per task so that tests can inject a task failure.
    session = build_session("local[*,2]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def no_long_pauses():
    """Fail fast instead of sleeping through a job's long retry delay."""

    def sleep(seconds):
        if seconds > 5:
            pytest.fail(f"a job failed and would be retried in {seconds} seconds")
        time.sleep(seconds)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            runlog, "time", SimpleNamespace(sleep=sleep, monotonic=time.monotonic)
        )
        yield


def dataset(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the dataset {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return dataset("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return dataset("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def set_conf(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def crash(monkeypatch):
    """Make the next writes to a table fail after the data files are written but before they are committed."""
    remaining_failures = Counter()
    original_write = OutputFolder.write

    def patched_write(folder, after, mode, save, *options):
        def save_then_fail(path):
            save(path)
            raise ConnectionError("the job was stopped")

        table_name = os.path.basename(folder.path)
        should_fail = remaining_failures[table_name] > 0
        remaining_failures[table_name] -= should_fail
        original_write(
            folder, after, mode, save_then_fail if should_fail else save, *options
        )

    monkeypatch.setattr(OutputFolder, "write", patched_write)
    return lambda spec, times=1: remaining_failures.update({spec.name: times})
