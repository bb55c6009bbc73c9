from threading import Barrier
from unittest.mock import Mock

import pytest

from tickloom.session import (
    cached,
    checkpoint_rows,
    run_concurrently,
    run_pipelined,
    new_scratch_path,
    get_shared_folder,
)


def make_fake_session(master, checkpoint_dir=None):
    """A stand-in for a session with this master and `spark.checkpoint.dir`."""
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_paths_are_unique_and_under_shared_folder():
    spark = make_fake_session("yarn", "hdfs:///shared/")
    first = new_scratch_path(spark, "test")
    second = new_scratch_path(spark, "test")
    assert first != second and first.startswith("hdfs:///shared/tickloom-test-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session(master))


def test_checkpoint_is_unaffected_by_source_changes(spark, tmp_path):
    source = tmp_path / "lines.txt"
    source.write_text("before")
    df = checkpoint_rows(spark.read.text(str(source)))
    source.write_text("after!")
    assert df.collect() == [("before",)]


def test_nested_cache_context_does_not_unpersist_outer_cache(spark):
    with cached(spark.range(3)) as df:
        with cached(df):
            pass
        assert df.is_cached
    assert not df.is_cached


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda number: 1 // number, [1, 0])


def test_run_pipelined_completes_in_order_and_stops_on_failure(spark):
    started = []
    completed = []
    barrier = Barrier(2, timeout=30)

    def run_task(number, wait):
        started.append(number)
        if number > 0:
            barrier.wait()
        if wait:
            wait()
        completed.append(6 // number)
        return -number

    assert run_pipelined(spark, run_task, [], 2) == []
    assert run_pipelined(spark, run_task, [3, 2, -6], 2) == [
        -3,
        -2,
        6,
    ] and completed == [2, 3, -1]
    with pytest.raises(ZeroDivisionError):
        run_pipelined(spark, run_task, [6, 1, 0, -1, -2], 2)
    assert completed[3:] == [1, 6] and -2 not in started
