"""Test that intermediate results are checkpointed to shared storage and survive executor data loss."""

from types import SimpleNamespace

import pytest

from quarterbook import storage
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.ordering import number_rows
from tests.support import assert_same_rows


def make_stub_session(master, configured_dir):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={storage.CHECKPOINT_SETTING: configured_dir}
        ),
        checkpoint_dirs,
    )


def test_shared_folder_comes_from_session_config():
    session, checkpoint_dirs = make_stub_session("yarn", "hdfs:///shared")
    assert storage.resolve_output_folder(session, None, "job").startswith(
        "hdfs:///shared/job-"
    )
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_does_not_fall_back_to_local_folder():
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.get_shared_folder(make_stub_session("yarn", None)[0])


def test_results_survive_loss_of_shuffle_output_and_cached_blocks(spark, as_if_large):
    skewed_df = spark.range(0, 9000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(9000).selectExpr("id AS key", "-id AS value")
    result = lookup_join(
        number_rows(skewed_df, "number", ["id"]), lookup_df, ["key"]
    ).select("id", "number", "value")
    expected = [(n, n + 1, -n if n % 3 else 0) for n in range(9000)]
    assert_same_rows(list(map(tuple, result.collect())), expected)

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(list(map(tuple, result.collect())), expected)
