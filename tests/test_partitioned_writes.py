"""Tests for partitioned writes that avoid buffering all of a task's rows."""

import pyarrow as pa

from quarterbook.sinks.outputs import Outputs
from tests.support import assert_same_rows


def test_task_writes_to_both_partitions_before_consuming_all_input(spark, tmp_path):
    def generate_batches(_):
        for _ in range(200):
            n_partitions = len(list(tmp_path.rglob("verdict=*")))
            yield pa.record_batch(
                {
                    "n_begun": [n_partitions] * 10_000,
                    "verdict": ["valid", "rejected"] * 5_000,
                }
            )
            if n_partitions == 2:
                return

    original_max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    df = spark.range(0, 1, 1, 1).mapInArrow(
        generate_batches, "n_begun bigint, verdict string"
    )
    written_df = Outputs(spark, str(tmp_path)).write_table(
        "validated_rows", df, "verdict"
    )
    assert written_df.selectExpr("max(n_begun)").first()[0] == 2
    assert (
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        == original_max_writers
    )


def test_no_rows_are_lost_when_partitions_exceed_concurrent_writers(spark, tmp_path):
    df = spark.range(0, 200, 1, 1).selectExpr("id", "id % 12 AS part")
    assert_same_rows(
        Outputs(spark, str(tmp_path)).write_table("numbers", df, "part"), df
    )
