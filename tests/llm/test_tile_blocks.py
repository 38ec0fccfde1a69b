"""Test how near-duplicate groups are split into blocks. Each block replicates the group's texts once more."""

import pytest

from quarterbook import storage
from quarterbook.llm import jaccard_join
from tests.support import settings


@pytest.mark.parametrize("n_candidates, n_blocks", [(1_000, 20), (100_000, 2)])
def test_block_count_is_limited_by_group_share_of_partitions(
    spark, n_candidates, n_blocks
):
    columns = [
        "id AS key",
        "if(id < 1000, 0, id) AS home",
        "bigint(NULL) AS core",
        "100 AS size",
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "100"}), storage.scratch(
        spark
    ) as scratch:
        blocks_df = jaccard_join._with_blocks(
            spark.range(n_candidates).selectExpr(*columns), scratch
        )
        assert (
            blocks_df.filter("home = 0").select("block").distinct().count() == n_blocks
        )
