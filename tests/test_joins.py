from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from lossline.operators.joins import lookup_join
from lossline.runtime.bounded import BROADCAST_ROWS_SETTING, broadcast_if_small
from tests.helpers import session_settings

NO_JOIN_OPTIMIZATION_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    BROADCAST_ROWS_SETTING: "0",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join_and_avoids_hot_and_null_key_skew(spark, how):
    skewed_df = spark.range(60_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS card", "id"
    )
    lookup_df = spark.range(3000).selectExpr("int(id div 2) AS card", "id AS detail")
    with session_settings(spark, NO_JOIN_OPTIMIZATION_SETTINGS):
        joined_df = lookup_join(skewed_df, broadcast_if_small(lookup_df), ["card"], how)
        actual = joined_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row[:-1] for row in actual) == Counter(
        map(tuple, skewed_df.join(lookup_df, "card", how).collect())
    )
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 7


def test_lookup_derived_from_large_inputs_is_computed_once(spark, monkeypatch):
    monkeypatch.setattr("lossline.runtime.bounded.MAX_BROADCAST_BYTES", 100)
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(batch.num_rows)
            yield batch

    assert (
        broadcast_if_small(spark.range(500).mapInArrow(count_rows, "id bigint")).count()
        == rows_processed.value
        == 500
    )
