from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from lossline.operators.ordering import (
    first_n_per_group,
    running_totals,
    top_k_per_group,
    with_quantile_bucket,
    with_row_number,
    with_rank,
)
from lossline.operators.quantiles import approximate_quantiles, exact_quantiles
from lossline.operators.slices import SLICE_COLUMN, MAX_UNSLICED_ROWS_CONF, Slices
from lossline.runtime.bounded import from_records
from tests.helpers import INF, NAN, as_dicts, column, physical_plan, session_settings

_random = random.Random(1)
# Skewed data: about half of the rows share one group key and a third share one value. One group key is null.
ROWS = [
    {
        "name": _random.choice(
            ["hot", "hot", "hot", None, 'é"\\', f"small{_random.randrange(60)}"]
        ),
        "value": _random.choice(
            [0.5, _random.uniform(-5, 5), float(_random.randrange(9))]
        ),
        "id": 2**40 + 3 * n,
        "weight": _random.randrange(-3, 9),
    }
    for n in range(900)
]


@pytest.fixture(scope="module")
def rows(spark):
    return from_records(
        spark, ROWS, "name string, value double, id bigint, weight bigint"
    )


def get_sorted_group(name):
    return sorted(
        (row for row in ROWS if row["name"] == name),
        key=lambda row: (row["value"], row["id"]),
    )


def position(row):
    return [other["id"] for other in get_sorted_group(row["name"])].index(row["id"])


def test_running_totals_match_sums_over_sorted_group(rows, either_size):
    actual = as_dicts(running_totals(rows, ["name"], ["value", "id"], ["weight"]))
    assert len(actual) == len(ROWS)
    for row in actual:
        weights = [other["weight"] for other in get_sorted_group(row["name"])]
        assert (row["weight_before"], row["weight_total"]) == (
            sum(weights[: position(row)]),
            sum(weights),
        )


def test_global_ranks_have_no_gaps(rows, either_size):
    ranked_df = with_rank(rows, [], ["value", "id"])
    assert column(ranked_df, "rank", "value", "id") == list(range(len(ROWS)))


def test_top_k_keeps_fraction_of_each_group(rows, either_size):
    actual = as_dicts(
        top_k_per_group(
            rows, ["name"], ["value", "id"], lambda size: f"ceil({size} / 10)"
        )
    )
    rank_by_id = {
        row["id"]: len(get_sorted_group(row["name"])) - position(row) for row in ROWS
    }
    expected_ids = {
        row["id"]
        for row in ROWS
        if rank_by_id[row["id"]] <= -(-len(get_sorted_group(row["name"])) // 10)
    }
    assert {row["id"]: row["place"] for row in actual} == {
        row_id: rank_by_id[row_id] for row_id in expected_ids
    }


def test_quantile_buckets_start_at_exact_ranks(rows, either_size):
    start_ranks = {0.25: "group_size div 4", 0.5: "group_size div 2", 1.0: "group_size"}
    actual = as_dicts(
        with_quantile_bucket(rows, ["name"], ["value", "id"], start_ranks)
    )
    assert len(actual) == len(ROWS)
    for row in actual:
        group_size = len(get_sorted_group(row["name"]))
        assert row["part"] == (position(row) >= group_size // 4) + (
            position(row) >= group_size // 2
        )


def test_exact_quantiles_match_numpy(rows, either_size):
    probabilities = [0.0, 0.1, 1 / 3, 0.5, 0.95, 1.0]
    actual = as_dicts(exact_quantiles(rows, "value", ["name"], probabilities))
    assert len(actual) == len({row["name"] for row in ROWS})
    for group in actual:
        values = [row["value"] for row in get_sorted_group(group["name"])]
        assert group["n_rows"] == len(values)
        assert group["quantiles"] == pytest.approx(
            np.quantile(values, probabilities), abs=1e-12
        )


@pytest.mark.parametrize("quantiles", [exact_quantiles, approximate_quantiles])
def test_quantiles_ignore_null_and_non_finite_values(spark, quantiles):
    records = [
        {"name": "a", "value": value} for value in (1.0, None, NAN, 2.0, INF, 3.0, -INF)
    ]
    actual_df = quantiles(
        from_records(spark, records, "name string, value double"),
        "value",
        ["name"],
        [0.5],
    )
    assert as_dicts(actual_df) == [{"name": "a", "n_rows": 3, "quantiles": [2.0]}]


def test_slicing_supports_decimal_keys(spark, as_if_huge):
    losses_df = from_records(
        spark, [{"loss": Decimal(n) / 4} for n in range(101)], "loss decimal(18, 2)"
    )
    assert column(exact_quantiles(losses_df, "loss", [], [0.95]), "quantiles") == [
        [23.75]
    ]


def test_rank_and_quantile_bucket_handle_empty_input(rows, either_size):
    assert with_rank(rows.limit(0), [], ["id"]).count() == 0
    assert (
        with_quantile_bucket(
            rows.limit(0), [], ["id"], {0.5: "group_size div 2"}
        ).count()
        == 0
    )


def test_only_skewed_group_is_split_into_balanced_slices(spark):
    keys_df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 500) AS card", "id"
    )
    with session_settings(spark, {MAX_UNSLICED_ROWS_CONF: "2000"}):
        sliced_df = Slices.fit(keys_df, ["card"], ["id"], fineness=2).assign(keys_df)
    slice_sizes = Counter(
        (row["card"], row[SLICE_COLUMN]) for row in as_dicts(sliced_df)
    )
    assert {card for card, slice_id in slice_sizes if slice_id is not None} == {-1}
    assert max(slice_sizes.values()) < 8000


@pytest.mark.parametrize(("one_in", "most_jobs"), [(1, 1), (150, 2), (2000, 4)])
def test_slice_bounds_need_one_scan_unless_size_estimate_is_inaccurate(
    spark, one_in, most_jobs
):
    keys_df = spark.range(2_000_000).where(f"id % {one_in} = 0")
    job_group = f"bounds of one in {one_in}"
    spark.sparkContext.setJobGroup(job_group, job_group)
    with session_settings(spark, {MAX_UNSLICED_ROWS_CONF: "100"}):
        slices = Slices.fit(keys_df, [], ["id"], fineness=4)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    slice_sizes = column(slices.assign(keys_df).groupBy(SLICE_COLUMN).count(), "count")
    assert (
        1
        <= len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))
        <= most_jobs
    )
    assert max(slice_sizes) < sum(slice_sizes) / 10


def test_exploded_input_is_counted_instead_of_collected(spark, monkeypatch):
    monkeypatch.setattr("lossline.operators.slices.MAX_SAMPLE", 1000)
    keys_df = spark.range(200).selectExpr(
        "explode(sequence(100 * id, 100 * id + 99)) AS id"
    )
    with session_settings(spark, {MAX_UNSLICED_ROWS_CONF: "100"}):
        slice_sizes = column(
            Slices.fit(keys_df, [], ["id"])
            .assign(keys_df)
            .groupBy(SLICE_COLUMN)
            .count(),
            "count",
        )
    assert sum(slice_sizes) == 20_000 and max(slice_sizes) < 6000


def test_skewed_group_in_single_partition_is_distributed_across_tasks(
    spark, as_if_huge
):
    skewed_df = spark.range(4000).selectExpr("id % 1 AS name", "id").repartition("name")
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        ranked_df = with_rank(skewed_df, ["name"], ["id"])
        partition_sizes = Counter(
            column(ranked_df.withColumn("task", spark_partition_id()), "task")
        )
    assert max(partition_sizes.values()) < 2000


def test_first_n_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000).selectExpr("id % 2 AS name", "id")
    first_n_df = first_n_per_group(df, ["name"], [desc("id")], 2)
    assert "Partial" in physical_plan(first_n_df)
    assert column(first_n_df, "id", "name", "place") == [998, 996, 999, 997]


def test_row_numbers_follow_sort_expressions(spark):
    summary_df = from_records(
        spark, [{"psi": value} for value in (0.1, None, 0.3)], "psi double"
    )
    assert column(
        with_row_number(summary_df, ["psi IS NULL", "-psi"]), "psi", "place"
    ) == [0.3, 0.1, None]
