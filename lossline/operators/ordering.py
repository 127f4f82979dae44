"""Exact ranks, running totals and order statistics for groups of any size.

Each slice (see :mod:`lossline.operators.slices`) is aggregated first. A window within the slice, offset by the totals
of the preceding slices, is then equivalent to a window over the whole group. When only some ranks are needed, the
totals also identify the slices that contain them, and the rest are pruned before the shuffle.

The input is scanned several times, so stage it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from lossline.operators.brackets import narrow_to_brackets
from lossline.operators.joins import null_safe_join, lookup_join
from lossline.operators.slices import (
    MAX_SLICES,
    SLICE_COLUMN,
    KeySample,
    Slices,
    literal_keys,
)
from lossline.runtime.bounded import broadcast_if_small, from_records, collect_records
from lossline.runtime.scratch import stage

SELECTION_GRANULARITY = 16


def _sums(measures: Sequence[str]) -> list[Column]:
    return [expr(f"sum({measure}) AS {measure}") for measure in measures]


def _slice_totals(
    sliced_df: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum each measure over each slice, over the preceding slices in its group, and over the whole group.

    Each bound adds at most two slices, so the result is small enough to broadcast regardless of input size.
    """
    sums_df = (
        sliced_df.where(f"{SLICE_COLUMN} IS NOT NULL")
        .groupBy(*by, SLICE_COLUMN)
        .agg(*_sums(measures))
    )
    records = sorted(
        collect_records(sums_df, 2 * MAX_SLICES), key=itemgetter(SLICE_COLUMN)
    )
    for _, group_iter in groupby(
        records, key=lambda record: [record[name] for name in by]
    ):
        group = list(group_iter)
        for measure in measures:
            prefix_sums = list(
                accumulate((record[measure] for record in group), initial=0)
            )
            for record, offset in zip(group, prefix_sums):
                record.update(
                    {f"{measure}_before": offset, f"{measure}_total": prefix_sums[-1]}
                )
    fields = ", ".join(
        f"{m} bigint, {m}_before bigint, {m}_total bigint" for m in measures
    )
    return broadcast(
        from_records(sliced_df.sparkSession, records, f"{SLICE_COLUMN} int, {fields}")
    )


def _running_totals_by_slice(
    df: DataFrame,
    slices: Slices,
    measures: Sequence[str],
    merge_ties: bool,
    wanted: str | None = None,
) -> DataFrame:
    """Compute :func:`running_totals` over the given slices, filtered by the SQL predicate ``wanted``.

    The predicate may reference the measures and the added columns. It is first used to prune slices, treating each
    as a single row, so it must be true for a slice whenever it is true for any row in that slice.
    """
    by = slices.by
    order = slices.order
    sliced_df = slices.assign(df)
    totals_df = _slice_totals(sliced_df, by, measures) if slices.bounds else None
    if wanted and totals_df is not None:
        sliced_df = sliced_df.join(
            totals_df.where(f"NOT ({wanted})"), SLICE_COLUMN, "left_anti"
        )

    def aggregate_ties(input_df: DataFrame) -> DataFrame:
        return (
            input_df.groupBy(*by, SLICE_COLUMN, *order).agg(*_sums(measures))
            if merge_ties
            else input_df
        )

    # Large groups must aggregate ties before the shuffle. Without large groups, one shuffle serves both steps.
    sliced_df = (
        slices.distribute(aggregate_ties(sliced_df))
        if slices.bounds
        else aggregate_ties(slices.distribute(sliced_df))
    )
    slice_window = Window.partitionBy(*by, SLICE_COLUMN).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    result_df = sliced_df.withColumns(
        {f"{m}_before": F.sum(m).over(running_window) - col(m) for m in measures}
        | {f"{m}_total": F.sum(m).over(full_window) for m in measures}
    )
    if totals_df is not None:
        result_df = result_df.join(
            totals_df.selectExpr(SLICE_COLUMN, "struct(*) AS _carried"),
            SLICE_COLUMN,
            "left",
        ).withColumns(
            {
                f"{m}_before": expr(f"{m}_before + coalesce(_carried.{m}_before, 0)")
                for m in measures
            }
            | {
                f"{m}_total": expr(f"coalesce(_carried.{m}_total, {m}_total)")
                for m in measures
            }
        )
    return result_df.where(wanted or "true").drop(SLICE_COLUMN, "_carried")


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    measures: Sequence[str],
    *,
    merge_ties: bool = False,
    sample: KeySample | None = None,
) -> DataFrame:
    """Add ``m_before`` and ``m_total`` for each non-null integer column ``m`` in ``measures``.

    ``m_before`` sums the preceding rows in the group and ``m_total`` sums the whole group. ``order`` must be unique
    within a group unless ``merge_ties`` is set, which first sums the measures into one row per distinct key.
    """
    return _running_totals_by_slice(
        df, Slices.fit(df, by, order, sample=sample), measures, merge_ties
    )


def with_preceding_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add ``c_earlier`` for each column ``c`` in ``sums`` and ``maxima``, aggregated over the group's preceding rows.

    The result is null if no preceding row has a value. Columns may be of any type the aggregate supports, including
    structs. ``order`` must be unique within a group.
    """
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)

    def build_preceding_aggs(
        partition_cols: Sequence[str], order_cols: Sequence[str], suffix: str
    ) -> list[Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return [
            agg_func(name).over(window).alias(f"{name}_{suffix}")
            for name, agg_func in agg_funcs.items()
        ]

    slices = Slices.fit(df, by, order)
    sliced_df = slices.assign(df)
    within_slice_df = slices.distribute(sliced_df).select(
        "*", *build_preceding_aggs([*by, SLICE_COLUMN], order, "earlier")
    )
    if not slices.bounds:
        return within_slice_df.drop(SLICE_COLUMN)
    slice_aggs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    per_slice_df = (
        sliced_df.where(f"{SLICE_COLUMN} IS NOT NULL")
        .groupBy(*by, SLICE_COLUMN)
        .agg(*slice_aggs)
    )
    prefix_df = broadcast_if_small(
        per_slice_df.select(
            SLICE_COLUMN, *build_preceding_aggs(by, [SLICE_COLUMN], "carried")
        )
    )
    merge_templates = {
        F.sum: "coalesce({0} + {1}, {0}, {1})",
        F.max: "greatest({0}, {1})",
    }
    merged_cols = {
        f"{c}_earlier": expr(merge_templates[f].format(f"{c}_earlier", f"{c}_carried"))
        for c, f in agg_funcs.items()
    }
    return (
        lookup_join(within_slice_df, prefix_df, [SLICE_COLUMN], "left")
        .withColumns(merged_cols)
        .drop(*prefix_df.columns)
    )


def with_rank(
    df: DataFrame, by: Sequence[str], order: Sequence[str], output_col: str = "rank"
) -> DataFrame:
    """Add each row's zero-based rank in its group as ``output_col``, and the group's row count as ``group_size``."""
    counts_df = running_totals(df.withColumn("_n", lit(1)), by, order, ["_n"])
    return counts_df.withColumns(
        {output_col: col("_n_before"), "group_size": col("_n_total")}
    ).drop("_n", "_n_before", "_n_total")


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    build_k_sql: Callable[[str], str],
) -> DataFrame:
    """Return the k largest rows of each group, with a one-based ``place`` and ``group_size``.

    ``build_k_sql`` maps the SQL expression for a group's row count to the expression for k. Unlike a ``limit``, k can
    grow with the group, because no single task has to hold all the selected rows.
    """
    top_k_predicate = f"_n_before + _n > _n_total - ({build_k_sql('_n_total')})"
    slices = Slices.fit(df, by, order, SELECTION_GRANULARITY)
    top_k_df = _running_totals_by_slice(
        df.withColumn("_n", lit(1)),
        slices,
        ["_n"],
        merge_ties=False,
        wanted=top_k_predicate,
    )
    return top_k_df.selectExpr(
        *df.columns, "_n_total - _n_before AS place", "_n_total AS group_size"
    )


def keys_near_quantiles(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    levels: Sequence[float],
    sample: KeySample | None = None,
) -> DataFrame:
    """Return one row per group with ``group_size`` and ``nearby``, the keys within a rank or two of each quantile.

    Keys may repeat. Query the result with :func:`key_at_rank`. Apart from sampling, large groups are scanned once.
    An unrepresentative ``sample`` costs two extra scans but does not affect the result.
    """
    near_predicate = " OR ".join(
        f"abs({level!r}D * _n_total - _n_before - _n / 2) <= _n / 2 + 2"
        for level in levels
    )

    def find_nearby_keys(
        keys_df: DataFrame, slices: Slices, merge_ties: bool
    ) -> DataFrame:
        return _running_totals_by_slice(
            keys_df, slices, ["_n"], merge_ties, wanted=near_predicate
        )

    sample = (
        KeySample.draw(df, [*by, *order], SELECTION_GRANULARITY)
        if sample is None
        else sample
    )
    slices = Slices.fit(df, by, order, SELECTION_GRANULARITY, sample)
    matches_df = None
    if narrowed := narrow_to_brackets(df, slices, sample, levels):
        matches_df = stage(find_nearby_keys(*narrowed, merge_ties=False))
    if matches_df is None or not matches_df.where("_merged").isEmpty():
        matches_df = find_nearby_keys(
            df.selectExpr(*by, *order, "1 AS _n"),
            slices,
            merge_ties=bool(slices.bounds),
        )
    entry_sql = f"struct(_n_before AS first_rank, _n_before + _n - 1 AS last_rank, struct({', '.join(order)}) AS key)"
    return matches_df.groupBy(*by).agg(
        expr("max(_n_total) AS group_size"),
        expr(f"collect_list({entry_sql}) AS nearby"),
    )


def key_at_rank(rank: str) -> str:
    """Build SQL over :func:`keys_near_quantiles` for the sort key struct at a zero-based rank; null if out of range."""
    return f"get(filter(nearby, near -> {rank} BETWEEN near.first_rank AND near.last_rank), 0).key"


def with_quantile_bucket(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    bucket_starts: Mapping[float, str],
    output_col: str = "part",
    nearby_df: DataFrame | None = None,
) -> DataFrame:
    """Add a zero-based quantile bucket within each group. ``order`` must be non-null and unique within a group.

    ``bucket_starts`` maps the starting quantile of each bucket after the first to a SQL expression, in terms of
    ``group_size``, for its exact first rank. Only the keys at those ranks are looked up; the rows are not shuffled.
    Pass ``nearby_df`` to reuse a precomputed :func:`keys_near_quantiles` result for those quantiles.
    """
    if not bucket_starts:
        return df.withColumn(output_col, lit(0))
    bound_exprs = {
        f"_first{i}": key_at_rank(rank) for i, rank in enumerate(bucket_starts.values())
    }
    nearby_df = (
        keys_near_quantiles(df, by, order, list(bucket_starts))
        if nearby_df is None
        else nearby_df
    )
    bounds_df = nearby_df.selectExpr(
        *by,
        *[f"{key_sql} AS {bound_col}" for bound_col, key_sql in bound_exprs.items()],
    )
    if by:
        with_bounds_df = null_safe_join(df, broadcast_if_small(bounds_df), by)
    else:
        literals = literal_keys(bounds_df.first(), bounds_df.schema[0].dataType)
        with_bounds_df = df.withColumns(
            {bound_col: literals[i] for i, bound_col in enumerate(bound_exprs)}
        )
    bucket_sql = " + ".join(
        f"IF(struct({', '.join(order)}) >= {bound_col}, 1, 0)"
        for bound_col in bound_exprs
    )
    return with_bounds_df.withColumn(output_col, expr(bucket_sql)).drop(*bound_exprs)


def first_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with a one-based ``place``. Intended for a small, fixed ``n``.

    Spark applies the limit within each task before the shuffle, so even a large group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).where(f"place <= {n}")


def with_row_number(summary_df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a one-based row number, ``place``, in ascending order of the SQL expressions in ``order``.

    Only use this for tables whose size is bounded by configuration, e.g. one row per feature.
    """
    ranking_df = summary_df.selectExpr(
        f"sort_array(collect_list(struct({', '.join(order)}, struct(*) AS entry))) AS ranking"
    )
    return ranking_df.selectExpr("posexplode(ranking)").selectExpr(
        "col.entry.*", "pos + 1 AS place"
    )
