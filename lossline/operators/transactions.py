"""Deduplicate, merge, split and profile batches of transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, expr, min_by, struct

from lossline.operators.joins import lookup_join, salted_join
from lossline.operators.ordering import running_totals, with_quantile_bucket, with_rank
from lossline.runtime.bounded import broadcast_if_small
from lossline.runtime.scratch import stage
from lossline.settings import TRAIN_FRACTION

TIME_ORDER = ("unix_time", "row_seq")


def deduplicate_transactions(transactions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Keep the row with the lowest ``row_seq`` for each non-null ``trans_num``.

    Uses an aggregation so that duplicates of a hot key are combined before the shuffle. ``extra_aggs`` are computed
    over all rows for a key and replace any input columns with the same names.
    """
    payload_cols = [name for name in transactions.columns if name != "trans_num"]
    deduplicated = (
        transactions.where("trans_num IS NOT NULL")
        .groupBy("trans_num")
        .agg(min_by(struct(*payload_cols), "row_seq").alias("_first"), *extra_aggs)
    )
    agg_cols = deduplicated.columns[2:]
    return deduplicated.selectExpr(
        "trans_num",
        *[f"_first.`{name}`" for name in payload_cols if name not in agg_cols],
        *agg_cols,
    )


def filter_new_transactions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Deduplicate ``incoming`` and keep the transactions whose key is not in ``existing``."""
    return deduplicate_transactions(incoming).join(
        existing.select("trans_num").distinct(), "trans_num", "left_anti"
    )


def next_row_seq(transactions: DataFrame) -> int:
    return transactions.selectExpr("coalesce(max(row_seq) + 1, 0)").first()[0]


def renumber_rows(transactions: DataFrame, start_seq: int) -> DataFrame:
    """Reassign ``row_seq`` consecutively from ``start_seq``, preserving arrival order."""
    ranked = with_rank(transactions, [], ["row_seq"], "_rank")
    return ranked.withColumn("row_seq", col("_rank") + start_seq).select(
        *transactions.columns
    )


def _with_bit_address(df: DataFrame) -> DataFrame:
    """Add the address of each ``row_seq`` in a bitmap whose pages have 64 words of 64 bits."""
    return df.selectExpr(
        "*",
        "shiftright(row_seq, 12) AS _page",
        "smallint(row_seq & 4095) AS _place",
        "tinyint(shiftright(row_seq, 6) & 63) AS _word",
        "int(row_seq & 63) AS _bit",
    )


def _bitmap_pages(deduplicated: DataFrame) -> DataFrame:
    """Build a bitmap of ``row_seq`` values, with one row per page.

    ``_marks`` counts the page's set bits, ``_words`` holds each word and the number of set bits before it, and
    ``_copies`` holds the row counts of duplicated keys.
    """
    grouped_by_word = (
        _with_bit_address(deduplicated).repartition("_page").groupBy("_page", "_word")
    )
    words = grouped_by_word.agg(
        expr("bit_or(shiftleft(1L, _bit)) AS bits"),
        expr(
            "collect_list(IF(n_copies > 1, struct(_place, n_copies), NULL)) AS copies"
        ),
    ).withColumn("n", bit_count("bits"))
    set_bits_before = F.sum("n").over(
        Window.partitionBy("_page").orderBy("_word")
    ) - col("n")
    grouped_by_page = words.withColumn(
        "before", set_bits_before.cast("smallint")
    ).groupBy("_page")
    return grouped_by_page.agg(
        expr("sum(n) AS _marks"),
        expr(
            "map_from_entries(collect_list(struct(_word, struct(bits, before)))) AS _words"
        ),
        expr("flatten(collect_list(copies)) AS _copies"),
    )


def deduplicate_and_renumber(transactions: DataFrame, start_seq: int) -> DataFrame:
    """Deduplicate and renumber transactions, adding ``record_no`` (the original ``row_seq``) and ``n_copies``.

    Equivalent to :func:`deduplicate_transactions` followed by :func:`renumber_rows`, but shuffles only the keys. A
    bitmap over ``row_seq`` identifies the rows to keep and provides their ranks. It cannot distinguish rows with the
    same ``row_seq``, so if a retained row shares its value, this falls back to deduplicating full rows.
    """
    extra_aggs = expr("min(row_seq) AS record_no"), expr("count(*) AS n_copies")
    unique_keys = deduplicate_transactions(
        transactions.select("trans_num", "row_seq"), *extra_aggs
    )
    pages = stage(
        _bitmap_pages(unique_keys.selectExpr("record_no AS row_seq", "n_copies"))
    )
    bitmap = broadcast_if_small(running_totals(pages, [], ["_page"], ["_marks"]))
    joined = lookup_join(_with_bit_address(transactions), bitmap, ["_page"])
    deduplicated = joined.withColumn(
        "_own", expr("try_element_at(_words, _word)")
    ).where("getbit(_own.bits, _bit) = 1")
    if deduplicated.count() != pages.selectExpr("coalesce(sum(_marks), 0)").first()[0]:
        return renumber_rows(
            stage(deduplicate_transactions(transactions, *extra_aggs)), start_seq
        )
    derived_cols = {
        "record_no": col("row_seq"),
        "row_seq": expr(
            "_marks_before + _own.before + bit_count(_own.bits & ~shiftleft(-1L, _bit))"
        )
        + start_seq,
        "n_copies": expr(
            "coalesce(get(_copies, int(array_position(_copies._place, _place)) - 1).n_copies, 1)"
        ),
    }
    return deduplicated.withColumns(derived_cols).select(
        "trans_num", *transactions.drop("trans_num").columns, *unique_keys.columns[2:]
    )


def with_transaction_fields(
    scores: DataFrame, transactions: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Left join ``fields`` from the deduplicated transactions onto ``scores``. Unmatched rows get nulls."""
    lookup = stage(
        deduplicate_transactions(
            transactions.select("trans_num", "row_seq", *fields)
        ).drop("row_seq")
    )
    return salted_join(scores, lookup, ["trans_num"], "left")


def _train_size(fraction: float) -> str:
    return f"floor(group_size * {fraction!r}D)"


def with_split(
    df: DataFrame,
    order_by: Sequence[str] = TIME_ORDER,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Add ``split``: 'train' for the first ``train_fraction`` of rows sorted by ``order_by``, 'test' for the rest."""
    bucketed = with_quantile_bucket(
        df, [], order_by, {train_fraction: _train_size(train_fraction)}, "split"
    )
    return bucketed.withColumn("split", expr("IF(split = 0, 'train', 'test')"))


def _stage_timestamped_transactions(transactions: DataFrame) -> DataFrame:
    return stage(deduplicate_transactions(transactions).where("unix_time IS NOT NULL"))


def split_by_time(
    transactions: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Deduplicate, drop null timestamps and add ``split``, so that no training row is later than a test row."""
    return with_split(
        _stage_timestamped_transactions(transactions), TIME_ORDER, train_fraction
    )


def rank_by_time(
    transactions: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Split as in :func:`split_by_time` and also add ``time_rank``, which requires a sort."""
    ranked = with_rank(
        _stage_timestamped_transactions(transactions), [], TIME_ORDER, "time_rank"
    )
    split = expr(f"IF(time_rank < {_train_size(train_fraction)}, 'train', 'test')")
    return ranked.withColumn("split", split).drop("group_size")


def delivery_profile(transactions: DataFrame) -> DataFrame:
    """Return a single-row profile of a batch of transactions.

    ``n_raw`` counts the input rows. All other counts, the fraud rate and the time range use the deduplicated rows.
    """
    deduplicated = transactions.groupBy("trans_num").agg(
        expr("count(*) AS n_copies"),
        expr(
            "min_by(IF(trans_num IS NULL, NULL, struct(cc_num, is_fraud, trans_date_trans_time)), row_seq) AS kept"
        ),
    )
    card_stats = deduplicated.groupBy("kept.cc_num").agg(
        expr("sum(n_copies) AS n_raw"),
        expr("count(trans_num) AS n_rows"),
        expr("count_if(kept.is_fraud IN (0, 1)) AS n_labelled"),
        expr("count_if(kept.is_fraud = 1) AS n_frauds"),
        expr("min(kept.trans_date_trans_time) AS first_time"),
        expr("max(kept.trans_date_trans_time) AS last_time"),
    )
    return card_stats.selectExpr(
        "coalesce(sum(n_raw), 0) AS n_raw",
        "coalesce(sum(n_rows), 0) AS n_rows",
        "count(cc_num) AS n_cards",
        "coalesce(sum(n_labelled), 0) AS n_labelled",
        "coalesce(sum(n_frauds), 0) AS n_frauds",
        "try_divide(sum(n_frauds), sum(n_labelled)) AS fraud_rate",
        "min(first_time) AS first_time",
        "max(last_time) AS last_time",
    )
