"""An append-only transaction table, laid out so that an incremental load shuffles the new batch, not the store.

Each run writes its new rows to ``added``, along with three narrow auxiliary tables:

* ``keys``: bucketed ``trans_num`` values, for deduplication across batches;
* ``purchases``: card, time and location, partitioned by day, for the days within a 24-hour lookback;
* ``card_days``: location totals per card and day, bucketed by card, for all other days.
"""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr

from lossline.functions.clock import epoch_day
from lossline.operators.card_activity import location_totals
from lossline.operators.joins import lookup_join
from lossline.operators.transactions import deduplicate_transactions, next_row_seq
from lossline.runtime.bounded import broadcast_if_small, collect_if_small, from_records
from lossline.runtime.buckets import read_bucketed, write_bucketed
from lossline.runtime.parallel import run_concurrently, get_shuffle_partitions
from lossline.runtime.scratch import stage, write_and_read
from lossline.sources import schemas
from lossline.sources.outputs import (
    ADDED_ROWS,
    iter_complete_runs,
    read_json,
    write_json,
)

LAYOUT_FILE = "layout.json"
MAX_HASHED_ROWS_PER_BUCKET = 1_000_000
MAX_LISTED_DAYS = 10_000

_KEYS_SCHEMA = "trans_num string"
_CARD_DAYS_SCHEMA = "cc_num bigint, day bigint, unix_time bigint, n_places bigint, lat_sum double, long_sum double"
_PURCHASES_SCHEMA = {
    name: schemas.TRANSACTIONS[name]
    for name in ("row_seq", "cc_num", "unix_time", "merch_lat", "merch_long")
}


def _select_purchases(transactions: DataFrame) -> DataFrame:
    typed = transactions.select(
        *[col(name).cast(dtype) for name, dtype in _PURCHASES_SCHEMA.items()]
    )
    return typed.dropna(subset=["cc_num", "unix_time"]).withColumn(
        "day", epoch_day("unix_time")
    )


@dataclass(frozen=True)
class TransactionStore:
    """A snapshot of a store's complete runs at the time it was opened."""

    spark: SparkSession
    runs: list[str]
    n_buckets: int
    next_row_seq: int

    @classmethod
    def open(
        cls, spark: SparkSession, store_dir: str, n_buckets: int | None = None
    ) -> TransactionStore:
        """Open a store. ``n_buckets`` is fixed by the first run and defaults to the session's shuffle partitions."""
        runs = list(iter_complete_runs(spark, store_dir))
        if not runs:
            return cls(spark, runs, n_buckets or get_shuffle_partitions(spark), 0)
        return cls(spark, runs, **read_json(spark, f"{runs[0]}/{LAYOUT_FILE}"))

    def add(self, df: DataFrame, run_dir: str) -> DataFrame:
        """Write rows to the directory of the run being published and return them. Keys must be new and unique."""
        added = write_and_read(df, f"{run_dir}/{ADDED_ROWS}")
        keys = added.select(col("trans_num").cast("string"))
        purchases = _select_purchases(added)
        next_seq, *_ = run_concurrently(
            self.spark,
            lambda: max(next_row_seq(added), self.next_row_seq),
            lambda: write_bucketed(
                keys, f"{run_dir}/keys", "trans_num", self.n_buckets
            ),
            lambda: write_bucketed(
                location_totals(purchases, ["day"]),
                f"{run_dir}/card_days",
                "cc_num",
                self.n_buckets,
            ),
            lambda: purchases.hint("rebalance", "day")
            .write.partitionBy("day")
            .parquet(f"{run_dir}/purchases"),
        )
        write_json(
            self.spark,
            f"{run_dir}/{LAYOUT_FILE}",
            {"n_buckets": self.n_buckets, "next_row_seq": next_seq},
        )
        return added

    def unseen(self, batch: DataFrame) -> DataFrame:
        """Deduplicate ``batch``, keeping first occurrences, and drop transactions whose key is already stored."""
        if not self.runs:
            return deduplicate_transactions(batch)
        deduped = stage(deduplicate_transactions(batch))
        with self._bucketed("keys", _KEYS_SCHEMA, "trans_num") as keys:
            batch_keys = self._dealt_to_buckets(
                deduped.select(col("trans_num").cast("string")), "trans_num"
            )
            return deduped.join(
                broadcast_if_small(keys.join(batch_keys, "trans_num", "semi")),
                "trans_num",
                "anti",
            )

    def history_of(self, new_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the stored purchases and location totals needed to compute card features for ``new_rows``.

        A card's purchases are read for each day with new rows and the preceding day. Its other days are
        aggregated within their buckets, into one row for each gap between the days that are read.
        """
        lookback_days = _select_purchases(new_rows).selectExpr(
            "cc_num", "explode(array(day - 1, day)) AS day"
        )
        day_keys = broadcast_if_small(lookback_days.distinct())
        return tuple(
            run_concurrently(
                self.spark,
                lambda: self._purchases_on(day_keys),
                lambda: self._totals_around(day_keys),
            )
        )

    def _purchases_on(self, day_keys: DataFrame) -> DataFrame:
        reader = self.spark.read.schema(
            f"{schemas.to_ddl(_PURCHASES_SCHEMA)}, day bigint"
        )
        # This option allows day partitions under multiple root paths.
        purchases = reader.option("ignoreInvalidPartitionPaths", True).parquet(
            *self._parts("purchases")
        )
        days = collect_if_small(day_keys.select("day").distinct(), MAX_LISTED_DAYS)
        if days is not None:
            purchases = purchases.where(col("day").isin(days["day"].to_pylist()))
        return stage(
            lookup_join(purchases, day_keys, ["cc_num", "day"], "semi").drop("day")
        )

    def _totals_around(self, day_keys: DataFrame) -> DataFrame:
        days_per_card = stage(
            day_keys.groupBy("cc_num").agg(collect_list("day").alias("read"))
        )
        days = self._dealt_to_buckets(days_per_card, "cc_num")
        gap = expr("size(filter(read, d -> d < day))").alias("gap")
        sums = [F.sum(name).alias(name) for name in ("n_places", "lat_sum", "long_sum")]
        with self._bucketed("card_days", _CARD_DAYS_SCHEMA, "cc_num") as card_days:
            gap_days = card_days.join(days, "cc_num").where(
                "day < array_max(read) AND NOT array_contains(read, day)"
            )
            return stage(
                gap_days.groupBy("cc_num", gap)
                .agg(F.min("unix_time").alias("unix_time"), *sums)
                .drop("gap")
            )

    def _parts(self, table_name: str) -> list[str]:
        return [f"{run_dir}/{table_name}" for run_dir in self.runs]

    def _bucketed(
        self, table_name: str, schema: str, key: str
    ) -> AbstractContextManager[DataFrame]:
        if not self.runs:
            return nullcontext(from_records(self.spark, [], schema))
        return read_bucketed(
            self.spark, self._parts(table_name), schema, key, self.n_buckets
        )

    def _dealt_to_buckets(self, df: DataFrame, key: str) -> DataFrame:
        """Co-partition rows with unique keys with the store. If they fit, hint a hash join to avoid sorting it."""
        partitioned = df.repartition(self.n_buckets, key)
        return partitioned.hint(
            "shuffle_hash"
            if df.count() <= MAX_HASHED_ROWS_PER_BUCKET * self.n_buckets
            else "merge"
        )
