"""Skew-tolerant joins against per-group aggregates and lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from lossline.runtime.bounded import collect_bounded
from lossline.runtime.parallel import get_shuffle_partitions
from lossline.settings import SEED

ROWS_PER_SALT = 256
SAMPLE_FRACTION = 1 / 16


def null_safe_join(
    df: DataFrame, other: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``by`` with null-safe equality, so that null keys match as they do in ``groupBy``."""
    if not by:
        raise ValueError("At least one grouping column is needed.")
    aliases = {name: f"_other_{name}" for name in by}
    join_condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    return df.join(other.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join (inner, left, semi or anti), salting the hot keys of ``df`` to spread them across tasks.

    Sampling selects up to as many hot keys as there are shuffle partitions, so any other key has fewer rows than an
    average partition. Null counts as a key. Each hot-key row gets one of several salts, and matching ``lookup`` rows
    are replicated for every salt. Sampling affects only load balancing, not the result. ``df`` is scanned twice.
    """
    spark, key_hash = df.sparkSession, xxhash64(*on)
    n_partitions = get_shuffle_partitions(spark)
    key_counts = (
        df.select(key_hash.alias("_key"))
        .sample(SAMPLE_FRACTION, SEED)
        .groupBy("_key")
        .count()
    )
    salts = least(
        ceil(col("count") / (ROWS_PER_SALT * SAMPLE_FRACTION)), lit(4 * n_partitions)
    ).cast("int")
    ranked = key_counts.where(salts > 1).orderBy(desc("count")).limit(n_partitions)
    hot_keys = collect_bounded(
        ranked.select("_key", salts.alias("_salts")), n_partitions
    )
    if not hot_keys.num_rows:
        return df.join(lookup, list(on), how)
    hot_keys_df = broadcast(spark.createDataFrame(hot_keys, "_key bigint, _salts int"))

    def with_salt(table: DataFrame, salt: Column) -> DataFrame:
        return (
            table.join(hot_keys_df, key_hash == col("_key"), "left")
            .withColumn("_salt", salt)
            .drop("_key", "_salts")
        )

    n_salts = coalesce("_salts", lit(1))
    row_hash = xxhash64(
        *[
            f"`{field.name}`"
            for field in df.schema
            if isinstance(field.dataType, AtomicType)
        ]
    )
    cast_lookup = lookup.withColumns(
        {name: col(name).try_cast(df.schema[name].dataType) for name in on}
    )
    salted = with_salt(df, pmod(row_hash, n_salts).cast("int"))
    replicated_lookup = with_salt(cast_lookup, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a ``broadcast_if_small`` result, using a broadcast join if it was small, else :func:`salted_join`."""
    if df.isStreaming or not lookup.inputFiles():
        return df.join(lookup, list(on), how)
    return salted_join(df, lookup, on, how)
