"""Class weights and stratified folds for imbalanced training data."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, lit, xxhash64

from lossline.functions.text import string_array_literal
from lossline.operators.ordering import with_quantile_bucket
from lossline.operators.transactions import TIME_ORDER
from lossline.runtime.bounded import collect_bounded
from lossline.settings import SEED

MAX_FOLDS = 1000


def labelled(df: DataFrame) -> DataFrame:
    return df.where("is_fraud IN (0, 1)")


class ClassCounts(NamedTuple):
    """Row counts for the two classes, and the weights that balance them."""

    legitimate: int
    frauds: int

    @classmethod
    def of(cls, df: DataFrame) -> ClassCounts:
        return cls(
            *df.selectExpr("count_if(is_fraud = 0)", "count_if(is_fraud = 1)").first()
        )

    @property
    def total(self) -> int:
        return self.legitimate + self.frauds

    def balanced_weight(self) -> Column:
        """Return sample weights that sum to the row count, split equally between the classes."""
        return expr(
            f"{self.total}D / (2 * IF(is_fraud = 1, {self.frauds}D, {self.legitimate}D))"
        )

    def boosting_weight(self) -> Column:
        """Weight legitimate rows at 1 and scale fraud rows so that both classes have the same total weight."""
        return expr(f"IF(is_fraud = 1, {self.legitimate / max(self.frauds, 1)!r}D, 1D)")


def with_ordered_folds(
    df: DataFrame, n_folds: int, order: Sequence[str] = TIME_ORDER, name: str = "fold"
) -> DataFrame:
    """Split each class, sorted by ``order``, into contiguous folds whose sizes differ by at most one."""
    starts = {
        fold / n_folds: f"({fold} * group_size + {n_folds - 1}) div {n_folds}"
        for fold in range(1, n_folds)
    }
    return with_quantile_bucket(df, ["is_fraud"], order, starts, name)


def with_shuffled_folds(
    df: DataFrame, n_folds: int, seed: int = SEED, name: str = "fold"
) -> DataFrame:
    """Assign random, evenly sized stratified folds. Hashing ``row_seq`` makes the result independent of row order."""
    hashed = df.withColumn("_draw", xxhash64(lit("fold"), lit(seed), "row_seq"))
    return with_ordered_folds(hashed, n_folds, ["_draw", "row_seq"], name).drop("_draw")


def with_predefined_folds(df: DataFrame, column: str) -> tuple[DataFrame, list[str]]:
    """Add ``fold``, a zero-based index over the distinct values of ``column`` in ascending order. Nulls stay null.

    Also returns each fold's value as a string. Raises an error if there are more than ``MAX_FOLDS`` values.
    """
    string_col = col(column).cast("string")
    values = (
        df.select(column)
        .dropna()
        .distinct()
        .orderBy(column)
        .select(string_col.alias("name"))
    )
    names = collect_bounded(values, MAX_FOLDS)["name"].to_pylist()
    return (
        df.withColumn(
            "fold",
            array_position(string_array_literal(names), string_col).cast("int") - 1,
        ),
        names,
    )
