"""Convert feature columns to model inputs: sparse vectors for MLlib, or one matrix of doubles per Arrow batch."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    concat,
    lit,
    struct,
)

from lossline.functions.numeric import finite_or_null
from lossline.operators.encoding import Scale, level_counts
from lossline.runtime.bounded import collect_records
from lossline.runtime.scratch import stage
from lossline.settings import NUMERIC_FEATURES, CATEGORICAL_FEATURES

# A solver runs hundreds of jobs over the same rows, so below MIN_TASK_ROWS task overhead outweighs the parallelism.
MIN_TASK_ROWS, MAX_TASK_ROWS = 20_000, 1_000_000
MAX_MODEL_TERMS = 2_000_000


@dataclass(frozen=True)
class ModelInputs:
    """Numeric columns, followed by categorical columns encoded as an index into their known levels."""

    numeric: Sequence[str]
    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric: Sequence[str] = NUMERIC_FEATURES,
        categorical: Sequence[str] = CATEGORICAL_FEATURES,
    ) -> ModelInputs:
        """Collect all levels of the categorical columns, however rare. Raise if they exceed ``MAX_MODEL_TERMS``."""
        if not categorical:
            return cls(numeric, {})
        levels = sorted(
            (row["block"], row["level"])
            for row in collect_records(level_counts(df, categorical), MAX_MODEL_TERMS)
        )
        return cls(
            numeric,
            {
                name: [level for block, level in levels if block == i]
                for i, name in enumerate(categorical)
            },
        )

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.levels]

    @property
    def slots(self) -> list[tuple[str, str | None]]:
        """The ``(column, level)`` at each index of the feature vector. The level is None for numeric columns."""
        indicators = [
            (name, level) for name, levels in self.levels.items() for level in levels
        ]
        return [*((name, None) for name in self.numeric), *indicators]

    def columns(self) -> list[Column]:
        """Return the input columns that :meth:`matrix` expects. Missing or infinite numeric values become null."""
        numeric_exprs = [finite_or_null(name).alias(name) for name in self.numeric]
        return [
            *numeric_exprs,
            *(col(name).cast("string").alias(name) for name in self.levels),
        ]

    def matrix(self, batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Return an ``(n_inputs, n_records)`` matrix. Null numbers become NaN, and null or unseen levels -1."""
        values = [batch[name] for name in self.numeric]
        for name, levels in self.levels.items():
            values.append(
                pc.index_in(batch[name], pa.array(levels, pa.string())).fill_null(-1)
            )
        matrix = np.array(
            [value.to_numpy(zero_copy_only=False) for value in values], np.float64
        )
        return matrix.reshape(len(values), batch.num_rows)

    def standardised(
        self, matrix: np.ndarray, scales: Mapping[str, Scale]
    ) -> np.ndarray:
        """Standardise the numeric inputs of ``matrix``. Missing values are imputed with 0, the mean after scaling."""
        mean, std = (
            np.array([scales[name] for name in self.numeric], np.float64)
            .reshape(-1, 2, 1)
            .swapaxes(0, 1)
        )
        numeric_values, codes = np.split(matrix, [len(self.numeric)])
        return np.vstack([np.nan_to_num((numeric_values - mean) / std), codes])

    def apply(
        self, model: Callable[[np.ndarray], np.ndarray], result_type: str = "double"
    ) -> Column:
        """Apply ``model`` to each batch's :meth:`matrix` in an Arrow UDF, returning a scalar or array per record."""

        def predict_batch(inputs: pa.Array) -> pa.Array:
            result = model(self.matrix(pa.RecordBatch.from_struct_array(inputs)))
            if result.ndim == 1:
                return pa.array(result)
            return pa.ListArray.from_arrays(
                np.arange(len(inputs) + 1, dtype=np.int32) * len(result),
                result.T.ravel(),
            )

        # Marked non-deterministic only so that a downstream filter does not make Spark evaluate the model twice.
        predict_udf = arrow_udf(predict_batch, result_type).asNondeterministic()
        return predict_udf(struct(*self.columns() or [lit(0.0)]))

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the MLlib ``features`` vector in :attr:`slots` order. Numeric inputs must not contain nulls.

        The one-hot encoding is sparse, so row size does not grow with cardinality.
        """
        input_cols = list(self.numeric)
        if indicators := [
            f"{name}={level}" for name, level in self.slots[len(self.numeric) :]
        ]:
            tokens = array_compact(
                array(*[concat(lit(f"{name}="), name) for name in self.levels])
            )
            vectorizer = CountVectorizerModel.from_vocabulary(
                indicators, "_levels", "_indicators"
            )
            df = vectorizer.transform(df.withColumn("_levels", tokens))
            input_cols = [*input_cols, "_indicators"]
        return (
            VectorAssembler(inputCols=input_cols, outputCol="features")
            .transform(df)
            .drop("_levels", "_indicators")
        )


def solver_task_count(df: DataFrame, min_task_rows: int = MIN_TASK_ROWS) -> int:
    """Return the number of partitions for an iterative solver that repeatedly scans a materialized DataFrame."""
    n_rows = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return math.ceil(
        max(n_rows, 1) / min(max(n_rows / cores, min_task_rows), MAX_TASK_ROWS)
    )


def repartition_for_solver(
    df: DataFrame, min_task_rows: int = MIN_TASK_ROWS
) -> DataFrame:
    """Repartition a materialized DataFrame for a solver. Row order depends only on ``row_seq`` and partition count."""
    return df.repartition(
        solver_task_count(df, min_task_rows), "row_seq"
    ).sortWithinPartitions("row_seq")


def build_training_set(
    df: DataFrame,
    inputs: ModelInputs,
    numeric_exprs: Sequence[Column],
    weight: Column,
    min_task_rows: int = MIN_TASK_ROWS,
) -> DataFrame:
    """Build ``features``, ``label`` and ``weight`` for MLlib. ``numeric_exprs`` are the non-null numeric inputs."""
    numeric_cols = [
        expr.alias(name) for name, expr in zip(inputs.numeric, numeric_exprs)
    ]
    base_cols = ["row_seq", col("is_fraud").alias("label"), weight.alias("weight")]
    train_df = repartition_for_solver(
        stage(df.select(*base_cols, *numeric_cols, *inputs.levels)), min_task_rows
    )
    return inputs.with_vector(train_df).select("row_seq", "features", "label", "weight")
