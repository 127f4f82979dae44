"""Compile trees to Catalyst expressions so that scoring stays in the JVM."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, col, expr, lit

from lossline.functions.numeric import finite_or_null
from lossline.functions.text import string_array_literal
from lossline.models.inputs import ModelInputs
from lossline.models.trees import Tree, TreeEnsemble
from lossline.runtime.bounded import estimate_input_bytes

# Planning and compilation take about a second per 1,500 nodes. Models above ALWAYS_COMPILED_NODES are compiled only if
# the input has enough bytes per node to amortise that cost. Models above MAX_COMPILED_NODES are never compiled.
ALWAYS_COMPILED_NODES = 5_000
MAX_COMPILED_NODES = 50_000
INPUT_BYTES_PER_NODE = 1 << 18

# Evaluates to zero and forces the trees into a separate projection. The lambda excludes them from whole-stage codegen,
# which would emit one method too large to JIT-compile, whereas a plain projection emits many small ones. It is also
# non-deterministic, which stops predicate pushdown from duplicating every tree in a downstream filter.
_ZERO_SQL = "aggregate(array(spark_partition_id()), 0D, (zero, task) -> zero)"


def _double_literal(value: float) -> str:
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def _null_safe_inputs(inputs: ModelInputs) -> dict[str, Column]:
    """Return non-null input columns: missing numbers become NaN, which fails every ``<`` test, and unknown levels -1."""
    numeric_exprs = [
        coalesce(finite_or_null(name), lit(math.nan)) for name in inputs.numeric
    ]
    positions = [
        array_position(string_array_literal(levels), col(name).cast("string"))
        for name, levels in inputs.levels.items()
    ]
    codes = [coalesce(position, lit(0)).cast("int") - 1 for position in positions]
    return {
        f"_input{index}": value for index, value in enumerate([*numeric_exprs, *codes])
    }


def _tree_to_sql(tree: Tree, n_numeric: int, node: int = 0) -> str:
    if tree.is_leaf(node):
        return _double_literal(tree.value[node])
    false_sql, true_sql = (
        _tree_to_sql(tree, n_numeric, child) for child in tree.children[node]
    )
    if math.isnan(tree.high[node]):
        return false_sql
    condition = (
        f"< {_double_literal(tree.high[node])}"
        if tree.feature[node] < n_numeric
        else f"= {int(tree.low[node])}"
    )
    return f"IF(_input{tree.feature[node]} {condition}, {true_sql}, {false_sql})"


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced binary tree, because Catalyst would recurse once per term on a flat chain."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )


def with_compiled_margin(features: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add ``margin``, the sum of each row's leaf values, using nested conditionals that Spark compiles to bytecode."""
    inputs = _null_safe_inputs(model.inputs)
    margin = _balanced_sum_sql(
        [
            _ZERO_SQL,
            *(_tree_to_sql(tree, len(model.inputs.numeric)) for tree in model.trees),
        ]
    )
    return features.withColumns(inputs).withColumn("margin", expr(margin)).drop(*inputs)


def with_margin(features: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add ``margin`` in the JVM, or with NumPy if compiling would take longer than scoring. Results are identical."""
    node_budget = (
        0
        if features.isStreaming
        else min(
            estimate_input_bytes(features) // INPUT_BYTES_PER_NODE, MAX_COMPILED_NODES
        )
    )
    if sum(tree.size for tree in model.trees) <= max(
        node_budget, ALWAYS_COMPILED_NODES
    ):
        return with_compiled_margin(features, model)
    return features.withColumn("margin", model.margin())
