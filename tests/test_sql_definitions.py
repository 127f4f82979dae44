"""Test that each built-in query with a reference SQL definition returns the same result as that SQL."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

from lossline import plans
from tests.helpers import assert_same_result, physical_plan


def iter_queries_with_sql_definitions():
    module_names = {module.name for module in pkgutil.iter_modules(plans.__path__)}
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        query_module, sql_module = (
            importlib.import_module(f"{plans.__name__}.{submodule}")
            for submodule in (name, f"{name}_sql")
        )
        for attr_name, sql in vars(sql_module).items():
            if (
                attr_name.isupper()
                and isinstance(sql, str)
                and hasattr(query_module, attr_name.lower())
            ):
                query = getattr(query_module, attr_name.lower())
                if (
                    query.__module__ == query_module.__name__
                    and not attr_name.startswith("_")
                ):
                    yield pytest.param(query, sql, id=query.__name__)


@pytest.mark.parametrize(("query", "sql"), list(iter_queries_with_sql_definitions()))
def test_query_matches_reference_sql_and_has_no_cross_join(
    spark, data_dir, duck, query, sql
):
    result_df = query(spark, data_dir)
    plan = physical_plan(result_df)
    assert (
        "CartesianProduct" not in plan
        and "NestedLoopJoin" not in plan
        and "BatchEvalPython" not in plan
    )
    assert_same_result(result_df, duck.sql(sql))
