"""Publish versioned job outputs and resolve their paths for downstream jobs.

Nothing is overwritten or deleted. Each run writes its tables and reports to a new version directory (``v000001``
and so on), then writes a completion marker. Readers use the latest complete run, so they never see partial output.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from typing import Any

from pyspark.sql import SparkSession

from lossline.runtime import files

COMPLETION_MARKER = "_COMPLETE"
REPORT_FILE = "report.json"
# A store's append-only tables: each run adds a part. For any other table, the latest run supersedes earlier ones.
ADDED_ROWS, ADDED_SCORES = "added", "added_scores"

_VERSION_PATTERN = "v" + "[0-9]" * 6


class MissingInputError(FileNotFoundError):
    """Job inputs do not exist, or their upstream job has not finished. The message lists all missing inputs."""


@contextmanager
def publishing(spark: SparkSession, output_dir: str) -> Iterator[str]:
    """Yield a new run directory under ``output_dir``, visible to readers only after the block succeeds."""
    versions = files.children(spark, output_dir, _VERSION_PATTERN)
    run_dir = f"{output_dir}/v{int(versions[-1][1:]) + 1 if versions else 1:06d}"
    files.create_text(
        spark, f"{run_dir}/_STARTED", ""
    )  # fails if a concurrent run has claimed this version
    yield run_dir
    files.create_text(spark, f"{run_dir}/{COMPLETION_MARKER}", "")


def iter_complete_runs(spark: SparkSession, output_dir: str) -> Iterator[str]:
    """Iterate over the directories of the complete runs under ``output_dir``, latest first."""
    run_dirs = (
        f"{output_dir}/{name}"
        for name in reversed(files.children(spark, output_dir, _VERSION_PATTERN))
    )
    return (
        run_dir
        for run_dir in run_dirs
        if files.exists(spark, f"{run_dir}/{COMPLETION_MARKER}")
    )


def find_latest_run(spark: SparkSession, output_dir: str) -> str | None:
    return next(iter_complete_runs(spark, output_dir), None)


def find(spark: SparkSession, path: str) -> str | None:
    """Return ``path`` if it exists, else resolve ``<output_dir>/<name>`` in the latest complete run, else None."""
    if files.exists(spark, path):
        return path
    output_dir, _, name = path.rstrip("/").rpartition("/")
    run_dir = find_latest_run(spark, output_dir) if output_dir else None
    return (
        f"{run_dir}/{name}"
        if run_dir and files.exists(spark, f"{run_dir}/{name}")
        else None
    )


def require_inputs(spark: SparkSession, **paths: str) -> None:
    """Fail fast with :class:`MissingInputError` if any path cannot be resolved."""
    missing = [
        f"{name.replace('_', ' ')} ({path})"
        for name, path in paths.items()
        if find(spark, path) is None
    ]
    if missing:
        raise MissingInputError(f"Missing or unfinished input: {', '.join(missing)}")


def resolve_path(spark: SparkSession, path: str) -> str:
    resolved_path = find(spark, path)
    if resolved_path is None:
        raise MissingInputError(f"Missing or unfinished input: {path}")
    return resolved_path


def list_table_parts(spark: SparkSession, path: str) -> list[str]:
    """List a table's directories: one per complete run for a store or store table, otherwise just one."""
    store_dir, _, name = path.rstrip("/").rpartition("/")
    if name not in (ADDED_ROWS, ADDED_SCORES):
        store_dir, name = path.rstrip("/"), ADDED_ROWS
    parts = (
        f"{run_dir}/{name}" for run_dir in iter_complete_runs(spark, store_dir or ".")
    )
    return [part for part in parts if files.exists(spark, part)] or [
        resolve_path(spark, path)
    ]


def _to_jsonable(value: Any) -> Any:
    """Recursively convert ``value`` to strict JSON types. Non-finite numbers become None."""
    if isinstance(value, Mapping):
        return {key: _to_jsonable(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [_to_jsonable(item) for item in value]
    if isinstance(value, (Decimal, float)):
        return float(value) if math.isfinite(value) else None
    return value.isoformat() if isinstance(value, date) else value


def write_json(spark: SparkSession, path: str, content: Mapping[str, Any]) -> None:
    files.create_text(
        spark,
        path,
        json.dumps(_to_jsonable(content), indent=2, ensure_ascii=False) + "\n",
    )


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    return json.loads(files.read_text(spark, resolve_path(spark, path)))


def write_report(spark: SparkSession, run_dir: str, report: Mapping[str, Any]) -> None:
    """Write a run's nested summary as JSON. Anything that grows with the data belongs in a separate table."""
    write_json(spark, f"{run_dir}/{REPORT_FILE}", report)


def read_report(spark: SparkSession, output_dir: str) -> dict[str, Any]:
    """Read the report of the latest complete run under ``output_dir``."""
    return read_json(spark, f"{output_dir}/{REPORT_FILE}")
