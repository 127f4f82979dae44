"""Read text files as tables, with one row per CSV record or per Markdown file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from lossline.operators.joins import lookup_join
from lossline.operators.ordering import running_totals
from lossline.runtime import files
from lossline.runtime.bounded import broadcast_if_small, from_records
from lossline.runtime.scratch import COMPACT_CODEC, stage
from lossline.sources import schemas
from lossline.sources.csv_records import as_records
from lossline.sources.outputs import resolve_path, list_table_parts
from lossline.sources.tables import read_table

CSV_SUFFIX_GLOB = ".[cC][sS][vV]*"


def _decode_uri_part(uri_part: str) -> Column:
    """Decode a URI-encoded file name reported by Spark, treating '+' as a literal rather than a space."""
    return expr(f"url_decode(replace({uri_part}, '+', '%2B')) AS file_name")


def _relative_file_name(uri: str, depth: int) -> Column:
    return _decode_uri_part(
        f"regexp_replace({uri}, '^[^/]*(//[^/]*)?(/[^/]*){{{depth}}}/', '')"
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or all files under a directory, as (``file_name``, zero-based ``line_no``, ``line``).

    File names are relative to the directory, and compressed files are decompressed. A file that yields no lines,
    because it is empty or Spark treats it as hidden, gets one empty line so that it is rejected, not silently skipped.

    A large file is read in blocks by many tasks. Lines are numbered within each block and then offset by the line
    count of the preceding blocks, which avoids sorting them. Lines are split on LF and keep any trailing CR; a file
    is split on CR only if splitting on LF yields a single line.
    """
    block_keys = ["file_name", "block_start"]
    depth = files.folder_depth(spark, path)
    raw_lines = spark.read.text(path, recursiveFileLookup=True, lineSep="\n")
    lines = stage(
        raw_lines.select(
            _relative_file_name("_metadata.file_path", depth),
            expr("_metadata.file_block_start AS block_start"),
            monotonically_increasing_id().alias("position"),
            expr("value AS line"),
        ),
        COMPACT_CODEC,
    )
    blocks = lines.groupBy(*block_keys).agg(
        expr("count(*) AS n"), expr("min(position) AS first_position")
    )
    offsets = broadcast_if_small(
        running_totals(
            broadcast_if_small(blocks), ["file_name"], ["block_start"], ["n"]
        )
    )
    split_expr = r"posexplode(IF(n_total = 1, split(line, r'\r(?!\z)'), array(line))) AS (piece_no, piece)"
    split_lines = lookup_join(lines, offsets, block_keys).selectExpr("*", split_expr)
    line_no_expr = "n_before + position - first_position + piece_no AS line_no"
    numbered = split_lines.selectExpr("file_name", line_no_expr, "piece AS line")
    input_uris = from_records(
        spark, [{"uri": uri} for uri in raw_lines.inputFiles()], "uri string"
    )
    hidden = [
        {"file_name": name}
        for name in files.children(spark, path, f"[._]*{CSV_SUFFIX_GLOB}")
        if name[-4:] != ".crc"
    ]
    all_files = input_uris.select(_relative_file_name("uri", depth)).union(
        from_records(spark, hidden, "file_name string")
    )
    return numbered.union(
        all_files.join(offsets, "file_name", "left_anti").selectExpr(
            "file_name", "0L", "''"
        )
    )


def _has_text_files(spark: SparkSession, path: str) -> bool:
    is_table = any(
        files.has_files_with_suffix(spark, path, suffix)
        for suffix in (".parquet", "=*")
    )
    return not is_table or files.has_files_with_suffix(spark, path, CSV_SUFFIX_GLOB)


def is_upload_source(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` should be read with :func:`read_csv_lines`."""
    return (
        _has_text_files(spark, list_table_parts(spark, path)[0])
        or "line" in read_table(spark, path).columns
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from an uploaded file, a directory of uploads with any names, or a Parquet table of lines.

    When reading files, a record with line breaks inside quoted fields counts as one line.
    """
    resolved_path = resolve_path(spark, path)
    if _has_text_files(spark, resolved_path):
        return as_records(read_numbered_lines(spark, resolved_path))
    return read_table(spark, resolved_path, schemas.UPLOAD_LINES)


def read_policy_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read ``.md`` files as (``file_name``, ``body``) from a directory or a Parquet table of documents."""
    resolved_path = resolve_path(spark, path)
    if files.has_files_with_suffix(spark, resolved_path, ".md"):
        documents = spark.read.text(
            resolved_path, wholetext=True, pathGlobFilter="*.md"
        )
        return documents.select(
            _decode_uri_part("_metadata.file_name"), expr("value AS body")
        )
    return read_table(spark, resolved_path, schemas.POLICY_DOCUMENTS).where(
        col("file_name").endswith(".md")
    )
