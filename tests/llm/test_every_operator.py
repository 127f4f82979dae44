"""Robustness tests shared by all operators: null texts, conflicting column names and task retries."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr, lit

from lossline import llm
from lossline.llm import queries
from lossline.llm.capture_index import build_capture_index
from lossline.llm.collocations import mine_collocations
from lossline.llm.corpus import SCHEMAS
from lossline.llm.decontamination import decontaminate
from lossline.llm.filter_audit import audit_filters
from lossline.llm.jaccard import drop_near_duplicates
from lossline.llm.licenses import scan_licenses
from lossline.llm.neighbours import NeighbourIndex
from lossline.llm.order_minhash import fingerprint
from lossline.llm.packing import packing_manifest
from lossline.llm.quality import QualityModel
from lossline.llm.suffix_tree import SuffixTree
from lossline.llm.toxicity import drop_toxic
from lossline.llm.url_filter import classify_urls, generate_weak_labels
from lossline.llm.warc import write_archives
from lossline.runtime.scratch import scratch_path, stage
from tests.llm.helpers import make_corpus_table, random_text

INPUT_SCHEMA = f"{SCHEMAS['documents']}, {SCHEMAS['pages']}"


def make_input_table(spark, rows):
    """Build a DataFrame from (id, text) pairs that satisfies both the documents and pages schemas."""
    return spark.createDataFrame(
        [(key, text, None, None, None, key, None, text) for key, text in rows],
        INPUT_SCHEMA,
    )


def with_clashing_columns(df):
    """Add columns that collide with the operators' internal column names, plus edge-case names and types."""
    source = "".join(
        path.read_text() for path in Path(llm.__file__).parent.glob("*.py")
    )
    names = {
        name.lower()
        for name in re.findall(r'(?: AS |alias\("|withColumn\(")(\w+)', source)
    } - {*df.columns}
    extra_columns = {
        name: lit("extra")
        for name in sorted(names | {"content", "metadata", "has_words", "count"})
    }
    return stage(
        df.withColumns(
            extra_columns | {"a.b c": lit(1), "tags": expr("map('k', array(1))")}
        )
    )


def make_null_labels(docs):
    return make_corpus_table(
        docs.sparkSession, "labels", [(None, None, None), (1, None, None)]
    )


def archived(pages):
    path = scratch_path(pages.sparkSession, "archives")
    write_archives(pages, path)
    return build_capture_index(pages.sparkSession, path).drop("archive", "offset")


def neighbours(docs):
    embeddings_df = docs.withColumn("embedding", expr("array(1D)"))
    return NeighbourIndex.build(embeddings_df, "doc_id").search(
        embeddings_df, key="doc_id"
    )


# Each operator and its expected row count for an input with three distinct ids, one duplicated and one null.
OPERATORS = {
    "suffix_tree": (lambda docs: SuffixTree.fit(docs).score(docs), 2),
    "packing": (packing_manifest, 2),
    "near_duplicates": (drop_near_duplicates, 2),
    "fingerprints": (lambda docs: docs.select("doc_id", fingerprint("text")), 4),
    "url_filter": (
        lambda pages: classify_urls(
            pages, queries.URL_POLICY, generate_weak_labels(pages, queries.URL_POLICY)
        ),
        4,
    ),
    "toxicity": (lambda docs: drop_toxic(docs, make_null_labels(docs)), 4),
    "decontamination": (
        lambda docs: decontaminate(
            docs, make_corpus_table(docs.sparkSession, "benchmark", [(None,)])
        ),
        2,
    ),
    "quality": (
        lambda docs: QualityModel.fit(docs, make_null_labels(docs)).keep_good(
            docs, threshold=0
        ),
        4,
    ),
    "archives": (archived, 2),
    "licenses": (scan_licenses, 4),
    "neighbours": (neighbours, 2),
    "filter_audit": (lambda docs: audit_filters(docs, make_null_labels(docs)), 600),
    "collocations": (mine_collocations, 0),
}
FILTERS = {"near_duplicates", "toxicity", "decontamination", "quality"}


@pytest.fixture(scope="module")
def only_nulls(spark):
    return with_clashing_columns(
        make_input_table(spark, [(1, None), (1, None), (-(2**63), None), (None, None)])
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_null_texts_and_conflicting_columns(only_nulls, name):
    operator, expected_count = OPERATORS[name]
    output_rows = operator(only_nulls).toArrow().to_pylist()
    assert len(output_rows) == expected_count
    if name in FILTERS:
        input_rows = only_nulls.toArrow().to_pylist()
        assert all(row in input_rows for row in output_rows)


@pytest.mark.parametrize("name", ["packing", "archives", "collocations"])
def test_task_retry_after_last_row_does_not_change_output(spark, name):
    def fail_once(batches):
        yield from batches
        if (
            TaskContext.get().partitionId() == 1
            and TaskContext.get().attemptNumber() == 0
        ):
            raise OSError("This failure is made up for the test.")

    df = make_input_table(
        spark, [(n, random_text(n % 30, 20 * (n % 30))) for n in range(90)]
    )
    operator = OPERATORS[name][0]
    assert sorted(operator(df.mapInArrow(fail_once, df.schema)).collect()) == sorted(
        operator(df).collect()
    )
