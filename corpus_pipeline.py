"""Preprocessing pipeline that turns raw documents into packed training sequences.

Filters out toxic and low-quality documents, removes near duplicates, and drops documents contaminated with
benchmark text. The remaining documents are tokenised and packed. Each stage consumes the previous stage's output
and loads any labels or benchmark items it needs from the data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossline.llm.corpus import load
from lossline.llm.decontamination import decontaminate
from lossline.llm.jaccard import drop_near_duplicates
from lossline.llm.packing import packing_manifest
from lossline.llm.quality import QualityModel
from lossline.llm.toxicity import drop_toxic
from lossline.runtime.scratch import scratch_path, scratch_scope, write_and_read


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs, load(spark, sf_dir, "labels"))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality, including null and blank texts.

    Duplicate rows are either all kept or all dropped.
    """
    return QualityModel.fit(docs, load(spark, sf_dir, "labels")).keep_good(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Null and blank texts never match other documents, so they are all kept. Rows are also deduplicated by id,
    and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Null and empty texts are kept."""
    return decontaminate(docs, load(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document segment a position in a 2,048-token sequence. Null text is treated as empty."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each output as Parquet in the shared scratch directory.

    Filter stages pass all columns through unchanged, and every stage returns empty output for empty input.
    """
    docs = load(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        path = scratch_path(spark, stage_name)
        with scratch_scope(spark):
            docs = write_and_read(stage_fn(spark, docs, sf_dir), path)
    return docs
