"""Corpus table schemas, and the pre- and post-processing steps shared by all operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, max_by, md5, struct, to_json, xxhash64

from lossline.runtime.bounded import broadcast_if_small
from lossline.runtime.parallel import ensure_parallelism
from lossline.runtime.scratch import stage
from lossline.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``content_col`` for each id.

    The duplicate check reads only the id column. If there are no duplicates, the rows are not shuffled.
    """
    valid_df = df.where(col(id_col).isNotNull())
    if not valid_df.groupBy(id_col).count().where("count > 1").count():
        return valid_df
    row = struct("*")
    max_row = max_by(row, struct(content_col, md5(to_json(row))))
    return stage(valid_df.groupBy(id_col).agg(max_row.alias("kept")).select("kept.*"))


def select_unique_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by id, with enough partitions to use every core."""
    return ensure_parallelism(
        deduplicate_by_id(
            docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
        )
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose id is in ``rejected``. Texts are shuffled only if there are too many ids to broadcast."""
    rejected_ids = broadcast_if_small(rejected.select("doc_id"))
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


def sample_labels(
    docs: DataFrame, labels: DataFrame, column: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for at most ``max_rows`` documents, sampled by a hash of the id.

    Labels other than 0 and 1 are ignored, as are documents with conflicting labels.
    """
    valid_labels = labels.where(col(column).isin(0, 1)).select(
        "doc_id", col(column).cast("double").alias("label")
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .where("label IN (0, 1)")
    )
    matched_labels = consistent_labels.join(docs.select("doc_id").distinct(), "doc_id")
    return broadcast_if_small(
        matched_labels.orderBy(xxhash64("doc_id")).limit(max_rows)
    )
