"""Predefined queries with the signature ``(spark, data_dir)``, each applying one operator to a full corpus table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from lossline.llm import quality, toxicity
from lossline.llm.capture_index import build_capture_index
from lossline.llm.collocations import mine_collocations
from lossline.llm.corpus import load
from lossline.llm.decontamination import detect_contamination
from lossline.llm.filter_audit import audit_filters
from lossline.llm.jaccard import near_duplicate_groups
from lossline.llm.licenses import scan_licenses
from lossline.llm.neighbours import NeighbourIndex
from lossline.llm.packing import packing_manifest
from lossline.llm.suffix_tree import SuffixTree
from lossline.llm.url_filter import ALLOW, BLOCK, classify_urls, generate_weak_labels
from lossline.llm.warc import write_archives
from lossline.runtime.parallel import ensure_parallelism
from lossline.runtime.scratch import scratch_path

URL_POLICY = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def _is_held_out(n_folds: int) -> Column:
    """Flag documents in the one fold out of ``n_folds`` that is held out from training."""
    return (crc32(col("doc_id").cast("string")) % n_folds == 1).alias("held_out")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a suffix tree on 80% of the documents and return each document's model and unigram log10 probabilities."""
    model, scores = SuffixTree.fit_and_score(
        load(spark, data_dir, "documents"), ~_is_held_out(5)
    )
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        _is_held_out(5),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document chunk."""
    return packing_manifest(load(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicate_groups(load(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by ``URL_POLICY``, falling back to URL rules mined from the content of all pages."""
    pages = load(spark, data_dir, "pages")
    return classify_urls(pages, URL_POLICY, generate_weak_labels(pages, URL_POLICY))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained on two thirds of the labels."""
    docs = load(spark, data_dir, "documents")
    model = toxicity.ToxicityModel.fit(
        docs, load(spark, data_dir, "labels").where(~_is_held_out(3))
    )
    scored = ensure_parallelism(docs.select("doc_id", "text")).select(
        "doc_id", _is_held_out(3), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a digest of the matching item IDs."""
    report = detect_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    digest = "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256"
    return report.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        digest,
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score per co-trained view, its combined score and a ``keep`` flag."""
    docs = load(spark, data_dir, "documents")
    scored = quality.QualityModel.fit(docs, load(spark, data_dir, "labels")).score(docs)
    keep = (col("score") >= quality.THRESHOLD).alias("keep")
    return scored.select("doc_id", "score", keep, "content_score", "metadata_score")


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return the records of the merged capture index."""
    path = scratch_path(spark, "archives")
    write_archives(load(spark, data_dir, "pages"), path)
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return build_capture_index(spark, path).select(
        *record_columns, "url_key", "timestamp", "position", "capture_no"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license notice. A document without notices gets one row with null notice fields."""
    scanned = scan_licenses(load(spark, data_dir, "documents"))
    return scanned.selectExpr(
        "doc_id", "size(notices) AS n_notices", "inline_outer(notices)"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose ID is divisible by 100."""
    embeddings = load(spark, data_dir, "embeddings")
    return NeighbourIndex.build(embeddings).search(embeddings.where("vec_id % 100 = 0"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of five document filters removes per source, for all 120 filter orderings."""
    return audit_filters(
        load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language, ranked by cohesion."""
    return mine_collocations(load(spark, data_dir, "documents"))
