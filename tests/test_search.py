from __future__ import annotations

import math
import re
import zlib

import numpy as np
import pytest

from lossline.jobs.indexing import (
    chunk_policies,
    embed_policies,
    index_guidance,
    index_policies,
    open_policy_library,
    search_index,
)
from lossline.operators import vector_search
from lossline.operators.term_search import MAX_UNPRUNED_PRODUCTS_CONF, TermIndex
from lossline.plans import search as search_plans
from lossline.runtime.bounded import from_records
from lossline.sources import schemas
from tests.helpers import (
    INF,
    NAN,
    as_dicts,
    column,
    physical_plan,
    session_settings,
    total_shuffle_bytes,
    stored,
    table,
)


def texts(spark, id_col, values):
    return from_records(
        spark,
        [{id_col: n, "text": text} for n, text in enumerate(values)],
        f"{id_col} bigint, text string",
    )


def compute_hashed_term_counts(batch):
    """Return signed, log-scaled hashed term counts as a reference for the built-in embedding model."""
    embeddings = np.zeros((len(batch), vector_search.DIMENSIONS))
    for vector, text in zip(embeddings, batch):
        token_hashes = np.array(
            [
                zlib.crc32(token.encode())
                for token in re.findall(r"\w{2,}", text.lower())
            ],
            np.int64,
        )
        unique_hashes, counts = np.unique(token_hashes, return_counts=True)
        np.add.at(
            vector,
            unique_hashes % len(vector),
            np.where(unique_hashes >> 31, -1, 1) * (1 + np.log(counts)),
        )
    return embeddings


def vectors(spark, id_col, embeddings):
    rows = [
        {id_col: n, "embedding": embedding} for n, embedding in enumerate(embeddings)
    ]
    return from_records(spark, rows, f"{id_col} bigint, embedding array<float>")


def test_chunk_policies_splits_markdown_into_numbered_sections(
    spark, tmp_path, either_size
):
    documents = {
        "b.v2.md": "# Title\r\n##  First\t\r\none\r### deeper\n##tight\n ## indented \n## Empty\n  \n## \nlast",
        "A.md": "## Only\nsame\n## Only\nsame\n## Dangling",
        "empty.md": "",
        "c.MD": "skipped",
    }
    (tmp_path / "policies").mkdir()
    for name, body in documents.items():
        (tmp_path / "policies" / name).write_bytes(body.encode())
    chunks_df = chunk_policies(spark, str(tmp_path / "policies"), str(tmp_path / "out"))
    assert chunks_df.orderBy("chunk_no").select(
        "chunk_id", "heading", "text"
    ).collect() == [
        ("A.md#0", "Only", "same"),
        ("A.md#1", "Only", "same"),
        ("b.v2.md#2", "b.v2", "# Title"),
        ("b.v2.md#3", "First", "one\n### deeper\n##tight\n ## indented"),
        ("b.v2.md#4", "", "last"),
    ]


def test_saved_term_index_ranks_by_cosine_and_breaks_ties_by_highest_id(
    spark, tmp_path
):
    passage_texts = [
        "the fuel_pump fuel_pump Délai",
        "THE DÉLAI FUEL_PUMP, fuel_pump!",
        None,
        "x " * 50_000 + "needle",
    ]
    passages_df = table(
        spark,
        schemas.GUIDANCE_PASSAGES,
        [{"passage_id": n, "text": t} for n, t in enumerate(passage_texts)],
    )
    stop_words_df = table(spark, schemas.STOP_WORDS, [{"word": "the"}] * 2)
    index_dir = str(tmp_path / "index")
    index_guidance(
        spark,
        stored(passages_df, tmp_path / "passages"),
        stored(stop_words_df, tmp_path / "stop"),
        index_dir,
    )
    queries_df = texts(spark, "query_id", ["délai unheard", "the fuel", None, "Needle"])
    hits_df = TermIndex.load(spark, index_dir).search(queries_df)
    expected_similarity = pytest.approx(1 / math.sqrt(5))
    assert sorted(hits_df.collect()) == [
        (0, 1, 1, expected_similarity),
        (0, 2, 0, expected_similarity),
        (3, 1, 3, 1.0),
    ]


@pytest.mark.parametrize("queries_per_block", [100, 4])
def test_exact_vector_search_matches_brute_force(spark, monkeypatch, queries_per_block):
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", queries_per_block)
    monkeypatch.setattr(vector_search, "DOCUMENTS_PER_SHARD", 16)
    rng = np.random.default_rng(1)
    documents = rng.integers(1, 9, (60, 4)) * rng.choice([-1.0, 1.0], (60, 4))
    queries = rng.integers(1, 9, (10, 4))
    documents[::3] = queries[0] * 2.0  # Make a third of the documents duplicates
    invalid_vectors = [
        None,
        [1.0],
        [0.0] * 4,
        [1.0, NAN, 1.0, 1.0],
        [1.0, None, 1.0, 1.0],
        [1.0, -INF, 1.0, 1.0],
    ]
    hits_df = vector_search.exact_search(
        vectors(spark, "doc_id", documents.tolist() + invalid_vectors),
        vectors(spark, "query_id", queries.tolist() + invalid_vectors),
        dimensions=4,
    )
    assert "NestedLoopJoin" not in physical_plan(hits_df)
    similarities = (
        queries
        @ documents.T
        / np.outer(np.linalg.norm(queries, axis=1), np.linalg.norm(documents, axis=1))
    )
    expected = np.argsort(similarities.round(9), axis=1, kind="stable")[:, :-4:-1]
    assert column(hits_df, "doc_id", "query_id", "place") == list(expected.ravel())


def test_approximate_search_recall_is_at_least_90_percent(spark, large_data_dir):
    exact_pdf = search_plans.embedding_search(spark, large_data_dir).toPandas()
    approx_pdf = search_plans.approx_embedding_search(spark, large_data_dir).toPandas()
    min_similarity = approx_pdf["question_id"].map(
        exact_pdf.groupby("question_id")["similarity"].min()
    )
    assert not approx_pdf.duplicated(["question_id", "passage_id"]).any()
    assert (approx_pdf["similarity"] >= min_similarity - 1e-6).sum() >= 0.9 * len(
        exact_pdf
    )


def test_saved_vector_index_retrieves_every_document(spark, tmp_path):
    embeddings = np.random.default_rng(2).normal(size=(50, 8)).tolist()
    vector_search.VectorIndex.build(
        vectors(spark, "doc_id", embeddings), dimensions=8
    ).save(str(tmp_path))
    hits_df = vector_search.VectorIndex.load(spark, str(tmp_path)).search(
        vectors(spark, "query_id", embeddings), 1, probes=1
    )
    assert column(hits_df, "doc_id", "query_id") == list(range(50))


def test_vector_index_handles_duplicate_embeddings(spark):
    index = vector_search.VectorIndex.build(
        vectors(spark, "doc_id", [[1.0, 0.0]] * 90 + [[0.0, 1.0]] * 10), 2
    )
    assert column(
        index.search(vectors(spark, "query_id", [[3.0, 1.0]])), "doc_id", "place"
    ) == [89, 88, 87]


def test_policy_embeddings_cover_every_chunk_and_question(spark, data_dir):
    embeddings_pdf = (
        search_plans.embed_policy_chunks(spark, data_dir)
        .toPandas()
        .set_index(["kind", "item_id"])
    )
    chunks = as_dicts(search_plans.chunk_policy_documents(spark, data_dir))
    assert len(embeddings_pdf) == len(chunks) + 160
    for chunk, vector in zip(
        chunks,
        compute_hashed_term_counts(
            [f"{chunk['heading']}. {chunk['text']}" for chunk in chunks]
        ),
    ):
        assert np.allclose(
            embeddings_pdf["embedding"]["chunk", chunk["chunk_no"]],
            vector / np.linalg.norm(vector),
        )


def test_embedded_policy_evidence_cites_most_similar_chunks(spark, data_dir, duck):
    chunks = as_dicts(search_plans.chunk_policy_documents(spark, data_dir), "chunk_no")
    chunk_embeddings = compute_hashed_term_counts(
        [f"{chunk['heading']}. {chunk['text']}" for chunk in chunks]
    )
    chunk_embeddings /= np.linalg.norm(chunk_embeddings, axis=1, keepdims=True)
    questions = dict(
        duck.sql(
            "SELECT question_id, coalesce(text, '') FROM analyst_questions"
        ).fetchall()
    )
    answers = as_dicts(search_plans.embedded_policy_evidence(spark, data_dir))
    assert len(answers) == len(questions)
    for answer in answers:
        similarities = (
            chunk_embeddings
            @ compute_hashed_term_counts([questions[answer["question_id"]]])[0]
        )
        cited_indices = [
            int(chunk_no) for chunk_no in re.findall(r"#(\d+)", answer["citations"])
        ]
        assert list(similarities[cited_indices]) == pytest.approx(
            sorted(similarities[similarities > 0])[:-4:-1], abs=1e-5
        )


def search_with_and_without_pruning(spark, documents, queries, top_k):
    index = TermIndex.build(
        texts(spark, "doc_id", documents), table(spark, schemas.STOP_WORDS, [])
    )
    for pruning_threshold in ("0", str(2**62)):
        with session_settings(spark, {MAX_UNPRUNED_PRODUCTS_CONF: pruning_threshold}):
            hits_df = index.search(texts(spark, "query_id", queries), top_k)
        yield {
            (hit["query_id"], hit["place"], hit["doc_id"]): hit["similarity"]
            for hit in as_dicts(hits_df)
        }


def test_pruning_preserves_results_including_ties(spark, either_size):
    rng = np.random.default_rng(2)
    phrases = [
        " ".join(f"w{term_id}" for term_id in rng.zipf(1.3, rng.integers(1, 9)) % 60)
        for _ in range(420)
    ]
    documents = [*phrases[:300], *phrases[:40] * 5, "lone", None, ""]
    queries = [*phrases[280:], "lone", "w1", "zz"]
    pruned, unpruned = search_with_and_without_pruning(
        spark, documents, [*queries, *phrases[:10], None], 3
    )
    assert len(unpruned) > 400 and pruned == pytest.approx(unpruned, abs=1e-12)


def test_pruned_search_shuffles_postings_instead_of_query_document_pairs(spark):
    documents = [f"fraud alert review own{n}" for n in range(2000)]
    index = TermIndex.build(
        texts(spark, "doc_id", documents), table(spark, schemas.STOP_WORDS, [])
    )
    with session_settings(spark, {MAX_UNPRUNED_PRODUCTS_CONF: "0"}):
        bytes_before = total_shuffle_bytes(spark)
        doc_ids = column(
            index.search(texts(spark, "query_id", ["fraud alert review"] * 200)),
            "doc_id",
        )
    assert (
        sorted(doc_ids) == sorted([1997, 1998, 1999] * 200)
        and 0 < total_shuffle_bytes(spark) - bytes_before < 2 * 200 * 2000
    )
