"""DuckDB SQL equivalents of the plans in :mod:`lossline.plans.search` that have exact results."""

from lossline.plans import shared_sql as sql

_PASSAGES = "(SELECT passage_id AS doc_id, concat(heading, '. ', text) AS text FROM guidance_passages)"
_QUESTIONS = "(SELECT question_id AS query_id, text FROM analyst_questions)"
_HIT_COLUMNS = "query_id AS question_id, place, doc_id AS passage_id, similarity"
_IS_VALID_EMBEDDING = """len(embedding) = 512 AND len([x FOR x IN embedding IF isfinite(x)]) = 512
                AND len([x FOR x IN embedding IF x <> 0]) > 0"""

CHUNK_POLICY_DOCUMENTS = (
    f"SELECT chunk_id, chunk_no, source, heading, text FROM {sql.CHUNKS}"
)

TFIDF_INDEX = f"SELECT doc_id AS passage_id, term, term_count, doc_count, weight FROM {sql.postings(_PASSAGES)}"

TFIDF_SEARCH = (
    f"SELECT {_HIT_COLUMNS} FROM {sql.search_by_tfidf(_PASSAGES, _QUESTIONS)}"
)

_COSINE_SIMILARITIES = f"""(
    SELECT question_id AS query_id, passage_id AS doc_id,
           list_cosine_similarity(q.embedding::DOUBLE[], p.embedding::DOUBLE[]) AS similarity
    FROM (SELECT * FROM analyst_questions WHERE {_IS_VALID_EMBEDDING}) q,
         (SELECT * FROM guidance_passages WHERE {_IS_VALID_EMBEDDING}) p)"""
EMBEDDING_SEARCH = (
    f"SELECT {_HIT_COLUMNS} FROM {sql.top_three_hits(_COSINE_SIMILARITIES)}"
)

SEARCH_WITH_FALLBACK = f"""
SELECT question_id, method, count(place)::INTEGER AS n_hits,
       coalesce(string_agg(passage_id, ', ' ORDER BY place), 'none') AS citations,
       arg_min(similarity, place) AS best_similarity
FROM (SELECT question_id, CASE WHEN {_IS_VALID_EMBEDDING} THEN 'embedding' ELSE 'tfidf' END AS method FROM analyst_questions)
LEFT JOIN (SELECT *, 'embedding' AS method FROM ({EMBEDDING_SEARCH}) UNION ALL SELECT *, 'tfidf' FROM ({TFIDF_SEARCH}))
     USING (question_id, method)
GROUP BY question_id, method"""

POLICY_EVIDENCE = f"SELECT question_id, n_hits, citations, evidence FROM {sql.with_citations('analyst_questions', 'text')}"

_POLICIES = "(SELECT chunk_no AS doc_id, heading || '. ' || text AS text FROM chunks)"
SEARCH_STORED_INDEX = f"""
WITH chunks AS {sql.CHUNKS}
SELECT 'policy_terms' AS index_name, query_id AS question_id, place, chunk_id AS hit_id, source, heading, text,
       similarity
FROM {sql.search_by_tfidf(_POLICIES, _QUESTIONS)} JOIN chunks ON doc_id = chunk_no
UNION ALL
SELECT 'guidance_vectors', question_id, place, passage_id::VARCHAR, source, heading, text, similarity
FROM ({EMBEDDING_SEARCH}) JOIN guidance_passages USING (passage_id)"""
