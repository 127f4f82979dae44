"""Brute-force DuckDB reference SQL for the queries that have an exact result."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i : i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (s) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.n + y.n - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS w
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(w), 13) AS width FROM words WHERE is_item AND len(w) > 0
), runs AS (
    SELECT is_item, id, width, unnest(range(1, len(w) - width + 2)) AS place,
        unnest([array_to_string(w[i : i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]) AS run
    FROM words JOIN widths ON NOT is_item OR width = least(len(w), 13)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.width)) AS word
    FROM runs d JOIN runs i USING (run) WHERE i.is_item AND NOT d.is_item
)
SELECT id AS doc_id, len(w) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM words LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id, len(w)
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)),
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents),
judged AS MATERIALIZED (
    SELECT doc_id, part,
           if(len(words) < 200, 'A', '') || if(2 * len(list_distinct(words)) < len(words), 'B', '')
           || if(50 * len(regexp_extract_all(body, '[A-Z]')) > length(body), 'C', '')
           || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
           || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS failed
    FROM texts),
stepped AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
           translate(failed, left(filter_order, step - 1), '') = failed AS arrives
    FROM judged LEFT JOIN labels USING (doc_id), (FROM orders WHERE length(filter_order) = 5), range(1, 6) steps(step))
SELECT part, filter_order, step, count(*) FILTER (arrives AND NOT fails) AS kept,
       count(*) FILTER (arrives AND fails) AS removed, count(*) FILTER (fails AND NOT arrives) AS redundant,
       count(*) FILTER (failed = letter) AS unique_fails,
       count(*) FILTER (arrives AND fails AND quality = 1) AS good_lost,
       count(*) FILTER (arrives AND fails AND toxic = 1) AS toxic_lost,
       sum(removed) OVER (PARTITION BY part, letter) AS shapley
FROM stepped GROUP BY part, filter_order, step, letter"""

PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents),
starts AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w, generate_subscripts(w, 1) AS i FROM pieces),
counts AS MATERIALIZED (
    SELECT lang, w[i:i + more] AS words, count(*) AS f FROM starts, range(3) extra(more)
    WHERE i + more <= len(w) GROUP BY ALL),
candidates AS (FROM counts WHERE len(words) > 1 AND f >= 10),
weakest AS (
    SELECT c.lang, c.words, array_to_string(c.words, ' ') AS phrase, c.f AS a, head.f AS l, rest.f AS r,
           (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1),
inner_pairs AS (SELECT lang, unnest([words[:2], words[2:]]) AS words, f FROM candidates WHERE len(words) = 3)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, sum(f) AS n FROM counts WHERE len(words) = 1 GROUP BY lang) USING (lang)
WHERE NOT EXISTS (FROM inner_pairs p WHERE p.lang = weakest.lang AND p.words = weakest.words AND 2 * p.f >= a)
QUALIFY rank <= 2000"""
