"""Simple DuckDB SQL reference implementations of selected corpus queries."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding IF isfinite(x)] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 5
"""

# Covers only the ``license_notices`` columns that describe short mentions.
LICENSE_MENTIONS = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words, row_number() OVER () AS row_no
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts
), openings AS (
    SELECT row_no, start, string_agg(word || ' ', '') OVER (
        PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) AS opening
    FROM words
), places AS (
    SELECT row_no, start, label
    FROM openings JOIN (
        VALUES
            ('under the mit license ', 'mit'),
            ('apache license version 2 ', 'apache-2'),
            ('cc by nc ', 'cc-by-nc')
    ) AS mentions (phrase, label) ON starts_with(opening, phrase)
)
SELECT
    any_value(doc_id) AS doc_id,
    any_value(len(words)) AS n_words,
    count(start) AS n_base,
    min(start) AS first_word,
    max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (row_no)
GROUP BY row_no
"""
