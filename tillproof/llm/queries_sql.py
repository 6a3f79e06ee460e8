"""DuckDB reference SQL over ``documents`` that defines the corpus queries' expected results."""

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_TEXT = "coalesce(text, '')"
_LOWERCASE_TEXT = (
    f"translate({_TEXT}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
words AS (SELECT doc_id, {_WORDS_SQL.format(_LOWERCASE_TEXT)} AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 3, 1) + 1)]
    ) AS shingle
    FROM words WHERE len(w) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 85 * (a.n + b.n - common.n)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id
FROM reach JOIN sizes USING (doc_id) GROUP BY ALL
"""

PASSAGE_REMOVAL_DIGESTS = f"""
WITH words AS (SELECT doc_id, {_WORDS_SQL.format(_TEXT)} AS w FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 48)) AS start,
           unnest([array_to_string(w[i:i + 49], ' ') FOR i IN range(1, len(w) - 48)]) AS passage
    FROM words
),
repeated AS (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeated),
placed AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM words),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS joined
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(joined, '')) AS kept_sha256
FROM words LEFT JOIN kept USING (doc_id)
"""

# The unigram columns of ``language_model_scores``. DuckDB has no CRC-32, so the held-out ids are
# passed in as a query parameter.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append({_WORDS_SQL.format(_LOWERCASE_TEXT)}, ' end ')) AS token FROM documents
),
counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE doc_id NOT IN (SELECT unnest($1)) GROUP BY token
),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, any_value(n) AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id
"""
