"""DuckDB reference implementations of the queries in ``queries`` that can be expressed in SQL."""

LINE_DEDUP_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT row_no, doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS position FROM texts
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), frequent AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT doc_id) + max((doc_id IS NULL)::INT) >= 5
), judged AS (
    SELECT keyed.*, frequent.line_key IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS dropped
    FROM keyed LEFT JOIN frequent ON keyed.line_key = frequent.line_key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""

TRAINING_TRIPLETS_SQL = """
WITH usable AS (
    SELECT vec_id, label, [CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS vector FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS same_label,
           CAST(coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(anchor.vector, other.vector)]), 0) AS BIGINT)
               AS score
    FROM usable AS anchor JOIN usable AS other ON anchor.vec_id <> other.vec_id WHERE anchor.vec_id % 100 = 0
), positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scored WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive_id,
       CAST(row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scored USING (anchor_id)
WHERE NOT same_label AND 100 * score BETWEEN 30 * positive_score AND 90 * positive_score
QUALIFY rank <= 10
"""

TOP_COLLOCATIONS_SQL = r"""
WITH clauses AS (
    SELECT lang, regexp_extract_all(clause, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                            '[.,;:!?\x0A-\x0D]')) AS clause
        FROM documents)
), sizes AS (
    SELECT lang, CAST(sum(len(words)) AS BIGINT) AS n FROM clauses GROUP BY lang
), counts AS (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
        FROM clauses, range(1, 6) AS lengths(size))
    GROUP BY ALL HAVING f >= 100
), weakest AS (
    SELECT whole.lang, array_to_string(whole.words, ' ') AS phrase, whole.f AS a, head.f AS l, tail.f AS r, n,
           CAST(1000 * CAST(a AS HUGEINT) * n // (CAST(l AS HUGEINT) * r) AS BIGINT) AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM counts) AS whole
    JOIN counts AS head ON head.lang = whole.lang AND head.words = whole.words[: cut]
    JOIN counts AS tail ON tail.lang = whole.lang AND tail.words = whole.words[cut + 1 :]
    JOIN sizes ON sizes.lang = whole.lang
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM weakest AS own
WHERE NOT EXISTS (
    FROM weakest AS longer
    WHERE longer.lang = own.lang AND longer.a = own.a AND longer.phrase <> own.phrase
      AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' '))
QUALIFY rank <= 2000
"""
