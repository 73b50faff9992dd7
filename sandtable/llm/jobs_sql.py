"""Straightforward DuckDB SQL reference implementations of some of the corpus jobs."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

EXACT_DUPLICATES = r"""
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY content ORDER BY size DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    keep_id = doc_id AS kept,
    sha256(content) AS text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)"""

REPEATED_PASSAGES = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size
    FROM (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents)
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM words QUALIFY place + 12 <= size
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place, true AS is_removed
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage))
)
SELECT doc_id, count(word) AS n_words, count(is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (is_removed IS NULL), ''))
        AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[start:start + 3], ' ')
        FOR start IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM (SELECT doc_id, {_WORDS.format(_ASCII_LOWER)} AS words FROM documents)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""

SOURCE_DIVERGENCE = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all(coalesce({_ASCII_LOWER}, ''), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), uses AS (
    SELECT doc, lang, source, unnest(terms) AS term FROM docs
), kept AS (
    SELECT lang, term,
        1 + 1000000000 * (count(*) + 1) // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT doc) >= 3
), shares AS (
    SELECT lang, source, term, q, count(doc) AS used,
        1 + 1000000000 * (used + 1) // sum(count(doc) + 1) OVER (PARTITION BY lang, source) AS p
    FROM (SELECT DISTINCT lang, source FROM docs)
        LEFT JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY lang, source, term, q
), priced AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
        sum((a.p - b.p) * (a.p - b.p) // b.p)::BIGINT AS value
    FROM shares a JOIN shares b
        ON a.lang = b.lang AND a.term IS NOT DISTINCT FROM b.term AND a.source <> b.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT
    FROM shares WHERE used > 0 AND p > q
)
SELECT *,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM priced QUALIFY part = 'pair' OR rank <= 200"""

_ASSIGNMENT = """, assigned{0} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - centre) * (x - centre))::BIGINT AS distance
    FROM points JOIN centroids{0} USING (place) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""
_UPDATE = """, centroids{1} AS MATERIALIZED (
    SELECT cluster, place, coalesce((total - (total % n + n) % n) // n, centre)::BIGINT AS centre
    FROM centroids{0} LEFT JOIN (
        SELECT cluster, place, sum(x) AS total, count(*) AS n
        FROM assigned{0} JOIN points USING (vec_id) GROUP BY ALL
    ) USING (cluster, place)
)"""
_ITERATIONS = "".join((_ASSIGNMENT + _UPDATE).format(n, n + 1) for n in range(5))

EMBEDDING_CLUSTERS = f"""
WITH kept AS (
    SELECT vec_id, embedding, row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1 AS lot
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), points AS MATERIALIZED (
    SELECT vec_id, lot, generate_subscripts(embedding, 1) AS place,
        floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM kept
), centroids0 AS (
    SELECT lot::INTEGER AS cluster, place, x AS centre FROM points WHERE lot < 40
){_ITERATIONS}{_ASSIGNMENT.format(5)}
SELECT vec_id, cluster, distance,
    sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
    sum(distance) OVER ()::BIGINT AS inertia, centroid_sha256
FROM assigned5 JOIN (
    SELECT cluster, sha256(string_agg(centre, ',' ORDER BY place)) AS centroid_sha256
    FROM centroids5 GROUP BY cluster
) USING (cluster)"""
