"""DuckDB reference implementations of five built-in queries, to validate results without Spark.

Each table must be registered as a view of the same name, and document ids must be unique.
"""

_LOWERED = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

REPEATED_LINE_REMOVAL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, regexp_replace({_LOWERED}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines),
frequent AS (
    SELECT key, true AS goes FROM keyed WHERE key <> ''
    GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(goes) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (goes IS NULL), ''))
        AS kept_sha256
FROM keyed LEFT JOIN frequent USING (key) GROUP BY doc_id
"""

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS words,
        least(len(words), 10) AS width
    FROM benchmark),
windows AS (
    SELECT item_id, unnest([array_to_string(words[n:n + width - 1], ' ')
        FOR n IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0),
phrases AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[n:n + width - 1], ' ')
            FOR n IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM items WHERE width > 0)),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM phrases JOIN windows USING (phrase)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS ids
    FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    ids IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[n:n + 4], ' ')
        FOR n IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)]) AS shingles
    FROM texts),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other, 2 * count(*) = a.size + b.size AS is_equal
    FROM held a JOIN held b USING (shingle) GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other),
components AS (
    SELECT doc_id, min(other) AS component_id, count(*) AS component_size
    FROM reached GROUP BY doc_id),
classes AS (SELECT doc_id, min(other) AS lowest FROM links WHERE is_equal GROUP BY doc_id)
SELECT doc_id, len(shingles) AS n_shingles, component_id, coalesce(lowest, doc_id) AS class_id,
    component_size, doc_id = component_id AS is_first
FROM sets JOIN components USING (doc_id) LEFT JOIN classes USING (doc_id)
"""

TOP_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        regexp_extract_all(unnest(regexp_split_to_array({_LOWERED}, '[.,;:!?\x0A-\x0D]')),
            '[^\x20\x09]+') AS words
    FROM documents),
starts AS (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM pieces),
counts AS (
    SELECT lang, words[place:place + size - 1] AS words, count(*) AS f
    FROM starts, range(1, 6) sizes(size) WHERE place + size - 1 <= len(starts.words) GROUP BY ALL),
totals AS (SELECT lang, sum(len(words)) AS n FROM pieces GROUP BY lang),
candidates AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM counts WHERE len(words) > 1 AND f >= 100),
cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM candidates c
    WHERE NOT EXISTS (
        SELECT 1 FROM candidates longer
        WHERE longer.lang = c.lang AND len(longer.words) > len(c.words) AND longer.f >= c.f
            AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' '))),
weakest AS (
    SELECT c.lang, phrase, c.f AS a, head.f AS l, rest.f AS r, n::BIGINT AS n,
        (1000 * c.f::HUGEINT * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts c JOIN totals USING (lang)
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest QUALIFY rank <= 2000
"""

_ASSIGNED = """
assigned_{0} AS (
    SELECT vec_id, point, cluster, centroid,
        list_sum([(p[1] - p[2]) * (p[1] - p[2]) FOR p IN list_zip(point, centroid)]) AS distance
    FROM points, centroids_{0}
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1)"""

_MOVED = """
means_{0} AS (
    SELECT cluster, place, floor(sum(point[place]) / count(*))::BIGINT AS mean
    FROM assigned_{0}, range(1, 65) places(place) GROUP BY ALL),
centroids_{1} AS (
    SELECT cluster, coalesce(
        (SELECT list(mean ORDER BY place) FROM means_{0} m WHERE m.cluster = c.cluster), centroid)
        AS centroid
    FROM centroids_{0} c)"""

EMBEDDING_CLUSTERS = f"""
WITH points AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64),
centroids_0 AS (
    SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INT AS cluster,
        point AS centroid
    FROM points QUALIFY cluster < 16),
{"".join(f"{_ASSIGNED.format(n)}, {_MOVED.format(n, n + 1)}," for n in range(3))}
{_ASSIGNED.format(3)}
SELECT vec_id, cluster, distance::BIGINT AS distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned_3
"""
