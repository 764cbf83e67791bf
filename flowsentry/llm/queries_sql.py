"""Reference DuckDB SQL for the corpus query columns that can be expressed in SQL."""

_TO_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

BASE_QUALITY_COUNTS = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
           unnest([words[n:n + 4] FOR n IN range(1, len(words) - 3)]) AS five
    FROM parts),
repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(places, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""

LONGEST_URL_RULES = f"""
WITH rules(domain, prefix) AS (VALUES
    ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'),
    ('net', '/es/'), ('net', '/fr/')),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_TO_LOWER}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""

WORDS_OUTSIDE_REPEATED_WINDOWS = f"""
WITH parts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS start,
           unnest([array_to_string(words[n:n + 12], ' ') FOR n IN range(1, len(words) - 11)])
               AS text
    FROM parts),
repeated AS (
    SELECT doc_id, start FROM windows QUALIFY min(doc_id) OVER (PARTITION BY text) < doc_id),
removed AS (SELECT doc_id, unnest(range(start, start + 13)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM parts LEFT JOIN kept USING (doc_id)
"""

# Sources reach their cap in order of size / weight. Any assumed set of capped sources gives a lower
# bound on the words per unit weight for the rest, so the true value is the maximum of these bounds.
CAPPED_SOURCE_TARGETS = f"""
WITH sizes AS (SELECT doc_id, source, len({_WORDS}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes GROUP BY source),
levels AS (
    SELECT (3 * sum(source_size) OVER unfilled - 2 * sum(source_size) OVER ())
           / sum(weight) OVER unfilled AS per_weight
    FROM sources WINDOW unfilled AS (ORDER BY source_size / weight DESC))
SELECT doc_id, size, source_size,
       least(weight * (SELECT max(per_weight) FROM levels), 3 * source_size) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""

BASE_SECRET_COUNTS = f"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
matches AS (
    SELECT doc_id,
           regexp_extract_all(translate(text, {_TO_LOWER}),
               '(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 2)
               AS assigned,
           regexp_extract_all(text, 'AKIA[A-Z0-9]+') AS access_keys,
           regexp_extract_all(text, '[0-9a-f]+') AS hex_runs
    FROM texts)
SELECT doc_id, len([found FOR found IN assigned IF length(found) >= 8]) AS n_assign,
       len([found FOR found IN access_keys IF length(found) >= 16]) AS n_access,
       len([found FOR found IN hex_runs IF length(found) >= 32]) AS n_hex
FROM matches
"""

NEAR_DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE lowered AS (SELECT doc_id, translate(text, {_TO_LOWER}) AS text FROM documents),
parts AS (SELECT doc_id, {_WORDS} AS words FROM lowered),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[n + 1:n + 3], ' ')
                                  FOR n IN range(greatest(len(words) - 2, sign(len(words))))])
               AS shingles
    FROM parts),
entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM entries one JOIN entries other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT other_id, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, len(shingles) AS n_shingles, min(origin) AS component_id,
       doc_id = component_id AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""
