"""DuckDB reference implementations of the corpus queries expressible in SQL. Assumes unique ids."""

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')".format
_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')".format
)
_TEXTS = "texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)"

QUALITY_RULES = rf"""
WITH {_TEXTS},
split AS (
    SELECT *, {_WORDS("text")} AS words,
        [line FOR line IN string_split(text, chr(10)) IF len({_WORDS("line")}) > 0] AS lines
    FROM texts),
listed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split),
windows AS (
    SELECT doc_id, i,
        list(word) OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING) w
    FROM listed),
repeats AS (
    SELECT doc_id, count(DISTINCT i + k) AS n
    FROM (FROM windows WHERE len(w) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, w) > 1),
        range(5) AS offsets(k)
    GROUP BY doc_id),
measured AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(array_to_string(words, '')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        (n_words < 10)::BIGINT
            + 2 * (100 * n_repeat_words > 20 * n_words)::INT
            + 4 * (100 * n_symbols > 25 * n_words)::INT
            + 8 * (2 * n_dup_lines > len(lines))::INT
            + 16 * (word_chars < 2 * n_words)::INT
            + 32 * (word_chars > 20 * n_words)::INT
            + 64 * (2 * len(regexp_extract_all(text, '\p{{Lu}}')) > word_chars)::INT
            + 128 * (2 * len(regexp_extract_all(text, '[0-9]')) > word_chars)::INT AS failures
    FROM split LEFT JOIN repeats USING (doc_id))
SELECT * EXCLUDE (failures), failures & 3 > 0 AS base_failed, failures = 0 AS kept, failures,
    2 AS policy_version
FROM measured
"""

LINE_DEDUP = rf"""
WITH {_TEXTS},
lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS i
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM texts)),
trimmed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM lines),
judged AS (
    SELECT *, length(bare) >= 20 AND count(DISTINCT doc_id) OVER alike >= 3
        AND doc_id < max(doc_id) OVER alike AS dropped
    FROM trimmed WINDOW alike AS (PARTITION BY {_LOWER("bare")}))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

EXACT_DEDUP = f"""
WITH {_TEXTS}
SELECT doc_id, max(doc_id) OVER alike AS keep_id, count(*) OVER alike AS group_size,
    doc_id = keep_id AS kept, sha256({_LOWER("text")}) AS text_sha256
FROM texts WINDOW alike AS (PARTITION BY {_LOWER("text")})
"""

SUBSTRING_DEDUP = f"""
WITH {_TEXTS},
listed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i, len(words) AS n
    FROM (SELECT doc_id, {_WORDS("text")} AS words FROM texts)),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN 0 PRECEDING AND 49 FOLLOWING) AS passage
    FROM listed),
starts AS (
    SELECT *, i + 49 <= n AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat
    FROM windows),
judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY i ROWS 49 PRECEDING) AS removed
    FROM starts)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

NEAR_DEDUP = f"""
WITH RECURSIVE {_TEXTS},
listed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i, len(words) AS n
    FROM (SELECT doc_id, {_WORDS(_LOWER("text"))} AS words FROM texts)),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING) AS shingle
    FROM listed),
shingles AS (SELECT DISTINCT doc_id, shingle FROM windows WHERE i = 1 OR i + 4 <= n),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM sized a JOIN sized b USING (shingle) GROUP BY here, there, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))),
reached(doc_id, here) AS (
    SELECT doc_id, doc_id FROM texts
    UNION SELECT doc_id, there FROM reached JOIN links USING (here))
SELECT doc_id, n_shingles, min(here) AS component_id, doc_id = min(here) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

SOURCE_DIVERGENCE = rf"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all({_LOWER("text")}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents),
tokens AS (SELECT doc_id, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term FROM tokens GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, count(doc_id)::HUGEINT AS n,
        sum(count(doc_id)) OVER (PARTITION BY lang, term) AS lang_n
    FROM sources JOIN kept USING (lang) LEFT JOIN tokens USING (lang, source, term)
    GROUP BY lang, source, term),
shares AS (
    SELECT *, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER own AS p,
        1 + 1000000000 * (lang_n + 5) // sum(lang_n + 5) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)),
differences AS (
    SELECT lang, a.source, b.source AS item, abs(a.p - b.p) AS f
    FROM shares a JOIN shares b USING (lang, term)
    UNION ALL SELECT lang, a.source, b.source, 0 FROM sources a JOIN sources b USING (lang)),
parts AS (
    SELECT lang, source, 'pair' AS part, item, sum(f) AS value
    FROM differences WHERE source <> item GROUP BY ALL
    UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q)
SELECT * REPLACE (value::BIGINT AS value),
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50
"""

URL_VERDICTS = f"""
WITH rules(verdict, domain, start) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1) AS spelled,
        regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path,
        {_LOWER("spelled")} AS host
    FROM pages)
SELECT page_id, host, path, domain || start AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
