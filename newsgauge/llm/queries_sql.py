"""DuckDB reference SQL for the expected results of the predefined queries. Used only by tests.

Each statement returns the columns that do not depend on a fitted model or a tokenizer.
"""

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SIMILARITY_GROUPS = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, {_WORDS.format(_LOWER)} AS words FROM documents
), entries AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)),
        lambda i: array_to_string(words[i:i + 2], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN entries USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM entries a JOIN entries b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 90 * (x.n + y.n - common.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

SHARD_PLACES = """
WITH sized AS (
    SELECT doc_id, strlen(coalesce(text, '')) + 1 AS size FROM documents
), cut AS (
    SELECT *,
           ((2 * sum(size) OVER (ORDER BY doc_id) - size) * 8 // (2 * sum(size) OVER ()))::INT AS shard
    FROM sized
)
SELECT *, row_number() OVER in_shard - 1 AS slot, (sum(size) OVER in_shard - size)::BIGINT AS byte_offset
FROM cut WINDOW in_shard AS (PARTITION BY shard ORDER BY doc_id)
"""

NAMED_LICENSES = rf"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), phrases(label, phrase) AS (
    VALUES ('mit', ['mit', 'license']), ('apache', ['apache', 'license']),
           ('gpl', ['general', 'public', 'license'])
), places AS (
    SELECT doc_id, label,
           unnest([i FOR i IN range(len(words)) IF words[i + 1:i + len(phrase)] = phrase]) AS place
    FROM worded, phrases WHERE list_contains(words, 'license')
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

TEXT_MEASURES = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text FROM documents
), worded AS (
    SELECT *, {_WORDS.format("text")} AS words,
           [line FOR line IN string_split(text, chr(10)) IF len({_WORDS.format("line")}) > 0] AS lines
    FROM texts
), windows AS (
    SELECT doc_id, unnest(range(len(words) - 4)) AS start,
           unnest([array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(len(words) - 4)]) AS gram
    FROM worded
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(5) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM worded LEFT JOIN covered USING (doc_id)
"""
