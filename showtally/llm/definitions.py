"""Plain SQL statements of what the exact corpus queries return, in DuckDB's dialect.

They follow the rules literally, without sketches or shortcuts, so tests can hold the two against
each other.
"""

from functools import reduce

from showtally.llm.quality import STOP_WORDS

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS_SQL = _WORDS_SQL.format(
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
# DuckDB has no case folding, so the letters that fold to several, such as ß, are spelt out.
_CASEFOLD_EXPANSION_SQL = reduce(
    lambda text, letter: f"replace({text}, '{letter}', '{letter.casefold()}')",
    (letter for letter in map(chr, range(0x10000)) if len(letter.casefold()) > 1),
    "text",
)
_FOLDED_WORDS_SQL = rf"""list_transform(
    {_WORDS_SQL.format(f"lower(upper({_CASEFOLD_EXPANSION_SQL}))")},
    lambda w: coalesce(nullif(regexp_replace(w, '^\pP+|\pP+$', '', 'g'), ''), w)
)"""
_SHINGLES_SQL = """
SELECT DISTINCT {0}, unnest(list_transform(
    range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')
)) AS shingle
FROM (SELECT {0}, {2} AS words FROM {1})
WHERE len(words) > 0
"""

QUALITY_VERDICTS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format("text")} AS words FROM documents
), windows AS (
    SELECT doc_id, place, word,
        word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1),
        range(3) AS steps(step)
    GROUP BY doc_id
), counts AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(array_to_string(words, '')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len([w FOR w IN words IF lower(rtrim(w, '.,;:!?')) IN {sorted(STOP_WORDS)}])
            AS n_stop_words,
        len([w FOR w IN words IF regexp_full_match(w, '\p{{Lu}}\p{{Lu}}\P{{Ll}}*')])
            AS n_upper_words
    FROM (
        SELECT *, [l FOR l IN string_split(text, chr(10)) IF len({_WORDS_SQL.format("l")}) > 0] AS lines
        FROM texts
    )
    LEFT JOIN repeats USING (doc_id)
)
SELECT *,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    list_filter([
        if(n_words < 50, 'too_short', NULL),
        if(2 * n_repeat_words > n_words, 'repetitive', NULL),
        if(word_chars / greatest(n_words, 1) NOT BETWEEN 2.5 AND 12, 'odd_word_length', NULL),
        if(10 * n_symbols > n_words, 'many_symbols', NULL),
        if(25 * n_stop_words < greatest(n_words, 1), 'few_stop_words', NULL),
        if(5 * n_upper_words > 2 * n_words, 'shouting', NULL),
        if(5 * n_dup_lines > 2 * n_lines, 'duplicate_lines', NULL),
        if(n_words < 3 * greatest(n_lines, 1), 'short_lines', NULL)
    ], lambda name: name IS NOT NULL) AS failed_rules,
    len(failed_rules) = 0 AS kept
FROM counts
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE shingles AS ({_SHINGLES_SQL.format("doc_id", "documents", _LOWER_WORDS_SQL)}),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reachable JOIN links ON reached = source
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reachable.doc_id) AS n_shingles,
    min(reached) AS component_id, count(*) AS component_size
FROM reachable
GROUP BY doc_id
"""

CONTAMINATED_DOCUMENTS_SQL = f"""
WITH item_shingles AS ({_SHINGLES_SQL.format("item_id, text", "benchmark", _FOLDED_WORDS_SQL)}),
matches AS (
    SELECT doc_id, item_id, count(*) / size AS share
    FROM ({_SHINGLES_SQL.format("doc_id", "documents", _FOLDED_WORDS_SQL)})
    JOIN (SELECT *, count(*) OVER (PARTITION BY item_id, text) AS size FROM item_shingles)
        USING (shingle)
    GROUP BY doc_id, item_id, text, size
    HAVING share >= 0.75
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share)::INT AS n_items,
    coalesce(max(share), 0) AS containment, max((share, item_id))[2] AS best_item
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
"""
