"""Independent DuckDB SQL reference implementations of the word-list queries."""

from tidemill.workloads.sql_fragments import select_lines, strip_whitespace

PASSWORD_LIST_REPORT = rf"""
WITH words AS (
    SELECT {strip_whitespace("line_text")} AS word, length(word) AS n
    FROM {select_lines("passwords")} WHERE word <> ''
)
SELECT 'summary' AS report, label, amount FROM (
    SELECT count(*) AS entries, min(n) AS min_length, max(n) AS max_length,
        round_even(avg(n), 0)::BIGINT AS mean_length,
        count(*) FILTER (regexp_full_match(word, '\p{{Nd}}+')) AS digits_only,
        count(*) FILTER (regexp_full_match(word, '\pL+')) AS letters_only
    FROM words
) UNPIVOT INCLUDE NULLS (amount FOR label IN (COLUMNS(*)))
UNION ALL (
    SELECT 'top_length', n::VARCHAR, count(*) FROM words GROUP BY n ORDER BY 3 DESC, n LIMIT 5
) UNION ALL (
    SELECT 'top_prefix', left(word, 3), count(*) FROM words GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 5
) UNION ALL (
    SELECT 'top_suffix', right(word, 3), count(*) FROM words GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 5
)
"""

DICTIONARY_REPORT = f"""
WITH words AS (SELECT line_text AS word, length(word) AS n FROM {select_lines("dictionary")})
SELECT 'longest' AS report, row_number() OVER (ORDER BY n DESC, word)::INT AS place, word AS label,
    n AS amount FROM words QUALIFY place <= 5
UNION ALL SELECT 'shortest', row_number() OVER (ORDER BY n, word)::INT AS place, word, n
    FROM words QUALIFY place <= 5
UNION ALL SELECT 'length_histogram', row_number() OVER (ORDER BY n)::INT, n::VARCHAR, count(*)
    FROM words GROUP BY n
UNION ALL (SELECT 'modal_length', 1, n::VARCHAR, count(*)
    FROM words GROUP BY n ORDER BY 4 DESC, n DESC LIMIT 1)
UNION ALL SELECT 'word_count', 1, 'all', count(*) FROM words
UNION ALL SELECT 'with_letter', 1, 'all', count(*) FROM words WHERE contains(word, 'ё')
"""

# DuckDB's built-in reverse() works on graphemes, not on code points.
DICTIONARY_PALINDROMES = f"""
SELECT file_name, line_no, line_text AS word FROM {select_lines("dictionary")}
WHERE regexp_extract_all(word, '.') = list_reverse(regexp_extract_all(word, '.'))
"""
