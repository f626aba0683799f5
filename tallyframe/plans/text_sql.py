"""Reference SQL (DuckDB dialect) stating what the text reports return.

Each constant reads the tables as views named after them.  Tests run them
next to the Spark reports and compare the rows.
"""

# Non-empty lower-cased pieces of every line, split at delimiter runs.
_WORDS = r"""
    SELECT line_id, file_name, word FROM (
        SELECT line_id, file_name,
               unnest(regexp_split_to_array(lower(value), '[ \t\n\x0B\f\r.,;"-]+')) AS word
        FROM text_lines)
    WHERE word <> ''
"""

WORD_COUNTS_SQL = f"SELECT word, count(*) AS count FROM ({_WORDS}) GROUP BY word"

SORTED_WORD_COUNTS_SQL = f"""
SELECT row_number() OVER (ORDER BY word) AS position, word, count
FROM ({WORD_COUNTS_SQL})
"""

WORD_COUNT_LINES_SQL = f"SELECT word || ',' || count AS line FROM ({WORD_COUNTS_SQL})"

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNTS_SQL}) QUALIFY rank <= 100
"""

WORD_COUNTS_PER_FILE_SQL = f"SELECT file_name, word, count(*) AS count FROM ({_WORDS}) GROUP BY file_name, word"

WORD_DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT file_name) AS files, count(*) AS count FROM ({_WORDS}) GROUP BY word
"""

_LINE_WORDS = r"""
    SELECT line_id, file_name, line_no, value,
           len(list_filter(regexp_split_to_array(lower(value), '[ \t\n\x0B\f\r.,;"-]+'), lambda x: x <> '')) AS tokens
    FROM text_lines
"""

LINE_TOKEN_STATS_SQL = f"""
SELECT line_id, file_name, line_no, CAST(length(value) AS INTEGER) AS chars, CAST(tokens AS INTEGER) AS tokens
FROM ({_LINE_WORDS})
"""

FILE_TEXT_STATS_SQL = f"""
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE tokens = 0) AS blank_lines,
       CAST(sum(tokens) AS BIGINT) AS tokens, CAST(max(length(value)) AS INTEGER) AS max_chars
FROM ({_LINE_WORDS}) GROUP BY file_name
"""

TOKEN_TOTALS_SQL = f"""
SELECT (SELECT count(*) FROM text_lines) AS lines,
       (SELECT count(*) FROM ({_LINE_WORDS}) WHERE tokens = 0) AS blank_lines,
       (SELECT count(*) FROM ({_WORDS})) AS tokens,
       (SELECT count(DISTINCT word) FROM ({_WORDS})) AS words
"""

LOWERCASE_LINES_SQL = "SELECT line_id, lower(value) AS value FROM text_lines"

LINE_PROJECTION_SQL = "SELECT line_id, value FROM text_lines"

_TRIMMED = r"regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

TRIMMED_LINES_SQL = f"SELECT line_id, {_TRIMMED} AS value FROM text_lines"

DISTINCT_TRIMMED_LINES_SQL = f"""
SELECT DISTINCT {_TRIMMED} AS value FROM text_lines WHERE {_TRIMMED} <> ''
"""

EXPLODED_TOKENS_SQL = r"""
SELECT line_id, CAST(pos - 1 AS INTEGER) AS pos, word FROM (
    SELECT line_id, unnest(pieces) AS word, unnest(generate_series(1, len(pieces))) AS pos
    FROM (SELECT line_id, regexp_split_to_array(lower(value), '[ \t\n\x0B\f\r.,;"-]+') AS pieces FROM text_lines))
"""

NON_EMPTY_TOKENS_SQL = f"SELECT * FROM ({EXPLODED_TOKENS_SQL}) WHERE word <> ''"

# The line a space-quoted CSV writer emits for each input line.
SPACE_QUOTED_CSV_LINES_SQL = r"""
SELECT CASE WHEN s = '' THEN '""'
            WHEN contains(s, ',') OR contains(s, ' ')
            THEN ' ' || regexp_replace(replace(replace(s, '\', '\\'), ' ', '\ '), '[\x00-\x20]+$', '') || ' '
            ELSE regexp_replace(s, '[\x00-\x20]+$', '') END AS line
FROM (SELECT regexp_replace(value, '^[\x00-\x20]+', '') AS s FROM text_lines)
"""

FREQUENT_WORDS_SQL = f"""
SELECT word, count FROM ({WORD_COUNTS_SQL}) WHERE count >= 0.001 * (SELECT count(*) FROM ({_WORDS}))
"""

TOKENIZED_LINES_SQL = r"""
SELECT line_id, regexp_split_to_array(lower(value), '[ \t\n\x0B\f\r.,;"-]+') AS tokens FROM text_lines
"""

WORD_INDEX_SQL = r"""
SELECT word, file_name, list_sort(list(DISTINCT line_no)) AS lines
FROM (SELECT file_name, line_no, unnest(regexp_split_to_array(lower(value), '[ \t\n\x0B\f\r.,;"-]+')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word, file_name
"""

FILE_KEYWORDS_SQL = f"""
SELECT file_name, CAST(rank AS INTEGER) AS rank, word, count, score FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS rank FROM (
        SELECT file_name, word, count, round(count * ln(total / count(*) OVER (PARTITION BY word)), 6) AS score
        FROM (SELECT file_name, word, count(*) AS count FROM ({_WORDS}) GROUP BY ALL),
             (SELECT CAST(count(DISTINCT file_name) AS DOUBLE) AS total FROM ({_WORDS}))))
WHERE rank <= 10
"""

# Scores are sums of four cells, each the pairs in it times the log of how many more they are than expected.
WORD_PHRASES_SQL = r"""
WITH lines AS (
    SELECT list_filter(regexp_split_to_array(lower(value), '[ \t\n\x0B\f\r.,;"-]+'), lambda w: w <> '') AS t FROM text_lines),
pairs AS (
    SELECT t[i] AS word, t[i + 1] AS next_word, count(*) AS o
    FROM (SELECT t, unnest(range(1, len(t))) AS i FROM lines) GROUP BY ALL),
totals AS (
    SELECT *, sum(o) OVER (PARTITION BY word)::DOUBLE AS a, sum(o) OVER (PARTITION BY next_word)::DOUBLE AS b,
           sum(o) OVER ()::DOUBLE AS n FROM pairs),
cells AS (
    SELECT *, unnest([{'o': o::DOUBLE, 'e': a * b / n}, {'o': a - o, 'e': a * (n - b) / n},
                      {'o': b - o, 'e': (n - a) * b / n}, {'o': n - a - b + o, 'e': (n - a) * (n - b) / n}]) AS c FROM totals)
SELECT word, next_word, o AS count, a * b / n AS expected, 2 * sum(CASE WHEN c.o > 0 THEN c.o * ln(c.o / c.e) ELSE 0 END) AS score
FROM cells WHERE o >= 5 AND o > a * b / n GROUP BY ALL HAVING score >= 10.83
"""
