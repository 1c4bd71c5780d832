"""Reference SQL (DuckDB dialect) for the word jobs over ``corpus_lines``."""

WORDS = """
WITH words AS (
  SELECT path, line_no, unnest(regexp_extract_all(line, '[\\p{L}\\p{N}_'']+')) AS word FROM corpus_lines
)
"""

WORD_COUNT_SQL = WORDS + "SELECT word, count(*) AS n FROM words GROUP BY word"

WORD_COUNT_BY_FILE_SQL = WORDS + "SELECT path, word, count(*) AS n FROM words GROUP BY path, word"

WORD_DOCUMENT_FREQUENCY_SQL = WORDS + """
SELECT word, count(DISTINCT path) AS n_files, count(*) AS n FROM words GROUP BY word"""

TOP_WORDS_SQL = WORDS + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT word, count(*) AS n FROM words GROUP BY word) ORDER BY n DESC, word LIMIT 20"""

LINE_TOKENS_SQL = """
SELECT path, line_no, regexp_extract_all(line, '[\\p{L}\\p{N}_'']+') AS tokens FROM corpus_lines"""


FILE_KEY_WORDS_SQL = WORDS + """
, counts AS (SELECT path, word, count(*) AS n FROM words GROUP BY path, word)
, scored AS (
  SELECT path, word, n, count(*) OVER (PARTITION BY word) AS n_files,
         round(n / sum(n) OVER (PARTITION BY path) * ln((SELECT count(DISTINCT path) FROM counts) / count(*) OVER (PARTITION BY word)), 9) AS score
  FROM counts
)
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS INTEGER) AS rank, word, n, n_files, score
FROM scored QUALIFY rank <= 10"""


WORD_INDEX_SQL = WORDS + """
-- DuckDB turns a dotted capital I into a plain i; by Unicode's rules the dot stays.
SELECT lower(replace(word, 'İ', 'i̇')) AS word, path, count(*) AS n, list_sort(list(DISTINCT line_no)) AS line_nos
FROM words GROUP BY ALL"""
