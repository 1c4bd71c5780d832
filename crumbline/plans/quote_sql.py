"""Reference SQL (DuckDB dialect) for the quote jobs over ``rate_lines`` and ``rate_history``."""

QUOTE_LINES = """
WITH parsed AS (
  SELECT source_file, line_no, value, string_split(value, ',') AS f FROM rate_lines
), outcomes AS (
  SELECT source_file, line_no, value, f,
    CASE WHEN value = '' THEN 'empty'
         WHEN len(f) <> 3 THEN 'field_count'
         WHEN NOT (regexp_full_match(f[1], '-?[0-9]{1,29}(\\.[0-9]{1,9})?')
               AND regexp_full_match(f[2], '-?[0-9]{1,29}(\\.[0-9]{1,9})?')
               AND regexp_full_match(f[3], '-?[0-9]{1,29}(\\.[0-9]{1,9})?')) THEN 'bad_amount'
         ELSE 'ok' END AS outcome
  FROM parsed
)
"""

QUOTES_INGEST_SQL = QUOTE_LINES + """
SELECT source_file, line_no, TIMESTAMP '2025-01-01 00:00:00' AS date,
       CAST(f[1] AS DECIMAL(38,9)) AS btc, CAST(f[2] AS DECIMAL(38,9)) AS usd, CAST(f[3] AS DECIMAL(38,9)) AS eur
FROM outcomes WHERE outcome = 'ok'"""

MALFORMED_QUOTE_LINES_SQL = QUOTE_LINES + """
SELECT source_file, line_no, value, outcome AS reason FROM outcomes WHERE outcome NOT IN ('ok', 'empty')"""

QUOTE_LOAD_SQL = QUOTE_LINES + """
SELECT TIMESTAMP '2025-01-01 00:00:00' AS date,
       CAST(f[1] AS DECIMAL(38,9)) AS btc, CAST(f[2] AS DECIMAL(38,9)) AS usd, CAST(f[3] AS DECIMAL(38,9)) AS eur
FROM outcomes WHERE outcome = 'ok'"""

QUOTE_TABLE_APPEND_SQL = QUOTE_LINES + """
SELECT d.date, CAST(f[1] AS DECIMAL(38,9)) AS btc, CAST(f[2] AS DECIMAL(38,9)) AS usd,
       CAST(f[3] AS DECIMAL(38,9)) AS eur
FROM outcomes, (VALUES (TIMESTAMP '2025-01-01 00:00:00'), (TIMESTAMP '2025-01-02 00:00:00')) AS d(date)
WHERE outcome = 'ok'"""

QUOTE_TABLE_SCAN_SQL = "SELECT date, btc, usd, eur FROM rate_history"

QUOTE_EXTREMES_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', date) AS DATE) AS day, count(*) AS n_rows,
       min(usd) AS min_usd, max(usd) AS max_usd, min(eur) AS min_eur, max(eur) AS max_eur
FROM rate_history GROUP BY 1"""

REPEATED_QUOTE_ROWS_SQL = """
SELECT date, btc, usd, eur, count(*) AS n_rows FROM rate_history GROUP BY ALL HAVING count(*) >= 2"""

RELOADED_QUOTE_BATCHES_SQL = """
WITH rows AS (
  SELECT date, btc, usd, eur, count(*) AS k FROM rate_history WHERE date IS NOT NULL GROUP BY ALL
), content AS (
  SELECT date, list((btc, usd, eur, k) ORDER BY btc NULLS FIRST, usd NULLS FIRST, eur NULLS FIRST, k) AS c,
         sum(k) AS n_rows
  FROM rows GROUP BY date
), firsts AS (
  SELECT date, n_rows, min(date) OVER (PARTITION BY c) AS original_date FROM content
)
SELECT date, original_date, CAST(n_rows AS BIGINT) AS n_rows FROM firsts WHERE date > original_date"""

QUOTE_HISTORY_DEDUP_SQL = RELOADED_QUOTE_BATCHES_SQL.replace(
    "SELECT date, original_date, CAST(n_rows AS BIGINT) AS n_rows FROM firsts WHERE date > original_date",
    "SELECT DISTINCT h.date, h.btc, h.usd, h.eur FROM rate_history h "
    "WHERE h.date IS NULL OR h.date NOT IN (SELECT date FROM firsts WHERE date > original_date)")

QUOTE_BATCH_CHANGES_SQL = """
WITH b AS (
  SELECT date, count(*) AS n_rows, avg(CAST(usd AS DOUBLE)) AS mean_usd FROM rate_history
  WHERE date IS NOT NULL GROUP BY date
)
SELECT date, n_rows, mean_usd, lag(date) OVER (ORDER BY date) AS prev_date,
       mean_usd - lag(mean_usd) OVER (ORDER BY date) AS change
FROM b"""


QUOTE_DAILY_CHANGE_SQL = """
WITH days AS (
  SELECT CAST(timezone('UTC', date) AS DATE) AS day,
         last(usd ORDER BY date, usd) FILTER (WHERE usd IS NOT NULL) AS last_usd,
         last(eur ORDER BY date, eur) FILTER (WHERE eur IS NOT NULL) AS last_eur
  FROM rate_history WHERE date IS NOT NULL GROUP BY 1
)
SELECT day, last_usd, last_eur, lag(day) OVER (ORDER BY day) AS prev_day,
       last_usd - lag(last_usd) OVER (ORDER BY day) AS usd_change, last_eur - lag(last_eur) OVER (ORDER BY day) AS eur_change
FROM days"""


QUOTE_OUTLIERS_SQL = QUOTE_LINES + """
, quotes AS (
  SELECT source_file, line_no, CAST(f[1] AS DECIMAL(38,9)) AS btc, CAST(f[2] AS DECIMAL(38,9)) AS usd, CAST(f[3] AS DECIMAL(38,9)) AS eur
  FROM outcomes WHERE outcome = 'ok'
), rates AS (
  SELECT *, CASE WHEN btc > 0 AND usd > 0 AND eur > 0 THEN CAST(usd AS DOUBLE) / CAST(eur AS DOUBLE) END AS rate FROM quotes
), months AS (
  SELECT *, median(rate) OVER (PARTITION BY regexp_extract(source_file, '^quotes/([0-9]{4}/[0-9]{2})/', 1)) AS month_rate FROM rates
)
SELECT * FROM months WHERE rate IS NULL OR rate > month_rate * 1.2 OR rate < month_rate / 1.2"""
