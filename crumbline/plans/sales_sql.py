"""Reference SQL (DuckDB dialect) for the sales jobs, over the raw ``basket_lines`` table.

Each constant states what the job of the same name returns; tests compare the Spark
job with it. ``SALES`` is the shared parse of well-formed lines.
"""

SALES = """
WITH parsed AS (
  SELECT source_file, line_no, value, string_split(value, ',') AS f FROM basket_lines
), sales AS (
  SELECT source_file, line_no, value,
         TRY_CAST(f[1] AS DATE) AS sale_date, f[2] AS sale_time,
         TRY_CAST(f[3] AS BIGINT) AS txn_id, f[4] AS item
  FROM parsed
  WHERE len(f) = 4
    AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(f[1], '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(f[3], '[0-9]{1,18}')
)
"""

LINE_OUTCOMES = """
WITH parsed AS (
  SELECT source_file, line_no, value, string_split(value, ',') AS f FROM basket_lines
), outcomes AS (
  SELECT source_file, line_no, value,
    CASE WHEN value = '' THEN 'empty'
         WHEN len(f) <> 4 THEN 'field_count'
         WHEN NOT regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              OR try_strptime(f[1], '%Y-%m-%d') IS NULL THEN 'bad_date'
         WHEN NOT regexp_full_match(f[3], '[0-9]{1,18}') THEN 'bad_txn'
         ELSE 'ok' END AS outcome
  FROM parsed
)
"""

SALES_INGEST_SQL = SALES + "SELECT source_file, line_no, sale_date, sale_time, txn_id, item FROM sales"

MALFORMED_SALES_LINES_SQL = LINE_OUTCOMES + """
SELECT source_file, line_no, value, outcome AS reason FROM outcomes WHERE outcome NOT IN ('ok', 'empty')"""

SALES_VALIDATION_SUMMARY_SQL = LINE_OUTCOMES + "SELECT outcome, count(*) AS n_lines FROM outcomes GROUP BY outcome"

FIRST_FIELD_KEYS_SQL = """
SELECT source_file, line_no, split_part(value, ',', 1) AS first_field FROM basket_lines"""

DAILY_LINE_COUNTS_SQL = """
SELECT split_part(value, ',', 1) AS day_key, count(*) AS n_lines FROM basket_lines GROUP BY 1"""

ITEM_TXN_PAIRS_SQL = SALES + "SELECT item, txn_id FROM sales"

DAY_ITEM_TXN_PAIRS_SQL = SALES + "SELECT sale_date, {'item': item, 'txn_id': txn_id} AS pair FROM sales"

ITEM_SUMMARY_SQL = SALES + """
SELECT item, count(*) AS n_lines, max(txn_id) AS max_txn, min(txn_id) AS min_txn FROM sales GROUP BY item"""

ITEM_LINE_COUNTS_SQL = SALES + "SELECT item, count(*) AS n_lines FROM sales GROUP BY item"

ITEM_MAX_TXN_SQL = SALES + "SELECT item, max(txn_id) AS max_txn FROM sales GROUP BY item"

ITEM_MIN_TXN_SQL = SALES + "SELECT item, min(txn_id) AS min_txn FROM sales GROUP BY item"

ITEM_TXN_LISTS_SQL = SALES + "SELECT item, list(txn_id ORDER BY txn_id) AS txns FROM sales GROUP BY item"

DAILY_ITEM_LISTS_SQL = SALES + "SELECT sale_date, list(item ORDER BY item) AS items FROM sales GROUP BY sale_date"

DAILY_PAIRS_SQL = SALES + """
SELECT sale_date, list({'item': item, 'txn_id': txn_id} ORDER BY item, txn_id) AS pairs
FROM sales GROUP BY sale_date"""

DAY_EXTRACT_SQL = SALES + """
SELECT list({'item': item, 'txn_id': txn_id} ORDER BY item, txn_id) AS pairs
FROM sales WHERE sale_date = DATE '2024-03-09' GROUP BY sale_date"""

DAY_ITEM_STATS_SQL = SALES + """
SELECT sale_date, item, count(*) AS n_lines, max(txn_id) AS max_txn, min(txn_id) AS min_txn,
       list(txn_id ORDER BY txn_id) AS txns
FROM sales GROUP BY sale_date, item"""

ITEM_METRICS_UNION_SQL = SALES + """
, s AS (SELECT item, count(*) AS n, max(txn_id) AS mx, min(txn_id) AS mn FROM sales GROUP BY item)
SELECT item, 'count' AS metric, n AS value FROM s
UNION ALL SELECT item, 'max', mx FROM s
UNION ALL SELECT item, 'min', mn FROM s"""

ITEM_METRICS_GROUPED_SQL = SALES + """
, s AS (SELECT item, count(*) AS n, max(txn_id) AS mx, min(txn_id) AS mn FROM sales GROUP BY item)
SELECT item, list_sort([n, mx, mn]) AS vals FROM s"""

ITEM_COGROUP_TWO_DAYS_SQL = SALES + """
SELECT item,
       coalesce(list(txn_id ORDER BY txn_id) FILTER (WHERE sale_date = DATE '2024-03-09'), []) AS txns_day1,
       coalesce(list(txn_id ORDER BY txn_id) FILTER (WHERE sale_date = DATE '2024-03-10'), []) AS txns_day2
FROM sales WHERE sale_date IN (DATE '2024-03-09', DATE '2024-03-10') GROUP BY item"""

SALES_ON_DAY_SQL = SALES + """
SELECT source_file, line_no, sale_time, txn_id, item FROM sales WHERE sale_date = DATE '2024-03-09'"""

SALES_BY_DAY_FOLDERS_SQL = SALES + "SELECT sale_date, value AS line FROM sales"

MONTHLY_FILE_SCAN_SQL = """
SELECT source_file, line_no, value FROM basket_lines
WHERE regexp_full_match(source_file, 'exports/2024/03/[^/]*/[^/]*\\.csv')"""

LATE_SALES_LINES_SQL = SALES + """
, e AS (
  SELECT source_file, line_no, sale_date,
         TRY_CAST(regexp_extract(source_file, '^exports/([0-9]{4})/([0-9]{2})/([0-9]{2})/', 1) || '-' ||
                  regexp_extract(source_file, '^exports/([0-9]{4})/([0-9]{2})/([0-9]{2})/', 2) || '-' ||
                  regexp_extract(source_file, '^exports/([0-9]{4})/([0-9]{2})/([0-9]{2})/', 3) AS DATE) AS export_day
  FROM sales
)
SELECT source_file, line_no, export_day, sale_date, CAST(export_day - sale_date AS INTEGER) AS days_late
FROM e WHERE export_day IS NOT NULL AND export_day <> sale_date"""

REPEATED_SALES_LINES_SQL = """
WITH l AS (
  SELECT value, source_file,
         lag(value) OVER (PARTITION BY source_file ORDER BY line_no) AS prev_value,
         lag(line_no) OVER (PARTITION BY source_file ORDER BY line_no) AS prev_no, line_no
  FROM basket_lines
)
SELECT value, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
       count(*) FILTER (WHERE prev_value = value AND prev_no = line_no - 1) AS adjacent
FROM l WHERE value <> '' GROUP BY value HAVING count(*) >= 2"""

ITEM_SHARE_OF_DAY_SQL = SALES + """
, d AS (SELECT sale_date, item, count(*) AS n_lines FROM sales GROUP BY sale_date, item)
SELECT sale_date, item, n_lines, n_lines / sum(n_lines) OVER (PARTITION BY sale_date) AS share,
       CAST(row_number() OVER (PARTITION BY sale_date ORDER BY n_lines DESC, item) AS INTEGER) AS rank
FROM d"""

DAILY_TRANSACTION_COUNTS_SQL = SALES + """
SELECT sale_date, count(*) AS n_lines, count(DISTINCT txn_id) AS n_receipts, count(DISTINCT item) AS n_items,
       count(*) / count(DISTINCT txn_id) AS lines_per_receipt
FROM sales GROUP BY sale_date"""

DAILY_DISTINCT_ITEMS_SQL = SALES + """
SELECT sale_date, count(DISTINCT item) AS n_items, count(*) AS n_lines, list_sort(list(DISTINCT item)) AS items
FROM sales GROUP BY sale_date"""

ITEM_DAILY_TREND_SQL = SALES + """
, per_day AS (SELECT item, sale_date, count(*) AS n_lines FROM sales GROUP BY item, sale_date)
, lagged AS (
  SELECT item, sale_date, n_lines,
         lag(sale_date) OVER (PARTITION BY item ORDER BY sale_date) AS prev_day,
         lag(n_lines) OVER (PARTITION BY item ORDER BY sale_date) AS prev_n_lines
  FROM per_day
)
SELECT item, sale_date, n_lines, prev_day, prev_n_lines, n_lines - prev_n_lines AS change,
       CAST(sale_date - prev_day AS INTEGER) AS days_since_prev
FROM lagged"""

HOURLY_SALES_PROFILE_SQL = SALES + """
, hours AS (
  SELECT *, CASE WHEN regexp_full_match(sale_time, '[0-9]{1,2}:[0-5][0-9](:[0-5][0-9])?')
                      AND CAST(split_part(sale_time, ':', 1) AS INTEGER) <= 23
                 THEN CAST(split_part(sale_time, ':', 1) AS INTEGER) END AS hour
  FROM sales
)
SELECT hour, count(*) AS n_lines, count(DISTINCT txn_id) AS n_receipts, count(DISTINCT item) AS n_items,
       count(*) / sum(count(*)) OVER () AS share
FROM hours GROUP BY hour"""

ITEM_FIRST_LAST_DAY_SQL = SALES + """
SELECT item, min(sale_date) AS first_day, max(sale_date) AS last_day, count(DISTINCT sale_date) AS n_days,
       count(*) AS n_lines
FROM sales GROUP BY item"""

TRANSACTION_BASKETS_SQL = SALES + """
SELECT txn_id, min(sale_date) AS sale_date, count(DISTINCT sale_date) AS n_dates, count(*) AS n_lines,
       count(DISTINCT item) AS n_items, list(item ORDER BY item) AS items
FROM sales GROUP BY txn_id"""

BASKET_SIZE_HISTOGRAM_SQL = SALES + """
, sizes AS (SELECT txn_id, count(*) AS n_lines FROM sales GROUP BY txn_id)
SELECT n_lines, count(*) AS n_receipts, count(*) / sum(count(*)) OVER () AS share FROM sizes GROUP BY n_lines"""

RECEIPT_ITEMS = SALES + """
, ri AS (SELECT DISTINCT txn_id, item FROM sales),
  nr AS (SELECT count(DISTINCT txn_id) AS n FROM ri),
  ic AS (SELECT item, count(*) AS n_item FROM ri GROUP BY item),
  pc AS (
    SELECT a.item AS item_a, b.item AS item_b, count(*) AS n_receipts
    FROM ri a JOIN ri b ON a.txn_id = b.txn_id AND a.item < b.item GROUP BY 1, 2
  )
"""

FREQUENT_ITEM_PAIRS_SQL = RECEIPT_ITEMS + """
SELECT item_a, item_b, n_receipts, n_receipts / n AS support FROM pc, nr WHERE n_receipts / n >= 0.005"""

ITEM_PAIR_RULES_SQL = RECEIPT_ITEMS + """
, both_ways AS (
  SELECT item_a AS x, item_b AS y, n_receipts FROM pc UNION ALL SELECT item_b, item_a, n_receipts FROM pc
)
SELECT x AS antecedent, y AS consequent, n_receipts / n AS support, n_receipts / ix.n_item AS confidence,
       (n_receipts / ix.n_item) / (iy.n_item / n) AS lift
FROM both_ways JOIN ic ix ON ix.item = x JOIN ic iy ON iy.item = y, nr
WHERE n_receipts / n >= 0.005 AND n_receipts / ix.n_item >= 0.1"""


NIGHTLY_SALES_LOAD_SQL = SALES + """
SELECT sale_date, count(*) AS n_lines, count(*) FILTER (WHERE export_day >= DATE '2024-12-01') AS n_added
FROM (SELECT *, TRY_CAST(replace(regexp_extract(source_file, '^exports/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '/', '-') AS DATE) AS export_day
      FROM sales)
WHERE export_day IS NOT NULL GROUP BY sale_date"""

REVENUE = SALES + """
, revenue AS (
  SELECT sale_date, item, count(*) AS n_lines,
         count(*) - count(quantity * unit_price) AS n_unpriced,
         CAST(coalesce(sum(quantity) FILTER (WHERE unit_price IS NOT NULL), 0) AS BIGINT) AS units,
         CAST(coalesce(sum(CAST(quantity AS DECIMAL(18, 0)) * unit_price), 0) AS DECIMAL(38, 2)) AS revenue
  FROM sales LEFT JOIN (SELECT DISTINCT * FROM line_amounts) USING (source_file, line_no)
  GROUP BY sale_date, item
)
"""

ITEM_REVENUE_DAILY_SQL = REVENUE + "SELECT * FROM revenue"

PRICED_SALES_SQL = SALES + """
SELECT source_file, line_no, sale_date, txn_id, item, quantity, unit_price
FROM sales JOIN (SELECT DISTINCT * FROM line_amounts) USING (source_file, line_no)"""

DAILY_REVENUE_USD_SQL = REVENUE + """
, days AS (SELECT sale_date, CAST(sum(revenue) AS DECIMAL(38, 2)) AS revenue_eur FROM revenue GROUP BY sale_date)
, rates AS (
  SELECT timezone('UTC', date) AS rate_time, max(CAST(usd AS DOUBLE) / CAST(eur AS DOUBLE)) AS rate
  FROM rate_history WHERE usd > 0 AND eur > 0 GROUP BY date
)
SELECT sale_date, revenue_eur, rate_time, rate, revenue_eur * rate AS revenue_usd
FROM (SELECT *, CAST(sale_date + 1 AS TIMESTAMP) - INTERVAL 1 MICROSECOND AS day_end FROM days)
ASOF LEFT JOIN rates ON day_end >= rate_time"""

RECEIPT_TIME_SPAN_SQL = SALES.replace("FROM basket_lines", "FROM (FROM basket_lines UNION ALL FROM tab_lines)") + """
SELECT txn_id, min(moment) AS first_time, max(moment) AS last_time, count(DISTINCT sale_date) AS n_dates,
       count(DISTINCT sale_date) > 1 AS dates_differ
FROM (SELECT *, CASE WHEN regexp_full_match(sale_time, '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
                     THEN sale_date + CAST(sale_time || CASE WHEN len(sale_time) < 6 THEN ':00' ELSE '' END AS INTERVAL) END AS moment
      FROM sales)
GROUP BY txn_id"""


ITEM_PRICE_HISTORY_SQL = SALES + """
, counts AS (
  SELECT item, sale_date, unit_price, count(*) AS n
  FROM sales JOIN (SELECT DISTINCT * FROM line_amounts) USING (source_file, line_no)
  WHERE unit_price IS NOT NULL GROUP BY ALL
), usual AS (
  SELECT DISTINCT ON (item, sale_date) item, sale_date, unit_price FROM counts ORDER BY item, sale_date, n DESC, unit_price DESC
), marked AS (
  SELECT *, unit_price <> lag(unit_price) OVER (PARTITION BY item ORDER BY sale_date) AS changed FROM usual
), numbered AS (
  SELECT *, count(*) FILTER (WHERE changed) OVER (PARTITION BY item ORDER BY sale_date) AS period FROM marked
)
SELECT item, min(sale_date) AS valid_from, lead(min(sale_date)) OVER (PARTITION BY item ORDER BY min(sale_date)) - 1 AS valid_to,
       any_value(unit_price) AS unit_price, count(*) AS n_dates
FROM numbered GROUP BY item, period"""


PEAK_OPEN_TABS_SQL = "WITH spans AS (" + RECEIPT_TIME_SPAN_SQL.replace("(FROM basket_lines UNION ALL FROM tab_lines)", "tab_lines") + """
), tabs AS (
  SELECT first_time, last_time FROM spans WHERE last_time <= first_time + INTERVAL 24 HOUR
), moments AS (
  SELECT DISTINCT CAST(first_time AS TIMESTAMP) AS moment FROM tabs
  UNION SELECT DISTINCT CAST(CAST(last_time AS DATE) AS TIMESTAMP) FROM tabs WHERE CAST(first_time AS DATE) < CAST(last_time AS DATE)
), counts AS (
  SELECT moment, count(*) AS n_open FROM moments JOIN tabs ON moment BETWEEN first_time AND last_time GROUP BY moment
)
SELECT CAST(moment AS DATE) AS day, max(n_open) AS max_open, arg_max(moment, (n_open, -epoch_us(moment))) AS peak_time
FROM counts GROUP BY day"""
