"""Reference SQL (DuckDB dialect) for the message jobs over ``message_log``."""

DECODED = """
WITH decoded AS (
  SELECT message_id, publish_time, data,
    CASE WHEN data = '' OR NOT json_valid(data) THEN 'not_json'
         WHEN json_type(data) <> 'OBJECT' THEN 'not_object'
         WHEN json_type(data, '$.clientid') IS NULL THEN 'no_clientid'
         ELSE 'ok' END AS status
  FROM message_log
), msgs AS (
  SELECT *,
    CASE WHEN status <> 'ok' THEN NULL
         WHEN json_type(data, '$.clientid') = 'VARCHAR' THEN json_extract_string(data, '$.clientid')
         WHEN json_type(data, '$.clientid') = 'NULL' THEN NULL
         ELSE CAST(json_extract(data, '$.clientid') AS VARCHAR) END AS clientid
  FROM decoded
), uniq AS (
  SELECT DISTINCT ON (message_id) * FROM msgs WHERE status = 'ok'
)
"""

MESSAGE_DECODE_SQL = DECODED + "SELECT message_id, publish_time, status, clientid FROM msgs"

MALFORMED_MESSAGES_SQL = DECODED + "SELECT message_id, publish_time, data, status AS reason FROM msgs WHERE status <> 'ok'"

CLIENT_KEYED_RECORDS_SQL = DECODED + """
SELECT message_id, publish_time, clientid, data AS record FROM msgs WHERE status = 'ok'"""

CLIENT_MESSAGE_COUNTS_SQL = DECODED + """
SELECT clientid, count(*) AS n_messages, min(publish_time) AS first_time, max(publish_time) AS last_time
FROM uniq GROUP BY clientid"""

CLIENT_MESSAGE_LISTS_SQL = DECODED + """
SELECT clientid, count(*) AS n_messages,
       list({'publish_time': publish_time, 'message_id': message_id, 'record': data}
            ORDER BY publish_time, message_id) AS messages
FROM uniq GROUP BY clientid"""

MESSAGE_TYPE_DAILY_COUNTS_SQL = DECODED + """
SELECT CAST(timezone('UTC', publish_time) AS DATE) AS day,
       CASE WHEN json_type(data, '$.type') = 'VARCHAR' THEN json_extract_string(data, '$.type') END AS type,
       count(*) AS n_messages
FROM uniq GROUP BY 1, 2"""

BASKET_MESSAGE_ITEMS_SQL = DECODED + """
, baskets AS (
  SELECT message_id, unnest(CAST(json_extract(data, '$.items') AS JSON[])) AS e FROM uniq
  WHERE json_type(data, '$.type') = 'VARCHAR' AND json_extract_string(data, '$.type') = 'basket'
    AND json_type(data, '$.items') = 'ARRAY'
), mentions AS (
  SELECT message_id, json_extract_string(e, '$') AS item FROM baskets WHERE json_type(e) = 'VARCHAR'
)
SELECT item, count(*) AS n_mentions, count(DISTINCT message_id) AS n_messages FROM mentions GROUP BY item"""


CLIENT_RETENTION_SQL = DECODED + """
, months AS (
  SELECT DISTINCT clientid, date_trunc('month', timezone('UTC', publish_time))::DATE AS month FROM uniq WHERE clientid IS NOT NULL
), cohorts AS (SELECT *, min(month) OVER (PARTITION BY clientid) AS cohort FROM months)
SELECT cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS months_later,
       first_value(count(*)) OVER (PARTITION BY cohort ORDER BY datediff('month', cohort, month)) AS n_clients,
       count(*) AS n_active,
       count(*) / first_value(count(*)) OVER (PARTITION BY cohort ORDER BY datediff('month', cohort, month)) AS share
FROM cohorts GROUP BY cohort, datediff('month', cohort, month)"""



CLIENT_SESSIONS_SQL = DECODED + """
, sent AS (
  SELECT clientid, publish_time, json_type(data, '$.type') = 'VARCHAR' AND json_extract_string(data, '$.type') = 'basket' AS basket,
         publish_time - lag(publish_time) OVER (PARTITION BY clientid ORDER BY publish_time) > INTERVAL 30 MINUTE AS late
  FROM uniq WHERE clientid IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE late) OVER (PARTITION BY clientid ORDER BY publish_time) AS session FROM sent
)
SELECT clientid, min(publish_time) AS session_start, max(publish_time) AS session_end, count(*) AS n_messages,
       count(*) FILTER (WHERE basket) AS n_baskets
FROM numbered GROUP BY clientid, session"""


CLIENT_VALUE_SCORES_SQL = DECODED + """
, orders AS (
  SELECT clientid, publish_time,
         CASE WHEN json_type(data, '$.total') IN ('DOUBLE', 'UBIGINT')
                   AND regexp_full_match(json_extract_string(data, '$.total'), '[0-9]{1,12}([.][0-9]{1,2})?')
              THEN CAST(json_extract_string(data, '$.total') AS DECIMAL(14, 2)) ELSE 0 END AS total
  FROM uniq
  WHERE clientid IS NOT NULL AND json_type(data, '$.type') = 'VARCHAR' AND json_extract_string(data, '$.type') = 'basket'
), clients AS (
  SELECT clientid, max(publish_time) AS last_order, count(*) AS n_orders, CAST(sum(total) AS DECIMAL(38, 2)) AS spent
  FROM orders GROUP BY clientid
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS recency,
       1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER () AS frequency,
       1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS money
FROM clients"""
