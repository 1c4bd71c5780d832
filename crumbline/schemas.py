"""Schemas of the raw inputs and of the typed tables the jobs produce (Spark DDL)."""

# Raw export and feed files, one row per text line.
BASKET_LINES = "source_file string, line_no bigint, value string"
RATE_LINES = "source_file string, line_no bigint, value string"
CORPUS_LINES = "path string, line_no bigint, line string"
MESSAGE_LOG = "message_id string, publish_time timestamp, data string"

# What a line cost, sent apart from the export files.
LINE_AMOUNTS = "source_file string, line_no bigint, quantity bigint, unit_price decimal(12,2)"

# Typed tables.
SALES = "source_file string, line_no bigint, sale_date date, sale_time string, txn_id bigint, item string"
QUOTES = "date timestamp, btc decimal(38,9), usd decimal(38,9), eur decimal(38,9)"
COUNTED_MESSAGES = "message_id string, clientid string, publish_time timestamp, batch_id bigint, day date"
# Sales lines and amounts as they arrived, each with the columns of its feed.
ARRIVED_SALES = (
    "source_file string, line_no bigint, sale_date date, txn_id bigint, item string, quantity bigint, "
    "unit_price decimal(12,2), batch_id bigint, feed string"
)
# What an ingest writes: typed fields of well-formed lines, the text of the others.
INGESTED_SALES = (
    "source_file string, line_no bigint, sale_time string, txn_id bigint, item string, value string, "
    "outcome string, sale_date date"
)

AMOUNT = "decimal(38,9)"
