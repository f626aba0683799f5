"""Reference SQL (DuckDB dialect) stating what the order reports return."""

# Distinct export rows with typed values and the first failed check.
CHECKED_EXPORT_ROWS_SQL = r"""
SELECT *,
    CASE WHEN "orderId" IS NULL THEN 'orderId'
         WHEN "itemId" IS NULL THEN 'itemId'
         WHEN quantity IS NOT NULL AND q IS NULL THEN 'quantity'
         WHEN price IS NOT NULL AND p IS NULL THEN 'price'
         WHEN "timestamp" IS NOT NULL AND ts IS NULL THEN 'timestamp' END AS reason
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(quantity, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(quantity) AS INTEGER) END AS q,
        CASE WHEN regexp_full_match(price, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(price) AS INTEGER) END AS p,
        CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]{1,6})?')
             THEN TRY_CAST(replace("timestamp", 'T', ' ') AS TIMESTAMP) END AS ts
    FROM (SELECT DISTINCT * FROM order_rows))
"""

VALID_ORDERS_SQL = f"""
SELECT "orderId", "itemId", q AS quantity, p AS price, ts AS "timestamp"
FROM ({CHECKED_EXPORT_ROWS_SQL}) WHERE reason IS NULL
"""

REJECTED_EXPORT_ROWS_SQL = f"""
SELECT source_file, line_no, "orderId", "itemId", quantity, price, "timestamp", reason
FROM ({CHECKED_EXPORT_ROWS_SQL}) WHERE reason IS NOT NULL
"""

NUMBERED_ORDERS_SQL = f"""
SELECT (SELECT coalesce(max(id), 0) FROM stored_orders)
       + row_number() OVER (ORDER BY "timestamp" NULLS FIRST, "orderId" NULLS FIRST, "itemId" NULLS FIRST,
                                     quantity NULLS FIRST, price NULLS FIRST) AS id,
       "orderId", "itemId", quantity, price, "timestamp"
FROM ({VALID_ORDERS_SQL})
"""

CONFORMED_EXPORT_ROWS_SQL = r"""
SELECT source_file, line_no, "orderId", "itemId", q AS quantity, p AS price, ts AS "timestamp",
       list_filter([CASE WHEN quantity IS NOT NULL AND q IS NULL THEN 'quantity' END,
                    CASE WHEN price IS NOT NULL AND p IS NULL THEN 'price' END,
                    CASE WHEN "timestamp" IS NOT NULL AND ts IS NULL THEN 'timestamp' END], lambda x: x IS NOT NULL) AS invalid
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(quantity, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(quantity) AS INTEGER) END AS q,
        CASE WHEN regexp_full_match(price, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(price) AS INTEGER) END AS p,
        CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]{1,6})?')
             THEN TRY_CAST(replace("timestamp", 'T', ' ') AS TIMESTAMP) END AS ts
    FROM order_rows)
"""

MISSING_REQUIRED_SQL = """
SELECT source_file, line_no, "orderId", "itemId",
       CASE WHEN "orderId" IS NULL THEN 'orderId' ELSE 'itemId' END AS reason
FROM order_rows WHERE "orderId" IS NULL OR "itemId" IS NULL
"""

FIRST_COPY_PER_LINE_SQL = """
SELECT DISTINCT ON (source_file, line_no) *
FROM order_rows
ORDER BY source_file, line_no, "orderId" NULLS FIRST, "itemId" NULLS FIRST, quantity NULLS FIRST,
         price NULLS FIRST, "timestamp" NULLS FIRST
"""

BAD_ORDER_IDS_SQL = """
SELECT id, count(*) AS rows FROM stored_orders GROUP BY id HAVING id IS NULL OR count(*) > 1
"""

STORED_ORDERS_SQL = "SELECT * FROM stored_orders"

HOURLY_ITEM_COUNTS_SQL = f"""
SELECT "itemId", CAST(count(*) AS INTEGER) AS count, time_bucket(INTERVAL 1 HOUR, "timestamp") AS "startTime",
       time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS "endTime"
FROM ({VALID_ORDERS_SQL}) WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""

SLIDING_ITEM_COUNTS_SQL = f"""
SELECT "itemId", CAST(count(*) AS INTEGER) AS count, s AS "startTime", s + INTERVAL 1 HOUR AS "endTime"
FROM (SELECT "itemId", unnest([b, b - INTERVAL 30 MINUTE]) AS s
      FROM (SELECT "itemId", time_bucket(INTERVAL 30 MINUTE, "timestamp") AS b
            FROM ({VALID_ORDERS_SQL}) WHERE "timestamp" IS NOT NULL))
GROUP BY ALL
"""

ORDER_TOTALS_SQL = f"""
SELECT "orderId", count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(price) AS BIGINT) AS value,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM ({VALID_ORDERS_SQL}) GROUP BY "orderId"
"""

ITEM_DAILY_TOTALS_SQL = f"""
SELECT "itemId", CAST("timestamp" AS DATE) AS day, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(price) AS BIGINT) AS value
FROM ({VALID_ORDERS_SQL}) WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""

TOP_ITEMS_PER_DAY_SQL = f"""
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY lines DESC, "itemId") AS INTEGER) AS rank, "itemId", lines
FROM (SELECT CAST("timestamp" AS DATE) AS day, "itemId", count(*) AS lines
      FROM ({VALID_ORDERS_SQL}) WHERE "timestamp" IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 10
"""

RETURNS_BY_ITEM_SQL = f"""
SELECT "itemId", count(*) AS return_lines, CAST(sum(-quantity) AS BIGINT) AS units, CAST(sum(-price) AS BIGINT) AS value
FROM ({VALID_ORDERS_SQL}) WHERE quantity < 0 GROUP BY "itemId"
"""

EXPORT_FILE_AUDIT_SQL = f"""
SELECT a.source_file, a.rows, b.distinct_rows, a.rows - b.distinct_rows AS resent, b.valid, b.rejected
FROM (SELECT source_file, count(*) AS rows FROM order_rows GROUP BY source_file) a
JOIN (SELECT source_file, count(*) AS distinct_rows, count(*) FILTER (WHERE reason IS NULL) AS valid,
             count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
      FROM ({CHECKED_EXPORT_ROWS_SQL}) GROUP BY source_file) b USING (source_file)
"""

PUBLISHED_MESSAGES_SQL = f"""
SELECT "orderId" AS key,
       '{{"orderId":' || to_json("orderId") || ',"itemId":' || to_json("itemId")
       || ',"quantity":' || coalesce(CAST(quantity AS VARCHAR), 'null')
       || ',"price":' || coalesce(CAST(price AS VARCHAR), 'null')
       || ',"timestamp":' || coalesce('"' || strftime("timestamp", '%Y-%m-%dT%H:%M:%S.%fZ') || '"', 'null') || '}}' AS value
FROM ({VALID_ORDERS_SQL})
"""

ITEM_COMPANIONS_SQL = f"""
WITH held AS (
    SELECT DISTINCT "orderId", "itemId" FROM (
        SELECT "orderId", "itemId" FROM stored_orders UNION ALL SELECT "orderId", "itemId" FROM ({VALID_ORDERS_SQL}))
    WHERE "orderId" <> ''),
pairs AS (
    SELECT a."itemId", b."itemId" AS companion, count(*) AS orders
    FROM held a JOIN held b ON a."orderId" = b."orderId" AND a."itemId" <> b."itemId" GROUP BY ALL)
SELECT "itemId", CAST(row_number() OVER (PARTITION BY "itemId" ORDER BY orders DESC, companion) AS INTEGER) AS rank, companion, orders,
       orders / (SELECT count(*) FROM held h WHERE h."itemId" = pairs."itemId") AS share
FROM pairs QUALIFY rank <= 5
"""

# The stored orders, then those of the exports, copied by two runs.
OFFLOADED_ORDERS_SQL = f"""
SELECT run, CAST("timestamp" AS DATE) AS day, id, "orderId", "itemId", quantity, price, "timestamp"
FROM (SELECT 1 AS run, * FROM stored_orders UNION ALL SELECT 2, * FROM ({NUMBERED_ORDERS_SQL}))
"""
