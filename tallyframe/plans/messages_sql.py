"""Reference SQL (DuckDB dialect) stating what the message and window-table reports return."""

from tallyframe.plans.orders_sql import HOURLY_ITEM_COUNTS_SQL, VALID_ORDERS_SQL

# Every message decoded: typed fields (null when failing) and the first failure.
DECODED_MESSAGES_SQL = r"""
SELECT topic, "partition", "offset", key, value, produced,
       o AS "orderId", i AS "itemId", q AS quantity, p AS price, ts AS "timestamp",
       CASE WHEN NOT is_obj THEN 'malformed'
            WHEN t_o IS DISTINCT FROM 'VARCHAR' THEN 'orderId'
            WHEN t_i IS DISTINCT FROM 'VARCHAR' THEN 'itemId'
            WHEN NOT (t_q IS NULL OR t_q = 'NULL' OR q IS NOT NULL) THEN 'quantity'
            WHEN NOT (t_p IS NULL OR t_p = 'NULL' OR p IS NOT NULL) THEN 'price'
            WHEN NOT (t_t IS NULL OR t_t = 'NULL' OR ts IS NOT NULL) THEN 'timestamp' END AS reason
FROM (
    SELECT *,
        CASE WHEN t_o = 'VARCHAR' THEN json_extract_string(body, '$.orderId') END AS o,
        CASE WHEN t_i = 'VARCHAR' THEN json_extract_string(body, '$.itemId') END AS i,
        CASE WHEN t_q IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(CAST(json_extract(body, '$.quantity') AS VARCHAR) AS INTEGER) END AS q,
        CASE WHEN t_p IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(CAST(json_extract(body, '$.price') AS VARCHAR) AS INTEGER) END AS p,
        CASE WHEN t_t = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.timestamp'),
                  '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]{1,6})?(Z|[+-](0[0-9]|1[0-9]|2[0-3]):[0-5][0-9])?')
             THEN CAST(timezone('UTC', TRY_CAST(json_extract_string(body, '$.timestamp') AS TIMESTAMPTZ)) AS TIMESTAMP) END AS ts
    FROM (
        SELECT *,
            CASE WHEN is_obj THEN json_type(body, '$.orderId') END AS t_o,
            CASE WHEN is_obj THEN json_type(body, '$.itemId') END AS t_i,
            CASE WHEN is_obj THEN json_type(body, '$.quantity') END AS t_q,
            CASE WHEN is_obj THEN json_type(body, '$.price') END AS t_p,
            CASE WHEN is_obj THEN json_type(body, '$.timestamp') END AS t_t
        FROM (
            SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
            FROM (SELECT key, value, topic, "partition", "offset", "timestamp" AS produced,
                         TRY(decode(value)) AS body FROM order_messages))))
"""

DECODE_RESULT_SQL = f"""
SELECT topic, "partition", "offset", "orderId", "itemId", quantity, price, "timestamp", reason
FROM ({DECODED_MESSAGES_SQL})
"""

QUARANTINED_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", produced, reason, value FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NOT NULL
"""

GOOD_MESSAGES_SQL = f"SELECT * FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NULL"

COUNTED_MESSAGES_SQL = f"SELECT * FROM ({GOOD_MESSAGES_SQL}) WHERE \"timestamp\" IS NOT NULL"

PARTITION_OFFSETS_SQL = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       max("timestamp") AS last_produced
FROM order_messages GROUP BY ALL
"""

LATENESS_HISTOGRAM_SQL = f"""
SELECT CASE WHEN lag < 0 THEN 'ahead' WHEN lag < 1000000 THEN '0-1s' WHEN lag < 60000000 THEN '1s-1m'
            WHEN lag < 600000000 THEN '1m-10m' WHEN lag < 3600000000 THEN '10m-1h'
            WHEN lag < 86400000000 THEN '1h-1d' ELSE '1d+' END AS bucket,
       count(*) AS messages
FROM (SELECT epoch_us(produced) - epoch_us(CAST("timestamp" AS TIMESTAMPTZ)) AS lag FROM ({COUNTED_MESSAGES_SQL}))
GROUP BY bucket
"""

MESSAGES_PER_HOUR_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS "startTime", count(*) AS messages,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(price) AS BIGINT) AS value
FROM ({COUNTED_MESSAGES_SQL}) GROUP BY ALL
"""

_MESSAGE_WINDOW_COUNTS = f"""
SELECT "itemId", time_bucket(INTERVAL 1 HOUR, "timestamp") AS "startTime", CAST(count(*) AS INTEGER) AS count
FROM ({COUNTED_MESSAGES_SQL}) GROUP BY ALL
"""

BUSIEST_WINDOW_SQL = f"""
SELECT "itemId", "startTime", count FROM ({_MESSAGE_WINDOW_COUNTS})
QUALIFY row_number() OVER (PARTITION BY "itemId" ORDER BY count DESC, "startTime") = 1
"""

HOT_ITEM_WINDOWS_SQL = f"""
SELECT "itemId", "startTime", count, count / total AS share
FROM (SELECT *, sum(count) OVER (PARTITION BY "startTime") AS total FROM ({_MESSAGE_WINDOW_COUNTS}))
WHERE count >= 0.05 * total
"""

TOP_STREAM_ITEMS_SQL = f"""
SELECT "itemId", count FROM (SELECT "itemId", count(*) AS count FROM ({COUNTED_MESSAGES_SQL}) GROUP BY ALL)
WHERE count >= 0.01 * (SELECT count(*) FROM ({COUNTED_MESSAGES_SQL}))
"""

STREAM_ITEM_TOTALS_SQL = f"""
SELECT "itemId", count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(price) AS BIGINT) AS value
FROM ({GOOD_MESSAGES_SQL}) GROUP BY ALL
"""

ALL_WINDOW_COUNTS_SQL = f"""
SELECT "itemId", count, "startTime", "startTime" + INTERVAL 1 HOUR AS "endTime" FROM ({_MESSAGE_WINDOW_COUNTS})
"""

RETRY_FREE_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", "orderId", "itemId", quantity, price, "timestamp"
FROM ({GOOD_MESSAGES_SQL})
QUALIFY row_number() OVER (PARTITION BY key, value ORDER BY "partition", "offset") = 1
"""

# Finished windows: the end is at most the greatest counted event time minus 10 minutes.
_FINISHED = f"""
    "endTime" <= (SELECT max("timestamp") FROM ({COUNTED_MESSAGES_SQL})) - INTERVAL 10 MINUTE
"""

RETRY_FREE_FINISHED_COUNTS_SQL = f"""
SELECT * FROM (
    SELECT "itemId", CAST(count(*) AS INTEGER) AS count, s AS "startTime", s + INTERVAL 1 HOUR AS "endTime"
    FROM (SELECT "itemId", time_bucket(INTERVAL 1 HOUR, "timestamp") AS s
          FROM ({RETRY_FREE_MESSAGES_SQL}) WHERE "timestamp" IS NOT NULL)
    GROUP BY "itemId", s)
WHERE {_FINISHED}
"""


def _appended_windows(slide_minutes: int | None) -> str:
    if slide_minutes is None:
        starts = 'time_bucket(INTERVAL 1 HOUR, "timestamp")'
    else:
        starts = (
            f'unnest([time_bucket(INTERVAL {slide_minutes} MINUTE, "timestamp"), '
            f'time_bucket(INTERVAL {slide_minutes} MINUTE, "timestamp") - INTERVAL {slide_minutes} MINUTE])'
        )
    counts = f"""
        SELECT "itemId", CAST(count(*) AS INTEGER) AS count, s AS "startTime", s + INTERVAL 1 HOUR AS "endTime"
        FROM (SELECT "itemId", "timestamp", {starts} AS s FROM ({COUNTED_MESSAGES_SQL}))
        GROUP BY ALL
    """
    return f"""
SELECT (SELECT coalesce(max(id), 0) FROM stored_window_counts)
       + row_number() OVER (ORDER BY "startTime", "itemId") AS id, "itemId", count, "startTime", "endTime"
FROM ({counts}) c
WHERE {_FINISHED}
  AND NOT EXISTS (SELECT 1 FROM stored_window_counts w
                  WHERE w."itemId" = c."itemId" AND w."startTime" = c."startTime" AND w."endTime" = c."endTime")
"""


APPENDED_HOURLY_WINDOWS_SQL = _appended_windows(None)

APPENDED_SLIDING_WINDOWS_SQL = _appended_windows(30)

LOADED_MESSAGES_SQL = f"""
SELECT (SELECT coalesce(max(id), 0) FROM stored_orders) + row_number() OVER (ORDER BY topic, "partition", "offset") AS id,
       "orderId", "itemId", quantity, price, "timestamp"
FROM ({GOOD_MESSAGES_SQL})
"""

ITEM_ID_VARIANTS_SQL = rf"""
SELECT normalized, "itemId", source, count(*) AS rows
FROM (SELECT upper(regexp_replace("itemId", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS normalized, "itemId", source
      FROM (SELECT "itemId", 'batch' AS source FROM order_rows
            UNION ALL SELECT "itemId", 'stream' FROM ({DECODED_MESSAGES_SQL})
            UNION ALL SELECT "itemId", 'table' FROM stored_orders)
      WHERE "itemId" IS NOT NULL)
GROUP BY normalized, "itemId", source
QUALIFY count(DISTINCT "itemId") OVER (PARTITION BY normalized) >= 2
"""

_PERIOD = "\"timestamp\" >= TIMESTAMP '2024-05-01 00:00:00' AND \"timestamp\" < TIMESTAMP '2024-05-12 00:00:00'"

BATCH_STREAM_RECONCILE_SQL = f"""
SELECT CASE WHEN a > b THEN 'batch_only' ELSE 'stream_only' END AS side,
       "orderId", "itemId", quantity, price, "timestamp"
FROM (SELECT "orderId", "itemId", quantity, price, "timestamp",
             count(*) FILTER (WHERE s = 'b') AS a, count(*) FILTER (WHERE s = 's') AS b
      FROM (SELECT "orderId", "itemId", quantity, price, date_trunc('second', "timestamp") AS "timestamp", 'b' AS s
            FROM ({VALID_ORDERS_SQL})
            UNION ALL
            SELECT "orderId", "itemId", quantity, price, date_trunc('second', "timestamp"), 's'
            FROM ({GOOD_MESSAGES_SQL}) WHERE {_PERIOD})
      GROUP BY ALL), LATERAL (SELECT unnest(range(abs(a - b))))
WHERE a <> b
"""

BATCH_VS_STREAM_COUNTS_SQL = f"""
SELECT "itemId", "startTime", CAST(coalesce(x.count, 0) AS INTEGER) AS batch_count,
       CAST(coalesce(y.count, 0) AS INTEGER) AS stream_count
FROM ({HOURLY_ITEM_COUNTS_SQL}) x
FULL OUTER JOIN (SELECT "itemId", time_bucket(INTERVAL 1 HOUR, "timestamp") AS "startTime", count(*) AS count
                 FROM ({RETRY_FREE_MESSAGES_SQL}) WHERE {_PERIOD} GROUP BY ALL) y USING ("itemId", "startTime")
WHERE coalesce(x.count, 0) <> coalesce(y.count, 0)
"""

DUPLICATE_WINDOWS_SQL = """
SELECT "itemId", "startTime", "endTime", count(*) AS rows, min(count) AS min_count, max(count) AS max_count
FROM stored_window_counts GROUP BY ALL HAVING count(*) > 1
"""

LATEST_WINDOWS_SQL = """
SELECT id, "itemId", count, "startTime", "endTime" FROM stored_window_counts
QUALIFY row_number() OVER (PARTITION BY "itemId", "startTime", "endTime" ORDER BY id DESC) = 1
"""

WINDOW_AUDIT_SQL = f"""
SELECT w."itemId", w."startTime", w."endTime", w.count AS stored_count,
       CAST((SELECT count(*) FROM ({COUNTED_MESSAGES_SQL}) m
             WHERE m."itemId" = w."itemId" AND m."timestamp" >= w."startTime" AND m."timestamp" < w."endTime") AS INTEGER)
       AS recomputed_count
FROM ({LATEST_WINDOWS_SQL}) w
WHERE w."startTime" >= TIMESTAMP '2024-05-01 00:00:00'
  AND (w.count IS NULL OR w.count <> recomputed_count)
"""

BACKFILLED_WINDOWS_SQL = """
SELECT (SELECT coalesce(max(id), 0) FROM stored_window_counts) + row_number() OVER (ORDER BY "startTime", "itemId") AS id,
       "itemId", count, "startTime", "endTime"
FROM (SELECT "itemId", CAST(count(*) AS INTEGER) AS count, time_bucket(INTERVAL 1 HOUR, "timestamp") AS "startTime",
             time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS "endTime"
      FROM stored_orders WHERE "timestamp" IS NOT NULL GROUP BY ALL) c
WHERE NOT EXISTS (SELECT 1 FROM stored_window_counts w
                  WHERE w."itemId" = c."itemId" AND w."startTime" = c."startTime" AND w."endTime" = c."endTime")
"""

DISTINCT_ORDERS_PER_ITEM_SQL = f"""
SELECT "itemId", CAST(count(DISTINCT "orderId") AS DOUBLE) AS orders FROM ({GOOD_MESSAGES_SQL}) GROUP BY "itemId"
"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT reason, topic, "partition", CAST(timezone('UTC', time_bucket(INTERVAL 1 HOUR, produced)) AS TIMESTAMP) AS hour,
       count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset
FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NOT NULL GROUP BY ALL
"""

CONSUMER_LAG_SQL = """
WITH positions AS (
    SELECT job, topic, "partition", arg_max(next_offset, (committed_at, commit_id)) AS committed_offset
    FROM stream_commits WHERE next_offset IS NOT NULL GROUP BY ALL),
ranges AS (
    SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS latest_offset FROM order_messages GROUP BY ALL)
SELECT job, topic, "partition", committed_offset, latest_offset, latest_offset + 1 - coalesce(committed_offset, first_offset) AS lag,
       (SELECT min("timestamp") FROM order_messages m
        WHERE m.topic = r.topic AND m."partition" = r."partition" AND m."offset" >= coalesce(committed_offset, first_offset)) AS oldest_unread
FROM (SELECT DISTINCT job, topic FROM stream_commits) JOIN ranges r USING (topic) LEFT JOIN positions USING (job, topic, "partition")
"""

ARCHIVED_MESSAGES_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM order_messages
"""

# Of each order, item and second, the source with more rows.
MERGED_ORDERS_SQL = rf"""
SELECT (SELECT coalesce(max(id), 0) FROM stored_orders)
       + row_number() OVER (ORDER BY "timestamp" NULLS FIRST, "orderId" NULLS FIRST, "itemId" NULLS FIRST,
                                     quantity NULLS FIRST, price NULLS FIRST) AS id,
       "orderId", "itemId", quantity, price, "timestamp"
FROM (SELECT *, sum(vote) OVER (PARTITION BY "orderId", upper(regexp_replace("itemId", '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
                                             date_trunc('second', "timestamp")) AS votes
      FROM (SELECT 1 AS vote, * FROM ({VALID_ORDERS_SQL})
            UNION ALL SELECT -1, "orderId", "itemId", quantity, price, "timestamp" FROM ({RETRY_FREE_MESSAGES_SQL})))
WHERE (votes >= 0) = (vote > 0)
"""

REPAIRED_ITEM_IDS_SQL = f"""
SELECT id, "orderId", coalesce(best, "itemId") AS "itemId", quantity, price, "timestamp"
FROM stored_orders LEFT JOIN (
    SELECT DISTINCT "itemId", first_value("itemId") OVER (PARTITION BY normalized ORDER BY total DESC, "itemId") AS best
    FROM (SELECT normalized, "itemId", sum(rows) AS total FROM ({ITEM_ID_VARIANTS_SQL}) GROUP BY ALL)) USING ("itemId")
"""

# Unread messages of each job; the topic holds those of the last 168 hours.
UNREAD_MESSAGES_SQL = f"""
SELECT job, topic, m."partition", m."offset", key, value, "timestamp",
       CASE WHEN "timestamp" >= (SELECT max("timestamp") FROM order_messages) - INTERVAL 168 HOUR THEN 'topic' ELSE 'archive' END AS source
FROM order_messages m JOIN ({CONSUMER_LAG_SQL}) l USING (topic, "partition")
WHERE committed_offset IS NULL OR m."offset" >= committed_offset
"""

# Rejected messages of which every failing field has a clear meaning.
REPAIRED_MESSAGES_SQL = rf"""
WITH rejected AS (SELECT DISTINCT ON (key, value) *, TRY(decode(value)) AS body FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NOT NULL AND reason <> 'malformed'),
fields AS (
    SELECT *, json_type(body, '$.quantity') AS tq, json_extract_string(body, '$.quantity') AS vq,
           json_type(body, '$.price') AS tp, json_extract_string(body, '$.price') AS vp,
           json_type(body, '$.timestamp') AS tt, json_extract_string(body, '$.timestamp') AS vt FROM rejected),
meant AS (
    SELECT coalesce("orderId", TRY(decode(key))) AS o, "itemId" AS i,
           coalesce(quantity, CASE WHEN tq = 'VARCHAR' AND regexp_full_match(vq, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(vq) AS INTEGER)
                                   WHEN tq = 'DOUBLE' AND TRY_CAST(vq AS DOUBLE) % 1 = 0 THEN TRY_CAST(TRY_CAST(vq AS DOUBLE) AS INTEGER) END) AS q,
           coalesce(price, CASE WHEN tp = 'VARCHAR' AND regexp_full_match(vp, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(vp) AS INTEGER)
                                WHEN tp = 'DOUBLE' AND TRY_CAST(vp AS DOUBLE) % 1 = 0 THEN TRY_CAST(TRY_CAST(vp AS DOUBLE) AS INTEGER) END) AS p,
           coalesce("timestamp", CASE WHEN tt IN ('BIGINT', 'UBIGINT') AND vt::HUGEINT BETWEEN 0 AND 253402300799999
                                      THEN make_timestamp(vt::BIGINT * 1000) END) AS t,
           tq, tp, tt FROM fields)
SELECT (SELECT coalesce(max(id), 0) FROM stored_orders)
       + row_number() OVER (ORDER BY t NULLS FIRST, o NULLS FIRST, i NULLS FIRST, q NULLS FIRST, p NULLS FIRST) AS id,
       o AS "orderId", i AS "itemId", q AS quantity, p AS price, t AS "timestamp"
FROM meant
WHERE o IS NOT NULL AND i IS NOT NULL AND (q IS NOT NULL OR coalesce(tq, 'NULL') = 'NULL')
  AND (p IS NOT NULL OR coalesce(tp, 'NULL') = 'NULL') AND (t IS NOT NULL OR coalesce(tt, 'NULL') = 'NULL')
"""
