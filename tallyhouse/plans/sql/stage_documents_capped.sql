-- The oldest 1,000 order versions after the cursor, ties on the last time included.
WITH v AS (SELECT DISTINCT _id, update_ts FROM order_docs
           WHERE update_ts > (SELECT cursor_value FROM cursor_of WHERE cursor_name = 'ordersystem_orders')),
t AS (SELECT max(update_ts) AS t FROM (SELECT update_ts FROM v ORDER BY update_ts LIMIT 1000))
SELECT _id AS object_id, update_ts FROM v WHERE update_ts <= (SELECT t FROM t)
