-- Deliveries without orders, deliveries of unclosed orders, closed orders never delivered.
WITH o AS (SELECT _id AS order_key, final_status FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) AS rn FROM order_docs) WHERE rn = 1),
d AS (SELECT DISTINCT order_id AS order_key FROM delivery_feed)
SELECT d.order_key, 'delivery_without_order' AS issue, CAST(NULL AS VARCHAR) AS final_status
FROM d WHERE d.order_key NOT IN (SELECT order_key FROM o)
UNION ALL
SELECT o.order_key, 'delivery_for_unclosed_order', o.final_status
FROM o JOIN d USING (order_key) WHERE o.final_status IS DISTINCT FROM 'CLOSED'
UNION ALL
SELECT o.order_key, 'closed_order_without_delivery', o.final_status
FROM o WHERE o.final_status = 'CLOSED' AND o.order_key NOT IN (SELECT order_key FROM d)
