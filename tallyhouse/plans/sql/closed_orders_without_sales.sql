-- Closed orders that produce no sale line.
WITH o AS (SELECT _id AS order_key, restaurant.id AS restaurant_key, final_status
           FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) AS rn FROM order_docs)
           WHERE rn = 1),
t AS (SELECT order_key, max(COALESCE(len(pays), 0) > 0) AS has_lines FROM bonus_tx_readable GROUP BY order_key)
SELECT o.order_key, o.restaurant_key, CASE WHEN t.has_lines IS NULL THEN 'no_event' ELSE 'no_lines' END AS reason
FROM o LEFT JOIN t USING (order_key)
WHERE o.final_status = 'CLOSED' AND (t.has_lines IS NULL OR NOT t.has_lines)
