-- Deliveries the feed returned more than once.
SELECT order_id, CAST(count(*) AS BIGINT) AS "rows", min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at,
       CAST(count(DISTINCT (order_ts, delivery_id, courier_id, address, delivery_ts, rate, "sum", tip_sum)) AS BIGINT)
           AS variants
FROM delivery_feed GROUP BY order_id HAVING count(*) > 1
