-- Deliveries whose first row arrives after a cursor-only load has passed their order time.
WITH c AS (SELECT cursor_value AS c FROM cursor_of WHERE cursor_name = 'delivery'),
polls AS (SELECT fetched_at, max(order_ts) AS poll_max FROM feed_typed GROUP BY fetched_at),
seen AS (SELECT fetched_at, max(poll_max) OVER (ORDER BY fetched_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before
         FROM polls),
first_rows AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY fetched_at NULLS FIRST, order_ts NULLS FIRST,
                   delivery_id NULLS FIRST, courier_id NULLS FIRST, address NULLS FIRST, delivery_ts NULLS FIRST,
                   rate NULLS FIRST, "sum" NULLS FIRST, tip_sum NULLS FIRST) AS rn FROM feed_typed) WHERE rn = 1)
SELECT f.order_id, f.order_ts, f.fetched_at, greatest((SELECT c FROM c), COALESCE(s.seen_before, (SELECT c FROM c))) AS cursor_at_fetch
FROM first_rows f JOIN seen s USING (fetched_at)
WHERE f.order_ts IS NOT NULL AND f.order_ts > (SELECT c FROM c)
  AND f.order_ts <= greatest((SELECT c FROM c), COALESCE(s.seen_before, (SELECT c FROM c)))
