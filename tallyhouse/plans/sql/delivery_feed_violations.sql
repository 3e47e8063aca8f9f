-- Feed rows breaking a row rule, with the sorted rule names.
SELECT order_id, delivery_id, fetched_at, violations FROM (
    SELECT order_id, delivery_id, fetched_at,
           list_sort(list_filter([
               CASE WHEN order_ts IS NULL THEN 'order_ts_unparsable' END,
               CASE WHEN delivery_ts IS NULL THEN 'delivery_ts_unparsable' END,
               CASE WHEN delivery_id IS NULL THEN 'delivery_id_null' END,
               CASE WHEN courier_id IS NULL THEN 'courier_id_null' END,
               CASE WHEN address IS NULL THEN 'address_null' END,
               CASE WHEN rate IS NULL THEN 'rate_null' END,
               CASE WHEN year(order_ts) NOT BETWEEN 2022 AND 2499 OR year(delivery_ts) NOT BETWEEN 2022 AND 2499
                    THEN 'year_range' END], lambda x: x IS NOT NULL)) AS violations
    FROM feed_typed)
WHERE len(violations) > 0
