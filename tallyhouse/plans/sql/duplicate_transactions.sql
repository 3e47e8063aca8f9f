-- Orders whose bonus transaction was posted more than once.
SELECT order_key, CAST(count(*) AS BIGINT) AS events, list_sort(list(CAST(event_id AS BIGINT))) AS event_ids,
       count(DISTINCT event_value) = 1 AS identical
FROM bonus_tx_readable WHERE order_key IS NOT NULL
GROUP BY order_key HAVING count(*) > 1
