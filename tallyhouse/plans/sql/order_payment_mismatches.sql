-- Closed orders whose bonus-transaction lines do not add up to the order's cost.
WITH o AS (SELECT _id, cost FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) AS rn
                                  FROM order_docs) WHERE rn = 1 AND final_status = 'CLOSED'),
t AS (SELECT order_key, count(*) AS transactions FROM bonus_tx_readable GROUP BY order_key),
l AS (SELECT order_key, sum(ROUND(ROUND(quantity * price, 6), 2)) AS sale_total FROM payment_flat GROUP BY order_key)
SELECT t.order_key, o.cost, CAST(COALESCE(l.sale_total, 0) AS DECIMAL(14,2)) AS sale_total,
       CAST(t.transactions AS BIGINT) AS transactions
FROM o JOIN t ON t.order_key = o._id LEFT JOIN l ON l.order_key = t.order_key
WHERE CAST(COALESCE(l.sale_total, 0) AS DECIMAL(14,2)) IS DISTINCT FROM o.cost
