-- Sales fact.
SELECT CAST(event_id AS BIGINT) AS event_id, CAST(pos AS INTEGER) AS pos, CAST(id AS BIGINT) AS id,
       CAST(product_id AS BIGINT) AS product_id, CAST(order_id AS BIGINT) AS order_id, CAST("count" AS INTEGER) AS "count",
       price, total_sum, bonus_payment, bonus_grant
FROM fct_product_sales
