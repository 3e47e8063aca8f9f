-- Order-level fields of each distinct order version.
SELECT _id AS order_key, update_ts, restaurant.id AS restaurant_key, "user".id AS user_key,
       CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
            THEN TRY_CAST("date" AS TIMESTAMP) END AS order_ts,
       final_status, CAST(len(order_items) AS INTEGER) AS item_count,
       CAST(COALESCE(list_sum(list_transform(order_items, lambda x: COALESCE(x.quantity, 0))), 0) AS BIGINT) AS quantity_total,
       bonus_payment, payment, CAST(len(statuses) AS INTEGER) AS status_count
FROM (SELECT DISTINCT ON (_id, update_ts) * FROM order_docs)
