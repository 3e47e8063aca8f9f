-- Staging and model of the warehouse restated in DuckDB SQL, as common table
-- expressions over the raw source tables. Each query's own file selects from these.
cursor_values AS (
    SELECT workflow_settings AS cursor_name,
           COALESCE(CASE WHEN regexp_full_match(workflow_key, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                         THEN TRY_CAST(workflow_key AS TIMESTAMP) END,
                    TIMESTAMP '2022-01-01 00:00:00') AS cursor_value
    FROM etl_cursors
),
cursor_of AS (
    SELECT n.cursor_name, COALESCE(max(c.cursor_value), TIMESTAMP '2022-01-01 00:00:00') AS cursor_value
    FROM (VALUES ('ordersystem_orders'), ('ordersystem_users'), ('ordersystem_restaurants'), ('delivery')) n(cursor_name)
    LEFT JOIN cursor_values c USING (cursor_name)
    GROUP BY n.cursor_name
),
feed_typed AS (
    SELECT order_id,
           CASE WHEN regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST(order_ts AS TIMESTAMP) END AS order_ts,
           delivery_id, courier_id, address,
           CASE WHEN regexp_full_match(delivery_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST(delivery_ts AS TIMESTAMP) END AS delivery_ts,
           rate, "sum", tip_sum, fetched_at,
           order_ts AS order_ts_text, delivery_ts AS delivery_ts_text
    FROM delivery_feed
),
delivery_input AS (
    SELECT * FROM feed_typed
    WHERE order_ts > (SELECT cursor_value FROM cursor_of WHERE cursor_name = 'delivery')
),
delivery_accepted AS (
    SELECT * FROM delivery_input
    WHERE delivery_ts IS NOT NULL AND delivery_id IS NOT NULL AND courier_id IS NOT NULL
      AND address IS NOT NULL AND rate IS NOT NULL
),
stg_delivery AS (
    SELECT order_id, order_ts, delivery_id, courier_id, address, delivery_ts, rate, "sum", tip_sum, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY fetched_at NULLS FIRST, order_ts NULLS FIRST,
                 delivery_id NULLS FIRST, courier_id NULLS FIRST, address NULLS FIRST, delivery_ts NULLS FIRST,
                 rate NULLS FIRST, "sum" NULLS FIRST, tip_sum NULLS FIRST) AS rn
          FROM delivery_accepted)
    WHERE rn = 1
),
stg_couriers AS (
    SELECT courier_id, courier_name
    FROM (SELECT _id AS courier_id, name AS courier_name,
                 row_number() OVER (PARTITION BY _id ORDER BY fetched_at, name) AS rn
          FROM courier_feed WHERE name IS NOT NULL)
    WHERE rn = 1
),
stg_orders AS (
    SELECT * EXCLUDE (rn)
    FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) AS rn
          FROM order_docs
          WHERE update_ts > (SELECT cursor_value FROM cursor_of WHERE cursor_name = 'ordersystem_orders'))
    WHERE rn = 1
),
stg_restaurants AS (
    SELECT * EXCLUDE (rn)
    FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) AS rn
          FROM restaurant_docs
          WHERE update_ts > (SELECT cursor_value FROM cursor_of WHERE cursor_name = 'ordersystem_restaurants'))
    WHERE rn = 1
),
stg_users AS (
    SELECT * EXCLUDE (rn)
    FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) AS rn
          FROM user_docs
          WHERE update_ts > (SELECT cursor_value FROM cursor_of WHERE cursor_name = 'ordersystem_users'))
    WHERE rn = 1
),
dm_restaurants AS (
    SELECT row_number() OVER (ORDER BY _id) AS id, _id AS restaurant_id, name AS restaurant_name,
           update_ts AS active_from, TIMESTAMP '2099-12-31 00:00:00' AS active_to
    FROM stg_restaurants WHERE name IS NOT NULL
),
order_times AS (
    SELECT _id, update_ts,
           CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST("date" AS TIMESTAMP) END AS order_ts
    FROM stg_orders
),
time_events AS (
    SELECT date_trunc('second', update_ts) AS ts, 0 AS special_mark FROM order_times
    UNION ALL
    SELECT date_trunc('second', order_ts), 0 FROM order_times WHERE order_ts IS NOT NULL
    UNION ALL
    SELECT date_trunc('second', delivery_ts), 1 FROM stg_delivery
),
dm_timestamps AS (
    SELECT row_number() OVER (ORDER BY ts, special_mark) AS id, ts,
           CAST(year(ts) AS SMALLINT) AS "year", CAST(month(ts) AS SMALLINT) AS "month",
           CAST(day(ts) AS SMALLINT) AS "day", strftime(ts, '%H:%M:%S') AS "time", CAST(ts AS DATE) AS "date",
           special_mark
    FROM (SELECT DISTINCT ts, special_mark FROM time_events WHERE year(ts) BETWEEN 2022 AND 2499)
),
dm_users AS (
    SELECT row_number() OVER (ORDER BY login) AS id, _id AS user_id, name AS user_name, login AS user_login
    FROM (SELECT *, row_number() OVER (PARTITION BY login ORDER BY update_ts DESC, _id DESC) AS wn
          FROM stg_users WHERE name IS NOT NULL AND login IS NOT NULL)
    WHERE wn = 1
),
dm_couriers AS (
    SELECT row_number() OVER (ORDER BY courier_id) AS id, courier_id, courier_name FROM stg_couriers
),
restaurant_versions AS (
    SELECT DISTINCT ON (_id, update_ts) * FROM restaurant_docs
),
menu_items AS (
    SELECT _id AS restaurant_id, name AS restaurant_name, update_ts,
           unnest(range(len(menu))) AS pos, unnest(menu) AS item
    FROM restaurant_versions
),
menu_flat AS (
    SELECT restaurant_id, restaurant_name, update_ts, CAST(pos AS INTEGER) AS pos, item._id AS product_id,
           item.name AS product_name, item.price AS price
    FROM menu_items
),
product_listings AS (
    SELECT * EXCLUDE (ln)
    FROM (SELECT m.*, row_number() OVER (PARTITION BY m.restaurant_id, m.update_ts, m.product_id ORDER BY m.pos) AS ln
          FROM menu_flat m
          WHERE m.restaurant_id IN (SELECT restaurant_id FROM dm_restaurants)
            AND m.price IS NOT NULL AND m.price >= 0 AND m.price <= 999000000.99
            AND m.product_id IS NOT NULL AND m.product_name IS NOT NULL)
    WHERE ln = 1
),
dm_products AS (
    SELECT row_number() OVER (ORDER BY l.product_id, l.update_ts) AS id, r.id AS restaurant_id, l.product_id,
           l.product_name, l.price AS product_price, l.update_ts AS active_from,
           COALESCE(lead(l.update_ts) OVER (PARTITION BY l.product_id ORDER BY l.update_ts),
                    TIMESTAMP '2099-12-31 00:00:00') AS active_to
    FROM product_listings l JOIN dm_restaurants r ON r.restaurant_id = l.restaurant_id
),
order_candidates AS (
    SELECT o._id AS order_key, o.restaurant.id AS restaurant_key, o."user".id AS user_key, o.final_status, t.order_ts
    FROM stg_orders o JOIN order_times t USING (_id)
    WHERE t.order_ts IS NOT NULL AND o.final_status IS NOT NULL AND o.restaurant.id IS NOT NULL
),
dm_orders AS (
    SELECT row_number() OVER (ORDER BY c.order_key) AS id, c.order_key, u.id AS user_id, r.id AS restaurant_id,
           t.id AS timestamp_id, c.final_status AS order_status
    FROM order_candidates c
    JOIN dm_users u ON u.user_id = c.user_key
    JOIN dm_restaurants r ON r.restaurant_id = c.restaurant_key
    JOIN dm_timestamps t ON t.special_mark = 0 AND t.ts = date_trunc('second', c.order_ts)
),
dm_delivery AS (
    SELECT row_number() OVER (ORDER BY d.order_id) AS id, d.order_id, d.delivery_id, c.id AS courier_id, d.address,
           t.id AS delivery_ts_id, CAST(d.rate AS DOUBLE) AS rate, d."sum" AS order_sum, d.tip_sum
    FROM stg_delivery d
    JOIN dm_couriers c ON c.courier_id = d.courier_id
    JOIN dm_timestamps t ON t.special_mark = 1 AND t.ts = date_trunc('second', d.delivery_ts)
),
bonus_tx AS (
    SELECT id AS event_id, event_value, json_valid(event_value) AS readable
    FROM bonus_events WHERE event_type = 'bonus_transaction'
),
bonus_tx_readable AS (
    SELECT event_id, event_value,
           json_extract_string(event_value, '$.user_id') AS user_key,
           json_extract_string(event_value, '$.order_id') AS order_key,
           json_extract_string(event_value, '$.order_date') AS order_date_text,
           CAST(json_extract(event_value, '$.product_payments') AS JSON[]) AS pays
    FROM bonus_tx WHERE readable
),
payment_lines AS (
    SELECT event_id, user_key, order_key,
           CASE WHEN regexp_full_match(order_date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_CAST(order_date_text AS TIMESTAMP) END AS order_date,
           CAST(unnest(range(len(pays))) AS INTEGER) AS pos, unnest(pays) AS p
    FROM bonus_tx_readable
),
payment_flat AS (
    SELECT event_id, pos, user_key, order_key, order_date,
           json_extract_string(p, '$.product_id') AS product_id,
           json_extract_string(p, '$.product_name') AS product_name,
           CAST(json_extract_string(p, '$.quantity') AS INTEGER) AS quantity,
           CAST(ROUND(CAST(json_extract_string(p, '$.price') AS DECIMAL(38,18)), 6) AS DECIMAL(14,6)) AS price,
           CAST(ROUND(CAST(json_extract_string(p, '$.product_cost') AS DECIMAL(38,18)), 6) AS DECIMAL(14,6)) AS product_cost,
           CAST(ROUND(CAST(json_extract_string(p, '$.bonus_payment') AS DECIMAL(38,18)), 6) AS DECIMAL(14,6)) AS bonus_payment,
           CAST(ROUND(CAST(json_extract_string(p, '$.bonus_grant') AS DECIMAL(38,18)), 6) AS DECIMAL(14,6)) AS bonus_grant
    FROM payment_lines
),
sale_measures AS (
    SELECT event_id, pos, order_key, order_date, product_id, quantity AS "count",
           CAST(ROUND(price, 2) AS DECIMAL(14,2)) AS price,
           CAST(ROUND(ROUND(quantity * price, 6), 2) AS DECIMAL(14,2)) AS total_sum,
           CAST(ROUND(bonus_payment, 2) AS DECIMAL(14,2)) AS bonus_payment,
           CAST(ROUND(bonus_grant, 2) AS DECIMAL(14,2)) AS bonus_grant
    FROM payment_flat
    WHERE order_date > TIMESTAMP '2022-01-01 00:00:00'
),
sale_accepted AS (
    SELECT * FROM sale_measures
    WHERE "count" >= 0 AND price >= 0 AND total_sum >= 0 AND bonus_payment >= 0 AND bonus_grant >= 0
),
product_versions AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY product_id ORDER BY active_from) > 1 THEN active_from END AS valid_from
    FROM dm_products
),
fct_product_sales AS (
    SELECT s.event_id, s.pos, row_number() OVER (ORDER BY s.event_id, s.pos) AS id, p.id AS product_id,
           o.id AS order_id, s."count", s.price, s.total_sum, s.bonus_payment, s.bonus_grant
    FROM sale_accepted s
    JOIN product_versions p ON p.product_id = s.product_id
         AND (p.valid_from IS NULL OR p.valid_from <= s.order_date) AND s.order_date < p.active_to
    JOIN dm_orders o ON o.order_key = s.order_key
),
delivery_rewards AS (
    SELECT d.*, t.ts,
           CASE WHEN d.rate < 4 AND d.order_sum * 0.05 > 100 THEN d.order_sum * 0.05
                WHEN d.rate < 4 AND d.order_sum * 0.05 < 100 THEN 100
                WHEN d.rate < 4.5 AND d.order_sum * 0.07 > 150 THEN d.order_sum * 0.07
                WHEN d.rate < 4.5 AND d.order_sum * 0.07 < 150 THEN 150
                WHEN d.rate < 4.9 AND d.order_sum * 0.08 > 175 THEN d.order_sum * 0.08
                WHEN d.rate < 4.9 AND d.order_sum * 0.08 < 175 THEN 175
                WHEN d.rate >= 4.9 AND d.order_sum * 0.10 > 200 THEN d.order_sum * 0.10
                ELSE 200 END AS reward_exact
    FROM dm_delivery d JOIN dm_timestamps t ON t.id = d.delivery_ts_id
),
ledger_all AS (
    SELECT r.courier_id, c.courier_name, CAST(year(r.ts) AS INTEGER) AS settlement_year,
           CAST(month(r.ts) AS INTEGER) AS settlement_month, count(*) AS n,
           COALESCE(sum(r.order_sum), 0) AS total, CAST(sum(r.rate) AS BIGINT) AS rate_total, count(r.rate) AS rate_n,
           COALESCE(sum(r.reward_exact), 0) AS reward_total, COALESCE(sum(r.tip_sum), 0) AS tips
    FROM delivery_rewards r JOIN dm_couriers c ON c.id = r.courier_id
    GROUP BY ALL
),
ledger_rows AS (
    SELECT CAST(courier_id AS BIGINT) AS courier_id, courier_name, settlement_year, settlement_month,
           CAST(n AS INTEGER) AS orders_count,
           CAST(ROUND(total, 2) AS DECIMAL(14,2)) AS orders_total_sum,
           CAST(CAST(sign(rate_total) * ((abs(rate_total) * 200 + rate_n) // (2 * rate_n)) AS DECIMAL(18,0)) * 0.01
                AS DECIMAL(14,2)) AS rate_avg,
           CAST(ROUND(total * 0.25, 2) AS DECIMAL(14,2)) AS order_processing_fee,
           CAST(ROUND(reward_total, 2) AS DECIMAL(14,2)) AS courier_order_sum,
           CAST(ROUND(tips, 2) AS DECIMAL(14,2)) AS courier_tips_sum,
           CAST(ROUND((reward_total + tips) * 0.95, 2) AS DECIMAL(14,2)) AS courier_reward_sum
    FROM ledger_all
),
closed_orders AS (
    SELECT o.id AS order_id, o.restaurant_id, t.ts, t."date" AS order_day
    FROM dm_orders o JOIN dm_timestamps t ON t.id = o.timestamp_id
    WHERE o.order_status = 'CLOSED'
),
settlement_lines AS (
    SELECT c.restaurant_id, c.ts, c.order_day, s.total_sum, s.bonus_payment, s.bonus_grant
    FROM closed_orders c JOIN fct_product_sales s ON s.order_id = c.order_id
),
-- Deliveries of both feeds, when each could first be loaded, and the ledger of January to June 2024 twice:
-- as paid on the 10th of the next month, and from all that is known.
late_typed AS (
    SELECT order_id, TRY_CAST(order_ts AS TIMESTAMP) AS order_ts, delivery_id, courier_id, address,
           TRY_CAST(delivery_ts AS TIMESTAMP) AS delivery_ts, rate, "sum", tip_sum, fetched_at
    FROM (SELECT * FROM delivery_feed UNION ALL SELECT * FROM delivery_backlog)
    WHERE regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
      AND regexp_full_match(delivery_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
),
late_first AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY fetched_at, order_ts, delivery_id, courier_id, address,
                                 delivery_ts, rate, "sum" NULLS FIRST, tip_sum NULLS FIRST) AS rn
    FROM late_typed
    WHERE order_ts > (SELECT cursor_value FROM cursor_of WHERE cursor_name = 'delivery') AND delivery_ts IS NOT NULL
      AND delivery_id IS NOT NULL AND courier_id IS NOT NULL AND address IS NOT NULL AND rate IS NOT NULL
),
late_facts AS (
    SELECT d.*, c.courier_name, date_trunc('month', delivery_ts) AS month_start,
           greatest(d.fetched_at, k.listed_at) < date_trunc('month', delivery_ts) + INTERVAL 1 MONTH
               + INTERVAL 9 DAY + INTERVAL 510 MINUTE AS in_time
    FROM late_first d JOIN stg_couriers c USING (courier_id)
    JOIN (SELECT _id AS courier_id, min(fetched_at) AS listed_at FROM courier_feed WHERE name IS NOT NULL GROUP BY _id) k
         USING (courier_id)
    WHERE rn = 1 AND delivery_ts >= TIMESTAMP '2024-01-01' AND delivery_ts < TIMESTAMP '2024-07-01'
),
payroll_sums AS (
    SELECT paid, courier_id AS courier_key, courier_name, CAST(year(month_start) AS INTEGER) AS settlement_year,
           CAST(month(month_start) AS INTEGER) AS settlement_month, count(*) AS n, COALESCE(sum("sum"), 0) AS total,
           sum(rate) AS rate_total, COALESCE(sum(tip_sum), 0) AS tips,
           sum(CASE WHEN rate < 4 AND "sum" * 0.05 > 100 THEN "sum" * 0.05
                    WHEN rate < 4 AND "sum" * 0.05 < 100 THEN 100
                    WHEN rate < 4.5 AND "sum" * 0.07 > 150 THEN "sum" * 0.07
                    WHEN rate < 4.5 AND "sum" * 0.07 < 150 THEN 150
                    WHEN rate < 4.9 AND "sum" * 0.08 > 175 THEN "sum" * 0.08
                    WHEN rate < 4.9 AND "sum" * 0.08 < 175 THEN 175
                    WHEN rate >= 4.9 AND "sum" * 0.10 > 200 THEN "sum" * 0.10 ELSE 200
               END) AS reward_total
    FROM late_facts, (VALUES (true), (false)) v(paid)
    WHERE in_time OR NOT paid
    GROUP BY ALL
),
payroll_rows AS (
    SELECT paid, courier_key, courier_name, settlement_year, settlement_month, CAST(n AS INTEGER) AS orders_count,
           CAST(ROUND(total, 2) AS DECIMAL(14,2)) AS orders_total_sum,
           CAST((abs(rate_total) * 200 + n) // (2 * n) * 0.01 AS DECIMAL(14,2)) AS rate_avg,
           CAST(ROUND(total * 0.25, 2) AS DECIMAL(14,2)) AS order_processing_fee,
           CAST(ROUND(reward_total, 2) AS DECIMAL(14,2)) AS courier_order_sum,
           CAST(ROUND(tips, 2) AS DECIMAL(14,2)) AS courier_tips_sum,
           CAST(ROUND((reward_total + tips) * 0.95, 2) AS DECIMAL(14,2)) AS courier_reward_sum
    FROM payroll_sums
),
order_products AS (
    SELECT DISTINCT _id, restaurant_key, unnest(products) AS product
    FROM (SELECT _id, restaurant.id AS restaurant_key, [i.id FOR i IN order_items IF i.id IS NOT NULL] AS products,
                 row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) AS rn
          FROM order_docs)
    WHERE rn = 1 AND restaurant_key IS NOT NULL
),
balances AS (
    SELECT id, event_ts, event_value ->> 'user_id' AS user_id, CAST(event_value ->> 'balance_after' AS DECIMAL(24,6)) AS balance
    FROM bonus_events WHERE event_type = 'user_balance_change' AND json_valid(event_value)
)
