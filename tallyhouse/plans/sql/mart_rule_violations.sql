-- Mart rows of both backfills and each rule they break.
WITH s AS (
    SELECT CAST(l.restaurant_id AS BIGINT) AS restaurant_id, r.restaurant_name, l.order_day AS settlement_date,
           count(*) AS orders_count, ROUND(sum(l.total_sum), 2) AS orders_total_sum,
           ROUND(sum(l.bonus_payment), 2) AS orders_bonus_payment_sum, ROUND(sum(l.bonus_grant), 2) AS orders_bonus_granted_sum,
           ROUND(sum(l.total_sum) * 0.25, 2) AS order_processing_fee,
           ROUND(sum(l.total_sum) - sum(l.bonus_payment) - sum(l.total_sum) * 0.25, 2) AS restaurant_reward_sum
    FROM settlement_lines l JOIN dm_restaurants r ON r.id = l.restaurant_id
    GROUP BY l.restaurant_id, r.restaurant_name, l.order_day),
sv AS (
    SELECT 'settlement' AS mart, CAST(restaurant_id AS VARCHAR) || '|' || strftime(settlement_date, '%Y-%m-%d') AS row_key,
           unnest(list_filter([
               CASE WHEN orders_count < 0 THEN 'orders_count_nonnegative' END,
               CASE WHEN orders_total_sum < 0 THEN 'orders_total_sum_nonnegative' END,
               CASE WHEN orders_bonus_payment_sum < 0 THEN 'orders_bonus_payment_sum_nonnegative' END,
               CASE WHEN orders_bonus_granted_sum < 0 THEN 'orders_bonus_granted_sum_nonnegative' END,
               CASE WHEN order_processing_fee < 0 THEN 'order_processing_fee_nonnegative' END,
               CASE WHEN restaurant_reward_sum < 0 THEN 'restaurant_reward_sum_nonnegative' END,
               CASE WHEN year(settlement_date) NOT BETWEEN 2022 AND 2499 THEN 'year_range' END,
               CASE WHEN length(restaurant_name) > 255 THEN 'name_length' END], lambda x: x IS NOT NULL)) AS rule
    FROM s),
lv AS (
    SELECT 'courier_ledger' AS mart,
           CAST(courier_id AS VARCHAR) || '|' || CAST(settlement_year AS VARCHAR) || '|' || CAST(settlement_month AS VARCHAR) AS row_key,
           unnest(list_filter([
               CASE WHEN orders_count < 0 THEN 'orders_count_nonnegative' END,
               CASE WHEN orders_total_sum < 0 THEN 'orders_total_sum_nonnegative' END,
               CASE WHEN rate_avg < 0 THEN 'rate_avg_nonnegative' END,
               CASE WHEN order_processing_fee < 0 THEN 'order_processing_fee_nonnegative' END,
               CASE WHEN courier_order_sum < 0 THEN 'courier_order_sum_nonnegative' END,
               CASE WHEN courier_tips_sum < 0 THEN 'courier_tips_sum_nonnegative' END,
               CASE WHEN courier_reward_sum < 0 THEN 'courier_reward_sum_nonnegative' END,
               CASE WHEN settlement_year NOT BETWEEN 2022 AND 2499 THEN 'year_range' END,
               CASE WHEN settlement_month NOT BETWEEN 1 AND 12 THEN 'month_range' END,
               CASE WHEN length(courier_name) > 255 THEN 'name_length' END], lambda x: x IS NOT NULL)) AS rule
    FROM ledger_rows)
SELECT mart, row_key, rule FROM sv UNION ALL SELECT mart, row_key, rule FROM lv
