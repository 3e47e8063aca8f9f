-- Restaurant settlement per restaurant and order day over all closed orders.
SELECT CAST(l.restaurant_id AS BIGINT) AS restaurant_id, r.restaurant_name, l.order_day AS settlement_date,
       CAST(count(*) AS INTEGER) AS orders_count,
       CAST(ROUND(sum(l.total_sum), 2) AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(ROUND(sum(l.bonus_payment), 2) AS DECIMAL(14,2)) AS orders_bonus_payment_sum,
       CAST(ROUND(sum(l.bonus_grant), 2) AS DECIMAL(14,2)) AS orders_bonus_granted_sum,
       CAST(ROUND(sum(l.total_sum) * 0.25, 2) AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(ROUND(sum(l.total_sum) - sum(l.bonus_payment) - sum(l.total_sum) * 0.25, 2) AS DECIMAL(14,2))
           AS restaurant_reward_sum
FROM settlement_lines l JOIN dm_restaurants r ON r.id = l.restaurant_id
GROUP BY l.restaurant_id, r.restaurant_name, l.order_day
