-- Reward of each delivery of the delivery fact.
SELECT order_id, CAST(courier_id AS BIGINT) AS courier_id, rate, order_sum,
       CAST(ROUND(reward_exact, 2) AS DECIMAL(14,2)) AS reward
FROM delivery_rewards
