-- The rank each user has earned by spending, and the one last reported.
SELECT u.user_id, CAST(COALESCE(t.total, 0) AS DECIMAL(14,2)) AS total_sum,
       (SELECT max_by(name, (min_payment_threshold, id)) FROM bonus_ranks
        WHERE bonus_percent >= 0 AND length(name) <= 2048 AND min_payment_threshold <= COALESCE(t.total, 0)) AS earned_rank,
       r.rank_name AS reported_rank
FROM (SELECT DISTINCT order_user_id AS user_id FROM bonus_users) u
LEFT JOIN (SELECT user_key, sum(ROUND(ROUND(quantity * price, 6), 2)) AS total FROM payment_flat GROUP BY user_key) t
     ON t.user_key = u.user_id
LEFT JOIN (SELECT event_value ->> 'user_id' AS user_id, max_by(event_value ->> 'rank_name', id) AS rank_name
           FROM bonus_events WHERE event_type = 'user_rank' AND json_valid(event_value) GROUP BY ALL) r
     ON r.user_id = u.user_id
