-- Bonus activity per payload user.
SELECT t.user_key AS user_id, CAST(t.transactions AS BIGINT) AS transactions, CAST(t.lines AS BIGINT) AS lines,
       CAST(COALESCE(l.total, 0) AS DECIMAL(14,2)) AS total_sum,
       CAST(COALESCE(l.paid, 0) AS DECIMAL(14,2)) AS bonus_payment_sum,
       CAST(COALESCE(l.granted, 0) AS DECIMAL(14,2)) AS bonus_grant_sum
FROM (SELECT user_key, count(*) AS transactions, sum(COALESCE(len(pays), 0)) AS lines
      FROM bonus_tx_readable GROUP BY user_key) t
LEFT JOIN (SELECT user_key, sum(ROUND(ROUND(quantity * price, 6), 2)) AS total, sum(ROUND(bonus_payment, 2)) AS paid,
                  sum(ROUND(bonus_grant, 2)) AS granted
           FROM payment_flat GROUP BY user_key) l
ON l.user_key IS NOT DISTINCT FROM t.user_key
