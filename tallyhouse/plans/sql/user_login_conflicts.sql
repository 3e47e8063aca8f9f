-- Logins held by several users and the user that wins.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) AS rn
                               FROM user_docs) WHERE rn = 1)
SELECT login, CAST(count(DISTINCT _id) AS BIGINT) AS users, list_sort(list(DISTINCT _id)) AS user_ids,
       arg_max(_id, (update_ts, _id)) FILTER (WHERE name IS NOT NULL) AS winner
FROM latest GROUP BY login HAVING count(DISTINCT _id) > 1
