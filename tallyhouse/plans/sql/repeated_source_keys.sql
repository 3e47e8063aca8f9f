-- Keys that occur more than once in the raw sources.
SELECT 'order_docs' AS table_name, _id || '|' || strftime(update_ts, '%Y-%m-%d %H:%M:%S.%f') AS key_value,
       CAST(count(*) AS BIGINT) AS "rows" FROM order_docs GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'restaurant_docs', _id || '|' || strftime(update_ts, '%Y-%m-%d %H:%M:%S.%f'), count(*)
FROM restaurant_docs GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'user_docs', _id || '|' || strftime(update_ts, '%Y-%m-%d %H:%M:%S.%f'), count(*)
FROM user_docs GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'courier_feed', _id || '|' || strftime(fetched_at, '%Y-%m-%d %H:%M:%S.%f'), count(*)
FROM courier_feed GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'delivery_feed', order_id, count(*) FROM delivery_feed GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'bonus_users', order_user_id, count(*) FROM bonus_users GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'user_login', login, count(*)
FROM (SELECT _id, arg_max(login, update_ts) AS login FROM user_docs GROUP BY _id)
GROUP BY 2 HAVING count(*) > 1
