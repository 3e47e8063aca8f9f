-- Cursor values after one staging run.
SELECT n.cursor_name,
       COALESCE(CASE n.cursor_name
                    WHEN 'ordersystem_orders' THEN (SELECT max(update_ts) FROM stg_orders)
                    WHEN 'ordersystem_users' THEN (SELECT max(update_ts) FROM stg_users)
                    WHEN 'ordersystem_restaurants' THEN (SELECT max(update_ts) FROM stg_restaurants)
                    WHEN 'delivery' THEN (SELECT max(order_ts) FROM stg_delivery) END,
                n.cursor_value) AS cursor_value
FROM cursor_of n
