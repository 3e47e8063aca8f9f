-- Delivery durations per courier and calendar month of delivery, over staged deliveries.
SELECT courier_id AS courier_key, CAST(year(delivery_ts) AS INTEGER) AS delivery_year,
       CAST(month(delivery_ts) AS INTEGER) AS delivery_month, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(ROUND(CAST(sum(date_diff('microsecond', order_ts, delivery_ts)) AS DECIMAL(38,0))
                  / CAST(60000000 * count(*) AS DECIMAL(38,0)), 2) AS DECIMAL(14,2)) AS avg_minutes,
       CAST(ROUND(CAST(max(date_diff('microsecond', order_ts, delivery_ts)) AS DECIMAL(38,0)) / 60000000, 2)
            AS DECIMAL(14,2)) AS max_minutes,
       CAST(count(*) FILTER (WHERE date_diff('microsecond', order_ts, delivery_ts) > 3600000000) AS BIGINT) AS over_hour
FROM stg_delivery
GROUP BY 1, 2, 3
