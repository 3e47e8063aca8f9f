-- Time that orders spend in each status.
SELECT l.restaurant_key, p.status, CAST(year(p.dttm) AS INTEGER) AS status_year, CAST(month(p.dttm) AS INTEGER) AS status_month,
       count(p.us) AS ended, count(*) - count(p.us) AS stuck, quantile_disc(p.us, 0.5) / 1e6 AS median_seconds,
       quantile_disc(p.us, 0.9) / 1e6 AS p90_seconds, max(p.us) / 1e6 AS longest_seconds
FROM (SELECT *, date_sub('microsecond', dttm, lead(dttm) OVER (PARTITION BY _id ORDER BY dttm, status)) AS us
      FROM (SELECT DISTINCT _id, s.status, s.dttm FROM (SELECT _id, unnest(statuses) AS s FROM order_docs)
            WHERE s.status IS NOT NULL AND s.dttm IS NOT NULL)) p
JOIN (SELECT _id, arg_max(restaurant, update_ts).id AS restaurant_key
      FROM (SELECT _id, {'id': restaurant.id} AS restaurant, update_ts FROM order_docs) GROUP BY _id) l USING (_id)
WHERE l.restaurant_key IS NOT NULL AND p.status NOT IN ('CLOSED', 'CANCELLED')
GROUP BY ALL
