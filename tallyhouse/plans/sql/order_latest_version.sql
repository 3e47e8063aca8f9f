-- Latest version of each order and its number of distinct versions.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) AS rn
                               FROM order_docs) WHERE rn = 1),
counts AS (SELECT _id, count(DISTINCT update_ts) AS versions FROM order_docs GROUP BY _id)
SELECT l._id AS order_key, l.update_ts, l.final_status, CAST(c.versions AS INTEGER) AS versions,
       CAST(len(l.statuses) AS INTEGER) AS status_count
FROM latest l JOIN counts c USING (_id)
