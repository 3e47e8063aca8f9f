-- Distinct status pairs of each order, in time order.
SELECT order_key, CAST(row_number() OVER w AS INTEGER) AS seq, status, dttm, lead(dttm) OVER w AS next_dttm
FROM (SELECT DISTINCT _id AS order_key, s.status AS status, s.dttm AS dttm
      FROM (SELECT _id, unnest(statuses) AS s FROM order_docs) WHERE s IS NOT NULL)
WINDOW w AS (PARTITION BY order_key ORDER BY dttm ASC NULLS FIRST, status ASC NULLS FIRST)
