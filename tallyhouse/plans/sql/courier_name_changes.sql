-- Couriers whose name changed between snapshots.
WITH named AS (SELECT * FROM courier_feed WHERE name IS NOT NULL),
s AS (SELECT _id AS courier_id,
             arg_min(name, (fetched_at, name)) AS first_name, arg_max(name, (fetched_at, name)) AS last_name,
             CAST(count(DISTINCT name) AS BIGINT) AS names
      FROM named GROUP BY _id HAVING count(DISTINCT name) > 1)
SELECT s.courier_id, s.first_name, s.last_name, s.names, min(n.fetched_at) AS changed_at
FROM s JOIN named n ON n._id = s.courier_id AND n.name <> s.first_name
GROUP BY ALL
