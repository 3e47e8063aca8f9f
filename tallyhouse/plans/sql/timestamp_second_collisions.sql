-- Seconds shared by several order or delivery events.
SELECT ts, CAST(special_mark AS INTEGER) AS special_mark, CAST(count(*) AS BIGINT) AS events
FROM time_events WHERE year(ts) BETWEEN 2022 AND 2499
GROUP BY ts, special_mark HAVING count(*) > 1
