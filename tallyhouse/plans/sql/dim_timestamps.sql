-- Time dimension.
SELECT CAST(id AS BIGINT) AS id, ts, "year", "month", "day", "time", "date", CAST(special_mark AS INTEGER) AS special_mark
FROM dm_timestamps
