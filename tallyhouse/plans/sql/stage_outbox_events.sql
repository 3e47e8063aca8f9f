-- Outbox rows copied into an empty staging table.
SELECT CAST(id AS BIGINT) AS id, event_ts, event_type, event_value FROM bonus_events WHERE id > -1
