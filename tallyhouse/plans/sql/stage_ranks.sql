-- Ranks accepted by the rank rules.
SELECT CAST(id AS BIGINT) AS id, name, bonus_percent, min_payment_threshold
FROM bonus_ranks WHERE NOT (bonus_percent < 0) AND NOT (length(name) > 2048)
