-- Totals of each paid month against the delivery facts known by now.
SELECT *, ledger_orders = fact_orders AND ledger_sum = fact_sum AND ledger_tips = fact_tips AS matches
FROM (SELECT settlement_year, settlement_month,
             CAST(COALESCE(sum(orders_count) FILTER (paid), 0) AS BIGINT) AS ledger_orders,
             CAST(COALESCE(sum(orders_count) FILTER (NOT paid), 0) AS BIGINT) AS fact_orders,
             COALESCE(sum(orders_total_sum) FILTER (paid), 0) AS ledger_sum,
             COALESCE(sum(orders_total_sum) FILTER (NOT paid), 0) AS fact_sum,
             COALESCE(sum(courier_tips_sum) FILTER (paid), 0) AS ledger_tips,
             COALESCE(sum(courier_tips_sum) FILTER (NOT paid), 0) AS fact_tips
      FROM payroll_rows GROUP BY settlement_year, settlement_month)
