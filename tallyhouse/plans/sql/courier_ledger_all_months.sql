-- Courier ledger per courier and calendar month of delivery.
SELECT * FROM ledger_rows
