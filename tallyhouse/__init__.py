"""tallyhouse: an incremental data warehouse for a food-delivery business, on Spark.

Raw inputs (order-system documents, a bonus-system outbox and tables, courier and
delivery feeds) are staged, flattened into dimensions and facts with stable
surrogate keys, checked against data-quality rules, and summarised into two payout
marts: a monthly courier ledger and a restaurant settlement report.

Every operator is a function from DataFrames to DataFrames; reading and writing sit
at the edges (``tallyhouse.sources``, ``tallyhouse.plans.warehouse``), and time is
always an argument.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
