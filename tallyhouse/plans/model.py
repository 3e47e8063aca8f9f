"""The whole warehouse as one chain of DataFrames, for a single run over given sources.

Nothing is written except the checkpoints that pin surrogate ids. Stored,
incremental runs live in :mod:`tallyhouse.plans.jobs`; both use the same
operators, so a single stored run equals this chain.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators import dimensions as dims
from tallyhouse.operators import facts, marts, staging
from tallyhouse.operators.dimensions import Built
from tallyhouse.functions.times import DEFAULT_CURSOR
from tallyhouse.sources.cursors import DELIVERY_CURSOR, cursor_table
from tallyhouse.sources.tables import SourceSet


class WarehouseModel:
    """Staging, model and marts computed from one set of sources and their stored cursors."""

    def __init__(self, sources: SourceSet):
        self.sources = sources

    # -- cursors ---------------------------------------------------------------------
    @cached_property
    def cursors(self) -> DataFrame:
        return cursor_table(self.sources.etl_cursors)

    @cached_property
    def _cursor_values(self) -> dict[str, dt.datetime]:
        # The cursor table is tiny (one row per cursor); read it once.
        rows = self.cursors.groupBy("cursor_name").agg(F.max("cursor_value").alias("v")).collect()
        return {r["cursor_name"]: r["v"] for r in rows}

    def cursor(self, name: str) -> dt.datetime:
        return self._cursor_values.get(name) or DEFAULT_CURSOR

    # -- staging ---------------------------------------------------------------------
    # Latest document versions after each cursor, typed; the staged envelopes wrap them.
    @cached_property
    def latest_orders(self) -> DataFrame:
        return staging.latest_documents(self.sources.order_docs, staging.ORDER_FIELDS,
                                        self.cursor("ordersystem_orders"))

    @cached_property
    def order_heads(self) -> DataFrame:
        """Latest order versions with only the fields the model reads."""
        return staging.latest_documents(self.sources.order_docs, staging.ORDER_HEAD_FIELDS,
                                        self.cursor("ordersystem_orders"))

    @cached_property
    def latest_restaurants(self) -> DataFrame:
        return staging.latest_documents(self.sources.restaurant_docs, staging.RESTAURANT_FIELDS,
                                        self.cursor("ordersystem_restaurants"))

    @cached_property
    def latest_users(self) -> DataFrame:
        return staging.latest_documents(self.sources.user_docs, staging.USER_FIELDS,
                                        self.cursor("ordersystem_users"))

    @property
    def staged_orders(self) -> DataFrame:
        return staging.document_envelope(self.latest_orders, staging.ORDER_FIELDS)

    @property
    def staged_restaurants(self) -> DataFrame:
        return staging.document_envelope(self.latest_restaurants, staging.RESTAURANT_FIELDS)

    @property
    def staged_users(self) -> DataFrame:
        return staging.document_envelope(self.latest_users, staging.USER_FIELDS)

    @cached_property
    def delivery_batch(self) -> staging.StagedBatch:
        return staging.stage_deliveries(self.sources.delivery_feed, self.cursor(DELIVERY_CURSOR))

    @property
    def staged_deliveries(self) -> DataFrame:
        return self.delivery_batch.rows

    @cached_property
    def courier_batch(self) -> staging.StagedBatch:
        return staging.stage_couriers(self.sources.courier_feed)

    @property
    def staged_couriers(self) -> DataFrame:
        return self.courier_batch.rows

    @cached_property
    def staged_events(self) -> DataFrame:
        return staging.stage_outbox(self.sources.bonus_events)

    @cached_property
    def rank_batch(self) -> staging.StagedBatch:
        return staging.stage_ranks(self.sources.bonus_ranks)

    @cached_property
    def staged_bonus_users(self) -> DataFrame:
        return staging.stage_rekeyed_table(self.sources.bonus_users)

    # -- model -----------------------------------------------------------------------
    @cached_property
    def dm_restaurants(self) -> Built:
        return dims.dim_restaurants(self.latest_restaurants)

    @cached_property
    def dm_timestamps(self) -> Built:
        return dims.dim_timestamps(self.order_heads, self.staged_deliveries)

    @cached_property
    def dm_users(self) -> Built:
        return dims.dim_users(self.latest_users)

    @cached_property
    def dm_couriers(self) -> Built:
        return dims.dim_couriers(self.staged_couriers)

    @cached_property
    def dm_products(self) -> Built:
        return dims.dim_products(self.sources.restaurant_docs, self.dm_restaurants.table)

    @cached_property
    def dm_orders(self) -> Built:
        return dims.dim_orders(self.order_heads, self.dm_users.table, self.dm_restaurants.table,
                               self.dm_timestamps.table)

    @cached_property
    def dm_delivery(self) -> Built:
        return facts.fact_deliveries(self.staged_deliveries, self.dm_couriers.table, self.dm_timestamps.table)

    @cached_property
    def fct_product_sales(self) -> Built:
        return facts.fact_product_sales(self.staged_events, self.dm_products.table, self.dm_orders.table)

    # Facts as the marts read them: no mart needs a fact's own id, so none is assigned.
    @cached_property
    def deliveries(self) -> DataFrame:
        return facts.match_deliveries(self.staged_deliveries, self.dm_couriers.table, self.dm_timestamps.table).matched

    @cached_property
    def sales(self) -> DataFrame:
        lines = facts.sale_lines(self.staged_events)
        return facts.match_sales(lines.accepted, self.dm_products.table, self.dm_orders.table).matched

    # -- marts -----------------------------------------------------------------------
    def courier_ledger(self, as_of: dt.datetime) -> DataFrame:
        return marts.courier_ledger(self.deliveries, self.dm_timestamps.table, self.dm_couriers.table,
                                    as_of)

    def courier_ledger_all_months(self) -> DataFrame:
        return marts.ledger_rows(self.deliveries, self.dm_timestamps.table, self.dm_couriers.table)

    def settlement_report(self, since: dt.datetime, as_of: dt.datetime) -> DataFrame:
        return marts.settlement_report(self.dm_orders.table, self.dm_timestamps.table,
                                       self.sales, self.dm_restaurants.table, since, as_of)

    def settlement_by_order_day(self) -> DataFrame:
        return marts.settlement_rows(self.dm_orders.table, self.dm_timestamps.table,
                                     self.sales, self.dm_restaurants.table)
