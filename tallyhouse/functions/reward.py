"""Pay for one delivery.

The tier comes from the delivery's own rating. Each tier pays a percentage of the
order sum or a floor; comparisons are strict, so an exact tie falls through to a
later rule, and a NULL sum falls through to the last one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.money import dec

# Rating tiers in the order they are tested: (rate bound, share of the order sum, floor).
# The last tier applies to rate >= 4.9 and has no floor of its own.
REWARD_TIERS = (
    ("4", "0.05", "100"),
    ("4.5", "0.07", "150"),
    ("4.9", "0.08", "175"),
)
TOP_TIER = ("4.9", "0.10", "200")
# Paid when no rule above matches.
FALLBACK_REWARD = "200"


def courier_reward(rate: Column | str, order_sum: Column | str) -> Column:
    """Unrounded reward for one delivery as an exact decimal."""
    r = F.col(rate) if isinstance(rate, str) else rate
    s = F.col(order_sum) if isinstance(order_sum, str) else order_sum
    expr = None
    for bound, share, floor in REWARD_TIERS:
        in_tier = r < F.lit(float(bound))
        pct = s * dec(share)
        pays_pct = in_tier & (pct > dec(floor))
        pays_floor = in_tier & (pct < dec(floor))
        expr = (F.when(pays_pct, pct) if expr is None else expr.when(pays_pct, pct))
        expr = expr.when(pays_floor, dec(floor).cast("decimal(20,8)"))
    bound, share, floor = TOP_TIER
    pct = s * dec(share)
    expr = expr.when((r >= F.lit(float(bound))) & (pct > dec(floor)), pct)
    return expr.otherwise(dec(FALLBACK_REWARD).cast("decimal(20,8)"))
