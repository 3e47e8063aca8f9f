"""Row rules as data: a list of (rule name, condition that breaks it)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def violations(rules: Sequence[tuple[str, Column]], sort: bool = True) -> Column:
    """Names of the rules a row breaks, evaluated in one pass.

    A condition that evaluates to NULL does not break its rule (as a SQL CHECK).
    """
    names = [F.when(F.coalesce(broken, F.lit(False)), F.lit(name)) for name, broken in rules]
    arr = F.array_compact(F.array(*names)) if names else F.array().cast("array<string>")
    return F.array_sort(arr) if sort else arr
