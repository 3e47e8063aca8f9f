"""The as-of join against a plain search, on small made-up histories."""

from __future__ import annotations

import random

import pytest

from tallyhouse.operators.asof import join_as_of


@pytest.mark.parametrize("common", [0, 50])
def test_each_row_takes_the_version_in_force(spark, common):
    r = random.Random(3)
    # Key a holds most rows; d has no version; some versions were always there.
    versions = [(k, None if r.random() < 0.2 else r.randrange(100), n) for n, k in enumerate("aaaaabbbcc")]
    versions = list({(k, t): (k, t, n) for k, t, n in versions}.values())
    rows = [(n, r.choice("aaaaaabcd"), r.choice([None, *range(100)]), "x") for n in range(500)] + [(900, None, 5, "x")]
    got = join_as_of(spark.createDataFrame(rows, "n int, k string, t int, version string"),
                     spark.createDataFrame(versions, "k string, opened int, id int"), "k", "t", "opened", "id", "found",
                     spread=3, common=common).collect()
    assert len(got) == len(rows)
    for row in got:
        open_by = [(-1 if t is None else t, n) for k, t, n in versions
                   if k == row.k and (t is None or (row.t is not None and t <= row.t))]
        assert row.found == (max(open_by)[1] if open_by else None) and row.version == "x"


def test_versions_of_rare_keys_are_not_copied(spark):
    rows = spark.createDataFrame([("a", n) for n in range(40)] + [("b", 1), (None, 1)], "k string, t int")
    versions = spark.createDataFrame([("a", 0, 1), ("b", 0, 2), ("c", 0, 3), (None, 0, 4)], "k string, opened int, id int")

    def sorted_rows(common: int) -> int:
        """Rows and versions that reach the window."""
        joined = join_as_of(rows, versions, "k", "t", "opened", "id", "found", common=common)
        assert {(r.k, r.found) for r in joined.collect()} == {("a", 1), ("b", 2), (None, 4)}
        metrics, todo = [], [joined._jdf.queryExecution().executedPlan()]
        while todo:
            node = todo.pop()
            if node.nodeName() == "AdaptiveSparkPlan":
                node = node.executedPlan()
            if node.nodeName() == "Generate":
                metrics.append(node.metrics().apply("numOutputRows").value())
            children = node.children()
            todo += [children.apply(i) for i in range(children.size())]
            if "QueryStage" in node.nodeName():
                todo.append(node.plan())
        return sum(metrics)

    assert sorted_rows(0) == 4 * 16
    assert sorted_rows(20) == 2 + 3
