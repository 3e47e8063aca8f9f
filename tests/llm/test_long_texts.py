"""Texts of a million characters without a break: pages hold inline images, long paths and rules."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import secrets, token_counts

LONG = 1_000_000


def test_secrets_in_very_long_strings(spark):
    # Made-up strings; none is a real credential.
    r = random.Random(2)
    mixed = "".join(r.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/") for _ in range(LONG))
    key = "Q7zR2mX9Kd4LpW8sTb3N"
    texts = {"image": mixed, "path": "ab/" * (LONG // 3), "rule": "k3y" + "-" * LONG,
             "key in path": "ab/" * (LONG // 3) + key, "many": f"{key} " * (LONG // 21),
             "assigned": "token=abcdefgh12345 " * (LONG // 20)}
    docs = spark.createDataFrame(list(texts.items()), "name string, text string").repartition(6, "name")
    clean = {row.name: row.text for row in secrets.redact_secrets(docs).collect()}
    assert clean["image"] == "[secret]"
    assert clean["path"] == texts["path"] and clean["rule"] == texts["rule"]
    # A key joined to a path makes the whole string a secret.
    assert clean["key in path"] == "[secret]"
    assert clean["many"] == "[secret] " * (LONG // 21)
    assert clean["assigned"] == "[secret] " * (LONG // 20)
    found = secrets.find_secrets(docs.where("name = 'many'")).select(F.explode("secrets").alias("s")).select("s.*")
    assert [row.start for row in found.orderBy("start").collect()] == list(range(0, LONG // 21 * 21, 21))


@pytest.mark.parametrize("space", [" ", "\n", "\r\n", " \t\u2003"])
def test_tokens_of_very_long_white_space(spark, space):
    with open(token_counts.default_ranks_path(), "rb") as f:
        encoder = token_counts.SpanEncoder(f.read())
    for n in (token_counts.LONG_SPACE, 2 * token_counts.LONG_SPACE):
        for text in (f"a b{space * n}c", f"a{space * n}", f"{space * n}1{space * n} .", space * n):
            whole = encoder.encoding.encode(text)
            assert encoder._ids(text).tolist() == whole
    docs = spark.createDataFrame([(1, space * 5_000_000 + "a")], "doc_id long, text string")
    rows = token_counts.count_section_tokens(docs.repartition(1)).agg(F.max("end"), F.sum("n_tokens")).collect()
    assert rows[0][0] == 5_000_000 * len(space) + 1 and rows[0][1] > 0
