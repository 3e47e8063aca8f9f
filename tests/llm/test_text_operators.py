"""Operators on single texts, against plain re-statements and exact round trips.

All texts, keys and passwords here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import unicodedata
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

from tallyhouse.llm import bpe, decontamination, language, licenses, secrets, sharding, token_counts

SCHEMA = "doc_id long, text string, lang string, score string, secrets int"
ODD_TEXTS = [None, "", " ", "\n\n", "a", "the cat", "the cat", "Ärger über ΣΑΣ \U0001f600 \x1c x", "x" * 50_000,
             "word " * 20_000, "<|endoftext|> password=\"a1b2c3d4e5f6\" AKIAABCDEFGHIJKLMN"]


def frame(spark, texts, lang="en"):
    """Rows with null and repeated keys and with columns named like results."""
    rows = [(n if n % 7 else None, t, lang, "kept", n) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[4:6], SCHEMA)


def random_texts(seed, alphabet, count=60):
    r = random.Random(seed)
    return ["".join(r.choice(alphabet) for _ in range(r.choice([1, 9, 80, 900]))) for _ in range(count)]


def test_tokens_equal_the_library_and_decode_back(spark):
    path = bpe.default_tokenizer_path()
    library = Library.from_file(path)
    texts = ODD_TEXTS + random_texts(1, "abcing 'sé-<|>") + random_texts(2, ["tion", "ing", " ", "<|endoftext|>", "12"])
    got = bpe.encode_documents(frame(spark, texts), digests=True).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.token_ids, row.score) == (len(ids), ids, "kept")
        assert row.ids_sha256 == hashlib.sha256(array("I", ids).tobytes()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    readable = {r.text: r.decoded for r in got}
    assert readable["the cat"] == "the cat "


def test_stream_gives_the_same_tokens_as_merging_at_once(spark):
    with open(bpe.default_tokenizer_path(), encoding="utf-8") as f:
        transducer = bpe.Tokenizer(f.read()).transducer
    for word in random_texts(3, "aeintlhg", 40):
        symbols = [*word[:-1], word[-1] + transducer.suffix]
        assert list(transducer.stream(symbols)) == transducer.merge(list(symbols))


def test_section_tokens_add_up(spark):
    docs = frame(spark, ODD_TEXTS + ["one\ntwo\n\n\nthree", "é\né"] + random_texts(4, "ab \né"))
    with open(token_counts.default_ranks_path(), "rb") as f:
        encoder = token_counts.SpanEncoder(f.read())
    for rule in token_counts.RULES:
        total = token_counts.count_section_tokens(docs, rule=rule).agg(F.sum("n_tokens")).first()[0]
        assert total == sum(len(encoder.spans(r.text or "")[0]) for r in docs.collect())
    empty = token_counts.count_section_tokens(docs.where("text is null")).first()
    assert (empty.section, empty.start, empty.end, empty.n_tokens) == (0, 0, 0, 0)


def test_crossing_tokens_follow_the_rule():
    starts, ends, sections = np.array([0, 3, 4]), np.array([3, 4, 9]), np.array([0, 1, 6])
    assert token_counts.attribute(starts, ends, sections, "first").tolist() == [1, 2, 0]
    assert token_counts.attribute(starts, ends, sections, "most").tolist() == [0, 2, 1]


def test_languages_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    fitted = language.fit_languages(docs.where(~held_out))
    found = language.identify_languages(docs.where(held_out), fitted)
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    assert found.where("rejected and lang = lang_pred").count() < 0.01 * found.count()


def test_a_rare_language_leaves_the_others_alone(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    rare = spark.createDataFrame([(-1, "saluton mondo", "eo")], docs.schema)
    found = language.identify_languages(docs, language.fit_languages(docs.unionByName(rare)))
    assert found.where("lang = lang_pred").count() > 0.95 * docs.count()


def test_languages_of_long_texts_are_learned(spark):
    r = random.Random(8)
    words = {"en": "the house and river with their old stone bridge was built by people from town",
             "de": "das haus und der fluss mit ihrer alten brücke wurde von leuten aus der stadt gebaut",
             "eo": "la domo kaj rivero kun ilia malnova ponto estis konstruita de homoj el urbo"}
    longer = lambda lang, count: " ".join(r.choice(words[lang].split()) for _ in range(count))
    # English has short texts too; each long one begins with figures beyond the length of an excerpt.
    rows = [(n, "1 " * 9_000 + longer(lang, 3_000), lang) for n, lang in enumerate(["en", "de", "eo"] * 3)]
    short = [(n, longer("en", 200), "en") for n in range(10, 20)]
    for labelled in (rows, rows + short):
        docs = spark.createDataFrame(labelled, "doc_id long, text string, lang string")
        fitted = language.fit_languages(docs)
        assert set(fitted.samples) == set(words) and all(len(s) < 96_001 for s in fitted.samples.values())
        assert language.identify_languages(docs, fitted).where("rejected or lang != lang_pred").isEmpty()


def test_language_of_odd_texts(spark):
    docs = frame(spark, ["12 34", "½ ² ① Ⅷ 5", *ODD_TEXTS])
    for fitted in (language.fit_languages(docs), language.fit_languages(docs.limit(0))):
        rows = language.identify_languages(docs, fitted).collect()
        assert len(rows) == docs.count()
        assert all(r.lang_pred == "und" and r.rejected for r in rows if not any(unicodedata.category(c)[0] == "L" for c in r.text or ""))


def window_entropy(value, size):
    windows = [Counter(value[i:i + size]) for i in range(len(value) - size + 1)]
    return max((-sum(c / size * math.log2(c / size) for c in w.values()) for w in windows), default=0.0)


def test_sliding_entropy_equals_counting_each_window(spark):
    values = ["abc", "a" * 30, "a" * 9 + "b7F" * 9, *random_texts(5, "abcdef0123456789", 20)]
    got = spark.createDataFrame([(v,) for v in values], "v string").select(
        "v", secrets.window_entropy(F.col("v"), 12).alias("e")).collect()
    for row in got:
        assert row.e == pytest.approx(window_entropy(row.v, 12), abs=1e-9)


def test_secret_spans_and_redaction(spark):
    texts = ODD_TEXTS + ['é Password: "Xy12-aaaa.bbbb" secret=short token=abc:0123456789abcdef0',
                         "id 123e4567-e89b-12d3-a456-426614174000", "key q7Zp0LmX93vTn5RbKe81Wd of zzzzzzzzzzzzzzzzzzzzzzzz"]
    docs = frame(spark, texts)
    found = secrets.find_secrets(docs).select("text", secrets.describe_spans(F.col("secrets")).alias("spans")).collect()
    spans = {r.text: r.spans for r in found}
    at = texts[-3].index("0123")
    assert spans[texts[-3]] == f"assign:2:27,hex:{at}:{at + 17}"
    assert spans[texts[-2]] == "" and spans[texts[-1]] == "entropy:4:26" and spans[None] == ""
    clean = {(r.doc_id, r.secrets): r for r in secrets.redact_secrets(docs).collect()}
    assert clean[(len(texts) - 1, len(texts) - 1)].text == "key [secret] of zzzzzzzzzzzzzzzzzzzzzzzz"
    assert secrets.redact_secrets(docs).where("text is null").count() == 1


def test_keys_are_found_bare_and_joined_to_other_text(spark):
    # Random strings, made up for the test.
    r = random.Random(9)
    key = lambda alphabet, size=32: "".join(r.choice(alphabet) for _ in range(size))
    lower, upper_hex = "abcdefghijklmnopqrstuvwxyz0123456789", "0123456789ABCDEF"
    slashed = "q7Zp0LmX93v/Tn5RbKe81Wd/x4Hs"
    forms = {"bare": [key(lower) for _ in range(300)], "sig=": ["sig=" + key(upper_hex) for _ in range(300)],
             "path": ["srv/sample/" + key(lower) for _ in range(300)], "slashed": ["/sample/" + slashed, slashed + "/example"]}
    rows = [(form, f"see {value} there") for form, values in forms.items() for value in values]
    docs = spark.createDataFrame(rows, "form string, text string")
    found = secrets.find_secrets(docs).groupBy("form").agg(F.avg((F.size("secrets") > 0).cast("int"))).collect()
    shares = dict(map(tuple, found))
    assert min(shares.values()) > 0.98 and shares["slashed"] == 1, shares
    clean = ["srv/sample/wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", "id=123e4567-e89b-12d3-a456-426614174000",
             "internationalization2024", "docs/a-long-path/with-many-words-2024/and-more-of-them"]
    docs = spark.createDataFrame([(text,) for text in clean], "text string")
    assert secrets.find_secrets(docs).where(F.size("secrets") > 0).isEmpty()


def test_licence_expressions():
    parse = licenses.parse_expression
    assert parse("MIT OR GPL-2.0 AND X */") == ["mit", "gpl-2.0", "x", "and", "or"]
    assert parse("(MIT or GPL-2.0) and X") == ["mit", "gpl-2.0", "or", "x", "and"]
    assert parse("GPL-2.0 WITH Y AND") == ["gpl-2.0", "y", "with"] and parse("") is None and parse("AND") is None
    assert licenses.evaluate_expression(parse("MIT OR GPL-2.0")) == ({"mit", "gpl-2.0"}, True)
    assert licenses.evaluate_expression(parse("MIT AND GPL-2.0"))[1] is False
    assert licenses.evaluate_expression(parse("GPL-2.0 WITH Classpath-exception-2.0 OR ISC")) == ({"gpl-2.0", "isc"}, True)


def test_licence_scan(spark):
    texts = ODD_TEXTS + ["Under the MIT-License or the mit  license.", "// SPDX-License-Identifier: (MIT OR Apache-2.0)\nx"]
    rows = {r.n_words: r for r in licenses.scan_licenses(frame(spark, texts)).collect()}
    assert tuple(rows[8])[2:6] == (2, 2, 6, "mit")
    assert (rows[9].labels, rows[9].permissive, rows[9].base_labels) == ("apache-2.0,mit", True, "")


@pytest.mark.parametrize("text, labels", [
    ("Licensed under CC BY-NC 4.0.", "cc-by-nc"), ("See https://creativecommons.org/licenses/by-sa/4.0/", "cc-by-sa"),
    ("a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License", "cc-by-nc-nd"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software", "mit"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software", "ofl"),
    ("# Redistribution and use in source and\n# binary forms, with or without modification", "bsd"),
    ("the terms of the Mozilla Public License, v. 2.0", "mpl"), ("ISC License", "isc"), ("The MIT Licence", "mit"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that", "isc"), ("Put me in cc by Friday; permission is hereby granted to leave.", "")])
def test_notices_of_other_licences_give_labels_only(text, labels):
    found = licenses.scan_text(text, licenses._automaton())
    assert found[1:] == (0, None, None, "", labels, None, 0.5 if labels else 0.0)


def test_a_notice_leaves_base_phrases_as_they_are():
    found = licenses.scan_text("GNU Lesser General Public License or BSD license", licenses._automaton())
    assert found[1:] == (1, 2, 2, "gpl", "bsd,gpl,lgpl", None, 0.5)


def test_reordered_passages_are_found_and_parts_are_not(spark):
    item = "one two three four five six seven. Eight nine ten eleven twelve thirteen fourteen"
    moved = "x Eight nine ten eleven twelve thirteen fourteen y; one two three four five six seven z"
    part = "one two three four five six seven and then other words"
    docs = frame(spark, [*ODD_TEXTS, moved, part, item.upper()])
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (None, "the"), (1, item)], "item_id long, text string")
    rows = decontamination.find_contaminated(docs, benchmark).collect()
    n = len(ODD_TEXTS)
    assert sorted((r.doc_id, r.item_id, r.coverage, r.tiles) for r in rows) == [(n, 1, 1.0, 2), (n + 2, 1, 1.0, 1)]
    assert decontamination.find_contaminated(docs, benchmark.limit(0)).count() == 0


def test_shards_move_only_into_the_new_one(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text")).unionByName(
        frame(spark, ODD_TEXTS).select("doc_id", "text"))
    rows = sharding.assign_shards(docs, 8).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert len(rows) == docs.count() and set(slots) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 0.07 < sum(r.grown_shard == 8 for r in rows) / len(rows) < 0.16
    assert {r.size for r in rows if r.doc_id == 4999} == {3}
    shards = {r.doc_id: r.shard for r in rows}
    assert {r.doc_id: r.grown_shard for r in sharding.assign_shards(docs, 7).collect()} == shards


@pytest.mark.parametrize("apply", [
    bpe.encode_documents, token_counts.count_section_tokens, secrets.find_secrets, secrets.redact_secrets,
    licenses.scan_licenses, lambda docs: sharding.assign_shards(docs, 8)])
def test_empty_tables(spark, apply):
    assert "TOKENIZER_DIR" in os.environ
    assert apply(frame(spark, []).limit(0)).count() == 0
