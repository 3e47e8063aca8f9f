"""Operators that compare rows with each other, against brute force on small made-up tables."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import cross_polytope, repeated_phrases, simhash


def corpus(seed=1):
    """Texts with exact copies, near copies, shared passages, nulls and texts of few words."""
    r = random.Random(seed)
    text = lambda n: [r.choice("ab cd Ef gh ij kl mn op qr st uv wx yz é".split()) + str(r.randrange(30)) for _ in range(n)]
    base, passage = [text(r.choice([3, 40, 200])) for _ in range(40)], text(20)
    near = [b[:k] + text(1) + b[k + 1:] for b in base[:15] for k in (5, len(b) // 2)]
    shared = [text(10) + passage + text(8) for _ in range(12)] + [passage + passage]
    texts = [" ".join(t) for t in base + base[:6] * 3 + near + shared]
    return [*texts, None, "", " \n", "Ab", "AB", "a b", "a " * 300]


def docs_of(spark, texts):
    return spark.createDataFrame([(n, t, "x", "y") for n, t in enumerate(texts)], "doc_id long, text string, row string, print string")


@pytest.mark.parametrize("window,phrase", [(12, 5), (7, 7)])
def test_repeated_passages_by_brute_force(spark, window, phrase):
    texts = corpus()
    words = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    got = {r.doc_id: r for r in repeated_phrases.remove_repeated_passages(docs_of(spark, texts), window=window, phrase=phrase).collect()}
    assert len(got) == len(texts)
    for n, w in enumerate(words):
        kept = [True] * len(w)
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                kept[i:i + window] = [False] * window
        assert (got[n].n_words, got[n].n_removed) == (len(w), kept.count(False))
        assert got[n].kept == " ".join(x for x, k in zip(w, kept) if k)


def test_small_automata_find_the_same(spark, monkeypatch):
    passages = {f" {w} {w} " for w in "abcdefg"}
    assert len(repeated_phrases._automata(passages, 10)) == 4
    assert repeated_phrases._automata(set(), 10) == []


def test_near_duplicate_groups_by_brute_force(spark):
    texts = corpus(2)
    prints = []
    for t in texts:
        w = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "").split()
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]), seed=42) for i in range(max(1, len(w) - 2))] if w else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[m] for m, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    got = simhash.group_near_duplicates(docs_of(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        n: (f"{p:016x}", group[n]) for n, p in enumerate(prints)}


def test_words_one_bit_apart_share_a_codeword():
    words = np.random.default_rng(3).integers(0, 1 << 23, 3000)
    own = simhash.codeword_indices(words)
    for bit in range(23):
        other = simhash.codeword_indices(words ^ (1 << bit))
        assert ((own[:, :, None] == other[:, None, :]) & (own >= 0)[:, :, None]).any(axis=(1, 2)).all()


def test_chains_of_links_become_one_group(spark):
    prints = [(1 << 2 * n) - 1 for n in range(30)]
    links = simhash._links(spark.createDataFrame([(p,) for p in prints], "print long"))
    assert {r.label for r in simhash._components(links).collect()} == {0}


def test_nearest_neighbours(spark):
    r = np.random.default_rng(4)
    vectors = r.normal(size=(400, 10)) * r.choice([0.5, 1, 3], size=(400, 1))
    vectors[50:150] = vectors[50]
    rows = [(n, v.tolist(), "x") for n, v in enumerate(vectors)]
    odd = [(500, None, "x"), (520, [0.0] * 10, "x"), (540, [float("nan")] + [1.0] * 9, "x"), (560, [None] + [1.0] * 9, "x"),
           (580, [1.0, 2.0], "x"), (600, [], "x"), rows[3]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, band string")
    got = cross_polytope.nearest_neighbours(df, F.col("vec_id") % 20 == 0).collect()
    found = {}
    for row in sorted(got):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert set(found) == set(range(0, 400, 20))
    hits = 0
    for query, near in found.items():
        scores = vectors @ vectors[query]
        best = [n for n in sorted(range(400), key=lambda n: (-round(scores[n], 9), n)) if n != query][:20]
        assert len(near) == 20 and all(abs(scores[n] - s) < 1e-9 for n, s in near)
        hits += len({n for n, _ in near} & set(best))
    assert hits / (20 * len(found)) >= 0.9


@pytest.mark.parametrize("width, spread", [(256, 0.0), (64, 1.0)])
def test_neighbours_of_wide_and_unequal_vectors(spark, width, spread):
    r = np.random.default_rng(5)
    vectors = r.normal(size=(600, width))
    vectors *= r.lognormal(sigma=spread, size=(600, 1)) / np.linalg.norm(vectors, axis=1, keepdims=True)
    df = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = cross_polytope.nearest_neighbours(df, F.col("vec_id") % 20 == 0).collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    best = {(q, int(n)) for q in range(0, 600, 20) for n in np.argsort(-scores[q])[:20]}
    assert len(got) == len(best) and len(best & {(r.query_id, r.vec_id) for r in got}) > 0.95 * len(best)


@pytest.mark.parametrize("width", [256, 768])
def test_clustered_vectors_are_found_in_few_buckets(spark, width):
    r = np.random.default_rng(6)
    topics = r.normal(size=(40, width))
    vectors = topics[r.integers(0, 40, 1200)] + 0.4 * r.normal(size=(1200, width))
    df = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    axes = cross_polytope.fit_axes(df.selectExpr("vec_id as uid", "embedding as vector"), 20).collect()
    # Share of all vectors that a query is compared with, were they spread evenly.
    assert len(axes) == 1 and 1 - (1 - axes[0].probes / (2 * axes[0].coordinates)) ** cross_polytope.TABLES < 0.3
    got = cross_polytope.nearest_neighbours(df, F.col("vec_id") % 20 == 0).collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    best = {(q, int(n)) for q in range(0, 1200, 20) for n in np.argsort(-scores[q])[:20]}
    assert len(got) == len(best) and len(best & {(r.query_id, r.vec_id) for r in got}) > 0.9 * len(best)


def test_no_vectors_have_no_neighbours(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>")
    assert cross_polytope.nearest_neighbours(none, F.col("vec_id") == 1).isEmpty()


def test_few_vectors_are_all_found(spark):
    df = spark.createDataFrame([(n, [float(n + 1), 1.0 - n]) for n in range(6)], "vec_id long, embedding array<double>")
    got = cross_polytope.nearest_neighbours(df, F.col("vec_id") == 0, tables=1).orderBy("rank").collect()
    scores = {n: (n + 1) + (1.0 - n) for n in range(1, 6)}
    assert [(r.rank, r.vec_id, r.score) for r in got] == [(n, n, pytest.approx(scores[n])) for n in range(1, 6)]


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("score", F.lit("kept"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert kept.where("score != 'kept'").isEmpty()
        assert kept.count() > 0.8 * docs.count()
        docs = kept
    last = corpus_pipeline.STAGES[-1][1](spark, docs.limit(20), folder)
    assert {"n_tokens", "token_ids"} <= set(last.columns)


def test_removed_rows_are_told_apart_by_id_and_text(spark, tmp_path):
    r = random.Random(6)
    one, two, three, item = (" ".join(str(r.randrange(10**6)) for _ in range(60)) for _ in range(4))
    rows = [(1, one), (2, one), (2, two), (2, two), (None, two), (None, three), (3, item), (3, three + " end"), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    once = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    kept = {tuple(row) for row in once.collect()}
    assert once.count() == len(kept) and {(1, one), (2, two), (3, item)} <= kept
    assert not kept & {(2, one), (None, two), (None, item)}
    clean = corpus_pipeline.remove_benchmark_items(spark, docs, str(tmp_path))
    assert Counter(map(tuple, clean.collect())) == Counter(row for row in rows if row[1] != item)


@pytest.mark.parametrize("apply", [repeated_phrases.remove_repeated_passages, simhash.group_near_duplicates])
def test_empty_tables(spark, apply):
    assert apply(docs_of(spark, ["a"]).limit(0)).count() == 0
