"""Packing, whitening and conversation repair against plain restatements on small made-up rows."""

from __future__ import annotations

import hashlib
import heapq
import os
import random
import re
import zlib
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import conversations, packing, whitening


# ---- packing ----------------------------------------------------------------------------

def test_packed_pieces_hold_every_document_whole(spark):
    r = random.Random(4)
    texts = [" ".join(r.choice(["ab", "it's", "é😀", "12", "\n\n", "<|endoftext|>"]) for _ in range(n))
             for n in (1, 3, 9, 40, 200, 700) for _ in range(6)]
    texts += [None, "", " ", "same", "same", " " * 1_200_000 + "a", "\n" * 3000]
    rows = [(n // 2, t, "other", 1.0) for n, t in enumerate(texts)]  # every id is used twice
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string, rank double")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts)
    got = packing.pack_documents(docs, size=64).collect()
    assert {r.doc_id for r in got} == {n // 2 for n in range(len(texts))}
    by_sequence = sorted(got, key=lambda r: (r.sequence_id, r.offset))
    for _, own in groupby(by_sequence, key=lambda r: r.sequence_id):
        at = 0
        for piece in own:
            assert piece.offset == at and piece.length == len(piece.token_ids)
            at += piece.length
        assert at <= 64
    # Two documents share each id: their pieces are told apart by how they join up.
    tokens = sum(map(len, want))
    assert sum(p.length for p in got) == tokens
    single = packing.pack_documents(docs.withColumn("doc_id", F.monotonically_increasing_id()), size=64).collect()
    joined = [sum((p.token_ids for p in sorted(own, key=lambda p: p.start)), [])
              for _, own in groupby(sorted(single, key=lambda p: p.doc_id), key=lambda p: p.doc_id)]
    assert sorted(joined) == want
    assert all(p.length == 64 for p in single if p.piece) and all(p.start == 0 for p in single if not p.piece)
    digests = packing.pack_documents(docs.where("doc_id = 0"), size=64, digests=True).collect()
    assert {d.ids_crc32 for d in digests} == {zlib.crc32(np.array(p.token_ids, "<u4").tobytes())
                                              for p in got if p.doc_id == 0}


@pytest.mark.parametrize("seed", range(6))
def test_places_are_those_of_best_fit_decreasing(seed):
    r = random.Random(seed)
    size = 50
    lengths = sorted((r.randint(*r.choice([(1, 5), (20, 30), (1, size)])) for _ in range(400)), reverse=True)
    gaps: list[int] = []
    for length in lengths:
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else size) - length)
    places = packing.fit([lengths.count(n) for n in range(size + 1)], size)
    cells = [(seq + (rank - first) // each, filled + (rank - first) % each * length + i)
             for length, first, last, each, seq, filled in places for rank in range(first, last + 1) for i in range(length)]
    assert len(set(cells)) == len(cells) == sum(lengths) and all(at < size for _, at in cells)
    assert len({seq for seq, _ in cells}) == len(gaps)


def test_no_documents_give_no_pieces(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


# ---- whitening --------------------------------------------------------------------------

def test_whitening_by_plain_arithmetic(spark):
    values = np.random.default_rng(5).normal(size=(300, 7)) @ np.random.default_rng(6).normal(size=(7, 7))
    rows = [(n, v.tolist()) for n, v in enumerate(values)] + [(900 + n, values[0].tolist()) for n in range(50)]
    odd = [(1000, None), (1001, []), (1002, [1.0, None] + [0.0] * 5), (1003, [float("nan")] * 7),
           (1004, [float("-inf")] * 7), (1005, [1.0, 2.0])]
    table = spark.createDataFrame([(*r, "a") for r in rows + odd], "vec_id long, embedding array<double>, x string")
    got = whitening.whiten(table.repartition(5)).collect()
    x = np.array([[int(np.floor(256 * c)) for c in v] for _, v in rows], dtype=object)
    fitted = np.array(sorted({tuple(v) for v in x.tolist()}), dtype=object)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = (fitted - sums / n).astype(float)
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * len(rows)
    by_id = {(r.vec_id, r.component): r for r in got}
    for component in range(1, 5):
        e, direction = variances[-component], directions[:, -component]
        want = (x - sums / n).astype(float) @ direction / np.sqrt(e)
        found = np.array([by_id[i, component].whitened for i, _ in rows])
        assert min(abs(found - want).max(), abs(found + want).max()) < 1e-9
        assert by_id[0, component].explained == pytest.approx(e / variances.sum(), rel=1e-9)
    for (i, _), v in zip(rows, x):
        assert by_id[i, 1].deviation == sum((n * c - s) ** 2 for c, s in zip(v, sums)) and by_id[i, 1].n == n
    assert got[0].identity_error < 1e-9


@pytest.mark.parametrize("low,high", [(-5, 9), (0, 1), (-2**40, 2**40), (-2**62, 2**62)])
def test_bit_planes_give_exact_products(low, high):
    r = random.Random(7)
    rows = [[r.randint(low, high) for _ in range(3)] for _ in range(130)]
    got = whitening.plane_products(np.array(rows), low, (high - low).bit_length())
    shifted = [[v - low for v in row] + [1] for row in rows]
    assert got.tolist() == [[sum(a[i] * a[j] for a in shifted) for j in range(4)] for i in range(4)]


def test_vectors_without_spread_and_none_at_all(spark):
    one = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id long, embedding array<double>")
    assert [(r.component, r.n, r.deviation, r.whitened) for r in whitening.whiten(one).collect()] == [
        (1, 1, 0, None), (2, 1, 0, None)] * 2
    assert whitening.whiten(one.where("vec_id > 5")).collect() == []


# ---- conversations ----------------------------------------------------------------------

def cheapest_edits(turns):
    """Search all edits in order of cost, then of their initials."""
    seen, faults = set(), []
    for role, text in turns:
        core = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not core else "duplicate" if (role, text) in seen else
                      "truncated" if core[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, out = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(out), faults
        state = at, roles[-1:] if roles != "s" else "s"
        if state in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", at, roles + role[0], (*out, role + ":")))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, roles, out))
            if faults[at] not in ("blank", "duplicate"):
                late = faults[at] == "truncated"
                heapq.heappush(heap, (cost + late, audit + "K", at + 1, roles + (role[:1] or "?"), (*out, f"{role}:{text}")))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + late, audit + "R", at + 1, roles + other[0], (*out, f"{other}:{text}")))


def test_repairs_are_the_cheapest(spark):
    # Made-up chats with turns missing, blank, repeated, cut short or out of order.
    r = random.Random(8)
    chats = {n: [(r.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
                  r.choice(["Yes.", "No!", "Why?", "And then", " \n", "", "Go on. ", "One. Two", "é…"]))
                 for _ in range(r.randrange(1, 9))] for n in range(250)}
    rows = [(n, i + i // 3, role, text, "x") for n, chat in chats.items() for i, (role, text) in enumerate(chat)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string").repartition(7)
    repairs = conversations.find_repairs(turns)
    repaired = conversations.apply_repairs(turns, repairs)
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.digest_conversations(repaired).collect()}
    got = {r.conv_id: r for r in repairs.collect()}
    assert len(got) == len(chats)
    for n, chat in chats.items():
        cost, audit, text, faults = cheapest_edits(chat)
        row = got[n]
        assert (row.cost, row.audit) == (cost, audit), chat
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.gaps == (len(chat) - 1) // 3
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(chat, chat[1:]))
        assert digests.get(n, hashlib.sha256().hexdigest()) == hashlib.sha256(text.encode()).hexdigest()


def test_missing_turn_numbers_roles_and_texts(spark):
    # Made-up turns: nulls in each column, and a long run of equal turns.
    rows = [(1, None, "user", "Hi."), (1, 4, None, "Yes."), (1, 2, "assistant", None), (None, 1, "user", "Lost?"),
            *[(2, None, "user", "Hi.")] * 3000]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversations.find_repairs(turns).collect()}
    assert (got[1].gaps, got[1].blank, got[1].illegal, got[1].cost, got[1].audit) == (1, 1, 1, 5, "KDR")
    assert (got[None].cost, got[None].audit) == (2, "KI")
    assert (got[2].duplicate, got[2].cost, got[2].audit) == (2999, 2999 * 3 + 2, "K" + "D" * 2999 + "I")
    assert conversations.find_repairs(turns.where("conv_id = 9")).collect() == []
