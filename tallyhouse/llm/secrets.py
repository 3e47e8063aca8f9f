"""Find secrets in text: known forms by pattern, unknown ones by local entropy.

Known forms are assignments such as ``password=...``, access keys and long hexadecimal
strings. Beyond those, a long unbroken string is a candidate. A window slides over it;
the number of times each character occurs in the window changes by one character in and
one out, and the Shannon entropy follows from those counts. A candidate is reported when
some window reaches the limit for its class of characters, unless the allow-list names it.
Marks such as ``/`` and ``=`` can belong to a key or join it to a path or name. A candidate
that isn't reported whole is tried again without the plain words around it, and part by part.

All of it is built-in column functions. Offsets count code points, ends are exclusive.
Null texts count as empty. Other input columns are kept.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import free_name

#: Known forms. An assignment's value must have a least length, which is tested after the match: a
#: short value still uses up its text. The others are runs of one class, so their patterns can say it.
ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12)
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: What a span can be, in the order that breaks ties.
KINDS = ["assign", "access", "hex", "entropy"]


@dataclass(frozen=True)
class EntropyRules:
    """Which strings are candidates, and how mixed a window must be, in bits a character."""

    candidate: str = r"[A-Za-z0-9+/_=-]{20,}"
    #: A part of a candidate, between marks.
    part: str = r"[A-Za-z0-9]{20,}"
    #: Plain words that marks join to the start of a key, and to its end (read backwards). The
    #: repeats give nothing back, so a path of any length is read once.
    before: str = r"^[+/_=-]*+(?:(?:[A-Z]?[a-z]{1,18}|[A-Z]{1,18})[0-9]{0,4}[+/_=-]++)*+"
    after: str = r"^[+/_=-]*+(?:[0-9]{0,4}(?:[a-z]{1,18}[A-Z]?|[A-Z]{1,18})[+/_=-]++)*+"
    window: int = 20
    #: Class of characters: the pattern of a whole candidate, and its least entropy.
    classes: tuple[tuple[str, float], ...] = (
        (r"^[0-9a-fA-F]+$", 3.0),
        (r"^(?=.*[0-9])[A-Z0-9]+$", 3.4),
        # Digits in two places at least: a word with a number is no key.
        (r"^(?=.*[0-9][a-z]+[0-9])[a-z0-9]+$", 3.5),
        (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_=-]+$", 3.7),
    )
    #: Strings that look random but are not secret: UUIDs, placeholders, counting sequences.
    allowed: tuple[str, ...] = field(default=(
        r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
        r"(?i)example|sample|placeholder|dummy|your[_-]?(api|key|token)",
        r"(?i)0123456789|abcdefghij",
    ))


#: Elements of a long array that are worked through at once. Growing an array or a text by
#: one element copies it, so long ones are put together from blocks.
BLOCK = 256


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _blocks(array: Column) -> Column:
    """The array cut into arrays of at most ``BLOCK`` elements."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(BLOCK)),
                       lambda at: F.slice(array, at, BLOCK))


def _matches(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches as an array of (start, text)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # What lies between the matches says where they start.
    gaps = F.transform(F.split(text, pattern, -1), lambda part: F.length(part))
    pairs = F.arrays_zip(found.alias("text"), F.slice(gaps, 1, F.size(found)).alias("gap"))
    none = F.array().cast("array<struct<start:int,text:string>>")

    def place(state: Column, pair: Column) -> Column:
        at = state["end"] + pair["gap"]
        return F.struct((at + F.length(pair["text"])).alias("end"), F.concat(state["out"], F.array(
            F.struct(at.alias("start"), pair["text"].alias("text")))).alias("out"))

    def add(state: Column, block: Column) -> Column:
        start = F.struct(state["end"].alias("end"), none.alias("out"))
        return _let(F.aggregate(block, start, place), lambda done: F.struct(
            done["end"].alias("end"), F.concat(state["out"], F.array(done["out"])).alias("out")))

    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<array<struct<start:int,text:string>>>").alias("out"))
    placed = _let(pairs, lambda p: F.flatten(F.aggregate(_blocks(p), start, add, lambda s: s["out"])))
    return F.when(F.regexp_like(text, F.lit(pattern)), placed).otherwise(none)


def _spans(matches: Column, kind: str) -> Column:
    return F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
        (m["start"] + F.length(m["text"])).alias("end")))


def window_entropy(value: Column, window: int) -> Column:
    """Largest Shannon entropy, in bits a character, of any ``window`` consecutive characters (90 at most).

    Zero if the value is shorter. With c counts of n characters the entropy is
    log2(n) - sum(c * log2(c)) / n; a step changes two counts and so two terms of the sum.
    """
    terms = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])
    zero = 33  # counts are held as characters from "!" on, one for each distinct character of the value

    def scan(value: Column) -> Column:
        chars, kinds = value["chars"], value["kinds"]

        def change(state: Column, char: Column, by: int) -> Column:
            at = F.instr(kinds, char)
            count = F.ascii(F.substring(state["counts"], at, F.lit(1))) - zero
            return _let(F.struct(at.alias("at"), count.alias("n")), lambda c: F.struct(
                F.overlay(state["counts"], F.char(c["n"] + by + zero), c["at"]).alias("counts"),
                (state["sum"] + F.get(terms, c["n"] + by) - F.get(terms, c["n"])).alias("sum"),
                state["least"].alias("least")))

        def step(state: Column, i: Column) -> Column:
            entered = change(state, F.element_at(chars, i), 1)
            full = _let(entered, lambda s: change(s, F.element_at(chars, i - window), -1))
            return F.when(i < window, entered).otherwise(_let(F.when(i > window, full).otherwise(entered), lambda s: F.struct(
                s["counts"].alias("counts"), s["sum"].alias("sum"), F.least(s["least"], s["sum"]).alias("least"))))

        start = F.struct(F.repeat(F.lit(chr(zero)), F.length(kinds)).alias("counts"), F.lit(0.0).alias("sum"),
                         F.lit(float("inf")).alias("least"))
        return F.aggregate(F.sequence(F.lit(1), F.size(chars)), start, step, lambda s: s["least"])

    least = _let(F.split(value, ""), lambda chars: _let(
        F.struct(chars.alias("chars"), F.array_join(F.array_distinct(chars), "").alias("kinds")), scan))
    return F.when(F.length(value) >= window, F.lit(math.log2(window)) - least / window).otherwise(F.lit(0.0))


def _mixed(value: Column, rules: EntropyRules) -> Column:
    """Whether a candidate is of some class, reaches its entropy and is not on the allow-list."""
    limit = F.lit(None).cast("double")
    for pattern, least in reversed(rules.classes):
        limit = F.when(value.rlike(pattern), F.lit(least)).otherwise(limit)
    allowed = F.lit(False)
    for pattern in rules.allowed:
        allowed = allowed | value.rlike(pattern)
    return F.when(limit.isNull() | allowed, F.lit(False)).otherwise(window_entropy(value, rules.window) >= limit)


def _mixed_parts(found: Column, rules: EntropyRules) -> Column:
    """What to report of a candidate: all of it, or else its core and parts that are mixed by themselves."""
    text = found["text"]
    lead = F.length(F.regexp_extract(text, rules.before, 0))
    tail = F.length(F.regexp_extract(F.reverse(text), rules.after, 0))
    core = F.struct((found["start"] + lead).alias("start"), F.substring(
        text, lead + 1, F.greatest(F.length(text) - lead - tail, F.lit(0))).alias("text"))
    parts = F.transform(F.filter(_matches(text, rules.part), lambda p: _mixed(p["text"], rules)), lambda p: F.struct(
        (found["start"] + p["start"]).alias("start"), p["text"].alias("text")))
    inner = _let(core, lambda c: F.when(_mixed(c["text"], rules), F.array(c)).otherwise(parts))
    return F.when(_mixed(text, rules), F.array(found)).otherwise(inner)


def find_secrets(docs: DataFrame, text: str = "text", rules: EntropyRules | None = None,
                 name: str = "secrets") -> DataFrame:
    """Add the column ``name``: an array of (start, kind, end) over the whole text, in order of start.

    ``kind`` is a position in ``KINDS``. Spans of different kinds may overlap.
    """
    rules = rules or EntropyRules()
    value = F.coalesce(F.col(text), F.lit(""))
    pattern, least = ASSIGN
    assigned = F.filter(_matches(value, pattern),
                        lambda m: F.length(F.regexp_extract(m["text"], pattern, 2)) >= least)
    mixed = F.flatten(F.transform(_matches(value, rules.candidate), lambda m: _mixed_parts(m, rules)))
    return docs.withColumn(name, F.array_sort(F.concat(
        _spans(assigned, "assign"), _spans(_matches(value, ACCESS), "access"), _spans(_matches(value, HEX), "hex"),
        _spans(mixed, "entropy"))))


def describe_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in their order."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]",
                   rules: EntropyRules | None = None) -> DataFrame:
    """Replace every secret in the text by ``mask``; the rest of the text stays as it is.

    Overlapping spans are replaced together. Columns and their order are kept.
    """
    spans = free_name(docs, "secrets")
    found = find_secrets(docs, text, rules, spans)
    value = F.col(text)

    def mask_span(region: Column, state: Column, span: Column) -> Column:
        kept = F.substring(region["text"], state["end"] - region["start"] + 1, span["start"] - state["end"])
        return F.when(span["start"] < state["end"], F.struct(
            F.greatest(state["end"], span["end"]).alias("end"), state["out"].alias("out"))).otherwise(
            F.struct(span["end"].alias("end"), F.concat(state["out"], kept, F.lit(mask)).alias("out")))

    def mask_block(state: Column, block: Column) -> Column:
        # Only the text that the block's spans lie in, so that no span searches the whole text.
        until = F.array_max(F.transform(block, lambda s: s["end"]))
        region = F.struct(state["end"].alias("start"), F.substring(
            value, state["end"] + 1, F.greatest(until - state["end"], F.lit(0))).alias("text"))
        start = F.struct(state["end"].alias("end"), F.lit("").alias("out"))
        return _let(_let(region, lambda r: F.aggregate(block, start, lambda at, span: mask_span(r, at, span))),
                    lambda done: F.struct(done["end"].alias("end"), F.concat(state["out"], F.array(done["out"])).alias("out")))

    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("out"))
    clean = F.aggregate(_blocks(F.col(spans)), start, mask_block, lambda s: F.concat(
        F.array_join(s["out"], ""), F.substring(value, s["end"] + 1, F.length(value))))
    return found.withColumn(text, F.when(F.size(spans) > 0, clean).otherwise(value)).select(docs.columns)
