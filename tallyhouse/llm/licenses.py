"""Find licence notices in text and evaluate licence expressions.

One Aho-Corasick automaton finds notice phrases and identifier tags in a text's words.
Three base phrases are counted and placed; notices of all licence families give labels. What follows a tag, such as ``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0)``, is
parsed by the shunting-yard method and evaluated: ``or`` offers a choice, ``and`` adds
duties, ``with`` grants an exception.

Words are runs of letters, digits and characters beyond ASCII, with A-Z lowered. Null
texts count as empty. Only the named columns of the input are used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import ahocorasick
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import map_columns

#: Base phrases, as words, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Other notices by label: names of licences, and sentences that only their texts contain. Of two
#: that start at the same word the longer counts, so a text can be told from a similar one.
NOTICES = {
    "mit": ["permission is hereby granted free of charge", "mit licensed", "expat license", "x11 license",
            "licensed under mit", "licensed under the mit", "released under mit", "released under the mit"],
    "apache": ["apache software license", "apache public license", "apache 2 0", "apache licensed",
               "licensed under apache", "licensed under the apache"],
    "gpl": ["gnu gpl", "gplv2", "gplv3", "gpl v2", "gpl v3", "gpl 2 0", "gpl 3 0", "gpl license",
            "licensed under gpl", "licensed under the gpl", "released under the gpl"],
    "lgpl": ["lesser general public license", "library general public license", "lgpl", "lgplv2", "lgplv3"],
    "agpl": ["affero general public license", "agpl", "agplv3"],
    "gfdl": ["gnu free documentation license", "gfdl"],
    "bsd": ["bsd license", "bsd licensed", "bsd style license", "bsd 2 clause", "bsd 3 clause", "bsd 4 clause",
            "2 clause bsd", "3 clause bsd", "4 clause bsd", "two clause bsd", "three clause bsd", "new bsd", "modified bsd",
            "simplified bsd", "licensed under bsd", "licensed under the bsd", "released under the bsd",
            "redistribution and use in source and binary forms"],
    "0bsd": ["zero clause bsd", "0bsd", "bsd zero clause", "permission to use copy modify and or distribute this software "
             "for any purpose with or without fee is hereby granted"],
    "isc": ["isc license", "isc licensed", "licensed under isc", "licensed under the isc",
            *(f"permission to use copy modify {both} distribute this software for any purpose with or without fee "
              "is hereby granted provided" for both in ("and", "and or"))],
    "mpl": ["mozilla public license", "mpl 1 1", "mpl 2 0", "mplv2"],
    "epl": ["eclipse public license", "epl 1 0", "epl 2 0"],
    "eupl": ["european union public license", "eupl"],
    "cddl": ["common development and distribution license", "cddl"],
    "cpl": ["common public license"],
    "boost": ["boost software license", "permission is hereby granted free of charge to any person or organization"],
    "busl": ["business source license"],
    "sspl": ["server side public license"],
    "ms-pl": ["microsoft public license"],
    "zlib": ["zlib license", "zlib libpng license", "this software is provided as is without any express or implied "
             "warranty in no event will the authors be held liable"],
    "unlicense": ["the unlicense", "free and unencumbered software released into the public domain"],
    "wtfpl": ["wtfpl", "do what the fuck you want to public license"],
    "artistic": ["artistic license"],
    "afl": ["academic free license"],
    "psf": ["python software foundation license", "psf license"],
    "ofl": ["open font license",
            "permission is hereby granted free of charge to any person obtaining a copy of the font software"],
    "odbl": ["open database license", "odbl"],
    "odc-by": ["open data commons attribution license", "odc by"],
    "cc0": ["cc0", "creative commons zero", "creative commons cc0", "creativecommons org publicdomain zero"],
    "cc": ["creative commons"],
}
#: The words of the tag that precedes a licence expression.
TAG = "spdx license identifier"
#: Licences that ask for no more than notices, by the start of their identifiers.
PERMISSIVE = ("mit", "apache", "bsd", "isc", "zlib", "unlicense", "cc0", "cc-by-4.0", "0bsd")

_EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"\s*(\(|\)|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
_BINDS = {"or": 1, "and": 2, "with": 3}
_AS_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                  for b in range(256))


def parse_expression(text: str) -> list[str] | None:
    """The licence expression at the start of ``text`` in postfix order; none if there is none.

    Reading stops where the expression can't go on, so a closing comment mark is left out.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand_next, at, depth = True, 0, 0
    complete: tuple[list[str], list[str]] | None = None
    while token := _TOKEN.match(text, at):
        word = token[1].lower()
        if operand_next and word == "(":
            waiting.append(word)
            depth += 1
        elif operand_next and word not in _BINDS and word != ")":
            out.append(word)
            operand_next = False
        elif not operand_next and word == ")" and depth:
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
            depth -= 1
        elif not operand_next and word in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[word]:
                out.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        else:
            break
        at = token.end()
        if not operand_next and not depth:
            complete = list(out), list(waiting)
    return complete and complete[0] + complete[1][::-1]


def evaluate_expression(postfix: list[str]) -> tuple[set[str], bool]:
    """Identifiers named in an expression, and whether permissive licences alone satisfy it."""
    stack: list[tuple[set[str], bool]] = []
    for token in postfix:
        if token not in _BINDS:
            stack.append(({token}, token.startswith(PERMISSIVE)))
            continue
        (right, right_free), (left, left_free) = stack.pop(), stack.pop()
        free = {"or": left_free or right_free, "and": left_free and right_free, "with": left_free}[token]
        # What follows "with" is an exception to a licence, not one more.
        stack.append((left if token == "with" else left | right, free))
    return stack.pop()


def _creative_commons() -> Iterator[tuple[str, str]]:
    """Short names, full names and addresses of the licences by attribution, with their labels."""
    terms = {"nc": ["noncommercial", "non commercial"], "sa": ["sharealike", "share alike"],
             "nd": ["noderivatives", "no derivatives", "noderivs", "no derivs"]}
    for marks in ((), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd")):
        label, short = "-".join(["cc-by", *marks]), " ".join(["by", *marks])
        yield f"creativecommons org licenses {short}", label
        # "Cc by" alone may speak of a letter's copy.
        for end in ("",) if marks else (" 1 0", " 2 0", " 2 5", " 3 0", " 4 0", " license"):
            yield f"cc {short}{end}", label
            yield f"creative commons {short}{end}", label
        for names in product(*(terms[mark] for mark in marks)):
            yield " ".join(["creative commons attribution", *names]), label


def _notices() -> dict[str, str]:
    """Label of each notice that is no base phrase, in both spellings of the word licence."""
    listed = [(phrase, label) for label, phrases in NOTICES.items() for phrase in phrases]
    found = dict([*PHRASES.items(), *listed, *_creative_commons()])
    found |= {phrase.replace("license", "licence"): label for phrase, label in found.items()}
    return {phrase: label for phrase, label in found.items() if phrase not in PHRASES}


_NOTICES = _notices()


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*PHRASES, *_NOTICES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """Word count, base phrase count, their first and last start, labels by base phrase and by all means,
    whether permissive licences satisfy every tag (none without a tag), and a score."""
    text = text or ""
    words = text.encode("utf-8").translate(_AS_WORDS).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    places, base, notices, tagged = [], set(), {}, False
    for end, phrase in automaton.iter(line):
        if phrase == TAG:
            tagged = True
        elif phrase in PHRASES:
            places.append(end - len(phrase) - 1)
            base.add(PHRASES[phrase])
        else:
            # Matches come by their end, so the longest from each start stays.
            notices[end - len(phrase)] = _NOTICES[phrase]
    tags, permissive = set(), None
    for postfix in _expressions(text) if tagged else ():
        named, free = evaluate_expression(postfix)
        tags |= named
        permissive = free and permissive is not False
    # An identifier such as apache-2.0 says more than its family's label.
    labels = base | tags | {label for label in notices.values() if not any(tag.startswith(label) for tag in tags)}
    first, last = (line.count(" ", 0, at) for at in (min(places), max(places))) if places else (None, None)
    # A tag states the licence; a phrase may only mention it.
    score = 1.0 if permissive is not None else 0.5 if base or notices else 0.0
    return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), permissive, score


def _expressions(text: str) -> Iterator[list[str]]:
    for tag in _EXPRESSION.finditer(text):
        if postfix := parse_expression(tag[1]):
            yield postfix


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its licence notices, tags and their evaluation."""
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "permissive", "score"]
    automaton: list[ahocorasick.Automaton] = []

    def scan(columns: dict[str, list]) -> dict[str, list]:
        if not automaton:
            automaton.append(_automaton())
        found = [scan_text(value, automaton[0]) for value in columns[text]]
        return {key: columns[key]} | dict(zip(names, map(list, zip(*found))))

    kind = docs.schema[key].dataType.simpleString()
    return map_columns(docs.select(key, text), scan, f"`{key}` {kind}, n_words long, n_base long, first_word long, "
                       "last_word long, base_labels string, labels string, permissive boolean, score double")
