"""Tell a text's language by which language's sample compresses it best.

For each language, labelled texts become a raw-content dictionary for zstandard.
A text's lower-case words are compressed with each dictionary in turn; words and endings it shares with a
sample cost a short reference instead of their letters. The smallest total names the
language. If the runner-up is nearly as small, the text is rejected.

Texts are compressed in blocks, so a long text can't learn from itself and every block
counts. The classifier is fitted on a bounded sample of labelled rows. A null text, or one
without a letter, is undetermined. Other input columns are kept.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.llm.batches import map_columns

UNDETERMINED = "und"
#: The sample's bound: texts of each language, characters of the longest, bytes of a dictionary.
SAMPLE_TEXTS, SAMPLE_CHARS, SAMPLE_BYTES = 80, 6_000, 96_000
#: Labels that are learned at most; a worker holds one dictionary for each.
SAMPLE_LANGUAGES = 200
#: Dictionaries are cut to the smallest sample, but a rare language can't cut them below this.
LEAST_BYTES = 24_000
#: Bytes that are compressed together.
BLOCK_BYTES = 4_096
#: A text is rejected if the best language saves less than this share against the next.
LEAST_MARGIN = 0.004

_WORD = regex.compile(r"\p{L}+")


def _letters(text: str) -> bytes:
    """The text's words in lower case; digits, marks and layout say little about language."""
    return f" {' '.join(_WORD.findall(text.lower()))} ".encode()


@dataclass(frozen=True)
class LanguageSamples:
    """Sample text of each language: all that a fitted classifier holds."""

    samples: dict[str, bytes]


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS, size: int = SAMPLE_BYTES,
                  languages: int = SAMPLE_LANGUAGES) -> LanguageSamples:
    """Gather each language's sample: texts in the order of their keys' hashes.

    Whole texts come first, then excerpts of those longer than ``chars``, so a language that
    only long texts are written in is learned too. Rows without a language or a letter are
    left out. At most ``texts`` texts of ``chars`` characters reach the caller for each of the
    ``languages`` with the most texts, whatever the table's size or its labels; each task picks
    its own first, so one common language is no burden.
    """
    rank = Window.partitionBy(lang).orderBy("_long", "_order", text)
    long = F.length(text) > chars
    # Taken from the letters alone, so that no preface of figures or marks fills an excerpt.
    excerpt = F.substring(F.regexp_replace(text, r"\P{L}+", " "), 1, chars)
    common = labelled.where(F.col(lang).isNotNull()).groupBy(lang).count().orderBy(F.desc("count"), lang).limit(languages)
    sample = (labelled.join(F.broadcast(common.select(lang)), lang, "left_semi").where(F.col(text).rlike(r"\p{L}"))
              .select(F.col(lang), F.when(long, excerpt).otherwise(F.col(text)).alias(text), long.alias("_long"),
                      F.xxhash64(key, text).alias("_order"))
              .withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") <= texts))
    gathered: dict[str, list[bytes]] = defaultdict(list)
    for row in sample.orderBy(lang, "_rank").collect():
        gathered[row[lang]].append(_letters(row[text]))
    # Equal sizes: a larger dictionary would compress any language better.
    least = max(LEAST_BYTES, min((sum(map(len, t)) for t in gathered.values()), default=0))
    return LanguageSamples({name: b"".join(t)[:min(size, least)] for name, t in gathered.items()})


class Classifier:
    """Compressors of one task, one for each language."""

    def __init__(self, fitted: LanguageSamples) -> None:
        self.names = sorted(fitted.samples)
        self.compress = []
        for name in self.names:
            content = zstandard.ZstdCompressionDict(fitted.samples[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            # Matches of four bytes count: shared endings and short words tell languages apart.
            settings = zstandard.ZstdCompressionParameters.from_level(
                5, source_size=BLOCK_BYTES, dict_size=len(fitted.samples[name]), min_match=4, write_content_size=False)
            content.precompute_compress(compression_params=settings)
            self.compress.append(zstandard.ZstdCompressor(dict_data=content, compression_params=settings).compress)

    def classify(self, text: str | None) -> tuple[str, float]:
        """Best language and its saving against the next best, from 0 to 1."""
        data = _letters(text or "")
        if not self.names or data.isspace():
            return UNDETERMINED, 0.0
        blocks = [data[at:at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
        sizes = sorted((sum(len(compress(b)) for b in blocks), name) for compress, name in zip(self.compress, self.names))
        return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0


def identify_languages(docs: DataFrame, fitted: LanguageSamples, text: str = "text",
                       least_margin: float = LEAST_MARGIN,
                       names: tuple[str, str, str] = ("lang_pred", "score", "rejected")) -> DataFrame:
    """Add the language, its margin and whether it is rejected (undetermined or too close to call).

    ``names`` says what the three columns are called; they replace columns of those names.
    """
    sent = docs.sparkSession.sparkContext.broadcast(fitted)
    kept = [f for f in docs.schema.fields if f.name.lower() not in names]
    schema = T.StructType(kept + [T.StructField(name, kind) for name, kind in
                                  zip(names, (T.StringType(), T.DoubleType(), T.BooleanType()))])
    loaded: list[Classifier] = []

    def predict(columns: dict[str, list]) -> dict[str, list]:
        if not loaded:
            loaded.append(Classifier(sent.value))
        found = [loaded[0].classify(value) for value in columns[text]]
        rejected = [name == UNDETERMINED or score < least_margin for name, score in found]
        return {f.name: columns[f.name] for f in kept} | dict(zip(names, (
            [name for name, _ in found], [score for _, score in found], rejected)))

    return map_columns(docs, predict, schema)
