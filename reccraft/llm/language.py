"""Language identification with n-gram filters that hold a bit per language.

Training counts the character trigrams of each language's texts and keeps
those that are typical: frequent enough in the language and not much rarer
there than in another one, which shuts out what stray foreign passages leave
behind. In a script with thousands of characters hardly any trigram is
frequent; there, the most frequent ones that make up half of the language's
text together are kept, however rare each is. All languages share one Bloom filter whose slots are bit masks, so one
lookup, an AND over a trigram's slots, returns every language that contains
it. A text's score for a language is the share of its trigrams found there,
corrected for the filter's known rate of false positives; the highest share
decides.

Only letters count; any other characters separate words. A text that is null
or has no letter gets ``UNKNOWN`` and score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reccraft.llm.shared import Shared
from reccraft.llm.text import scramble
from reccraft.session import checkpoint

UNKNOWN = "und"
MIN_SHARE = 2e-5
MIN_COVER = 0.5
MIN_RATIO = 0.2

_HASHES = 3
_SLOTS_PER_GRAM = 16
_CHUNK = 1 << 21


def letter_table() -> np.ndarray:
    """Code point to itself if it is a letter, otherwise to a space."""
    points = np.arange(0x110000, dtype=np.uint32)
    letter = np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
    return np.where(letter, points, 32).astype(np.uint32)


def trigrams(text: str | None, letters: np.ndarray) -> np.ndarray:
    """Every trigram of the lower-cased words, each word between two spaces.

    One-letter words count too; trigrams with a space in the middle don't.
    """
    if not text:
        return np.empty(0, np.uint64)
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    points = letters[points].astype(np.uint64)
    middle = points[1:-1]
    grams = (points[:-2] << np.uint64(42)) | (middle << np.uint64(21)) | points[2:]
    return grams[middle != 32]


def _merged(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(grams, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64)


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trigram counts of a whole partition; memory holds distinct trigrams only."""
    letters = letter_table()
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    waiting: dict[str, list[np.ndarray]] = {}

    def settle(language: str) -> None:
        grams = np.concatenate(waiting.pop(language))
        found, counts = np.unique(grams, return_counts=True)
        if language in totals:
            found, counts = _merged(np.concatenate([totals[language][0], found]),
                                    np.concatenate([totals[language][1], counts]))
        totals[language] = found, counts

    for batch in batches:
        for text, language in zip(batch["text"], batch["language"]):
            held = waiting.setdefault(language, [])
            held.append(trigrams(text, letters))
            if len(held) > 500 or len(held[-1]) > _CHUNK:
                settle(language)
    for language in list(waiting):
        settle(language)
    for language, (grams, counts) in totals.items():
        yield pd.DataFrame({"language": language, "gram": grams.view(np.int64), "n": counts})


@dataclass
class LanguageFilter:
    """Slots of language bits, in as many 64-bit masks side by side as it takes."""
    languages: list[str]
    common: int
    slots: np.ndarray
    false_rates: np.ndarray
    letters: np.ndarray
    # The share of each language's own labelled text that its trigrams make up.
    own_shares: dict[str, float]

    @classmethod
    def of(cls, grams: pd.DataFrame, totals: dict[str, int]) -> LanguageFilter:
        languages = sorted(totals)
        size = 1 << max(10, int(np.ceil(np.log2(max(1, len(grams)) * _SLOTS_PER_GRAM))))
        slots = np.zeros((size, (len(languages) + 63) // 64 or 1), np.uint64)
        number = grams["language"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)
        for at in _slots_of(grams["gram"].to_numpy(np.int64).view(np.uint64), size):
            np.bitwise_or.at(slots, (at, number // 64), np.uint64(1) << (number % 64).astype(np.uint64))
        filled = np.array([np.mean((slots[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)) for i in range(len(languages))])
        common = max(range(len(languages)), key=lambda i: totals[languages[i]], default=0)
        return cls(languages, common, slots, filled ** _HASHES, letter_table(), grams.groupby("language")["share"].sum().to_dict())

    def shares(self, grams: np.ndarray) -> np.ndarray:
        """Corrected share of the trigrams that each language contains."""
        held = None
        for at in _slots_of(grams, len(self.slots)):
            held = self.slots[at] if held is None else held & self.slots[at]
        counts = np.array([np.count_nonzero(held[:, i // 64] & np.uint64(1 << i % 64)) for i in range(len(self.languages))])
        return np.clip((counts / len(grams) - self.false_rates) / (1 - self.false_rates), 0, 1)

    def predict(self, text: str | None) -> tuple[str, float]:
        grams = trigrams(text, self.letters)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        shares = self.shares(grams)
        best = int(np.argmax(shares))
        if shares[best] == 0:
            return self.languages[self.common], 0.0
        return self.languages[best], float(shares[best])


def _slots_of(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
    mixed = scramble(grams)
    step = (mixed >> np.uint64(32)) | np.uint64(1)
    for i in range(_HASHES):
        yield ((mixed + np.uint64(i) * step) & np.uint64(size - 1)).astype(np.int64)


def learn_languages(docs: DataFrame, text: str = "text", language: str = "lang",
                    min_share: float = MIN_SHARE, min_ratio: float = MIN_RATIO,
                    min_cover: float = MIN_COVER) -> LanguageFilter:
    """The filter for all languages that label texts in ``docs``.

    Rows without a text or a language teach nothing. What reaches the driver
    is at most ``1 / min_share`` trigrams of a language or, if those make up
    less than ``min_cover`` of its text, as many as it takes to get there.
    """
    labelled = docs.filter(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(text).alias("text"), F.col(language).alias("language"))
    counts = checkpoint(labelled.mapInPandas(_count_batches, "language string, gram long, n long")
                        .groupBy("language", "gram").agg(F.sum("n").alias("n")))
    # Trigrams with the same count are kept or left out together, so the few
    # distinct counts of a language are enough to find the least one to keep.
    levels = counts.groupBy("language", "n").agg(F.sum("n").alias("held"))
    own = Window.partitionBy("language")
    total, covered = F.sum("held").over(own), F.sum("held").over(own.orderBy(F.desc("n")))
    least = (levels.select("language", "n", total.alias("total"), (covered - F.col("held")).alias("above"))
             .filter((F.col("n") / F.col("total") >= min_share) | (F.col("above") < min_cover * F.col("total")))
             .groupBy("language").agg(F.min("n").alias("least"), F.first("total").alias("total")))
    frequent = (counts.join(F.broadcast(least), "language").filter(F.col("n") >= F.col("least"))
                .select("language", "gram", "n", (F.col("n") / F.col("total")).alias("share")))
    most = F.max("share").over(Window.partitionBy("gram"))
    kept = (frequent.withColumn("most", most).filter(F.col("share") >= min_ratio * F.col("most"))
            .select("language", "gram", "n", "share").toPandas())
    return LanguageFilter.of(kept, kept.groupby("language")["n"].sum().to_dict())


def identify_languages(docs: DataFrame, model: LanguageFilter, text: str = "text", into: str = "identified") -> DataFrame:
    """Add ``into``: a struct of ``language``, ``score`` (0 to 1) and
    ``own_score``, which the language's labelled texts reach on average (by
    length), for each row."""
    shared = Shared(docs.sparkSession, model)

    @F.pandas_udf("language string, score double, own_score double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([shared.value.predict(t) for t in texts], columns=["language", "score"])
        return found.assign(own_score=found["language"].map(shared.value.own_shares).astype(float))

    return docs.withColumn(into, identified(F.col(text)))
