"""Language identification with character language models.

One interpolated Kneser-Ney model of character n-grams per language, over
words with a start and an end mark. The n-grams of all languages lie in one
sorted array of hashes per order, beside a matrix of log probabilities with a
column per language. A text gets the language with the lowest cross-entropy
per symbol. Texts whose cross-entropy lies far above that of labelled texts
of the same length are flagged as rejected.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.llm.common import texts

ORDER = 4
# Labelled documents per language from which the models are learned.
SAMPLE_PER_LANGUAGE = 400
# How many times the sample is drawn before its texts are ordered.
CANDIDATES = 4.0
# Every so many sampled documents, one calibrates instead.
CALIBRATION_SHARE = 5
# Fewest calibration texts of one language and range of lengths, and most such ranges.
BAND_TEXTS = 20
BANDS = 4
# A text is rejected from this many times the distance between the median and the 90th percentile of its band.
SPREADS = 6.0
# Least such distance, in nats per symbol. Noise and quotes in a known language
# add up to about a nat, other scripts and languages more than 1.5.
LEAST_SPREAD = 0.25
# Texts whose words are scored together, which bounds a task's memory.
TEXTS_AT_ONCE = 250
UNKNOWN = "und"
# Odd factors that spread symbols over 64 bits and tell their places apart.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FACTOR = 0xD6E8FEB86659FD93


@dataclass
class Symbols:
    """N-grams of a list of words; position 0 of each word is its start mark."""

    grams: list[np.ndarray]  # by order less one: hash of the n-gram that ends at each position
    place: np.ndarray
    word: np.ndarray

    @classmethod
    def of(cls, listed: Sequence[str], order: int) -> Symbols:
        joined = "".join(["\x01" + word + "\x02" for word in listed])
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
        lengths = np.fromiter(map(len, listed), np.int64, len(listed)) + 2
        word = np.repeat(np.arange(len(listed)), lengths)
        place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        mixed = (codes + np.uint64(1)) * _BASE
        mixed ^= mixed >> np.uint64(29)
        grams = [mixed]
        for size in range(2, order + 1):
            longer = grams[-1].copy()
            longer[size - 1 :] += mixed[: len(mixed) - size + 1] * np.uint64(pow(_FACTOR, size - 1, 1 << 64))
            grams.append(longer)
        return cls(grams, place, word)


@dataclass
class LanguageModels:
    """Kneser-Ney models of several languages in shared sorted hash arrays."""

    languages: list[str]
    order: int
    grams: list[np.ndarray]
    scores: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]
    unseen: np.ndarray
    # Per language and band of lengths: the band's least and median symbols, and the median and spread of its cross-entropies.
    bands: np.ndarray | None = None
    sharpness: float = 1.0

    @classmethod
    def learn(cls, samples: dict[str, list[bytes]], order: int = ORDER) -> LanguageModels:
        languages = sorted(samples)
        counted = [_counts(samples[language], order) for language in languages]
        grams, scores, contexts, backoffs = [], [], [], []
        alphabet = len(np.unique(np.concatenate([tables[0][0] for tables in counted]))) + 1
        below = np.full((1, len(languages)), 1.0 / alphabet)
        unseen = np.ones(len(languages))
        for size in range(1, order + 1):
            known = np.unique(np.concatenate([tables[size - 1][0] for tables in counted]))
            led = np.unique(np.concatenate([tables[size - 1][1] for tables in counted]))
            suffix = np.zeros(len(known), dtype=np.uint64)
            context = np.zeros(len(known), dtype=np.uint64)
            seen, factor = np.zeros((len(known), len(languages))), np.ones((len(led), len(languages)))
            for column, tables in enumerate(counted):
                found, before, shorter, count = tables[size - 1]
                if not len(found):
                    continue
                at, of = np.searchsorted(known, found), np.searchsorted(led, before)
                suffix[at], context[at] = shorter, before
                once, twice = (count == 1).sum(), (count == 2).sum()
                discount = min(0.95, max(0.1, once / max(1, once + 2 * twice)))
                total = np.bincount(of, count, len(led))
                kinds = np.bincount(of, minlength=len(led))
                here = total > 0
                factor[here, column] = discount * kinds[here] / total[here]
                seen[at, column] = (count - discount) / total[of]
            shorter_scores = below if size == 1 else below[np.searchsorted(grams[-1], suffix)]
            below = seen + factor[np.searchsorted(led, context)] * shorter_scores
            if size == 1:
                unseen = factor[0] / alphabet
            grams.append(known)
            scores.append(np.log(below))
            contexts.append(led)
            backoffs.append(np.log(factor))
        return cls(languages, order, grams, [s.astype(np.float32) for s in scores], contexts, [b.astype(np.float32) for b in backoffs], np.log(unseen))

    def word_scores(self, listed: Sequence[str]) -> np.ndarray:
        """Log probability of each word in each language; the last column counts its symbols."""
        symbols = Symbols.of(listed, self.order)
        total = np.zeros((len(symbols.place), len(self.languages)))
        open_at = np.flatnonzero(symbols.place > 0)
        for size in range(self.order, 0, -1):
            here = open_at[symbols.place[open_at] >= size - 1]
            gram = symbols.grams[size - 1][here]
            at = np.minimum(np.searchsorted(self.grams[size - 1], gram), len(self.grams[size - 1]) - 1)
            found = self.grams[size - 1][at] == gram
            total[here[found]] += self.scores[size - 1][at[found]]
            missed = here[~found]
            if size > 1:
                before = symbols.grams[size - 2][missed - 1]
                of = np.minimum(np.searchsorted(self.contexts[size - 1], before), len(self.contexts[size - 1]) - 1)
                known = self.contexts[size - 1][of] == before
                total[missed[known]] += self.backoffs[size - 1][of[known]]
            else:
                total[missed] += self.unseen
            short = open_at[symbols.place[open_at] < size - 1]
            open_at = np.concatenate([short, missed])
        starts = np.flatnonzero(symbols.place == 0)
        summed = np.add.reduceat(total, starts, axis=0) if len(starts) else total
        sizes = np.diff(np.append(starts, len(total))) - 1
        return np.column_stack([summed, sizes])

    def entropies(self, documents: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per symbol of each text in each language, and the texts' symbols (at least one)."""
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        listed = [document.split() for document in documents]
        codes = np.fromiter((numbers[word] for text in listed for word in text), np.int64)
        sums = np.zeros((len(documents), len(self.languages) + 1))
        if len(codes):
            by_word = self.word_scores([word.decode("utf-8", "replace") for word in numbers])
            lengths = np.fromiter(map(len, listed), np.int64, len(listed))
            some = np.flatnonzero(lengths)
            starts = (np.cumsum(lengths) - lengths)[some]
            for column in range(sums.shape[1]):
                sums[some, column] = np.add.reduceat(by_word[codes, column], starts)
        symbols = np.maximum(sums[:, -1], 1)
        return -sums[:, :-1] / symbols[:, None], symbols

    def calibrate(self, samples: dict[str, list[bytes]]) -> None:
        """Set the rejection limit and the sharpness of the score from labelled texts kept apart."""
        truth = [column for column, language in enumerate(self.languages) for _ in samples.get(language, [])]
        if len(truth) < 10:
            return
        entropy, symbols = self.entropies([text for language in self.languages for text in samples.get(language, [])])
        own = entropy[np.arange(len(truth)), truth]
        everyone = np.arange(len(truth))
        by_language = [np.flatnonzero(np.array(truth) == column) for column in range(len(self.languages))]
        self.bands = np.array([_bands(own[of], symbols[of]) for of in (part if len(part) >= BAND_TEXTS else everyone for part in by_language)])
        losses = {}
        for sharpness in 2.0 ** np.arange(-2, 8):
            sure = _posterior(entropy, sharpness)[np.arange(len(truth)), truth]
            losses[float(sharpness)] = -float(np.log(np.maximum(sure, 1e-9)).mean())
        self.sharpness = min(losses, key=losses.get)


    def misfits(self, entropy: np.ndarray, symbols: np.ndarray, language: np.ndarray) -> np.ndarray:
        """Whether each text's cross-entropy lies far above that of labelled texts of its language and length."""
        if self.bands is None:
            return np.zeros(len(entropy), dtype=bool)
        band = (self.bands[language, 1:, 0] <= symbols[:, None]).sum(axis=1)
        _, size, usual, spread = self.bands[language, band].T
        return entropy > usual + SPREADS * spread * np.sqrt(np.maximum(1.0, size / symbols))


def _bands(entropy: np.ndarray, symbols: np.ndarray) -> list[tuple[float, float, float, float]]:
    """The bands of one language. Percentiles are not moved by a few junk, mislabelled or very long texts."""
    parts = np.array_split(np.argsort(symbols, kind="stable"), max(1, min(BANDS, len(symbols) // BAND_TEXTS)))
    found = []
    for part in parts:
        usual, high = np.median(entropy[part]), np.quantile(entropy[part], 0.9, method="lower")
        found.append((float(symbols[part].min()), float(np.median(symbols[part])), float(usual), max(LEAST_SPREAD, float(high - usual))))
    return found + [(np.inf, 1.0, 0.0, 0.0)] * (BANDS - len(found))


def _posterior(entropy: np.ndarray, sharpness: float) -> np.ndarray:
    weight = np.exp(-sharpness * (entropy - entropy.min(axis=1, keepdims=True)))
    return weight / weight.sum(axis=1, keepdims=True)


def _counts(documents: list[bytes], order: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per order: distinct n-grams, their contexts, their suffixes and their Kneser-Ney counts.

    The longest n-grams, and those at a word's start, count as often as they
    occur; all others by how many different symbols precede them.
    """
    counter = Counter(word for document in documents for word in document.split())
    symbols = Symbols.of([word.decode("utf-8", "replace") for word in counter], order)
    times = np.fromiter(counter.values(), np.int64, len(counter))[symbols.word]
    tables = []
    for size in range(1, order + 1):
        at = np.flatnonzero((symbols.place >= size - 1) & (symbols.place > 0))
        found, first, back = np.unique(symbols.grams[size - 1][at], return_index=True, return_inverse=True)
        if size == order:
            count = np.bincount(back, times[at], len(found))
        else:
            start = symbols.place[at] == size - 1
            count = np.bincount(back[start], times[at][start], len(found))
            _, distinct = np.unique(symbols.grams[size][at][~start], return_index=True)
            count += np.bincount(back[~start][distinct], minlength=len(found))
        zero = np.zeros(len(at), dtype=np.uint64)
        before = symbols.grams[size - 2][at - 1] if size > 1 else zero
        shorter = symbols.grams[size - 2][at] if size > 1 else zero
        tables.append((found, before[first], shorter[first], count))
    return tables


def learn_languages(docs: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModels | None:
    """Learn from at most ``sample_per_language`` whole texts of each value of ``lang``.

    Takes the texts with the smallest hashes. A language's count first tells
    how small the hashes must be for a few times the sample, so that no task
    sorts more than those, however common a language is. Returns None without
    any labelled text that has a letter.
    """
    labelled = docs.select("doc_id", "lang", "text").where(F.col("lang").isNotNull())
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("docs")).collect()
    if not counts:
        return None
    share = F.create_map(*[F.lit(part) for row in counts for part in (row["lang"], CANDIDATES * sample_per_language / row["docs"])])
    draw = F.xxhash64("doc_id", F.lower("text"))
    first = Window.partitionBy("lang").orderBy("draw")
    sample = (
        labelled.withColumn("draw", draw)
        .where((F.col("draw") / 2.0**64 + 0.5 <= share[F.col("lang")]) & F.col("text").rlike(r"\p{L}"))
        .withColumn("place", F.row_number().over(first))
        .where(F.col("place") <= sample_per_language)
        .select("lang", "place", F.lower("text").alias("text"))
        .collect()
    )
    learn: dict[str, list[bytes]] = defaultdict(list)
    check: dict[str, list[bytes]] = defaultdict(list)
    for row in sample:
        (check if row["place"] % CALIBRATION_SHARE == 0 else learn)[row["lang"]].append(row["text"].encode())
    if not learn:
        return None
    models = LanguageModels.learn(learn)
    models.calibrate(check)
    return models


def identify_languages(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected`` to the documents.

    A text that is null or has no letter gets ``und``, score 0 and is
    rejected. Any other gets the best language; ``rejected`` tells that it
    fits none. Every column of ``docs`` stays, but for those three names.
    """
    kept = docs.drop("lang_pred", "score", "rejected")
    added = StructType().add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    schema = StructType([*kept.schema.fields, *added.fields])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(start, TEXTS_AT_ONCE)
                column = batch.column(batch.schema.get_field_index("text"))
                letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                names, sure = np.full(batch.num_rows, UNKNOWN, dtype=object), np.zeros(batch.num_rows)
                rejected = np.ones(batch.num_rows, dtype=bool)
                if models is not None and letters.any():
                    entropy, symbols = models.entropies(texts(pc.utf8_lower(column)))
                    best = entropy.argmin(axis=1)
                    at = np.arange(len(best))
                    names[letters] = np.array(models.languages, dtype=object)[best[letters]]
                    sure[letters] = _posterior(entropy, models.sharpness)[at, best][letters]
                    rejected = ~letters | models.misfits(entropy[at, best], symbols, best)
                added = [pa.array(names, pa.string()), pa.array(sure), pa.array(rejected)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "lang_pred", "score", "rejected"])

    return kept.mapInArrow(identify, schema)
