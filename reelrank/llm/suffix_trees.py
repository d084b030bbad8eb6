"""Score texts with a probabilistic suffix tree over words.

The model predicts each word, and the end of the text, from the words before
it. Every run of up to ``LONGEST_CONTEXT`` words that training texts hold at
least twice is a context. A context's own next words are mixed into what its
next shorter suffix predicts, down to the frequencies of single words. Words
that no training text has share one outcome.

The top of the tree, contexts of frequent words, is small enough to be sent to
every task. It keeps a context only where its next words diverge from those of
its longest kept suffix. All other contexts, however rare, stay distributed:
the runs of words of all texts are counted by a shuffle and the counts brought
back to the texts. How much a context of some length and frequency weighs is
learned from how well such contexts predict training texts that are left out.

Texts are handled in blocks: a block holds some thousand texts as numbers
into a dictionary of the block's distinct words, so what is shuffled are
packed arrays of a block's distinct runs and not single words of texts. Blocks
are written once; each round of counting writes only the counts it adds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import texts, words
from reelrank.session import materialize, scratch_path, shuffles_removed

# How often a context, and a next word in a context's own distribution, must occur to be
# sent to every task: this many times the square root of the number of training words.
LEAST_CONTEXT = 1 / 12
LEAST_PAIR = 1 / 700
LONGEST_SENT = 2
# The longest context in words; all that occur twice count.
LONGEST_CONTEXT = 3
DISCOUNT = 0.5
# What the simple baseline adds to every count.
BASE_ADDED = 0.1
# Stands for a ratio of zero among logarithms.
NEVER = -(10**6)
BLOCK_WORDS = 1_000_000
WORDS_AT_ONCE = 200_000
# Runs of words that one task adds up at once.
RUNS_AT_ONCE = 2_000_000
HASH_BITS = 56
# The end of a text, and what stands before its first word. No word is empty.
END = xxhash.xxh64_intdigest(b"", 42) >> (64 - HASH_BITS)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0, compressed. Bytes of equal rank lie together, as far as the largest number has any."""
    values = values.astype(np.int64, copy=False)
    ranks = np.empty(((int(values.max(initial=0)).bit_length() + 7) // 8, len(values)), np.uint8)
    for rank, row in enumerate(ranks):
        row[:] = values >> (8 * rank)
    return len(values).to_bytes(8, "little") + len(ranks).to_bytes(1, "little") + pa.compress(ranks, "zstd", asbytes=True)


def unpack(value: pa.BinaryScalar) -> np.ndarray:
    packed = value.as_buffer()
    size, ranks = int.from_bytes(packed[:8], "little"), packed[8]
    values = np.zeros(size, dtype=np.int64)
    for rank, row in enumerate(np.frombuffer(pa.decompress(packed[9:], size * ranks, "zstd"), np.uint8).reshape(ranks, size)):
        values |= row.astype(np.int64) << (8 * rank)
    return values


def distinct_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers in order, and where among them each of ``values`` is.

    A number's high bits and its place are sorted as one integer, which is much
    faster than sorting places by number. Where numbers differ only in bits
    that find no room, and so come out of order, the places are sorted.
    """
    if not len(values):
        return values, np.zeros(0, dtype=np.int64)
    low, place_bits = values.min(), len(values).bit_length()
    cut = max(0, int(values.max() - low).bit_length() + place_bits - 63)
    order = values - low
    order >>= cut
    order <<= place_bits
    order |= np.arange(len(values))
    order.sort()
    order &= (1 << place_bits) - 1
    ordered = values[order]
    if cut and (ordered[1:] < ordered[:-1]).any():
        order = np.argsort(values)
        ordered = values[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    at = np.empty(len(values), dtype=np.int64)
    at[order] = np.cumsum(new) - 1
    return ordered[new], at


def encode_blocks(docs: DataFrame, training: Column, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Texts in blocks: ``doc_ids``, ``training``, ``lengths``, ``codes`` and ``dictionary`` (hashes of the distinct words)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def written() -> pa.RecordBatch:
            dictionary = [END, *(xxhash.xxh64_intdigest(word, 42) >> (64 - HASH_BITS) for word in numbers)]
            columns = [
                pa.array([doc_ids], pa.list_(pa.int64())),
                *(
                    pa.array([pack(values)], pa.binary())
                    for values in (np.array(learn), np.array([len(part) for part in codes]), np.concatenate(codes), np.array(dictionary))
                ),
                pa.array([held], pa.int64()),
            ]
            return pa.RecordBatch.from_arrays(columns, ["doc_ids", "training", "lengths", "codes", "dictionary", "words"])

        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = lambda: len(numbers) + 1
        doc_ids, learn, codes, held = [], [], [], 0
        for batch in batches:
            for doc_id, use, text in zip(batch["doc_id"].to_pylist(), batch["training"].to_pylist(), texts(batch["text"])):
                listed = words(text)
                part = np.zeros(len(listed) + 1, dtype=np.int32)
                part[:-1] = np.fromiter(map(numbers.__getitem__, listed), np.int32, len(listed))
                doc_ids.append(doc_id)
                learn.append(bool(use))
                codes.append(part)
                held += len(part)
                if held >= block_words:
                    yield written()
                    numbers.clear()
                    doc_ids, learn, codes, held = [], [], [], 0
        if doc_ids:
            yield written()

    schema = "doc_ids array<long>, training binary, lengths binary, codes binary, dictionary binary, words long"
    rows = docs.select(F.col("doc_id").cast("long"), training.alias("training"), "text")
    return rows.mapInArrow(encode, schema).withColumn("block", F.monotonically_increasing_id())


@dataclass
class Block:
    """One block as arrays. ``counts`` has, by length, the counts of the runs that end at each place of ``Runs``."""

    codes: np.ndarray
    dictionary: np.ndarray
    lengths: np.ndarray
    training: np.ndarray
    counts: list[np.ndarray]

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table, row: int) -> Block:
        return cls(
            unpack(batch["codes"][row]),
            unpack(batch["dictionary"][row]),
            unpack(batch["lengths"][row]),
            unpack(batch["training"][row]).astype(bool),
            [unpack(value) for value in batch["counts"][row]],
        )

    def parts(self, words_at_once: int) -> Iterator[Block]:
        """The block's texts in runs of about ``words_at_once`` words, which bounds the memory of what is computed per word."""
        ends = np.cumsum(self.lengths)
        first, start = 0, 0
        while first < len(ends):
            last = max(first + 1, int(np.searchsorted(ends, start + words_at_once, side="right")))
            counts = [times[start + first : ends[last - 1] + last] for times in self.counts]
            yield Block(self.codes[start : ends[last - 1]], self.dictionary, self.lengths[first:last], self.training[first:last], counts)
            first, start = last, int(ends[last - 1])


@dataclass
class SuffixTree:
    """States of a probabilistic suffix tree over frequent words.

    Symbol 0 stands for every word that is not frequent. A context is the
    number that its symbols form in the base of the alphabet's size, latest
    word last. ``lengths[d]`` holds the contexts of ``d + 1`` words, sorted,
    and ``first_state[d]`` the state number of the first of them.
    """

    hashes: np.ndarray
    symbols: np.ndarray
    root: np.ndarray
    lengths: list[np.ndarray] = field(default_factory=list)
    first_state: list[int] = field(default_factory=list)
    parents: np.ndarray = field(default_factory=lambda: np.zeros(1, dtype=np.int64))
    backoffs: np.ndarray = field(default_factory=lambda: np.ones(1))
    edges: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))
    chances: np.ndarray = field(default_factory=lambda: np.zeros(0))

    @property
    def size(self) -> int:
        return len(self.root)

    def read_dictionary(self, dictionary: np.ndarray) -> np.ndarray:
        """The symbol of each distinct word of a block."""
        at = np.minimum(np.searchsorted(self.hashes, dictionary), len(self.hashes) - 1)
        return np.where(self.hashes[at] == dictionary, self.symbols[at], 0)

    def context(self, symbols: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The number of the ``length`` words before each place, and whether all are frequent and in the same text."""
        number, whole = np.zeros(len(symbols), dtype=np.int64), np.ones(len(symbols), dtype=bool)
        place = np.arange(len(symbols)) - starts
        end = symbols[-1] if len(symbols) else 0
        for back in range(length, 0, -1):
            before = np.concatenate([np.full(back, end, dtype=np.int64), symbols[:-back]])[: len(symbols)]
            before = np.where(place < back, end, before)
            number = number * self.size + before
            whole &= (before > 0) & (place >= back - 1)
        return number, whole

    def states(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The state of the longest kept context before each place; 0 is the root."""
        state = np.zeros(len(symbols), dtype=np.int64)
        for length, kept in enumerate(self.lengths, 1):
            if not len(kept):
                continue
            number, whole = self.context(symbols, starts, length)
            places = np.flatnonzero(whole)
            at = np.minimum(np.searchsorted(kept, number[places]), len(kept) - 1)
            found = kept[at] == number[places]
            state[places[found]] = self.first_state[length - 1] + at[found]
        return state

    def chance(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The smoothed probability of each symbol in its state."""
        total, state = np.zeros(len(state)), state.copy()
        share, open_at = np.ones(len(state)), np.arange(len(state))
        while len(open_at):
            key = state[open_at] * self.size + symbol[open_at]
            at = np.minimum(np.searchsorted(self.edges, key), max(0, len(self.edges) - 1))
            found = (self.edges[at] == key) if len(self.edges) else np.zeros(len(key), dtype=bool)
            at_root = state[open_at] == 0
            total[open_at[found]] = share[open_at[found]] * self.chances[at[found]] if found.any() else 0.0
            ended = at_root & ~found
            total[open_at[ended]] = share[open_at[ended]] * self.root[symbol[open_at[ended]]]
            open_at = open_at[~found & ~at_root]
            share[open_at] *= self.backoffs[state[open_at]]
            state[open_at] = self.parents[state[open_at]]
        return total

    def grow(self, contexts: pd.DataFrame, pairs: pd.DataFrame) -> None:
        """Add the contexts, one word longer than the longest so far, whose next words diverge from their suffix's.

        ``contexts`` has ``context`` and ``times``; ``pairs`` has ``context``,
        ``symbol`` and ``times``. A context is kept if it makes its next words
        more likely by more nats than it has next words of its own.
        """
        length = len(self.lengths) + 1
        contexts = contexts.sort_values("context").reset_index(drop=True)
        numbers, times = contexts["context"].to_numpy(np.int64), contexts["times"].to_numpy(np.float64)
        pairs = pairs[pairs["context"].isin(numbers)].sort_values(["context", "symbol"])
        of = np.searchsorted(numbers, pairs["context"].to_numpy(np.int64))
        symbol, count = pairs["symbol"].to_numpy(np.int64), pairs["times"].to_numpy(np.float64)

        parent = np.zeros(len(numbers), dtype=np.int64)
        for shorter, kept in enumerate(self.lengths, 1):
            if len(kept):
                suffix = numbers % self.size**shorter
                at = np.minimum(np.searchsorted(kept, suffix), len(kept) - 1)
                parent = np.where(kept[at] == suffix, self.first_state[shorter - 1] + at, parent)
        below = self.chance(parent[of], symbol)
        own = (count - DISCOUNT) / times[of]
        backoff = 1.0 - np.bincount(of, own, len(numbers))
        smoothed = own + backoff[of] * below
        gain = np.bincount(of, count * np.log(smoothed / below), len(numbers))
        listed = np.bincount(of, count, len(numbers))
        gain += (times - listed) * np.log(np.maximum(backoff, 1e-12))
        keep = gain > np.bincount(of, minlength=len(numbers))

        first = len(self.parents)
        state = first + np.cumsum(keep) - 1
        self.lengths.append(numbers[keep])
        self.first_state.append(first)
        self.parents = np.concatenate([self.parents, parent[keep]])
        self.backoffs = np.concatenate([self.backoffs, backoff[keep]])
        chosen = keep[of]
        self.edges = np.concatenate([self.edges, state[of[chosen]] * self.size + symbol[chosen]])
        self.chances = np.concatenate([self.chances, smoothed[chosen]])


def least_times(tokens: int, factor: float) -> float:
    """The count from which something is frequent in ``tokens`` training words."""
    return max(1.0, factor * tokens**0.5)


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """For each word, where its text starts in the block."""
    return np.repeat(np.cumsum(lengths) - lengths, lengths).astype(np.int64)


def next_words(counted: DataFrame, tree: SuffixTree, length: int, wanted: np.ndarray, least_pair: float) -> DataFrame:
    """Training counts ``times`` of each ``symbol`` after each ``wanted`` context of ``length`` words, from ``least_pair`` on.

    The counts of runs have those of frequent words; only the words that share symbol 0 are added up.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, found = Block.of(batch, row), []
                symbol_of = tree.read_dictionary(block.dictionary)
                for part in block.parts(WORDS_AT_ONCE):
                    symbols, inner = symbol_of[part.codes], np.flatnonzero(Runs(part).place > 0)
                    # Runs are not counted behind a context that occurs once, which has one next word.
                    total = np.where(part.counts[length - 1][inner - 1] > 1, part.counts[length][inner], 1)
                    number, whole = tree.context(symbols, starts_of(part.lengths), length)
                    use = whole & np.repeat(part.training, part.lengths) & ((symbols == 0) | (total >= least_pair))
                    number, symbols, total = number[use], symbols[use], total[use]
                    at = np.minimum(np.searchsorted(wanted, number), len(wanted) - 1)
                    use = wanted[at] == number
                    found.append((at[use] * tree.size + symbols[use], total[use]))
                keys, total = map(np.concatenate, zip(*found))
                distinct, at = distinct_numbers(keys)
                times = np.zeros(len(distinct), dtype=np.int64)
                times[at] = total
                times = np.where(distinct % tree.size == 0, np.bincount(at, minlength=len(distinct)), times)
                columns = [wanted[distinct // tree.size], distinct % tree.size, times]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["context", "symbol", "times"])

    found = counted.select("codes", "dictionary", "lengths", "training", "counts").mapInArrow(count, "context long, symbol long, times long")
    times = F.when(F.col("symbol") == 0, F.sum("times")).otherwise(F.max("times"))
    return found.groupBy("context", "symbol").agg(times.alias("times")).where(F.col("times") >= least_pair)


class Runs:
    """The runs of words of a block, each named by the place of its last word.

    Every text has one place more than words and end: its start, which looks
    like an end to what follows.
    """

    def __init__(self, block: Block) -> None:
        sizes = block.lengths + 1
        self.place = np.arange(sizes.sum()) - starts_of(sizes)
        self.training = np.repeat(block.training, sizes)
        self.block = block

    def hashes(self, lengths: range) -> Iterator[tuple[int, np.ndarray]]:
        words = np.full(len(self.place), END, dtype=np.uint64)
        words[self.place > 0] = self.block.dictionary[self.block.codes]
        run = words
        for length in range(1, lengths.stop):
            if length > 1:
                run = np.concatenate([run[:1], run[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]])
                run = (run ^ (run >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
                run = (run ^ (run >> np.uint64(32))) >> np.uint64(64 - HASH_BITS)
            if length in lengths:
                yield length, run.view(np.int64)

    def asked(self, length: int) -> np.ndarray:
        """Which runs to count: those whose words before the last may be a context.

        They can't occur twice if a shorter run in them doesn't; the last of
        the block's counts has the longest that are known.
        """
        counts = self.block.counts
        if not counts:
            return self.place >= length - 1
        times = counts[-1]
        context = np.concatenate([[0], times[:-1]])
        for _ in range(length - 1 - len(counts)):
            context = np.minimum(context, np.concatenate([[0], context[:-1]]))
        return (context > 1) & (self.place >= length - 1)


def write_blocks(spark: SparkSession, blocks: DataFrame, name: str) -> DataFrame:
    """Write what blocks hold in buckets, so that what else is joined to them moves and they don't."""
    path = scratch_path(spark, name)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks.write.bucketBy(buckets, "block").option("path", path).format("parquet").saveAsTable(table)
    return spark.table(table)


def count_runs(spark: SparkSession, blocks: DataFrame, known: int, longest: int, bits: int) -> tuple[DataFrame, DataFrame]:
    """Add to ``counts`` how often training texts hold the runs of ``known + 1`` to ``longest`` words that end at each place.

    Runs whose words before the last occur less than twice count as none.
    A run's hash decides, by its first ``bits`` bits, which task adds it up.
    The second table has the sums ``tokens``, ``types``, ``once`` and
    ``twice`` by ``length``.
    """
    lengths = range(known + 1, longest + 1)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                runs = Runs(Block.of(batch, row))
                for length, hashes in runs.hashes(lengths):
                    asked = runs.asked(length)
                    distinct, at = distinct_numbers(hashes[asked])
                    times = np.bincount(at, (runs.training & (runs.place > 0))[asked], len(distinct)).astype(np.int64)
                    cuts = np.searchsorted(distinct, np.arange((1 << bits) + 1) << (HASH_BITS - bits))
                    shares = np.flatnonzero(np.diff(cuts))
                    slices = [slice(cuts[share], cuts[share + 1]) for share in shares]
                    columns = [
                        pa.array(np.full(len(shares), length)),
                        pa.array(shares),
                        pa.array(np.full(len(shares), batch["block"][row].as_py(), dtype=np.int64)),
                        pa.array([pack(np.diff(distinct[part], prepend=0)) for part in slices], pa.binary()),
                        pa.array([pack(times[part]) for part in slices], pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["length", "share", "block", "runs", "times"])

    def add_up(rows: pa.Table) -> pa.Table:
        parts = [np.cumsum(unpack(value)) for value in rows["runs"]]
        distinct, at = distinct_numbers(np.concatenate(parts))
        times = np.bincount(at, np.concatenate([unpack(value) for value in rows["times"]]), len(distinct)).astype(np.int64)
        totals = np.split(times[at], np.cumsum([len(part) for part in parts])[:-1])
        sums = {"tokens": times.sum(), "types": (times > 0).sum(), "once": (times == 1).sum(), "twice": (times == 2).sum()}
        first = np.arange(rows.num_rows) == 0
        columns = {"length": rows["length"], "share": rows["share"], "block": rows["block"], "totals": pa.array(map(pack, totals), pa.binary())}
        return pa.table(columns | {name: first * value for name, value in sums.items()})

    def answer(block_rows: pa.Table, answers: pa.Table) -> pa.Table:
        runs = Runs(Block.of(block_rows, 0))
        answers, found = answers.sort_by([("length", "ascending"), ("share", "ascending")]), []
        for length, hashes in runs.hashes(lengths):
            asked = runs.asked(length)
            times = np.zeros(len(asked), dtype=np.int64)
            of = [unpack(value) for value, given in zip(answers["totals"], answers["length"].to_pylist()) if given == length]
            if of:
                times[asked] = np.concatenate(of)[distinct_numbers(hashes[asked])[1]]
            found.append(pack(times))
        return pa.table({"block": block_rows["block"], "added": pa.array([found], pa.list_(pa.binary()))})

    held = blocks.drop("doc_ids", "words")
    asked = held.mapInArrow(ask, "length long, share long, block long, runs binary, times binary")
    sums = "tokens long, types long, once long, twice long"
    added = asked.groupBy("length", "share").applyInArrow(add_up, f"length long, share long, block long, totals binary, {sums}")
    with shuffles_removed(spark):
        answers = materialize(spark, added, "run-counts")
        given = answers.select("block", "length", "share", "totals").groupBy("block")
        counts = write_blocks(spark, held.groupBy("block").cogroup(given).applyInArrow(answer, "block long, added array<binary>"), "block-counts")
    counted = blocks.join(counts, "block").withColumn("counts", F.concat("counts", "added")).select(blocks.columns)
    return counted, answers.groupBy("length").agg(*(F.sum(name).alias(name) for name in ("tokens", "types", "once", "twice")))


def sent_tree(counted: DataFrame, tokens: int, discount: float, longest: int) -> SuffixTree:
    """The top of the tree: the contexts of up to ``longest`` frequent words."""
    least_context = least_times(tokens, LEAST_CONTEXT)

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block.of(batch, row)
                totals = np.zeros(len(block.dictionary), dtype=np.int64)
                totals[block.codes] = block.counts[0][Runs(block).place > 0]
                use = totals >= least_context
                # The end, which every text has.
                use[0] = True
                yield pa.RecordBatch.from_arrays([pa.array(block.dictionary[use]), pa.array(totals[use])], ["word", "total"])

    frequent = counted.drop("doc_ids").mapInArrow(list_words, "word long, total long").distinct().toPandas().sort_values("word")
    root = np.concatenate([[0.0], (frequent["total"].to_numpy(np.float64) - discount) / tokens])
    root[0] = 1.0 - root.sum()
    tree = SuffixTree(frequent["word"].to_numpy(np.int64), np.arange(1, len(frequent) + 1), root)
    end = int(np.searchsorted(tree.hashes, END)) + 1
    contexts = pd.DataFrame({"context": tree.symbols, "times": frequent["total"].to_numpy(np.int64)})
    for length in range(1, longest + 1):
        contexts = contexts[contexts["times"] >= least_context].sort_values("context")
        if not len(contexts) or root[0] <= 0:
            break
        often = next_words(counted, tree, length, contexts["context"].to_numpy(np.int64), least_times(tokens, LEAST_PAIR)).toPandas()
        tree.grow(contexts, often)
        # Nothing follows the end of a text.
        longer = often[(often["symbol"] > 0) & (often["symbol"] != end)]
        contexts = pd.DataFrame({"context": longer["context"] * tree.size + longer["symbol"], "times": longer["times"]})
    return tree


def sent_chances(tree: SuffixTree | None, block: Block, tokens: int, types: int, discount: float) -> Iterator[tuple[Block, np.ndarray]]:
    """The block in parts, each with the probability of its words by the top of the tree; without one they are certain."""
    symbol_of = tree.read_dictionary(block.dictionary) if tree else None
    for part in block.parts(WORDS_AT_ONCE):
        if not tree:
            yield part, np.ones(len(part.codes))
            continue
        symbols, total = symbol_of[part.codes], part.counts[0][Runs(part).place > 0]
        single = np.where(total > 0, (total - discount) / tokens, discount * types / tokens) / max(tree.root[0], 1e-300)
        yield part, tree.chance(tree.states(symbols, starts_of(part.lengths)), symbols) * np.where(symbols == 0, single, 1.0)


def contexts_of(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By length of context: the words behind one that occurs twice, how often it occurs, and how often with that word."""
    at = np.flatnonzero(Runs(block).place > 0)
    for shorter, longer in zip(block.counts, block.counts[1:]):
        context = shorter[at - 1]
        known = np.flatnonzero(context > 1)
        yield known, context[known], longer[at[known]]


def learn_weights(blocks: DataFrame, longest_context: int, chances: Callable[[Block], Iterator[tuple[Block, np.ndarray]]]) -> np.ndarray:
    """How much contexts weigh against their suffixes, by length and by the binary logarithm of their frequency.

    Every training word is predicted from the other occurrences of its context.
    The weight is the one that makes these predictions likeliest, so contexts
    whose next words don't diverge from their suffixes' weigh nothing.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, chance in (found for row in range(batch.num_rows) for found in chances(Block.of(batch, row))):
                learn = np.repeat(part.training, part.lengths)
                for length, (known, context, pair) in enumerate(contexts_of(part), 1):
                    use = learn[known]
                    known, context, pair = known[use], context[use], pair[use]
                    own = (pair - 1) / (context - 1)
                    ratio = np.where(own > 0, np.round(4 * np.log2(np.maximum(own, 1e-300) / chance[known])), NEVER).astype(np.int64)
                    # Size and ratio as one number, which sorts much faster than pairs.
                    cells, times = np.unique((np.log2(context).astype(np.int64) << 32) + ratio - NEVER, return_counts=True)
                    columns = [np.full(len(times), length), cells >> 32, (cells & 0xFFFFFFFF) + NEVER, times]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["length", "size", "ratio", "times"])
                    chance[known] = (chance[known] + own) / 2

    compared = blocks.drop("doc_ids").mapInArrow(compare, "length long, size long, ratio long, times long")
    weights, tried = np.zeros((longest_context + 1, 64)), np.linspace(0, 0.99, 100)
    for (length, size), cells in compared.groupBy("length", "size", "ratio").agg(F.sum("times").alias("times")).toPandas().groupby(["length", "size"]):
        ratio = np.where(cells["ratio"] == NEVER, 0.0, 2.0 ** (cells["ratio"] / 4))
        weights[length, size] = tried[np.argmax(cells["times"].to_numpy() @ np.log(1 - tried + np.outer(ratio, tried)))]
    return weights


def score_texts(spark: SparkSession, docs: DataFrame, training: Column, longest_context: int = LONGEST_CONTEXT) -> DataFrame:
    """Log10 probability of every text, learned from the rows where ``training`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (of
    them, those that training texts have), ``train_tokens``, ``base_score``
    (single words with 0.1 added to every count) and ``score`` (the suffix
    tree). A null text counts as empty and is one end. Repeated rows are
    scored, and learned from, once each. Without training texts every outcome
    is the unknown one, with probability one. An empty table gives an empty
    result.
    """
    encoded = encode_blocks(docs, F.coalesce(training, F.lit(False))).withColumn("counts", F.array().cast("array<binary>"))
    blocks = write_blocks(spark, encoded, "text-blocks")
    held = blocks.agg(F.sum("words")).first()[0] or 0
    bits = max(0, (held // RUNS_AT_ONCE).bit_length())
    # Pairs are counted first: where one is rare, so are all longer runs that hold it.
    counted, sums = count_runs(spark, blocks, 0, min(2, longest_context + 1), bits)
    single = sums.where("length = 1").first()
    tokens, types, once, twice = (single["tokens"], single["types"], single["once"], single["twice"]) if single else (0, 0, 0, 0)
    if tokens and longest_context > 1:
        counted, _ = count_runs(spark, counted, 2, longest_context + 1, bits)
    discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))
    base_total = tokens + BASE_ADDED * (types + 1)
    tree = sent_tree(counted, tokens, discount, min(LONGEST_SENT, longest_context)) if tokens else None

    def chances(block: Block) -> Iterator[tuple[Block, np.ndarray]]:
        return sent_chances(tree, block, tokens, types, discount)

    weights = learn_weights(counted, longest_context, chances) if tokens else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, first = batch["doc_ids"][row].values, 0
                for part, chance in chances(Block.of(batch, row)):
                    total = part.counts[0][Runs(part).place > 0]
                    if tree:
                        for length, (known, context, pair) in enumerate(contexts_of(part), 1):
                            weight = weights[length, np.log2(context).astype(np.int64)]
                            chance[known] = (1 - weight) * chance[known] + weight * pair / context
                    begins = np.cumsum(part.lengths) - part.lengths
                    by_word = ((total > 0).astype(np.int64), np.log10((total + BASE_ADDED) / base_total), np.log10(chance))
                    columns = [doc_ids.slice(first, len(begins)), pa.array(part.lengths), *(pa.array(np.add.reduceat(values, begins)) for values in by_word)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])
                    first += len(begins)

    scored = counted.mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))
