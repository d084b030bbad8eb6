"""Pack token sequences without padding and without mixing documents.

Power-of-two decomposition: a document's tokens are cut into pieces whose
lengths are the powers of two that add up to its length, longest first and at
most the sequence limit. Each piece is a sequence of its own; sequences of
equal length form a bucket from which batches are drawn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import texts

SEQUENCE_LIMIT = 4096
END_OF_DOCUMENT = 2
# Words whose ids a Python worker remembers in each of its two generations.
REMEMBERED_WORDS = 300_000

# A word of these characters needs no Unicode normalisation.
_SIMPLE = re.compile(r"[!-&(-~¡-¬®-ÿ]+")
_PARTS = re.compile(r"[A-Za-zªµºÀ-ÖØ-öø-ÿ]+|[0-9²³¹¼½¾]|[^A-Za-z0-9ªµºÀ-ÖØ-öø-ÿ²³¹¼½¾]+")


class WordIds(dict):
    """The token ids of words, each encoded once, as little-endian 32-bit integers.

    The tokenizer must drop white space and never join text across it, as the
    lower-casing word tokenizers with end-of-word marks do; a text's ids are
    then those of its words in turn. Plain words go straight to the
    tokenizer's model; all others take its whole path.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        marks = ByteLevel(add_prefix_space=False, use_regex=False)
        self.marks = {code: marks.pre_tokenize_str(chr(code))[0][0] for code in [*range(33, 127), *range(161, 256)]}
        self.packed = [number.to_bytes(4, "little") for number in range(self.tokenizer.get_vocab_size())]
        self.parts: dict[str, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word.decode())
        if len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def encode(self, word: str) -> bytes:
        if "<|" in word or not _SIMPLE.fullmatch(word):
            return b"".join([self.packed[number] for number in self.tokenizer.encode(word, add_special_tokens=False).ids])
        return b"".join([self.part(part) for part in _PARTS.findall(word.lower())])

    def part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            if len(self.parts) >= REMEMBERED_WORDS:
                self.parts.clear()
            ids = self.parts[part] = b"".join(
                [self.packed[token.id] for token in self.tokenizer.model.tokenize(part.translate(self.marks))]
            )
        return ids


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The tokenizer's words, kept by a Python worker from task to task."""
    return WordIds(path)


def piece_lengths(tokens: int, limit: int = SEQUENCE_LIMIT) -> list[int]:
    """Powers of two, at most ``limit``, that add up to ``tokens``, longest first."""
    whole, rest = divmod(tokens, limit)
    return [limit] * whole + [1 << bit for bit in range(limit.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, limit: int = SEQUENCE_LIMIT, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Cut every document into sequences whose lengths are powers of two.

    A document is its text's token ids and one ``end`` id; a null text is
    empty. Returns one row per piece: ``doc_id``, ``start`` (the document's
    ids before it), ``length``, ``doc_tokens``, ``tokens`` (little-endian
    unsigned 32-bit ids), ``sequence_id`` and ``offset`` (always 0, a piece
    being a whole sequence). Repeated rows are packed once each. ``limit`` is
    a power of two. The tokenizer file lies at one path on every machine.
    """
    if limit & (limit - 1) or limit < 1:
        raise ValueError(f"the sequence limit must be a power of two, not {limit}")
    last = end.to_bytes(4, "little")
    schema = pa.schema(
        [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("tokens", pa.binary())]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_ids(tokenizer_path)
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts(batch["text"])):
                listed = text.split() if b"<|" in text else text.lower().split()
                ids = b"".join([ids_of[word] for word in listed]) + last
                start, total = 0, len(ids) // 4
                for length in piece_lengths(total, limit):
                    rows.append((doc_id, start, length, total, ids[4 * start : 4 * (start + length)]))
                    start += length
                held += len(ids)
                if held > 16_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, tokens binary"
    )
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
