"""The columns that the jobs report, each computed again in plain Python. All texts are made up."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from reelrank.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows():
    draw = random.Random(11)
    parts = ["the", "of", "Ran", "sel", "to", "É", "dor", "😀", "7", "ta."]
    rows = []
    for n in range(150):
        words = ["".join(draw.choices(parts, k=draw.randint(1, 2))) for _ in range(draw.randint(0, 40))]
        rows.append((3 * n - 20, draw.choice([" ", "\n", "\n\n"]).join(words), "one", draw.choice(["a", "b", None])))
    return [*rows, (1_000_000, None, None, None), (1_000_001, "", None, "a"), (1_000_002, "same", None, "a"), (1_000_003, "same", None, "a")]


ROWS = made_up_rows()
TEXTS = {row[0]: row[1] or "" for row in ROWS}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    return path


def lower(text):
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text)


def checksum(doc_id):
    return zlib.crc32(str(doc_id).encode())


def test_text_scores(spark, folder):
    tokens = {doc_id: [*WORD.findall(lower(text)), None] for doc_id, text in TEXTS.items()}
    counts = Counter(token for doc_id, found in tokens.items() if checksum(doc_id) % 10 for token in found)
    total, distinct = sum(counts.values()), len(counts)
    found = {row.doc_id: row for row in jobs.text_scores(spark, folder).collect()}
    assert found.keys() == tokens.keys()
    for doc_id, row in found.items():
        mine = tokens[doc_id]
        base = math.fsum(math.log10((counts[token] + 0.1) / (total + 0.1 * (distinct + 1))) for token in mine)
        known = sum(counts[token] > 0 for token in mine)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (checksum(doc_id) % 10 == 0, len(mine), known, total)
        assert row.base_score == pytest.approx(base, rel=1e-9)
        assert -math.inf < row.score < 0


def test_text_fingerprints(spark, folder):
    order = sorted(TEXTS)
    found = {row.doc_id: row for row in jobs.text_fingerprints(spark, folder).collect()}
    assert found.keys() == TEXTS.keys()
    for doc_id, after in zip(order, [*order[1:], order[0]]):
        text, other, row = TEXTS[doc_id], TEXTS[after], found[doc_id]
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint == row.edited_fingerprint) == (text == edited)
        assert (row.fingerprint == found[after].fingerprint) == (text == other)
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1


def test_document_shards(spark, folder):
    rows = jobs.document_shards(spark, folder).collect()
    slots, sizes, shards = defaultdict(list), Counter(), defaultdict(set)
    for row in rows:
        text = TEXTS[row.doc_id].encode()
        assert (row["size"], row.text_crc32, row.law, row.grown_shard) == (len(text) + 1, zlib.crc32(text), "bytes", None)
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row["size"]
        shards[text].add(row.shard)
    assert sorted(row.doc_id for row in rows) == sorted(TEXTS)
    assert set(slots) == set(range(8)) and all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 20
    assert all(len(found) == 1 for found in shards.values())


def test_token_sequences(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    pieces = defaultdict(list)
    for row in jobs.token_sequences(spark, folder).collect():
        pieces[row.doc_id].append(row)
    assert pieces.keys() == TEXTS.keys()
    assert len({row.sequence_id for found in pieces.values() for row in found}) == sum(map(len, pieces.values()))
    for doc_id, found in pieces.items():
        tokens = [*tokenizer.encode(TEXTS[doc_id], add_special_tokens=False).ids, 2]
        start = 0
        for row in sorted(found, key=lambda row: row.start):
            ids = b"".join(token.to_bytes(4, "little") for token in tokens[start : start + row.length])
            assert (row.start, row.doc_tokens, row.offset, row.ids_crc32) == (start, len(tokens), 0, zlib.crc32(ids))
            start += row.length
        assert start == len(tokens)


def test_source_mix(spark, folder):
    sizes = {doc_id: len(WORD.findall(text)) for doc_id, text in TEXTS.items()}
    of_source = Counter()
    for doc_id, _, _, source in ROWS:
        of_source[source] += sizes[doc_id]
    rows = {row.doc_id: row for row in jobs.source_mix(spark, folder).collect()}
    taken, targets = Counter(), {}
    for doc_id, _, _, source in ROWS:
        row = rows[doc_id]
        assert (row["size"], row.source_size) == (sizes[doc_id], of_source[source])
        assert row.taken <= 3 * row["size"]
        taken[source] += row.taken
        targets[source] = row.target
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[source] - target) <= 20 for source, target in targets.items())


def test_document_languages(spark, folder):
    for row in jobs.document_languages(spark, folder).collect():
        letters = any(sign.isalpha() for sign in TEXTS[row.doc_id])
        assert (row.held_out, row.lang_pred) == (checksum(row.doc_id) % 3 == 1, "one" if letters else "und")
        assert 0 <= row.score <= 1
