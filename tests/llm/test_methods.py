"""The operators against brute force, exact round trips and held-out texts. All texts are made up for the tests."""

import itertools
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelrank.llm import articles, common, languages, mixing, near_duplicates, packing, personal_data, sharding, suffix_trees, text_trees, vectors


def some_texts(count, seed=1, words=60):
    draw = random.Random(seed)
    parts = ["the", "of", "and", "ran", "sel", "to", "mi", "dor", "ven", "ta"]
    return [" ".join("".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(draw.randint(1, words))) for _ in range(count)]


# Shards


def test_differencing_balances_better_than_one_by_one():
    sizes = [8, 7, 6, 5, 4]
    final = sharding.combine_partitions([[size, 0] for size in sizes])
    sums = [sum(size for size, places in zip(sizes, final) if places[0] == shard) for shard in (0, 1)]
    assert sorted(sums) == [14, 16]


@pytest.mark.parametrize("groups_per_task", [20_000, 7])
def test_shards_are_even_and_keep_equal_texts_together(spark, groups_per_task):
    texts = some_texts(300) + ["the same text"] * 40
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.balance_shards(spark, docs, 4, groups_per_task).collect()
    by_shard = [[row for row in rows if row.shard == shard] for shard in range(4)]
    sums = [sum(row["size"] for row in part) for part in by_shard]
    assert max(sums) - min(sums) < 30
    assert all(sorted(row.slot for row in part) == list(range(len(part))) for part in by_shard)
    assert len({row.shard for row in rows if texts[row.doc_id] == "the same text"}) == 1


# Mixing


def test_words_are_counted_between_ascii_white_space(spark):
    draw = random.Random(8)
    texts = [None, "", " ", "\t\n", "a", " a", "a\r", "no\u00a0break \u2003 wide"] + ["".join(draw.choices(" \t\n\x0b\f\raé", k=draw.randint(1, 9))) for _ in range(500)]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    for row in docs.select("text", common.word_count(F.col("text")).alias("words")).collect():
        assert row.words == len((row.text or "").encode().split())


def test_water_fill_shares_everything_under_the_limits():
    targets = mixing.water_fill({"a": 10, "b": 100, "c": 90}, {"a": 5, "b": 2, "c": 1})
    assert targets["a"] == 30 and sum(targets.values()) == pytest.approx(200)
    assert targets["b"] == pytest.approx(2 * targets["c"])


def test_budget_is_met_as_well_as_any_choice_can():
    draw = random.Random(5)
    for _ in range(60):
        lengths = np.array(sorted(draw.sample(range(1, 40), 5)))
        counts = np.array([draw.randint(1, 3) for _ in lengths])
        budget = draw.randint(0, int((lengths * counts).sum()))
        taken = mixing.fit_budget(lengths, counts, budget)
        assert (taken <= counts).all() and (taken >= 0).all()
        # The proportional share fixes a part of the choice; the rest is exact.
        share = counts * budget // max(1, int((lengths * counts).sum()))
        free = [range(int(low), int(high) + 1) for low, high in zip(share, counts)]
        best = max(total for choice in itertools.product(*free) if (total := int((np.array(choice) * lengths).sum())) <= budget)
        assert int((taken * lengths).sum()) == best


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(n, text, source) for n, (text, source) in enumerate(zip(some_texts(400), itertools.cycle(["a", "b", "c", None])))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = mixing.mix_sources(spark, docs).collect()
    assert sorted(first) == sorted(mixing.mix_sources(spark, docs.repartition(7)).collect())
    for source in ("a", "b", "c", None):
        part = [row for row in first if row.source == source]
        assert sum(row["size"] * row.copies for row in part) == pytest.approx(part[0].target, abs=2)
        assert all(row.copies <= 3 for row in part)


# Packing


def test_pieces_are_powers_of_two_and_rebuild_the_tokens(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*some_texts(20), "Don't stop! It's £5, Ünïcode spaces and é ΣΑΣ İ <|endoftext|> x\x0by 3½ '''s", "word " * 9000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_documents(docs, path).orderBy("doc_id", "start").collect()
    whole = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        pieces = [row for row in rows if row.doc_id == doc_id]
        ids = np.frombuffer(b"".join(bytes(piece.tokens) for piece in pieces), "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids + [2]
        assert all(piece.length & (piece.length - 1) == 0 and piece.length <= 4096 for piece in pieces)
    assert len({row.sequence_id for row in rows}) == len(rows)


# Near-duplicates


@pytest.mark.parametrize("group_limit", [20_000, 4])
def test_links_connect_what_brute_force_connects(spark, group_limit):
    draw = random.Random(3)
    found = {draw.getrandbits(64) for _ in range(30)}
    for start in list(found)[:15]:
        here = start
        for _ in range(20):
            here ^= 1 << draw.randrange(64)
            here ^= (1 << draw.randrange(64)) if draw.random() < 0.6 else 0
            found.add(here)
    signed = {bits: bits - (1 << 64) if bits >> 63 else bits for bits in found}
    nodes = spark.createDataFrame([(bits,) for bits in signed.values()], "bits long")
    root = {bits: bits for bits in found}

    def top(bits):
        while root[bits] != bits:
            bits = root[bits]
        return bits

    for a, b in itertools.combinations(found, 2):
        if (a ^ b).bit_count() <= 2:
            root[top(a)] = top(b)
    groups = {}
    for bits in found:
        groups.setdefault(top(bits), set()).add(signed[bits])
    rows = near_duplicates.components(spark, near_duplicates.near_links(spark, nodes, group_limit)).collect()
    got = {}
    for row in rows:
        got.setdefault(row.root, set()).add(row.bits)
    assert {frozenset(group) for group in got.values()} == {frozenset(group) for group in groups.values() if len(group) > 1}


# Languages


def test_held_out_texts_get_their_language(spark):
    syllables = {"one": ["the", "ing", "er", "an"], "two": ["sch", "ung", "ei", "ber"], "three": ["ción", "os", "ar", "ll"]}
    draw = random.Random(2)
    rows = []
    for n in range(600):
        language = list(syllables)[n % 3]
        text = " ".join("".join(draw.choices(syllables[language], k=2)) for _ in range(draw.randint(3, 30)))
        rows.append((n, text, language))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = languages.learn_languages(docs.where("doc_id < 300"))
    found = languages.identify_languages(docs.where("doc_id >= 300"), models).collect()
    assert sum(row.lang_pred == row.lang for row in found) >= 0.99 * len(found)
    assert not any(row.rejected for row in found)
    alien = spark.createDataFrame([(1, "Ωψξ Ωψξφ ξψΩ " * 30)], "doc_id long, text string")
    assert languages.identify_languages(alien, models).first().rejected


def test_odd_labelled_texts_do_not_hide_an_unknown_language():
    # Made-up texts of two languages; the calibration texts hold junk and one very long text.
    draw = random.Random(9)
    syllables = {"one": ["the", "ing", "er", "an"], "two": ["sch", "ung", "ei", "ber"]}

    def text(language, words):
        return " ".join("".join(draw.choices(syllables[language], k=2)) for _ in range(words)).encode()

    models = languages.LanguageModels.learn({name: [text(name, 40) for _ in range(80)] for name in syllables})
    check = {name: [text(name, draw.randint(3, 60)) for _ in range(80)] for name in syllables}
    check["one"] += ["жщю ъыэ ".encode() * 2000, text("one", 50_000) + " qxz".encode() * 5000]
    models.calibrate(check)
    probes = ["Ωψξ Ωψξφ ξψΩ ".encode() * 10, *(text(name, words) for name in syllables for words in (2, 10, 60, 5000))]
    entropy, symbols = models.entropies(probes)
    assert models.misfits(entropy.min(axis=1), symbols, entropy.argmin(axis=1)).tolist() == [True] + [False] * 8


# Articles


def test_shared_blocks_go_and_articles_stay(spark):
    rows = [
        (1, "http://h/a/1", "<body><div>Menu</div><p>First story.</p><div>Imprint</div>"),
        (2, "http://h/a/2", "<body><div>Menu</div><p>Second &amp; last\n story.</p><div>Imprint</div>"),
        (3, "http://g/1", "<nav>Go</nav><article><h1>Title</h1><p>Reprint.</p><div class='comments'>Me too</div></article><footer>End"),
        (4, "http://g/2", "<nav>Go</nav><article><p>Reprint.</p><script>var t='</p>';</script></article>"),
    ]
    found = articles.article_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = {row.page_id: row.text for row in found.collect()}
    assert texts == {1: "First story.", 2: "Second & last story.", 3: "Title\n\nReprint.", 4: "Reprint."}


def test_copies_of_a_page_keep_their_text(spark):
    page = "<div>Menu</div><p>{}</p>"
    rows = [(n, f"http://h/a?visit={n}", page.format("First story.")) for n in range(3)] + [(3, "http://h/b", page.format("Second story."))]
    found = articles.article_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {row.page_id: row.text for row in found.collect()} == {0: "First story.", 1: "First story.", 2: "First story.", 3: "Second story."}


STORY = "<p>The whole story.</p>"


@pytest.mark.parametrize(
    "html",
    [
        f"<body><div class='content with-sidebar'>{STORY}</div>",
        f"<body><div class='post no-comments'>{STORY}</div>",
        f"<body><div class='sidebar'><article>{STORY}</article></div>",
        f"<body><form action='/'><div class='site-footer'>Imprint</div>{STORY}</form>",
        f"<html><head><title>Name</title><body>{STORY}",
        f"<head><title>Name</title><meta charset='utf-8'>{STORY}",
        "<head><title>Name</title>The whole story.",
        f"<body>{STORY}<form>Search</form><div class='comment-list'>Me too</div>",
        f"<article>{STORY}</article><div id='comments'><article>Me too</article></div><aside><article>More</article></aside>",
        f"<main>{STORY}<div id='comments'><article>Me too</article></div></main>",
    ],
)
def test_what_encloses_an_article_does_not_drop_it(html):
    assert articles.inside_blocks(articles.PageBlocks.of(html)) == ["The whole story."]


def longest_in_common(page, other):
    """The length of a longest common subsequence, by the plain recurrence."""
    row = [0] * (len(other) + 1)
    for block in page:
        above, row = row, [0]
        for place, theirs in enumerate(other):
            row.append(above[place] + 1 if block == theirs else max(above[place + 1], row[-1]))
    return row[-1]


@pytest.mark.parametrize("cells_at_once", [1, 20, 1 << 24])
def test_alignment_equals_brute_force(cells_at_once):
    draw = random.Random(5)
    for _ in range(300):
        kinds = draw.choice(["ab", "abcdef", "abcdefghijklmnopqrstuvwxyz"])
        page, other = ([draw.choice(kinds) for _ in range(draw.randint(0, 30))] for _ in range(2))
        places = sorted(articles.common_blocks(page, other, cells_at_once))
        rest = iter(other)
        assert all(page[place] in rest for place in places)
        assert len(places) == longest_in_common(page, other)


def test_long_pages_are_aligned_in_little_memory():
    lines = [f"line {number}" for number in range(20_000)]
    tracemalloc.start()
    found = articles.common_blocks(lines, lines[::-1])
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 1
    assert most < 30_000_000


def test_comparison_removes_menus_that_the_markup_does_not_name(spark):
    # Made-up pages of one host: plain lists as menus, one of them inside a form that also holds the story.
    page = "<body><ul><li>Home</li><li>Prices and terms of delivery</li></ul><form>{}</form><div>{}</div><p>All rights reserved by the owners</p>"
    rows = [(n, f"http://h/{n}", page.format(f"<p>Story {n} in full.</p>", "Imprint")) for n in range(6)]
    found = articles.article_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {row.page_id: row.text for row in found.collect()} == {n: f"Story {n} in full." for n in range(6)}


# Fingerprints


def test_trees_find_equality_and_edits(spark):
    rows = [("Title\n\nOne line.\nAnother line here.", "Title\n\nOne line.\nAnother word here."), ("same", "same")]
    trees = spark.createDataFrame(rows, "a string, b string").select(
        "a", text_trees.text_tree(F.col("a")).alias("x"), text_trees.text_tree(F.col("b")).alias("y")
    )
    edited, same = trees.select(
        (text_trees.fingerprint(F.col("x")) == text_trees.fingerprint(F.col("y"))).alias("equal"),
        text_trees.likeness(F.col("x"), F.col("y")).alias("likeness"),
        text_trees.edited_paragraphs(F.col("x"), F.col("y")).alias("edits"),
    ).collect()
    assert (edited.equal, edited.edits) == (False, [2]) and 0 < edited.likeness < 1
    assert (same.equal, same.likeness, same.edits) == (True, 1.0, None)


@pytest.mark.parametrize("per_range", [2_000, 3])
def test_each_document_meets_the_next_one(spark, per_range):
    ids = sorted(random.Random(4).sample(range(-50, 10_000), 60))
    docs = spark.createDataFrame([(doc_id, f"text {doc_id}") for doc_id in ids], "doc_id long, text string")
    found = {row.doc_id: row.next_text for row in text_trees.with_next(docs, ["text"], per_range).collect()}
    assert found == {doc_id: f"text {after}" for doc_id, after in zip(ids, [*ids[1:], ids[0]])}


def test_ids_far_from_the_others_leave_ranges_even(spark):
    ids = [-(2**62), *range(5_000), 10**12, 2**62]
    docs = spark.createDataFrame([(doc_id,) for doc_id in ids], "doc_id long")
    ranged = docs.withColumn("range", text_trees.id_ranges(docs, 10))
    assert max(row["count"] for row in ranged.groupBy("range").count().collect()) < 40
    order = [row.range for row in ranged.orderBy("doc_id").collect()]
    assert order == sorted(order)


# Personal data


def test_rules_and_redaction(spark):
    text = "Mail a.b@c.example.org or call +1 (555) 010-9999; host 10.0.0.300 or 10.0.0.3, card 4111 1111 1111 1111."
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = personal_data.find_personal_data(docs).withColumn("redacted", personal_data.redact(F.col("text"), F.col("all_spans"))).first()
    assert [(span.kind, text[span.start : span.end]) for span in found.all_spans] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.3"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")
    ]
    assert found.redacted == "Mail [EMAIL] or call [PHONE]; host 10.0.0.300 or [IP], card [CARD]."


# Vectors


def test_search_reaches_its_recall(spark):
    draw = np.random.default_rng(1)
    rows = draw.normal(size=(3000, 16)).astype(np.float32)
    rows[100:400] = rows[100]
    table = spark.createDataFrame([(n, row.tolist()) for n, row in enumerate(rows)], "vec_id long, embedding array<float>")
    found = {}
    for row in vectors.nearest_vectors(spark, table, table.where("vec_id % 50 = 0"), vectors_per_task=500).orderBy("rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    exact = rows.astype(np.float64)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    hits = 0
    for query, got in found.items():
        likeness = np.round(exact @ exact[query], 12)
        likeness[query] = -2
        hits += len(set(got) & set(np.lexsort((np.arange(3000), -likeness))[:5]))
    assert len(found) == 60 and hits >= 0.9 * 300
    assert found[100] == [101, 102, 103, 104, 105]


def test_trees_add_formats_that_the_rules_miss(spark):
    # Made-up addresses and numbers. Many stand in formats that no rule confirms.
    draw = random.Random(12)
    rows = []
    for n in range(400):
        phone = f"{draw.randint(200, 999)}-{draw.randint(200, 999)}-{draw.randint(1000, 9999)}"
        name, host = ("".join(draw.choices("abcdeimnorst" + "12" * (n % 2), k=draw.randint(2, 9))) for _ in range(2))
        rows += [f"Write to {name}@{host}.com today", f"Call +1 {phone} now", f"Write to {name} (at) {host} (dot) com today", f"Call {phone} now"]
        rows += [f"Pay {n} by card 4111 1111 1111 1111 here", f"Order no. {phone} left", f"We meet (at) noon. Then {n} go"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    selector = personal_data.learn_selector(spark, docs)
    probes = ["Write to jo (at) example (dot) org today", "Call 212-555-0188 now", "Pay by card 4111.1111.1111.1111 here", "Order no. 212-555-0188 left"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(probes)), "doc_id long, text string"), selector)
    kinds = [[span.kind for span in row.all_spans] for row in found.orderBy("doc_id").collect()]
    assert kinds == [["email"], ["phone"], ["card"], []]


# Scores


def test_suffix_tree_is_a_distribution_and_beats_single_words(spark):
    draw = random.Random(6)
    follows = {"start": ["red", "blue"], "red": ["cat", "dog"], "blue": ["sky", "sea"], "cat": ["start"], "dog": ["start"], "sky": ["start"], "sea": ["start"]}
    texts = []
    for _ in range(300):
        word, text = "start", []
        for _ in range(draw.randint(5, 40)):
            word = draw.choice(follows[word])
            text.append(word)
        texts.append(" ".join(text))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = suffix_trees.score_texts(spark, docs, F.col("doc_id") % 10 != 0).collect()
    held_out = [row for row in rows if row.doc_id % 10 == 0]
    assert sum(row.score for row in held_out) > 0.6 * sum(row.base_score for row in held_out)
    # The next word of one-word texts: all outcomes, the unknown one included, add up to one.
    outcomes = [*follows, "", "never-seen"]
    probes = spark.createDataFrame([(n, text) for n, text in enumerate(texts)] + [(1000 + n, word) for n, word in enumerate(outcomes)], "doc_id long, text string")
    scored = {row.doc_id: row for row in suffix_trees.score_texts(spark, probes, F.col("doc_id") < 1000).collect()}
    assert scored[1000 + len(outcomes) - 1].n_known == 1
    assert all(row.score <= 0 for row in scored.values())


def test_contexts_of_rare_words_predict(spark):
    draw = random.Random(3)
    texts = [" ".join(f"w{int(draw.paretovariate(0.7))}" for _ in range(100)) for _ in range(200)]
    rare = [[f"rare{phrase}x{n}" for n in range(8)] for phrase in range(20)]
    texts += [" ".join(phrase) for phrase in rare for _ in range(2)]
    ordered, mixed = " ".join(rare[0]), " ".join(rare[n][n % 8] for n in range(8))
    docs = spark.createDataFrame(list(enumerate([*texts, ordered, mixed])), "doc_id long, text string")
    scored = {row.doc_id: row for row in suffix_trees.score_texts(spark, docs, F.col("doc_id") < len(texts)).collect()}
    known, unknown = scored[len(texts)], scored[len(texts) + 1]
    assert known.base_score == pytest.approx(unknown.base_score)
    assert known.score > unknown.score / 3


def test_runs_of_words_are_counted_in_all_training_texts(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choices("abcdefgh", k=draw.randint(0, 12))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    encoded = suffix_trees.encode_blocks(docs, F.col("doc_id") % 3 != 0, block_words=200)
    blocks = suffix_trees.write_blocks(spark, encoded.withColumn("counts", F.array().cast("array<binary>")), "test-blocks")
    for known, longest in ((0, 2), (2, 4)):
        blocks, _ = suffix_trees.count_runs(spark, blocks, known, longest, 2)
    # A text starts with what ends it, but its start is no occurrence of an end.
    whole = [["", *text.split(), ""] for text in texts]
    times = Counter(
        tuple(text[at - length : at]) for n, text in enumerate(whole) if n % 3 for length in range(1, 5) for at in range(max(2, length), len(text) + 1)
    )
    for row in blocks.toArrow().to_batches():
        for n in range(row.num_rows):
            counts, at = [suffix_trees.unpack(value) for value in row["counts"][n]], 0
            for doc_id in row["doc_ids"][n].as_py():
                for place in range(len(whole[doc_id])):
                    for length in range(1, min(4, place + 1) + 1):
                        run = tuple(whole[doc_id][place + 1 - length : place + 1])
                        expected = times[run] if length < 3 or times[run[:-1]] > 1 else None
                        assert expected is None or counts[length - 1][at] == expected
                    at += 1


def test_numbers_are_packed_and_placed_exactly():
    draw = np.random.default_rng(5)
    # The last values differ only in their lowest bits, which find no room beside the places.
    close = np.concatenate([(7 << 52) + draw.integers(0, 50, 5000), [0]])
    for values in (np.zeros(0, np.int64), np.zeros(3, np.int64), draw.integers(0, 300, 999), draw.integers(0, 1 << 56, 9999), close):
        packed = suffix_trees.unpack(pa.scalar(suffix_trees.pack(values), pa.binary()))
        assert packed.tolist() == values.tolist()
        for found, expected in zip(suffix_trees.distinct_numbers(values), np.unique(values, return_inverse=True)):
            assert found.tolist() == expected.tolist()


def test_scoring_keeps_little_on_disk(spark, monkeypatch):
    # Blocks are written once, later rounds write only counts, and the files of their shuffles go.
    written, setting = [], "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    write, keep = suffix_trees.write_blocks, suffix_trees.materialize
    monkeypatch.setattr(suffix_trees, "write_blocks", lambda *args: written.append((args[1].columns, spark.conf.get(setting))) or write(*args))
    monkeypatch.setattr(suffix_trees, "materialize", lambda *args: written.append((args[1].columns, spark.conf.get(setting))) or keep(*args))
    docs = spark.createDataFrame(list(enumerate(some_texts(50))), "doc_id long, text string")
    assert suffix_trees.score_texts(spark, docs, F.col("doc_id") % 10 != 0).count() == 50
    assert sum("codes" in columns for columns, _ in written) == 1
    assert [removed for columns, removed in written if "codes" not in columns] == ["true"] * 4
    assert spark.conf.get(setting) == before


def test_all_outcomes_of_every_state_add_up_to_one():
    draw = np.random.default_rng(2)
    words = draw.choice(6, p=[0.05, 0.1, 0.15, 0.2, 0.2, 0.3], size=4000)
    words[1::3] = np.where(words[::3][: len(words[1::3])] == 5, 1, words[1::3])
    size, root = 6, np.bincount(words, minlength=6) / len(words)
    tree = suffix_trees.SuffixTree(np.arange(1, size), np.arange(1, size), root)
    for length in (1, 2):
        context = sum(words[length - back : len(words) - back] * size ** (back - 1) for back in range(length, 0, -1))
        pairs = pd.DataFrame({"context": context, "symbol": words[length:]}).value_counts().rename("times").reset_index()
        tree.grow(pairs.groupby("context", as_index=False)["times"].sum(), pairs[pairs["times"] > 5])
    states = len(tree.parents)
    assert states > 3
    chances = tree.chance(np.repeat(np.arange(states), size), np.tile(np.arange(size), states)).reshape(states, size)
    assert chances.sum(axis=1) == pytest.approx(np.ones(states))


def test_more_text_gives_more_contexts():
    shares = [suffix_trees.least_times(tokens, suffix_trees.LEAST_CONTEXT) / tokens for tokens in (10**5, 10**7, 10**9, 10**13)]
    assert shares == sorted(shares, reverse=True) and shares[-1] < shares[0] / 1000
