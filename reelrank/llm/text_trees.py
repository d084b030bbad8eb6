"""Fingerprints of texts as Merkle trees over sections and paragraphs.

A text is a list of sections (between blank lines), a section a list of
paragraphs (lines) and a paragraph a list of phrases. Phrases are hashed, and
every paragraph, section and the text itself is hashed from its parts. Equal
roots mean equal texts; where roots differ, the differing branches lead to
the edited sections and paragraphs. Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A phrase ends at the space after a sign, or after one of these letters at a
# word's end, so phrases keep their limits when text before them changes.
PHRASE_END = r"(?<=[^\p{L}]|[dnrt]) "
SECTION_END = "\n\n"
# Documents that one task orders to find each one's successor.
DOCUMENTS_PER_RANGE = 2_000
# Parts with equally many documents, which are then cut into ranges of equal width.
ID_PARTS = 256


def text_tree(text: Column) -> Column:
    """The hashes of a text's phrases, by section and paragraph; a null text counts as empty."""
    sections = F.split(F.coalesce(text, F.lit("")), SECTION_END, -1)
    return F.transform(
        sections,
        lambda section: F.transform(
            F.split(section, "\n", -1),
            lambda paragraph: F.transform(F.split(paragraph, PHRASE_END, -1), lambda phrase: F.xxhash64(phrase)),
        ),
    )


def section_hashes(tree: Column) -> Column:
    """One hash per section, from its paragraphs' hashes."""
    return F.transform(tree, lambda section: F.xxhash64(F.transform(section, lambda paragraph: F.xxhash64(paragraph))))


def paragraph_hashes(tree: Column) -> Column:
    """One hash per paragraph, in the order of the text."""
    return F.transform(F.flatten(tree), lambda paragraph: F.xxhash64(paragraph))


def phrase_hashes(tree: Column) -> Column:
    return F.flatten(F.flatten(tree))


def fingerprint(tree: Column) -> Column:
    """The root and, after a colon, the tree: phrases as 8 hex digits, ``/`` between paragraphs, ``;`` between sections."""
    written = F.transform(
        tree,
        lambda section: F.array_join(
            F.transform(
                section,
                lambda paragraph: F.array_join(F.transform(paragraph, lambda phrase: F.substring(F.lpad(F.hex(phrase), 16, "0"), 9, 8)), ""),
            ),
            "/",
        ),
    )
    root = F.sha2(F.array_join(F.transform(section_hashes(tree), lambda section: F.hex(section)), "/"), 256)
    return F.lower(F.concat(F.substring(root, 1, 32), F.lit(":"), F.array_join(written, ";")))


def likeness(tree: Column, other: Column) -> Column:
    """The share of distinct phrases that two trees have in common, 0 to 1; 1 for equal trees."""
    mine, others = F.array_distinct(phrase_hashes(tree)), F.array_distinct(phrase_hashes(other))
    return F.when(tree == other, 1.0).otherwise(2.0 * F.size(F.array_intersect(mine, others)) / (F.size(mine) + F.size(others)))


def edited_paragraphs(tree: Column, other: Column) -> Column:
    """Places (from 0) of the paragraphs of ``tree`` that ``other`` does not have; null where the roots agree."""
    theirs = paragraph_hashes(other)
    places = F.transform(paragraph_hashes(tree), lambda paragraph, place: F.when(~F.array_contains(theirs, paragraph), place))
    return F.when(tree != other, F.filter(places, lambda place: place.isNotNull()))


def id_ranges(docs: DataFrame, documents_per_range: int) -> Column:
    """Numbers ``doc_id`` by ranges that hold about ``documents_per_range`` documents each, in ascending order.

    Percentiles cut the ids into parts of equally many documents, so ids far
    from the others leave the ranges even; equal steps cut each part further.
    """
    total = docs.count()
    parts = min(ID_PARTS, max(1, total // documents_per_range))
    steps = max(1, total // (parts * documents_per_range))
    shares = F.array(*[F.lit(part / parts) for part in range(parts + 1)])
    bounds = sorted(set(docs.agg(F.percentile_approx("doc_id", shares)).first()[0] or [0]))
    doc_id, limits = F.col("doc_id"), F.lit(bounds)
    part = F.size(F.filter(limits, lambda bound: bound <= doc_id))
    low, high = (F.get(limits, part - back).cast("double") for back in (1, 0))
    step = F.least(F.floor((doc_id.cast("double") - low) / (high - low) * steps), F.lit(steps - 1))
    return F.when(doc_id.isNull(), -1).otherwise(part * F.lit(steps).cast("long") + step)


def with_next(docs: DataFrame, columns: list[str], documents_per_range: int = DOCUMENTS_PER_RANGE) -> DataFrame:
    """Add ``next_<column>`` from the document with the next ``doc_id``; the last one is followed by the first.

    Ids are cut into ranges, so no task orders the whole table, and the first
    document of each range is handed to the range before it. Rows with equal
    ids follow one another in the order of their texts, and rows without an id
    come first.
    """
    ranged = docs.withColumn("_range", id_ranges(docs, documents_per_range))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    in_range = Window.partitionBy("_range").orderBy(*order)
    value = F.struct(*columns)
    followed = ranged.withColumn("_next", F.lead(value).over(in_range))

    heads = ranged.groupBy("_range").agg(F.min(F.struct(F.col("doc_id"), F.xxhash64("text").alias("tie"))).alias("head"))
    around = Window.orderBy("_range")
    heads = heads.select(
        F.col("head.doc_id").alias("_head"), F.col("head.tie").alias("_tie"),
        F.coalesce(F.lag("_range").over(around), F.max("_range").over(around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("_before"),
    )
    first = ranged.join(F.broadcast(heads), ranged["doc_id"].eqNullSafe(heads["_head"]) & (F.xxhash64(ranged["text"]) == heads["_tie"]))
    first = first.groupBy("_before").agg(F.any_value(value).alias("_following"))
    joined = followed.join(first, followed["_range"] == first["_before"], "left")
    found = F.coalesce("_next", "_following")
    return joined.withColumns({f"next_{column}": found[column] for column in columns}).drop("_range", "_next", "_before", "_following")


def replace_end(text: Column, other: Column) -> Column:
    """``text`` with its last half of code points, rounded down, replaced by the first as many of ``other``."""
    text, other = F.coalesce(text, F.lit("")), F.coalesce(other, F.lit(""))
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))
