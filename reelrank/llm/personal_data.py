"""Personal data in texts: exact rules, and boosted trees for what the rules miss.

The rules find e-mail addresses, IPv4 addresses, payment cards and phone
numbers. Generators with a high recall propose further spans (written-out
addresses, phone numbers without a country code, cards with other
separators). Gradient-boosted trees, learned from what the rules confirm and
reject, score each proposal by its format and context, and a threshold
calibrated for precision selects. Trees and rules are Spark expressions, so
one pass over the texts does everything.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import materialize

KINDS = ("email", "ip", "card", "phone")
# The e-mail pattern starts only where a run of its characters starts, which
# finds the same matches without trying every later place of a long run.
# Repeated groups at a pattern's end are possessive: the matches are the same,
# and a run of any length is read in a loop and not by recursion.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSALS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]+(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]+)++",
    "card": r"(?<![0-9])[0-9](?:[\x20._-]?[0-9]){12,18}(?![0-9])",
    "phone": r"(?<![0-9])\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
HINTS = r"(?i)(?:call|card|contact|e-?mail|fax|mail|mobile|phone|tel|visa)[^\p{L}]{0,4}$"
OTHER_NUMBERS = r"(?i)(?:code|id|isbn|issue|no|number|order|part|serial|token|version)[^\p{L}]{0,4}$"
FEATURES = ("kind", "length", "digits", "letters", "signs", "groups", "longest", "kinds_of_digit", "luhn", "hinted", "other_number", "inside_word")
# Proposals from which the trees are learned and calibrated.
SAMPLE_PROPOSALS = 20_000
PRECISION = 0.995
# Characters of text before a proposal that count as its context.
CONTEXT = 24


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a text of digits has a valid check digit; true without digits."""
    backwards = F.split(F.reverse(digits), "")
    values = F.transform(backwards, lambda digit, place: digit.try_cast("int") * F.when(place % 2 == 1, 2).otherwise(1))
    total = F.aggregate(values, F.lit(0), lambda so_far, value: so_far + F.when(value > 9, value - 9).otherwise(F.coalesce(value, F.lit(0))))
    return total % 10 == 0


def confirmed(kind: str, match: Column) -> Column:
    """Whether a match of a kind's rule passes the kind's own check."""
    digits = digits_of(match)
    if kind == "ip":
        parts = F.transform(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", ""))
        return F.forall(parts, lambda part: (F.length(part) <= 3) & (F.substring(part, 1, 3).cast("int") <= 255))
    if kind == "card":
        return F.length(digits).between(16, 19) & luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def spans(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap: ``start``, ``end`` (code points, end exclusive), ``found`` and ``before``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<start:int,end:int,found:string,before:string>>")
    return F.aggregate(
        F.arrays_zip(found.alias("found"), F.slice(between, F.lit(1), F.size(found)).alias("gap")),
        F.struct(F.lit(0).alias("at"), empty.alias("all")),
        lambda state, step: F.struct(
            (state["at"] + F.length(step["gap"]) + F.length(step["found"])).alias("at"),
            F.concat(
                state["all"],
                F.array(
                    F.struct(
                        (state["at"] + F.length(step["gap"])).alias("start"),
                        (state["at"] + F.length(step["gap"]) + F.length(step["found"])).alias("end"),
                        step["found"].alias("found"),
                        F.right(step["gap"], F.lit(CONTEXT)).alias("before"),
                    )
                ),
            ).alias("all"),
        ),
        lambda state: state["all"],
    )


def _only_if(text: Column, needed: Column, found: Column) -> Column:
    return F.when(needed, found).otherwise(F.array().cast("array<struct<start:int,end:int,found:string,before:string>>"))


def rule_spans(text: Column, kind: str) -> Column:
    """The spans of a kind that its rule finds and its check confirms."""
    needed = {"email": text.contains("@"), "phone": text.contains("+")}.get(kind, text.rlike("[0-9]"))
    return _only_if(text, needed, F.filter(spans(text, RULES[kind]), lambda span: confirmed(kind, span["found"])))


def features(kind: str, found: Column, before: Column) -> list[Column]:
    """What the trees see of a proposal, in the order of ``FEATURES``."""
    digits = digits_of(found)
    groups = F.filter(F.split(found, "[^0-9]+"), lambda group: group != "")
    return [
        column.cast("double")
        for column in (
            F.lit(KINDS.index(kind)),
            F.length(found),
            F.length(digits),
            F.length(F.regexp_replace(found, r"\P{L}", "")),
            F.length(F.regexp_replace(found, r"[\p{L}0-9]", "")),
            F.size(groups),
            F.coalesce(F.array_max(F.transform(groups, lambda group: F.length(group))), F.lit(0)),
            F.size(F.array_distinct(F.split(digits, ""))),
            luhn(digits),
            before.rlike(HINTS),
            before.rlike(OTHER_NUMBERS),
            before.rlike(r"[\p{L}0-9]$"),
        )
    ]


def rewritten(kind: str, found: Column, before: Column) -> Column:
    """A confirmed span in formats that the rules miss: ``found``, ``before`` and ``label``.

    Cards with a wrong check digit and phone numbers named as another number
    are counterexamples in the same formats.
    """
    digits = digits_of(found)

    def example(text: Column, label: float, context: Column = before) -> Column:
        return F.struct(text.alias("found"), context.alias("before"), F.lit(label).alias("label"))

    if kind == "email":
        name, host = F.substring_index(found, "@", 1), F.substring_index(found, "@", -1)
        return F.array(
            example(F.concat(name, F.lit(" (at) "), F.replace(host, F.lit("."), F.lit(" (dot) "))), 1.0),
            example(F.concat(name, F.lit("[at]"), host), 1.0),
        )
    if kind == "card":
        wrong = F.concat(F.substring(digits, 1, 15), ((F.substring(digits, 16, 1).cast("int") + 1) % 10).cast("string"), F.substring(digits, 17, 3))
        grouped = [(F.regexp_replace(number, "([0-9]{4})(?=[0-9])", f"$1{sign}"), label) for number, label in ((digits, 1.0), (wrong, 0.0)) for sign in "._"]
        return F.array(*[example(number, label) for number, label in grouped])
    local = F.right(digits, F.lit(10))
    forms = [F.regexp_replace(local, "^(...)(...)(....)$", form) for form in ("$1-$2-$3", "$1.$2.$3", "($1) $2-$3")]
    listed = F.array(*[example(form, 1.0) for form in forms], *[example(form, 0.0, F.lit("order no. ")) for form in forms])
    return F.when(F.length(digits) > 10, listed)


def plausible(kind: str, found: Column, before: Column) -> Column:
    """Whether a proposal that no rule confirms may still be personal data, so that it is no counterexample."""
    digits = digits_of(found)
    if kind == "card":
        return luhn(digits)
    if kind == "phone":
        return digits.rlike("^[2-9]..[2-9]") & ~before.rlike(OTHER_NUMBERS)
    plain = F.regexp_replace(F.regexp_replace(found, r" ?(?:@|\(at\)|\[at\]) ?", "@"), r" ?(?:\(dot\)|\[dot\]) ?", ".")
    return plain.rlike(r"^[^@ ]+@[^@ ]+\.[A-Za-z]{2,}$")


@dataclass(frozen=True)
class Selector:
    """Boosted trees as nested tuples (feature, threshold, left, right) or leaf values, and the score a span needs."""

    trees: tuple
    weights: tuple[float, ...]
    threshold: float

    def score(self, values: Column) -> Column:
        def walk(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, limit, left, right = node
            return F.when(values[feature] <= limit, walk(left)).otherwise(walk(right))

        return reduce(lambda total, part: total + part, [F.lit(weight) * walk(tree) for tree, weight in zip(self.trees, self.weights)])


def read_tree(lines: list[str]):
    """The nested tuples of one tree, from the text in which Spark describes it."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return float(line.split(":")[1])
    _, _, feature, _, limit = line.strip("()").replace("(", "").split()
    left = read_tree(lines)
    lines.pop(0)
    return int(feature), float(limit), left, read_tree(lines)


def learn_selector(
    spark: SparkSession, docs: DataFrame, sample_proposals: int = SAMPLE_PROPOSALS, precision: float = PRECISION
) -> Selector | None:
    """Learn which proposals are personal data from what the rules confirm.

    Confirmed spans are examples of personal data, as they are and rewritten
    into the formats that the rules miss. A proposal that no rule confirms is
    a counterexample only if it fails its format's check: the others may be
    what the trees should find. Learns from the ``sample_proposals``
    with the smallest hashes; a fifth of them calibrates the threshold.
    Returns None where no threshold reaches the precision.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector

    text = F.col("text")
    examples = []
    for kind, pattern in PROPOSALS.items():
        needed = text.rlike(r"@|[(\[]at[)\]]") if kind == "email" else text.rlike("[0-9]{3}")
        proposed = docs.where(needed).select(
            F.xxhash64("text").alias("text_hash"), rule_spans(text, kind).alias("sure"), F.explode(spans(text, pattern)).alias("span")
        )
        inside = F.exists("sure", lambda sure: (sure["start"] <= F.col("span.start")) & (sure["end"] >= F.col("span.end")))
        found, before = F.col("span.found"), F.col("span.before")
        seen = proposed.where(inside | ~plausible(kind, found, before)).select(
            "text_hash", "span.start", "span.found", "span.before", inside.cast("double").alias("label")
        )
        sure = docs.where(needed).select(F.xxhash64("text").alias("text_hash"), F.explode(rule_spans(text, kind)).alias("span"))
        made = sure.select("text_hash", "span.start", F.explode(rewritten(kind, found, before)).alias("made")).select("text_hash", "start", "made.*")
        examples.append(
            seen.unionByName(made).select(
                F.array(*features(kind, F.col("found"), F.col("before"))).alias("values"),
                "label",
                F.xxhash64("text_hash", "start", "found", "label").alias("draw"),
            )
        )
    sample = reduce(DataFrame.unionByName, examples).orderBy("draw").limit(sample_proposals)
    sample = materialize(spark, sample.withColumn("features", array_to_vector("values")), "personal-data-examples")
    learn, check = sample.where("draw % 5 != 0"), sample.where("draw % 5 = 0")
    if learn.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=8, maxDepth=3, maxBins=16, seed=1).fit(learn)
    trees = tuple(read_tree([line for line in tree.toDebugString.splitlines()[1:] if line.strip()]) for tree in model.trees)
    selector = Selector(trees, tuple(float(weight) for weight in model.treeWeights), math.inf)
    scored = check.select(F.round(selector.score(F.col("values")), 6).alias("score"), "label").groupBy("score")
    threshold, right, total = math.inf, 0.0, 0
    for row in scored.agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("all")).orderBy(F.desc("score")).collect():
        right, total = right + row["right"], total + row["all"]
        if right >= precision * total and right > 0:
            threshold = row["score"] - 1e-6
    return Selector(trees, selector.weights, threshold) if threshold < math.inf else None


def of_kind(found: Column, kind: str) -> Column:
    return F.filter(found, lambda span: span["kind"] == kind)


def find_personal_data(docs: DataFrame, selector: Selector | None = None) -> DataFrame:
    """Add ``rule_spans`` and ``all_spans`` (``kind``, ``start``, ``end``) to the documents.

    Spans are ordered by kind as in ``KINDS`` and then by start. With a
    selector, proposals that score above its threshold and touch no span of
    the rules are added. A null text counts as empty and has no spans. All
    other columns stay.
    """
    text = F.coalesce("text", F.lit(""))

    def named(kind: str, found: Column) -> Column:
        return F.transform(found, lambda span: F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end")))

    ruled = docs.withColumn("rule_spans", F.concat(*[named(kind, rule_spans(text, kind)) for kind in KINDS]))
    if selector is None:
        return ruled.withColumn("all_spans", F.col("rule_spans"))

    def selected(kind: str) -> Column:
        needed = text.rlike(r"@|[(\[]at[)\]]") if kind == "email" else text.rlike("[0-9]{3}")
        proposed = F.filter(
            spans(text, PROPOSALS[kind]),
            lambda span: selector.score(F.array(*features(kind, span["found"], span["before"]))) >= selector.threshold,
        )
        return F.filter(
            named(kind, _only_if(text, needed, proposed)),
            lambda span: ~F.exists("rule_spans", lambda sure: (sure["start"] < span["end"]) & (sure["end"] > span["start"])),
        )

    def both(kind: str) -> Column:
        sure = of_kind(F.col("rule_spans"), kind)
        return F.array_sort(F.concat(sure, selected(kind))) if kind in PROPOSALS else sure

    return ruled.withColumn("all_spans", F.concat(*[both(kind) for kind in KINDS]))


def redact(text: Column, found: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(found, lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"))))
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    return F.aggregate(
        ordered,
        state,
        lambda so_far, span: F.struct(
            F.greatest(so_far["at"], span["end"]).alias("at"),
            F.when(span["start"] < so_far["at"], so_far["done"])
            .otherwise(
                F.concat(so_far["done"], F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))
            )
            .alias("done"),
        ),
        lambda so_far: F.concat(so_far["done"], F.substring(text, so_far["at"] + 1, F.length(text))),
    )


def written_spans(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda span: F.concat_ws(":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")
