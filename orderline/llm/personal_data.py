"""Personal data in texts: fixed formats, and wider candidates that boosted trees judge."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderline.llm.spans import SPANS, clear_of, excerpt, let, masked, matches, of_kind, pieces_of, touching
from orderline.sources.workspace import ensure_checkpoint_dir

KINDS = ["email", "ip", "card", "phone", "other"]

# A match may start inside a run of its first characters only where the last match ended: otherwise
# long runs would be tried again from each of their characters.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: High-recall generators: anything with the digits of a number that reaches a person, and written-out addresses.
CANDIDATES = [
    r"[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){5,}+",
    r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[a-z0-9-]++(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[a-z0-9-]++)*+",
]
CONTEXT = 24  # characters before a candidate that are looked at
CUES = r"(?i)(mail|phone|call|tel|fax|mobile|contact|card|iban|account|ssn|address|\bip\b)[^0-9]*$"

#: Written-out addresses with a domain, and numbers in groups that are no phone number: dates, decimals and dotted quads.
WRITTEN_OUT = r"(?i)[(\[]at[)\]]\x20?[a-z0-9-]+(?:\.[a-z0-9]|\x20?[(\[]dot[)\]])"
NO_PHONE = r"^(?:(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}(?![0-9])|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}(?![0-9])|[0-9]+\.[0-9]+$|[0-9]{1,3}(?:\.[0-9]{1,3}){3}$)"
SPELLINGS = [("(at)", "."), (" [at] ", "."), (" (at) ", " (dot) "), ("[at]", "[dot]")]  # of @ and of the dots after it

COUNTEREXAMPLE, CONFIRMED, BARE_PHONE, SPELLED_EMAIL = range(4)  # what the trees learn from


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    numbers = F.reverse(F.transform(F.filter(F.split(digits, ""), lambda c: c != ""), lambda c: c.cast("int")))
    doubled = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def known_personal_data(text: Column) -> dict[str, Column]:
    """Spans of the fixed formats by kind."""
    count = lambda s: F.length(_digits(s["value"]))
    small = lambda s: F.forall(F.split(s["value"], r"\."), lambda part: part.cast("double") <= 255)
    return {
        "email": matches(text, EMAIL),
        "ip": F.filter(matches(text, IP), small),
        "card": F.filter(matches(text, CARD), lambda s: F.when(count(s).between(13, 19), luhn(_digits(s["value"]))).otherwise(False)),
        "phone": F.filter(matches(text, PHONE), lambda s: count(s).between(9, 15)),
    }


def candidates(text: Column) -> Column:
    return F.concat(*[matches(text, p) for p in CANDIDATES])


def text_before(pieces: Column, span: Column) -> Column:
    return excerpt(pieces, F.greatest(span["start"] - CONTEXT, F.lit(0)), F.least(span["start"], F.lit(CONTEXT)))


def features(pieces: Column, span: Column) -> Column:
    """Format and context of a candidate as numbers."""
    value = span["value"]
    count = lambda pattern: F.length(value) - F.length(F.regexp_replace(value, pattern, ""))
    before, after = text_before(pieces, span), excerpt(pieces, span["end"], F.lit(1))
    parts = [
        F.length(value), count("[0-9]"), count("[A-Za-z]"), count(r"[\x20]"), count(r"[.]"), count("[-/]"), count(r"[()\[\]]"), count("@"),
        F.length(F.regexp_extract(value, "^[^0-9]*([0-9]+)", 1)), F.length(F.regexp_extract(value, "([0-9]+)[^0-9]*$", 1)),
        before.rlike(r"[A-Za-z0-9=\"]$").cast("int"), after.rlike("[A-Za-z0-9]").cast("int"), before.rlike(CUES).cast("int"),
    ]
    return F.array(*[p.cast("double") for p in parts])


def unproven(pieces: Column, span: Column) -> Column:
    """Whether a candidate may be personal data that no fixed format can confirm.

    These are written-out addresses, and numbers of 7 to 15 digits that are in
    groups, as phone and social security numbers are, or follow a cue.
    """
    value = span["value"]
    grouped = value.rlike(r"[0-9][\x20()./-]+[0-9]") & ~value.rlike(NO_PHONE)
    number = ~value.rlike("[A-Za-z@]") & F.length(_digits(value)).between(7, 15)
    return value.rlike(WRITTEN_OUT) | (number & (grouped | text_before(pieces, span).rlike(CUES)))


def respelled(known: dict[str, Column]) -> dict[int, Column]:
    """Confirmed phone numbers without ``+`` and without country code, and confirmed e-mail addresses written out, as spans of the original's place."""
    spans = lambda found, spell: F.flatten(F.transform(found, lambda s: F.transform(F.array(*spell(s["value"])), lambda v: F.struct(s["start"].alias("start"), s["end"].alias("end"), v.alias("value")))))
    bare = lambda v: [F.regexp_replace(v, r"^\+", ""), F.regexp_replace(v, r"^\+[0-9]{1,3}[\x20./-]+", "")]
    spelled = lambda v: [F.concat(F.substring_index(v, "@", 1), F.lit(at), F.replace(F.substring_index(v, "@", -1), F.lit("."), F.lit(dot))) for at, dot in SPELLINGS]
    return {BARE_PHONE: F.filter(spans(known["phone"], bare), lambda s: ~s["value"].startswith("+")), SPELLED_EMAIL: spans(known["email"], spelled)}


@dataclass
class SpanModel:
    """Boosted trees as nested tuples ``(feature, threshold, low side, high side)`` or leaf values, and the margin from which a span counts."""

    trees: list
    cutoff: float

    def margin(self, values: Column) -> Column:
        def grown(node) -> Column:
            if not isinstance(node, tuple):
                return F.lit(float(node))
            feature, threshold, low, high = node
            return F.when(F.get(values, F.lit(feature)) <= threshold, grown(low)).otherwise(grown(high))

        total = F.lit(0.0)
        for weight, tree in self.trees:
            total = total + F.lit(weight) * grown(tree)
        return total


def _tree(node) -> tuple | float:
    if node.getClass().getSimpleName() == "LeafNode":
        return node.prediction()
    return node.split().featureIndex(), node.split().threshold(), _tree(node.leftChild()), _tree(node.rightChild())


def calibrated_cutoff(held_out: list[tuple[float, bool]], precision: float, counts: list[int] | None = None) -> float:
    """Smallest margin from which on at least ``precision`` of the held-out candidates are personal data, one wrong one added; equal margins count together.

    ``counts`` says how many candidates each entry stands for, one by default.
    """
    best, right, wrong = float("inf"), 0, 1
    counted = sorted(zip(held_out, counts or [1] * len(held_out)), reverse=True)
    for margin, equal in groupby(counted, key=lambda x: x[0][0]):
        for (_, label), n in equal:
            right, wrong = right + n * label, wrong + n * (not label)
        if right >= precision * (right + wrong):
            best = margin
    return best


def train_spans(docs: DataFrame, precision: float = 0.99) -> SpanModel | None:
    """Trees that tell personal data from other candidates; None where one of the two is missing.

    They learn from candidates that a fixed format confirms, and from these
    spelled as no fixed format allows, in their own context.  Candidates that
    may be personal data without proof teach nothing; all others are
    counterexamples.  Every candidate takes part: those with equal features are
    one row with their number.  Half of them, drawn by hash, grow the trees,
    where counterexamples weigh as much as the rest together; the other half
    sets the cutoff.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    known = known_personal_data(F.col("text"))
    found = docs.select(text.alias("text")).select("text", *[spans.alias(kind) for kind, spans in known.items()], candidates(F.col("text")).alias("spans")).where(F.size("spans") > 0)
    found = found.select(*known, pieces_of(F.col("text")).alias("pieces"), F.xxhash64("text").alias("hash"), touching(F.col("spans"), F.concat(*known)).alias("spans"))
    pieces = F.col("pieces")
    example = lambda s, kind: F.struct(features(pieces, s).alias("values"), kind.alias("kind"), F.xxhash64(F.col("hash"), s["start"]).alias("draw"))
    proven = F.filter("spans", lambda s: s["touched"] | ~unproven(pieces, s))
    judged = [F.transform(proven, lambda s: example(s, F.when(s["touched"], CONFIRMED).otherwise(COUNTEREXAMPLE)))]
    judged += [F.transform(spans, lambda s: example(s, F.lit(kind))) for kind, spans in respelled({k: F.col(k) for k in known}).items()]
    rows = found.select(F.explode(F.concat(*judged)).alias("s")).select("s.*").distinct()
    counted = rows.groupBy("values", "kind", (F.col("draw") % 2 == 0).alias("grows")).agg(F.count(F.lit(1)).alias("n"))
    counted = counted.withColumn("label", (F.col("kind") != COUNTEREXAMPLE).cast("double")).checkpoint()
    totals = {r.kind: r.n for r in counted.where("grows").groupBy("kind").agg(F.sum("n").alias("n")).collect()}  # four kinds
    if COUNTEREXAMPLE not in totals or len(totals) < 2:
        return None
    share = {kind: (1 if kind == COUNTEREXAMPLE else 1 / (len(totals) - 1)) * sum(totals.values()) / n for kind, n in totals.items()}
    weight = F.col("n") * F.element_at(F.create_map(*[F.lit(x) for pair in share.items() for x in pair]), F.col("kind"))
    growing = counted.where("grows").select("n", "label", weight.alias("weight"), array_to_vector("values").alias("features"))
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=3, weightCol="weight").fit(growing)
    trees = [(w, _tree(t._call_java("rootNode"))) for w, t in zip(model.treeWeights, model.trees)]
    margins = counted.where("not grows").select(SpanModel(trees, 0).margin(F.col("values")).alias("margin"), "label", "n")
    held = margins.groupBy("margin", "label").agg(F.sum("n").alias("n")).collect()  # the trees have few leaves, so few different margins
    return SpanModel(trees, calibrated_cutoff([(r.margin, r.label == 1) for r in held], precision, [r.n for r in held]))


def find_personal_data(docs: DataFrame, precision: float = 0.99) -> DataFrame:
    """Columns of ``docs`` in a struct ``row``, and the personal data of each text as sorted ``(start, kind, end)``.

    ``known`` has the fixed formats, ``spans`` adds the candidates that the
    trees accept and no fixed format covers.  Null texts have none.
    """
    model = train_spans(docs, precision)
    text = F.coalesce(F.col("text"), F.lit(""))
    known = known_personal_data(F.col("_text"))
    ranked = F.concat(*[of_kind(spans, i) for i, spans in enumerate(known.values())])
    found = docs.select(F.struct(*docs.columns).alias("row"), text.alias("_text")).withColumn("known", ranked)
    added = F.array().cast(SPANS)
    if model is not None:
        found = found.withColumn("free", clear_of(candidates(F.col("_text")), F.col("known")))
        added = let(pieces_of(F.col("_text")), lambda pieces: F.filter("free", lambda s: let(features(pieces, s), model.margin) >= model.cutoff))
        added = F.when(F.size("free") > 0, added).otherwise(F.array().cast("array<struct<start:int,end:int,value:string,touched:boolean>>"))
    return found.select("row", F.array_sort("known").alias("known"), F.array_sort(F.concat("known", of_kind(added, len(known)))).alias("spans"))


def mask_personal_data(docs: DataFrame, mask: str = "[PERSONAL]", **options) -> DataFrame:
    """``docs`` with every stretch of personal data replaced."""
    found = find_personal_data(docs, **options)
    return found.select(*[(masked(F.col("row.text"), F.col("spans"), mask) if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])
