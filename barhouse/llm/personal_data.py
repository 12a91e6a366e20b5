"""Personal data in text: generators propose spans, boosted trees choose among them.

Strict patterns find e-mail addresses, IP addresses, payment cards (Luhn check) and international phone
numbers; what they find is always kept.  Loose generators propose many more, overlapping spans: numbers
written like phones or cards, addresses with "at" and "dot", and long mixed tokens like keys and
passwords.  Gradient-boosted trees learn from the texts themselves which shapes and contexts go with
confirmed data (a valid number or address, or a token announced as a password or key), and a proposal is added
when its score passes its kind's threshold, calibrated to a required precision.  Whatever announces a token is
hidden from the trees, so they find tokens of the same shape that nothing announces.

Candidates are counted per distinct set of features before training, so the trees see a small weighted
table that stands for every text.  Everything is a DataFrame or SQL expression: spans are arrays inside the
document's row, and the trees are evaluated as expressions, so no text is shuffled.

Offsets count characters (code points), with the end exclusive.  The time for a text grows with its length,
also if it holds very many numbers or addresses.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.llm.stored import materialize

# The strict patterns, written so that no text makes them slow: every run is taken whole.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9](?:[ ().-]*+[0-9]){8,14}+(?![ ().-]*+[0-9])",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?: ?@ ?| ?[(\[]at[)\]] ?| at )[A-Za-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?| dot )[A-Za-z0-9-]++)++",
    "card": r"(?<![0-9A-Za-z])[0-9]{4}(?:[ .-]?[0-9]{4}){2}[ .-]?[0-9]{1,7}(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z])\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9A-Za-z])",
    "key": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{16,}+",
}
KINDS = ("email", "ip", "card", "phone", "key")
# What must be in a text before a pattern is tried on it.
STRICT_HINT = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
HINT = {"email": r"@|[(\[]at[)\]]| at "}
CONTEXT = 24
PIECE = 1024  # characters of a long text that are looked through to cut a part out
CUES = r"(?i)(?:pass(?:word|wd)?|token|secret|api[ _-]?key|key|tel|phone|call|mail|card)[^A-Za-z0-9]{1,6}$"
ANNOUNCED = r"(?i)(?:pass(?:word|wd)?|token|secret|key)[^A-Za-z0-9]{1,6}$"
FEATURES = ("kind", "length", "digits", "capitals", "letters", "signs", "changes", "cued", "opened", "closed")


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _ends_before(items: Column, end: Callable[[Column, Column], Column]) -> Column:
    """For every item the end of the one before it, at first 0; ``end`` takes that and the item and returns the item's.

    Every append copies the array so far, so long arrays are walked in blocks, whose first values are found beforehand.
    """

    def walked(items: Column, first: Column, end: Callable[[Column, Column], Column]) -> Column:
        return F.aggregate(items, F.struct(first.alias("at"), F.array().cast("array<int>").alias("before")), lambda s, item: F.struct(
            end(s["at"], item).alias("at"), F.array_append(s["before"], s["at"]).alias("before")), lambda s: s["before"])

    def blocks(items: Column) -> Column:
        length = F.greatest(F.lit(16), F.cbrt(2 * F.size(items)).cast("int"))
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / length).cast("int")), lambda k: F.slice(items, k * length + 1, length))

    def in_blocks(blocks: Column) -> Column:
        firsts = walked(blocks, F.lit(0), lambda at, block: F.aggregate(block, at, end))
        return _bound(firsts, lambda firsts: F.flatten(F.transform(blocks, lambda block, k: walked(block, F.get(firsts, k), end))))

    return _bound(_bound(items, blocks), in_blocks)


def _matches(text: Column, pattern: str) -> Column:
    """Array of a pattern's matches, left to right, without overlap: ``start``, ``end``, ``said``, up to ``CONTEXT``
    characters between it and the match before (``ahead``), and the character after it (``after``)."""
    said = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = _bound(F.split(text, pattern, -1), lambda gaps: F.transform(said, lambda s, i: F.struct(
        F.length(F.get(gaps, i)).alias("gap"), F.length(s).alias("length"), s.alias("said"),
        F.substring(F.get(gaps, i), -CONTEXT, CONTEXT).alias("ahead"), F.substring(F.get(gaps, i + 1), 1, 1).alias("after"))))

    def placed(pairs: Column) -> Column:
        before = _ends_before(pairs, lambda at, p: at + p["gap"] + p["length"])
        return F.zip_with(pairs, before, lambda p, at: F.struct(
            (at + p["gap"]).alias("start"), (at + p["gap"] + p["length"]).alias("end"), *(p[c].alias(c) for c in ("said", "ahead", "after"))))

    return _bound(pairs, placed)


def _digits(said: Column) -> Column:
    return F.regexp_replace(said, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def value(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (1 + place % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _valid(kind: str, said: Column) -> Column:
    count = F.length(_digits(said))
    if kind == "ip":
        return said.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.when(count.between(13, 19), _luhn(_digits(said))).otherwise(False)
    return count.between(9, 15) if kind == "phone" else F.lit(True)


def strict_spans(text: Column) -> Column:
    """Array of ``(kind, start, end)`` of what the strict patterns confirm, by kind, then start."""

    def confirmed(kind: str) -> Column:
        valid = F.filter(_matches(text, STRICT[kind]), lambda m: _valid(kind, m["said"]))
        spans = F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
        return F.when(text.rlike(STRICT_HINT[kind]), spans).otherwise(_no_spans())

    return F.concat(*map(confirmed, STRICT))


def _no_spans() -> Column:
    return F.array().cast("array<struct<kind:string,start:int,end:int>>")


def _confirmed(kind: str, m: Column) -> Column:
    """Whether a loose match is surely personal data."""
    if kind == "key":
        return m["ahead"].rlike(ANNOUNCED)
    if kind == "phone":
        return m["ahead"].endswith("+") & _valid("phone", m["said"])
    return m["said"].rlike(STRICT["email"]) if kind == "email" else _valid(kind, m["said"])


def _proposed(text: Column) -> Column:
    """Array of loosely matched spans with their features and whether they are confirmed."""

    def proposed(kind: str) -> Column:
        def described(m: Column) -> Column:
            said, ahead, announced = m["said"], m["ahead"], kind == "key"  # what confirms a key is no feature of it
            return F.struct(
                F.lit(kind).alias("name"), m["start"].alias("start"), m["end"].alias("end"), _confirmed(kind, m).cast("int").alias("confirmed"),
                F.lit(KINDS.index(kind)).alias("kind"), F.least(F.length(said), F.lit(48)).alias("length"),
                _count(said, "0-9").alias("digits"), _count(said, "A-Z").alias("capitals"),
                _count(said, "a-z").alias("letters"), _count(said, " -/:-@[-`{-~").alias("signs"),
                F.least(F.regexp_count(said, F.lit("[0-9][A-Za-z]|[a-z][A-Z]")), F.lit(12)).alias("changes"),
                (F.lit(0) if announced else ahead.rlike(CUES).cast("int")).alias("cued"),
                (F.lit(0) if announced else ahead.rlike(r"[=:\"'(\[]$").cast("int")).alias("opened"),
                (F.lit(0) if announced else m["after"].rlike(r"[\"')\]]").cast("int")).alias("closed"))

        return F.when(text.rlike(HINT.get(kind, "[0-9]")), F.transform(_matches(text, LOOSE[kind]), described))

    return F.flatten(F.array_compact(F.array(*map(proposed, LOOSE))))


def _count(said: Column, characters: str) -> Column:
    """How many of ``said``'s characters are among ``characters``, counted up to 24."""
    escaped = characters.replace("[-`", r"\[-`")
    return F.least(F.length(F.regexp_replace(said, f"[^{escaped}]", "")), F.lit(24))


@dataclass
class SpanModel:
    """Boosted trees as (weight, lines) and the least margin each kind must reach."""

    trees: list[tuple[float, list[str]]] = field(default_factory=list)
    thresholds: dict[str, float] = field(default_factory=dict)

    def margin(self, span: Column) -> Column:
        total = F.lit(0.0)
        for weight, lines in self.trees:
            total = total + F.lit(weight) * _branch(list(lines), span)
        return total

    def accepts(self, span: Column) -> Column:
        least_margin = F.lit(None).cast("double")
        for kind, least in self.thresholds.items():
            least_margin = F.when(span["name"] == kind, F.lit(least)).otherwise(least_margin)
        return F.coalesce(self.margin(span) >= least_margin, F.lit(False))


def _branch(lines: list[str], span: Column) -> Column:
    """The expression of the tree whose printed lines come next; takes those lines off the list."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return F.lit(float(line.split(":")[1]))
    number, least = re.match(r"If \(feature (\d+) <= ([-\d.E]+)\)", line).groups()
    low = _branch(lines, span)
    lines.pop(0)  # Else
    return F.when(span[FEATURES[int(number)]] <= float(least), low).otherwise(_branch(lines, span))


def fit_spans(docs: DataFrame, *, text: str = "text", precision: float = 0.9, trees: int = 12) -> SpanModel:
    """Learn from all ``docs`` which proposed spans to add.

    A kind's threshold is the least score at and above which at least ``precision`` of its candidates are
    confirmed.  Not every key is announced, so theirs is measured against the share that is announced where nine
    tenths of the announced ones are, taken as at least a half.  Without both confirmed and unconfirmed candidates nothing is learned and nothing added.
    """
    column = F.coalesce(F.col(text), F.lit(""))
    spans = docs.where(column.rlike(f"[0-9]|{HINT['email']}")).select(F.inline(_proposed(column)))
    seen = materialize(spans.groupBy("name", "confirmed", *FEATURES).agg(F.count("*").cast("double").alias("seen"))).coalesce(1)
    if seen.select("confirmed").distinct().count() < 2:
        return SpanModel()
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(seen)
    fitted = GBTClassifier(labelCol="confirmed", weightCol="seen", maxIter=trees, maxDepth=4, stepSize=0.3, seed=1).fit(rows)
    blocks = re.split(r"\n\s*Tree \d+ \(weight [-\d.E]+\):\n", fitted.toDebugString)[1:]
    model = SpanModel([(w, [x for x in b.splitlines() if x.strip()]) for w, b in zip(fitted.treeWeights, blocks, strict=True)])

    # The scores of the few distinct feature sets, best first, give each kind's threshold.
    scored = fitted.transform(rows).select("name", (vector_to_array("rawPrediction")[1] / 2).alias("margin"), "confirmed", "seen")
    levels = scored.groupBy("name", F.round("margin", 3).alias("margin")).agg(
        F.sum("seen").alias("seen"), F.sum(F.col("seen") * F.col("confirmed")).alias("right"))
    found: dict[str, list[tuple[float, float, float]]] = {}
    for row in levels.orderBy("name", F.desc("margin")).collect():
        sums = found.setdefault(row["name"], [])
        _, before, right = sums[-1] if sums else (0.0, 0.0, 0.0)
        sums.append((row["margin"], before + row["seen"], right + row["right"]))
    for name, sums in found.items():
        certain = max(0.5, next(right / n for _, n, right in sums if right >= 0.9 * sums[-1][2])) if name == "key" else 1.0
        enough = [margin for margin, n, right in sums if right >= precision * certain * n]
        if enough:
            model.thresholds[name] = min(enough) - 0.0005
    return model


def find_personal_data(docs: DataFrame, model: SpanModel, *, text: str = "text") -> DataFrame:
    """``docs`` with ``strict`` and ``spans``: arrays of ``(kind, start, end)``, by kind, then start.

    ``spans`` holds the strict spans and the proposals that the model accepts, each once, overlaps
    included.  NULL and empty texts have none.
    """
    column = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumn("strict", strict_spans(column))
    if not model.thresholds:
        return found.withColumn("spans", F.col("strict"))
    accepted = F.transform(F.filter(_proposed(column), model.accepts), lambda s: F.struct(
        s["name"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    every = F.when(column.rlike(f"[0-9]|{HINT['email']}"), F.concat("strict", accepted)).otherwise(F.col("strict"))
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    ranked = F.array_sort(F.transform(every, lambda s: F.struct(rank(s).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    once = _bound(ranked, lambda spans: F.filter(spans, lambda s, i: (i == 0) | (s != F.get(spans, i - 1))))
    return found.withColumn("spans", F.transform(once, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans by the first one's."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    last = F.array(F.struct(F.length(text).alias("start"), F.length(text).alias("end"), F.lit(None).cast("string").alias("kind")))

    def replaced(pieces: Column) -> Column:
        def part(s: Column, at: Column) -> Column:
            first = F.floor(at / PIECE).cast("int")
            near = F.array_join(F.slice(pieces, first + 1, F.greatest(F.lit(0), F.floor(s["start"] / PIECE).cast("int") - first + 1)), "")
            name = F.coalesce(F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">")), F.lit(""))
            return F.when(s["start"] >= at, F.concat(F.substring(near, at % PIECE + 1, s["start"] - at), name)).otherwise("")

        return _bound(F.concat(ordered, last), lambda spans: F.array_join(
            F.zip_with(spans, _ends_before(spans, lambda at, s: F.greatest(at, s["end"])), part), ""))

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, _bound(pieces, replaced)).otherwise(text)


def redact_personal_data(docs: DataFrame, *, text: str = "text", **options) -> DataFrame:
    """``docs`` with personal data replaced in ``text``; a NULL text stays NULL and other columns stay as they are."""
    model = fit_spans(docs, text=text, **options)
    row = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text"))
    found = find_personal_data(row, model)
    return found.select(F.col("row").withField(text, redacted(F.col("text"), F.col("spans"))).alias("row")).select("row.*")
