"""Personal data in texts: exact patterns, and further spans chosen by boosted trees.

Everything runs as Spark SQL expressions: patterns, positions, features and the trees themselves.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Leftmost matches, written so that a run of characters is tried once and not from each position in it:
# a match begins where a run begins or where the last match ended.
_BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What a text must hold before the pattern above is worth trying.
_HINT = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){12}", "phone": r"\+[0-9]"}
_OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$"

# Generators of further candidates, which may overlap each other. They propose more than is right.
_PROPOSALS = (
    ("email", r"[A-Za-z0-9._%+-]{1,64} ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]{1,63}(?:(?:\.| ?[\[(](?:dot|DOT)[\])] ?)[A-Za-z0-9-]{1,63}){1,8}", r"[\[(](?:at|AT)[\])]"),
    ("ip", r"(?<![0-9])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9])", _HINT["ip"]),
    ("card", r"(?<![0-9])[0-9]{13,19}(?![0-9])", r"[0-9]{13}"),
    ("card", r"(?<![0-9])[0-9]{4}(?:[ -][0-9]{4}){3}(?![0-9])", r"[0-9]{4}[ -][0-9]{4}[ -]"),
    ("phone", r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])", r"\+[0-9]"),
    ("phone", r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])", r"[0-9]{3}[ .-][0-9]{4}"),
)
_CONTEXT = 24


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of ``value`` have a valid check digit."""
    digits = _digits(value)
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, i, F.lit(1)).cast("int")
        twice = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return total + F.when((n - i) % 2 == 1, twice).otherwise(d)

    return (n > 0) & (F.aggregate(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), F.lit(0), add) % 10 == 0)


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(_OCTETS)
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def _matches(text: Column, kind: str, pattern: str, hint: str) -> Column:
    """All leftmost matches with their places in code points: the text between matches gives them."""
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def place(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["found"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["found"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.filter(F.arrays_zip(between.alias("between"), found.alias("found")), lambda p: p["found"].isNotNull())
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    wanted = F.contains(text, F.lit(hint)) if hint == "@" else text.rlike(hint)
    return F.when(wanted, F.aggregate(pairs, begin, place)["spans"]).otherwise(F.array().cast(_SPANS))


def _features(text: Column, span: Column) -> dict[str, Column]:
    """Flags of a candidate's format and of the text around it."""
    value, kind = span["value"], span["kind"]
    n = F.length(_digits(value))
    before = F.lower(F.substring(text, F.greatest(span["start"] - _CONTEXT, F.lit(0)) + 1, F.least(span["start"], F.lit(_CONTEXT))))
    after = F.substring(text, span["end"] + 1, F.lit(6))
    return {
        "is_email": kind == "email",
        "is_ip": (kind == "ip") & value.rlike(_OCTETS),
        "is_card": (kind == "card") & _luhn(value),
        "card_issuer": (kind == "card") & value.rlike("^(?:3[0-9]|4|5[1-5]|6|2[2-7])"),
        "is_phone": (kind == "phone") & n.between(9, 15),
        "plus": value.startswith("+"),
        "bracket": value.contains("("),
        "contact_word": before.rlike("tel|phone|call|fax|mobil|cell|contact|mail|whatsapp|sms"),
        "other_word": before.rlike("order|invoice|version|release|isbn|serial|section|part|total|figure|sku|build|chapter"),
        "more_numbers": after.rlike(r"^(?:\.[0-9]|-[0-9]|[%€$])"),
        "within_number": before.rlike(r"[0-9][.,-]$"),
    }


@dataclass
class BoostedTrees:
    """Trees of up to two splits on flags; each tree is (flag, (flag, no, yes), (flag, no, yes))."""

    bias: float
    trees: list[tuple]
    threshold: float

    def score(self, flags: dict[str, Column]) -> Column:
        """The sum of the trees' leaves as a SQL expression."""
        total = F.lit(self.bias)
        for top, no, yes in self.trees:
            leaves = [F.when(flags[f], F.lit(b)).otherwise(F.lit(a)) for f, a, b in (no, yes)]
            total = total + F.when(flags[top], leaves[1]).otherwise(leaves[0])
        return total


def fit_trees(rows: list[tuple[dict[str, bool], bool]], rounds: int = 30, rate: float = 0.4, precision: float = 0.99) -> BoostedTrees:
    """Boost trees on labelled flags with logistic loss; calibrate the threshold on every third row.

    The threshold is the lowest at which the rows kept aside, and those above it, are right with at
    least the given precision.
    """
    train, aside = [r for k, r in enumerate(rows) if k % 3], rows[::3]
    names = list(rows[0][0])
    right = sum(y for _, y in train)
    bias = math.log((right + 1) / (len(train) - right + 1))
    # Rows with the same flags always fall into the same leaf, so they are handled as one.
    same = Counter((tuple(f.values()), y) for f, y in train)
    cells = sorted({f for f, _ in same})
    total_of = [same[f, True] + same[f, False] for f in cells]
    right_of = [same[f, True] for f in cells]
    flags_of = [dict(zip(names, f)) for f in cells]
    scores, trees = [bias] * len(cells), []

    def leaf(part: list[int]) -> tuple[float, float]:
        """Newton step and loss reduction of a group of rows."""
        p = [1 / (1 + math.exp(-scores[k])) for k in part]
        g = sum(right_of[k] - total_of[k] * q for k, q in zip(part, p))
        h = sum(total_of[k] * q * (1 - q) for k, q in zip(part, p)) + 1.0
        return g / h, g * g / h

    def split(part: list[int]) -> tuple[str, list[int], list[int]]:
        def gain(name: str) -> float:
            return sum(leaf([k for k in part if flags_of[k][name] == side])[1] for side in (False, True))

        best = max(names, key=gain)
        return best, [k for k in part if not flags_of[k][best]], [k for k in part if flags_of[k][best]]

    for _ in range(rounds):
        top, *sides = split(list(range(len(cells))))
        branches = []
        for side in sides:
            name, no, yes = split(side)
            steps = rate * leaf(no)[0], rate * leaf(yes)[0]
            branches.append((name, *steps))
            for part, step in zip((no, yes), steps):
                for k in part:
                    scores[k] += step
        trees.append((top, *branches))

    def total(flags: dict[str, bool]) -> float:
        return bias + sum((b if flags[f] else a) for top, no, yes in trees for f, a, b in [yes if flags[top] else no])

    ranked = sorted(((total(f), y) for f, y in aside), reverse=True)
    threshold, good = math.inf, 0
    for k, (score, y) in enumerate(ranked, 1):
        good += y
        if good >= precision * k and (k == len(ranked) or ranked[k][0] < score):
            threshold = score - 1e-9
    return BoostedTrees(bias, trees, threshold)


def _examples(n: int = 1500) -> list[tuple[str, str, int, int, str, bool]]:
    """Made-up candidates in context with their labels: (text, kind, start, end, value, personal)."""
    rng = random.Random(17)
    some = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    contact = ["call", "tel.", "phone", "fax", "mobile", "contact", "reach me at", "mail", "and", "the", "from", "", "with"]
    other = ["order", "invoice", "version", "serial", "part", "total", "section", "build", "figure", "sku", "and", "the", ""]

    def card(valid: bool) -> str:
        body = rng.choice("456") + some(14)
        digits = [int(c) for c in body]
        check = -sum(d if k % 2 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(digits)) % 10
        return body + str(check if valid else (check + rng.randint(1, 9)) % 10)

    rows = []
    for _ in range(n):
        kind, personal = rng.choice(KINDS), rng.random() < 0.5
        word = rng.choice(contact if personal else other)
        tail = rng.choice([" and", ".", "", " 12"] if personal else [" and", ".", "%", "-7", ".5"])
        if kind == "email":
            value = rng.choice(["ann (at) example.org", "joe.b [at] mail [dot] example"])
            personal = True
        elif kind == "ip":
            value = ".".join(str(rng.randint(0, 255) if personal else rng.randint(256, 999)) for _ in range(4))
        elif kind == "card":
            value = card(personal)
        else:
            plus = rng.random() < 0.5
            value = f"+{rng.randint(1, 99)} {some(3)} {some(3)} {some(4)}" if plus else f"{some(3)}-{some(3)}-{some(4)}"
            if personal and not plus:
                word = rng.choice(contact[:8])  # a bare number is personal only if its context says so
            elif not personal:
                value, word = f"{some(3)}-{some(3)}-{some(4)}", rng.choice(other)
        head = f"It was {word} "
        rows.append((head + value + tail, kind, len(head), len(head) + len(value), value, personal))
    return rows


def fit_candidates(spark: SparkSession) -> BoostedTrees:
    """Fit the trees on made-up examples, with the same feature expressions that texts get."""
    frame = spark.createDataFrame(_examples(), "text string, kind string, start int, end int, value string, personal boolean")
    span = F.struct("kind", "start", "end", "value")
    flags = frame.select("personal", *(c.alias(n) for n, c in _features(F.col("text"), span).items()))
    rows = [r.asDict() for r in flags.collect()]
    return fit_trees([({k: v for k, v in r.items() if k != "personal"}, r["personal"]) for r in rows])


def _overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def with_personal_data(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """``docs`` with two more columns: base_spans and added_spans, arrays of (kind, start, end, value).

    Places count code points from 0, with the end exclusive. Base spans are the valid leftmost matches
    of the four patterns, kind by kind. Added spans are candidates that the trees accept; they overlap
    no base span and, of those that overlap each other, the earliest and longest stays. A null text
    has no spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def valid_matches(kind: str) -> Column:
        return F.filter(_matches(text, kind, _BASE[kind], _HINT[kind]), lambda s: _valid(kind, s["value"]))

    docs = docs.withColumn("base_spans", F.concat(*map(valid_matches, KINDS)))
    proposed = F.concat(*(_matches(text, *p) for p in _PROPOSALS))
    free = F.filter(proposed, lambda c: ~F.exists("base_spans", lambda b: _overlaps(b, c)))
    # Texts without a digit or a bracketed "at", nearly all, skip the proposals.
    docs = docs.withColumn("added_spans", F.when(text.rlike(r"[0-9]{3}|[\[(](?:at|AT)[\])]|[0-9]\.[0-9]"), free).otherwise(F.array().cast(_SPANS)))
    chosen = F.filter("added_spans", lambda c: model.score(_features(text, c)) >= model.threshold)
    docs = docs.withColumn("added_spans", F.when(F.size("added_spans") > 0, chosen).otherwise(F.col("added_spans")))

    def beaten(c: Column) -> Column:
        sooner = lambda o: (o["start"] < c["start"]) | ((o["start"] == c["start"]) & (o["end"] > c["end"]))
        return F.exists("added_spans", lambda o: _overlaps(o, c) & sooner(o))

    first = F.array_distinct(F.filter("added_spans", lambda c: ~beaten(c)))
    return docs.withColumn("added_spans", F.when(F.size("added_spans") > 1, first).otherwise(F.col("added_spans")))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end`` joined by commas: kind by kind, and by start within a kind."""
    def place(kind: str) -> Column:
        of = F.filter(spans, lambda s: s["kind"] == kind)
        return F.transform(F.array_sort(F.transform(of, lambda s: F.struct(s["start"], s["end"]))), lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*map(place, KINDS)), ",")


def without_personal_data(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """``docs`` (any columns) with every span in text replaced by its kind, such as ``[EMAIL]``."""
    columns = docs.columns
    found = with_personal_data(docs, model)
    spans = F.array_sort(F.transform(F.concat("base_spans", "added_spans"), lambda s: F.struct(s["start"], s["end"], s["kind"])))
    text = F.col("text")

    def cut(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(fresh, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise(F.lit(""))
        return F.struct(F.greatest(span["end"], state["at"]).alias("at"), F.concat(state["out"], gap, mark).alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(spans, begin, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    any_span = F.size("base_spans") + F.size("added_spans") > 0
    return found.withColumn("text", F.when(any_span, clean).otherwise(text)).select(*columns)
