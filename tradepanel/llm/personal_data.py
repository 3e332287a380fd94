"""Find e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns with their checks (digits, Luhn) find what is certain.
Loose patterns then propose further spans, such as addresses spelt
"name (at) host (dot) org" or phone numbers without a country code.
Boosted trees judge these by form and context.  They learn from certain spans
of the corpus rewritten into such loose forms, and from two kinds of
counterexamples: numbers that a word announces as something else, whatever
their form, and proposals in none of these forms that no word announces.  A
few made-up examples join in, so every kind can be learnt from any corpus.
All sides weigh the same, so what is found does not depend on how common a
form is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepanel.llm import boosting

KINDS = ("email", "ip", "card", "phone")
# The look-behinds and possessive quantifiers only save futile attempts.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
AT = r"(?:\x20?@\x20?|\x20?[(\[](?i:at)[)\]]\x20?)"
DOT = r"(?:\.|\x20\.\x20|\x20?[(\[](?i:dot)[)\]]\x20?)"
LOOSE = {
    "email": rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++{AT}[A-Za-z0-9-]++(?:{DOT}[A-Za-z0-9-]++)++",
    # The first form keeps a phone number apart from a number behind it.
    "number": r"(?<![A-Za-z0-9])(?:\(?[0-9]{3}(?:\)\x20?|[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![A-Za-z0-9]|[.-][0-9])"
    r"|[+(]?[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+(?![A-Za-z0-9]))",
}
# Words that announce personal data of a kind.
CUES = {
    "email": r"(?i)(?:mail|contact|address)\W{0,3}$",
    "card": r"(?i)\b(?:card|visa|mastercard)(?:\x20(?:number|no))?\W{0,3}$",
    "phone": r"(?i)(?:phone|\b(?:contact|tel|call|fax|mobile))(?:\x20(?:number|no))?\W{0,3}$",
}
# Words that announce a number of another kind.
OTHER = (
    r"(?i)\b(?:order|ref|reference|isbn|issn|batch|lot|serial|part|item|model|version|invoice|ticket|tracking|account|id|sku)"
    r"(?:\x20(?:number|no|id))?\W{0,3}$"
)
# Made up: certain spans of common forms, then text that only looks like personal data.
EXAMPLES = (
    "ann.lee@example.org bo7@mail.example.com 4111 1111 1111 1111, 5500-0000-0000-0004, 378282246310005, "
    "+1 (212) 555-0100, +1 212-555-0101, +44 20 7946 0958, +49 30 1234567, +33 1 23 45 67 89, +12125550102",
    "thanks @sam.lee, see you @ noon . then go @ 3.30 or look (at) fig.12, order 4829301842, 20210304117, 73920184, "
    "2021-03-04 12:30, 2021-03-04, 04.03.2021, 1999-2005, 1 000 000, 12 500 000, 123-45-6789, 978-3-16-148410-0, "
    "3.14159265358979, 2.71828182845904, 0.12345678, 1234567.89, 52.5200066, 4111.1111.1111.1112, 1234567890123456",
    "order 212-555-0100 ref (212) 555-0101 lot 020-7946-0958 isbn 978-316-1484 serial 0212-555-0102 item 4111.1111.1111.1111 "
    "invoice 5500.0000.0000.0004 batch 30 1234567 ticket 212 555 0103 part 1 23 45 67 89 tracking 7946 0958 id 0-30-1234567",
)
PRECISION = 0.98
SPANS = "array<struct<start:int,end:int,match:string>>"


def _found(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap, with their places in characters."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(
        F.split(text, pattern, -1), matches, lambda gap, m: F.struct(F.length(gap).alias("gap"), m.alias("match"))
    )
    placed = F.aggregate(
        F.filter(steps, lambda s: s["match"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
        lambda seen, s: F.struct(
            (seen["at"] + s["gap"] + F.length(s["match"])).alias("at"),
            F.concat(
                seen["spans"],
                F.array(F.struct(
                    (seen["at"] + s["gap"]).alias("start"),
                    (seen["at"] + s["gap"] + F.length(s["match"])).alias("end"),
                    s["match"].alias("match"),
                )),
            ).alias("spans"),
        ),
    )
    return placed["spans"]


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        small = lambda part: (F.length(part) <= 3) & (F.coalesce(part.try_cast("int"), F.lit(0)) <= 255)
        return F.forall(F.split(match, r"\."), lambda part: small(F.ltrim(part, F.lit("0"))))
    if kind == "card":
        return F.length(_digits(match)).between(14, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    return F.lit(True)


def _kind_of_number(match: Column) -> Column:
    """Index in KINDS of what a loosely matched number would be."""
    n = F.length(_digits(match))
    return F.when((n <= 12) & match.rlike(r"^[0-9]+(\.[0-9]+){3}$"), 1).when(n >= 14, 2).otherwise(3)


FEATURES = 6


def _proposal(text: Column, span: Column, kind: Column, match: Column | None = None) -> Column:
    """A proposed span with its features, small integers; ``match`` replaces what the text holds there."""
    match = span["match"] if match is None else match
    before = F.substring(text, F.greatest(span["start"] - 20, F.lit(0)) + 1, F.least(span["start"], F.lit(20)))
    cue = F.lit(False)
    for name, words in CUES.items():
        cue = cue | ((kind == KINDS.index(name)) & before.rlike(words))
    email, n = kind == 0, F.length(_digits(match))
    context = F.when(cue, 2).when(~email & before.rlike(OTHER), 0).otherwise(1)
    groups = F.split(F.regexp_replace(match, "^[^0-9]+", ""), "[^0-9]+")
    at = F.when(~match.contains("@"), 3).when(match.contains(" @ "), 1).when(match.rlike(" @|@ "), 0).otherwise(2)
    dot = F.when(match.rlike(r"(?i)[(\[]dot[)\]]"), 2).when(match.contains(" . "), 0).otherwise(1)
    features = [
        context,
        F.when(email, at).otherwise(F.least(n, F.lit(20))),
        F.when(email, dot).otherwise(F.least(F.size(groups), F.lit(6))),
        F.when(email, match.rlike("[^A-Za-z0-9-](?:[a-z]{2,12}|[A-Z]{2,12})$").cast("int")).otherwise(
            F.least(F.length(F.element_at(groups, 1)), F.lit(9))
        ),
        F.when(email, 0).otherwise(F.least(F.length(F.element_at(groups, -1)), F.lit(9))),
        (((kind != 2) | F.call_function("luhn_check", _digits(match))) & (email | ~match.rlike(r"^[0-9]+\.[0-9]+$"))).cast("int"),
    ]
    named = [feature.alias(f"f{k}") for k, feature in enumerate(features)]
    return F.struct(span["start"].alias("start"), kind.alias("kind"), span["end"].alias("end"), *named)


def _loose_forms(kind: str, match: Column) -> list[Column]:
    """Other ways to write a certain span, which the strict patterns miss."""
    if kind == "email":
        name, host = F.substring_index(match, "@", 1), F.substring_index(match, "@", -1)
        spelt = F.regexp_replace(host, r"\.", " (dot) ")
        pairs = [(" (at) ", spelt), (" (at) ", host), ("@", spelt), (" @ ", spelt), (" @ ", host)]
        return [F.concat(name, F.lit(at), rest) for at, rest in pairs]
    if kind == "card":
        return [F.regexp_replace(_digits(match), "([0-9]{4})(?=[0-9])", "$1.")]
    national = F.regexp_replace(match, r"^\+(?:[0-9]{1,3}(?=[\x20(.-])[\x20.-]*|1?)", "")
    dashed = F.regexp_replace(F.regexp_replace(national, r"^\(", ""), r"[\x20().-]+", "-")
    return [national, dashed, F.concat(F.lit("0"), dashed)]


def _spans(docs: DataFrame, kept: str = "doc_id") -> DataFrame:
    """For every document: ``certain`` spans, ``proposed`` ones that may overlap them, ``rewritten`` certain ones.

    ``kept`` names the column that tells the documents apart.
    """
    text = F.coalesce("text", F.lit(""))
    matches = {f"strict_{kind}": _found(F.col("text"), STRICT[kind]) for kind in KINDS}
    matches |= {f"loose_{kind}": _found(F.col("text"), LOOSE[kind]) for kind in LOOSE}
    found = docs.select(kept, text.alias("text")).withColumns(matches)

    def certain(kind: str) -> Column:
        return F.transform(
            F.filter(f"strict_{kind}", lambda s: _valid(kind, s["match"])),
            lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")),
        )

    def rewritten(kind: str) -> Column:
        forms = lambda s: F.array(*[
            _proposal(F.col("text"), s, F.lit(KINDS.index(kind)), form) for form in _loose_forms(kind, s["match"])
        ])
        return F.flatten(F.transform(F.filter(f"strict_{kind}", lambda s: _valid(kind, s["match"])), forms))

    emails = F.transform("loose_email", lambda s: _proposal(F.col("text"), s, F.lit(0)))
    numbers = F.transform("loose_number", lambda s: _proposal(F.col("text"), s, _kind_of_number(s["match"])))
    return found.select(
        kept,
        F.sort_array(F.concat(*[certain(kind) for kind in KINDS])).alias("certain"),
        # Four numbers with dots that are no certain IP address are none at all.
        F.filter(F.concat(emails, numbers), lambda p: p["kind"] != 1).alias("proposed"),
        F.concat(*[rewritten(kind) for kind in CUES]).alias("rewritten"),
    )


def _overlaps(span: Column) -> Column:
    return F.exists("certain", lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))


@dataclass(frozen=True)
class Detector:
    trees: dict[int, list]  # by kind
    thresholds: dict[int, float]


def _weighed(groups: list[dict[tuple, int]], positive: bool) -> list[boosting.Cell]:
    """Cells of one label; every group that holds any weighs the same, and all together 100."""
    groups = [group for group in groups if group]
    cells = []
    for group in groups:
        share = 100 / len(groups) / sum(group.values())
        cells += [boosting.Cell(features, n * share, n * share * positive) for features, n in sorted(group.items())]
    return cells


def train(docs: DataFrame) -> Detector:
    """Learn from all certain spans and proposals of the corpus, counted by their features."""
    spark = docs.sparkSession
    part = F.when(F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0, "held").otherwise("fit")
    examples = spark.range(len(EXAMPLES), numPartitions=1).select(
        F.col("id").alias("doc_id"), F.element_at(F.array(*map(F.lit, EXAMPLES)), F.col("id").cast("int") + 1).alias("text")
    )
    unsure = F.filter("proposed", lambda p: ~_overlaps(p) & (p["f0"] < 2))
    labelled = lambda spans, good: F.transform(spans, lambda p: F.struct(F.lit(good).alias("good"), p.alias("p")))
    seen = lambda table, part: _spans(table).select(
        part.alias("part"), F.explode(F.concat(labelled("rewritten", True), labelled(unsure, False))).alias("x")
    )
    names = [F.col(f"x.p.f{k}").alias(f"f{k}") for k in range(FEATURES)]
    rows = seen(docs, part).union(seen(examples, F.lit("example")))
    counts = rows.groupBy("part", "x.good", "x.p.kind", *names).count().collect()

    trees, thresholds = {}, {}
    for kind in map(KINDS.index, CUES):
        cells: dict = {(part, good): {} for part in ("fit", "held", "example") for good in (True, False)}
        for row in counts:
            if row["kind"] == kind:
                features = tuple(row[3 : 3 + FEATURES])
                if kind != 0 and row["good"] and features[2] == 1:
                    features = (2, *features[1:])  # digits in a row need a word that announces them
                group = cells[row["part"], row["good"]]
                group[features] = group.get(features, 0) + row["count"]
        # A proposal in the form of a rewritten span may well be personal data, so it is no counterexample, unless a
        # word says that it is something else.  What such a word stands before is no example of personal data.
        known = {features for (_, good), group in cells.items() if good for features in group if features[0]}
        for (_, good), group in cells.items():
            for features in [f for f in group if not f[0]] if good else known & set(group):
                del group[features]
        both = lambda part: [c for good in (True, False) for c in _weighed([cells[part, good], cells["example", good]], good)]
        trees[kind] = boosting.fit(both("fit"))
        thresholds[kind], rows, good = float("inf"), 0.0, 0.0
        levels: dict = {}
        for cell in both("held"):
            levels.setdefault(boosting.logit(trees[kind], cell.features), []).append(cell)
        for value in sorted(levels, reverse=True):
            rows += sum(cell.rows for cell in levels[value])
            good += sum(cell.positive for cell in levels[value])
            if good >= PRECISION * rows:
                thresholds[kind] = value
    return Detector(trees, thresholds)


def find(docs: DataFrame, detector: Detector | None = None, kept: str = "doc_id") -> DataFrame:
    """``doc_id`` (or another column to keep) with ``certain`` and ``spans``: arrays of (start, kind, end) in text order.

    Places count characters, ends are exclusive, and a kind is its index in
    ``KINDS``.  ``spans`` holds the certain spans and the accepted proposals
    that overlap none of them.  Null texts have no spans.
    """
    detector = detector or train(docs)

    def accepted(p: Column) -> Column:
        good = F.lit(False)
        for kind, trees in detector.trees.items():
            value = boosting.expression(trees, [p[f"f{k}"] for k in range(FEATURES)])
            # The sum may differ from the threshold in its last digits.
            good = good | ((p["kind"] == kind) & (value >= detector.thresholds[kind] - 1e-9))
        return ~_overlaps(p) & good

    more = F.transform(
        F.filter("proposed", accepted),
        lambda p: F.struct(p["start"].alias("start"), p["kind"].alias("kind"), p["end"].alias("end")),
    )
    return _spans(docs, kept).select(kept, "certain", F.sort_array(F.concat("certain", more)).alias("spans"))


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    one = lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def redact(docs: DataFrame, detector: Detector | None = None) -> DataFrame:
    """The documents with every span that ``find`` gives replaced by its kind in brackets.

    Every row is taken by itself, so ids may be missing or repeated.
    """
    detector = detector or train(docs)
    names = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])
    rows = docs.select("text", F.struct(*docs.columns).alias("_row"))
    text = F.col("_row.text")
    changed = F.aggregate(
        "spans",
        F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda seen, s: F.when(s["start"] < seen["at"], seen).otherwise(F.struct(
            F.concat(seen["done"], F.substring(text, seen["at"] + 1, s["start"] - seen["at"]),
                     F.element_at(names, s["kind"] + 1)).alias("done"),
            s["end"].alias("at"),
        )),
        lambda seen: F.concat(seen["done"], F.substring(text, seen["at"] + 1, F.length(text))),
    )
    clean = find(rows, detector, "_row").withColumn("_text", F.when(F.size("spans") > 0, changed).otherwise(text))
    return clean.select(*[F.col("_text").alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])
