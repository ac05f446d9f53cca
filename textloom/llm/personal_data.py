"""Find personal data with labelers that vote, weighed by how reliable they are.

Four kinds have exact forms: email addresses, IP addresses, payment cards with
a valid check digit, and international phone numbers.  They are always
reported.  Other spans are only likely: credentials, national ids, local phone
numbers and names after a title.  For those, labelers look at the form (regular
expressions), at known words (gazetteers) and at the words before the span
(context).  Each votes for or against, or abstains.

Expectation-maximisation estimates from the votes on all candidates how often
each labeler is right.  The resulting probabilities train a logistic
regression on features of the span, which decides.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm.tables import read_corpus, stored

# Possessive repeats and the anchors at a run's start or the last match's end
# (\G) keep the search linear in texts with very long runs; they don't change
# what matches.
EXACT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
LIKELY = {
    "secret": r"(?i)\b(?:api[_-]?key|access[_-]?key|token|secret|passw(?:or)?d)\x20?[=:]\x20?[\"']?[^\s\"']{8,}+",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "local_phone": r"(?<![0-9+(-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9-])",
    "name": r"\b(?:Mr|Mrs|Ms|Dr|Prof)\.?\x20[A-Z][a-z]+(?:\x20[A-Z][a-z]+)?",
}

# Known words that come with personal data, and with other numbers.
PRIVATE_WORDS = r"(?i)\b(?:phone|tel|call|mobile|fax|ssn|social security|contact|login|password|key|auth|name|patient|customer)\b"
OTHER_WORDS = r"(?i)\b(?:isbn|order|invoice|version|page|part|item|example|sample|figure|table|chapter)\b"
PLACEHOLDERS = r"(?i)xxx|\*\*\*|changeme|example|placeholder|your[_-]|000-00|123-45|555-01|<"
SECRET_LABEL = r"^[^=:]*[=:]\x20?[\"']?"
CONTEXT_CHARS = 40


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def find_spans(text: Column, pattern: str) -> Column:
    """(start, end, value, before) of all matches, left to right, in code
    points; ``before`` is the text since the match before, at most
    ``CONTEXT_CHARS`` long.  Splitting at the matches gives the text between
    them, and so their places."""
    pieces, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(pieces.alias("piece"), found.alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")

    def length(s: Column, x: Column) -> Column:
        return s + F.char_length(x["piece"]) + F.char_length(x["value"])

    def add(s: Column, x: Column) -> Column:
        start = s["at"] + F.char_length(x["piece"])
        end = start + F.char_length(x["value"])
        one = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), F.right(x["piece"], F.lit(CONTEXT_CHARS)).alias("before"))
        return F.struct(end.alias("at"), F.concat(s["spans"], F.array(one)).alias("spans"))

    def walk(matches: Column) -> Column:
        # Appending copies an array, so matches are walked in about as many
        # blocks as a block has matches.
        width = F.ceil(F.sqrt(F.size(matches))).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), F.size(matches), width), lambda k: F.slice(matches, k, width))

        def place(blocks: Column) -> Column:
            starts = F.aggregate(blocks, F.array(F.lit(0)), lambda s, b: F.concat(s, F.array(F.aggregate(b, F.element_at(s, -1), length))))
            return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), lambda b, at: F.aggregate(
                b, F.struct(at.alias("at"), none.alias("spans")), add, lambda s: s["spans"])))

        return F.when(F.size(matches) > 0, _once(blocks, place)).otherwise(none)

    return _once(F.filter(pairs, lambda p: p["value"].isNotNull()), walk)


def exact_spans(text: Column) -> dict[str, Column]:
    """Spans of the exact kinds; matches that fail their check are dropped."""
    checks: dict[str, Callable[[Column], Column]] = {
        "email": lambda v: F.lit(True),
        "ip": lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": lambda v: F.char_length(_digits(v)).between(13, 19) & F.call_function("luhn_check", _digits(v)),
        "phone": lambda v: F.char_length(_digits(v)).between(9, 15),
    }
    def valid(kind: str) -> Column:
        return F.filter(find_spans(text, EXACT[kind]), lambda s: checks[kind](s["value"]))

    return {k: valid(k) for k in EXACT}


def _votes(c: Column) -> dict[str, Column]:
    """Each labeler's vote on a candidate: 1, -1 or 0."""
    value, before = c["value"], c["before"]
    body = F.regexp_replace(value, SECRET_LABEL, "")
    mixed = body.rlike("[0-9]") & body.rlike("[A-Za-z]") & (F.char_length(body) >= 16)
    formed = F.when(c["kind"] == "secret", mixed).when(c["kind"] == "national_id", ~value.rlike("^(?:000|666|9)|-00-|-0000$")).otherwise(F.lit(True))
    return {
        "form": F.when(formed, 1).otherwise(-1),
        "placeholder": F.when(value.rlike(PLACEHOLDERS), -1).otherwise(1),
        "known_word": F.when(F.concat_ws(" ", before, F.when(c["kind"].isin("secret", "name"), value)).rlike(PRIVATE_WORDS + r"|(?i)token|secret|\b(?:Mr|Mrs|Ms|Dr|Prof)\b"), 1).otherwise(0),
        "context": F.when(before.rlike(OTHER_WORDS), -1).when(before.rlike(PRIVATE_WORDS), 1).otherwise(0),
    }


def _features(c: Column) -> dict[str, Column]:
    """What the final classifier sees of a candidate, as 0 or 1."""
    value = c["value"]
    share = F.char_length(_digits(value)) / F.char_length(value)
    flags = {f"is_{k}": c["kind"] == k for k in LIKELY} | {
        "long": F.char_length(value) >= 24, "many_digits": share >= 0.3, "placeholder": value.rlike(PLACEHOLDERS),
        "private_before": c["before"].rlike(PRIVATE_WORDS), "other_before": c["before"].rlike(OTHER_WORDS),
        "mixed": value.rlike("[0-9]") & value.rlike("[A-Za-z]"),
    }
    return {k: v.cast("int") for k, v in flags.items()}


def estimate_reliability(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[float]]:
    """Share of true candidates, and for each labeler how often its votes are
    right, by expectation-maximisation over (votes, times) patterns.  Labelers
    start out as mostly right; each keeps a prior of one vote in ten wrong, so
    that one which never met a contradiction isn't taken as infallible."""
    width = len(patterns[0][0]) if patterns else 0
    share, right = 0.5, [0.8] * width
    for _ in range(rounds):
        true, total = 1.0, 2.0
        agreed, voted = [9.0] * width, [10.0] * width
        for votes, n in patterns:
            p = _probability(share, right, votes)
            true, total = true + n * p, total + n
            for k, v in enumerate(votes):
                if v:
                    agreed[k] += n * (p if v > 0 else 1 - p)
                    voted[k] += n
        share, right = true / total, [min(max(a / v, 0.5), 0.99) for a, v in zip(agreed, voted)]
    return share, right


def _probability(share: float, right: list[float], votes: tuple[int, ...]) -> float:
    odds = math.log(share / (1 - share)) + sum(v * math.log(r / (1 - r)) for v, r in zip(votes, right))
    return 1 / (1 + math.exp(-min(max(odds, -50), 50)))


def learn_span_classifier(candidates: DataFrame) -> Callable[[Column], Column]:
    """A function that gives the log odds of a candidate (kind, value, before)
    to be personal data, learned from all candidates in column ``c``.

    Candidates are counted by votes and features first, so both steps work on
    a table whose size depends on the number of labelers and features alone.
    """
    votes, features = _votes(F.col("c")), _features(F.col("c"))
    counted = stored(candidates.select(*[v.alias(f"vote_{k}") for k, v in votes.items()], *[v.alias(k) for k, v in features.items()])
                     .groupBy(*[f"vote_{k}" for k in votes], *features).agg(F.count(F.lit(1)).alias("n")))
    by_votes = counted.groupBy(*[f"vote_{k}" for k in votes]).agg(F.sum("n").alias("n")).orderBy(*[f"vote_{k}" for k in votes])
    share, right = estimate_reliability([(tuple(r[:-1]), r["n"]) for r in by_votes.collect()])
    odds = F.lit(math.log(share / (1 - share)))
    for k, r in zip(votes, right):
        odds = odds + F.col(f"vote_{k}") * F.lit(math.log(r / (1 - r)))
    p = 1 / (1 + F.exp(-odds))
    labelled = counted.select("*", F.explode(F.array(F.struct(F.lit(1.0).alias("label"), (p * F.col("n")).alias("weight")),
                                                     F.struct(F.lit(0.0).alias("label"), ((1 - p) * F.col("n")).alias("weight")))).alias("y")).select("*", "y.*")
    if not labelled.take(1):
        return lambda c: F.lit(-1.0)
    rows = VectorAssembler(inputCols=list(features), outputCol="x").transform(labelled)
    model = LogisticRegression(featuresCol="x", weightCol="weight", regParam=1e-4, maxIter=30).fit(rows.coalesce(1))
    weights = dict(zip(features, map(float, model.coefficients)))

    def log_odds(c: Column) -> Column:
        return sum((v * F.lit(weights[k]) for k, v in _features(c).items()), F.lit(float(model.intercept)))

    return log_odds


def _around(c: Column, exact: Column) -> Column:
    """(kind, start, end) of the parts of candidate ``c`` outside all ``exact``
    spans.  What stands before a credential's value is no part by itself."""
    def part(start: Column, end: Column) -> Column:
        return F.struct(c["kind"].alias("kind"), start.alias("start"), end.alias("end"))

    value = c["start"] + F.when(c["kind"] == "secret", F.char_length(F.regexp_extract(c["value"], SECRET_LABEL, 0))).otherwise(0)
    inside = F.array_sort(F.transform(
        F.filter(exact, lambda e: (e["start"] < c["end"]) & (c["start"] < e["end"])), lambda e: F.struct(e["start"].alias("start"), e["end"].alias("end"))))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")

    def cut(s: Column, e: Column) -> Column:
        more = F.when(e["start"] > F.greatest(s["at"], value), F.array(part(s["at"], e["start"]))).otherwise(none)
        return F.struct(F.greatest(s["at"], e["end"]).alias("at"), F.concat(s["parts"], more).alias("parts"))

    return F.aggregate(inside, F.struct(c["start"].alias("at"), none.alias("parts")), cut,
                       lambda s: F.when(s["at"] < c["end"], F.concat(s["parts"], F.array(part(s["at"], c["end"])))).otherwise(s["parts"]))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, exact, likely) for every row of ``docs``: arrays of (kind, start,
    end) in code points, by kind and start.  ``likely`` holds the candidates
    that the classifier takes for personal data; none overlaps an exact span.  A
    credential that holds exact spans is reported in the parts around them.
    A null text is empty.  Rows that repeat a key are treated one by one."""
    whole = F.coalesce(F.col(text), F.lit(""))

    def tagged(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), s["before"].alias("before")))

    found = stored(docs.select(
        F.col(key).alias("key"),
        F.concat(*[tagged(k, s) for k, s in exact_spans(whole).items()]).alias("exact"),
        F.concat(*[tagged(k, find_spans(whole, p)) for k, p in LIKELY.items()]).alias("likely")))
    free = F.filter("likely", lambda c: (c["kind"] == "secret") | ~F.exists("exact", lambda e: (e["start"] < c["end"]) & (c["start"] < e["end"])))
    found = found.select("key", "exact", free.alias("likely"))
    log_odds = learn_span_classifier(found.select(F.explode("likely").alias("c")))

    def place(s: Column) -> Column:
        return F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))

    taken = F.filter("likely", lambda c: log_odds(c) > 0)
    return found.select(F.col("key").alias(key), F.transform("exact", place).alias("exact"),
                        F.flatten(F.transform(taken, lambda c: _around(c, F.col("exact")))).alias("likely"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the exact kinds, a digest of
    their places, and the places of all spans."""
    found = find_personal_data(read_corpus(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in EXACT], F.sha2(spans_text(F.col("exact")), 256).alias("base_sha256"),
                        spans_text(F.concat("exact", "likely")).alias("spans"))
