"""Find personal data in texts by weak supervision, with DataFrame functions only.

Four fixed patterns (mail and IP addresses, payment cards, international phone numbers) give
the spans that always count. Looser candidates are judged by several labelers that may each
vote for or against: patterns, gazetteers and the words around the span. Expectation
maximisation estimates how reliable every labeler is from the votes alone, and its verdicts
train a logistic classifier that decides which candidates count as well.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.catalog import read_table
from tripspark.llm.columns import once
from tripspark.session import checkpoint_dir

# Possessive and anchored forms of the plain patterns: same matches, linear time on long runs.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
CANDIDATES = {
    "number": r"(?<![0-9A-Za-z.])[+(]{0,2}+[0-9](?:[ ().-]{0,3}+[0-9]){8,}+",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+",
    "address": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++",
}
MAY_HOLD_DATA = r"[0-9@]|[(\[]at[)\]]"
KINDS = [*BASE_PATTERNS, *CANDIDATES]

# Gazetteers: calling codes and card issuers that numbers start with, ends of host names, and
# words that announce personal data.
NUMBER_STARTS = ("1", "20", "27", "30", "31", "32", "33", "34", "36", "39", "40", "41", "43", "44", "45", "46", "47", "48",
                 "49", "51", "52", "53", "54", "55", "56", "57", "58", "60", "61", "62", "63", "64", "65", "66", "81", "82",
                 "84", "86", "90", "91", "92", "93", "94", "95", "98")
HOST_ENDS = ("com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu", "it", "nl", "ch", "at", "be", "us")
CUES = ("token", "secret", "password", "passwd", "api", "key", "credential", "phone", "tel", "fax", "call", "mobile", "card",
        "visa", "account", "iban", "mail", "contact", "write", "ssn")
LABELERS = ("shape", "check", "gazetteer", "cue", "assigned", "apart")
FEATURES = [*LABELERS, "digits", "length"]
CONTEXT = 30

_SPANS = "array<struct<start:int,end:int,value:string>>"
_DATA = "array<struct<kind:string,start:int,end:int>>"
_CANDIDATE = f"array<struct<kind:string,start:int,end:int,features:struct<{','.join(f'{name}:int' for name in FEATURES)}>>>"


def matches(text: Column, pattern: str) -> Column:
    """All matches as an array of (start, end, value), in code points with the end excluded."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.transform(found, lambda value, at: F.struct(F.length(gaps[at]).alias("gap"), value.alias("value")))

    def step(state: Column, piece: Column) -> Column:
        start = state.at + piece.gap
        end = start + F.length(piece.value)
        span = F.struct(start.alias("start"), end.alias("end"), piece.value.alias("value"))
        return F.struct(end.alias("at"), F.concat(state.spans, F.array(span)).alias("spans"))

    nothing = F.array().cast(_SPANS)
    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), step, lambda state: state.spans)
    return F.when(F.regexp_like(text, F.lit(pattern)), walked).otherwise(nothing)


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """True if the digits of `value` satisfy the checksum of payment cards."""
    digits = F.reverse(digits_of(value))

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, at, F.lit(1)).cast("int")
        return total + F.when(at % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    count = F.length(digits_of(value))
    if kind == "card":
        return F.when(count.between(13, 19), passes_luhn(value)).otherwise(False)
    if kind == "phone":
        return count.between(9, 15)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})$"))
    return F.lit(True)


def _base_spans(text: Column, kind: str) -> Column:
    valid = F.filter(matches(text, BASE_PATTERNS[kind]), lambda s: _is_valid(kind, s.value))
    return F.transform(valid, lambda s: F.struct(F.lit(kind).alias("kind"), s.start.alias("start"), s.end.alias("end")))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")


def _vote(yes: Column, no: Column | None = None) -> Column:
    vote = F.when(yes, 1)
    return (vote if no is None else vote.when(no, -1)).otherwise(0)


def _features(kind: Column, start: Column, end: Column, value: Column, text: Column) -> Column:
    """The votes of all labelers on a candidate, and two features of its form."""
    before = F.substring(text, F.greatest(start - CONTEXT, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT)))
    after = F.substring(text, end + 1, F.lit(1))
    digits = digits_of(value)
    is_number, is_secret = kind == "number", kind == "secret"
    votes = {
        "shape": F.when(is_number, _vote(value.rlike(r"^[+(]|^[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}$|^([0-9]{4}[ -]){3}[0-9]{4}$"), F.length(digits) > 19))
                  .when(is_secret, _vote(value.rlike("^[0-9a-f]{32,64}$|^[A-Za-z0-9_-]{20,80}$"), F.length(value) > 120)).otherwise(1),
        "check": F.when(is_number & F.length(digits).between(13, 19), F.when(passes_luhn(value), 1).otherwise(-1))
                  .when(is_secret, _vote(F.length(digits) >= 6, F.length(digits) < 3)).otherwise(0),
        "gazetteer": F.when(is_number, _vote(digits.rlike(f"^({'|'.join(NUMBER_STARTS)})"), digits.rlike("^0")))
                      .when(kind == "address", _vote(F.lower(value).rlike(rf"\b({'|'.join(HOST_ENDS)})$"), F.lit(True))).otherwise(0),
        "cue": _vote(F.lower(before).rlike(rf"\b({'|'.join(CUES)})")),
        "assigned": _vote(before.rlike(r"[:=][ \"']*$")),
        "apart": _vote(before.rlike(r"(^|[\s\"'(:=])$") & after.rlike(r"^($|[\s\"'),.;])"),
                       before.rlike(r"[A-Za-z0-9/_#&?-]$") | after.rlike("^[A-Za-z0-9/_=&-]")),
        "digits": F.least(F.length(digits), F.lit(20)), "length": F.least(F.length(value) / 8, F.lit(10)),
    }
    return F.struct(*[votes[name].cast("int").alias(name) for name in FEATURES])


def _judged(kind: str, text: Column):
    return lambda s: F.struct(F.lit(kind).alias("kind"), s.start.alias("start"), s.end.alias("end"),
                              _features(F.lit(kind), s.start, s.end, s.value, text).alias("features"))


def _candidates(text: Column, base: Column) -> Column:
    """Loose candidates that touch no base span."""
    free = F.array().cast(_CANDIDATE)
    for kind, pattern in CANDIDATES.items():
        free = F.concat(free, F.transform(matches(text, pattern), _judged(kind, text)))
    return once(base, lambda spans: F.filter(free, lambda c: ~F.exists(spans, lambda b: (b.start < c.end) & (c.start < b.end))))


def estimate_reliability(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 60) -> tuple[float, list[dict[int, float]]]:
    """Expectation maximisation over vote patterns and their counts.

    Labelers are taken as independent given the truth. Returns the log-odds of the prior and,
    for every labeler, the log-odds that each of its votes adds.
    """
    belief = [min(0.9, max(0.1, 0.5 + sum(votes) / (2 * len(votes)))) for votes, _ in patterns]
    prior, weights = 0.0, []
    for _ in range(rounds):
        yes = sum(n * p for (_, n), p in zip(patterns, belief))
        no = sum(n for _, n in patterns) - yes
        prior, weights = math.log((yes + 1) / (no + 1)), []
        for k in range(len(patterns[0][0]) if patterns else 0):
            seen = {}
            for vote in (-1, 0, 1):
                with_yes = sum(n * p for (votes, n), p in zip(patterns, belief) if votes[k] == vote)
                with_no = sum(n * (1 - p) for (votes, n), p in zip(patterns, belief) if votes[k] == vote)
                seen[vote] = math.log((with_yes + 1) / (yes + 3)) - math.log((with_no + 1) / (no + 3))
            weights.append(seen)
        belief = [1 / (1 + math.exp(-max(-30.0, min(30.0, prior + sum(w[v] for w, v in zip(weights, votes)))))) for votes, _ in patterns]
    return prior, weights


def train_classifier(candidates: DataFrame) -> list[float] | None:
    """Intercept and weights of the span classifier, or None if there is nothing to learn from.

    Candidates are counted by votes and features, small whole numbers whose combinations
    bound the table that reaches the driver and the classifier.
    """
    checkpoint_dir(candidates.sparkSession)
    counts = candidates.groupBy(*FEATURES).agg(F.count("*").alias("n")).checkpoint()
    votes = counts.groupBy(*LABELERS).agg(F.sum("n").alias("n")).collect()
    if not votes:
        return None
    prior, weights = estimate_reliability([(tuple(r[name] for name in LABELERS), r["n"]) for r in votes])
    odds = F.lit(prior)
    for name, seen in zip(LABELERS, weights):
        odds = odds + F.when(F.col(name) == 1, seen[1]).when(F.col(name) == -1, seen[-1]).otherwise(seen[0])
    belief = 1 / (1 + F.exp(-odds))
    judged = counts.select(*FEATURES, F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), (F.col("n") * belief).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("n") * (1 - belief)).alias("weight")))).alias("_l")).select(*FEATURES, "_l.*")
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(judged).select("features", "label", "weight")
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=100).fit(rows)
    return [model.intercept, *model.coefficients.toArray().tolist()]


def find_private_data(documents: DataFrame) -> DataFrame:
    """Add `private_data`, an array of (kind, start, end), to every row from its column `text`.

    Positions count code points and ends are excluded. The spans are ordered by kind, base
    kinds first, then by start; base spans of two kinds may overlap. A null or empty text has
    none. All rows and other columns stay; a column named `private_data` is replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    base = F.concat(*[_base_spans(F.col("_text"), kind) for kind in BASE_PATTERNS])
    marked = documents.drop("private_data").withColumn("_text", text).withColumn("_held", F.col("_text").rlike(MAY_HOLD_DATA))
    marked = marked.withColumn("_base", F.when(F.col("_held"), base).otherwise(F.array().cast(_DATA)))
    marked = marked.withColumn("_loose", F.when(F.col("_held"), _candidates(F.col("_text"), F.col("_base"))).otherwise(F.array().cast(_CANDIDATE)))
    model = train_classifier(marked.select(F.explode("_loose.features").alias("_f")).select("_f.*"))
    if model is None:
        return marked.withColumnRenamed("_base", "private_data").drop("_text", "_held", "_loose")

    def accepted(candidate: Column) -> Column:
        return sum((candidate.features[name] * weight for name, weight in zip(FEATURES, model[1:])), F.lit(model[0])) >= 0

    added = F.transform(F.filter("_loose", accepted), lambda c: F.struct(c.kind.alias("kind"), c.start.alias("start"), c.end.alias("end")))
    return marked.withColumn("private_data", F.concat("_base", added)).drop("_text", "_held", "_base", "_loose")


def redact(documents: DataFrame) -> DataFrame:
    """Replace every span of `private_data` in `text` by its kind in angle brackets.

    Spans that overlap are replaced once, by the kind of the first. Null texts stay null, and
    `private_data` is dropped.
    """
    spans = F.array_sort("private_data", lambda a, b: F.when(a.start != b.start, a.start - b.start).otherwise(b.end - a.end))

    def step(state: Column, span: Column) -> Column:
        new = F.concat(F.substring("text", state.at + 1, span.start - state.at), F.lit("<"), F.upper(span.kind), F.lit(">"))
        return F.struct(F.greatest(state.at, span.end).alias("at"),
                        F.when(span.start >= state.at, F.concat(state.parts, F.array(new))).otherwise(state.parts).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = F.aggregate(spans, start, step, lambda s: F.concat(F.array_join(s.parts, ""), F.substring("text", s.at + 1, F.length("text"))))
    return documents.withColumn("text", F.when(F.size("private_data") > 0, rest).otherwise(F.col("text"))).drop("private_data")


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds, and the places of all spans."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    found = find_private_data(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    counts = [_count("private_data", kind) for kind in BASE_PATTERNS]
    base = F.filter("private_data", lambda s: s.kind.isin(*BASE_PATTERNS))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("private_data")).alias("spans"))
