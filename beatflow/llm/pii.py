"""Personal data in texts: exact patterns, widened by weak supervision.

Well-formed e-mail addresses, IP addresses, card numbers and phone numbers come from
patterns and their checks (``PATTERNS``). Looser spellings, such as an address with
``(at)``, a phone number without its plus sign or a card number with other separators,
are candidates only. So are secrets: long runs that mix letters and digits, such as
access tokens and keys, which no pattern tells from checksums and other ids. Hexadecimal runs
look like checksums, so what stands before them must speak for a secret.

No one labels candidates. Four labelers vote instead: the form of the span (regular
expressions), lists of well-known endings, issuers and ranges (gazetteers), the check
of its digits, and the words before it (context); each says personal, not personal, or
nothing. Expectation-maximisation over the counts of equal votes estimates how
reliable each labeler is, from their agreement alone. Its beliefs then train a logistic
classifier on span features, which decides on the loose candidates. Accepted spans that
touch no pattern's span are added.

Texts are read by DataFrame functions only. Votes are counted before they leave a task;
the driver sees one row per combination of votes and features, of which there are a few
thousand at most, however large the corpus.

Positions are code points, ends exclusive. Null and empty texts have no spans.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Leftmost matches that do not overlap. Possessive repeats and the look-behind keep
#: long runs linear and change no match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
#: Kinds of spans that the classifier can add.
ADDED_KINDS = [*KINDS, "secret"]
#: Matches whose positions are added up together. Growing one list match by match would
#: take quadratic time in texts with very many.
BLOCK = 256

#: Candidates: any of the above, or a looser spelling.
CANDIDATE = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@| ?[(\[](?:at|AT)[)\]] ?)[A-Za-z0-9-]++(?:(?:\.| ?[(\[](?:dot|DOT)[)\]] ?)[A-Za-z0-9-]++)++"
    r"|(?<![A-Za-z0-9.+])[(+]?[0-9](?:[ ()./_-]{0,2}[0-9]){7,18}+(?![A-Za-z0-9])"
    r"|(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])(?=[0-9_+/=-]*+[A-Za-z])[A-Za-z0-9_+/-]{16,}+"
)

ENDINGS = r"(?i)[.)\] ](?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$"
PERSONAL_CONTEXT = r"(?i)\b(?:e-?mail|mail|contact|write to|call|phone|tel|fax|mobile|card|visa|mastercard|amex|ip|host)\b[^A-Za-z]*$"
OTHER_CONTEXT = r"(?i)\b(?:token|key|hash|sha|id|isbn|issn|order|invoice|version|serial|page|no)\b[^A-Za-z]*$"

SECRET_CONTEXT = r"(?i)(?:token|secret|passw(?:or)?d|pwd|key|credentials?|bearer|authorization)[^A-Za-z0-9]*$"
CHECKSUM_CONTEXT = r"(?i)\b(?:sha-?[0-9]*|md5|hash|checksum|digest|commit|revision|uuid|id|etag|version)[^A-Za-z0-9]*$|[/.?&#][^ ]*$"
#: Openings of keys that well-known services issue.
ISSUED_KEYS = r"^(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|sk-|[sr]k_live_|xox[abprs]-|eyJ)"


def _with(value: Column, use) -> Column:
    """``use(value)``, with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, r"[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """The check of card numbers: every second digit from the right is doubled, and
    the digits sum to a multiple of ten."""
    from_right = F.split(F.reverse(digits), "")
    value = lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.substring(F.lit("0246813579"), d.cast("int") + 1, F.lit(1)).cast("int"))
    return F.aggregate(F.transform(F.filter(from_right, lambda d: d != ""), value), F.lit(0), lambda total, v: total + v) % 10 == 0


def _holds(kind: str, span: Column) -> Column:
    size = F.length(_digits(span))
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
    return {
        "email": F.lit(True),
        "ip": span.rlike(rf"^{part}(?:\.{part}){{3}}$"),
        "card": F.when(size.between(16, 19), _luhn(_digits(span))).otherwise(False),
        "phone": size.between(8, 15),
    }[kind]


def _matches(text: Column, pattern: str, fields, keep) -> Column:
    """An array of ``fields(start, end, span, gap)`` for the matches that ``keep``
    accepts. The gaps between matches give their positions."""
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("span"), F.split(text, pattern, -1).alias("gap"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["span"]), F.lit(0))
        found = F.array(fields(start, end, pair["span"], pair["gap"]))
        kept = F.coalesce(keep(pair["span"]), F.lit(False))
        return F.struct(end.alias("at"), F.when(kept, F.concat(state["found"], found)).otherwise(state["found"]).alias("found"))

    kind = "array<struct<" + ", ".join(f"{name}: {of}" for name, of in _FIELDS[: 3 if fields is _span else None]) + ">>"

    def add_block(done: Column, block: Column) -> Column:
        at = F.coalesce(F.get(done, F.size(done) - 1)["at"], F.lit(0))
        return F.concat(done, F.array(F.aggregate(block, F.struct(at.alias("at"), F.array().cast(kind).alias("found")), step)))

    def in_blocks(pairs: Column) -> Column:
        last = ((F.size(pairs) - 1) / BLOCK).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(pairs, b * BLOCK + 1, F.lit(BLOCK)))
        done = F.aggregate(blocks, F.array().cast(f"array<struct<at: int, found: {kind}>>"), add_block)
        return F.flatten(F.transform(done, lambda block: block["found"]))

    return _with(pairs, in_blocks)


_FIELDS = [("start", "int"), ("end", "int"), ("span", "string"), ("before", "string")]


def _span(start: Column, end: Column, span: Column, gap: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"), span.alias("span"))


def _in_context(start: Column, end: Column, span: Column, gap: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"), span.alias("span"), F.right(gap, F.lit(24)).alias("before"))


def pattern_spans(text: Column) -> dict[str, Column]:
    """For each kind, the well-formed spans as ``start``, ``end``, ``span``."""
    none = F.array().cast("array<struct<start: int, end: int, span: string>>")
    sign = {"email": "@", "phone": "+"}
    return {
        kind: F.when(
            F.contains(text, F.lit(sign[kind])) if kind in sign else text.rlike("[0-9]"),
            _matches(text, pattern, _span, lambda span, kind=kind: span.isNotNull() & _holds(kind, span)),
        ).otherwise(none)
        for kind, pattern in PATTERNS.items()
    }


def candidates(text: Column) -> Column:
    """Loose candidates as ``start``, ``end``, ``span`` and the text ``before``.
    A number that fails the card check is no card, however it is written."""
    none = F.array().cast("array<struct<start: int, end: int, span: string, before: string>>")
    able = lambda span: span.isNotNull() & ((kind_of(span) != "card") | _luhn(_digits(span)))
    return F.when(text.rlike(r"[0-9@]|[(\[](?:at|AT)[)\]]"), _matches(text, CANDIDATE, _in_context, able)).otherwise(none)


def kind_of(span: Column) -> Column:
    size = F.length(_digits(span))
    return (
        F.when(span.rlike("@|[(\\[](?:at|AT)[)\\]]"), "email")
        .when(span.rlike("[A-Za-z]"), "secret")
        .when(span.rlike(r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$"), "ip")
        .when(span.startswith("+") | (size < 13), "phone")
        .otherwise("card")
    )


LABELERS = ["form", "gazetteer", "check", "context"]


def votes(span: Column, before: Column) -> Column:
    """An array of what each labeler says: 1 personal, 0 not, -1 nothing."""
    read = F.struct(span.alias("span"), before.alias("before"), kind_of(span).alias("kind"), _digits(span).alias("digits"))
    return _with(read, lambda c: F.array(*_votes(c["span"], c["before"], c["kind"], c["digits"])))


def _votes(span: Column, before: Column, kind: Column, digits: Column) -> list[Column]:
    say = lambda yes, no: F.when(yes, 1).when(no, 0).otherwise(-1)
    form = F.when(kind == "email", span.rlike(r"^[^ ]+@[^ ]+$")).when(kind == "secret", span.rlike(r"^(?![0-9a-fA-F]{32,}$)[A-Za-z0-9+/]{20,}$|_"))
    form = form.when(kind == "phone", span.rlike(r"^(?:\+|\()")).otherwise(span.rlike(r"^[0-9. -]+$"))
    listed = (
        F.when(kind == "email", span.rlike(ENDINGS))
        .when(kind == "secret", F.when(span.rlike(ISSUED_KEYS), True).when(span.rlike("^[0-9a-fA-F]{8}-"), False))
        .when(kind == "card", digits.rlike("^[3-6]"))
        .when(kind == "ip", ~span.rlike(r"^(?:0|127|255)\."))
        .otherwise(digits.rlike("^(?:1|3[0-9]|4[0-9]|0)"))
    )
    checked = F.when(kind == "card", F.coalesce(_luhn(digits), F.lit(False))).when(kind == "phone", F.length(digits).between(9, 13))
    checked = checked.when(kind == "ip", _holds("ip", span)).when(kind == "secret", span.rlike("(?:[A-Za-z]+[0-9]+){3}"))
    secret = kind == "secret"
    personal = F.when(secret, before.rlike(SECRET_CONTEXT)).otherwise(before.rlike(PERSONAL_CONTEXT))
    other = F.when(secret, before.rlike(CHECKSUM_CONTEXT)).otherwise(before.rlike(OTHER_CONTEXT))
    return [say(form, ~form), say(listed, ~listed), say(checked, ~checked), say(personal, other)]


def _features(span: Column, before: Column) -> Column:
    """Numbers with few values each: votes for and against, kind, separators."""

    def numbers(c: Column) -> Column:
        said = [c["votes"][i] for i in range(len(LABELERS))]
        flags = [v == side for v in said for side in (1, 0)] + [c["kind"] == k for k in ADDED_KINDS]
        # Letters and digits alone do not make a secret; what stands before them counts most.
        flags += [(c["kind"] == "secret") & (said[-1] == side) for side in (1, 0)]
        return F.array(*[flag.cast("double") for flag in [*flags, c["span"].contains(" "), c["span"].rlike("[/_]")]])

    return _with(F.struct(span.alias("span"), kind_of(span).alias("kind"), votes(span, before).alias("votes")), numbers)


class Reliability(NamedTuple):
    """Chances of each vote given personal (1) or not (0), and of personal."""

    share: float
    says: list[dict[int, tuple[float, float]]]

    def belief(self, vote: tuple[int, ...]) -> float:
        yes = math.log(self.share) + sum(math.log(s[v][1]) for s, v in zip(self.says, vote))
        no = math.log(1 - self.share) + sum(math.log(s[v][0]) for s, v in zip(self.says, vote))
        return 1 / (1 + math.exp(min(no - yes, 700)))


def estimate(counts: dict[tuple[int, ...], int], rounds: int = 50) -> Reliability:
    """Reliabilities from how often each combination of votes occurs. At first each
    labeler is taken to be right four times in five."""
    labelers = range(len(next(iter(counts))))
    model = Reliability(0.5, [{1: (0.1, 0.5), 0: (0.5, 0.1), -1: (0.4, 0.4)} for _ in labelers])
    for _ in range(rounds):
        belief = {vote: model.belief(vote) for vote in counts}
        yes = sum(n * belief[vote] for vote, n in counts.items())
        no = sum(counts.values()) - yes
        says = []
        for i in labelers:
            of = {v: [n for n in ((1 - belief[vote], belief[vote], n) for vote, n in counts.items() if vote[i] == v)] for v in (1, 0, -1)}
            says.append({v: (_share(of[v], 0, no), _share(of[v], 1, yes)) for v in of})
        model = Reliability((yes + 1) / (yes + no + 2), says)
    return model


def _share(rows: list[tuple[float, float, int]], side: int, total: float) -> float:
    return (sum(row[side] * row[2] for row in rows) + 1) / (total + 3)


class Classifier(NamedTuple):
    weights: list[float]
    bias: float

    def accepts(self, span: Column, before: Column) -> Column:
        terms = F.zip_with(_features(span, before), F.array(*map(F.lit, self.weights)), lambda x, w: x * w)
        return F.aggregate(terms, F.lit(float(self.bias)), lambda total, x: total + x) > 0


def train(docs: DataFrame) -> Classifier | None:
    """The span classifier of a corpus; None where it has no candidate."""
    found = docs.select(F.explode(candidates(F.col("text"))).alias("c"))
    span, before = F.col("c.span"), F.col("c.before")
    read = found.select((kind_of(span) == "secret").alias("secret"), votes(span, before).alias("votes"), _features(span, before).alias("features"))
    counted = read.groupBy("secret", "votes", "features").count()
    rows = sorted((r["secret"], tuple(r["votes"]), list(r["features"]), r["count"]) for r in counted.collect())
    if not rows:
        return None
    # A labeler may judge addresses and numbers well but secrets badly, so each has its own estimate.
    counts: dict[bool, dict[tuple[int, ...], int]] = {}
    for secret, vote, _, n in rows:
        of = counts.setdefault(secret, {})
        of[vote] = of.get(vote, 0) + n
    models = {secret: estimate(of) for secret, of in counts.items()}
    belief = {(secret, vote): models[secret].belief(vote) for secret, vote, _, _ in rows}
    soft = [(x, float(y), n * (belief[secret, vote] if y else 1 - belief[secret, vote])) for secret, vote, x, n in rows for y in (0, 1)]
    table = docs.sparkSession.createDataFrame(soft, "features array<double>, label double, weight double").coalesce(1)
    fitted = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50).fit(table.withColumn("features", array_to_vector("features")))
    return Classifier([float(w) for w in fitted.coefficients], float(fitted.intercept))


def find(text: Column, classifier: Classifier | None) -> tuple[dict[str, Column], Column]:
    """The pattern spans of each kind, and the spans that the classifier adds as
    ``start``, ``end``, ``span``, ``before``."""
    base = pattern_spans(text)
    if classifier is None:
        return base, F.slice(candidates(text), 1, 0)
    # A well-formed address always touches a span of its pattern, so it needs no judging.
    plain = lambda span: span.rlike(r"^[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++$")
    return base, F.filter(candidates(text), lambda c: F.when(plain(c["span"]), False).otherwise(classifier.accepts(c["span"], c["before"])))


def spans(docs: DataFrame, classifier: Classifier | None) -> DataFrame:
    """``doc_id``, one array per kind of pattern spans, and ``added``: accepted
    candidates that touch none of them, with their ``kind``."""
    base, accepted = find(F.col("text"), classifier)
    read = docs.select("doc_id", *[column.alias(kind) for kind, column in base.items()], accepted.alias("accepted"))
    # Most accepted candidates are pattern spans. Comparing names drops those in linear time.
    name = lambda kind, s: F.concat_ws(":", s["start"].cast("string"), s["end"].cast("string"), kind, s["span"])
    taken = F.concat(*[F.transform(kind, lambda s, kind=kind: name(F.lit(kind), s)) for kind in KINDS])
    other = F.array_except(F.transform("accepted", lambda s: name(kind_of(s["span"]), s)), taken)
    parts = F.transform(other, lambda n: F.split(n, ":", 4))
    named = F.transform(
        parts, lambda p: F.struct(p[2].alias("kind"), p[0].cast("int").alias("start"), p[1].cast("int").alias("end"), p[3].alias("span"))
    )
    free = F.filter(named, lambda c: ~F.exists(F.concat(*KINDS), lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    return read.select("doc_id", *KINDS, free.alias("added"))
