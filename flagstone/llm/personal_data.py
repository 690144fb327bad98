"""Personal data and credentials in texts, found inside Spark.

Patterns with exact checks find e-mail addresses, IP addresses, payment cards and
phone numbers. On top, generous generators propose spans that may overlap: tokens
with a digit or an at sign, digits in groups, account numbers, and what follows a
word like password. Those in the format of a known credential or number are always
redacted as `secret`; hex digits after a word like commit or checksum never are, and a
number in groups needs a word that says what it is. Boosted trees judge the others by
their format and the text before them, against a threshold set on held-out candidates
of all documents. The trees learn from candidates that the patterns, or the known
formats, confirm. Of overlapping spans the one with the best score stays. The trees are
compiled into column expressions, so neither finding nor redacting runs any user
function. Null texts are empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagstone.llm.arrow import checkpointed
from flagstone.llm.text_columns import let

KINDS = ("email", "ip", "card", "phone")
# Possessive runs and the looks behind keep the search linear, and repeated groups off the stack; they do not change what matches.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATE = r"(?<![^\x20\x09-\x0D\"'=,;])(?=[^\x20\x09-\x0D\"'=,;]*(?:[0-9@]|AKIA))[^\x20\x09-\x0D\"'=,;]+"
PASSWORD = r"(?i:password|passwd|pwd|passphrase|secret)[\"']?(?:\x20{0,2}[:=]\x20{0,2}|\x20is\x20)[\"']?"
#: Patterns of candidates, and what a text must contain to be searched for them.
GENERATORS = [
    (CANDIDATE, "[0-9@]|AKIA"),
    (r"(?<![0-9A-Za-z+.])\(?[0-9]++\)?(?:[\x20/-]{1,2}+\(?[0-9]++\)?)++", r"[0-9]\)?[\x20/-]{1,2}\(?[0-9]"),
    (r"(?<![0-9])[0-9]{3}([\x20-])[0-9]{2}\1[0-9]{4}(?![0-9])", r"[0-9][\x20-][0-9]{2}[\x20-][0-9]"),
    (r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}\x20?[0-9A-Z]{4}(?:\x20?(?=[A-Z]{0,3}[0-9])[0-9A-Z]{4}){1,6}(?:\x20?[0-9]{1,3})?(?![0-9A-Za-z])", "[A-Z]{2}[0-9]{2}"),
    (rf"(?<=[:=\x20\"'])(?<={PASSWORD})[^\x20\x09-\x0D\"',;]++", PASSWORD),
]
SOCIAL = r"^(?!000|666|9)[0-9]{3}([\x20-])(?!00)[0-9]{2}\1(?!0000)[0-9]{4}$"
#: Before a number in the format of a social security number, but with spaces in it.
NUMBER_WORD = r"(?i)(?<![a-z])(?:ssn|social|security|insurance|tax|id|number|no)[^A-Za-z0-9]*$"
HEX = r"^[0-9a-f]{14,}$"
#: Before hex digits that identify a file or a version and are no secret.
HARMLESS = r"(?i)(?:commit|revision|checksum|digest|hash|sha-?[0-9]*|md5|etag|blob|tree|parent)(?:sum)?[^A-Za-z0-9]{0,4}$"
AREA_CODE = r"^\([0-9]{2,5}\)[\x20/-]{0,2}[0-9][0-9\x20/-]+$"
PHONE_WORD = r"(?i)(?:phone|mobile|telefon|tel|fax)[^A-Za-z0-9]*$"
CREDENTIAL = r"^(?:AKIA[0-9A-Z]{12,}|(?=[0-9a-f]*[a-f])(?=[0-9a-f]*[0-9])[0-9a-f]{14,})$"
CONTEXT = r"(?i)(?:password|passwd|pwd|secret|token|key|credential|mail|phone|tel|card|ssn|iban)[^A-Za-z]*$"
#: Documents whose candidates are used for fitting, at most about.
FIT_DOCUMENTS = 20_000
TREES, DEPTH = 10, 3
PRECISION = 0.98
STEP = 1024


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def _running(numbers: Column) -> Column:
    """Sum of all numbers before each one, by way of block sums."""
    block = lambda i: F.floor(i / STEP).cast("int")
    of = lambda n: let(
        F.transform(F.sequence(F.lit(0), block(F.size(n))), lambda b: _total(F.slice(n, b * STEP + 1, STEP))),
        lambda sums: F.transform(n, lambda x, i: _total(F.slice(sums, F.lit(1), block(i))) + _total(F.slice(n, block(i) * STEP + 1, i % STEP))),
    )
    return F.when(F.size(numbers) > 0, let(numbers, of)).otherwise(numbers)


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as structs of start, end, value and the 40 characters before."""

    def placed(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        sizes = lambda gaps: F.transform(found, lambda m, i: F.length(F.get(gaps, i)) + F.length(m))
        return let(gaps, lambda gaps: let(_running(sizes(gaps)), lambda before: F.transform(found, lambda m, i: let(
            F.get(before, i) + F.length(F.get(gaps, i)),
            lambda start: F.struct(start.alias("start"), (start + F.length(m)).alias("end"), m.alias("value"), F.substring(F.concat(F.coalesce(F.get(found, i - 1), F.lit("")), F.get(gaps, i)), -40, 40).alias("before")),
        ))))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3) & F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(0)) <= 255)
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """Spans that a pattern and its check confirm: structs of kind, start and end, by kind and start."""
    span = lambda kind: lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))
    hint = {"email": "@", "phone": "+"}

    def found(kind: str) -> Column:
        likely = text.contains(hint[kind]) if kind in hint else text.rlike("[0-9]")
        return let(_only(text, likely), lambda t: F.transform(F.filter(matches(t, PATTERNS[kind]), lambda m: _valid(kind, m["value"])), span(kind)))

    return F.concat(*map(found, KINDS))


def _only(text: Column, when: Column) -> Column:
    """The text if it is worth searching, else an empty one."""
    return F.when(when, text).otherwise("")


def _features(m: Column) -> dict[str, Column]:
    """Format and context of a candidate, as numbers."""
    count = lambda kinds: F.length(F.regexp_replace(m["value"], f"[^{kinds}]", "")).cast("double")
    return {
        "length": F.length(m["value"]).cast("double"),
        "digits": count("0-9"),
        "upper": count("A-Z"),
        "lower": count("a-z"),
        "dots": count("."),
        "signs": count("@+_/-"),
        "changes": F.length(F.regexp_replace(F.regexp_replace(m["value"], "[0-9]+", "0"), "[^0]", "")).cast("double"),
        "context": m["before"].rlike(CONTEXT).cast("double"),
    }


def candidates(text: Column) -> Column:
    """Matches of all generators; they may overlap."""
    found = lambda pattern, hint: let(_only(text, text.rlike(hint)), lambda t: matches(t, pattern))
    return F.concat(*[found(*generator) for generator in GENERATORS])


def _overlaps(m: Column, spans: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))


def _account(value: Column) -> Column:
    """Whether the value is an international account number with the right check digits."""
    plain = F.regexp_replace(value, r"\x20", "")
    signs = F.filter(F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), ""), lambda c: c != "")
    step = lambda rest, c: F.when(c <= "9", rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97
    return plain.rlike("^[A-Z]{2}[0-9]{2}[0-9A-Z]{11,30}$") & (F.aggregate(signs, F.lit(0), step) == 1)


def _known(m: Column) -> Column:
    """Whether a candidate has the format of a known credential or number, or follows a word like password."""
    value, digits = m["value"], F.length(F.regexp_replace(m["value"], "[^0-9]", ""))
    credential = F.regexp_replace(value, r"^[^0-9A-Za-z]+|[^0-9A-Za-z]+$", "").rlike(CREDENTIAL)
    phone = value.rlike(AREA_CODE) & digits.between(9, 15) | value.rlike(r"^[0-9()\x20/-]+$") & digits.between(7, 15) & m["before"].rlike(PHONE_WORD)
    stated = m["before"].rlike(r"[:=]\x20{0,2}[\"']?$") & m["before"].rlike(f"{PASSWORD}$") & (F.length(value) >= 4)
    social = value.rlike(SOCIAL) & (value.contains("-") | m["before"].rlike(NUMBER_WORD))
    return credential | social | phone | stated | _account(value)


def _examples(docs: DataFrame) -> DataFrame:
    """Features of all candidates, whether they are confirmed, and whether they are held out."""
    texts = docs.select(F.coalesce(F.col("text"), F.lit("")).alias("text")).where(F.col("text").rlike(f"[0-9@]|AKIA|{PASSWORD}"))
    span = lambda m: F.struct(F.lit("secret").alias("kind"), m["start"].alias("start"), m["end"].alias("end"))
    judged = lambda found, spans: F.transform(found, lambda m: F.struct(m.alias("m"), _overlaps(m, spans).alias("sure")))
    both = lambda found: let(F.concat(base_spans(F.col("text")), F.transform(F.filter(found, _known), span)), lambda spans: judged(found, spans))
    seen = texts.select(F.explode(let(candidates(F.col("text")), both)).alias("c")).select("c.*")
    features = _features(F.col("m"))
    return seen.select(*[c.alias(n) for n, c in features.items()], F.col("sure").cast("double").alias("label"), (F.pmod(F.xxhash64("m.value"), F.lit(5)) == 0).alias("aside"))


def fit(docs: DataFrame, documents: int = FIT_DOCUMENTS) -> Callable[[Column], Column]:
    """Learn to judge candidates on about that many documents; returns the score of a candidate, 0 if it is not selected.

    A fifth of the candidates of all documents is held out and sets the threshold: the lowest score from
    which on the wanted precision holds. Without both kinds of candidates, or if no threshold is good enough, nothing is selected.
    """
    share = documents / max(documents, docs.count())
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share)
    rows = checkpointed(_examples(sample).where("not aside"))
    never = lambda m: F.lit(0.0)
    if rows.select("label").distinct().count() < 2:
        return never
    names = [n for n in rows.columns if n not in ("label", "aside")]
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows).select("features", "label")
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=3, stepSize=0.3).fit(vectors)
    trees = [(weight, tree._call_java("rootNode")) for weight, tree in zip(model.treeWeights, model.trees)]

    def value(node, of: dict[str, Column]) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(float(node.prediction()))
        split = node.split()
        return F.when(of[names[split.featureIndex()]] <= float(split.threshold()), value(node.leftChild(), of)).otherwise(value(node.rightChild(), of))

    def score(of: dict[str, Column]) -> Column:
        return sum((weight * value(root, of) for weight, root in trees), F.lit(0.0))

    steps = _examples(docs).where("aside").groupBy(F.round(score({n: F.col(n) for n in names}), 2).alias("score")).agg(F.sum("label").alias("good"), F.count("*").alias("n"))
    threshold, good, n = None, 0.0, 0
    for r in steps.orderBy(F.desc("score")).collect():
        good, n = good + r["good"], n + r["n"]
        if good >= PRECISION * n:
            threshold = r["score"]
    if threshold is None:
        return never
    return lambda m: let(F.struct(*[c.alias(x) for x, c in _features(m).items()]), lambda f: let(
        score({x: f[x] for x in names}) - (threshold - 0.005), lambda above: F.when(above >= 0, above + 1).otherwise(0.0)
    ))


def find(text: Column, judge: Callable[[Column], Column]) -> Column:
    """Struct of `base`, the confirmed spans, and `added`, the known or selected candidates that touch none of them."""
    text = F.coalesce(text, F.lit(""))

    def both(base: Column) -> Column:
        harmless = lambda m: m["before"].rlike(HARMLESS) & F.regexp_replace(m["value"], r"^[^0-9A-Za-z]+|[^0-9A-Za-z]+$", "").rlike(HEX)
        free = F.filter(candidates(text), lambda m: ~_overlaps(m, base) & ~harmless(m))
        score = lambda m: F.when(_known(m), 1e6 + m["end"] - m["start"]).otherwise(judge(m).cast("double"))
        scored = F.filter(F.transform(free, lambda m: F.struct(score(m).alias("score"), m["start"].alias("start"), m["end"].alias("end"))), lambda m: m["score"] > 0)
        none = F.array().cast("array<struct<score:double,start:int,end:int>>")
        best = F.aggregate(F.sort_array(scored, asc=False), none, lambda done, m: F.when(_overlaps(m, done), done).otherwise(F.concat(done, F.array(m))))
        placed = F.sort_array(F.transform(best, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
        added = F.transform(placed, lambda m: F.struct(F.lit("secret").alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
        return F.struct(base.alias("base"), added.alias("added"))

    return let(base_spans(text), both)


def as_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans are replaced together."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(done: Column, s: Column) -> Column:
        more = F.array(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">")))
        fresh = (s["start"] >= done["at"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(fresh, F.concat(done["out"], more)).otherwise(done["out"]).alias("out"))

    finish = lambda done: F.concat(F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, begin, step, finish)).otherwise(text)
