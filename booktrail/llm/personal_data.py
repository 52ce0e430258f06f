"""Personal data in texts: fixed patterns, and contexts learned from what those find.

The fixed patterns find e-mail addresses, IP addresses, card and phone numbers.
What they find seeds the learning. The word that stands before a value ("tel"),
the value's outline ("99 99-9999") and both together are its patterns. Patterns
that mostly hold known identifiers of a kind are trusted, the other values they
hold that can be of that kind become known too, and these support further
patterns. Trusted words, alone or with an outline, then add what the fixed
patterns missed, such as numbers in a local notation.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktrail.session import checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Where no address begins, none begins further on in the same run of characters, so the run is passed over at once.
EMAIL_OR_RUN = re.compile(rf"(?P<email>{EMAIL.pattern})|[A-Za-z0-9._%+-]+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
IP6 = re.compile(r"[0-9A-Fa-f]*(:[0-9A-Fa-f]*){2,7}")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# What may be an identifier: words with a digit or @, and the numbers that follow each other.
VALUE = re.compile(r"(?<!\S)[^\s]*[0-9@][^\s]*(?: [(]?[0-9][0-9().-]*)*")
WORD = re.compile(r"[^\W\d_]+")

ROUNDS = 3
# A pattern needs so many different known values, and this share of all its values known.
MIN_VALUES = 3
TRUSTED = 0.6
# Its word must be a cue: where it stands before a value, this share of the
# text's uses of the word, on average. "of" is no cue, "phone" is one.
MIN_CUE = 0.5

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def _at_most_255(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 3 or (len(digits) == 3 and digits <= "255")


def fixed_spans(text: str) -> list[Span]:
    """What the fixed patterns find: (kind, start, end), by kind, then start."""
    out: list[Span] = []
    if "@" in text:
        out += [("email", *m.span()) for m in EMAIL_OR_RUN.finditer(text) if m["email"]]
    out += [("ip", *m.span()) for m in IP.finditer(text) if all(_at_most_255(x) for x in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return out


def outline(value: str) -> str:
    """The form of a value: 9 for a digit, a for a letter; runs of letters are one."""
    return re.sub("a+", "a", re.sub(r"[^\W\d_]", "a", re.sub("[0-9]", "9", value)))


def possible_kinds(value: str) -> list[str]:
    """The kinds of identifier that a value can be, whatever its notation."""
    if "@" in value:
        return ["email"]
    if IP6.fullmatch(value):
        return ["ip"]
    if WORD.search(value):
        return []
    digits = sum(c.isdigit() for c in value)
    if value.count(".") == 3 and not re.search(r"[^0-9.]|[0-9]{4}", value):
        return ["ip", "phone"] if 7 <= digits <= 15 else ["ip"]
    return [kind for kind, least, most in (("card", 13, 19), ("phone", 6, 15)) if least <= digits <= most]


class _Words:
    """Finds the last word before a position on the same line, in lower case."""

    def __init__(self, text: str):
        self.text = text
        self.words = [m.span() for m in WORD.finditer(text)]
        self.starts = [a for a, _ in self.words]
        self.breaks = [m.start() for m in re.finditer("\n", text)]

    def before(self, start: int) -> str:
        k, line = bisect_left(self.starts, start), bisect_left(self.breaks, start)
        if not k or (line and self.breaks[line - 1] > self.starts[k - 1]):
            return ""
        first, end = self.words[k - 1]
        return self.text[first:min(end, start)].lower()


def instances(text: str) -> Iterator[tuple[str, str, int, int, str | None, float]]:
    """(word, value, start, end, kind, cue) of all that may be an identifier.

    kind is null if the fixed patterns miss it; cue is one over the number of
    times that the text has the word before the value.
    """
    plain = list(_plain_instances(text))
    uses = Counter(WORD.findall(text.lower())) if plain else {}
    for x in plain:
        yield *x, 1 / max(uses.get(x[0], 1), 1)


def _joined(spans: list[Span]) -> tuple[list[int], list[int]]:
    """Starts and ends of the runs that the spans cover."""
    starts, ends = [], []
    for _, a, b in sorted(spans, key=lambda s: s[1:]):
        if ends and a <= ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    return starts, ends


def _overlaps(runs: tuple[list[int], list[int]], start: int, end: int) -> bool:
    k = bisect_left(runs[0], end)
    return k > 0 and runs[1][k - 1] > start


def _plain_instances(text: str) -> Iterator[tuple[str, str, int, int, str | None]]:
    known, words = fixed_spans(text), _Words(text)
    for kind, start, end in known:
        if word := words.before(start):
            yield word, text[start:end], start, end, kind
    taken = _joined(known)
    for m in VALUE.finditer(text):
        value = m[0].strip(".,;:!?\"'()[]{}<>|*#$%&")
        if sum(c.isdigit() for c in value) < 6 and "@" not in value:
            continue
        start = m.start() + m[0].index(value)
        end = start + len(value)
        if not _overlaps(taken, start, end) and (word := words.before(start)):
            yield word, value, start, end, None


def _per_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [fixed_spans(t.as_py() or "") for t in batch.column(1)]
        counts = [[sum(k == kind for k, _, _ in spans) for spans in found] for kind in KINDS]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.int64()) for c in counts),
             pa.array([[f"{k}:{a}:{b}" for k, a, b in spans] for spans in found], pa.list_(pa.string()))],
            names=["_row", *(f"n_{k}" for k in KINDS), "fixed"])


def _instances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["_row", "word", "value", "start", "end", "kind", "cue", "outline", "kinds"]
    types = [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.string(), pa.float64(), pa.string(), pa.list_(pa.string())]
    for batch in batches:
        rows = [(i, *x, outline(x[1]), sorted({*possible_kinds(x[1]), *([x[4]] if x[4] else [])}))
                for i, t in enumerate(batch.column(1)) for x in instances(t.as_py() or "")]
        cols = list(zip(*rows, strict=True)) or [[] for _ in names]
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(cols[0], pa.int64())),
                                          *(pa.array(c, t) for c, t in zip(cols[1:], types, strict=True))], names=names)


def _patterns(found: DataFrame) -> DataFrame:
    """`found` with a row for each pattern of a value and each kind that it can be."""
    both = F.concat_ws(" ", "word", "outline")
    return (found.withColumn("of", F.explode("kinds")).drop("kinds")
            .withColumn("pattern", F.explode(F.array(F.col("word"), both, F.concat(F.lit(" "), "outline")))))


def learn_contexts(found: DataFrame) -> DataFrame:
    """Trusted patterns and their kind, from rows of (word, outline, value, kind, kinds, cue).

    A pattern is a word, a word and an outline, or a space and an outline. Scores
    go back and forth between patterns and values: a pattern's is the mean over
    its different values that can be of the kind, a value's the best of its
    patterns'.
    """
    bare = F.col("pattern").startswith(" ")
    edges = (_patterns(found.select("word", "outline", "value", "kind", "kinds", "cue")).groupBy("pattern", "value", "of")
             .agg(F.max("kind").alias("kind"), F.avg("cue").alias("cue")).checkpoint())
    seeds = edges.where("kind = of").select("value", "of").distinct().withColumn("score", F.lit(1.0))
    sizes = edges.groupBy("pattern", "of").agg(F.count("*").alias("n"), F.avg("cue").alias("cue")).where(bare | (F.col("cue") >= MIN_CUE))
    known, trusted = seeds, None
    for _ in range(ROUNDS):
        trusted = (edges.select("pattern", "value", "of").join(known, ["value", "of"]).groupBy("pattern", "of")
                   .agg(F.count("*").alias("known"), F.sum("score").alias("sum")).join(sizes, ["pattern", "of"])
                   .withColumn("trust", F.col("sum") / F.col("n"))
                   .where((F.col("known") >= MIN_VALUES) & (F.col("trust") >= TRUSTED)).select("pattern", "of", "trust").checkpoint())
        more = (edges.where("kind is null").select("pattern", "value", "of").join(trusted, ["pattern", "of"])
                .groupBy("value", "of").agg(F.max("trust").alias("score")))
        known = seeds.union(more).groupBy("value", "of").agg(F.max("score").alias("score"))
    return trusted.where(~bare)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Identifiers in each row's text.

    Columns: doc_id; n_email, n_ip, n_card, n_phone and fixed, for the fixed
    patterns; and learned, for what trusted contexts add. The last two are lists
    of kind:start:end in code points, ordered by kind, then start. A null or
    empty text has none. Rows with equal doc_id and text come back alike.
    """
    checkpoint_dir(docs.sparkSession)
    row = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("hash"))
    texts = docs.select(row.alias("_row"), F.col("text").cast("string").alias("text"))
    key = "_row struct<doc_id:bigint,hash:bigint>"
    base = texts.mapInArrow(_per_document, f"{key}, n_email long, n_ip long, n_card long, n_phone long, fixed array<string>")
    found = texts.mapInArrow(_instances, f"{key}, word string, value string, start int, end int, kind string, cue double, outline string, kinds array<string>").checkpoint()
    learned = (_patterns(found.where("kind is null")).join(learn_contexts(found), ["pattern", "of"])
               .groupBy("_row", "start", "end").agg(F.max_by("of", F.struct("trust", "of")).alias("kind")).groupBy("_row")
               .agg(F.sort_array(F.collect_set(F.struct("kind", "start", "end"))).alias("spans"))
               .select("_row", F.transform("spans", lambda k: F.concat_ws(":", k["kind"], k["start"], k["end"])).alias("learned")))
    return (base.join(learned, "_row", "left")
            .select("_row.doc_id", *(f"n_{k}" for k in KINDS), "fixed", F.coalesce("learned", F.array().cast("array<string>")).alias("learned")))
