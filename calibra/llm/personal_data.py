"""Personal data in texts: fixed patterns, and a trained tagger for other ways of writing.

Patterns find e-mail addresses, IP addresses, card and phone numbers in their usual form.
A bidirectional LSTM with a CRF over characters finds those written otherwise, such as a
phone number without its country code.  It reads every text in windows that overlap by
half; of all spans decoded in a text's windows, the set that fits together best is kept.

A span without a digit or an at sign is none of the four kinds.  Windows without either
can't hold one and needn't be decoded, which spares most of a usual text.
"""

from __future__ import annotations

import bisect
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibra.llm.span_tagger import SpanTagger, character_ids

KINDS = ("email", "ip", "card", "phone")
WINDOW = 96
STEP = WINDOW // 2
# Windows decoded at once.
BATCH = 512
# A decoded span must beat "no span here" by this many nats.
LEAST_ODDS = 4.0

SIGNS = re.compile(r"[0-9@]")
LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return "".join(x for x in text if x in string.digits)


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (int(x) * (1 + i % 2) for i, x in enumerate(reversed(digits)))
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


def plausible(kind: str, text: str) -> bool:
    """What every span of a kind must satisfy, however it is written."""
    digits = _digits(text)
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return 7 <= len(digits) <= 15
    if kind == "ip":
        parts = [x.lstrip("0") for x in re.findall("[0-9]+", text)]
        return len(parts) == 4 and all(len(x) < 4 and int(x or 0) <= 255 for x in parts)
    return "@" in text


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all pattern matches, in that order; kinds are numbers in ``KINDS``."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append((start, 0, done))
        at = text.find("@", max(done, at + 1))
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        for m in pattern.finditer(text):
            if (9 <= len(_digits(m[0])) <= 15) if kind == 3 else plausible(KINDS[kind], m[0]):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def _card(rng: np.random.Generator) -> str:
    body = "".join(map(str, rng.integers(0, 10, 15)))
    return next(body + str(x) for x in range(10) if passes_luhn(body + str(x)))


def _written(kind: int, rng: np.random.Generator) -> str:
    """A made-up address or number in one of the ways people write it."""
    def pick(*ways):
        return ways[rng.integers(len(ways))]

    def number(n):
        return "".join(map(str, rng.integers(0, 10, n)))

    def word():
        return "".join(rng.choice(list(string.ascii_lowercase), rng.integers(2, 9)))

    if kind == 0:
        return pick("{}.{}@{}.example.com", "{}{}@{}.org", "{}_{} @ {} . net", "{}.{}@{}", "{}-{}@{}.example").format(
            word(), pick(word(), number(2)), word())
    if kind == 1:
        return pick(".", ".", " . ", "[.]", ",").join(str(x) for x in rng.integers(0, 256, 4))
    if kind == 2:
        digits, gap = _card(rng), pick("", "", " ", "-", ".", "/", "  ")
        return gap.join(digits[i:i + 4] for i in range(0, 16, 4))
    return pick("+1 ({}) {}-{}", "({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "({}){}{}", "1-{}-{}-{}", "{}/{}-{}").format(
        number(3), number(3), number(4))


def _unrelated(rng: np.random.Generator) -> str:
    """A made-up number, date or key that is nobody's personal data."""
    a, b, c = (int(x) for x in rng.integers(1, 60, 3))
    forms = (f"{2000 + a}-{b % 12 + 1:02}-{c % 28 + 1:02}", f"{a % 24}:{b:02}", f"{a}.{b}", f"v{a}.{b}.{c}", f"{a},{b:03}.{c:02}",
             str(a), f"{a * 997 * b}", f"{c % 28 + 1}.{b % 12 + 1}.{1960 + a}", f"{a}%", f"({a})", f"{1900 + a}-{1960 + b}", f"@{a}",
             rng.bytes(20).hex(), "".join(map(str, rng.integers(0, 10, rng.integers(5, 12)))))
    return forms[rng.integers(len(forms))]


def examples(texts: list[str], n: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Character ids and tags of ``n`` windows: passages of the texts with made-up items between their words.

    What the patterns find in a passage is labelled too.
    """
    rng = np.random.default_rng(seed)
    texts = [t for t in texts if t and t.strip()] or ["a"]
    ids, tags = np.zeros((n, WINDOW), np.uint8), np.zeros((n, WINDOW), np.int64)
    for row in range(n):
        text = texts[rng.integers(len(texts))]
        at = int(rng.integers(max(1, len(text) - WINDOW)))
        passage, marks = text[at:at + WINDOW], []
        for _ in range(rng.integers(0, 3)):
            kind = int(rng.integers(-3, len(KINDS)))
            item = _unrelated(rng) if kind < 0 else _written(kind, rng)
            gaps = [m.end() for m in re.finditer(r"\s", passage) if all(not a < m.end() < b for a, b, _ in marks)]
            place = gaps[rng.integers(len(gaps))] if gaps else 0
            moved = len(item) + 1
            marks = [(a + moved, b + moved, k) if a >= place else (a, b, k) for a, b, k in marks]
            passage = f"{passage[:place]}{item} {passage[place:]}"
            marks.append((place, place + len(item), kind))
        for start, kind, end in pattern_spans(passage):
            if all(end <= a or b <= start for a, b, _ in marks):
                marks.append((start, end, kind))
        skip = int(rng.integers(max(1, len(passage) - WINDOW + 1)))  # items may be cut at either edge
        seen = character_ids(passage[skip:skip + WINDOW])
        ids[row, :len(seen)] = seen
        for a, b, kind in marks:
            a, b = max(a - skip, 0), min(b - skip, WINDOW)
            if kind >= 0 and a < b:
                tags[row, a:b] = 2 * kind + 2
                tags[row, a] = 2 * kind + 1
    return ids, tags


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", sample: int = 400, windows: int = 6000, hidden: int = 20,
          seed: int = 1) -> SpanTagger:
    """Fit a tagger on ``windows`` labelled passages out of ``sample`` documents, chosen by a hash of their keys.

    The sample lends the wording around the items; a passage of 2,000 characters of each document
    serves.  No documents, or none with text, give a tagger that has seen the items alone.
    """
    order = F.xxhash64(F.lit(seed), F.col(key))
    last = docs.select(order.alias("h")).orderBy("h").limit(sample).agg(F.max("h")).first()[0]
    chosen = docs.filter(order <= F.lit(last)).select(order.alias("h"), F.substring(text, 1, 2000).alias("t")).orderBy("h", "t").limit(sample)
    return SpanTagger(len(KINDS), hidden, seed).fit(*examples([r["t"] for r in chosen.collect()], windows, seed))


def best_together(spans: list[tuple[int, int, int, float]]) -> list[tuple[int, int, int]]:
    """Of (start, end, kind, odds), those that don't overlap and have the greatest sum of odds."""
    spans = sorted(set(spans), key=lambda s: (s[1], s[0], s[2]))
    ends, total, chosen = [s[1] for s in spans], [0.0], [None]
    for i, (start, _, _, odds) in enumerate(spans):
        before = bisect.bisect_right(ends, start, 0, i)
        better = total[before] + odds > total[i]
        total.append(total[before] + odds if better else total[i])
        chosen.append(before if better else None)
    out, i = [], len(spans)
    while i:
        if chosen[i] is not None:
            out.append(spans[i - 1][:3])
        i = i - 1 if chosen[i] is None else chosen[i]
    return out[::-1]


def _windows(text: str) -> Iterator[tuple[int, np.ndarray]]:
    """Start and character ids of all windows that hold a digit or an at sign."""
    ids = character_ids(text)
    signs = np.flatnonzero((ids >= ord("0") + 1) & (ids <= ord("9") + 1) | (ids == ord("@") + 1))
    last = max(0, -(-(len(text) - WINDOW) // STEP))
    places = np.unique(np.concatenate([signs // STEP, signs // STEP - 1]))
    for place in np.unique(np.clip(places, 0, last)).tolist():
        window = np.zeros(WINDOW, np.uint8)
        part = ids[place * STEP:place * STEP + WINDOW]
        window[:len(part)] = part
        yield place * STEP, window


def tagged_spans(texts: list[str], tagger: SpanTagger) -> list[list[tuple[int, int, int]]]:
    """(start, kind, end) of what the tagger finds in every text."""
    found, held = [[] for _ in texts], []

    def decode() -> None:
        for row, kind, start, end, odds in tagger.spans(np.array([w for _, _, w in held])) if held else ():
            i, at, _ = held[row]
            a, b = at + start, min(at + end, len(texts[i]))
            cut = (start == 0 and a > 0) or (end == WINDOW and b < len(texts[i]))  # whole in the next window
            item = texts[i][a:b]
            a, b = a + len(item) - len(item.lstrip()), a + len(item.rstrip())
            if not cut and odds >= LEAST_ODDS and SIGNS.search(item) and plausible(KINDS[kind], item):
                found[i].append((a, b, kind, odds))
        held.clear()

    for i, text in enumerate(texts):
        for at, window in _windows(text) if SIGNS.search(text) else ():
            held.append((i, at, window))
            if len(held) == BATCH:
                decode()
    decode()
    return [[(a, kind, b) for a, b, kind in best_together(spans)] for spans in found]


def find_personal_data(docs: DataFrame, tagger: SpanTagger, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans`` of every row: kind, start, end (code points, end exclusive), and whether a pattern found it.

    Spans are sorted by start, then kind.  Pattern matches always stay; a tagged span is added
    where it overlaps none of them.  The tagger finds items of up to 48 characters.  Null and
    empty texts have no spans; rows with equal or null keys are all kept.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            rows = []
            for content, tagged in zip(texts, tagged_spans(texts, tagger)):
                base = pattern_spans(content) if SIGNS.search(content) else []
                reach, taken = 0, []
                for a, _, b in base:  # their union, as intervals in order
                    if taken and a < reach:
                        reach = taken[-1][1] = max(reach, b)
                    else:
                        taken.append([a, b])
                        reach = b
                starts = [a for a, _ in taken]

                def free(a: int, b: int) -> bool:
                    i = bisect.bisect_left(starts, b)
                    return not i or taken[i - 1][1] <= a

                every = sorted([(*s, True) for s in base] + [(a, k, b, False) for a, k, b in tagged if free(a, b)])
                rows.append([{"kind": KINDS[k], "start": a, "end": b, "by_pattern": p} for a, k, b, p in every])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, fields)], ["key", "spans"])

    fields = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))
    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        run, f"key {kind}, spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>")
    return found.select(F.col("key").alias(key), "spans")
