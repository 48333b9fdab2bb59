"""Benchmark decontamination by winnowing, in built-in expressions only.

A document is contaminated where it repeats a run of ``span`` words of a
benchmark item.  Of the hashes of all ``gram``-word runs, each window of
``span`` words keeps the smallest; a shared window keeps the same one on both
sides, so joining kept hashes misses no shared window.  Each kept hash carries
the word hashes around it, and a join hit is extended over them word by word:
only runs of ``span`` equal words count.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calibra.llm.text import let, split_words

# Everything in ASCII but digits and letters separates words.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
UPPER, LOWER = -1 << 32, (1 << 32) - 1


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the words of a text, its letters A-Z in lower case first."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)  # lower() would also change letters beyond A-Z
    low = F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.transform(split_words(low, GAP), lambda w: F.xxhash64(w))


def _point(words: Column, h: Column, at: Column, back: int, ahead: int) -> Column:
    """A hash at a word position, with the word hashes before it (nearest first) and from it on."""
    return F.struct(
        h.alias("h"), at.alias("at"),
        F.reverse(F.slice(words, F.greatest(at - back, F.lit(0)) + 1, F.least(at, F.lit(back)))).alias("before"),
        F.slice(words, at + 1, ahead).alias("after"))


def winnowed(words: Column, span: int, gram: int) -> Column:
    """The points kept by winnowing: the smallest hash (upper half, then leftmost) of every window."""
    grams = F.transform(F.slice(words, 1, F.greatest(F.size(words) - gram + 1, F.lit(0))),
                        lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, gram)]))
    width = span - gram + 1

    def kept(g: Column) -> Column:
        keys = F.transform(g, lambda h, i: h.bitwiseAND(F.lit(UPPER)).bitwiseOR(i.cast("long")))
        lowest = let(keys, lambda x: F.transform(
            F.slice(x, 1, F.greatest(F.size(x) - width + 1, F.lit(0))),
            lambda y, i: F.array_min(F.slice(x, i + 1, width))))
        places = F.transform(F.array_distinct(lowest), lambda m: m.bitwiseAND(F.lit(LOWER)).cast("int"))
        return F.transform(places, lambda p: _point(words, F.get(g, p), p, span - gram, span))

    return let(grams, kept)


def whole_runs(words: Column, n: int) -> Column:
    """A point for every run of exactly ``n`` words, to find items shorter than a window."""
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - n + 1, F.lit(0))), lambda w, i: _point(
        words, F.xxhash64(F.lit(n), F.slice(words, i + 1, n)), i, 0, n))


def _equal_ahead(a: Column, b: Column) -> Column:
    """How many leading elements of two arrays are equal."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return (F.array_position(F.concat(same, F.array(F.lit(False))), False) - 1).cast("int")


def _covered(spans: Column) -> Column:
    """Words covered by sorted (start, end) spans, overlaps counted once."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, start, lambda acc, s: F.struct(
        F.greatest(acc["end"], s["end"]).alias("end"),
        (acc["n"] + F.greatest(s["end"] - F.greatest(acc["end"], s["start"]), F.lit(0))).alias("n")),
        lambda acc: acc["n"])


def find_contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                       item_key: str = "item_id", item_text: str = "text", span: int = 13, gram: int = 5,
                       percent: int = 5) -> DataFrame:
    """One row per document: words, words hit, items found, and whether it is contaminated.

    An item of fewer than ``span`` words is one window of all its words; items
    and documents without words (null, empty) match nothing.  ``contaminated``
    means that at least ``percent`` % of the words, and one at least, are hit.
    Repeated documents are judged one by one, and repeated items count once.
    Items with a null key mark words but aren't listed.  ``items_sha256`` is the
    digest of the found keys, sorted as strings and joined by commas.
    """
    known = items.select(F.col(item_key).cast("string").alias("item"), word_hashes(F.col(item_text)).alias("w"))
    short = [r.n for r in known.select(F.size("w").alias("n")).filter(f"n > 0 and n < {span}").distinct().collect()]
    points = winnowed(F.col("w"), span, gram)
    for n in short:
        points = F.when(F.size("w") == n, whole_runs(F.col("w"), n)).otherwise(points)
    sought = known.select("item", F.least(F.size("w"), F.lit(span)).alias("need"), F.explode(points).alias("i"))
    sought = sought.select("item", "need", F.col("i.h").alias("h"), F.col("i.before").alias("i_before"),
                           F.col("i.after").alias("i_after")).distinct()

    # Besides its points, every document sends one that matches nothing and carries its word count.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"),
                       word_hashes(F.col(text)).alias("w"))
    end = F.array(F.struct(F.xxhash64("row").alias("h"), F.lit(-1).alias("at"),
                           F.slice("w", 1, 0).alias("before"), F.slice("w", 1, 0).alias("after")))
    own = F.concat(winnowed(F.col("w"), span, gram), *[whole_runs(F.col("w"), n) for n in short], end)
    sent = rows.select("row", "id", F.size("w").alias("n"), F.explode(own).alias("p")).select(
        "row", "id", "n", F.col("p.h").alias("h"), "p.at", "p.before", "p.after")

    back, ahead = _equal_ahead(F.col("before"), F.col("i_before")), _equal_ahead(F.col("after"), F.col("i_after"))
    met = (sent.join(sought, "h", "left").filter("at < 0 or need is not null")
           .select("row", "id", "n", "item", "need", "at", back.alias("back"), ahead.alias("ahead"))
           .filter("at < 0 or back + ahead >= need"))
    hit = F.col("at") >= 0
    found = met.groupBy("row").agg(
        F.first("id").alias(key), F.max("n").cast("long").alias("n_words"),
        F.collect_set(F.when(hit, F.struct((F.col("at") - F.col("back")).alias("start"),
                                           (F.col("at") + F.col("ahead")).alias("end")))).alias("spans"),
        F.collect_set(F.when(hit, F.col("item"))).alias("found"))
    n_hit = _covered(F.sort_array("spans"))
    return found.select(
        key, "n_words", n_hit.alias("n_hit"), F.size("found").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("found"), ",").cast("binary"), 256).alias("items_sha256"),
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))


def drop_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents that aren't contaminated, with all their columns.

    Every row is judged by its own text, also among rows that share a key or have none.
    """
    row = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash"))
    judged = find_contamination(docs.select(row.alias("row_key"), F.col(text).alias("text")), items, key="row_key", **options)
    bad = judged.filter("contaminated").select("row_key.*").distinct()
    return docs.join(bad, docs[key].eqNullSafe(bad["key"]) & (F.xxhash64(docs[text]) == bad["hash"]), "left_anti")
