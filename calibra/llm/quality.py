"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a count taken over the whole text, and every rule bounds one
count, either as it is or as a percentage of another.  All of it is built-in
column expressions, so a corpus is judged in a single narrow pass.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calibra.llm.text import SPACE, count_where, let, own_name, split_words, total

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "with", "on", "this", "was", "or",
    "le", "la", "les", "des", "et", "un", "une", "est", "en", "que", "du", "dans", "pour", "ou",
    "der", "die", "das", "und", "ist", "ein", "eine", "zu", "den", "von", "mit", "nicht", "im", "auf",
    "el", "los", "las", "y", "de", "por", "con", "no", "se", "lo", "su", "al",
)


class Rule(NamedTuple):
    """``measure`` must lie within bounds; with ``per`` they are percentages of that measure."""

    name: str
    measure: str
    per: str | None = None
    at_least: int | None = None
    at_most: int | None = None


BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeats_itself", "n_repeat_words", per="n_words", at_most=50),
)

RULES = (
    Rule("short_words", "word_chars", per="n_words", at_least=200),
    Rule("long_words", "word_chars", per="n_words", at_most=1500),
    Rule("symbols", "n_symbols", per="n_words", at_most=20),
    Rule("few_stop_words", "n_stop_words", per="n_words", at_least=1),
    Rule("duplicate_lines", "n_dup_lines", per="n_lines", at_most=50),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=90),
    Rule("cut_off_lines", "n_ellipsis_lines", per="n_lines", at_most=50),
)


def words_in_repeated_windows(words: Column, size: int = 3) -> Column:
    """Words that lie in a window of ``size`` words found at least twice in the text.

    Windows are compared by their 64-bit hash.  A first sort runs on plain
    numbers, the upper bits of the hash with the position below them, and finds
    every window that may have an equal; only those are sorted by the full
    hash.  Repeated windows are then neighbours, and their positions tell the
    words they cover without counting a word twice.
    """
    def covered(starts: Column) -> Column:
        return total(F.transform(starts, lambda p, i: F.least(
            F.lit(size).cast("long"), F.coalesce(F.get(starts, i + 1) - p, F.lit(size)).cast("long"))))

    def exact(x: Column) -> Column:
        return F.filter(x, lambda y, i: (y["h"] == F.get(x, i + 1)["h"]) | (y["h"] == F.get(x, i - 1)["h"]))

    def candidates(hashes: Column) -> Column:
        keys = F.sort_array(F.transform(
            hashes, lambda h, i: h.bitwiseAND(F.lit(-1 << 32)).bitwiseOR(i.cast("long"))))
        pairs = let(keys, lambda x: F.transform(
            F.filter(F.sequence(F.lit(0), F.size(x) - 2),
                     lambda i: F.shiftrightunsigned(F.get(x, i).bitwiseXOR(F.get(x, i + 1)), 32) == 0),
            lambda i: F.array(F.get(x, i), F.get(x, i + 1))))
        places = F.array_distinct(F.transform(F.flatten(pairs), lambda k: k.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")))
        return F.when(F.size(hashes) > 1, F.transform(places, lambda p: F.struct(
            F.get(hashes, p).alias("h"), p.alias("p"))))

    hashes = F.transform(F.slice(words, 1, F.greatest(F.size(words) - size + 1, F.lit(0))), lambda w, i: F.xxhash64(
        w, *[F.get(words, i + k) for k in range(1, size)]))
    found = let(F.sort_array(let(hashes, candidates)), exact)
    return F.coalesce(let(F.sort_array(F.transform(found, lambda x: x["p"])), covered), F.lit(0).cast("long"))


def measures(text: Column) -> Column:
    """Struct of all counts that rules may name."""
    text = F.coalesce(text, F.lit(""))

    def of_words(w: Column) -> dict[str, Column]:
        return {
            "n_words": F.size(w).cast("long"),
            "word_chars": F.length(F.array_join(w, "")).cast("long"),
            "n_repeat_words": words_in_repeated_windows(w),
            "n_stop_words": count_where(w, lambda x: x.isin(*STOP_WORDS, *[x.capitalize() for x in STOP_WORDS])),
        }

    def of_lines(lines: Column) -> dict[str, Column]:
        return {
            "n_lines": F.size(lines).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "n_bullet_lines": count_where(lines, lambda x: x.rlike(rf"^{SPACE}*[-*•]")),
            "n_ellipsis_lines": count_where(lines, lambda x: x.rlike(rf"(\.\.\.|…){SPACE}*$")),
        }

    def struct(counts: dict[str, Column]) -> Column:
        return F.struct(*[v.alias(k) for k, v in counts.items()])

    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\t-\r ]"))
    return F.struct(
        let(split_words(text), lambda w: struct(of_words(w))).alias("words"),
        let(lines, lambda x: struct(of_lines(x))).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )


def broken(rule: Rule) -> Column:
    """Whether a row of measures breaks the rule, in whole numbers only."""
    value = F.col(rule.measure) * (100 if rule.per else 1)
    unit = F.col(rule.per) if rule.per else F.lit(1)
    tests = [value < unit * rule.at_least] if rule.at_least is not None else []
    tests += [value > unit * rule.at_most] if rule.at_most is not None else []
    return F.lit(False) if not tests else tests[0] if len(tests) == 1 else tests[0] | tests[1]


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text",
          base: tuple[Rule, ...] = BASE_RULES, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: its key, all measures, ``base_failed``, ``broken_rules`` and ``kept``.

    A null or empty text has no words and breaks the length rule.  Repeated
    rows are judged one by one; other columns of ``docs`` are ignored.
    """
    m = docs.select(F.col(key), measures(F.col(text)).alias("m"))
    flat = m.select(key, "m.words.*", "m.lines.*", "m.n_symbols")
    names = F.array_compact(F.array(*[F.when(broken(r), F.lit(r.name)) for r in (*base, *rules)]))
    failed = F.lit(False)
    for r in base:
        failed = failed | broken(r)
    return (flat.withColumn("base_failed", failed).withColumn("broken_rules", names)
            .withColumn("kept", F.size("broken_rules") == 0))


def keep_good(docs: DataFrame, text: str = "text", **tables: tuple[Rule, ...]) -> DataFrame:
    """The documents that break no rule, with all their columns."""
    all_rules = (*tables.get("base", BASE_RULES), *tables.get("rules", RULES))
    m = own_name(docs, "measures")
    bad = F.lit(False)
    judged = docs.withColumn(m, measures(F.col(text)))
    flat = {**{n: f"{m}.words.{n}" for n in ("n_words", "word_chars", "n_repeat_words", "n_stop_words")},
            **{n: f"{m}.lines.{n}" for n in ("n_lines", "n_dup_lines", "n_bullet_lines", "n_ellipsis_lines")},
            "n_symbols": f"{m}.n_symbols"}
    for r in all_rules:
        bad = bad | broken(r._replace(measure=flat[r.measure], per=flat[r.per] if r.per else None))
    return judged.filter(~bad).select(*[docs[c] for c in docs.columns])
