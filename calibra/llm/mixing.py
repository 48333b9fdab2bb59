"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of times the mix takes it on average.
Of all rates up to a largest one that take a source's target of words, those
closest to 1 in relative entropy are ``exp(tilt * words)``, cut at the largest
rate, with one multiplier a source.  The multipliers solve the convex dual problem,
whose slope is the words taken less the target.  Newton steps find them for all sources
at once: one aggregation over the corpus' table of lengths gives the words taken and
their derivative.  Rates are then rounded to whole copies without moving a source's
total by more than about one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calibra.llm.text import own_name, split_words
from calibra.session import checkpointer

UNIT = 1_000_000  # rates are rounded to millionths, so their sums are exact
BUCKETS = 1024
NEAR = 2e-6  # part of its target by which a source may miss it before rates become copies


def source_key(source: Column) -> Column:
    """Sorts like the source by code point, with null after all others."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), percent: int = 150, most: int = 2) -> DataFrame:
    """Words to take from each source: columns ``source``, ``source_size``, ``target``.

    Sources in order weigh ``weights`` in turn and share ``percent`` % of all
    words; none gets more than ``most`` times its own size, and what it would get
    beyond that goes to the others by weight.  ``sizes`` has a row per source and
    length (source, size, n); the windows here see one row per source.
    """
    each = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    turn = (F.row_number().over(Window.orderBy("source")) - 1) % len(weights)
    weighed = each.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))
    # Fill by the ratio at which a source is full: the level is reached once no source left is full below it.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "source")
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = most * F.col("source_size")
    left = F.sum("source_size").over(whole) * percent / 100 - (F.sum(full).over(order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow)) - full)
    level = left / F.sum("weight").over(after)
    place = F.row_number().over(order)
    filled = weighed.withColumns({"full": full.cast("double"), "level": level, "place": place})
    first = F.min(F.when(F.col("level") * F.col("weight") < F.col("full"), F.struct("place", "level"))).over(whole)
    share = F.col("weight") * F.col("first.level")
    return filled.withColumn("first", first).select(
        "source", "source_size",
        F.when(F.col("place") >= F.col("first.place"), F.least(share, "full")).otherwise(F.col("full")).alias("target"))


def tilted(size: Column, tilt: Column, most: int) -> Column:
    """The rate of documents of a size, in millionths."""
    return F.round(F.least(F.exp(tilt * size), F.lit(float(most))) * UNIT).cast("long")


def balance(sizes: DataFrame, wanted: DataFrame, most: int = 2, steps: int = 60) -> DataFrame:
    """``wanted`` with the ``tilt`` of each source at which its documents' rates meet the target.

    A Newton step is taken on the logarithm of the words, which is nearly straight in the tilt.
    Where it leaves the interval that holds the root, the interval is halved instead.  Sums are
    exact, so reruns take the same steps.
    """
    store = checkpointer(sizes.sparkSession)

    def exact(*factors):
        product = F.lit(1).cast("decimal(38,0)")
        for factor in factors:
            product = (product * factor.cast("decimal(20,0)")).cast("decimal(38,0)")
        return F.sum(product).cast("double")

    n, size, tilt = F.col("n"), F.col("size"), F.col("tilt")
    spread = sizes.filter("size > 0").groupBy("source").agg(F.min("size").alias("shortest"), exact(n, size, size).alias("squares"))
    ratio = F.greatest(F.try_divide("target", "source_size"), F.lit(1e-12))
    # At the tilt ``far`` the shortest texts are taken at the source's mean rate and all others beyond it,
    # so the root lies between 0 and there; a source without words has no tilt.
    far = F.coalesce(F.ln(ratio) / F.col("shortest"), F.lit(0.0))
    first = F.when(ratio >= most, far).otherwise(F.coalesce(F.ln(ratio) * F.col("source_size") / F.col("squares"), F.lit(0.0)))
    state = store(wanted.join(spread, "source", "left").select(
        "source", "source_size", "target", F.least(far, F.lit(0.0)).alias("low"), F.greatest(far, F.lit(0.0)).alias("high"),
        first.alias("tilt"), (F.col("target") <= 0).alias("met")))
    for _ in range(steps):
        if state.filter("not met").isEmpty():
            break
        rate = tilted(size, tilt, most)
        taken = (sizes.join(state.filter("not met").select("source", "tilt"), "source").groupBy("source")
                 .agg((exact(n, size, rate) / UNIT).alias("words"),
                      (exact(n, size, size, F.when(rate < most * UNIT, rate).otherwise(0)) / UNIT).alias("slope")))
        words, target = F.col("words"), F.col("target")
        low, high = F.when(words < target, tilt).otherwise(F.col("low")), F.when(words < target, F.col("high")).otherwise(tilt)
        step = tilt + F.ln(target / words) * F.try_divide(words, "slope")
        inside = F.coalesce((step > low) & (step < high), F.lit(False))
        met = F.col("met") | (F.abs(words - target) <= NEAR * target)
        state = store(state.join(taken, "source", "left").select(
            "source", "source_size", "target", F.when(met, F.col("low")).otherwise(low).alias("low"),
            F.when(met, F.col("high")).otherwise(high).alias("high"),
            F.when(met, tilt).when(inside, step).otherwise((low + high) / 2).alias("tilt"), F.coalesce(met, F.lit(False)).alias("met")))
    return state.select("source", "source_size", "target", "tilt")


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[int, ...] = (5, 2, 1), percent: int = 150, most: int = 2) -> DataFrame:
    """All rows of ``docs`` with a struct column ``mix``: size, source_size, target, rate, copies.

    ``size`` is the number of words, 0 for null and empty texts; a null source is
    a source of its own.  Copies are 0 to ``most``.  Within a source, documents
    are lined up by size and then by a hash of their key, and each takes the
    whole copies by which the running sum of rates grows there, so reruns agree;
    among rows with equal keys and sizes it is open which one takes a copy.
    Where ``docs`` has a column ``mix``, the new one is called ``mix_``.
    """
    store = checkpointer(docs.sparkSession)
    names = {n: own_name(docs, f"mix_{n}") for n in ("source", "size", "part", "rank", "info")}
    s, size, part, rank, m = names.values()
    rows = docs.withColumns({
        s: source_key(F.col(source)), size: F.size(split_words(F.col(text))).cast("long"),
        part: F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")})
    cells = store(rows.groupBy(F.col(s).alias("source"), F.col(size).alias("size"), F.col(part).alias("part"))
                  .agg(F.count("*").alias("n")))
    sizes = store(cells.groupBy("source", "size").agg(F.sum("n").alias("n")))
    state = balance(sizes, targets(sizes, weights, percent, most), most)

    by_size = Window.partitionBy("source").orderBy("size")
    before = F.sum(F.col("n") * F.col("rate")).over(by_size) - F.col("n") * F.col("rate")
    rated = (sizes.join(state, "source")
             .withColumn("rate", tilted(F.col("size"), F.col("tilt"), most))
             .withColumn("before", before).drop("n"))
    by_part = Window.partitionBy("source", "size").orderBy("part")
    placed = cells.withColumn("ahead", F.sum("n").over(by_part) - F.col("n")).join(rated, ["source", "size"])

    info = placed.select(F.struct("*").alias(m))
    ranked = rows.withColumn(rank, F.row_number().over(Window.partitionBy(s, size, part).orderBy(key)))
    joined = ranked.join(info, (ranked[s] == F.col(f"{m}.source")) & (ranked[size] == F.col(f"{m}.size"))
                         & (ranked[part] == F.col(f"{m}.part")))
    start = F.col(f"{m}.before") + (F.col(f"{m}.ahead") + F.col(rank) - 1) * F.col(f"{m}.rate") + UNIT // 2
    copies = F.floor((start + F.col(f"{m}.rate")) / UNIT) - F.floor(start / UNIT)
    return joined.select(*[docs[c] for c in docs.columns], F.struct(
        F.col(size).alias("size"), f"{m}.source_size", f"{m}.target", (F.col(f"{m}.rate") / UNIT).alias("rate"),
        copies.cast("int").alias("copies")).alias(own_name(docs, "mix")))


def take_copies(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with the columns of ``docs``."""
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    at = {n: f"c{docs.columns.index(options.pop(n, d))}" for n, d in
          (("key", "doc_id"), ("text", "text"), ("source", "source"))}
    mixed = mix(plain, **at, **options).filter("mix.copies > 0")
    taken = mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("mix.copies"))))
    return taken.select(*plain.columns).toDF(*docs.columns)
