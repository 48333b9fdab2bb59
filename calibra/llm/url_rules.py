"""URL filtering by host and path rules, as a sort-merge range join.

A host is keyed by its labels in reverse (``org.example.blog.``), so a rule's
host and all its subdomains are one interval of keys.  Pages and rules are cut
into key ranges, each sorted by key, and one sweep over a range keeps a stack of
the rules whose interval is open: always nested hosts, the current page's last.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AFTER_ALL = "\U0010ffff"  # sorts after every character of a host


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null and for urls without ``://``."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(batches: Iterator[pa.RecordBatch], default: str) -> Iterator[pa.RecordBatch]:
    part, stack = None, []  # of host key, rules by path, lengths of their paths
    for batch in batches:
        rows, rules, verdicts = [], [], []
        columns = [batch.column(c).to_pylist() for c in ("part", "key", "path", "rule", "verdict")]
        for i, (p, key, path, rule, verdict) in enumerate(zip(*columns)):
            if p != part:
                part, stack = p, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is not None:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}, []))
                _, own, lengths = stack[-1]
                if own.setdefault(path, (rule, verdict)) == (rule, verdict) and len(path) not in lengths:
                    lengths.append(len(path))
                continue
            best = None
            for _, own, lengths in stack:
                fits = [own[path[:n]] for n in lengths if path[:n] in own]
                best = max([*fits, *([best] if best else [])], key=lambda x: len(x[0]), default=None)
            rows.append(i)
            rules.append(best and best[0])
            verdicts.append(best[1] if best else default)
        pages = batch.select(["page"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([pages.column(0), pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
                                         ["page", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per page: key, ``host``, ``path``, the ``rule`` that decides and the ``verdict``.

    ``rules`` has columns host, path and verdict.  A rule fits its host and all
    subdomains where the path starts with the rule's; of several the longest
    wins, and of equal rules the one whose verdict sorts last (block before
    allow).  Where none fits, ``rule`` is null and the verdict is ``default``.
    Rules with a null are ignored; repeated pages are judged one by one.
    """
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    host, path = host_and_path(F.col(url))
    asked = pages.select(F.struct(F.col(key).alias("id"), host.alias("host"), path.alias("path")).alias("page"))
    asked = asked.withColumn("key", host_key(F.col("page.host")))
    # A few keys per range, only to cut ranges of about equal size; every row is then placed by comparison.
    share = min(1.0, 50 * parts / max(1, pages.count()))
    some = sorted(r.key for r in asked.select("key").sample(share, seed=1).collect())
    cuts = some[len(some) // parts::max(1, len(some) // parts)]
    bounds = F.array(*[F.lit(x) for x in cuts]).cast("array<string>")

    def below(x: Column) -> Column:
        return F.size(F.filter(bounds, lambda b: b < x))

    def up_to(x: Column) -> Column:
        return F.size(F.filter(bounds, lambda b: b <= x))

    # A host that fills several ranges is spread over all of them.
    first = below(F.col("key"))
    spread = F.pmod(F.xxhash64("page"), up_to(F.col("key")) - first + 1).cast("int")
    asked = asked.select((first + spread).alias("part"), "key", F.col("page.path").alias("path"),
                         F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"), "page")
    known = rules.select("host", "path", "verdict").dropna().withColumn("key", host_key(F.col("host")))
    reach = F.sequence(below(F.col("key")), up_to(F.concat("key", F.lit(AFTER_ALL))))
    known = known.select(F.explode(reach).alias("part"), "key", "path", F.concat("host", "path").alias("rule"), "verdict",
                         F.lit(None).cast(asked.schema["page"].dataType).alias("page"))
    met = (asked.unionByName(known).repartition("part")
           .sortWithinPartitions("part", "key", F.col("rule").isNull(), F.desc("verdict")))
    page = asked.schema["page"].dataType.simpleString()
    judged = met.mapInArrow(lambda x: _sweep(x, default), f"page {page}, rule string, verdict string")
    return judged.select(F.col("page.id").alias(key), "page.host", "page.path", "rule", "verdict")
