"""Placement of documents on shards by a permutation-filled lookup table.

Each shard prefers the slots of a prime-sized table in an order of its own, and
the shards take turns claiming the next free slot they prefer (Eisenbud et al.,
"Maglev", 2016).  Slots are thereby shared out evenly, and adding or removing a
shard moves few others.  A document's key is hashed to a slot, and the table,
whose size is a parameter and not the data's, is broadcast.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calibra.llm.text import own_name

SLOTS = 65_537  # a prime, over a hundred times the number of shards


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For every slot the index of its shard; ``slots`` must be prime."""
    if not shards or len(shards) > slots or any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("a prime number of slots is needed, and at least one shard but no more than slots")
    steps = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        steps.append([int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1])
    table, free = [-1] * slots, slots
    while free:
        for i, step in enumerate(steps[:free]):
            while table[step[0]] >= 0:
                step[0] = (step[0] + step[1]) % slots
            table[step[0]] = i
            free -= 1
    return table


def assign_shards(docs: DataFrame, shards: int | list[str] = 64, key: str = "doc_id", text: str = "text",
                  slots: int = SLOTS) -> DataFrame:
    """All rows of ``docs`` with ``slot`` and ``shard`` (index) added.

    Rows with equal keys share a shard; a row with a null key is placed by its
    text, and by a fixed slot if that is null too.  Where ``docs`` already has a
    column of either name, the new one gets an underscore at its end.
    """
    names = [f"shard-{i:05d}" for i in range(shards)] if isinstance(shards, int) else shards
    slot, shard = own_name(docs, "slot"), own_name(docs, "shard")
    table = docs.sparkSession.createDataFrame(list(enumerate(lookup_table(names, slots))), "at int, to int")
    where = F.pmod(F.xxhash64(F.coalesce(F.col(key).cast("string"), F.col(text))), F.lit(slots)).cast("int")
    placed = docs.withColumn(slot, where).join(F.broadcast(table), F.col(slot) == table["at"])
    return placed.select(*[docs[c] for c in docs.columns], slot, table["to"].alias(shard))
