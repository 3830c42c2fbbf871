"""Mixing of sources to target weights by proportionate-fair scheduling.

Each source is cut into blocks of about equal size. With weight w of a total W, its j-th block may not come before slot
floor(j W / w) and has to come before slot ceil((j + 1) W / w). Filling each slot with the block of the earliest
deadline among those released keeps every source within one block of its exact share at every point. Weights are whole
numbers, so the schedule repeats after W slots: one period is worked out, and every block of every source finds its slot
by arithmetic.

When a source runs out, a new schedule starts for the others, with the same weights among them.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urlscope.llm.numbering import running_total

#: Size of a block: UTF-8 bytes of text.
BLOCK_SIZE = 64_000
#: Sum of the whole-number weights, which is the length of a schedule's period.
RESOLUTION = 1000
#: More sources than this are joined by a shuffle, not a broadcast.
BROADCAST_SOURCES = 1000


def period(weights: dict) -> dict[object, list[int]]:
    """Slots of each source's blocks in one period of the schedule."""
    total = sum(weights.values())
    waiting = [(0, -(-total // w), i, name, 0) for i, (name, w) in enumerate(weights.items())]
    heapq.heapify(waiting)
    ready, slots = [], {name: [] for name in weights}
    for slot in range(total):
        while waiting and waiting[0][0] <= slot:
            _, deadline, i, name, j = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, i, name, j))
        _, i, name, j = heapq.heappop(ready)
        slots[name].append(slot)
        w = weights[name]
        if j + 1 < w:
            heapq.heappush(waiting, ((j + 1) * total // w, -(-(j + 2) * total // w), i, name, j + 1))
    return slots


def schedule(blocks: dict, weights: dict) -> list[tuple]:
    """For each source, the phases it takes part in: (source, [(first block, first slot, period length, slots)]).

    A phase ends with the last block of any source.
    """
    left = {name: n for name, n in blocks.items() if n > 0}
    phases, start = {name: [] for name in blocks}, 0
    while left:
        active = {name: weights[name] for name in left}
        slots, length = period(active), sum(active.values())
        end = min((n - 1) // len(slots[name]) * length + slots[name][(n - 1) % len(slots[name])] + 1 for name, n in left.items())
        for name, own in slots.items():
            phases[name].append((blocks[name] - left[name], start, length, own))
            left[name] -= end // length * len(own) + sum(slot < end % length for slot in own)
        left, start = {name: n for name, n in left.items() if n > 0}, start + end
    return list(phases.items())


def tempered_weights(sizes: dict, power: float = 0.5, resolution: int = RESOLUTION) -> dict:
    """Whole-number weights in proportion to a power of each source's size: below 1, it lifts small sources."""
    total = sum(size**power for size in sizes.values())
    return {name: max(1, round(resolution * size**power / total)) for name, size in sizes.items()}


def mix(
    docs: DataFrame, source: str, size: Column, weights: dict | None = None, block_size: int = BLOCK_SIZE, seed: int = 0
) -> DataFrame:
    """``docs`` with ``source_block``, ``slot`` and ``place``: read in order of slot and place, the sources are mixed.

    Each source is read in a random order set by ``seed`` and a row lies in the block where it starts, so a row longer
    than a block leaves the blocks it runs through empty. ``weights`` are whole numbers above 0 for each source; a
    source they don't name gets 1. By default they follow the square root of the source's size. ``size`` must be above
    0. Every row is kept once. A null source is a source. Columns of the new names are replaced. Per source, one total
    and one line of the schedule pass through the driver.
    """
    docs = docs.drop("source_block", "slot", "place").withColumn("_bytes", size.cast("long"))
    whole = [F.col(c) for c, kind in docs.dtypes if "map" not in kind and "variant" not in kind]
    docs = docs.withColumn("_order", F.xxhash64(F.lit(seed), *whole))
    sizes = {r[0]: r[1] for r in docs.groupBy(source).agg(F.sum("_bytes")).collect()}
    ordered = sorted(sizes, key=lambda name: (name is None, str(name)))
    given = tempered_weights(sizes) if weights is None else weights
    blocks = {name: -(-sizes[name] // block_size) for name in ordered}
    lines = schedule(blocks, {name: given.get(name, 1) for name in ordered})
    kind = docs.schema[source].dataType.simpleString()
    plan = docs.sparkSession.createDataFrame(
        lines, f"_name {kind}, _phases array<struct<block: long, slot: long, length: long, slots: array<long>>>"
    )
    docs = running_total(docs, source, "_order", F.col("_bytes"), "place")
    docs = docs.withColumn("source_block", F.floor(F.col("place") / block_size)).withColumn("place", F.col("place") % block_size)
    docs = docs.join(F.broadcast(plan) if len(lines) <= BROADCAST_SOURCES else plan, docs[source].eqNullSafe(plan["_name"]))
    phase = F.element_at(F.filter("_phases", lambda p: p["block"] <= F.col("source_block")), -1)
    docs = docs.withColumn("_phase", phase).withColumn("_at", F.col("source_block") - F.col("_phase.block"))
    own = F.size("_phase.slots")
    slot = F.col("_phase.slot") + F.floor(F.col("_at") / own) * F.col("_phase.length")
    slot += F.element_at("_phase.slots", (F.col("_at") % own + 1).cast("int"))
    return docs.withColumn("slot", slot).drop("_name", "_phases", "_phase", "_at", "_bytes", "_order")
