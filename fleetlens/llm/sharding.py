"""Even out the shards of a stored table while moving as few bytes as possible.

Old shard sizes and new capacities form a transport problem: staying costs
nothing, moving costs its distance for every byte. A minimum-cost flow gives the
bytes that each shard sends to each other one. They are taken as ranges of
consecutive rows, so a short list of ranges tells every row its shard, and no
text is shuffled. Only shards that gain or lose rows are written again.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
LARGE = 1000               # a row is large if it is over 1/LARGE of a shard, so at most LARGE a shard are


def cheapest_transfers(sizes: list[int], room: list[int], cost: list[list[float]]) -> list[list[int]]:
    """Bytes to send from each old shard to each new one, at least total cost.

    Successive shortest paths: each step sends as much as possible along the
    cheapest chain of transfers, which may take back earlier ones.
    """
    left, free = list(sizes), list(room)
    sent = [[0] * len(room) for _ in sizes]
    while any(left) and any(free):
        price = [0.0 if n else float("inf") for n in left]
        reach: list[tuple[float, int]] = [(float("inf"), -1)] * len(room)
        back = [-1] * len(sizes)
        changed = True
        while changed:
            changed = False
            for i, start in enumerate(price):
                for j in range(len(room)):
                    if start + cost[i][j] < reach[j][0] - 1e-12:
                        reach[j], changed = (start + cost[i][j], i), True
            for j, (there, _) in enumerate(reach):
                for i in range(len(sizes)):
                    if sent[i][j] and there - cost[i][j] < price[i] - 1e-12:
                        price[i], back[i], changed = there - cost[i][j], j, True
        j = min((j for j in range(len(room)) if free[j]), key=lambda j: reach[j][0])
        chain, target = [], j
        while True:
            i = reach[j][1]
            chain.append((i, j, back[i]))
            if back[i] < 0:
                break
            j = back[i]
        amount = min([left[i], free[target]] + [sent[i][b] for i, _, b in chain if b >= 0])
        for i, j, b in chain:
            sent[i][j] += amount
            if b >= 0:
                sent[i][b] -= amount
        left[i] -= amount
        free[target] -= amount
    return sent


def place_large(rows: list[tuple[int, int]], sent: list[list[int]]) -> list[int]:
    """Shards for large rows (old shard, size), largest first, each where its old shard has most left to send."""
    left, out = [list(amounts) for amounts in sent], [0] * len(rows)
    for k in sorted(range(len(rows)), key=lambda k: -rows[k][1]):
        old, size = rows[k]
        out[k] = max(range(len(left[old])), key=lambda j: (left[old][j], j == old))
        left[old][out[k]] -= size
    return out


def _cut_rows(sizes: DataFrame, cuts: list[tuple[str, int]]) -> dict[tuple[str, int], int]:
    """For each (file, bytes), the first row of the file that has so many bytes of small rows before it."""
    spark = sizes.sparkSession
    wanted = F.broadcast(spark.createDataFrame(cuts, "file string, cut bigint"))
    rows = sizes.join(wanted.select("file").distinct(), "file", "left_semi").withColumn("block", F.floor(F.col("place") / BLOCK_ROWS))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("file", "block").agg(F.sum("size").alias("n")).select(
        "file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), "n")
    hit = blocks.join(wanted, "file").where("before <= cut and cut < before + n").drop("n")
    inside = Window.partitionBy("file", "cut").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    found = rows.join(F.broadcast(hit), ["file", "block"]).withColumn(
        "offset", F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
    # The row that the cut falls into goes to the side that has more of it.
    near = F.when(F.col("offset") + F.col("size") / 2 >= F.col("cut"), F.col("place")).otherwise(F.col("place") + 1)
    last = found.where("offset <= cut").groupBy("file", "cut").agg(F.max_by(near, "place").alias("place"))
    return {(r["file"], r["cut"]): r["place"] for r in last.collect()}


def reshard(spark: SparkSession, source: str, target: str, shards: int, text: str = "text",
            cost: list[list[float]] | None = None) -> DataFrame:
    """Deal the rows of the Parquet table ``source`` into ``shards`` of near equal bytes.

    The table's files, in order of their paths, are its old shards; if there are
    more, consecutive ones form a shard. A row's size is the UTF-8 length of
    ``text`` plus 1, so a null text has size 1. Changed shards are written below
    ``target``; the others are read from the old files. Returns the table's columns
    as struct ``row`` with ``shard`` and ``slot``, the row's number in its shard
    from 0. ``cost`` holds the cost of a byte from each old to each new shard.
    Repeated rows are dealt one by one; an empty table gives no rows.

    The driver holds a few numbers for each file, each transfer and each row of
    over a thousandth of a shard.
    """
    table = spark.read.parquet(source)
    read = table.select(
        F.struct(*[table[c] for c in table.columns]).alias("row"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("place"), (F.coalesce(F.octet_length(table[text]), F.lit(0)) + 1).cast("long").alias("size"))
    sizes = read.select("file", "place", "size")
    files = [tuple(r) for r in sizes.groupBy("file").agg(F.sum("size"), F.count("*")).orderBy("file").collect()]
    names = [name for name, _, _ in files]
    old = {name: i * shards // max(len(files), shards) for i, name in enumerate(names)}
    capacity = sum(size for _, size, _ in files) / shards
    limit = capacity / LARGE
    large = [tuple(r) for r in sizes.where(F.col("size") > limit).select("file", "place", "size").collect()]

    def flow(held: dict[str, int], filled: list[int]) -> list[list[int]]:
        start = [sum(held[name] for name in names if old[name] == i) for i in range(shards)]
        room = [max(0, round(capacity) - n) for n in filled]
        room[room.index(max(room))] += max(0, sum(start) - sum(room))
        return cheapest_transfers(start, room, cost or [[float(i != j) for j in range(shards)] for i in range(shards)])

    # All bytes are dealt first, which tells where large rows go; then the small ones fill up what is left.
    held = {name: size for name, size, _ in files}
    homes = place_large([(old[name], size) for name, _, size in large], flow(held, [0] * shards))
    filled = [0] * shards
    for (name, _, size), home in zip(large, homes, strict=True):
        held[name] -= size
        filled[home] += size
    sent = flow(held, filled)

    # Ranges of small rows: in each old shard, what stays comes first, then what each other shard gets.
    starts: dict[str, list[tuple[int, int]]] = {name: [] for name in names}
    cuts = []
    for i, amounts in enumerate(sent):
        order = sorted((j for j in range(shards) if amounts[j]), key=lambda j: j != i) or [i]
        ends = list(accumulate(amounts[j] for j in order))
        offset = 0
        for name in (name for name in names if old[name] == i):
            first = min(bisect_right(ends, offset), len(order) - 1)
            starts[name].append((0, order[first]))
            cuts += [(name, end - offset, order[k + 1]) for k, end in enumerate(ends[:-1]) if offset < end < offset + held[name]]
            offset += held[name]
    at = _cut_rows(sizes.where(F.col("size") <= limit), [(name, cut) for name, cut, _ in cuts]) if cuts else {}
    for name, cut, shard in cuts:
        starts[name].append((at[name, cut], shard))
    alone: dict[str, dict[int, int]] = {name: {} for name in names}
    for (name, place, _), home in zip(large, homes, strict=True):
        alone[name][place] = home

    next_slot, ranges, changed = [0] * shards, [], set()
    for name, _, count in files:
        by_start = dict(starts[name])  # of ranges that start at the same row, only the last has rows
        edges = sorted({*by_start, *alone[name], *(place + 1 for place in alone[name])} - {count})
        current, dealt = 0, []
        for first, end in zip(edges, [*edges[1:], count], strict=True):
            current = by_start.get(first, current)
            shard = alone[name].get(first, current)
            dealt.append((first, shard, next_slot[shard] - first))
            next_slot[shard] += end - first
            if shard != old[name]:
                changed |= {shard, old[name]}
        ranges.append((name, dealt))
    ranges = spark.createDataFrame(ranges, "file string, ranges array<struct<first: bigint, shard: int, shift: bigint>>")
    # One row for each file, with a range for each transfer and large row.
    placed = read.join(F.broadcast(ranges), "file").withColumn(
        "range", F.element_at("ranges", F.size(F.filter("ranges", lambda r: r["first"] <= F.col("place")))))
    everything = placed.select("row", (F.col("place") + F.col("range.shift")).alias("slot"), F.col("range.shard").alias("shard"))
    if not changed:
        return everything
    everything.where(F.col("shard").isin(*changed)).write.partitionBy("shard").parquet(target)
    written = spark.read.schema(everything.schema).parquet(target)
    if len(changed) == shards:
        return written
    return written.unionByName(everything.where(~F.col("shard").isin(*changed)))
