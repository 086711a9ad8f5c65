"""Shards of equal row counts from a consistent-hash ring with bounded loads.

Every shard has many points on a ring; a row belongs to the next point clockwise
from its key's hash. A shard takes no more rows than its share, and what it can't
take continues clockwise to the next shard with room. The ring is cut into cells,
more of them for more points. Rows are counted per cell; where each cell's rows go is
then settled on those counts alone, a table that doesn't grow with the data, and each
row finds its shard by its rank within its cell. Only built-in functions run on the rows.
"""

from __future__ import annotations

import json
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runtally.llm.shared import read_table, stored

CELLS = 1 << 14
POINTS = 256
PARTS = 16


def _cell(key: Column, cells: int) -> Column:
    """The cell of a hash: hashes keep their order on the ring, however many cells it has."""
    return F.shiftright(F.shiftrightunsigned(key, 33) * F.lit(cells).cast("long"), 31)


def _ring(spark: SparkSession, shards: int, points: int, cells: int) -> tuple[list[int], list[int]]:
    """Cell and shard of every point, in ring order; points that share a cell are in the order of their hashes."""
    shard = F.floor(F.col("id") / points)
    at = F.xxhash64(F.lit("point"), shard, F.pmod("id", F.lit(points)))
    found = (spark.range(shards * points).select(_cell(at, cells).alias("cell"), shard.alias("shard"), at.alias("at"))
             .orderBy("cell", F.shiftrightunsigned("at", 1), "shard").collect())
    return [r.cell for r in found], [r.shard for r in found]


def _settle(counts: dict[int, int], ring: tuple[list[int], list[int]], shards: int) -> list[tuple[int, int, int, int, int]]:
    """(cell, first rank, past rank, shard, first slot): where the rows of each cell go.

    Cells take turns in ring order, first each at its own point, then those with
    rows left at the next shard clockwise that has room.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    free, taken = list(room), [0] * shards
    where, owners = ring
    waiting = [(cell, 0, n, bisect_left(where, cell)) for cell, n in sorted(counts.items())]
    placed = []
    while waiting:
        left = []
        for cell, start, n, point in waiting:
            shard = owners[point % len(owners)]
            fits = min(free[shard], n)
            if fits:
                placed.append((cell, start, start + fits, shard, taken[shard]))
                free[shard] -= fits
                taken[shard] += fits
            if n > fits:
                point += 1
                while not free[owners[point % len(owners)]]:
                    point += 1
                left.append((cell, start + fits, n - fits, point))
        waiting = left
    return placed


def _as_table(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    kind = f"array<struct<{columns}>>"
    names = [c.split(":")[0].strip() for c in columns.split(",")]
    text = json.dumps([dict(zip(names, r)) for r in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), kind)))


def assign_shards(docs: DataFrame, key: str = "doc_id", shards: int = 16, points: int = POINTS,
                  cells: int | None = None) -> DataFrame:
    """``docs`` with ``shard`` (int, from 0) and ``slot`` (long, from 0, without gaps in a shard).

    Row counts of shards differ by one at most. ``key`` places a row on the ring;
    rows of one repeated or null key are told apart by where they were read, so that
    no task ranks them all. Columns named like the new ones are replaced. Unless given,
    ``cells`` is a power of two that leaves each point a cell on average.
    """
    spark = docs.sparkSession
    cells = cells or max(CELLS, 1 << (shards * points - 1).bit_length())
    rows = stored(docs.select(F.struct(*[c for c in docs.columns if c not in ("shard", "slot")]).alias("row"),
                              _cell(F.xxhash64(key), cells).alias("cell"),
                              F.monotonically_increasing_id().alias("read_at"))
                  .withColumn("part", F.pmod("read_at", F.lit(PARTS))), "ring")
    counts = stored(rows.groupBy("cell", "part").agg(F.count("*").alias("n")), "cell-counts")
    before = F.sum("n").over(Window.partitionBy("cell").orderBy("part")) - F.col("n")
    by_cell = {r.cell: r.n for r in counts.groupBy("cell").agg(F.sum("n").alias("n")).collect()}
    placed = _as_table(spark, _settle(by_cell, _ring(spark, shards, points, cells), shards),
                       "cell: bigint, first: bigint, past: bigint, shard: int, slot: bigint")
    rank = F.row_number().over(Window.partitionBy("cell", "part").orderBy("read_at")) - 1
    # Both tables have at most cells x parts rows, whatever the number of documents. With many cells the
    # counts are not sent to every task, but dealt like the ranked rows.
    starts = counts.select("cell", "part", before.alias("before"))
    return (rows.withColumn("rank", rank)
            .join(F.broadcast(starts) if cells <= CELLS else starts, ["cell", "part"])
            .withColumn("rank", F.col("rank") + F.col("before"))
            .join(F.broadcast(placed.withColumnRenamed("cell", "at")),
                  (F.col("cell") == F.col("at")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("past")))
            .select("row.*", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot")))


def shard_documents(spark: SparkSession, source: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, with each text's size and checksum."""
    docs = read_table(spark, source, "documents")
    sized = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return assign_shards(sized).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                       F.lit(None).cast("int").alias("grown_shard"))
