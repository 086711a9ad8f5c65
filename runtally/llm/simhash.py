"""Near-duplicate texts by 64-bit SimHash fingerprints, compared exactly in tiles.

Fingerprints are computed where the text is read. Distinct fingerprints are put
into tiles by the number of bits set in each half; two fingerprints whose counts
differ by more than the radius, both halves together, can't be near, so only tiles
of near counts are paired. Within a pair of large tiles, the counts of smaller parts
rule out most of the rest before numpy compares by exclusive-or. A pair of tiles
returns a forest of its links, never all pairs, so a large group of near copies
stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.llm.components import connected_components
from runtally.llm.shared import join_groups, read_table, stored

SHINGLE, RADIUS = 4, 4
TILE_ROWS = 65_536
PARTS = [0, 1, 2, 4, 5, 6]
"""Bytes at which the parts start whose bit counts are compared; more parts rule out more, but make smaller blocks."""
BLOCK = 1 << 18
"""Comparisons made at once, few enough for a processor's cache."""
_LANES = np.uint64(0x0101010101010101)


def _majority_bits(hashes: np.ndarray) -> int:
    """The bits set in more than half of the hashes.

    One bit of each byte is added over up to 255 hashes at once, in eight lanes.
    """
    padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    padded[:len(hashes)] = hashes
    rows = padded.reshape(-1, 255)
    out = 0
    for bit in range(8):
        lanes = ((rows >> np.uint64(bit)) & _LANES).sum(axis=1, dtype=np.uint64)
        counts = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(2 * counts > len(hashes)):
            out |= 1 << (8 * int(byte) + bit)
    return out


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of the text's word shingles, repeats included; 0 for a text without words.

    A-Z is lower-cased and words end at ASCII white space. A text of fewer words
    than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    last = (ends - 1).tolist()[min(shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    return _majority_bits(np.array([digest(joined[a:b], 42) for a, b in zip(starts, last)], np.uint64))


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with a long column ``fingerprint`` (the 64 bits, signed), in place of any such column."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", simhash(F.col(text)))


def _runs(prints: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct bit counts of the parts, and the positions of the fingerprints that have each."""
    counts = np.add.reduceat(np.bitwise_count(prints.view(np.uint8).reshape(-1, 8)), PARTS, axis=1, dtype=np.int16)
    order = np.lexsort(counts.T)
    starts = np.flatnonzero(np.diff(counts[order], axis=0).any(axis=1)) + 1
    runs = np.split(order, starts)
    return counts[[run[0] for run in runs]], runs


def _candidates(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of positions in ``left`` and ``right`` that hold all pairs within ``radius`` bits."""
    if len(left) * len(right) <= BLOCK:
        yield np.arange(len(left)), np.arange(len(right))
        return
    (counts, runs), (other_counts, other_runs) = _runs(left), _runs(right)
    for own, rows in zip(counts, runs):
        near = np.flatnonzero(np.abs(other_counts - own).sum(axis=1) <= radius)
        if len(near):
            others = np.concatenate([other_runs[k] for k in near])
            for part in np.array_split(others, -(-len(others) // BLOCK)):
                for some in np.array_split(rows, -(-len(rows) * len(part) // BLOCK)):
                    yield some, part


def near_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest with the connected groups of all pairs of ``left`` x ``right`` within ``radius`` bits."""
    both = np.concatenate([left, right])
    label = np.arange(len(both))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    waiting = 0

    def join() -> None:
        if found:
            join_groups(label, *map(np.concatenate, zip(*found)))
            found.clear()

    for some, others in _candidates(left, right, radius):
        hits = np.flatnonzero(np.bitwise_count(left[some][:, None] ^ right[others]) <= radius)
        if len(hits):
            found.append((some[hits // len(others)], others[hits % len(others)] + len(left)))
            waiting += len(hits)
            if waiting > 4 * BLOCK:
                join()
                waiting = 0
    join()
    moved = np.flatnonzero(label != np.arange(len(both)))
    return both[moved], both[label[moved]]


def tile_pairs(prints: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``prints``, ``others``: pairs of tiles, as arrays, that hold all pairs of fingerprints within ``radius`` bits."""
    low, high = F.bit_count(F.col("fingerprint").bitwiseAND(0xFFFFFFFF)), F.bit_count(F.shiftrightunsigned("fingerprint", 32))
    counted = prints.select("fingerprint", low.alias("low"), high.alias("high"))
    slices = counted.groupBy("low", "high").agg(F.ceil(F.count("*") / tile_rows).alias("slices"))
    tiles = stored(counted.join(F.broadcast(slices), ["low", "high"])  # 33 x 33 rows at most
                   .withColumn("slice", F.pmod(F.xxhash64("fingerprint"), F.col("slices")))
                   .groupBy("low", "high", "slice").agg(F.collect_list("fingerprint").alias("prints")), "tiles")
    steps = [(a, b) for a in range(-radius, radius + 1) for b in range(radius - abs(a) + 1) if b or a >= 0]
    step = F.explode(F.array(*[F.struct(F.lit(a).alias("low"), F.lit(b).alias("high")) for a, b in steps]))
    left = (tiles.select("low", "high", "slice", "prints", step.alias("step"))
            .select("prints", "slice", "step", (F.col("low") + F.col("step.low")).alias("low"),
                    (F.col("high") + F.col("step.high")).alias("high")))
    right = tiles.select("low", "high", F.col("slice").alias("other"), F.col("prints").alias("others"))
    itself = (F.col("step.low") == 0) & (F.col("step.high") == 0)
    return (left.join(right, ["low", "high"]).where(~itself | (F.col("other") >= F.col("slice")))
            .select("prints", "others", F.xxhash64("low", "high", "step", "slice", "other").alias("pair"))
            .repartition("pair").select("prints", "others"))


def link_fingerprints(prints: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``a``, ``b``: links whose groups are those of all pairs of distinct fingerprints within ``radius`` bits.

    ``prints`` has a column ``fingerprint`` without repeats or nulls. The number
    of comparisons grows with the square of the distinct fingerprints; each pair
    of tiles holds at most about twice ``tile_rows`` of them, at any size.
    """
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for one, other in zip(frame["prints"], frame["others"]):
                a, b = near_links(np.asarray(one, np.int64).view(np.uint64),
                                  np.asarray(other, np.int64).view(np.uint64), radius)
                yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return tile_pairs(prints, radius, tile_rows).mapInPandas(compare, "a long, b long")


def fingerprint_groups(docs: DataFrame, doc_id: str = "doc_id", radius: int = RADIUS) -> DataFrame:
    """``fingerprint``, ``component_id``, ``root``: each distinct fingerprint with its group's smallest id.

    ``docs`` has ``doc_id`` and ``fingerprint`` and is read twice, so it should be a
    stored table. Equal fingerprints are one node, however many texts have them;
    null ids count only where a group has no other. ``root`` tells groups apart
    whose smallest ids are equal, as repeated ids can be.
    """
    first = stored(docs.groupBy("fingerprint").agg(F.min(doc_id).alias("first")), "fingerprints")
    groups = connected_components(link_fingerprints(first.select("fingerprint"), radius))
    rooted = (first.join(groups, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rooted.join(smallest, "root").select("fingerprint", "component_id", "root")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Every document with its fingerprint in hex and its group: the smallest linked ``doc_id``."""
    docs = read_table(spark, source, "documents")
    marked = stored(with_fingerprint(docs).select("doc_id", "fingerprint"), "simhash")
    return (marked.join(fingerprint_groups(marked), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_of_each_group(docs: DataFrame, radius: int = RADIUS, shingle: int = SHINGLE) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of each group, in their own columns.

    Of repeated rows (same id and fingerprint) one stays.
    """
    marked = stored(with_fingerprint(docs.select(F.struct("*").alias("row"), "text"), "text", shingle)
                    .select("row", F.col("row.doc_id").alias("doc_id"), "fingerprint"), "simhash")
    groups = fingerprint_groups(marked.select("doc_id", "fingerprint"), radius=radius)
    ids = marked.select("doc_id", "fingerprint").distinct()
    kept = (ids.join(groups, "fingerprint").where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("root").agg(F.min(F.struct("fingerprint", "doc_id")).alias("kept")).select("kept.*"))
    found = marked.join(kept, marked["doc_id"].eqNullSafe(kept["doc_id"])
                        & (marked["fingerprint"] == kept["fingerprint"]), "left_semi")
    one = found.groupBy("doc_id", "fingerprint").agg(F.any_value("row").alias("row"))
    return one.select("row.*")
