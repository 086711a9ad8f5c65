"""Near-duplicate vectors through an inverted multi-index, verified by exact cosine.

Each half of the vectors has a codebook of its own; the pairs of codewords form a
grid of cells, and every vector is filed in its nearest. To find its neighbours a
vector visits cells from the nearest outwards, in the order of summed distances to
the codewords. How many it must visit is measured: partners made at exactly the
wanted cosine must be found at the target recall, so closer ones are found more often.
Vectors of different lengths are never compared: each length has an index of its own.
Cells are compared in blocks of bounded size, and a pair of blocks returns link
counts and a forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.llm.components import connected_components
from runtally.llm.shared import join_groups, read_table, stored

COSINE, RECALL = 0.95, 0.999
CODEWORDS, CELL = (16, 512), 200
"""Fewest and most codewords of each half; between them, the grid has a cell for every ``CELL`` vectors."""
SAMPLE = 5_000
"""Fewest vectors that codebooks and visits are fitted on; beyond, 150 for each codeword."""
BLOCK = 1_024


def _distances(half: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Squared distances, less a constant for each vector."""
    return (codebook ** 2).sum(axis=1) - 2 * half @ codebook.T


def _codebook(half: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    words = half[rng.permutation(len(half))[:size]].copy()
    for _ in range(12):
        nearest = _distances(half, words).argmin(axis=1)
        order = np.argsort(nearest, kind="stable")
        found, first, sizes = np.unique(nearest[order], return_index=True, return_counts=True)
        words[found] = np.add.reduceat(half[order], first) / sizes[:, None]
    return np.unique(words, axis=0)


class MultiIndex:
    """The grid of cells, fitted on a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, cosine: float, recall: float, codewords: int):
        rng = np.random.default_rng(0)
        self.middle = -(-sample.shape[1] // 2)
        self.books = [_codebook(h, codewords, rng) for h in (sample[:, :self.middle], sample[:, self.middle:])]
        aside = rng.normal(size=sample.shape)
        aside -= (aside * sample).sum(axis=1)[:, None] * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-12)[:, None]
        partner = self.cells(cosine * sample + np.sqrt(1 - cosine ** 2) * aside, 1)[:, 0]
        first, second = (_distances(h, b) for h, b in zip((sample[:, :self.middle], sample[:, self.middle:]), self.books))
        at, sums = np.arange(len(sample)), np.sort(second, axis=1)
        reach = first[at, partner // len(self.books[1])] + second[at, partner % len(self.books[1])]
        nearer = [np.searchsorted(own, far - d).sum() for own, far, d in zip(sums, reach, first)]
        self.visits = int(np.quantile(nearer, recall, method="higher")) + 1

    def cells(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest cells of each vector, nearest first.

        In the grid of both codebooks sorted by distance, the cell at (i, j) has at least
        i * j - 1 cells before it, counted from 1, so only few places can be among the first.
        """
        halves = [_distances(h, b) for h, b in zip((vectors[:, :self.middle], vectors[:, self.middle:]), self.books)]
        first, second = (np.argsort(d, axis=1, kind="stable") for d in halves)
        i, j = np.nonzero(np.multiply.outer(np.arange(first.shape[1]) + 1, np.arange(second.shape[1]) + 1) <= count)
        sums = np.take_along_axis(halves[0], first, 1)[:, i] + np.take_along_axis(halves[1], second, 1)[:, j]
        order = np.argsort(sums, axis=1, kind="stable")[:, :count]
        return np.take_along_axis(first[:, i] * len(self.books[1]) + second[:, j], order, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of one or more lists of equal length as unit vectors in double precision."""
    found = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    found /= np.abs(found).max(axis=1, initial=1e-300)[:, None]
    return found / np.linalg.norm(found, axis=1)[:, None]


def _compare(base: pa.StructArray, query: pa.StructArray, cosine: float) -> pa.RecordBatch:
    """Per vector with links between the blocks: how many, and the first vector of its group."""
    ids = [x.field("row").to_numpy() for x in (base, query)]
    rows, place = np.unique(np.concatenate(ids), return_inverse=True)
    at_base, at_query = place[:len(base)], place[len(base):]
    linked = _matrix(query.field("vector")) @ _matrix(base.field("vector")).T >= cosine
    linked &= at_query[:, None] != at_base
    count, label = np.zeros(len(rows), np.int64), np.arange(len(rows))
    np.add.at(count, at_query, linked.sum(axis=1))
    # Within its own cell each vector is both, so a link shows from either end.
    visiting = ~query.field("home").to_numpy(zero_copy_only=False)
    np.add.at(count, at_base, linked[visiting].sum(axis=0))
    a, b = np.nonzero(linked)
    join_groups(label, at_query[a], at_base[b])
    some = np.flatnonzero(count)
    return pa.record_batch({"row": rows[some], "links": count[some], "root": rows[label[some]]})


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", cosine: float = COSINE,
                 recall: float = RECALL, codewords: tuple[int, int] = CODEWORDS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id``, ``kept`` for each row of ``vectors``.

    Links are pairs of rows whose cosine, in double precision, is at least ``cosine``.
    Rows with repeated ids are vectors of their own. Vectors that are null or zero, or
    hold null or non-finite numbers, link with nothing; others link with those of their length.
    """
    spark = vectors.sparkSession
    kind = "array<float>" if dict(vectors.dtypes)[embedding] == "array<float>" else "array<double>"
    rows = stored(vectors.select(F.monotonically_increasing_id().alias("row"), F.col(vec_id).alias("vec_id"),
                                 F.col(embedding).cast(kind).alias("vector")), "vectors")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(finite & F.exists("vector", lambda x: x != 0))
    fewest, most = codewords
    # Lengths with no more vectors than the smallest grid has cells need no index: one cell holds them all.
    lengths = usable.groupBy(F.size("vector").alias("n")).count().where(F.col("count") > fewest ** 2).collect()
    fitted = {}
    for n, count in sorted(lengths):
        size = min(most, max(fewest, round((count / CELL) ** 0.5)))
        sample = (usable.where(F.size("vector") == n).orderBy(F.xxhash64("row")).select("vector")
                  .limit(max(SAMPLE, 150 * size)).toArrow()["vector"].combine_chunks())
        fitted[n] = MultiIndex(_matrix(sample), cosine, recall, size)
    indexes = spark.sparkContext.broadcast(fitted)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            for n in np.unique(sizes):
                some, index = batch.filter(pa.array(sizes == n)), indexes.value.get(int(n))
                cells = (index.cells(_matrix(some["vector"]), index.visits) if index
                         else np.zeros((len(some), 1), np.int64))
                own = cells[:, 0]
                # Of two cells, the vectors of the lower visit the higher.
                at, visit = np.nonzero(cells >= own[:, None])
                yield pa.record_batch({"cell": int(n) * most ** 2 + cells[at, visit], "home": visit == 0,
                                       "row": some["row"].take(pa.array(at)), "vector": some["vector"].take(pa.array(at))})

    filed = stored(usable.select("row", "vector").mapInArrow(
        file, f"cell long, home boolean, row long, vector {kind}"), "cells")
    item, part = F.struct("row", "home", "vector"), F.pmod(F.xxhash64("row"), F.col("parts"))

    def blocks(some: DataFrame, name: str) -> DataFrame:
        parts = some.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
        return (some.join(F.broadcast(parts), "cell")  # a row for each length and cell of the grid at most
                .groupBy("cell", part.alias("part")).agg(F.collect_list(item).alias(name)).drop("part"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                yield _compare(batch["base"][k].values, batch["query"][k].values, cosine)

    pairs = blocks(filed.where("home"), "base").join(blocks(filed, "query"), "cell").select("base", "query")
    found = stored(pairs.mapInArrow(compare, "row long, links long, root long"), "links")
    groups = connected_components(found.select("row", "root"))
    first = (rows.join(groups, F.col("row") == F.col("node")).groupBy("component")
             .agg(F.min("vec_id").alias("component_id")))
    grouped = groups.join(first, "component").select(F.col("node").alias("row"), "component_id")
    return (rows.select("row", "vec_id").join(found.groupBy("row").agg(F.sum("links").alias("n_links")), "row", "left")
            .join(grouped, "row", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Every vector with its number of near copies and the smallest id among those it reaches."""
    return link_vectors(read_table(spark, source, "embeddings"))
