"""What each quality filter removes, alone and after others, for every order of the filters.

Whether a document passes a filter doesn't depend on the other filters, so documents
that fail the same ones are counted together: one cell per part of the corpus and set
of failed filters. The cells of a part are then enough for every order. A Gray-code
walk visits all subsets of the filters and switches one filter at a time. Each cell
counts the active filters that it fails; when that number leaves or reaches zero, the
cell's documents leave or join the survivors. A step of an order is the difference of
two of the stored survivor counts.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.llm.shared import let, read_table, stored

FILTERS = {"A": "under 50 words", "B": "under 65 percent distinct words", "C": "over 5 percent capitals",
           "D": "holds one of #$%&*|", "E": "copy of an earlier text"}
"""The filters by letter. All but the last can be judged from the text alone."""
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: Column) -> Column:
    """The filters A to D that a text fails, as bits from the lowest on. A null text is an empty one."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    short_or_repetitive = let(words, lambda w: (F.size(w) < 50).cast("int") + 2 * (
        100 * F.size(F.array_distinct(w)) < 65 * F.size(w)).cast("int"))
    return (short_or_repetitive + 4 * (100 * capitals > 5 * F.length(text)).cast("int")
            + 8 * text.rlike("[#$%&*|]").cast("int"))


def failure_cells(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """``part``, ``failed``, ``documents``, ``good``, ``toxic``: document counts per set of failed filters.

    Of the documents with one text, the smallest ``doc_id`` is the original (null before all
    others, one of repeated ids), wherever it lies; the others are copies. All documents are
    first counted as copies; then each text's original is moved to the cell without that
    failure. So no copies ever meet in one task: their smallest id is found by partial aggregates.
    """
    marks = labels.groupBy("doc_id").agg(*[F.max(F.coalesce(c, F.lit(0)) == 1).cast("long").alias(n)
                                           for c, n in (("quality", "good"), ("toxic", "toxic"))])
    judged = docs.select(
        "doc_id", F.coalesce(part, F.lit("")).alias("part"), text_failures(F.col("text")).alias("failed"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")).join(marks, "doc_id", "left")
    judged = stored(judged.fillna(0, ["good", "toxic"]), "judged")
    copy = 1 << (len(FILTERS) - 1)
    originals = (judged.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "failed", "good", "toxic")).alias("first"))
                 .select("first.*"))
    one = F.lit(1).cast("long")
    moved = [originals.select("part", (F.col("failed") + bit).alias("failed"), (one * sign).alias("documents"),
                              (F.col("good") * sign).alias("good"), (F.col("toxic") * sign).alias("toxic"))
             for bit, sign in ((0, 1), (copy, -1))]
    copies = judged.select("part", (F.col("failed") + copy).alias("failed"), one.alias("documents"), "good", "toxic")
    return (copies.unionAll(moved[0]).unionAll(moved[1]).groupBy("part", "failed")
            .agg(*[F.sum(c).alias(c) for c in ("documents", "good", "toxic")]))


def survivors(cells: np.ndarray) -> np.ndarray:
    """What every subset of filters keeps, given the counts per set of failed filters (both as bits)."""
    sets = np.arange(len(cells))
    failing, left, active = np.zeros(len(cells), int), cells.sum(axis=0), 0
    states = np.zeros_like(cells)
    states[0] = left
    for step in range(1, len(cells)):
        toggled = step & -step  # the one bit in which this Gray code differs from the last
        hit = (sets & toggled) > 0
        if active & toggled:
            failing[hit] -= 1
            left = left + cells[hit & (failing == 0)].sum(axis=0)
        else:
            left = left - cells[hit & (failing == 0)].sum(axis=0)
            failing[hit] += 1
        active ^= toggled
        states[active] = left
    return states


def steps_of_all_orders(cells: np.ndarray, letters: str) -> pd.DataFrame:
    """One row per order and step, from counts of documents, good and toxic ones per set of failed filters."""
    states, sets = survivors(cells), np.arange(len(cells))
    rows = []
    for order in permutations(range(len(letters))):
        before = 0
        for step, f in enumerate(order, 1):
            lost = states[before] - states[before | 1 << f]
            before |= 1 << f
            failed = int(cells[(sets >> f & 1) > 0, 0].sum())
            rows.append(("".join(letters[i] for i in order), step, int(states[before, 0]), int(lost[0]),
                         failed - int(lost[0]), int(cells[1 << f, 0]), int(lost[1]), int(lost[2]), f))
    frame = pd.DataFrame(rows, columns=["filter_order", "step", *COUNTS[:-1], "filter"])
    frame["shapley"] = frame.groupby("filter")["removed"].transform("sum")
    return frame.drop(columns="filter")


def audit_orders(cells: DataFrame, letters: str = "".join(FILTERS)) -> DataFrame:
    """Every part's rows for all orders of the filters; none for an empty corpus.

    Each group that a task gets has at most one row per set of failed filters.
    """
    def walk(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((1 << len(letters), 3), np.int64)
        counts[frame["failed"]] = frame[["documents", "good", "toxic"]]
        found = steps_of_all_orders(counts, letters)
        found.insert(0, "part", key[0])
        return found

    schema = f"part string, filter_order string, step int, {', '.join(f'{c} long' for c in COUNTS)}"
    return cells.groupBy("part").applyInPandas(walk, schema)


def filter_interactions(spark: SparkSession, source: str) -> DataFrame:
    """What each of the five filters removes at each step of all 120 orders, per source."""
    return audit_orders(failure_cells(read_table(spark, source, "documents"), read_table(spark, source, "labels")))
