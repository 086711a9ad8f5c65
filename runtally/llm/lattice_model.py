"""Log-probability of texts from every way to split their words into known subword pieces.

The pieces come from an existing vocabulary; none is added. A word's probability sums over
all of its splits, by forward recursion in log space, and a text's is the product of its
words' and of an end. A piece's weight is how often the training texts are expected to use
it: at first as the vocabulary itself splits their words, then over all splits, each
by its probability.

A smoothed word model is computed beside it for comparison. Figures of the most frequent
words travel to the tasks; those of all others are joined, so the vocabulary of
the corpus may grow without bound.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from math import exp, inf, log, log1p

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from runtally.llm.shared import read_table, stored

FREQUENT = 100_000
"""Words whose counts are sent to every task."""
HELD = 300_000
"""Words a task counts in memory before it passes them on."""
SMOOTHING = 0.1
PASSES = 1
"""How often piece weights are fitted again to all splits of the training words; each pass reads all distinct words."""
LN10 = log(10)
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


class Lattice:
    """Log-probabilities of pieces and of a text's end; characters that no piece covers are written in bytes."""

    def __init__(self, weights: dict[str, float], ends: float = 1.0):
        total = sum(weights.values()) + ends
        logs = {piece: log(w / total) for piece, w in weights.items()}
        self.end = log(ends / total)
        self.bytes = [logs.get(f"<0x{b:02X}>", -log(256 * total)) for b in range(256)]
        self.pieces = {p: v for p, v in logs.items() if not _BYTE.fullmatch(p)}
        self.letters = {p for p in self.pieces if len(p) == 1}
        self.finder = ahocorasick.Automaton()
        for piece, chance in self.pieces.items():
            self.finder.add_word(piece, (len(piece), chance))
        self.finder.make_automaton()

    def _steps(self, text: str) -> Iterable[tuple[int, tuple[int, float]]]:
        """All pieces in a text: the last character's place, then length and log-probability, in order of places."""
        if self.letters.issuperset(text):
            return self.finder.iter(text)
        spelt = [(j, (1, sum([self.bytes[b] for b in c.encode()]))) for j, c in enumerate(text) if c not in self.letters]
        return sorted([*self.finder.iter(text), *spelt])

    @staticmethod
    def _forward(length: int, steps: Iterable[tuple[int, tuple[int, float]]]) -> list[float]:
        """Natural logs of the summed probability of all splits of each beginning of a text."""
        forward = [0.0] + [-inf] * length
        for last, (size, chance) in steps:
            way, known = forward[last + 1 - size] + chance, forward[last + 1]
            if known == -inf:
                forward[last + 1] = way
            else:
                forward[last + 1] = max(way, known) + log1p(exp(-abs(way - known)))
        return forward

    def score(self, word: bytes) -> float:
        """Natural log of the summed probability of all splits of a word."""
        text = " " + word.decode("utf-8", "replace")
        return self._forward(len(text), self._steps(text))[-1]

    def expected_uses(self, word: bytes) -> Iterator[tuple[str, float]]:
        """The pieces of all splits of a word, each with the probability that a split uses it there."""
        text = " " + word.decode("utf-8", "replace")
        steps = list(self._steps(text))
        forward = self._forward(len(text), steps)
        reached = [0.0] * len(text) + [1.0]
        for last, (size, chance) in reversed(steps):
            first = last + 1 - size
            share = reached[last + 1] * exp(forward[first] + chance - forward[last + 1])
            reached[first] += share
            piece = text[first:last + 1]
            if piece in self.pieces:
                yield piece, share
            else:
                yield from ((f"<0x{b:02X}>", share) for b in piece.encode())


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower().split()


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (binary), ``count`` over all of ``docs``; counts are combined in each task before the shuffle."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for frame in frames:
            for text in frame["text"]:
                seen.update(tokens(text))
                if len(seen) > HELD:
                    yield pd.DataFrame(seen.items(), columns=["word", "count"])
                    seen.clear()
        yield pd.DataFrame(seen.items(), columns=["word", "count"])

    return (docs.select("text").mapInPandas(count, "word binary, count long")
            .groupBy("word").agg(F.sum("count").alias("count")))


def _expected_uses(words: DataFrame, lattice: Lattice) -> dict[str, float]:
    """How often ``words`` are expected to use each piece."""
    def expect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses: Counter = Counter()
        for frame in frames:
            for word, count in zip(frame["word"], frame["count"]):
                for piece, share in lattice.expected_uses(word):
                    uses[piece] += count * share
        yield pd.DataFrame(uses.items(), columns=["piece", "uses"])

    used = words.mapInPandas(expect, "piece string, uses double").groupBy("piece").agg(F.sum("uses").alias("uses"))
    return {r.piece: r.uses for r in used.collect()}  # no more than the vocabulary


def _own_splits(words: DataFrame, vocabulary: bytes) -> dict[int, float]:
    """How often ``words`` use each piece id if the sentencepiece model ``vocabulary`` splits them."""
    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = SentencePieceProcessor(model_proto=vocabulary)
        uses = np.zeros(model.get_piece_size())
        for frame in frames:
            texts = [bytes(w).decode("utf-8", "replace") for w in frame["word"]]
            for ids, count in zip(model.encode(texts, num_threads=1), frame["count"]):
                np.add.at(uses, ids, count)
        yield pd.DataFrame({"piece": np.flatnonzero(uses), "uses": uses[uses > 0]})

    used = words.mapInPandas(split, "piece int, uses double").groupBy("piece").agg(F.sum("uses").alias("uses"))
    return {r.piece: r.uses for r in used.collect()}  # no more than the vocabulary


def train_lattice(words: DataFrame, texts: int, vocabulary: bytes, passes: int = PASSES) -> Lattice:
    """Piece weights from all training ``words`` with their counts, and an end for each of ``texts`` texts."""
    model = SentencePieceProcessor(model_proto=vocabulary)
    pieces = {i: model.id_to_piece(i).replace("▁", " ") for i in range(model.get_piece_size())
              if not model.is_control(i) and not model.is_unknown(i)}
    found = _own_splits(words, vocabulary)
    uses = {piece: found.get(i, 0.0) for i, piece in pieces.items()}
    for left in range(passes, -1, -1):
        lattice = Lattice({piece: uses.get(piece, 0.0) + SMOOTHING for piece in pieces.values()}, texts + SMOOTHING)
        if left:
            uses = _expected_uses(words, lattice)
    return lattice


def score_texts(docs: DataFrame, train: DataFrame, vocabulary: bytes, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` for each row of ``docs``.

    Tokens are a text's words and one end. ``base_score`` is the log10 probability under
    smoothed word counts of ``train``, ``score`` that under the piece lattice. Null texts
    are empty. Without training texts every word is unknown and all pieces weigh the same.
    """
    spark = docs.sparkSession
    counted = stored(count_words(train), "words")
    texts = train.count()
    total, distinct = counted.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total, distinct = total + texts, distinct + (texts > 0)
    norm = total + SMOOTHING * (distinct + 1)
    lattice = train_lattice(counted, texts, vocabulary)

    @F.pandas_udf("double")
    def by_pieces(words: pd.Series) -> pd.Series:
        return words.map(lattice.score)

    def both(words: DataFrame) -> DataFrame:
        """Natural logs of a word's probability: ``base`` and ``likely``."""
        return words.select("word", "count", F.ln((F.col("count") + SMOOTHING) / norm).alias("base"),
                            by_pieces("word").alias("likely"))

    words = stored(both(counted), "word-scores")
    top = words.orderBy(F.desc("count"), "word").limit(frequent).toArrow().to_pydict()
    sent = spark.sparkContext.broadcast(dict(zip(top["word"], zip(top["base"], top["likely"]))))
    base_end = log((texts + SMOOTHING) / norm)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            sizes, seen, bases, likely, rare, uses, ends = [], [], [], [], [], [], [0]
            for text in batch["text"]:
                own = Counter(tokens(text.as_py()))
                n_seen, sum_base, sum_likely = 0, base_end, lattice.end
                for word, n in own.items():
                    if figures := known.get(word):
                        n_seen += n
                        sum_base += n * figures[0]
                        sum_likely += n * figures[1]
                    else:
                        rare.append(word)
                        uses.append(n)
                sizes.append(own.total())
                seen.append(n_seen)
                bases.append(sum_base)
                likely.append(sum_likely)
                ends.append(len(rare))
            items = pa.StructArray.from_arrays([pa.array(rare, pa.binary()), pa.array(uses, pa.int64())], ["word", "n"])
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "words": pa.array(sizes, pa.int64()), "seen": pa.array(seen, pa.int64()),
                "base": pa.array(bases, pa.float64()), "likely": pa.array(likely, pa.float64()),
                "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)})

    parts = docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, words long, seen long, base double, likely double, rare array<struct<word: binary, n: long>>")
    parts = stored(parts.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = parts.select("row", F.inline("rare"))
    new = both(rare.join(words, "word", "left_anti").select("word").distinct().withColumn("count", F.lit(0).cast("long")))
    more = (rare.join(words.unionAll(new), "word").groupBy("row")
            .agg(F.sum(F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("more"),
                 F.sum(F.col("n") * F.col("base")).alias("more_base"),
                 F.sum(F.col("n") * F.col("likely")).alias("more_likely")))
    return parts.drop("rare").join(more, "row", "left").select(
        "doc_id", (F.col("words") + 1).alias("n_tokens"),
        (F.col("seen") + F.coalesce("more", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        ((F.col("base") + F.coalesce("more_base", F.lit(0.0))) / LN10).alias("base_score"),
        ((F.col("likely") + F.coalesce("more_likely", F.lit(0.0))) / LN10).alias("score"))


def text_scores(spark: SparkSession, source: str, vocabulary: str | None = None) -> DataFrame:
    """Log10 probabilities of all documents; those whose id's checksum ends in 0 are held out of training.

    ``vocabulary`` is a sentencepiece model file; by default one in the folder TOKENIZER_DIR.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        scored = score_texts(docs, docs.where(~held_out), file.read())
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")
