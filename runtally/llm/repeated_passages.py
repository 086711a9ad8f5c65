"""Removes passages of 13 or more words that an earlier document already has.

Every word starts a suffix of its text. Suffixes that share their first 13 words lie
below one deep node of the corpus's suffix tree, and what they share is a repeat. The
tree is built in parts: suffixes are split by prefixes, as long as it takes to get groups
of similar size, and each sorted group is a subtree, whose neighbours are compared.

Most suffixes share no 13 words with another text and can't lie below a deep node. So
all windows of 13 words are hashed first, and only the suffixes whose hash comes up in
another text too are sorted. The hash only rules suffixes out; words decide the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.llm.shared import read_table, stored

WINDOW = 13
RANGE_BYTES, PART_CHARS = 40_000_000, 8_000_000
"""Text whose window hashes one task compares, and text that is hashed at once."""
LARGE_NODE = 10_000
"""Texts below one node from which it isn't sorted in one task but reduced to its first document."""
NO_ID = -1 << 63
"""What stands for a null id in comparisons."""
SLOT_BITS, PLACE_BITS, WORDS_KNOWN = 28, 16, 500_000


class WordCodes(dict):
    """Hashes of words, computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KNOWN:
            self.clear()
        self[word] = code = xxhash.xxh64_intdigest(word)
        return code


def words_of(text: str | None) -> list[bytes]:
    """The text's words, split at ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def window_hashes(words: list[bytes], codes: WordCodes) -> np.ndarray:
    """A hash for every run of ``WINDOW`` words."""
    if len(words) < WINDOW:
        return np.zeros(0, np.uint64)
    own, n = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words)), len(words) - WINDOW + 1
    out = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        out = (out ^ own[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _slots(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Range and slot of window hashes, as one number."""
    slot = hashes & np.uint64((1 << SLOT_BITS) - 1)
    return ((hashes >> np.uint64(34)) % np.uint64(ranges)) << np.uint64(SLOT_BITS) | slot


def shared_windows(texts: DataFrame, ranges: int, large_node: int = LARGE_NODE) -> DataFrame:
    """``owner``, ``slots``, ``large``: the windows of each text that another text may have too.

    ``texts`` has ``owner`` (a hash of the text) and ``text``. A task sends its windows as
    sorted differences, split into bytes, most of which are zero and compress well.
    """
    def emit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = WordCodes()
        for frame in frames:
            # Every text counts a little, so that no part has more texts than places.
            part = (frame["text"].str.len() + (PART_CHARS >> PLACE_BITS) + 1).cumsum() // PART_CHARS
            for _, some in frame.groupby(part.to_numpy()):
                found = [_slots(window_hashes(words_of(t), codes), ranges) << np.uint64(PLACE_BITS) | np.uint64(i)
                         for i, t in enumerate(some["text"])]
                found = np.unique(np.concatenate(found))
                cuts = np.searchsorted(found, np.arange(ranges + 1, dtype=np.uint64) << np.uint64(SLOT_BITS + PLACE_BITS))
                owners, rows = some["owner"].to_numpy(np.int64).tobytes(), []
                for r, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if a < b:
                        slots = (found[a:b] >> np.uint64(PLACE_BITS) & np.uint64((1 << SLOT_BITS) - 1)).astype("<u4")
                        steps = np.diff(slots, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()
                        rows.append((r, steps, found[a:b].astype("<u2").tobytes(), owners))
                yield pd.DataFrame(rows, columns=["range", "steps", "places", "owners"])

    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        slots, owners = [], []
        for steps, places, known in zip(frame["steps"], frame["places"], frame["owners"]):
            bytes_ = np.frombuffer(steps, np.uint8).reshape(4, -1)
            slots.append(np.cumsum(np.ascontiguousarray(bytes_.T).view("<u4").ravel(), dtype=np.uint32))
            owners.append(np.frombuffer(known, np.int64)[np.frombuffer(places, "<u2")])
        slots, owners = np.concatenate(slots), np.concatenate(owners)
        order = np.argsort(slots, kind="stable")
        slots, owners = slots[order], owners[order]
        first = np.flatnonzero(np.diff(slots, prepend=np.uint32(slots[0] ^ 1)))
        sizes = np.diff(first, append=len(slots))
        shared = np.minimum.reduceat(owners, first) != np.maximum.reduceat(owners, first)
        keep = np.repeat(shared, sizes)
        out = pd.DataFrame({"owner": owners[keep], "large": np.repeat(sizes >= large_node, sizes)[keep],
                            "slot": slots[keep].astype(np.int64) + (int(key[0]) << SLOT_BITS)})
        out = out.drop_duplicates().sort_values(["owner", "large"], kind="stable")
        heads = out[["owner", "large"]].ne(out[["owner", "large"]].shift()).any(axis=1).to_numpy().nonzero()[0]
        parts = np.split(out["slot"].to_numpy(), heads[1:]) if len(out) else []
        return out.iloc[heads][["owner", "large"]].assign(slots=[p.tobytes() for p in parts])

    sent = texts.mapInPandas(emit, "range int, steps binary, places binary, owners binary")
    return sent.groupBy("range").applyInPandas(compare, "owner long, large boolean, slots binary")


def passages(marked: DataFrame, ranges: int) -> DataFrame:
    """The runs of words whose windows are all in the document's ``slots``, large nodes apart."""
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = WordCodes()
        for frame in frames:
            rows = []
            for doc_id, tag, text, large, slots in frame[["doc_id", "tag", "text", "large", "slots"]].itertuples(index=False):
                words = words_of(text)
                own = np.isin(_slots(window_hashes(words, codes), ranges).astype(np.int64), np.frombuffer(b"".join(slots), np.int64))
                edges = np.flatnonzero(np.diff(own, prepend=False, append=False))
                rows += [(doc_id, tag, large, a, b" ".join(words[a:b + WINDOW - 1]).decode("utf-8", "replace"))
                         for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
            out = pd.DataFrame(rows, columns=["doc_id", "tag", "large", "start", "words"])
            yield out.astype({"doc_id": "Int64"})

    return marked.mapInPandas(cut, "doc_id long, tag int, large boolean, start int, words string")


def suffixes(runs: DataFrame) -> DataFrame:
    """A row per window of each run: the suffix that starts there, cut after ``WINDOW`` words."""
    split = runs.select("doc_id", "tag", "start", F.split("words", " ").alias("words"))
    at = split.select("*", F.explode(F.sequence(F.lit(0), F.size("words") - WINDOW)).alias("i"))
    return at.select("doc_id", "tag", (F.col("start") + F.col("i")).alias("at"),
                     F.array_join(F.slice("words", F.col("i") + 1, WINDOW), " ").alias("suffix"))


def _later_in_node(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of a subtree, given as sorted suffixes, those whose deep node has an earlier document.

    The first suffix below a node comes from its earliest document. A node can go on in the next batch.
    """
    node, first = None, None
    for frame in frames:
        if frame.empty:
            continue
        ids = frame["doc_id"].astype("Int64").fillna(NO_ID).to_numpy(np.int64)
        words = frame["suffix"].to_numpy(object)
        heads = np.concatenate([[words[0] != node], words[1:] != words[:-1]])
        firsts = ids[heads] if heads[0] else np.concatenate([[first], ids[heads]])
        earliest = firsts[np.cumsum(heads) - int(heads[0])]
        node, first = words[-1], earliest[-1]
        yield frame.loc[ids > earliest, ["doc_id", "tag", "at"]].astype({"doc_id": "Int64"})


def repeated_windows(runs: DataFrame) -> DataFrame:
    """``doc_id``, ``tag``, ``at``: windows that start in a document with a smaller id too."""
    small = suffixes(runs.where("NOT large"))
    found = (small.repartitionByRange("suffix").sortWithinPartitions("suffix", "doc_id")
             .mapInPandas(_later_in_node, "doc_id long, tag int, at int"))
    large = suffixes(runs.where("large"))
    ids = F.coalesce("doc_id", F.lit(NO_ID))
    nodes = large.groupBy(F.col("suffix").alias("node")).agg(F.min(ids).alias("first"))
    return found.unionAll(large.join(nodes, F.col("suffix") == F.col("node")).where(ids > F.col("first"))
                          .select("doc_id", "tag", "at"))


def without_repeats(docs: DataFrame, range_bytes: int = RANGE_BYTES, large_node: int = LARGE_NODE) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left of the text, joined by spaces.

    A word goes if it is part of 13 words in a row that also start in a document with a
    smaller id; a null id is smaller than all others. Documents with one id don't count as
    earlier than each other. A null text has no words. Other columns are left out.
    """
    digest = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    base = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64(digest).alias("owner"),
                       F.pmod(F.xxhash64(digest), F.lit(2 ** 31)).cast("int").alias("tag"), digest.alias("digest"))
    texts = stored(base.groupBy("digest").agg(F.min(F.struct("doc_id", "owner", "tag")).alias("own"),
                                              F.any_value(F.octet_length("text")).alias("bytes")).select("own.*", "bytes"), "texts")
    ranges = int((texts.agg(F.sum("bytes")).first()[0] or 0) // range_bytes) + 1
    shared = (shared_windows(base.select("owner", "text"), ranges, large_node).groupBy("owner", "large")
              .agg(F.collect_list("slots").alias("slots")))
    wanted = shared.join(texts, "owner").select(F.col("doc_id").alias("id"), F.col("tag").alias("t"), "large", "slots")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("tag") == F.col("t"))
    runs = stored(passages(base.join(wanted, same).select("doc_id", "tag", "text", "large", "slots"), ranges), "passages")
    marks = repeated_windows(runs).groupBy("doc_id", "tag").agg(F.collect_set("at").alias("starts"))
    own = (texts.select("doc_id", "tag").alias("x").join(marks.alias("m"), F.expr("x.doc_id <=> m.doc_id AND x.tag = m.tag"), "left")
           .select(F.col("x.doc_id").alias("id"), F.col("x.tag").alias("t"), F.coalesce("starts", F.array().cast("array<int>")).alias("starts")))

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text, starts in frame[["doc_id", "text", "starts"]].itertuples(index=False):
                words = words_of(text)
                gone = np.zeros(len(words) + WINDOW, np.int32)
                if starts is None:  # a copy of a text that an earlier document has
                    starts = np.arange(len(words) - WINDOW + 1)
                starts = np.asarray(starts, np.int64)
                gone[starts] += 1
                gone[starts + WINDOW] -= 1
                stays = np.cumsum(gone)[:len(words)] == 0
                kept = b" ".join(w for w, s in zip(words, stays.tolist()) if s) if len(starts) else b" ".join(words)
                rows.append((doc_id, len(words), int(len(words) - stays.sum()), kept.decode("utf-8", "replace")))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept"]).astype({"doc_id": "Int64"})

    return (base.select("doc_id", "tag", "text").join(own, same, "left").select("doc_id", "text", "starts")
            .mapInPandas(remove, "doc_id long, n_words long, n_removed long, kept string"))


def remove_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """How many words of every document repeat earlier documents, and a hash of the words that stay."""
    return (without_repeats(read_table(spark, source, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))
