"""Benchmark passages in training text: find them by word windows, then drop spans or documents.

The benchmark's windows of ten words form a hash set. Every document computes the
hashes of its own windows inside its row; only those in the set become rows, and a
join on the words themselves confirms them. For a large benchmark the set is a
broadcast table of hashes that the windows are looked up in where the text is read,
so again only hits are shuffled. Only built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.llm.shared import let, lower_ascii, read_table, stored

WINDOW = 10
SET_LIMIT = 100_000
"""Most windows whose hashes are sent with the plan; each takes 8 bytes."""
BROADCAST_LIMIT = 5_000_000
"""Most windows whose hashes are broadcast as a table, about 150 MB; beyond it Spark picks the join."""
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased; none for null."""
    return F.filter(F.split(F.coalesce(lower_ascii(text), F.lit("")), GAPS), lambda w: w != "")


def _hash(hashes: Column, at: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(hashes, at + k) for k in range(length)])


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``hash``, ``length``, ``words``, ``items``: each distinct window with the ids of its items.

    An item of fewer words than a window is one window; one without words has none.
    """
    texts = items.select("item_id", words(F.col("text")).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("all") - window, F.lit(0)))
    return (texts.select("item_id", "all", F.explode(starts).alias("at"))
            .select("item_id", F.slice("all", F.col("at") + 1, window).alias("words"))
            .groupBy("words").agg(F.collect_set("item_id").alias("items"))
            .select(F.xxhash64(F.transform("words", lambda w: F.xxhash64(w))).alias("hash"),
                    F.size("words").alias("length"), "words", "items"))


def _windows_of(tokens: Column, lengths: list[int], wanted: list[int] | None) -> Column:
    """``at``, ``hash``, ``words`` of the windows of the given lengths whose hash is wanted (None: all)."""
    def of_length(hashes: Column, length: int) -> Column:
        starts = F.when(F.size(hashes) >= length, F.sequence(F.lit(0), F.size(hashes) - length))
        marked = F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.struct(
            i.alias("at"), F.lit(length).alias("length"), _hash(hashes, i, length).alias("hash")))
        return marked if wanted is None else F.filter(marked, lambda m: m["hash"].isin(wanted))

    def found(hashes: Column) -> Column:
        return F.concat(*[of_length(hashes, length) for length in lengths])

    return let(tokens, lambda t: F.struct(
        F.size(t).alias("n_words"),
        F.transform(let(F.transform(t, lambda w: F.xxhash64(w)), found), lambda m: F.struct(
            m["at"].alias("at"), m["hash"].alias("hash"),
            F.slice(t, m["at"] + 1, m["length"]).alias("words"))).alias("hits")))


def overlaps(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, set_limit: int = SET_LIMIT,
             broadcast_limit: int = BROADCAST_LIMIT) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_words``, ``hit_words``, ``items`` for each row of ``docs``.

    ``hit_words`` are the positions, from 0, of the words inside any occurrence of a
    window; ``items`` the ids of the items whose windows occur. Repeated rows are
    returned as often as they come; null texts have no words. An item without an id
    still marks words. ``text_key`` is a hash of the text.
    """
    windows = stored(benchmark_windows(benchmark, window), "benchmark-windows")
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect()) or [window]  # 1 to ``window``
    size = windows.count()
    wanted = [r[0] for r in windows.select("hash").distinct().collect()] if size <= set_limit else None
    found = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_key"),
                        _windows_of(words(F.col("text")), lengths, wanted).alias("own"))
    hits = found.select("row", "doc_id", "text_key", "own.n_words", F.posexplode_outer("own.hits").alias("nth", "hit"))
    if wanted is None:
        listed = windows.select(F.col("hash").alias("listed")).distinct()
        hits = (hits.join(F.broadcast(listed) if size <= broadcast_limit else listed, F.col("hit.hash") == F.col("listed"), "left")
                .where("listed is not null or nth is null or nth = 0"))  # the first keeps a text without hits
    known = windows.select("hash", F.col("words").alias("known"), "items")
    checked = hits.join(known if wanted is None else F.broadcast(known),
                        (F.col("hit.hash") == F.col("hash")) & (F.col("hit.words") == F.col("known")), "left")
    covered = F.when(F.col("known").isNotNull(),
                     F.sequence(F.col("hit.at"), F.col("hit.at") + F.size("known") - 1))
    return (checked.groupBy("row", "doc_id", "text_key", "n_words")
            .agg(F.array_distinct(F.flatten(F.collect_list(covered))).alias("hit_words"),
                 F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")).drop("row"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold any window of the benchmark."""
    hit = (overlaps(docs, benchmark, window).where(F.size("hit_words") > 0)
           .select(F.col("doc_id").alias("hit_id"), "text_key").distinct())
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["hit_id"])
                     & (F.xxhash64(docs["text"]) == hit["text_key"]), "left_anti")


def cut_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the benchmark's words, and the gap after each, cut out of ``text``."""
    hit = (overlaps(docs, benchmark, window).where(F.size("hit_words") > 0)
           .select(F.col("doc_id").alias("hit_id"), "text_key", "hit_words").dropDuplicates(["hit_id", "text_key"]))
    texts = docs.select(F.struct("*").alias("row"), "doc_id", "text")  # other columns may have any name
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    pieces = F.struct(F.regexp_extract_all("text", F.lit(word), F.lit(0)).alias("words"),
                      F.split("text", word).alias("gaps"))
    rest = let(pieces, lambda p: F.concat(F.get(p["gaps"], F.lit(0)), F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(p["words"]) - 1), F.col("hit_words")),
        lambda i: F.concat(F.get(p["words"], i), F.get(p["gaps"], i + 1))), "")))
    return (texts.join(hit, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.xxhash64("text") == F.col("text_key")), "left")
            .select(*[F.when(F.col("hit_words").isNull(), F.col("text")).otherwise(rest).alias(c)
                      if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]))


def contamination_report(spark: SparkSession, source: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and a digest of the items found."""
    found = overlaps(read_table(spark, source, "documents"), read_table(spark, source, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", F.col("n_words").cast("long"), F.size("hit_words").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
                        (F.size("hit_words") > 0).alias("contaminated"))
