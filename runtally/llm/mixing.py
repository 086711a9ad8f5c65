"""Mix sources to target weights: whole copies first, then Pareto order sampling.

A source whose target is ``r`` times its size gives every document ``floor(r)``
certain copies. The rest of the target is filled by one more copy of some documents.
How likely a document is to get it depends on its own ``chance``: texts that repeat
few words are taken more often. Each draws a random number ``u``, and they are taken in
the order of the random odds ``u / (1 - u)`` over the odds of their inclusion, until the
source's words are reached. The cut in that order is found from sums over a thousand ranges, then over a
thousand ranges of the one that holds it, so no source is ever sorted or gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runtally.llm.shared import let, read_table, stored

WEIGHTS = (5.0, 2.0, 1.0)
SHARE, MOST = 1.5, 2.0
LEAST_CHANCE = 0.1
RANGES = 1000


def measured(docs: DataFrame, seed: int = 42) -> DataFrame:
    """``docs`` with ``size``, the words of ``text`` (null: 0), ``chance`` and ``u``, its random number in (0, 1).

    ``chance`` is the share of distinct words among the text's words, ``LEAST_CHANCE`` at least. ``u`` follows from the id and the text, so a rerun draws the same documents.
    """
    u = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    words = F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    counts = let(words, lambda w: F.struct(F.size(w).cast("long").alias("size"), F.size(F.array_distinct(w)).alias("distinct")))
    chance = F.greatest(F.coalesce(F.try_divide("counted.distinct", "counted.size"), F.lit(1.0)), F.lit(LEAST_CHANCE))
    out = docs.drop("size", "chance", "u").select(F.struct("*").alias("row"), counts.alias("counted"), u.alias("u"))
    return out.select("row.*", "counted.size", chance.alias("chance"), "u")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """``source``, ``source_size``, ``target`` for each source of ``sizes`` (``source``, ``size``).

    Sources take the weights in turn, by code point, null last. Together the targets are ``share``
    times all words; none exceeds ``most`` times its source, and what a full source can't
    take goes to the others by weight.
    """
    found = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                   .orderBy(F.col("source").asc_nulls_last())
                   .withColumn("at", F.monotonically_increasing_id()), "sources")
    piece = F.shiftright("at", 33)
    pieces = found.groupBy(piece.alias("piece")).agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    order = F.col("at") - F.shiftleft(piece, 33) + F.col("before")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = stored(found.join(pieces.select("piece", before.alias("before")), piece == F.col("piece"))
                    .select("source", "source_size", (F.col("source_size") * most).alias("cap"),
                            F.get(cycle, F.pmod(order, F.lit(len(weights))).cast("int")).alias("weight")), "weights")
    level, full = 0.0, None
    while True:  # each turn fills at least one more source
        open_ = F.col("cap") > F.col("weight") * level
        now = ranked.agg(F.sum("source_size") * share, F.sum(F.when(~open_, F.col("cap")).otherwise(0.0)),
                         F.sum(F.when(open_, F.col("weight")).otherwise(0.0)), F.count_if(~open_)).first()
        if now[3] == full or not now[2]:
            break
        full, level = now[3], (now[0] - now[1]) / now[2]
    return ranked.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def _crossing(docs: DataFrame, digit: Column, start: Column) -> DataFrame:
    """Per source, the range ``digit`` in which the running words pass ``rest``, and the words before and after it."""
    ranges = docs.groupBy("source", digit.alias("digit")).agg(
        F.sum("size").alias("words"), F.max("rest").alias("rest"), F.max(start).alias("start"))
    upto = F.col("start") + F.sum("words").over(Window.partitionBy("source").orderBy("digit"))
    return (ranges.select("source", "digit", "rest", upto.alias("upto"), (upto - F.col("words")).alias("before"))
            .where((F.col("before") <= F.col("rest")) & (F.col("upto") > F.col("rest"))))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST,
        chance: str = "chance") -> DataFrame:
    """``docs`` with ``source_size``, ``target`` (doubles of words) and ``copies``, how often the mix takes a document.

    ``docs`` comes from ``measured`` and is read several times, so it should be a stored
    table. The column ``chance`` (positive) says how likely a document is to be sampled,
    compared with the others of its source. A source ends within about one document of its target. Documents
    without words count nothing towards it. Equal rows share one draw.
    """
    wanted = source_targets(docs.select("source", "size"), weights, share, most)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(ratio + 1e-9)
    plan = wanted.select(F.col("source").alias("of"), "source_size", "target", whole.alias("whole"),
                         F.greatest(ratio - whole, F.lit(0.0)).alias("part"))
    usual = docs.groupBy(F.col("source").alias("from")).agg(
        F.try_divide(F.sum(F.col(chance) * F.col("size")), F.sum("size")).alias("usual"))
    plan = plan.join(usual, F.col("of").eqNullSafe(F.col("from"))).drop("from")
    plan = stored(plan.withColumn("rest", F.col("part") * F.col("source_size")), "quotas")
    included = F.least(F.col("part") * F.coalesce(F.col(chance) / F.col("usual"), F.lit(1.0)), F.lit(0.999999))
    odds = F.col("u") / (1 - F.col("u")) * (1 - included)
    place = F.when(included > 0, F.floor(odds / (odds + included) * RANGES * RANGES)).otherwise(RANGES * RANGES)
    ranked = docs.join(plan, docs["source"].eqNullSafe(plan["of"])).drop("of").withColumn("place", place)

    slim = ranked.where("rest > 0").select("source", "size", "rest", "place")
    coarse = stored(_crossing(slim, F.floor(F.col("place") / RANGES), F.lit(0.0)), "cuts")
    at = coarse.select(F.col("source").alias("of"), F.col("digit").alias("coarse"), F.col("before").alias("start"))
    within = slim.join(at, slim["source"].eqNullSafe(at["of"]) & (F.floor(F.col("place") / RANGES) == F.col("coarse")))
    fine = _crossing(within, F.col("place"), F.col("start"))
    nearer = (F.col("upto") - F.col("rest") < F.col("rest") - F.col("before")).cast("int")
    cuts = stored(fine.select(F.col("source").alias("of"), (F.col("digit") + nearer).alias("cut")), "cuts")
    extra = F.coalesce(F.col("place") < F.col("cut"), F.lit(False)).cast("int")
    return (ranked.join(cuts, ranked["source"].eqNullSafe(cuts["of"]), "left")
            .withColumn("copies", (F.col("whole") + extra).cast("int"))
            .drop("of", "whole", "part", "rest", "place", "cut", "usual"))


def repeat_by_mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    kept = stored(measured(docs.select(F.struct("*").alias("row"), "doc_id", "text", "source"))
                  .drop("doc_id", "text"), "measured")
    return (mix(kept, **options).where("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))


def mix_documents(spark: SparkSession, source: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    sizes = measured(read_table(spark, source, "documents").select("doc_id", "text", "source")).drop("text")
    return mix(stored(sizes, "measured")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
