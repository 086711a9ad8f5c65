"""A manifest of a corpus as a Merkle tree, with a proof for every document.

Each source's documents, in the order of their ids, are the leaves of a tree in which
every three neighbours have one parent, the hash of their hashes. The roots of the
sources, in order of the source names, are the leaves of a last tree, whose root stands
for the corpus. All inner nodes are rows that name their parent. A recursive query
climbs from every document to the root: on each level it finds the node above, returns
the neighbours' hashes there (the proof) and folds the document's own hash into it.
A document that was changed doesn't reach the root hash.

Only few documents share a node of the lower levels, so they are climbed by joins on it.
The ways from the nodes near the root are the same for all documents below: a second
recursive query climbs each once, and they are broadcast and folded into every document.
"""

from __future__ import annotations

import hashlib
import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runtally.llm.shared import read_table, stored

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT, SPAN = 3, 6
"""Children of a node, and levels that one task builds at once over neighbouring nodes."""
TOP_NODES = 10_000
"""Most nodes near the root whose ways are broadcast, of about 150 bytes a level."""
SOURCE_LEVELS = 64
"""The level number at which the tree over the sources starts; a source's own tree stays below."""
LEVEL = 1 << 56
"""A node's number is its level times this, plus its place among the level's nodes."""

CLIMB = """
WITH RECURSIVE climb AS (
  SELECT at, depth, node, place, folded, siblings, subroot FROM {start}
  UNION ALL
  SELECT c.at, c.depth + 1, n.parent, n.place,
    unhex(sha2(lower(hex(concat(substring(n.children, 1, 32 * c.place), c.folded,
                                substring(n.children, 32 * c.place + 33)))), 256)),
    concat(substring(n.children, 1, 32 * c.place), substring(n.children, 32 * c.place + 33)), n.subroot
  FROM climb c JOIN {nodes} n ON c.node = n.node)
SELECT * FROM climb WHERE siblings IS NOT NULL"""

WAYS = """
WITH RECURSIVE way AS (
  SELECT node AS start, 0 AS depth, CAST(NULL AS INT) AS below, children, parent, place, subroot FROM {nodes}
  UNION ALL
  SELECT w.start, w.depth + 1, w.place, n.children, n.parent, n.place, n.subroot
  FROM way w JOIN {nodes} n ON w.parent = n.node)
SELECT start, array_sort(collect_list(struct(depth, below, children))) AS way, max(subroot) AS way_subroot
FROM way GROUP BY start"""


def leaf_digest(columns: dict[str, Column]) -> Column:
    """SHA-256 over the columns: ``-`` for a null, else the value's UTF-8 length, a colon and the value."""
    texts = [c.cast("string") for c in columns.values()]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                                     for t in texts]), 256))


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``at``, their place from 0 on in the given order, and ``range``, the task that sorted them."""
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = stored(ranged.withColumn("seen", F.monotonically_increasing_id()), "ranged")
    ranged = ranged.withColumn("range", F.shiftright("seen", 33))
    sizes = ranged.groupBy("range").count()  # one row per partition
    before = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    return (ranged.join(F.broadcast(sizes.select("range", before.alias("before"))), "range")
            .withColumn("at", F.col("before") + F.col("seen").bitwiseAND((1 << 33) - 1)).drop("seen", "before"))


def _grown(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
    """The next levels over at most ``FANOUT ** SPAN`` neighbouring nodes of one tree."""
    frame = frame.sort_values("place")
    tree, level, count, first = (int(frame[c].iloc[0]) for c in ("tree", "level", "count", "place"))
    digests, rows = frame["digest"].tolist(), []
    for _ in range(SPAN):
        if count == 1:
            break
        runs = [b"".join(digests[i:i + FANOUT]) for i in range(0, len(digests), FANOUT)]
        digests = [hashlib.sha256(run.hex().encode()).digest() for run in runs]
        level, count, first = level + 1, -(-count // FANOUT), first // FANOUT
        rows += [(tree, level, count, first + i, run, digest) for i, (run, digest) in enumerate(zip(runs, digests))]
    return pd.DataFrame(rows, columns=["tree", "level", "count", "place", "children", "digest"])


def inner_nodes(leaves: DataFrame, level: int = 0) -> DataFrame:
    """All nodes above the leaves of one or more trees.

    ``leaves`` has ``tree``, ``count`` (the tree's leaves), ``place`` (from 0 on) and ``digest``.
    ``children`` holds the hashes below a node, in order.
    """
    schema = "tree long, level int, count long, place long, children binary, digest binary"
    top = leaves.agg(F.max("count")).first()[0] or 1
    now, built = leaves.withColumn("level", F.lit(level)), []
    for _ in range(math.ceil(math.log(top, FANOUT) / SPAN + 1e-9)):
        run = F.floor(F.col("place") / FANOUT ** SPAN)
        nodes = stored(now.where("count > 1").select("tree", "level", "count", "place", "digest")
                       .groupBy("tree", run).applyInPandas(_grown, schema), "nodes")
        built.append(nodes)
        level += SPAN
        now = nodes.where(F.col("level") == level)
    out = leaves.sparkSession.createDataFrame([], schema)
    for nodes in built:
        out = out.unionAll(nodes)
    return out


def _linked(rows: DataFrame, above: DataFrame) -> DataFrame:
    """``rows`` with ``parent`` and the place below it; a tree's root links to where ``above`` puts the tree."""
    root = F.col("count") == 1
    up = (F.col("level") + 1) * F.lit(LEVEL) + F.col("tree") + F.floor(F.col("place") / FANOUT)
    links = above.select(F.col("tree").alias("own"), "up", "up_place")
    return (rows.join(links, root & (F.col("tree") == F.col("own")), "left")
            .withColumns({"parent": F.when(root, F.col("up")).otherwise(up),
                          "below": F.when(root, F.col("up_place")).otherwise(F.col("place") % FANOUT).cast("int"),
                          "subroot": F.when(root & (F.col("level") < SOURCE_LEVELS), F.col("digest"))})
            .drop("own", "up", "up_place"))


def recursive(query: str, **tables: DataFrame) -> DataFrame:
    """The stored result of a recursive query, whose rows grow with the documents."""
    spark, limit = next(iter(tables.values())).sparkSession, "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        return stored(spark.sql(query, **tables), "climb")
    finally:
        spark.conf.set(limit, before)


def _around(children: Column, place: Column) -> tuple[Column, Column]:
    """The hashes before and after the one at ``place``."""
    return children.substr(F.lit(1), 32 * place), children.substr(32 * place + 33, F.lit(32 * FANOUT))


def prove_documents(docs: DataFrame, received: Column, top_nodes: int = TOP_NODES) -> DataFrame:
    """Every document's leaf, source root, corpus root and proof, and the root that ``received`` leads to.

    ``received`` is the text as it was received; ``docs`` has the text of the manifest. Hashes
    are lowercase hex. Rows with one id are leaves of their own, in the order of their hashes;
    null ids and sources come first. Other columns are ignored; an empty table gives no rows.
    """
    columns = {c: F.col(c) for c in COLUMNS}
    hashed = stored(docs.select("source", "doc_id", leaf_digest(columns).alias("digest"),
                                leaf_digest(columns | {"text": received}).alias("received")), "hashed")
    leaves = stored(numbered(hashed, "source", "doc_id", "digest", "received"), "leaves")
    runs = leaves.groupBy("range", "source").agg(F.min("at").alias("low"), F.count("*").alias("n"))
    trees = runs.groupBy("source").agg(F.min("low").alias("tree"), F.sum("n").alias("count"))
    own = runs.alias("r").join(trees.alias("t"), F.expr("r.source <=> t.source")).select("r.range", "r.source", "tree", "count")
    leaves = stored(leaves.alias("l").join(own.alias("o"), F.expr("l.range = o.range AND l.source <=> o.source"))
                    .select("at", "doc_id", "received", "digest", "tree", "count", (F.col("at") - F.col("tree")).alias("place")),
                    "leaves")
    nodes = inner_nodes(leaves)
    subroots = leaves.select("tree", "count", "digest").unionAll(nodes.select("tree", "count", "digest")).where("count = 1")
    subroots = stored(numbered(subroots.select(F.col("tree").alias("own"), "digest"), "own"), "subroots")
    sources = subroots.count()
    forest = subroots.select("own", F.lit(0).cast("long").alias("tree"), F.lit(sources).cast("long").alias("count"),
                             F.col("at").alias("place"), "digest")
    top = inner_nodes(forest, SOURCE_LEVELS)
    root = (top if sources > 1 else subroots.withColumn("count", F.lit(1))).where("count = 1").first()
    if root is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, leaf string, subroot string, root string, "
                                                     "proof_sha256 string, folded_root string, verified boolean")
    place = F.col("place")
    above = forest.select(F.col("own").alias("tree"), (place % FANOUT).alias("up_place"), F.when(
        F.col("count") > 1, F.lit((SOURCE_LEVELS + 1) * LEVEL) + F.floor(place / FANOUT)).alias("up"))
    none = above.limit(0)
    linked = _linked(nodes, above).unionByName(_linked(top, none)).select(
        (F.col("level") * F.lit(LEVEL) + F.col("tree") + place).alias("node"), "level", "parent",
        F.col("below").alias("place"), "children", "subroot")
    linked = stored(linked, "tree")
    start = stored(_linked(leaves.withColumn("level", F.lit(0)), above).select(
        "at", F.lit(0).alias("depth"), F.col("parent").alias("node"), F.col("below").alias("place"),
        F.col("received").alias("folded"), F.lit(None).cast("binary").alias("siblings"), "subroot",
        "doc_id", "digest"), "start")

    split, near_root = 0, 0  # the highest level that has too many nodes to broadcast with those above
    for level, n in linked.groupBy("level").count().orderBy(F.desc("level")).collect():
        near_root += n
        if near_root > top_nodes:
            split = level
            break
    steps = start
    if split:
        low = recursive(CLIMB, start=start, nodes=linked.where(F.col("level") <= split))
        steps = start.unionByName(low, allowMissingColumns=True)
    ways = recursive(WAYS, nodes=linked.where(F.col("level") > split))
    climbed = steps.groupBy("at").agg(
        F.max("doc_id").alias("doc_id"), F.max("digest").alias("leaf"), F.max("subroot").alias("subroot"),
        F.array_sort(F.collect_list(F.when(F.col("siblings").isNotNull(), F.struct("depth", "siblings")))).alias("low"),
        F.max_by(F.struct("folded", "node", "place"), "depth").alias("last"))
    found = climbed.join(F.broadcast(ways), F.col("last.node") == F.col("start"), "left")

    def place(step: Column) -> Column:
        return F.coalesce(step["below"], F.col("last.place"))

    def fold(own: Column, step: Column) -> Column:
        before, after = _around(step["children"], place(step))
        return F.unhex(F.sha2(F.lower(F.hex(F.concat(before, own, after))), 256))

    way = F.coalesce("way", F.array().cast(ways.schema["way"].dataType))
    siblings = F.concat(F.transform("low", lambda s: s["siblings"]),
                        F.transform(way, lambda s: F.concat(*_around(s["children"], place(s)))))
    corpus = root["digest"].hex()
    return found.select(
        "doc_id", F.lower(F.hex("leaf")).alias("leaf"), F.lower(F.hex(F.coalesce("subroot", "way_subroot"))).alias("subroot"),
        F.lit(corpus).alias("root"), F.sha2(F.array_join(F.transform(siblings, lambda s: F.lower(F.hex(s))), ""), 256).alias("proof_sha256"),
        F.lower(F.hex(F.aggregate(way, F.col("last.folded"), fold))).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == corpus)


def verify_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Proofs of all documents, half of which come with their line ends removed."""
    halved = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    received = F.when(halved, F.translate("text", "\n", "")).otherwise(F.col("text"))
    return prove_documents(read_table(spark, source, "documents"), received)
