"""The manifest tree against a plain one built in lists, on small rows made up for these tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from runtally.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in merkle.COLUMNS))


def plain_tree(leaves):
    """The root and, per leaf, the siblings of each level with the leaf's place among them."""
    paths, level, members = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(level) > 1:
        for i, own in enumerate(members):
            run = level[i - i % 3:i - i % 3 + 3]
            for m in own:
                paths[m].append((i % 3, run[:i % 3] + run[i % 3 + 1:]))
        level = [digest("".join(level[i:i + 3])) for i in range(0, len(level), 3)]
        members = [sum(members[i:i + 3], []) for i in range(0, len(members), 3)]
    return level[0], paths


def plain_proofs(rows, received):
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r["source"] == s), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
             for s in sources}
    built = {s: plain_tree([leaf(r) for r in own]) for s, own in trees.items()}
    root, top = plain_tree([built[s][0] for s in sources])
    out = []
    for s, up in zip(sources, top):
        for r, path in zip(trees[s], built[s][1]):
            folded = leaf(r | {"text": received(r)})
            for place, siblings in path + up:
                folded = digest("".join([*siblings[:place], folded, *siblings[place:]]))
            proof = digest("".join(x for _, siblings in path + up for x in siblings))
            out.append((r["doc_id"], leaf(r), built[s][0], root, proof, folded, folded == root))
    return sorted(out, key=str)


def made_up(n, sources):
    texts = [None, "", "one\ntwo", "é\n", "same", "same", "x" * 50_000 + "\n"]
    return [{"doc_id": i * 7 % 1009 if i else None, "text": texts[i % 7], "lang": "en" if i % 3 else None,
             "source": sources[min(i % 11, len(sources) - 1)], "n_chars": i if i % 5 else None} for i in range(n)]


@pytest.mark.parametrize("n, sources, top_nodes", [
    (1000, ["a", None, "é", "Z", "lone"], 40), (30, ["a", "b", "c", "d", "e", "f", "g", "h", "i", "j", None], 100_000),
    (10, ["only"], 100_000), (1, ["only"], 100_000)])
def test_proofs_match_a_plain_tree(spark, n, sources, top_nodes):
    rows = made_up(n, sources) + ([made_up(n, sources)[5]] if n > 5 else [])  # one row twice
    docs = spark.createDataFrame([tuple(r[c] for c in ("doc_id", "text", "lang", "source", "n_chars")) for r in rows], SCHEMA)
    changed = F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    clashing = docs.withColumns({"at": F.lit("x"), "digest": F.lit(1), "range": F.lit(2)})
    got = merkle.prove_documents(clashing, changed, top_nodes).collect()
    want = plain_proofs(rows, lambda r: r["text"].replace("\n", "") if r["text"] and (r["doc_id"] or 1) % 2 == 0 else r["text"])
    assert sorted((tuple(r) for r in got), key=str) == want
    assert n < 5 or {r.verified for r in got} == {True, False}


def test_an_empty_corpus_has_no_proofs(spark):
    assert merkle.prove_documents(spark.createDataFrame([], SCHEMA), F.col("text")).count() == 0
