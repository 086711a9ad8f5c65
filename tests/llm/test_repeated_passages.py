"""Passage removal against a plain version that looks up every window, on texts made up for these tests."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from runtally.llm import repeated_passages


def plain_removal(rows):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    low = lambda i: -1 if i is None else i
    first = {}
    for i, words in split:
        for a in range(len(words) - 12):
            window = tuple(words[a:a + 13])
            first[window] = min(first.get(window, low(i)), low(i))
    out = []
    for i, words in split:
        gone = {b for a in range(len(words) - 12) if first[tuple(words[a:a + 13])] < low(i) for b in range(a, a + 13)}
        out.append((i, len(words), len(gone), " ".join(w for b, w in enumerate(words) if b not in gone)))
    return sorted(out, key=str)


def made_up():
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(40)] + ["é", "Ж\u0085", " "]
    passage = [" ".join(rng.choice(words, n)) for n in (12, 13, 14, 60)]
    texts = [None, "", "one", " ".join(rng.choice(words, 30_000))]
    for i in range(200):
        parts = [" ".join(rng.choice(words, rng.integers(0, 40))) for _ in range(3)]
        texts.append("\t\n".join([parts[0], passage[i % 4], parts[1], passage[i // 4 % 4] * (i % 2), parts[2]]))
    texts += [texts[10]] * 30 + [texts[3] + " end", "same " * 50, "same " * 13, "same " * 12]
    ids = rng.permutation(len(texts)).tolist()
    rows = list(zip(ids, texts)) + [(None, texts[20]), (None, texts[21] + " x")]
    return rows + [rows[40], (rows[50][0], texts[60])]  # a repeated row, and another text under a used id


@pytest.mark.parametrize("large", [10_000, 5])
def test_removal_matches_a_plain_version(spark, large):
    rows = made_up()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"tag": F.lit("x"), "owner": F.lit(None)})
    got = repeated_passages.without_repeats(docs, range_bytes=50_000, large_node=large).collect()
    want = plain_removal(rows)
    assert sum(w[2] > 0 for w in want) > 100
    assert sorted((tuple(r) for r in got), key=str) == want


def test_an_empty_corpus(spark):
    assert repeated_passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
