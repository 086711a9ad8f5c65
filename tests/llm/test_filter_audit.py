"""The filter audit against running every order of the filters, document by document."""

from __future__ import annotations

import re
from itertools import permutations

from pyspark.sql import functions as F

from runtally.llm import filter_audit

WORDS = " ".join(f"w{i}" for i in range(60))
# Invented texts that fail different filters; null, empty, long and repeated ones among them.
TEXTS = [None, "", WORDS, WORDS, WORDS + " $", "few words", "SHOUTED", "a " * 80, "a " * 80 + "#", WORDS, "few words",
         "é" * 40 + "ABC", "\u001f \t\n", "w " * 30_000, WORDS.upper(), "", "x\x0by"]


def fails(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}


def plain_audit(rows, good, toxic):
    failed = {}
    for i, part, text in rows:
        failed[i] = fails(text) | {"E": any(j < i and (t or "") == (text or "") for j, _, t in rows)}
    out = {}
    for part in {p or "" for _, p, _ in rows}:
        own = [i for i, p, _ in rows if (p or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i in left if failed[i][f]]
                left = [i for i in left if not failed[i][f]]
                total[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(failed[i][f] for i in own) - len(gone),
                    sum(failed[i][f] and sum(failed[i].values()) == 1 for i in own),
                    len(good & set(gone)), len(toxic & set(gone))]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return out


def test_every_order_matches_running_the_filters(spark):
    rows = [(i * 7 % 17, [None, "a", "b", ""][i % 4], t) for i, t in enumerate(TEXTS)]
    good, toxic = {0, 3, 5, 9, 12}, {1, 3, 8}
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("part", F.lit("clashes"))
    labels = spark.createDataFrame([(i, int(i in good), int(i in toxic)) for i in [*range(14), 3, 99]] + [(15, None, None)],
                                   "doc_id long, quality int, toxic int")
    got = filter_audit.audit_orders(filter_audit.failure_cells(docs, labels)).collect()
    want = plain_audit(rows, good, toxic)
    assert len(got) == len(want) == 3 * 600
    for r in got:
        assert [r[c] for c in filter_audit.COUNTS] == want[r.part, r.filter_order, r.step], r


def test_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "x", WORDS), (1, "x", WORDS), (None, "x", WORDS)], "doc_id long, source string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = filter_audit.audit_orders(filter_audit.failure_cells(docs, labels)).where("filter_order = 'EABCD' AND step = 1").first()
    assert (first.kept, first.removed) == (1, 2)
    assert filter_audit.audit_orders(filter_audit.failure_cells(docs.limit(0), labels)).count() == 0
