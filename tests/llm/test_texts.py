"""Text operators against plain-Python versions, on small rows made up for these tests."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import Observation
from pyspark.sql import functions as F

import corpus_pipeline
from runtally.llm import benchmark_overlap, lattice_model, secrets, sharding, simhash, toxicity
from runtally.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"word{i % 997} and{i % 13}" for i in range(8_000))
# Invented sentences; repeated, null, empty, very long and repeated-id rows among them.
TEXTS = [(1, "The quick brown fox jumps over the lazy dog near the old river bank today"),
         (2, "the QUICK brown fox jumps over the lazy dog near the old river bank today"),
         (3, None), (4, ""), (5, "one"), (5, "one"), (5, "another text under a used id"), (6, LONG), (7, LONG + " end"),
         (None, "a row without an id"), (8, "Élan vital, ÉLAN vital!"), (9, "\u001f \t\n")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "ab"[k % 2] if k % 5 else None, len(t or ""))
                                  for k, (i, t) in enumerate(TEXTS)], SCHEMA)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_version():
    for _, text in TEXTS:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def plain_groups(ids, linked):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_fingerprint_groups_are_those_of_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 40)
    prints = [int(c) ^ sum(1 << int(b) for b in rng.choice(62, rng.integers(0, 5), replace=False))
              for c in centres for _ in range(6)] + [0, 0, 1]
    linked = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if (a ^ b).bit_count() <= 4]
    want = plain_groups(range(len(prints)), linked)
    rows = spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint long")
    for tile_rows in (16, 10_000):
        assert simhash.tile_pairs(rows.select("fingerprint").distinct(), tile_rows=tile_rows).count() < 240 * 240 / 4
        links = simhash.link_fingerprints(rows.select("fingerprint").distinct(), tile_rows=tile_rows).collect()
        assert all((a ^ b).bit_count() <= 64 for a, b in links)
        found = rows.join(simhash.fingerprint_groups(rows), "fingerprint").collect()
        assert {r.doc_id: r.component_id for r in found} == want


def test_links_of_large_tiles_are_those_of_all_pairs():
    rng = np.random.default_rng(5)
    left = rng.integers(0, 1 << 63, 1_500, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 8), replace=False)) for _ in left]
    right = left ^ np.array(flips, np.uint64)
    assert len(left) * len(right) > simhash.BLOCK
    found = {frozenset(map(int, link)) for link in zip(*simhash.near_links(left, right, 4))}
    assert found == {frozenset((int(a), int(a) ^ f)) for a, f in zip(left, flips) if f.bit_count() <= 4}


def plain_overlap(text, items, window=10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, passage in items:
        own = split(passage)
        for k in range(max(1, len(own) - window + 1)) if own else []:
            part = own[k:k + window]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(item)
    return len(words), sorted(hit), found


@pytest.mark.parametrize("limits", [{}, {"set_limit": 0}, {"set_limit": 0, "broadcast_limit": 0}])
def test_benchmark_overlap_matches_a_plain_version(spark, docs, limits):
    items = [(1, "quick brown fox jumps over the lazy dog near the old river"), (2, "ÉLAN vital"), (3, None), (4, "..."),
             (20, "quick brown fox jumps over the lazy dog near the old river"), (5, "one")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_overlap.overlaps(docs, bench, **limits).collect()
    want = [(i, *plain_overlap(t, items)) for i, t in TEXTS]
    key = lambda r: (r[0] is None, r[0] or 0, r[1], str(r[2]))
    assert (sorted([(r.doc_id, r.n_words, sorted(r.hit_words), set(r["items"])) for r in got], key=key)
            == sorted(want, key=key))


def test_contaminated_documents_go_and_spans_are_cut(spark, docs):
    bench = spark.createDataFrame([(2, "another text under")], "item_id long, text string")
    kept = benchmark_overlap.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and kept.count() == len(TEXTS) - 1
    cut = benchmark_overlap.cut_spans(docs, bench)
    assert cut.columns == docs.columns
    assert sorted(str(r.text) for r in cut.select("text").collect()) == sorted(
        str(t).replace("another text under ", "") for _, t in TEXTS)
    clashing = docs.withColumns({"hit_words": F.lit("x"), "hit_id": F.lit(1), "text_key": F.lit(2), "row": F.lit(3)})
    again = benchmark_overlap.cut_spans(clashing, bench)
    assert again.columns == clashing.columns and again.where("text = 'a used id' and hit_words = 'x'").count() == 1
    assert benchmark_overlap.drop_contaminated(clashing, bench).count() == len(TEXTS) - 1
    assert benchmark_overlap.drop_contaminated(docs, bench.limit(0)).count() == len(TEXTS)


def der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def test_secrets_need_the_right_structure():
    # Invented credentials: right encodings around meaningless numbers.
    number = der(2, bytes(range(1, 60)))
    key = der(0x30, der(2, b"\0"), *[number] * 8)
    token = ".".join(base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
                     for x in ({"alg": "HS256"}, {"sub": "nobody"})) + ".c2lnbmF0dXJl"
    pem = base64.encodebytes(key).decode().strip()
    ssh = base64.b64encode(b"".join(len(p).to_bytes(4, "big") + p for p in (b"ssh-ed25519", bytes(32)))).decode()
    for text, kind in ((pem, "key"), (ssh, "key"), (key.hex().upper(), "key"), (token, "token")):
        found = secrets.find_secrets(f"see {text} there")
        assert (4, kind, 4 + len(text)) in found, (kind, found)
    broken = base64.b64encode(key[:-3]).decode()
    assert not secrets.find_secrets(f"see {broken} there")
    assert not secrets.find_secrets("eyJhbGciOiJIUzI1NiJ9.bm90IGpzb24.x")


def ssh_fields(*parts):
    return b"".join(len(p).to_bytes(4, "big") + p for p in parts)


def found_keys(text):
    return [text[a:b] for a, k, b in secrets.find_secrets(text) if k == "key"]


def test_keys_end_before_the_next_line_of_text():
    # Invented keys: right encodings around meaningless numbers.
    ed25519 = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2b\x65\x70")), der(4, der(4, bytes(range(32)))))
    rsa = der(0x30, der(2, b"\0"), *[der(2, bytes(range(1, 60)))] * 8)
    public = ssh_fields(b"ssh-ed25519", bytes(range(32)))
    private = b"openssh-key-v1\0" + ssh_fields(b"none", b"none", b"") + b"\0\0\0\1" + ssh_fields(public, bytes(136))
    assert len(ed25519) == 48 and len(public) == 51
    for data in (ed25519, rsa, public, private):
        for text in (base64.b64encode(data).decode(), base64.encodebytes(data).decode().strip()):
            for key in {text, text.rstrip("=")}:
                for after in ("word and more", "internationalization is long", "x", "ssh-ed25519 is a type"):
                    assert found_keys(f"see {key}\n{after}") == [key], (key, after)
                assert found_keys(f"{key}\n{key}\r\n{key}\n") == [key] * 3
                assert found_keys(f"MCandidate{'x' * 30}\n{key}\nword") == [key]


def test_keys_with_written_out_line_ends():
    # An invented key: the right encoding around meaningless numbers.
    lines = base64.encodebytes(der(0x30, der(2, b"\0"), *[der(2, bytes(range(1, 60)))] * 8)).decode().split()
    for end in ("\\n", "\\r\\n", "\\\\n", '\\n" +\n    "', "\\n'\n'"):
        key = end.join(lines)
        for after in (f"{end}-----END RSA PRIVATE KEY-----{end}", f"{end}word", '"'):
            assert found_keys(f'{{"private": "-----BEGIN RSA PRIVATE KEY-----{end}{key}{after}') == [key], (end, after)


def test_short_keys_of_every_length():
    # Invented P-256 keys without their public part, and others of each length that one length byte can give.
    names = der(0x30, der(6, bytes.fromhex("2a8648ce3d0201")), der(6, bytes.fromhex("2a8648ce3d030107")))
    sec1 = der(0x30, der(2, b"\1"), der(4, bytes(range(32))), der(0xA0, der(6, bytes.fromhex("2a8648ce3d030107"))))
    pkcs8 = der(0x30, der(2, b"\0"), names, der(4, der(0x30, der(2, b"\1"), der(4, bytes(range(32))))))
    others = [der(0x30, der(2, b"\1"), der(4, bytes(range(n)))) for n in range(27, 123)]
    openings = set()
    for data in (sec1, pkcs8, *others):
        key = base64.b64encode(data).decode()
        openings.add(key[:2])
        assert found_keys(f"see {key} there") == [key]
    assert openings == {"MC", "MD", "ME", "MF", "MG", "MH"}


def test_patterns_follow_the_base_rules():
    text = 'password: token: abcdefg ſecret=abcdef Api_Key = "a/b+c=12" AKIA' + "A" * 15 + " AKIA" + "B" * 16 + " " + "ab" * 12
    spans = secrets.find_secrets(text)
    assert [(k, text[a:b]) for a, k, b in spans] == [
        ("assign", 'Api_Key = "a/b+c=12'), ("access", "AKIA" + "B" * 16), ("hex", "ab" * 12)]
    assert secrets.find_secrets(None) == [] == secrets.find_secrets("")


def test_masking_leaves_other_text_alone(docs):
    assert secrets.masked(docs).where(~F.col("text").eqNullSafe(F.col("text"))).count() == 0
    assert secrets.with_secrets(docs).where(F.size("secrets") > 0).count() == 0


def test_toxicity_chain_is_right_on_documents_it_did_not_see(spark):
    rng = np.random.default_rng(2)
    plain, mean = [f"plain{i}" for i in range(200)], ["vilest", "vilify", "meanly"]  # invented marks of toxicity
    rows = [(i, " ".join([*rng.choice(plain, 30), *rng.choice(mean, 2 * (i % 4 == 0))]), int(i % 3 > 0), int(i % 4 == 0))
            for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    seen = Observation()  # a session that has observed anything can't be sent to tasks
    docs.observe(seen, F.count("*").alias("n")).collect()
    assert seen.get["n"] == 600
    chain = toxicity.train_chain(docs, docs.where("doc_id < 300").unionAll(docs.limit(3)))
    scored = toxicity.with_toxicity(docs.where("doc_id >= 300"), chain)
    assert scored.where(F.col("is_toxic") == (F.col("toxic") == 1)).count() >= 285
    empty = toxicity.train_chain(docs, docs.limit(0))
    assert toxicity.with_toxicity(docs, empty).where("is_toxic").count() == 0
    clashing = docs.limit(1).select("doc_id", "text", F.lit("kept").alias("chances"), F.lit("old").alias("p_toxic"))
    assert toxicity.with_toxicity(clashing, chain).columns == ["doc_id", "text", "chances", "p_quality", "p_toxic", "is_toxic"]


def test_lattice_sums_over_all_splits():
    model = lattice_model.Lattice({" a": 4.0, "b": 2.0, "ab": 1.0, " ": 1.0, "a": 1.0, " ab": 1.0})
    chance = {p: np.exp(v) for p, v in model.pieces.items()}
    want = (chance[" ab"] + chance[" a"] * chance["b"] + chance[" "] * chance["ab"] + chance[" "] * chance["a"] * chance["b"])
    assert np.isclose(np.exp(model.score(b"ab")), want)
    assert np.isfinite(model.score("ж".encode() * 3_000))
    uses = lattice_model.Counter()
    for piece, share in model.expected_uses(b"ab"):
        uses[piece] += share
    ways = {(" ab",): 0, (" a", "b"): 0, (" ", "ab"): 0, (" ", "a", "b"): 0}
    for way in ways:
        ways[way] = np.prod([chance[p] for p in way]) / want
    assert all(np.isclose(n, sum(w for way, w in ways.items() if p in way)) for p, n in uses.items())
    assert np.isclose(dict(model.expected_uses("ж".encode()))["<0xD0>"], 1)


def test_expected_uses_count_every_word_as_often_as_it_comes(spark):
    model = lattice_model.Lattice({" a": 4.0, "b": 2.0, "ab": 1.0, " ": 1.0, "a": 1.0, " ab": 1.0})
    counts = {"ab": 50, "a": 20, "abba": 5, "aж": 3}
    words = spark.createDataFrame([(bytearray(w.encode()), n) for w, n in counts.items()], "word binary, count long")
    want = lattice_model.Counter()
    for word, n in counts.items():
        for piece, share in model.expected_uses(word.encode()):
            want[piece] += n * share
    got = lattice_model._expected_uses(words, model)
    assert got.keys() == want.keys() and all(np.isclose(got[p], want[p]) for p in want)


def test_text_scores_match_plain_counts(docs):
    import os
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        vocabulary = file.read()
    train = docs.where("doc_id < 7")
    rows = [lattice_model.score_texts(docs, train, vocabulary, frequent=n).collect() for n in (1, 1_000)]
    counts = lattice_model.Counter(w for i, t in TEXTS if i and i < 7 for w in [*lattice_model.tokens(t), None])
    total, norm = counts.total(), counts.total() + 0.1 * (len(counts) + 1)
    key = lambda r: (str(r[0]), r[1], r[2])
    want = sorted([(i, len(own), sum(counts[w] > 0 for w in own), sum(np.log10((counts[w] + 0.1) / norm) for w in own))
                   for i, t in TEXTS for own in [[*lattice_model.tokens(t), None]]], key=key)
    for found in rows:
        got = sorted([(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in found], key=key)
        assert [g[:3] for g in got] == [w[:3] for w in want]
        assert np.allclose([g[3] for g in got], [w[3] for w in want])
        assert all(r.train_tokens == total and r.score < 0 for r in found)
    assert all(r.n_known == 0 for r in lattice_model.score_texts(docs, docs.limit(0), vocabulary).collect())


def crc_sha(items):
    return hashlib.sha256(",".join(items).encode()).hexdigest()


def write_tables(spark, **tables):
    path = new_work_dir(spark, "small-tables")
    for name, rows in tables.items():
        rows.write.parquet(f"{path}/{name}.parquet")
    return path


def test_reports_over_tables_match_plain_versions(spark, docs):
    # Invented texts and credentials.
    more = [(20, 'é password = "hunter2hunter2" and ' + "AKIA" + "C" * 16), (21, "0f" * 15 + " token:abcdef")]
    texts = [*TEXTS, *more]
    all_docs = docs.unionAll(spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in more], SCHEMA))
    items = [(7, "fox jumps over the lazy dog near the old river bank today"), (30, "token abcdef"), (4, "token")]
    source = write_tables(spark, documents=all_docs, benchmark=spark.createDataFrame(items, "item_id long, text string"))
    order = lambda rows: sorted(rows, key=str)

    got = order(tuple(r)[:5] for r in secrets.secrets_report(spark, source).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect())
    want = {20: (1, 1, 0, ["assign:2:28", "access:34:54"]), 21: (1, 0, 1, ["hex:0:30", "assign:31:43"])}
    assert got == order((i, *want.get(i, (0, 0, 0, []))[:3], crc_sha(want.get(i, (0, 0, 0, []))[3])) for i, _ in texts)

    got = order(map(tuple, benchmark_overlap.contamination_report(spark, source).collect()))
    plain = [(i, *plain_overlap(t, items)) for i, t in texts]
    assert got == order((i, n, len(hit), len(found), crc_sha(sorted(map(str, found))), bool(hit)) for i, n, hit, found in plain)

    got = order((r.doc_id, r.size, r.text_crc32) for r in sharding.shard_documents(spark, source).collect())
    assert got == order((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts)

    got = order((r.doc_id, r.fingerprint) for r in simhash.near_duplicate_groups(spark, source).collect())
    assert got == order((i, f"{plain_fingerprint(t):016x}") for i, t in texts)


def test_every_stage_takes_odd_and_empty_documents(spark, docs, small):
    wide = docs.withColumns({"shard": F.lit("x"), "fingerprint": F.lit(1), "copies": F.lit(None).cast("int")})
    for name, stage in corpus_pipeline.STAGES:
        for some in (wide, wide.limit(0)):
            out = stage(spark, some, small)
            if name != "sharding":
                assert out.columns == some.columns
            assert out.count() <= 2 * some.count()
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, small)
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id) == [1, 3, 5, 5, 6, 8, 9]
