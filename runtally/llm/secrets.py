"""Secrets in text: patterns, and keys or tokens confirmed by their structure.

Assignments of passwords and tokens, cloud access keys and long hex strings are
reported by pattern. Base64 and hex candidates are also decoded, and reported as a
key or a signed token only if what they hold parses as one: nested lengths that fit
exactly, a known key encoding, or a token header that names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.llm.shared import read_table

KINDS = ("assign", "access", "hex", "key", "token")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"(?<![\w-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*", re.ASCII)
# A base64 run may be broken into lines, as in PEM; keys start with a DER sequence, "openssh-key-v1" or a length.
# In JSON and source code line ends are written out, and each line may be a string of its own.
_BREAK = re.compile(r"""\r?\n|(?:\\+r)?\\+n(?:["'][\s+.]*["'])?""")
_BASE64 = re.compile(r"(?=[AMb])(?:(?<![A-Za-z0-9+/])|(?<=\\n))(?:M[C-H]|MI[A-P]|b3BlbnNzaC|AAAA(?!A))[A-Za-z0-9+/]{28,}"
                     rf"(?:(?:{_BREAK.pattern})[A-Za-z0-9+/]{{16,}}){{0,400}}"
                     rf"(?:(?:{_BREAK.pattern})[A-Za-z0-9+/]{{1,15}})?={{0,2}}")
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{62,}")
_SSH_PRIVATE = b"openssh-key-v1\0"
_SSH_TYPE = re.compile(rb"(ssh|ecdsa|sk)-[a-z0-9@.-]+$")


def _der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of the DER items that fill ``data`` exactly, else None."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size > 127:
            more = size - 128
            if not 1 <= more <= 4 or at + more > len(data):
                return None
            size, at = int.from_bytes(data[at:at + more], "big"), at + more
        if at + size > len(data):
            return None
        items.append((tag, data[at:at + size]))
        at += size
    return items


def _is_der_key(data: bytes) -> bool:
    """A private or public key: an integer version or an algorithm's identifier, then key material."""
    outer = _der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    parts = _der_items(outer[0][1])
    if not parts or len(parts) < 2:
        return False
    tags = [t for t, _ in parts]
    if tags[0] == 0x30:  # public key: algorithm, bit string
        names = _der_items(parts[0][1])
        return tags == [0x30, 0x03] and bool(names) and names[0][0] == 0x06
    if tags[0] != 0x02 or len(parts[0][1]) != 1:
        return False
    return (len(tags) == 9 and set(tags) == {0x02} or tags[1] == 0x04 and len(parts[1][1]) >= 16
            or tags[1:3] == [0x30, 0x04] and bool(_der_items(parts[1][1])))


def _is_ssh_key(data: bytes) -> bool:
    """An OpenSSH private key, or a public one: length-prefixed fields that fill the data, first the key type."""
    private = data.startswith(_SSH_PRIVATE)
    at, fields = len(_SSH_PRIVATE) * private, []
    while at + 4 <= len(data) and not (private and len(fields) == 3):
        size = int.from_bytes(data[at:at + 4], "big")
        if at + 4 + size > len(data):
            return False
        fields.append(data[at + 4:at + 4 + size])
        at += 4 + size
    if private:
        return len(fields) == 3 and data[at:at + 3] == b"\0\0\0"
    return at == len(data) and len(fields) >= 2 and _SSH_TYPE.match(fields[0]) is not None


def _is_key(data: bytes) -> bool:
    return _is_der_key(data) or _is_ssh_key(data)


def _key_sizes(data: bytes) -> list[int]:
    """Where a key at the start of ``data`` may end by the lengths it holds, the farthest first."""
    if data[0] == 0x30:
        more = max(data[1] - 128, 0)
        return [2 + more + (int.from_bytes(data[2:2 + more], "big") if more else data[1])]
    private = data.startswith(_SSH_PRIVATE)
    at, ends = len(_SSH_PRIVATE) * private, []
    while at + 4 <= len(data):
        size = int.from_bytes(data[at:at + 4], "big")
        field = data[at + 4:at + 4 + size]
        # A public key starts with its type; where another type follows, so does another key.
        if len(field) < size or not private and bool(ends) == bool(_SSH_TYPE.match(field)):
            break
        at += 4 + size
        ends.append(at)
        if private and len(ends) == 3:
            at += 4  # the number of keys, always one: its public part and its private part follow
    return ends[4:5] if private else ends[:0:-1]


def _key_end(run: str) -> int:
    """Where the key at the start of a base64 run ends, 0 if there is none.

    The run may go on with lines that are not the key's, such as the first word of
    the text below it, so a key ends with a line, at a length that its own fields give.
    """
    ends, chars, start = {}, 0, 0
    for found in _BREAK.finditer(run):
        chars += found.start() - start
        ends[chars], start = found.start(), found.end()
    bare = _BREAK.sub("", run).rstrip("=")
    ends[len(bare)] = len(run)
    data = base64.b64decode(bare + "A" * (-len(bare) % 4))
    for size in _key_sizes(data):
        end = ends.get(-(-size * 4 // 3))
        if end and _is_key(data[:size]):
            return end
    # An OpenSSH private key that was cut short is still reported.
    return len(run) if data.startswith(_SSH_PRIVATE) and _is_ssh_key(data) else 0


def _base64_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each key in base64; lines that a run holds besides a key are searched again."""
    at = 0
    while run := _BASE64.search(text, at):
        end = _key_end(run[0])
        if end:
            yield run.start(), run.start() + end
        first = _BREAK.search(run[0])
        at = run.start() + (end or (first.start() if first else len(run[0])))


def _decoded(text: str) -> bytes:
    """Base64, standard or URL-safe, padded or not; empty if it can't be decoded."""
    bare = re.sub(r"[\r\n=]", "", text).translate({45: "+", 95: "/"})
    try:
        return base64.b64decode(bare + "=" * (-len(bare) % 4), validate=True)
    except binascii.Error:
        return b""


def _is_signed_token(text: str) -> bool:
    """Header and claims are JSON objects, and the header names its algorithm."""
    try:
        header, claims = (json.loads(_decoded(part)) for part in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def find_secrets(text: str | None) -> list[tuple[int, str, int]]:
    """(start, kind, end) of each secret, by start, then kind as in ``KINDS``; ends exclusive, null as empty."""
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    spans += [(start, 3, end) for start, end in _base64_keys(text)]
    spans += [(m.start(), 3, m.end()) for m in _HEX_KEY.finditer(text)
              if len(m[0]) % 2 == 0 and _is_der_key(bytes.fromhex(m[0]))]
    spans += [(m.start(), 4, m.end()) for m in _TOKEN.finditer(text) if _is_signed_token(m[0])]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(spans)]


def with_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of ``start``, ``kind``, ``end`` in code points, empty where none is found."""
    @F.pandas_udf("array<struct<start: int, kind: string, end: int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"start": a, "kind": k, "end": b} for a, k, b in find_secrets(t)])

    return docs.withColumn("secrets", scan(F.coalesce(F.col(text), F.lit(""))))


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets."""
    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> str | None:
            out, at = [], 0
            for start, kind, end in find_secrets(text):
                if start >= at:
                    out += [text[at:start], f"[{kind}]"]
                at = max(at, end)
            return "".join([*out, text[at:]]) if out else text
        return texts.map(one)

    return docs.withColumn("text", mask("text"))


def secrets_report(spark: SparkSession, source: str) -> DataFrame:
    """Per document: how many secrets of each pattern it holds, and where all of them are."""
    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_key long, n_token long")
    def report(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = find_secrets(text)
            kinds = [k for _, k, _ in found]
            named = [(k, f"{k}:{a}:{b}") for a, k, b in found]
            base = ",".join(s for k, s in named if k in KINDS[:3])
            rows.append([*map(kinds.count, KINDS[:3]), hashlib.sha256(base.encode()).hexdigest(),
                         ",".join(s for _, s in named), *map(kinds.count, KINDS[3:])])
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_key", "n_token"])

    docs = read_table(spark, source, "documents")
    return docs.select("doc_id", report(F.coalesce("text", F.lit(""))).alias("found")).select("doc_id", "found.*")
