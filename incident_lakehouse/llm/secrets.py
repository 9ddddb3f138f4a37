"""Secrets in texts: credentials by their form, and encoded keys and tokens confirmed by their structure.

Assignments, access key ids and long hex strings are reported by pattern.
Longer base64 and hex runs are only candidates: each is decoded, and reported
when the bytes parse as a private key (nested DER lengths that fit exactly, or
an OpenSSH key file) or as a signed token with a readable header.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incident_lakehouse.llm.columns import table

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "key", "sshkey", "token")
SPANS = T.ArrayType(T.StructType().add("kind", "string").add("start", "integer").add("end", "integer"))

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
ARMOUR = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----((?:(?!-----)[\s\S])+)-----END \1-----")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{10,})\.([A-Za-z0-9_-]{2,})\.([A-Za-z0-9_-]*)")
#: Characters of a hex or base64 run.  The n or r of an escaped line break belongs to no run.
RUN = "A-Za-z0-9+/_-"
ENCODED = re.compile(rf"(?:(?<!\\)|(?![nr]))[{RUN}]{{40,}}={{0,2}}")
BREAK = re.compile(r"(?:(?:\\+[nr]|[\r\n])[ \t]*)+")
#: The first line is taken whole and only from its start, so that a long run that no break follows is read once.
WRAPPED = re.compile(
    rf"(?:(?<![{RUN}])(?:(?<!\\)|(?![nr]))|(?<=\\[nr]))[{RUN}]{{40,}}+(?:{BREAK.pattern}[{RUN}]+)+={{0,2}}")
#: What an encrypted key file says of its cipher, before its body.
CIPHER = re.compile(r"Proc-Type: 4,ENCRYPTED.*?DEK-Info: [A-Z0-9-]+,((?:[0-9A-Fa-f]{2}){8,16})(?![0-9A-Fa-f])", re.DOTALL)
HEADER_LINE = re.compile(r"[A-Za-z-]+: .*")

#: Characters that can stand in a hex or base64 run become "x", the others a space.
RUNS = bytes(120 if chr(i).isascii() and (chr(i).isalnum() or chr(i) in "+/_-") else 32 for i in range(256))
HEX_LEAST, ACCESS_LEAST, VALUE_LEAST = 24, 20, 6


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the DER values that fill ``data`` exactly, or None."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            count = size & 0x7F
            if not 1 <= count <= 4 or at + count > len(data):
                return None
            size, at = int.from_bytes(data[at: at + count], "big"), at + count
        if at + size > len(data):
            return None
        items.append((tag, data[at: at + size]))
        at += size
    return items


def is_private_key(data: bytes) -> bool:
    """True for DER private keys: RSA, EC, PKCS#8 and encrypted PKCS#8."""
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = der_items(outer[0][1])
    tags = [tag for tag, _ in inner or []]
    if tags[:3] == [0x02, 0x30, 0x04] or tags == [0x30, 0x04]:  # version, algorithm, key; or algorithm, encrypted key
        algorithm = der_items(inner[tags.index(0x30)][1])
        return bool(algorithm) and algorithm[0][0] == 0x06
    if tags == [0x02] * 9:  # version, modulus, exponents, primes, coefficients
        return True
    return tags[:2] == [0x02, 0x04] and inner[0][1] == b"\x01"  # EC: version 1, key


def decoded(run: str) -> list[bytes]:
    """The bytes that a hex or base64 run may stand for."""
    found = []
    if len(run) % 2 == 0:
        try:
            found.append(binascii.unhexlify(run))
        except ValueError:
            pass
    plain = run.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        found.append(base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True))
    except ValueError:
        pass
    return found


def key_kind(run: str) -> str | None:
    """``key`` or ``sshkey`` if the run encodes a private key."""
    for data in decoded(run):
        if data.startswith(b"openssh-key-v1\0"):
            return "sshkey"
        if is_private_key(data):
            return "key"
    return None


def armoured_kind(body: str) -> str | None:
    """``key`` or ``sshkey`` if what stands between the marks of a key file encodes a private key.

    An encrypted key can't be parsed; its header must name a cipher and a start
    value, and the body must be a whole number of cipher blocks.
    """
    lines = BREAK.sub("\n", body).split("\n")
    data = "".join("".join(line.split()) for line in lines if not HEADER_LINE.fullmatch(line.strip()))
    if CIPHER.search(body):
        return "key" if any(d and len(d) % 8 == 0 for d in decoded(data)) else None
    return key_kind(data)


def wrapped_keys(text: str, start: int, end: int) -> list[tuple[str, int, int]]:
    """Private keys that go over several of the base64 lines between ``start`` and ``end``."""
    breaks = [m.span() for m in BREAK.finditer(text, start, end)]
    lines = list(zip([start, *(b for _, b in breaks)], [*(a for a, _ in breaks), end]))
    found, at = [], 0
    while at < len(lines):
        head, last = text[lines[at][0]: lines[at][0] + 8], at + 1
        if head.startswith("b3Blbn"):  # an OpenSSH key file: up to the first line of another length
            width = lines[at][1] - lines[at][0]
            while last < len(lines) and lines[last - 1][1] - lines[last - 1][0] == width >= lines[last][1] - lines[last][0]:
                last += 1
        elif head.startswith("M") and len(head) == 8:  # DER: its first bytes tell its length
            first = base64.urlsafe_b64decode(head.replace("+", "-").replace("/", "_"))
            count = first[1] & 0x7F if first[1] & 0x80 else 0
            if first[0] == 0x30 and count <= 4:
                size = 2 + count + (int.from_bytes(first[2: 2 + count], "big") if count else first[1])
                need = -(-size * 4 // 3) - (lines[at][1] - lines[at][0])
                while need > 0 and last < len(lines):
                    need -= lines[last][1] - lines[last][0]
                    last += 1
        if last > at + 1 and (kind := key_kind("".join(text[a:b] for a, b in lines[at:last]))):
            found.append((kind, lines[at][0], lines[last - 1][1]))
            at = last
        else:
            at += 1
    return found


def is_signed_token(header: str) -> bool:
    """True if a token's first part decodes to a JSON object that names its algorithm."""
    for data in decoded(header):
        try:
            value = json.loads(data)
        except (ValueError, RecursionError):
            continue
        if isinstance(value, dict) and isinstance(value.get("alg"), str):
            return True
    return False


def find(text: str | None) -> list[tuple[str, int, int]]:
    """Spans of secrets (kind, start, end in code points), by start and then by kind."""
    if not text:
        return []
    raw = text.encode("utf-8", "surrogatepass")
    low = raw.lower()
    spans: list[tuple[str, int, int]] = []
    # A cheap search for what each pattern needs comes first; few texts go on to the pattern.
    if any(word in low for word in (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= VALUE_LEAST]
    if b"AKIA" in raw:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_LEAST]
    runs = raw.translate(RUNS)
    if b"x" * HEX_LEAST in runs:
        spans += [("hex", *m.span()) for m in HEX.finditer(text) if m.end() - m.start() >= HEX_LEAST]
    covered: list[tuple[int, int]] = []
    if b"PRIVATE KEY-----" in raw:
        for m in ARMOUR.finditer(text):
            if kind := armoured_kind(m[2]):
                spans.append((kind, *m.span()))
                covered.append(m.span())
    if b"x" * 40 in runs:
        for m in WRAPPED.finditer(text):
            if not any(a <= m.start() < b for a, b in covered):
                keys = wrapped_keys(text, *m.span())
                spans += keys
                covered += [(a, b) for _, a, b in keys]
        for m in ENCODED.finditer(text):
            if not any(a <= m.start() < b for a, b in covered) and (kind := key_kind(m[0])):
                spans.append((kind, *m.span()))
    if b"x" * 10 + b" " in runs and b"." in raw and (b"eyJ" in raw or b"ey" in raw or b"ew" in raw):
        spans += [("token", *m.span()) for m in TOKEN.finditer(text) if m[1].startswith("e") and is_signed_token(m[1])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


@F.pandas_udf(SPANS)
def _spans(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: [{"kind": k, "start": a, "end": b} for k, a, b in find(text)])


@F.pandas_udf(T.StringType())
def _masked(texts: pd.Series) -> pd.Series:
    return texts.map(mask)


def mask(text: str | None) -> str | None:
    """The text with each secret replaced by its kind in angle brackets; overlapping ones share a mark."""
    if text is None:
        return None
    parts, at = [], 0
    for kind, start, end in find(text):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def secret_spans(text: Column) -> Column:
    """Spans of secrets in a text, by start: kind, start and end in code points (null and empty: none)."""
    return _spans(text)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """All documents, with the secrets in ``text`` masked and ``n_chars`` counted anew where it exists.

    Null and empty texts stay as they are; other columns are left alone.
    """
    masked = docs.withColumn("text", _masked("text"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def secrets_query(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in the whole ``documents`` table: counts by pattern, a digest of the pattern spans, and all spans."""
    def of(kinds: tuple[str, ...]) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = table(spark, root, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    return found.select(
        "doc_id", *[F.size(of((k,))).cast("long").alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(joined(of(KINDS[:3])), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
