"""Find secrets in texts, also those whose parts only mean something together.

Strong patterns are reported wherever they occur: assignments to names such as
``password``, access key identifiers, and long hexadecimal strings. Weak
candidates (a bare user or key identifier, a bare random-looking string, a
service address) are common in clean text. They are linked by an interval join:
every part covers the stretch of text around it, its scope, and parts of
different roles whose scopes meet are one credential. A weak part is reported
only when a complementary part lies within its scope.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from geoweave.llm.text import kept_fields

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ASSIGN_HINT = re.compile(r"[:=]")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
HEX_HINT = bytes(120 if c in b"0123456789abcdef" else 32 for c in range(256))
USER = re.compile(r"""(?:user(?:name)?|login|client_id|account_id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]{3,})""",
                  re.ASCII | re.IGNORECASE)
ENDPOINT = re.compile(r"(?:postgres(?:ql)?|mysql|mongodb|redis|amqp|ftp|s3)://[^\s\"'<>]+")
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z0-9+/_-]*[0-9])(?=[A-Za-z0-9+/_-]*[A-Z])"
                    r"(?=[A-Za-z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{32,}={0,2}(?![A-Za-z0-9+/_.=-])")
KINDS = ("assign", "access", "hex", "user", "endpoint", "random")
ROLES = ("secret", "identifier", "secret", "identifier", "endpoint", "secret")

Part = tuple[int, int, int]                                 # start, place of the kind in KINDS, end


def strong_parts(text: str) -> list[Part]:
    """Leftmost non-overlapping matches of each strong kind, those that are too short left out."""
    found = []
    if ASSIGN_HINT.search(text):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if b"x" * 24 in text.encode().translate(HEX_HINT):
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def weak_parts(text: str) -> list[Part]:
    found = []
    if ASSIGN_HINT.search(text):
        found += [(m.start(1), 3, m.end(1)) for m in USER.finditer(text)]
    if "://" in text:
        found += [(m.start(), 4, m.end()) for m in ENDPOINT.finditer(text)]
    found += [(m.start(), 5, m.end()) for m in RANDOM.finditer(text)]
    return sorted(found)


def follows_complement(parts: list[Part], scope: int) -> list[bool]:
    """For each part, in order of start: does one of another role begin before it and reach into its scope?

    The sweep keeps the furthest end of each role, so the join costs one pass
    however many parts lie within one scope."""
    reach: dict[str, int] = {}
    out = []
    for start, kind, end in parts:
        out.append(any(start - r <= scope for role, r in reach.items() if role != ROLES[kind]))
        reach[ROLES[kind]] = max(end, reach.get(ROLES[kind], end))
    return out


def linked_parts(strong: list[Part], weak: list[Part], scope: int) -> list[Part]:
    """Weak parts with a part of another role within ``scope`` characters, unless a strong part covers them."""
    parts = sorted(strong + weak)
    mirrored = [(-end, kind, -start) for start, kind, end in parts]
    order = sorted(range(len(parts)), key=mirrored.__getitem__)
    linked = follows_complement(parts, scope)
    for k, found in zip(order, follows_complement([mirrored[k] for k in order], scope)):
        linked[k] |= found
    out, covered, known = [], -1, set(strong)
    for part, found in zip(parts, linked):
        if part in known:
            covered = max(covered, part[2])
        elif found and part[2] > covered:
            out.append(part)
    return out


def find_secrets(docs: DataFrame, text: str = "text", scope: int = 200, redact: str | None = None,
                 found: str = "secrets") -> DataFrame:
    """Add ``found``, an array of (kind, start, end, linked), by start and then kind.

    Offsets count characters, end exclusive. ``linked`` marks weak parts, which
    are there because a complementary part lies within ``scope`` characters.
    With ``redact`` the text column has each secret replaced by that string
    (overlapping ones by one); else the text column is dropped.

    A null text has no secrets and stays null. All rows and other columns are kept;
    a column named as ``found`` is replaced."""
    entry = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                          T.StructField("end", T.LongType()), T.StructField("linked", T.BooleanType())])
    added = [T.StructField(text, T.StringType())] * (redact is not None) + [T.StructField(found, T.ArrayType(entry))]
    kept = kept_fields(docs, text, found)
    names = [f.name for f in kept]
    arrow_entry = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("linked", pa.bool_())])

    def find(value: str) -> list[dict]:
        strong, weak = strong_parts(value), weak_parts(value)
        parts = [(*p, False) for p in strong]
        if weak:
            parts = sorted(parts + [(*p, True) for p in linked_parts(strong, weak, scope)])
        return [{"kind": KINDS[k], "start": s, "end": e, "linked": link} for s, k, e, link in parts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            secrets, texts = [], []
            for value in batch.column(text):
                value = value.as_py()
                secrets.append(find(value or ""))
                if redact is not None:
                    texts.append(replace_spans(value, secrets[-1], redact) if secrets[-1] else value)
            out = [pa.array(texts, pa.string())] if redact is not None else []
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *out,
                                              pa.array(secrets, pa.list_(arrow_entry))], [*names, *(a.name for a in added)])

    return docs.select(*names, text).mapInArrow(run, T.StructType([*kept, *added]))


def replace_spans(text: str, spans: list[dict], by: str) -> str:
    out, at = [], 0
    for s in spans:
        if s["start"] >= at:
            out += [text[at:s["start"]], by]
        at = max(at, s["end"])
    return "".join([*out, text[at:]])
