"""Credentials in texts: certain ones by form, weak ones by the parts found around them."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickvault.llm.frames import read_table

#: Certain forms, in the order in which kinds at one place are listed, each with the group whose length counts and its least length.
CERTAIN = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: Parts that prove nothing alone: who signs in, with what, and where.  They may have any length; a secret is tried only
#: where a run of its characters begins, so long runs take linear time.
PARTS = {
    "identifier": re.compile(r"""(?<![A-Za-z0-9_])(?:user(?:name)?|login|client_?id|account(?:_?id)?)["']?\x20{0,4}[:=]\x20{0,4}["']?[A-Za-z0-9@._-]{3,}+""",
                             re.IGNORECASE | re.ASCII),
    "secret": re.compile(r"""(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])[A-Za-z0-9+/_-]{16,}+={0,2}(?![A-Za-z0-9+/=_-])"""),
    "endpoint": re.compile(r"(?<![A-Za-z0-9])(?:https?|ftp|ssh|jdbc:[a-z]{1,16}|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]{4,}+"),
}
KINDS = [*CERTAIN, *PARTS]

Span = tuple[int, int, int]  # start, kind's position in KINDS, end


def certain_spans(text: str) -> list[Span]:
    return sorted((m.start(), k, m.end()) for k, (pattern, group, least) in enumerate(CERTAIN.values())
                  for m in pattern.finditer(text) if len(m.group(group)) >= least)


def linked_parts(text: str, certain: list[Span], reach: int) -> list[Span]:
    """Weak parts with a part of another role in their scope.

    A scope is the interval from ``reach`` code points before a part to as many after it, cut at blank lines.
    An access identifier or an assigned secret counts as a partner, and is not reported again.  A secret needs an
    identifier or an endpoint; those need a secret.  What an identifier is set to is no secret of its own, nor is a part of
    an address, but for a password before its ``@``.
    The interval join looks up each role's sorted starts and ends.
    """
    found = [(m.start(), len(CERTAIN) + k, m.end()) for k, p in enumerate(PARTS.values()) for m in p.finditer(text)]
    if not found:
        return []
    spans = {kind: np.array([(s, e) for s, k, e in found if KINDS[k] == kind]).reshape(-1, 2) for kind in ("identifier", "endpoint")}

    def within(kind: str, start: int) -> bool:
        nth = np.searchsorted(spans[kind][:, 0], start, side="right")
        return bool(nth) and bool(spans[kind][nth - 1, 1] > start)

    found = [(s, k, e) for s, k, e in found if KINDS[k] != "secret"
             or not within("identifier", s) and (text[e: e + 1] == "@" or not within("endpoint", s))]
    breaks = [m.start() for m in re.finditer(r"\n[\x20\t\r]*\n", text)]
    identifier, secret, endpoint = (KINDS.index(k) for k in PARTS)
    role = {0: secret, 1: identifier, 2: secret}
    at = {r: np.sort(np.array([(s, e) for s, k, e in [*found, *certain] if role.get(k, k) == r]).reshape(-1, 2), axis=0)
          for r in (identifier, secret, endpoint)}
    taken = np.array([(s, e) for s, _, e in certain]).reshape(-1, 2)
    reached = np.maximum.accumulate(taken[:, 1])  # the furthest end of a certain span so far

    def has(r: int, start: int, end: int) -> bool:
        block = np.searchsorted(breaks, start, side="right")
        low = max(start - reach, breaks[block - 1] if block else 0)
        high = min(end + reach, breaks[block] if block < len(breaks) else len(text))
        return bool(np.searchsorted(at[r][:, 0], high) > np.searchsorted(at[r][:, 1], low, side="right"))

    def certain_there(start: int, end: int) -> bool:
        near = np.searchsorted(taken[:, 0], end)
        return bool(near) and bool(reached[near - 1] > start)

    return [(s, k, e) for s, k, e in found if not certain_there(s, e)
            and (has(identifier, s, e) or has(endpoint, s, e) if k == secret else has(secret, s, e))]


def digest(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in sorted(spans))


def find_credentials(docs: DataFrame, reach: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where every text holds credentials: ``id_col``, counts of the certain kinds, base_sha256 and spans.

    ``spans`` lists kind:start:end in code points, end exclusive, by start; base_sha256 is over the certain ones alone.
    Weak parts (an identifier, a random-looking string, an endpoint) are listed only
    where complementary parts stand within ``reach`` of each other in one paragraph.  Null and empty texts have no spans.
    Each row gives one row; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                certain = certain_spans(text or "")
                kinds = [k for _, k, _ in certain]
                base = hashlib.sha256(digest(certain).encode()).hexdigest()
                rows.append((*map(kinds.count, range(3)), base, digest(certain + linked_parts(text or "", certain, reach))))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), *(pa.array(c, pa.string()) for c in columns[3:])],
                [id_col, "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    schema = (f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_assign long, n_access long, n_hex long, "
              "base_sha256 string, spans string")
    return docs.select(id_col, docs[text_col].alias("text")).mapInArrow(run, schema)


def document_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every row of ``documents``."""
    return find_credentials(read_table(spark, root, "documents"))
