"""Removing passages that an earlier document holds already, byte for byte."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.bwt import earliest_owner
from tickvault.llm.frames import partitions, read_table, stored, text_slices
from tickvault.llm.shingles import mixed

#: Bytes of a string that counts as repeated, and of the anchors (a multiple of 8) that decide where strings are compared.  The shorter
#: the anchors, the more segments share one by a common phrase alone, and their share grows with the corpus; longer ones cut more segments.
LENGTH, ANCHOR = 50, 24
#: Segments of an anchor beyond which its strings are spread over all tasks one by one; bytes indexed at once.
LARGE_ANCHOR, INDEXED = 20_000, 1 << 17
_SLICE = 1 << 17  # arrays of a slice stay in the cache
_MULTIPLIER = 0x9E3779B97F4A7C15
_NONE = np.iinfo(np.int64).max


def segments(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cuts texts into overlapping segments: (anchor, hash of the segment's bytes, text, start in the text, size).

    The anchor of a ``LENGTH``-byte string is the smallest hash of its ``ANCHOR``-byte parts, so equal strings have
    equal anchors wherever they stand.  A segment holds neighbouring strings of one anchor.
    """
    n = len(raw) - LENGTH + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    m = len(raw) - ANCHOR + 1
    least = np.zeros(m, np.uint64)
    for k in range(0, ANCHOR, 8):
        least = mixed(np.ndarray((m,), "<u8", raw, k, (1,)) * np.uint64(_MULTIPLIER) ^ least)
    span, width = 1, LENGTH - ANCHOR + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: n], least[width - span: width - span + n])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = offsets[text + 1] - np.arange(n) >= LENGTH
    change = np.ones(n + 1, bool)
    change[1:n] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(change)
    start, end = edges[:-1], edges[1:]
    kept = inside[start]
    start, end = start[kept], end[kept] + LENGTH - 1
    power = np.cumprod(np.full(len(raw), _MULTIPLIER, np.uint64))
    back = np.cumprod(np.full(len(raw), pow(_MULTIPLIER, -1, 1 << 64), np.uint64))
    value = mixed(raw.astype(np.uint64), 5)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value * power, dtype=np.uint64)])
    content = mixed((total[end] - total[start]) * back[start] + (end - start).astype(np.uint64))
    return least[start], content, text[start], start - offsets[text[start]], end - start


def _packed(key: np.ndarray, columns: dict[str, np.ndarray], name: str) -> Iterator[pa.RecordBatch]:
    """One row for each value of ``key``, each column's values as one binary."""
    order = np.argsort(key, kind="stable")
    ends = np.append(np.flatnonzero(np.diff(key[order])) + 1, len(key)) if len(key) else []
    rows, at = [], 0
    for end in ends:
        rows.append({name: int(key[order[at]])} | {k: v[order[at:end]].tobytes() for k, v in columns.items()})
        at = end
    if rows:
        yield pa.RecordBatch.from_pylist(rows, pa.schema([(name, pa.int64()), *((k, pa.binary()) for k in columns)]))


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Removes every byte that is covered by a 50-byte string which also starts in a document with a smaller id.

    Returns ``id_col``, n_bytes, n_removed, n_spans (removed runs), kept_sha256 (of the bytes left) and, with ``keep_text``,
    kept_text (binary: a cut may fall inside a character).  Strings are judged on the input; a null text is empty; shorter texts stay whole.  Repeated rows
    of one document share a result; a null id counts as the largest.  Other columns are ignored.

    Texts are cut into segments by content, so equal strings meet in one task.  Of segments with the same bytes the
    earliest document's stands for all.  Where different segments share an anchor, the strings they have in common are
    found in merged Burrows-Wheeler transforms.
    """
    tasks = partitions(docs.sparkSession) | 1
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NONE)).alias("id"), F.col(text_col).alias("text"))
    spans = ["doc", "start", "size"]
    span_schema = "chunk long, doc binary, start binary, size binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, raw, offsets in text_slices(batches, most=_SLICE):
            anchor, content, text, start, size = segments(raw, offsets)
            yield from _packed((anchor % np.uint64(tasks)).astype(np.int64), {
                "anchor": anchor, "content": content, "doc": part.column(0).to_numpy()[text],
                "start": start.astype(np.uint32), "size": size.astype(np.uint32)}, "task")

    def compare(table: pa.Table) -> pa.Table:
        anchor, content = _joined(table, "anchor", np.uint64), _joined(table, "content", np.uint64)
        doc, start, size = _joined(table, "doc", np.int64), _joined(table, "start", np.uint32), _joined(table, "size", np.uint32)
        order = np.lexsort((doc, content, anchor))
        anchor, content, doc, start, size = (x[order] for x in (anchor, content, doc, start, size))
        new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        new = new_anchor | np.concatenate([[True], content[1:] != content[:-1]])
        later = doc > doc[np.flatnonzero(new)][np.cumsum(new) - 1]  # an earlier document has the same segment
        different = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_anchor))[np.cumsum(new_anchor) - 1]
        asked = ~later & (different > 1)
        anchor = np.where(asked, anchor, np.uint64(0))
        large = (asked & (different > LARGE_ANCHOR)).astype(np.uint8) + asked
        told = later | asked
        return pa.Table.from_batches(_packed(np.mod(doc[told], tasks), {
            "doc": doc[told], "start": start[told], "size": size[told], "anchor": anchor[told], "ask": large.astype(np.uint8)[told]}, "chunk"),
            pa.schema([("chunk", pa.int64()), *((k, pa.binary()) for k in (*spans, "anchor", "ask"))]))

    def fetch(texts: pa.Table, asked: pa.Table) -> pa.Table:
        ask = _joined(asked, "ask", np.uint8)
        doc, start, size, anchor = (_joined(asked, k, t)[ask > 0] for k, t in
                                    (("doc", np.int64), ("start", np.uint32), ("size", np.uint32), ("anchor", np.uint64)))
        ask = ask[ask > 0]
        ids = texts["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        column = texts["text"].combine_chunks().cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks)
        offsets, data = np.frombuffer(column.buffers()[1], np.int64)[column.offset:], column.buffers()[2]
        at = offsets[order[np.searchsorted(ids, doc, sorter=order)]] + start if len(doc) else doc
        held: dict[int, list[tuple]] = {}
        view = memoryview(data) if data is not None else memoryview(b"")
        for d, s, p, z, a, k in zip(doc.tolist(), start.tolist(), at.tolist(), size.tolist(), anchor.tolist(), ask.tolist()):
            if k == 1:
                held.setdefault(a % tasks, []).append((a, d, s, view[p: p + z]))
            else:
                for o in range(z - LENGTH + 1):
                    part = view[p + o: p + o + LENGTH]
                    own = int.from_bytes(hashlib.blake2b(part, digest_size=8).digest(), "little")
                    held.setdefault(own % tasks, []).append((own, d, s + o, part))
        return pa.Table.from_pylist([{
            "task": t, "anchor": np.array([x[0] for x in v], np.uint64).tobytes(), "doc": np.array([x[1] for x in v], np.int64).tobytes(),
            "start": np.array([x[2] for x in v], np.uint32).tobytes(), "size": np.array([len(x[3]) for x in v], np.uint32).tobytes(),
            "data": b"".join(x[3] for x in v)} for t, v in held.items()],
            pa.schema([("task", pa.int64()), *((k, pa.binary()) for k in ("anchor", *spans, "data"))]))

    def index(table: pa.Table) -> pa.Table:
        anchor, doc = _joined(table, "anchor", np.uint64), _joined(table, "doc", np.int64)
        start, size, data = _joined(table, "start", np.uint32), _joined(table, "size", np.uint32).astype(np.int64), b"".join(table["data"].to_pylist())
        at = np.cumsum(size) - size
        order = np.argsort(anchor, kind="stable")
        heads = np.flatnonzero(np.diff(anchor[order], prepend=~anchor[order[:1]]))
        through = np.cumsum(size[order])
        found: list[tuple[int, int, int]] = []
        low = 0
        while low < len(order):  # whole anchors, about INDEXED bytes at a time
            full = np.searchsorted(through, (through[low - 1] if low else 0) + INDEXED)
            following = heads[heads > max(low, full - 1)]
            high = int(following[0]) if len(following) else len(order)
            own = order[low:high]
            least = earliest_owner([data[at[i]: at[i] + size[i]] for i in own], doc[own], LENGTH)
            for i, owner in zip(own.tolist(), least):
                earlier = owner < doc[i]
                if earlier.any():
                    edges = np.flatnonzero(np.diff(earlier.astype(np.int8), prepend=0, append=0))
                    found += [(int(doc[i]), int(start[i]) + a, b - a + LENGTH - 1) for a, b in edges.reshape(-1, 2).tolist()]
            low = high
        d, s, z = np.array(found, np.int64).reshape(-1, 3).T
        return pa.Table.from_batches(_packed(np.mod(d, tasks), {
            "doc": np.ascontiguousarray(d), "start": s.astype(np.uint32), "size": z.astype(np.uint32)}, "chunk"),
            pa.schema([("chunk", pa.int64()), *((k, pa.binary()) for k in spans)]))

    def remove(texts: pa.Table, removed: pa.Table) -> pa.Table:
        doc, start, size = (_joined(removed, k, t) for k, t in zip(spans, (np.int64, np.uint32, np.uint32)))
        asked = [np.frombuffer(a, np.uint8) if a is not None else np.zeros(len(d) // 8, np.uint8)
                 for a, d in zip(removed["ask"].to_pylist(), removed["doc"].to_pylist())]
        order = np.flatnonzero(np.concatenate([np.zeros(0, np.uint8), *asked]) == 0)  # asked spans came back as found ones
        order = order[np.argsort(doc[order], kind="stable")]
        doc, start, size = doc[order], start[order].astype(np.int64), size[order].astype(np.int64)
        out = []
        for part, raw, offsets in text_slices(iter(texts.combine_chunks().to_batches()), most=_SLICE):
            ids = part.column(part.schema.get_field_index("id")).to_numpy()
            low, high = np.searchsorted(doc, ids), np.searchsorted(doc, ids, side="right")
            for i, (a, b) in enumerate(zip(low, high)):
                own = raw[offsets[i]: offsets[i + 1]]
                edge = np.bincount(start[a:b], minlength=len(own) + 1) - np.bincount(start[a:b] + size[a:b], minlength=len(own) + 1)
                gone = np.cumsum(edge)[: len(own)] > 0
                left = own[~gone].tobytes()
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((None if ids[i] == _NONE else int(ids[i]), len(own), int(gone.sum()), runs,
                            hashlib.sha256(left).hexdigest(), *[left] * keep_text))
        return pa.Table.from_arrays([pa.array(c, t) for c, (_, t) in zip(list(zip(*out)) or [()] * len(kinds), kinds)], [k for k, _ in kinds])

    kinds = [(id_col, pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]
    kinds += [("kept_text", pa.binary())] * keep_text
    chunks = rows.withColumn("chunk", F.pmod("id", F.lit(tasks)).cast("long")).groupBy("chunk")
    told = stored(rows.mapInArrow(cut, "task long, anchor binary, content binary, doc binary, start binary, size binary")
                  .groupBy("task").applyInArrow(compare, span_schema + ", anchor binary, ask binary"), "repeated")
    asked = chunks.cogroup(told.groupBy("chunk")).applyInArrow(
        fetch, "task long, anchor binary, doc binary, start binary, size binary, data binary")
    shared = asked.groupBy("task").applyInArrow(index, span_schema)
    known = told.select("chunk", *spans, "ask").union(shared.select("chunk", *spans, F.lit(None).cast("binary").alias("ask")))
    columns = f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept_text binary" * keep_text
    return chunks.cogroup(known.groupBy("chunk")).applyInArrow(remove, columns)


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every row of ``documents`` without passages of earlier ones."""
    return remove_repeated_passages(read_table(spark, root, "documents"), keep_text=False)
