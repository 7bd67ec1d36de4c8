"""Byte-level BPE: exact encoding of texts of any length, and decoding."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from tickvault.llm.frames import read_table, text_slices

#: How byte-level BPE splits text before merging: contractions, letters, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.json"


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_signs() -> dict[str, int]:
    """The sign that a vocabulary file writes for each byte: itself if printable, else the next free code from 256."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """A byte-level BPE vocabulary, read from a ``tokenizers`` file; gives the ids that library gives.

    Text is split before merging, so most texts are encoded as they are.  A piece that the
    split leaves longer than ``leaf`` bytes is encoded as a tree: its halves separately, then
    a growing window of tokens around each join is encoded again until both ends agree with the halves.
    """

    def __init__(self, path: str, leaf: int = 4096) -> None:
        with open(path, encoding="utf-8") as f:
            model = json.load(f)
        signs = _byte_signs()
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {bytes(signs[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self.leaf = leaf
        self.table = [b""] * (max([*ranks.values(), *special.values()]) + 1)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.table[i] = token
        self._bpe = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        # White space as Unicode lists it, also in this pattern.
        unicode_split = SPLIT.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}")
        self._pieces = regex.compile(unicode_split)
        self._marks = regex.compile("(" + ("|".join(map(regex.escape, special)) or r"(?!)") + ")")
        self._blank = re.compile(rf"\s{{{leaf}}}")
        self._special = special

    def _may_be_unsplit(self, text: str) -> bool:
        """Whether a piece longer than a leaf is possible: a long run without white space, or of it."""
        if len(text) < self.leaf // 4:
            return False
        # Such a run fills a whole step, which in most texts none does; only then the text is looked at sign by sign.
        step = self.leaf // 8
        steps = range(0, len(text) - step + 1, step)
        if not any(text.find(" ", k, k + step) < 0 or text[k: k + step].isspace() for k in steps):
            return False
        return max(map(len, text.split()), default=0) >= self.leaf // 4 or self._blank.search(text) is not None

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``; strings of special tokens in it give their ids."""
        if not self._may_be_unsplit(text):
            return self._bpe.encode(text, allowed_special="all")
        ids: list[int] = []
        for part in self._marks.split(text):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for piece in self._pieces.finditer(part):
                    ids += self.encode_unsplit(piece.group().encode())
        return ids

    def encode_array(self, text: str) -> np.ndarray:
        """The ids of ``text`` as an array."""
        return np.array(self.encode(text), np.uint32) if self._may_be_unsplit(text) else self._bpe.encode_to_numpy(text, allowed_special="all")

    def encode_unsplit(self, piece: bytes) -> list[int]:
        """The ids of bytes that no split divides."""
        merge = self._bpe._core_bpe.encode_single_piece
        leaves = [piece[i: i + self.leaf] for i in range(0, len(piece), self.leaf)]
        if len(leaves) == 1:
            return merge(piece)
        with ThreadPoolExecutor(2) as pool:
            parts = list(pool.map(merge, leaves))
            while len(parts) > 1:
                odd = parts[len(parts) // 2 * 2:]
                parts = list(pool.map(self.join, parts[::2], parts[1::2])) + odd
        return parts[0]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The ids of two neighbours' bytes together, from the ids of each.

        Tokens are the true ones if every two neighbours among them are.  That holds inside ``left``, inside ``right``
        and inside the window's own ids, and where the window begins and ends with tokens of theirs.
        """
        merge, width = self._bpe._core_bpe.encode_single_piece, 4
        while True:
            a, b = left[-width:], right[:width]
            ids = merge(b"".join(map(self.table.__getitem__, a + b)))
            if (width >= len(left) or ids[0] == a[0]) and (width >= len(right) or ids[-1] == b[-1]):
                return left[:-width] + ids + right[width:]
            width *= 2

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, special tokens included; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.table.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(2)
def load(path: str) -> ByteBpe:
    """One copy of a vocabulary for each Python process."""
    return ByteBpe(path)


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                     keep_ids: bool = True) -> DataFrame:
    """Every text encoded and decoded again: ``id_col``, n_tokens, ids_sha256, decoded_sha256 and, with ``keep_ids``, ids.

    ids_sha256 is over the decimal ids joined by commas.  A null text counts as empty and has
    no ids.  Each row gives one row, repeated rows too; other columns are ignored.  ``vocabulary`` is a path that every executor can open.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(vocabulary)
        decimals = list(map(str, range(len(bpe.table))))
        for rows, _, _ in text_slices(batches):
            n, ids_sha, text_sha, kept = [], [], [], []
            for text in rows.column(1).to_pylist():
                ids = bpe.encode(text or "")
                n.append(len(ids))
                joined = ",".join(itemgetter(*ids)(decimals)) if len(ids) > 1 else ",".join(map(str, ids))
                ids_sha.append(hashlib.sha256(joined.encode()).hexdigest())
                text_sha.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
                if keep_ids:
                    kept.append(ids)
            columns = [rows.column(0), pa.array(n, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())]
            columns += [pa.array(kept, pa.list_(pa.int32()))] * keep_ids
            yield pa.RecordBatch.from_arrays(columns, names)

    names = [id_col, "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * keep_ids
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    return docs.select(id_col, docs[text_col].alias("text")).mapInArrow(run, schema)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the ids and of the decoded text for every row of ``documents``."""
    return encode_documents(read_table(spark, root, "documents"), default_vocabulary(), keep_ids=False)
