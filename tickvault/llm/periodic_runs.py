"""Periodic runs of words: passages that repeat themselves back to back, however long the repeated part is."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.frames import text_slices
from tickvault.llm.recompression import common_extensions, rewrite

#: Pairs of places looked at together.
GRID = 1 << 21
RUNS = "array<struct<start: long, length: long, period: long>>"


def grid_pairs(symbols: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) wherever equal symbols stand at neighbouring multiples of a period.

    Every run of a period, being at least twice as long, covers such a pair.  ``ends[p - 1]`` is how much of the sequence holds runs of period p.
    """
    pairs = (ends - 1) // np.arange(1, len(ends) + 1)
    total = np.cumsum(pairs)
    period = 0
    while period < len(ends):
        before = total[period - 1] if period else 0
        to = max(period + 1, int(np.searchsorted(total, before + GRID, side="right")))
        p = np.repeat(np.arange(period + 1, to + 1), pairs[period:to])
        nth = np.arange(len(p)) - np.repeat(total[period:to] - pairs[period:to] - before, pairs[period:to])
        place = nth * p
        same = symbols[place] == symbols[place + p]
        yield place[same], p[same]
        period = to


def find_runs(texts: list[np.ndarray], least: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of all runs, given each text's words as numbers from 0; ordered by text, start and period.

    A run is a stretch with a smallest period that no neighbouring word extends, at least ``least`` words and two periods long.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-sizes, kind="stable")  # texts that are long enough for a period come first
    fixed = len(texts) + 1
    # A number of its own stands before each text and at the end.
    symbols = np.concatenate([*chain.from_iterable(([k], texts[t] + fixed) for k, t in enumerate(order)), [len(texts)]]).astype(np.int64)
    begins = np.concatenate([[0], np.cumsum(sizes[order] + 1)])
    periods = np.arange(1, max(int(sizes.max(initial=0)), 0) // 2 + 1)
    ends = begins[np.searchsorted(-sizes[order], -2 * periods, side="right")]
    found = [np.zeros((3, 0), np.int64)]
    if len(periods):
        forth = rewrite(symbols, fixed)
        back = [level.mirrored() for level in forth]
    for place, period in grid_pairs(symbols, ends):
        after = common_extensions(forth, place, place + period)
        before = common_extensions(back, len(symbols) - place, len(symbols) - place - period)
        length = before + after + period
        long = length >= np.maximum(least, 2 * period)
        found.append(np.stack([place - before, length, period])[:, long])
    start, length, period = np.concatenate(found, 1)
    # Multiples of the smallest period give the same stretch.
    first = np.lexsort((period, length, start))
    start, length, period = start[first], length[first], period[first]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    nth = np.searchsorted(begins, start, side="right") - 1
    text, start = order[nth], start - begins[nth] - 1
    order = np.lexsort((period, start, text))
    return text[order], start[order], length[order], period[order]


def periodic_runs(docs: DataFrame, least: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All periodic runs of words in every text, and the text with each run cut down to its first period.

    Words are what spaces and the control characters TAB to CR separate; letter case counts.  Returns ``id_col``, runs (start in
    words, length, smallest period; by start, then period) and collapsed_text: the words that are left, joined by single spaces.  A
    run has at least ``least`` words and two periods.  Null texts and texts without words have no runs and an empty
    collapsed text.  Repeated rows each give a row, null ids stay, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, raw, offsets in text_slices(batches, most=2 << 20):
            data = raw.tobytes()
            words = [data[a:b].split() for a, b in zip(offsets[:-1], offsets[1:])]
            names: defaultdict[bytes, int] = defaultdict(count().__next__)
            text, start, length, period = find_runs([np.array([names[w] for w in each], np.int64) for each in words], least)
            cuts = np.searchsorted(text, np.arange(len(words) + 1))
            for k in np.unique(text):
                kept = np.ones(len(words[k]), bool)
                for s, n, p in zip(*(x[cuts[k]: cuts[k + 1]] for x in (start, length, period))):
                    kept[s + p: s + n] = False
                words[k] = [words[k][i] for i in np.flatnonzero(kept)]
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs),
                 pa.array([b" ".join(each) for each in words], pa.binary()).cast(pa.string())], [id_col, "runs", "collapsed_text"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).alias("text")).mapInArrow(run, f"`{id_col}` {kind}, runs {RUNS}, collapsed_text string")


def run_summary(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row a text of :func:`periodic_runs`: how many runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period.  exponent_milli is how often it repeats, in thousandths.
    """
    top = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], F.concat(r["period"].cast("string"), F.lit("\n")))), "")
    return found.select(id_col, F.size("runs").cast("long").alias("n_runs"), top.alias("top"), F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
                        F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256")).select(
        id_col, "n_runs", (-F.col("top.start")).alias("start"), "top.length", (-F.col("top.period")).alias("period"),
        F.floor(1000 * F.col("top.length") / -F.col("top.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
