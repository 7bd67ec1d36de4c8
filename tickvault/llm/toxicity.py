"""Toxicity of texts: averaged subword embeddings under a softmax, trained in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.frames import read_table, stored, text_slices

#: Lengths of character n-grams in bytes, word ends included; buckets they are hashed to; words of a passage.
GRAMS, BUCKET_BITS, PASSAGE = (4, 5, 6), 18, 40
#: A model for each part of the labelled texts, learned from the other parts, scores it for the calibration.
FOLDS = 3
_MULTIPLIERS = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93]
#: Letters in lower case, digits as they are, bytes of other scripts as they are, everything else a word end.
_LETTER = np.full(256, 32, np.uint8)
_LETTER[48:58], _LETTER[97:123], _LETTER[65:91], _LETTER[128:] = (
    np.arange(48, 58), np.arange(97, 123), np.arange(97, 123), np.arange(128, 256))


def passages(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' letters framed by word ends, where each passage of ``PASSAGE`` words begins, and its text."""
    n = len(offsets) - 1
    place = np.arange(len(raw)) + 1 + np.repeat(np.arange(n), np.diff(offsets))
    letters = np.full(len(raw) + n + 9, 32, np.uint8)
    letters[place] = _LETTER[raw]
    texts = offsets[:-1] + np.arange(n)
    word = np.flatnonzero((letters[1:] != 32) & (letters[:-1] == 32))  # the word end before each word
    text = np.searchsorted(texts, word, side="right") - 1
    nth = np.arange(len(word)) - np.searchsorted(text, text)
    begins = np.union1d(texts, word[nth % PASSAGE == 0])
    return letters, begins, np.searchsorted(texts, begins, side="right") - 1


def grams(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, where n-grams within one word begin and the bucket of each."""
    n = len(letters) - 8
    eight = np.ndarray((n,), "<u8", letters, 0, (1,))
    end = letters == 32
    inside = np.ones(n, bool)
    done = 1
    for length, multiplier in zip(GRAMS, _MULTIPLIERS):
        while done < length - 1:
            inside &= ~end[done: done + n]
            done += 1
        at = np.flatnonzero(inside)
        key = eight[at] & np.uint64((1 << (8 * length)) - 1)
        yield at, ((key * np.uint64(multiplier)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


@dataclass
class Toxicity:
    """What each bucket adds to a passage's log odds, and the share of toxic texts by the odds of their strongest passage.

    ``shares`` holds between neighbouring ``bounds``.
    """

    weights: np.ndarray
    bounds: np.ndarray
    shares: np.ndarray

    def strongest(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The log odds of each text's strongest passage."""
        letters, begins, text = passages(raw, offsets)
        total = np.zeros(len(letters) - 8, np.float32)
        count = np.zeros(len(letters) - 8, np.float32)
        for at, bucket in grams(letters):
            total[at] += self.weights[bucket]
            count[at] += 1
        odds = np.add.reduceat(total, begins) / np.maximum(np.add.reduceat(count, begins), 1)
        return np.maximum.reduceat(odds, np.searchsorted(text, np.arange(len(offsets) - 1))).astype(np.float64)

    def score(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The share of toxic texts among those like each text; a thousandth of the score tells apart texts with the same share."""
        odds = self.strongest(raw, offsets)
        return 0.999 * self.shares[np.searchsorted(self.bounds, odds, side="right")] + 0.001 / (1 + np.exp(-np.clip(odds, -30, 30)))


def constant(share: float) -> Toxicity:
    """A model that gives every text the same score."""
    return Toxicity(np.zeros(1 << BUCKET_BITS, np.float32), np.zeros(0), np.array([share]))


def _fit_bags(gram: np.ndarray, bag: np.ndarray, size: np.ndarray, label: np.ndarray, weight: np.ndarray,
              dimensions: int, steps: int, decay: float, seed: int) -> np.ndarray:
    """Trains embeddings and softmax together by Adam on all bags; returns each n-gram's log odds, and the bias last.

    With two classes the softmax depends on one difference of class vectors, so a step needs only one number an n-gram.
    """
    rng = np.random.default_rng(seed)
    n = int(gram.max()) + 1
    e, w, b = rng.normal(0, 0.01, (n, dimensions)), rng.normal(0, 1, dimensions), np.zeros(1)
    state = [(x, np.zeros_like(x), np.zeros_like(x), rate) for x, rate in ((e, 0.3), (w, 0.05), (b, 0.1))]
    for step in range(1, steps + 1):
        odds = np.bincount(bag, (e @ w)[gram], len(size)) / size + b
        miss = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - label) * weight
        each = np.bincount(gram, (miss / size)[bag], n)
        for (x, m, v, rate), g in zip(state, (np.outer(each, w) + decay * e, each @ e, miss.sum(keepdims=True))):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            x -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return np.concatenate([e @ w, b])


def _slices(texts: list[str], most: int = 200) -> Iterator[tuple[np.ndarray, np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]]:
    """A few texts at a time: where each one's passages begin, the text of each passage, and its n-grams as (passage, bucket)."""
    for k in range(0, len(texts), most):
        parts = [t.encode() for t in texts[k: k + most]]
        raw, offsets = np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        letters, begins, text = passages(raw, offsets)
        yield begins, text + k, ((np.searchsorted(begins, at, side="right") - 1, bucket) for at, bucket in grams(letters))


def train(texts: list[str], labels: list[int], dimensions: int = 4, steps: int = 60, least_texts: int = 4,
          least_apart: float = 2.0, decay: float = 2e-5, seed: int = 7) -> Toxicity:
    """A model from labelled texts.

    N-grams in fewer than ``least_texts`` texts are left out, and so are those about as common in clean as in toxic texts (shares less than
    ``least_apart`` standard deviations apart).  Few words make a text toxic, so after a first fit on
    all passages each toxic text is represented by its strongest passages and the fit is repeated.  How the strongest passage's odds
    become a score is left to ``calibrate``, on other texts.
    """
    toxic = np.array(labels, np.int64)
    none = constant(0.98 if len(toxic) and toxic.all() else 0.02)
    if not len(toxic) or toxic.min() == toxic.max():
        return none
    texts_with, sizes, text = np.zeros((2, 1 << BUCKET_BITS), np.int64), [], []
    for begins, of, found in _slices(texts):
        size = np.zeros(len(begins))
        for bag, bucket in found:
            size += np.bincount(bag, minlength=len(begins))
            seen = np.unique(of[bag] << BUCKET_BITS | bucket)
            label = toxic[seen >> BUCKET_BITS]
            for k in (0, 1):
                texts_with[k] += np.bincount(seen[label == k] & ((1 << BUCKET_BITS) - 1), minlength=1 << BUCKET_BITS)
        sizes.append(size)
        text.append(of)
    size, text = np.maximum(np.concatenate(sizes), 1), np.concatenate(text)
    of_class, share = np.bincount(toxic)[:, None], texts_with.sum(0) / len(texts)
    apart = np.abs(np.diff(texts_with / of_class, axis=0)[0]) / np.sqrt(share * (1 - share) * (1 / of_class).sum() + 1e-12)
    known = np.flatnonzero((texts_with.sum(0) >= min(least_texts, 1 + len(texts) // 100)) & (apart >= least_apart))
    if not len(known):
        return none
    number = np.full(1 << BUCKET_BITS, -1, np.int32)
    number[known] = np.arange(len(known))
    pairs, before = [], 0
    for begins, _, found in _slices(texts):
        for bag, bucket in found:
            name = number[bucket]
            pairs.append((name[name >= 0], (bag[name >= 0] + before).astype(np.int32)))
        before += len(begins)
    gram, bag = (np.concatenate(column) for column in zip(*pairs))
    del pairs
    label = toxic[text]
    chosen = np.ones(len(text), bool)
    for turn in range(3):
        counts = np.maximum(np.bincount(label[chosen], minlength=2), 1)
        use = chosen[bag]
        fitted = _fit_bags(gram[use], bag[use], size, label, chosen / counts[label] / 2, dimensions, steps, decay, seed)
        each = np.zeros(len(known))
        each[: len(fitted) - 1] = fitted[:-1]
        odds = np.bincount(bag, each[gram], len(size)) / size
        best = np.full(len(toxic), -np.inf)
        np.maximum.at(best, text, odds)
        chosen = (label == 0) | (odds >= best[text])
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[known] = each
    return Toxicity(weights, none.bounds, none.shares)


def calibrate(best: np.ndarray, toxic: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``bounds`` and ``shares`` of toxic texts by the odds of strongest passages.

    ``totals`` are the numbers of clean and toxic texts that the given ones stand for: each text weighs as many
    as its class has for each text given.  The shares rise with the odds (isotonic regression), so taking texts from a share of a half
    on as toxic makes the fewest errors.
    """
    weight = (totals / np.maximum(np.bincount(toxic, minlength=2), 1))[toxic]
    odds, place = np.unique(best, return_inverse=True)
    groups: list[list[float]] = []  # weight of toxic texts, weight of all, and the lowest and highest odds
    for x, bad, every in zip(odds, np.bincount(place, weight * toxic), np.bincount(place, weight)):
        groups.append([bad, every, x, x])
        while len(groups) > 1 and groups[-2][0] * groups[-1][1] >= groups[-1][0] * groups[-2][1]:
            bad, every, _, high = groups.pop()
            groups[-1] = [groups[-1][0] + bad, groups[-1][1] + every, groups[-1][2], high]
    bad, every, low, high = np.array(groups).T
    return (high[:-1] + low[1:]) / 2, bad / every


def training_labels(labels: DataFrame) -> DataFrame:
    """One label (id, toxic) for each labelled id outside the held-out fifth."""
    return (labels.where("toxic IS NOT NULL").select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
            .where(F.crc32(F.col("id").cast("string")) % 5 != 0).dropDuplicates(["id"]))


def labelled_sample(docs: DataFrame, known: DataFrame, most: int, id_col: str, text_col: str) -> DataFrame:
    """At most ``most`` labelled texts of any length, half of them toxic if there are enough, dealt into ``FOLDS`` parts."""
    order = F.xxhash64("id")
    chosen = known.where("toxic = 1").orderBy(order).limit(most // 2).union(
        known.where("toxic = 0").orderBy(order).limit(most // 2))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(chosen, "id").select("id", "text", "toxic", F.pmod(order, F.lit(FOLDS)).cast("int").alias("fold"))


def score_toxicity(docs: DataFrame, labels: DataFrame, most_samples: int = 3000,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How likely every whole text is toxic: ``id_col``, held_out, score (0 to 1) and predicted.

    Learns from at most ``most_samples`` rows of ``labels`` (doc_id, toxic) with texts of any length.  How their words' odds become a score
    is learned from texts that the words were not, weighted by how common each label is.  Rows whose
    crc32 of the id as text is divisible by 5 are held out from training.  Only the text enters a score: its strongest
    passage decides, so length does not dilute it.  Null and empty texts get the score of a text without
    words; without both kinds of labels all get one low score.  Each row gives one row; other columns are ignored.
    """
    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        fitted = train(table["text"].to_pylist(), table["toxic"].to_pylist())
        return pa.table({"model": table["model"][:1], "weights": [fitted.weights.tobytes()], "share": [float(fitted.shares[0])]})

    def strongest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, raw, offsets in text_slices(batches, most=1 << 20):
            fold = rows.column(2).to_numpy()
            best = np.zeros(len(fold))
            for k in np.unique(fold):
                best = np.where(fold == k, models.value.get(k, models.value[FOLDS]).strongest(raw, offsets), best)
            yield pa.RecordBatch.from_arrays([rows.column(1), pa.array(best)], ["toxic", "best"])

    known = training_labels(labels)
    sample = stored(labelled_sample(docs, known, most_samples, id_col, text_col).where("text IS NOT NULL"), "labelled")
    # Tasks train, on a sample of bounded size, so the driver holds only the weights; the last model learns from all parts.
    learned = sample.withColumn("model", F.explode(F.sequence(F.lit(0), F.lit(FOLDS)))).where("model <> fold").select("model", "id", "text", "toxic")
    fitted = {r.model: Toxicity(np.frombuffer(r.weights, np.float32), np.zeros(0), np.array([r.share]))
              for r in learned.groupBy("model").applyInArrow(fit, "model int, weights binary, share double").collect()}
    final = fitted.setdefault(FOLDS, constant(0.02))
    models = docs.sparkSession.sparkContext.broadcast(fitted)
    if final.weights.any():
        seen = sample.select("text", "toxic", "fold").mapInArrow(strongest, "toxic int, best double").toPandas().sort_values(["best", "toxic"])
        totals = dict(known.groupBy("toxic").count().collect())
        final.bounds, final.shares = calibrate(seen["best"].to_numpy(), seen["toxic"].to_numpy(np.int64), np.array([totals[0], totals[1]], float))
    model = docs.sparkSession.sparkContext.broadcast(final)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, raw, offsets in text_slices(batches, most=1 << 20):
            score = model.value.score(raw, offsets)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                [id_col, "held_out", "score", "predicted"])

    rows = docs.select(id_col, F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False)).alias("held_out"),
                       docs[text_col].alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, held_out boolean, score double, predicted int")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from ``labels``."""
    return score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
