"""Toxicity scores from two Kneser-Ney models, one of toxic and one of ordinary text.

Both models predict a letter of folded text from the three before it.  Texts
are folded to an alphabet of 64 signs, so that all strings of four letters fit
into one table of fixed size, none dropped and none sharing its place.  Counts
are the class's own; what discounting frees goes to one lower order that both
classes share, the number of different bytes seen before each shorter string.
A rare expression is therefore judged by its parts, and a string seen in
neither class is no evidence.

A text's evidence is the difference of the two log-likelihoods per byte, taken
over the whole text, over its most toxic short windows and over the single
worst one, since a few words make a long text toxic.  A logistic curve fitted
on labelled texts that the counts have not seen turns it into a probability.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatwatch.llm.scratch import Scratch
from flatwatch.llm.textarrays import fold, slices, text_buffers

ORDER = 4
DISCOUNT = 0.75
WINDOW = 8
#: The share of windows that counts as a text's most toxic ones.
WORST_SHARE = 30
THRESHOLD = 0.7
#: Labelled texts the logistic curve is fitted on at most.
CURVE_SAMPLE = 20_000
#: Signs of the models' alphabet, a power of two.
SIGN_BITS = 6

#: The sign of each byte of folded text: letters have their own, other ASCII bytes are a space (0), and bytes of
#: non-ASCII characters share the remaining 37.
SIGNS = np.zeros(256, dtype=np.uint8)
SIGNS[97:123] = np.arange(1, 27)
SIGNS[128:] = 27 + np.arange(128) % 37


def strings_of(raw: np.ndarray) -> np.ndarray:
    """At each byte, the four signs that end there as one number; spaces stand before the first."""
    text = np.concatenate([np.zeros(ORDER - 1, np.uint8), SIGNS[fold(raw)]]).astype(np.uint32)
    out = np.zeros(len(raw), dtype=np.uint32)
    for k in range(ORDER):
        out = (out << np.uint32(SIGN_BITS)) | text[k:k + len(raw)]
    return out


def log_ratios(counts: DataFrame) -> DataFrame:
    """(string, ratio) for counts (string, toxic, ordinary): log P(last sign | the others) of toxic minus ordinary text.

    ``shared`` is the lower order: how many signs precede the shorter string, against all that end a string of its start.
    """
    sign = 1 << SIGN_BITS
    rows = counts.withColumns({"context": F.expr(f"string div {sign}"), "shorter": F.expr(f"string % {sign ** (ORDER - 1)}")})
    # A window holds at most as many rows as there are signs, or one row per shorter string.
    shorter = rows.groupBy("shorter").agg(F.count("*").alias("before")).withColumn(
        "shared", F.col("before") / F.sum("before").over(Window.partitionBy(F.expr(f"shorter div {sign}"))))
    own, probability = Window.partitionBy("context"), {}
    for label in ("toxic", "ordinary"):
        total, kinds = F.sum(label).over(own), F.sum((F.col(label) > 0).cast("int")).over(own)
        probability[label] = F.when(total > 0, (F.greatest(F.col(label) - DISCOUNT, F.lit(0)) + DISCOUNT * kinds * F.col("shared"))
                                    / total).otherwise(F.col("shared"))
    return rows.join(shorter, "shorter").select(
        F.col("string").cast("int").alias("string"),
        (F.log(probability["toxic"]) - F.log(probability["ordinary"])).cast("float").alias("ratio"))


def packed(table: np.ndarray) -> bytes:
    """The table for the way to other machines; most strings never occur, so it shrinks to the size of the rest."""
    return zlib.compress(table.tobytes(), 1)


@lru_cache(maxsize=1)
def unpacked(table: bytes) -> np.ndarray:
    """The table again; a Python worker keeps the last one."""
    return np.frombuffer(zlib.decompress(table), np.float32)


def evidence(table: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Per text: mean log ratio of the whole text, of its worst windows, and of the worst window."""
    raw, offsets = text_buffers(texts)
    sums = np.concatenate([[0.0], np.cumsum(table[strings_of(raw)], dtype=np.float64)])
    out = np.zeros((len(texts), 3))
    for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        if end == start:
            continue
        own = sums[start:end + 1]
        width = min(WINDOW, end - start)
        windows = (own[width:] - own[:-width]) / width
        worst = max(1, len(windows) // WORST_SHARE)
        out[i] = ((own[-1] - own[0]) / (end - start),
                  np.partition(windows, len(windows) - worst)[-worst:].mean(), windows.max())
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Intercept and slopes of a lightly regularised logistic curve, by Newton's method."""
    x, weights = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curvature = x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curvature, x.T @ (y - p) - 0.1 * weights)
    return weights


@dataclass
class ToxicityModel:
    table: bytes  # packed log ratio of every string of four signs
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        x = (evidence(unpacked(self.table), texts) - self.centre) / self.spread
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + x @ self.weights[1:], -30, 30)))


def _count_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the strings of a task per class before they are shuffled."""
    held: dict[int, list] = {0: [], 1: []}

    def merged(label: int) -> tuple[np.ndarray, np.ndarray]:
        strings, where = np.unique(np.concatenate([s for s, _ in held[label]]), return_inverse=True)
        return strings, np.bincount(where, np.concatenate([c for _, c in held[label]])).astype(np.int64)

    for batch in batches:
        for part in slices(batch, "text"):
            labels = part.column("toxic").to_numpy(zero_copy_only=False)
            for label in (0, 1):
                own = part.filter(pa.array(labels == label))
                if own.num_rows:
                    held[label].append(np.unique(strings_of(text_buffers(own.column("text"))[0]), return_counts=True))
                if len(held[label]) > 64:
                    held[label] = [merged(label)]
    for label in (0, 1):
        if held[label]:
            strings, counts = merged(label)
            for start in range(0, len(strings), 1 << 16):
                end = start + (1 << 16)
                n = pa.array(counts[start:end])
                none = pa.array(np.zeros(len(n), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(strings[start:end].astype(np.int64)), n if label else none, none if label else n],
                    names=["string", "toxic", "ordinary"])


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit on rows (text, toxic); rows with another label than 0 or 1, or without text, are left out.

    Counts come from four fifths of the texts and the curve from the rest,
    told apart by the text itself so that copies stay together.
    """
    known = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).filter(
        "toxic in (0, 1) and text is not null")
    aside = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    counts = (known.filter(~aside).mapInArrow(_count_strings, "string long, toxic long, ordinary long")
              .groupBy("string").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))
    counts = Scratch(labelled.sparkSession, "toxicity").write(counts, "strings")
    table = np.zeros(1 << SIGN_BITS * ORDER, dtype=np.float32)
    ratios = log_ratios(counts).toArrow()
    table[ratios["string"].to_numpy()] = ratios["ratio"].to_numpy()
    table = packed(table)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = evidence(unpacked(table), part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic"), *(pa.array(found[:, k]) for k in range(3))], names=["toxic", "a", "b", "c"])

    sample = (known.filter(aside).mapInArrow(measure, "toxic int, a double, b double, c double")
              .limit(CURVE_SAMPLE).toArrow())
    x = np.column_stack([sample[c].to_numpy() for c in "abc"]).reshape(-1, 3)
    y = sample["toxic"].to_numpy().astype(float)
    if not len(x):
        return ToxicityModel(table, np.zeros(3), np.ones(3), np.zeros(4))
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    return ToxicityModel(table, centre, spread, fit_logistic((x - centre) / spread, y))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with doc_id, score (0 to 1, higher is more toxic) and predicted (1 from ``threshold`` on).

    Whole texts are scored; null and empty ones get the score of a text
    without evidence.  Repeated rows each give a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(shared.value.scores(part.column("text")))],
                    names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
