"""Language of a text by a string kernel.

Two texts are as similar as the byte n-grams they share: the kernel counts
n-grams of one to three bytes present in both, each length normalised on its
own and the lengths added up (a blended spectrum).  Nyström landmarks stand
for the training texts, and kernel ridge regression learns one language
against the rest.  The kernel is linear in n-gram presence, so landmarks and
coefficients multiply into one matrix and a batch of texts is scored by a
matrix product per n-gram length.

One more output is learned with the same target for every text: its likeness
to the labelled texts as a whole.  A text in two known languages is claimed by
neither but is still like them; a text in an unknown one is not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatwatch.llm.textarrays import LETTERS, fold, slices, text_buffers

UNKNOWN = "und"
#: Columns per n-gram length; longer n-grams are hashed.
WIDTHS = (1 << 8, 1 << 12, 1 << 13)
#: Training texts and landmarks at most.
TRAINING_TEXTS = 1_500
LANDMARKS = 300
RIDGE = 1e-3


def presence(texts: pa.Array) -> list[np.ndarray]:
    """Per n-gram length, a 0/1 matrix of texts by n-grams."""
    raw, offsets = text_buffers(texts)
    letters = LETTERS[fold(raw)].astype(np.uint32)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    ends = np.repeat(offsets[1:], np.diff(offsets))
    out, code = [], np.zeros(len(raw), dtype=np.uint32)
    for n, width in enumerate(WIDTHS):
        code = code[:len(raw) - n] << np.uint32(8) if n else code
        code = code | letters[n:]
        whole = np.arange(len(code)) + n < ends[:len(code)]  # n-grams end with their text
        slot = code if width == 256 else (code * np.uint32(0x9E3779B1)) >> np.uint32(33 - width.bit_length())
        found = np.zeros((len(texts), width), dtype=np.float32)
        found[row[:len(code)][whole], slot[whole]] = 1
        out.append(found)
    return out


def normalised(found: list[np.ndarray]) -> list[np.ndarray]:
    return [m / np.sqrt(np.maximum(m.sum(axis=1, keepdims=True), 1)) for m in found]


@dataclass
class LanguageModel:
    languages: list[str]
    weights: list[np.ndarray]  # per n-gram length, n-grams by languages and likeness

    def judged(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The scores, and per text its likeness: about 1 for learned languages, 0 without a shared n-gram."""
        total = sum(m @ w for m, w in zip(normalised(presence(texts)), self.weights, strict=True))
        return np.clip((total[:, :-1] + 1) / 2, 0, 1), total[:, -1]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Texts by languages, about 1 for the own language and 0 for others."""
        return self.judged(texts)[0]


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            bits = np.packbits(np.hstack(presence(part.column("text"))).astype(np.uint8), axis=1)
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([r.tobytes() for r in bits], pa.binary())],
                                             names=["lang", "found"])


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Fit on rows (doc_id, text, lang); rows without a language or a letter are left out.

    At most about ``TRAINING_TEXTS`` texts are drawn, equally many per
    language where there are enough.  A task sends back which n-grams a text
    holds, never the text, so long texts cost the driver no more than short ones.
    """
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], [])
    each = max(1, TRAINING_TEXTS // len(sizes))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, each / n))])
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    rows = (known.filter(draw < share[F.col("lang")]).select("lang", "text")
            .mapInArrow(_sampled, "lang string, found binary").limit(2 * TRAINING_TEXTS).toArrow())
    if not len(rows):
        return LanguageModel([], [])
    languages = sorted(set(rows["lang"].to_pylist()))
    order = np.array([languages.index(x) for x in rows["lang"].to_pylist()])
    bits = np.frombuffer(b"".join(rows["found"].to_pylist()), np.uint8).reshape(len(rows), -1)
    found = np.split(np.unpackbits(bits, axis=1).astype(np.float32), np.cumsum(WIDTHS)[:-1], axis=1)
    x = np.hstack(normalised(found))
    target = np.where(order[:, None] == np.arange(len(languages)), 1.0, -1.0)
    target = np.column_stack([target, np.ones(len(x))])
    landmarks = x[np.random.default_rng(0).permutation(len(x))[:LANDMARKS]]
    near, own = (x @ landmarks.T).astype(float), (landmarks @ landmarks.T).astype(float)
    # Each language weighs the same, however few texts it has.
    balance = (1 / np.bincount(order))[order][:, None] * len(x) / len(languages)
    left = near.T @ (near * balance) + RIDGE * len(x) * own + 1e-6 * len(x) * np.eye(len(own))
    coefficients = np.linalg.solve(left, near.T @ (target * balance))
    return LanguageModel(languages, np.split((landmarks.T @ coefficients).astype(np.float32), np.cumsum(WIDTHS)[:-1]))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row: doc_id, lang_pred and score (0 to 1).

    A null text and one without a letter are ``und`` with score 0, as is every
    text if the model has learned no language.  Ties go to the language first
    in code-point order.  Repeated rows each give a row.
    """
    return _predicted(docs.select("doc_id", "text"), model).select("doc_id", "lang_pred", "score")


def keep_languages(docs: DataFrame, model: LanguageModel, least_likeness: float) -> DataFrame:
    """The rows of ``docs`` that are like the learned languages by ``least_likeness`` or more; columns stay."""
    claimed = _predicted(docs.select("text", F.struct("*").alias("row")), model).filter(
        (F.col("lang_pred") != UNKNOWN) & (F.col("likeness") >= least_likeness))
    return claimed.select("row.*")


def _predicted(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """``rows`` without text, with lang_pred, score and likeness."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    carried = [c for c in rows.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array([*model.languages, UNKNOWN])
        for batch in batches:
            for part in slices(batch, "text"):
                has = part.column("has_letter").to_numpy(zero_copy_only=False) & bool(model.languages)
                best, score = np.full(len(part), len(model.languages)), np.zeros(len(part))
                likeness = np.zeros(len(part))
                if has.any():
                    found, likeness = (x.astype(np.float64) for x in model.judged(part.column("text")))
                    best = np.where(has, found.argmax(axis=1), best)
                    score = np.where(has, found.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in carried), names.take(pa.array(best)), pa.array(score), pa.array(likeness)],
                    names=[*carried, "lang_pred", "score", "likeness"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    schema = T.StructType([*(rows.schema[c] for c in carried), T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("likeness", T.DoubleType())])
    return rows.select("*", has_letter).mapInArrow(run, schema)
