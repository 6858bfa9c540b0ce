"""Token counts of whole texts for a SentencePiece BPE model.

No piece of such a model spans a change from text to space or a line break,
so a text's token count is the sum over its pre-tokens: a run of spaces with
the characters behind it.  Each distinct pre-token is counted once and joined
to the documents' pre-token frequencies; token ids are never built.

The join happens inside the task that scans the documents.  Shuffled to a
global table, the frequencies of a corpus take several times its own size,
while a task already meets each common pre-token thousands of times.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatwatch.llm.textarrays import slices

SPACE = "▁"  # the model writes a space as this character and reads both alike
PRE_TOKEN = re.compile(r" *[^ \n]+| +|\n")
TOKEN_LIMIT = 4096
#: Distinct pre-tokens a task remembers before it starts afresh.
REMEMBERED = 500_000


def check_pieces(pieces: list[str]) -> None:
    """Refuse a model in which pre-tokens cannot be counted on their own."""
    crossing = [p for p in pieces if re.search(f"[^{SPACE}]{SPACE}|\n", p)]
    if crossing:
        raise ValueError(f"pieces span pre-tokens: {crossing[:5]}")


def _counter(model_path: str):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    check_pieces([model.id_to_piece(i) for i in range(model.get_piece_size())])

    def count(pre_tokens: list[str]) -> list[int]:
        # The line break shields the pre-token from the space the model puts before a text.
        lead = len(model.encode("\n"))
        return [len(x) - lead for x in model.encode(["\n" + p for p in pre_tokens], num_threads=1)]

    return count


def token_counts(docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per row: doc_id, n_bytes, n_tokens and over_limit (n_tokens > ``limit``).

    A null text counts as empty: 0 bytes, 0 tokens.  Repeated rows each give a
    row; other columns of ``docs`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, known = _counter(model_path), {}
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [(" " + t).replace(SPACE, " ") if t else "" for t in part.column("text").to_pylist()]
                frequencies = [Counter(PRE_TOKEN.findall(t)) for t in texts]
                if len(known) > REMEMBERED:
                    known = {}
                new = [p for p in set().union(*frequencies) if p not in known]
                known.update(zip(new, count(new), strict=True))
                totals = [sum(known[p] * n for p, n in f.items()) for f in frequencies]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("n_bytes"), pa.array(totals, pa.int64())],
                    names=["doc_id", "n_bytes", "n_tokens"],
                )

    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return rows.mapInArrow(run, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
