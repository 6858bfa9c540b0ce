"""Exact top-k inner products over an impact-ordered index of quantised vectors.

A candidate's components are its postings.  They are sorted into segments by
impact: segment s holds the components of magnitude 2**s to 2**(s + 1) - 1.
Segments are added to the scores from the highest impact down, for a block of
queries at a time.  What the remaining segments can still add is bounded by
the lengths of the two vectors (Cauchy-Schwarz), so a search stops only when
the bound proves that few candidates can be among the best; those are then
scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flatwatch.session import run_dir
from flatwatch.sources.store import write_table

SCALE = 64
QUERY_BLOCK = 2_048
CANDIDATE_BLOCK = 16_384
#: Rows of a score matrix held at a time.
QUERY_ROWS = 128
#: Stop when at most this many times k candidates per query can still be members.
POSSIBLE = 8


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, dim, levels): floor(scale * x) of each component as packed 64-bit integers.

    Vectors that are null, empty, or hold a null or non-finite component are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, kept, levels = batch.column("vec_id"), [], []
            for i, vector in enumerate(batch.column("embedding")):
                values = vector.values
                if values is None or not len(values) or values.null_count:
                    continue
                x = values.to_numpy(zero_copy_only=False).astype(np.float64)
                if np.isfinite(x).all():
                    kept.append(i)
                    levels.append(np.floor(scale * x).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(kept, pa.int64())), pa.array([len(x) for x in levels], pa.int32()),
                 pa.array([x.tobytes() for x in levels], pa.binary())], names=["vec_id", "dim", "levels"])

    return vectors.filter(F.col("vec_id").isNotNull()).select("vec_id", "embedding").mapInArrow(
        run, "vec_id long, dim int, levels binary")


def best_of_block(q_ids: np.ndarray, q: np.ndarray, c_ids: np.ndarray, c: np.ndarray, k: int):
    """(query row, candidate row, score) of each query's k best candidates of a block, ties to the smaller id."""
    largest = max(1, np.abs(q).max(initial=0)) * max(1, np.abs(c).max(initial=0)) * q.shape[1]
    kind = np.float32 if largest < 1 << 23 else np.float64 if largest < 1 << 52 else np.int64
    segment = np.frexp(np.abs(c).astype(np.float64))[1]
    q, c = q.astype(kind), c.astype(kind)
    length = np.sqrt((q.astype(np.float64) ** 2).sum(axis=1))[:, None]
    order = sorted(set(segment[segment > 0].tolist()), reverse=True)
    scores = np.zeros((len(q), len(c)), dtype=kind)
    own = q_ids[:, None] == c_ids[None, :]
    possible = ~own
    for level in order:
        scores += q @ np.where(segment == level, c, 0).T
        rest = np.where(segment < level, c, 0).astype(np.float64)
        slack = length * np.sqrt((rest ** 2).sum(axis=1))[None, :] * (1 + 1e-9)
        lower = np.where(own, -np.inf, scores - slack)
        if len(c) > k:
            least = np.partition(lower, len(c) - k, axis=1)[:, len(c) - k]
            possible = ~own & (scores + slack >= least[:, None])
        if possible.sum() <= POSSIBLE * k * len(q):
            break
    row, column = np.nonzero(possible)
    exact = np.concatenate([(q[row[i:i + 65536]] * c[column[i:i + 65536]]).sum(axis=1)
                            for i in range(0, max(1, len(row)), 65536)]).astype(np.int64)
    by = np.lexsort((c_ids[column], -exact, row))
    row, column, exact = row[by], column[by], exact[by]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], column[rank < k], exact[rank < k]


def one_per_id(rows: DataFrame) -> DataFrame:
    """One row per vec_id of (vec_id, dim, levels)."""
    return rows.groupBy("vec_id").agg(F.min(F.struct("dim", "levels")).alias("first")).select("vec_id", "first.*")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best of ``vectors`` for each row of ``queries``.

    Both have vec_id and embedding.  A query's own vec_id is no candidate, and
    vectors meet only those of their own length.  Scores are integers and
    exact; ties go to the smaller vec_id, and a query with fewer candidates
    gets all of them.  Rows that share a vec_id count once, with the first of
    their vectors in order of length and bytes.  Queries and candidates meet block by block, so a task
    holds one block of each and every block returns k rows per query.
    """
    spark = vectors.sparkSession
    root = run_dir(spark, "vector-search")
    candidates = write_table(one_per_id(quantised(vectors, scale)), f"{root}/candidates")
    asked = write_table(one_per_id(quantised(queries, scale)), f"{root}/queries")
    q_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    c_blocks = max(1, -(-candidates.count() // CANDIDATE_BLOCK))

    def block(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = asked.withColumn("q_block", block(q_blocks)).withColumn("c_block", every(c_blocks))
    right = candidates.withColumn("c_block", block(c_blocks)).withColumn("q_block", every(q_blocks))
    keys = ["dim", "q_block", "c_block"]

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        def unpack(t: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            ids = t["vec_id"].to_numpy()
            return ids, np.frombuffer(b"".join(t["levels"].to_pylist()), np.int64).reshape(len(ids), -1)

        parts = []
        if len(query_rows) and len(candidate_rows):
            (q_ids, q), (c_ids, c) = unpack(query_rows), unpack(candidate_rows)
            for i in range(0, len(q), QUERY_ROWS):
                row, column, score = best_of_block(q_ids[i:i + QUERY_ROWS], q[i:i + QUERY_ROWS], c_ids, c, k)
                parts.append((q_ids[i:i + QUERY_ROWS][row], c_ids[column], score))
        columns = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
