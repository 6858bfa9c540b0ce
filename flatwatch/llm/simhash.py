"""Near-duplicate documents by SimHash, with Golay-code fuzzy hashing as the search for close fingerprints.

A 64-bit fingerprint is cut into segments of 22, 21 and 21 bits, each read as
a word of the perfect (23, 12) Golay code with leading zeros.  A segment's
keys are the codewords at distance 4 or less (one or six of them): two
segments that differ in at most two bits always share one, because the
codeword nearest to the point midway is that close to both.

Four differing bits over three segments leave two cases, so equal keys find
every pair and the bit distance then decides:

- some segment is equal and another differs in two bits or less: the key is
  the equal segment with a codeword of the other;
- otherwise two segments differ in exactly one bit each.  One side of the
  pair has odd parity in the first of them; it also emits the keys of all its
  one-bit changes there, with the nearest codeword of the second segment.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatwatch.llm.components import connected_components
from flatwatch.llm.textarrays import slices
from flatwatch.session import run_dir
from flatwatch.sources.store import write_table

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
TO_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4
#: Widths of the segments, from the lowest bit up.
SEGMENTS = (22, 21, 21)
#: Generator polynomial of the (23, 12) Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY = 0b101011100011


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash over the XXH64 values of a text's word shingles, repeats included; 0 without words."""
    words = WORD.findall((text or "").encode("utf-8", "surrogatepass").translate(TO_LOWER))
    if not words:
        return 0
    import xxhash

    line = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest, width = xxhash.xxh64_intdigest, min(shingle_words, len(words))
    hashes = np.array([digest(line[s:e], SEED) for s, e in zip(starts, ends[width - 1:], strict=False)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        rows = hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) for every row, fp as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                fps = np.array([fingerprint(t, shingle_words) for t in part.column("text").to_pylist()], dtype="<u8")
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(fps.view(np.int64))],
                                                 names=["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fp long")


def syndromes(values: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial."""
    rest = values.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where((rest >> bit) & 1, rest ^ (GOLAY << (bit - 11)), rest)
    return rest


def close_codewords() -> tuple[np.ndarray, np.ndarray]:
    """Per syndrome, the error patterns of weight 4 or less, the lightest first, and how many there are."""
    patterns = [sum(1 << b for b in bits) for weight in range(5) for bits in combinations(range(23), weight)]
    table, count = np.zeros((2048, 6), dtype=np.int64), np.zeros(2048, dtype=np.int64)
    for pattern, syndrome in zip(patterns, syndromes(np.array(patterns)), strict=True):
        table[syndrome, count[syndrome]] = pattern
        count[syndrome] += 1
    return table, count


def search_keys(fps: np.ndarray, table: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keys of unsigned fingerprints: (row, key, changed); ``changed`` marks keys of one-bit changes."""
    parts, shift = [], 0
    for width in SEGMENTS:
        parts.append(((fps >> np.uint64(shift)) & np.uint64((1 << width) - 1)).astype(np.int64))
        shift += width
    syndrome = [syndromes(p) for p in parts]
    rows, keys, changed = [], [], []

    def emit(which, exact, codeword, pair, is_change):
        rows.append(which)
        keys.append((((pair << 22) | exact) << 12) | (codeword >> 11))
        changed.append(np.full(len(which), is_change))

    everyone = np.arange(len(fps))
    for i in range(3):
        for j in range(3):
            if i == j:
                continue
            pair = 3 * i + j
            for k in range(6):
                has = everyone[count[syndrome[j]] > k]
                emit(has, parts[i][has], parts[j][has] ^ table[syndrome[j][has], k], pair, False)
            if i < j:
                odd = everyone[(np.bitwise_count(parts[i]) & 1).astype(bool)]
                nearest = parts[j][odd] ^ table[syndrome[j][odd], 0]
                for bit in range(SEGMENTS[i]):
                    emit(odd, parts[i][odd] ^ (1 << bit), nearest, pair, True)
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(changed)


def close_pairs(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of different fingerprints in the distinct column ``fp`` at ``max_bits`` (4 at most) or less."""
    if not 0 <= max_bits <= 4:
        raise ValueError("the keys find every pair up to 4 differing bits")
    table, count = close_codewords()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 4096):
                own = batch.column("fp").slice(start, 4096).to_numpy()
                row, key, changed = search_keys(own.view(np.uint64), table, count)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(own[row]), pa.array(changed)],
                                                 names=["key", "fp", "changed"])

    keys = write_table(fps.mapInArrow(run, "key long, fp long, changed boolean"),
                       run_dir(fps.sparkSession, "simhash-keys"))
    a, b = keys.select("key", F.col("fp").alias("a"), "changed"), keys.filter("not changed").select(
        "key", F.col("fp").alias("b"))
    near = (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits) & (F.col("a") != F.col("b"))
    return a.join(b, (a["key"] == b["key"]) & near & (F.col("changed") | (F.col("a") < F.col("b")))).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per row: doc_id, fingerprint (16 hex digits), component_id.

    Documents are linked when their fingerprints differ in ``max_bits`` bits
    or less; component_id is the smallest doc_id reachable over links, the
    document itself included.  Texts without a word, null ones too, have
    fingerprint zero and are linked like any other.  Equal fingerprints meet
    in one node, so a group of copies costs one node however large it is.
    """
    spark = docs.sparkSession
    marked = write_table(fingerprints(docs, shingle_words), run_dir(spark, "simhash"))
    distinct = write_table(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")),
                           run_dir(spark, "simhash-distinct"))
    joined = connected_components(close_pairs(distinct.select("fp"), max_bits))
    grouped = distinct.join(joined.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    ids = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # Written before the join, so that Spark can split the rows of a fingerprint that many copies share.
    members = write_table(grouped.select("fp", "component").join(ids, "component").select("fp", "component_id"),
                          run_dir(spark, "simhash-members"))
    return marked.join(members, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group; columns stay as they are.

    Rows that repeat a kept doc_id, and rows without a doc_id, are kept.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    repeats = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)
