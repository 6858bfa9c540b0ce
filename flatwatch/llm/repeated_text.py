"""Remove long byte strings that occur more than once in a corpus, found by anchors and rolling hashes.

Strings of the full length are named by a rolling hash, so equal ones are found
by one sum per name, without a global order.  Most positions are never named.  Of the shorter strings (five eighths of
the length) inside every full-length string, the one with the smallest hash is
its anchor; equal strings have equal anchors, so a position can repeat only if
its anchor does.  Neighbouring positions share an anchor and form a run:

1. Runs are named by their anchor.  An anchor that occurs once settles its run.
2. Then by the whole text the run's strings cover.  Runs that agree in it repeat
   position by position, and one of them stands for all from here on.
3. What is left is named at each position by its full-length string.

Two strings count as equal if their anchors' names and their own agree, 128 bits in all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatwatch.llm.scratch import Scratch
from flatwatch.llm.textarrays import BASE, BYTE_VALUES, INVERSE, mix, powers, slices, text_buffers

LENGTH = 400
#: Bytes of text whose strings are hashed at once.
SLICE = 1 << 17


class Names:
    """Hashes of any substring of a byte buffer, from prefix sums."""

    def __init__(self, raw: np.ndarray):
        self.sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[raw] * powers(BASE, len(raw)), out=self.sums[1:])
        self.back = powers(INVERSE, len(raw) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def runs_of(raw: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one anchor: (text, start, count, anchor name, name of the covered text)."""
    part = max(1, length * 5 // 8)
    if len(raw) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    names = Names(raw)
    at = np.arange(len(raw) - part + 1)
    short = names.of(at, at + part)
    # The place in the low half breaks ties to the left, as it would in any copy of the string.
    anchor = sliding_least((short >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64), length - part + 1)
    anchor = (anchor & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    starts = np.flatnonzero(np.arange(len(anchor)) + length <= offsets[text + 1])
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    new = np.concatenate([[True], (anchor[starts[1:]] != anchor[starts[:-1]]) | (text[starts[1:]] != text[starts[:-1]])])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(starts)))
    start = starts[first]
    covered = names.of(start, start + count - 1 + length) ^ count.astype(np.uint64)
    return (text[start], start - offsets[text[start]], count, short[anchor[start]].view(np.int64),
            covered.view(np.int64))


def anchored_runs(docs: DataFrame, length: int) -> DataFrame:
    """(doc, start, count, anchor, covered) of every run of every text of (doc, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE, most_rows=4096):
                raw, offsets = text_buffers(part.column("text"))
                # A text longer than a slice is cut; the cuts overlap, so that every string lies whole in one.
                for at in range(0, max(1, len(raw)), SLICE if len(offsets) == 2 else len(raw) + 1):
                    inside = raw[at:at + SLICE + length - 1] if len(offsets) == 2 else raw
                    text, start, count, anchor, covered = runs_of(
                        inside, np.array([0, len(inside)]) if len(offsets) == 2 else offsets, length)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc").take(pa.array(text)), pa.array((start + at).astype(np.int32)),
                         pa.array(count.astype(np.int32)), pa.array(anchor), pa.array(covered)],
                        names=["doc", "start", "count", "anchor", "covered"])

    return docs.mapInArrow(run, "doc long, start int, count int, anchor long, covered long")


def packed(docs: DataFrame) -> DataFrame:
    """(doc, packed): texts compressed before they are shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        pack = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = (t.as_buffer() or b"" for t in part.column("text").cast(pa.binary()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array([pack.compress(t) for t in texts], pa.binary())],
                    names=["doc", "packed"])

    return docs.mapInArrow(run, "doc long, packed binary")


def _unpacked(batch: pa.RecordBatch) -> Iterator[bytes]:
    import zstandard

    unpack = zstandard.ZstdDecompressor()
    return (unpack.decompress(t.as_buffer()) for t in batch.column("packed"))


def _ranges(value: pa.Scalar) -> np.ndarray:
    """An array of (start, count, anchor) or (start, count) structs as rows of numbers, by start."""
    found = value.values
    if found is None or not len(found):
        return np.zeros((0, 2), dtype=np.int64)
    rows = np.column_stack([found.field(k).to_numpy() for k in range(found.type.num_fields)]).astype(np.int64)
    return rows[np.argsort(rows[:, 0], kind="stable")]


def _position_names(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("doc").to_numpy()
            for doc, text, ranges in zip(docs, _unpacked(batch), batch.column("ranges"), strict=True):
                ranges = _ranges(ranges)
                for own in np.split(ranges, np.flatnonzero(np.diff(ranges[:, 0] // SLICE)) + 1):
                    low = own[0, 0]
                    start = np.concatenate([np.arange(s, s + n) for s, n, _ in own - [low, 0, 0]])
                    names = Names(np.frombuffer(text[low:low + start.max() + length], np.uint8)).of(start, start + length)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(start), doc)), pa.array((start + low).astype(np.int32)),
                         pa.array(np.repeat(own[:, 2], own[:, 1])), pa.array(names.view(np.int64))],
                        names=["doc", "start", "anchor", "name"])

    return run


def cut(text: bytes, ranges: np.ndarray, length: int) -> tuple[int, int, list[memoryview]]:
    """Bytes and maximal spans covered by strings that start in ``ranges``, and the parts of the text between them."""
    whole = memoryview(text)
    if not len(ranges):
        return 0, 0, [whole]
    end = np.maximum.accumulate(ranges[:, 0] + ranges[:, 1] - 1 + length)
    first = np.concatenate([[True], ranges[1:, 0] > end[:-1]])
    start, end = ranges[first, 0], end[np.append(first[1:], True)]
    kept = [whole[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(text)], strict=True)]
    return int((end - start).sum()), len(start), kept


def repeated_starts(docs: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """(doc, start, count): starts of every string of ``length`` bytes that also starts elsewhere."""
    runs = scratch.write(anchored_runs(docs, length), "runs")
    # Sums are written before they are joined, so that Spark can split a frequent anchor's or name's rows.
    anchors = scratch.write(runs.groupBy("anchor").count().filter("count > 1").select("anchor"), "anchors")
    shared = scratch.write(runs.join(anchors, "anchor", "left_semi"), "shared-anchors")
    scratch.remove("runs")
    kinds = scratch.write(shared.groupBy("anchor", "covered").agg(
        F.count("*").alias("runs"), F.min(F.struct("doc", "start", "count", "anchor")).alias("first")), "kinds")
    whole = shared.join(kinds.filter("runs > 1"), ["anchor", "covered"], "left_semi").select("doc", "start", "count")
    varied = scratch.write(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1"), "varied")
    open_runs = kinds.join(varied, "anchor", "left_semi").select("first.*").groupBy("doc").agg(
        F.collect_list(F.struct("start", "count", "anchor")).alias("ranges"))
    positions = scratch.write(packed(docs).join(open_runs, "doc").mapInArrow(
        _position_names(length), "doc long, start int, anchor long, name long"), "positions")
    again = scratch.write(positions.groupBy("anchor", "name").count().filter("count > 1").select("anchor", "name"), "again")
    single = positions.join(again, ["anchor", "name"], "left_semi").select("doc", "start", F.lit(1).alias("count"))
    return whole.union(single)


def remove_repeats(docs: DataFrame, length: int = LENGTH, with_text: bool = True) -> DataFrame:
    """Per row: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and, ``with_text``, kept: the remaining bytes.

    Every byte covered by a string of ``length`` bytes that also starts
    anywhere else, in the same text or another, is removed; strings are judged
    on the input, overlaps count, and no string crosses two texts.  A null
    text is empty.  Repeated rows are copies of each other; rows that share a
    doc_id must share the text.  A row without a doc_id gets a hash of its text as one.
    ``kept`` can end inside a character where a repeat did.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce("doc_id", F.xxhash64("text")).cast("long").alias("doc"),
                       F.coalesce("text", F.lit("")).alias("text"))
    starts = repeated_starts(rows, length, Scratch(spark, "repeated-text"))
    ranges = starts.groupBy("doc").agg(F.collect_list(F.struct("start", "count")).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, found = batch.slice(at, 256), []
                for text, ranges in zip(_unpacked(part), part.column("ranges"), strict=True):
                    removed, spans, kept = cut(text, _ranges(ranges), length)
                    digest = hashlib.sha256()
                    for k in kept:
                        digest.update(k)
                    found.append((len(text), removed, spans, digest.hexdigest(), b"".join(kept) if with_text else None))
                size, removed, spans, digests, kept = zip(*found, strict=True)
                columns = [part.column("doc"), pa.array(size), pa.array(removed), pa.array(spans), pa.array(digests)]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(kept, pa.binary())] * with_text, names=names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept"] * with_text
    return packed(rows).join(ranges, "doc", "left").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text)
