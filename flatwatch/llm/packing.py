"""Pack tokenised documents into training sequences of a fixed length, without padding.

Every task packs the documents it reads and keeps a fixed number of windows
open.  A document goes whole into the window that it fills best.  When none
has room for it, its first tokens fill up the fullest window, which is written
out, and the rest is placed anew.  At its end a task merges what its open
windows hold, so that at most one stays unfilled; these last ones are merged
over growing groups of tasks, and the very last is split into powers of two.

Tokens come from a byte-level BPE tokenizer.  Such a tokenizer never joins
text with the white space behind it, so texts are cut there and each distinct
piece is encoded once, by tiktoken where it gives the same ids.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatwatch.llm.scratch import Scratch
from flatwatch.llm.textarrays import slices

LENGTH = 2048
END = 1
OPEN_WINDOWS = 64
#: Unfilled windows that one task merges.
MERGED_TASKS = 256
WORD = 4  # bytes of a token id
#: Distinct pieces that a Python worker remembers before it starts afresh.
REMEMBERED = 1_000_000

#: White space as Unicode defines it.
SPACE = "\t-\r \x85\xa0  -     　"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: How byte-level tokenizers split a text into words, numbers, signs and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WIDE_SPACE = re.compile(f" [{SPACE}]")
PACKED = ("start bigint, doc_tokens bigint, ids binary, sequence_id bigint, offset bigint, lane bigint")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_of() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printing ones stand for themselves."""
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printing]
    return {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(others)}


class Pieces(dict):
    """Token ids of pieces of text as little-endian 32-bit numbers, encoded when first asked for."""

    def __init__(self, encode, before: str = ""):
        self.encode, self.before = encode, before

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = ids = array("I", self.encode(self.before + piece)).tobytes()
        return ids


class Encoder:
    """Token ids of whole texts from a byte-level BPE tokenizer's file."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(path)
        special = {token.content for token in self.exact.get_added_tokens_decoder().values()}
        byte, vocabulary = byte_of(), self.exact.get_vocab()
        quick = tiktoken.Encoding("pieces", pat_str=SPLIT, special_tokens={}, mergeable_ranks={
            bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special})
        # Beyond Latin letters the two libraries may know different versions of Unicode.
        latin, special = re.compile("[\0-\u024f]*"), re.compile("|".join(map(re.escape, special)) or "(?!)")

        def encode(piece: str) -> list[int]:
            if (piece.isascii() or latin.fullmatch(piece)) and not special.search(piece):
                return quick.encode_ordinary(piece)
            return self.exact.encode(piece, add_special_tokens=False).ids

        self.any, self.spaced = Pieces(encode), Pieces(encode, " ")

    def __call__(self, text: str) -> bytes:
        if WIDE_SPACE.search(text):
            return b"".join(map(self.any.__getitem__, PIECE.findall(text)))
        first, *rest = text.split(" ")
        return (self.any[first] if first else b"") + b"".join(map(self.spaced.__getitem__, rest))


@cache
def encoder(path: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(path)


@dataclass
class Piece:
    """A stretch of one document's tokens."""

    doc: object
    start: int
    doc_tokens: int
    ids: memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // WORD

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc, self.start, self.doc_tokens, self.ids[:tokens * WORD]),
                Piece(self.doc, self.start + tokens, self.doc_tokens, self.ids[tokens * WORD:]))


@dataclass
class Window:
    number: int
    pieces: list[Piece] = field(default_factory=list)
    filled: int = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.filled += piece.length


class Packer:
    """Open windows of one task."""

    def __init__(self, length: int, most_open: int, first_number: int):
        self.length, self.most_open, self.open = length, most_open, []
        # Numbers leave room for the parts that an unfilled window can be split into.
        self.number, self.step = first_number, length.bit_length()

    def new(self) -> Window:
        self.number += self.step
        return Window(self.number - self.step)

    def place(self, piece: Piece) -> Iterator[Window]:
        """Put a piece where it fits best; yield the windows that are full by then."""
        while piece.length >= self.length:
            head, piece = piece.cut(self.length)
            window = self.new()
            window.add(head)
            yield window
        while piece.length:
            fits = [w for w in self.open if w.filled + piece.length <= self.length]
            if fits:
                window = max(fits, key=lambda w: w.filled)
            elif len(self.open) < self.most_open:
                window = self.new()
                self.open.append(window)
            else:
                window = max(self.open, key=lambda w: w.filled)
            head, piece = piece.cut(self.length - window.filled)
            window.add(head)
            if window.filled == self.length:
                self.open.remove(window)
                yield window

    def merge(self, windows: list[Window]) -> Iterator[Window]:
        """Fill the fullest windows with what the emptiest hold; at most one is unfilled and comes last."""
        waiting = sorted(windows, key=lambda w: w.filled)
        while waiting:
            window = waiting.pop()
            while window.filled < self.length and waiting:
                piece = waiting[0].pieces.pop()
                head, rest = piece.cut(min(piece.length, self.length - window.filled))
                window.add(head)
                waiting[0].filled -= head.length
                if rest.length:
                    waiting[0].pieces.append(rest)
                if not waiting[0].filled:
                    del waiting[0]
            yield window


def split_window(window: Window) -> Iterator[Window]:
    """A window's tokens in windows whose lengths are powers of two."""
    pieces = window.pieces[::-1]
    for part, bit in enumerate(b for b in reversed(range(window.filled.bit_length())) if window.filled >> b & 1):
        out = Window(window.number + part)
        while out.filled < 1 << bit:
            head, rest = pieces.pop().cut((1 << bit) - out.filled)
            out.add(head)
            if rest.length:
                pieces.append(rest)
        yield out


class Rows:
    """Collects pieces of windows as rows of an Arrow table."""

    def __init__(self, doc_type: pa.DataType):
        self.schema = pa.schema([
            ("doc_id", doc_type), ("start", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary()),
            ("sequence_id", pa.int64()), ("offset", pa.int64()), ("lane", pa.int64())])
        self.rows, self.tokens = [], 0

    def add(self, window: Window, lane: int | None = None) -> None:
        offset = 0
        for p in window.pieces:
            self.rows.append((p.doc, p.start, p.doc_tokens, bytes(p.ids), window.number, offset, lane))
            offset += p.length
        self.tokens += window.filled

    def take(self) -> pa.RecordBatch:
        columns = zip(*self.rows, strict=True) if self.rows else [[]] * len(self.schema)
        batch = pa.RecordBatch.from_arrays(
            [pa.array(list(c), f.type) for c, f in zip(columns, self.schema, strict=True)], schema=self.schema)
        self.rows, self.tokens = [], 0
        return batch


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END,
                   most_open: int = OPEN_WINDOWS) -> DataFrame:
    """Every document's tokens in pieces: doc_id, start, doc_tokens, ids, sequence_id and offset.

    A document is its text's tokens and the id ``end``; a null text has no
    other token.  ``ids`` are little-endian 32-bit numbers, ``start`` counts the
    document's tokens before the piece and ``offset`` the sequence's.  Sequences
    hold ``length`` tokens, but for up to one for each smaller power of two.
    Repeated rows are packed as documents of their own.
    """
    kind, scratch = docs.schema["doc_id"].dataType.simpleString(), Scratch(docs.sparkSession, "packing")
    schema = f"doc_id {kind}, {PACKED}"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lane, encode, rows = TaskContext.get().partitionId(), encoder(tokenizer), None
        packer = Packer(length, most_open, lane << 33)
        for batch in batches:
            rows = rows or Rows(batch.schema.field("doc_id").type)
            for part in slices(batch, "text"):
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = encode(text or "") + end.to_bytes(WORD, "little")
                    for window in packer.place(Piece(doc, 0, len(ids) // WORD, memoryview(ids))):
                        rows.add(window)
                    if rows.tokens > 1 << 20:
                        yield rows.take()
        if rows:
            for window in packer.merge(packer.open):
                rows.add(window, None if window.filled == length else lane)
            yield rows.take()

    def merge(last: bool):
        def run(table: pa.Table) -> pa.Table:
            windows: dict[int, Window] = {}
            for doc, start, tokens, ids, number, _, _ in sorted(
                    zip(*(c.to_pylist() for c in table.columns), strict=True), key=lambda row: row[4:6]):
                windows.setdefault(number, Window(number)).add(Piece(doc, start, tokens, memoryview(ids)))
            rows, lane = Rows(table.schema.field("doc_id").type), table.column("lane")[0].as_py()
            for window in Packer(length, most_open, 0).merge(list(windows.values())):
                if window.filled == length:
                    rows.add(window)
                elif last:
                    for part in split_window(window):
                        rows.add(part)
                else:
                    rows.add(window, lane // MERGED_TASKS)
            return pa.Table.from_batches([rows.take()])

        return run

    packed = scratch.write(docs.select("doc_id", "text").mapInArrow(pack, schema), "packed")
    done, left, step = packed.filter("lane is null"), packed.filter("lane is not null"), 0
    lanes = left.agg(F.max("lane")).first()[0]
    while lanes is not None:
        last, step = lanes < MERGED_TASKS, step + 1
        merged = scratch.write(left.groupBy(F.floor(F.col("lane") / MERGED_TASKS)).applyInArrow(merge(last), schema),
                               f"merged-{step}")
        done, left = done.union(merged.filter("lane is null")), merged.filter("lane is not null")
        lanes = None if last else left.agg(F.max("lane")).first()[0]
    return done.drop("lane")


def summarise_pieces(packed: DataFrame) -> DataFrame:
    """Place, length and checksum of every piece."""
    return packed.select("doc_id", "start", F.expr(f"octet_length(ids) div {WORD}").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
