"""Find benchmark items in documents, also when their numbers, names or units were changed.

Texts are reduced to templates: a number, a capitalised word and a unit behind
a number each become a typed slot, other words are folded to lower case.
Windows of template words are joined by hash.  Of the windows at one
alignment of a document with an item, the slots must agree: wherever the item
repeats a value, the document must repeat the one that replaced it.

Items that such windows do not cover, being short or full of numbers and
names, are also searched as a whole, word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatwatch.llm.textarrays import BASE, INVERSE, byte_table, mix, powers, slices, text_buffers, words_of

WINDOW = 8
#: Words of a window that must not be slots; fewer say too little about a question.
LEAST_PLAIN = 5
#: Share of an item's words that a document must hold in one piece to be dropped; less can be a common phrase.
LEAST_SHARE = 0.5
#: Words that are units when they follow a number.
UNITS = ("mm cm m km in ft yd mi g kg mg lb lbs oz t l ml cl s sec min h hr hrs hour hours minute minutes second "
         "seconds day days week weeks month months year years euro euros eur dollar dollars usd cent cents pound "
         "pounds gbp czk percent degrees miles meters metres kilometers kilometres grams kilograms litres liters "
         "inches feet kmh mph w kw kwh v hz b kb mb gb tb")
FILTER_BITS = 24
PLAIN, NUMBER, NAME, UNIT = range(4)
WORD_BYTES = byte_table()
DIGIT = byte_table(letters=False)
JOINS_NUMBER = np.isin(np.arange(256), np.frombuffer(b".,:/-", np.uint8))


def _unit_hashes() -> np.ndarray:
    raw, offsets = text_buffers(pa.array([UNITS]))
    return np.sort(words_of(raw, offsets, WORD_BYTES).hash)


def sequence_hashes(hashed: np.ndarray):
    """A function of (positions, length) that gives the hash of so many words from each position on."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashed * powers(BASE, len(hashed)), dtype=np.uint64)])
    back = powers(INVERSE, len(hashed))
    return lambda at, n: mix((sums[at + n] - sums[at]) * back[at] + np.asarray(n).astype(np.uint64))


def whole_matches(text: np.ndarray, hashed: np.ndarray, lengths: list[int], keep, size: int):
    """(position, length, hash) of word sequences of the given lengths whose hashes pass ``keep``.

    Sequences longer than ``size`` are only tried where their first ``size`` words pass, so many lengths cost little.
    """
    of, found = sequence_hashes(hashed), []

    def passing(at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        at = at[at + n <= len(text)]
        at = at[text[at] == text[at + n - 1]]
        whole = of(at, n)
        good = keep(whole)
        return at[good], whole[good]

    every = np.arange(len(text))
    heads = passing(every, size)[0] if lengths and lengths[-1] > size else every
    for n in lengths:
        at, whole = passing(heads if n > size else every, n)
        found.append((at, np.full(len(at), n), whole))
    return [np.concatenate(x) for x in zip(*found, strict=True)]


def template_windows(texts: pa.Array, keep=None, size: int = WINDOW, least_plain: int = LEAST_PLAIN,
                     lengths: list[int] | None = None):
    """Windows of a batch: (text, position, hash, slot values, words of the text, length, hash of the first words).

    With ``keep``, those whose hashes pass it, and word sequences of the given
    ``lengths`` that do.  Without, all windows, and as a whole each text that they do not cover.
    """
    raw, offsets = text_buffers(texts)
    words = words_of(raw, offsets, WORD_BYTES, split_unspaced=True)
    start, end, text = words.start, words.end, words.text
    digits = np.concatenate([[0], np.cumsum(DIGIT[raw])])
    number = digits[end] > digits[start]
    # 3,000.50 is one number: later parts join the first.
    follows = np.zeros(len(start), dtype=bool)
    if len(start) > 1:
        follows[1:] = (number[1:] & number[:-1] & (text[1:] == text[:-1]) & (start[1:] - end[:-1] == 1)
                       & JOINS_NUMBER[raw[end[:-1]]])
    first = np.flatnonzero(~follows)
    end = end[np.concatenate([first[1:], [len(follows)]]) - 1] if len(first) else end
    # The hash of a joined number covers all its parts, in their order.
    part = np.arange(len(follows)) - np.repeat(first, np.diff(np.append(first, len(follows))))
    exact = np.add.reduceat(mix(words.hash + part.astype(np.uint64)), first) if len(first) else words.hash
    start, text, number, hashed = start[first], text[first], number[first], words.hash[first]
    lead = raw[start]
    second = raw[np.minimum(start + 1, max(len(raw) - 1, 0))]
    accented = (lead == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    after = np.minimum(start + np.where(accented, 2, 1), max(len(raw) - 1, 0))
    lower_next = (after < end) & (((raw[after] >= 97) & (raw[after] <= 122)) | (raw[after] >= 128))
    kind = np.where(number, NUMBER, np.where((((lead >= 65) & (lead <= 90)) | accented) & lower_next, NAME, PLAIN))
    if len(start) > 1:
        behind = np.concatenate([[False], number[:-1] & (text[1:] == text[:-1])])
        kind[behind & np.isin(hashed, _unit_hashes())] = UNIT
    token = np.where(kind == PLAIN, hashed, kind.astype(np.uint64))
    count = max(len(token) - size + 1, 0)
    window = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        window = window * np.uint64(0x9E3779B97F4A7C15) + token[k:k + count]
    window = mix(window)
    plain = np.concatenate([[0], np.cumsum(kind == PLAIN)])
    ends = np.arange(count) + size
    good = (text[:count] == text[ends - 1]) & (plain[ends] - plain[:count] >= least_plain)
    if keep is not None:
        good &= keep(window)
    at = np.flatnonzero(good)
    if keep is None:
        covered = np.zeros(len(token), dtype=bool)
        for k in range(size):
            covered[at + k] = True
        bare = np.unique(text[~covered])
        whole_at = np.searchsorted(text, bare)
        whole_length = np.searchsorted(text, bare, side="right") - whole_at
        of = sequence_hashes(exact)
        whole = of(whole_at, whole_length) if len(bare) else np.zeros(0, np.uint64)
        head = of(whole_at, np.minimum(whole_length, size)) if len(bare) else whole
    elif lengths and len(token):
        whole_at, whole_length, whole = whole_matches(text, exact, lengths, keep, size)
        head = whole
    else:
        whole_at = whole_length = np.zeros(0, np.int64)
        whole = head = np.zeros(0, np.uint64)
    values = [[raw[start[j]:end[j]].tobytes().decode("utf-8", "replace").lower()
               for j in range(i, i + size) if kind[j] != PLAIN] for i in at] + [[] for _ in whole_at]
    hashes, length = np.concatenate([window[at], whole]), np.concatenate([np.full(len(at), size), whole_length])
    heads = np.concatenate([window[at], head])
    at = np.concatenate([at, whole_at])
    begin = np.searchsorted(text, text[at])
    return [text[at], at - begin, hashes, values, np.searchsorted(text, text[at], side="right") - begin, length, heads]


def _windows(rows: DataFrame, key: str, size: int, present: np.ndarray | None = None,
             lengths: list[int] | None = None) -> DataFrame:
    """(key, at, window, slots, n_words, length, head) of every window, or of those whose bit in ``present`` is set."""
    shared = None if present is None else rows.sparkSession.sparkContext.broadcast(present)

    def keep(hashes: np.ndarray) -> np.ndarray:
        slot = hashes >> np.uint64(64 - FILTER_BITS)
        return (shared.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", most_rows=4096):
                text, at, window, slots, n_words, length, head = template_windows(
                    part.column("text"), shared and keep, size, lengths=lengths)
                yield pa.RecordBatch.from_arrays(
                    [part.column(key).take(pa.array(text)), pa.array(at), pa.array(window.view(np.int64)),
                     pa.array(slots, pa.list_(pa.string())), pa.array(n_words), pa.array(length),
                     pa.array(head.view(np.int64))],
                    names=[key, "at", "window", "slots", "n_words", "length", "head"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, "text").filter(F.col("text").isNotNull()).mapInArrow(
        run, f"{key} {kind}, at long, window long, slots array<string>, n_words long, length long, head long")


def _present(windows: DataFrame) -> np.ndarray:
    """A bit per leading ``FILTER_BITS`` bits of a hash: 2 MB, however many items there are."""
    slot = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    parts = windows.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
    out = np.zeros((1 << FILTER_BITS) // 8, dtype=np.uint8)
    for row in parts:
        # Bucket n holds the values from (n - 1) * 32768 + 1 on, the first in bit 0; bucket 0 only the value 0.
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
        values = np.flatnonzero(bits) + ((row["part"] - 1) * 32768 + 1 if row["part"] else 0)
        np.bitwise_or.at(out, values >> 3, (1 << (values & 7)).astype(np.uint8))
    return out


def find_leaks(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """(doc_id, item_id, n_windows, share) of each document that holds windows of a benchmark item.

    ``docs`` has doc_id and text, ``items`` item_id and text; share is the
    part of the item's words that the windows found at one alignment cover.
    Null texts and items without a word match nothing.  Rows with the same doc_id count
    as one document.  A fixed-size filter made from the items keeps other
    windows from being shuffled; what it lets through by chance, the join drops.
    """
    wanted = _windows(items, "item_id", size).distinct().select(
        "item_id", F.col("at").alias("item_at"), "window", F.col("slots").alias("item_slots"), "n_words", "length", "head")
    present = _present(wanted.select("window").union(wanted.select("head")))
    lengths = sorted(r[0] for r in wanted.filter(F.size("item_slots") == 0).select("length").distinct().collect())
    found = _windows(docs, "doc_id", size, present, lengths).select("doc_id", "at", "window", "slots")
    pairs = found.join(wanted, "window")
    aligned = pairs.groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.countDistinct("item_at").alias("n_windows"), F.max("n_words").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_set(
            F.sequence("item_at", F.col("item_at") + F.col("length") - 1))))).alias("covered"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("changes"))
    consistent = F.size("changes") == F.size(F.array_distinct(F.col("changes.item_slots")))
    return aligned.filter(consistent).groupBy("doc_id", "item_id").agg(
        F.max("n_windows").alias("n_windows"), F.max(F.col("covered") / F.col("n_words")).alias("share"))


def drop_leaks(docs: DataFrame, items: DataFrame, size: int = WINDOW, least_share: float = LEAST_SHARE) -> DataFrame:
    """``docs`` without those that hold ``least_share`` of a benchmark item or more; rows without a doc_id stay."""
    leaked = find_leaks(docs, items, size).filter(F.col("share") >= least_share).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)
