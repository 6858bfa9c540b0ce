"""Find and collapse stretches of words that repeat with a fixed period.

A run is a stretch of words in which words a period apart are equal and which
no neighbouring word extends.  Every run holds a Lyndon word of its period's
length, smallest among its rotations in the order of words or in the reverse
order, and that word is the longest Lyndon word at its start.  So each position gives
two candidates, which are extended to both sides as far as the text repeats.

How far two places agree is the depth of a lowest common ancestor: in the
suffix tree of the text to the right, in that of the reversed text to the left.
Both trees are built by Ukkonen's method.  A tour of the tree notes the depth
each time it goes from one branch of a node to the next; the least note between two leaves is
the depth of their lowest common ancestor, found in constant time.

Every few words inside a long run occur again in it, one period away.  Trees
are only built for stretches where that holds, which most texts don't have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatwatch.llm.textarrays import slices

#: Words and periods that a run has at least.
LEAST_WORDS = 24
LEAST_PERIODS = 3

RUN = "struct<start: bigint, length: bigint, period: bigint>"


class RangeLeast:
    """Least value of any range in constant time and linear memory: blocks, and a table of their powers of two."""

    BLOCK = 16

    def __init__(self, values: np.ndarray):
        self.values, size = values, self.BLOCK
        rows = np.full(-(-len(values) // size) * size, np.iinfo(np.int64).max)
        rows[:len(values)] = values
        rows = rows.reshape(-1, size)
        self.from_left = np.minimum.accumulate(rows, axis=1).ravel()
        self.from_right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        self.levels = [rows.min(axis=1)]
        while 2 << len(self.levels) - 1 <= len(rows):
            last, step = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def __call__(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Least of values[first..last], both ends included."""
        left, right = first // self.BLOCK, last // self.BLOCK
        out = np.minimum(self.from_right[first], self.from_left[last])
        between = right - left - 1
        for level, table in enumerate(self.levels):
            here = np.flatnonzero((between >= 1 << level) & (between < 2 << level))
            out[here] = np.minimum(out[here], np.minimum(table[left[here] + 1], table[right[here] - (1 << level)]))
        same = np.flatnonzero(left == right)
        if len(same):
            inside = self.values[first[same]]
            for step in range(1, self.BLOCK):
                inside = np.minimum(inside, self.values[np.minimum(first[same] + step, last[same])])
            out[same] = inside
        return out


class SuffixTree:
    """Suffix tree of numbers from 1 on; a 0 is put behind them, so that every suffix has a leaf.

    ``rank`` holds each suffix's place in the order of suffixes.
    """

    def __init__(self, words: list[int]):
        words = [*words, 0]
        self._grow(words)
        self._tour(len(words))

    def _grow(self, words: list[int]) -> None:
        """Ukkonen's method: one word at a time, all suffixes that end there."""
        base = self.base = max(words) + 1
        children: dict[int, int] = {}  # node * base + first word of the edge -> node below
        start, end, link, leaves = [0], [0], [0], []
        open_end = len(words)
        node = edge = length = waiting = 0
        for i, word in enumerate(words):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                below = children.get(node * base + words[edge])
                if below is None:
                    children[node * base + words[edge]] = len(start)
                    leaves.append(len(start))
                    start.append(i), end.append(open_end), link.append(0)
                    if unlinked:
                        link[unlinked], unlinked = node, 0
                else:
                    size = end[below] - start[below]
                    if length >= size:
                        edge, length, node = edge + size, length - size, below
                        continue
                    middle = start[below] + length
                    if words[middle] == word:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    split = len(start)
                    start.append(start[below]), end.append(middle), link.append(0)
                    children[node * base + words[edge]] = split
                    children[split * base + words[middle]] = below
                    start[below] = middle
                    children[split * base + word] = split + 1
                    leaves.append(split + 1)
                    start.append(i), end.append(open_end), link.append(0)
                    if unlinked:
                        link[unlinked] = split
                    unlinked = split
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length, edge = length - 1, i - waiting + 1
        self.children, self.sizes, self.leaves = children, np.subtract(end, start), leaves

    def _tour(self, suffixes: int) -> None:
        """Visit leaves in order and note the depth of the node at every change of branch."""
        keys = np.fromiter(self.children, np.int64, len(self.children))
        below = np.fromiter(self.children.values(), np.int64, len(keys))[np.argsort(keys)]
        first = np.searchsorted(np.sort(keys) // self.base, np.arange(len(self.sizes) + 1)).tolist()
        below, sizes = below.tolist(), self.sizes.tolist()
        order, notes, todo = [], [], [(0, 0, -1)]
        while todo:
            node, depth, note = todo.pop()
            if note >= 0:
                notes.append(note)
            if first[node] == first[node + 1]:
                order.append(node)
                continue
            branches = below[first[node]:first[node + 1]]
            # Last branch first, since the stack turns the order around; the first one is no change of branch.
            todo.extend((b, depth + sizes[b], depth) for b in reversed(branches[1:]))
            todo.append((branches[0], depth + sizes[branches[0]], -1))
        place = np.empty(len(self.sizes), np.int64)
        place[order] = np.arange(suffixes)
        self.rank = place[self.leaves]
        self.depth = RangeLeast(np.array(notes or [0], dtype=np.int64))
        del self.children, self.sizes, self.leaves

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of words that the suffixes from ``a`` and ``b`` share at their start; a and b differ."""
        low, high = np.minimum(self.rank[a], self.rank[b]), np.maximum(self.rank[a], self.rank[b])
        return self.depth(low, high - 1)


def next_smaller(values: list[int]) -> np.ndarray:
    """For each place the next one with a smaller value, or -1."""
    out, waiting = np.full(len(values), -1), []
    for i, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            out[waiting.pop()] = i
        waiting.append(i)
    return out


def runs_of(words: list[int], least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """Rows (start, length, period) of all runs of ``words``, by start and period.  ``least_periods`` is 2 or more."""
    n = len(words)
    if not n:
        return np.zeros((0, 3), np.int64)
    ahead, back = SuffixTree(words), SuffixTree(words[::-1])
    found = []
    for rank in (ahead.rank, -ahead.rank):
        end = next_smaller(rank.tolist())[:n]
        start = np.flatnonzero(end > 0)
        end = end[start]
        before, after = back.common(n - start, n - end), ahead.common(start, end)
        found.append(np.column_stack([start - before, end + after - start + before, end - start]))
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[(runs[:, 1] >= least_words) & (runs[:, 1] >= least_periods * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeating_stretches(words: list[bytes], least_words: int, least_periods: int) -> list[tuple[int, int]]:
    """Stretches (start, end) that hold every run: each window of a few words occurs again in the text."""
    width = max(1, least_words * (least_periods - 2) // least_periods)
    if len(words) < max(least_words, width):
        return []
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + len(windows)]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return []
    inside = np.concatenate([[False], np.isin(windows, again), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    return [(a, b + width - 1) for a, b in edges.tolist() if b - a + width - 1 >= least_words]


def runs_in(words: list[bytes], least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """Rows (start, length, period) of all runs of a text's words, by start and period."""
    found = [np.zeros((0, 3), np.int64)]
    for start, end in repeating_stretches(words, least_words, least_periods):
        numbers: dict[bytes, int] = {}
        part = [numbers.setdefault(w, len(numbers) + 1) for w in words[start:end]]
        found.append(runs_of(part, least_words, least_periods) + [start, 0, 0])
    return np.concatenate(found)


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words outside every run, and of each run its first period unless another run repeats it."""
    if not len(runs):
        return words
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """Per row of ``docs``: doc_id, runs, and collapsed, the text's words without repeated periods, joined by a space.

    Words are separated by ASCII white space.  ``runs`` lists (start, length,
    period) in words, by start and period.  Null, empty and blank texts have
    no words, no runs and an empty ``collapsed``.  Rows are independent:
    nothing is shuffled, repeated rows each give a row, and memory grows with
    the longest text.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, kept = [], []
                for text in part.column("text").cast(pa.binary()):
                    words = (text.as_py() or b"").split()
                    runs = runs_in(words, least_words, least_periods)
                    found.append([{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()])
                    kept.append(b" ".join(without_repeats(words, runs)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(found, pa.list_(pa.struct(
                        [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
                     pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, runs array<{RUN}>, collapsed string")


def summarise_runs(collapsed: DataFrame) -> DataFrame:
    """Per row of ``collapse_runs``: its number of runs, its most repetitive run, and checksums of runs and text.

    The most repetitive run has the most periods for its length, fractions
    included; of equals the first, then the one with the shorter period.
    Without a run its four columns are null.
    """
    def first(a: Column, b: Column) -> Column:
        periods = b["length"] * a["period"] - a["length"] * b["period"]
        return F.signum(F.when(periods != 0, periods).when(a["start"] != b["start"], a["start"] - b["start"])
                        .otherwise(a["period"] - b["period"])).cast("int")

    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    best = collapsed.withColumn("best", F.get(F.array_sort("runs", first), F.lit(0)))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
