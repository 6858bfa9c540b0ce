"""Periodic runs, conversation repairs and packing against brute-force versions and exact round trips."""

from __future__ import annotations

import heapq
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from flatwatch.llm import conversations, packing, periodic_runs


def periodic_stretches(words: list[bytes], least_words: int, least_periods: int) -> list[tuple[int, int, int]]:
    """All runs by trying every period."""
    found = []
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(all(words[k] == words[k + q] for k in range(start, start + length - q)) for q in range(1, period))
            if end > start and length >= max(least_words, least_periods * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


@pytest.mark.parametrize("least", [(2, 2), (6, 3), (24, 3), (12, 4)])
def test_runs_equal_brute_force(least):
    rng = random.Random(7)
    for _ in range(400):
        words = rng.choices([b"a", b"b", b"c"][:rng.randint(1, 3)], k=rng.randint(0, 40))
        words = words[:9] + words[2:2 + rng.randint(1, 6)] * rng.randint(0, 8) + words[9:]
        assert [tuple(r) for r in periodic_runs.runs_in(words, *least).tolist()] == periodic_stretches(words, *least)


def test_runs_collapse_to_their_first_period(spark):
    loop = "one two three four five six"
    texts = [f"start {' '.join([loop] * 6)} one end", None, "", " \t\n", "plain words", " ".join(["x"] * 200_000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in periodic_runs.collapse_runs(rows).collect()}
    assert [tuple(r) for r in found[0]["runs"]] == [(1, 37, 6)] and found[0]["collapsed"] == f"start {loop} end"
    assert [found[i]["collapsed"] for i in range(1, 6)] == ["", "", "", "plain words", "x"]
    summary = {r["doc_id"]: r for r in periodic_runs.summarise_runs(periodic_runs.collapse_runs(rows)).collect()}
    assert summary[0][1:6] == (1, 1, 37, 6, 6166) and summary[1][1:6] == (0, None, None, None, None)


def cheapest_by_full_search(initials: list[str], faults: list[str | None]) -> tuple[int, str]:
    """Cost and letters of the first complete repair, taken in the order of cost and letters."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, i, last = heapq.heappop(heap)
        if i == len(initials) and last in ("", "a"):
            return cost, letters
        if (i, last) in seen:
            continue
        seen.add((i, last))
        new = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, letters + "I", i, new))
        if i < len(initials):
            heapq.heappush(heap, (cost + 3, letters + "D", i + 1, last))
            if faults[i] not in ("blank", "duplicate"):
                cost += faults[i] == "truncated"
                heapq.heappush(heap, (cost + 2, letters + "R", i + 1, new))
                if initials[i] and initials[i] in follow[last]:
                    heapq.heappush(heap, (cost, letters + "K", i + 1, initials[i]))


def test_repairs_equal_a_full_search():
    rng = random.Random(4)
    for _ in range(3000):
        n = rng.randint(0, 10)
        initials = rng.choices(["s", "u", "a", "u", "a", " ", "", "x"], k=n)
        faults = rng.choices([None, None, None, "blank", "duplicate", "truncated"], k=n)
        assert conversations.cheapest_edits(conversations.Lattice(initials, faults)) == cheapest_by_full_search(initials, faults)


def test_conversations_are_repaired(spark):
    # The chat turns are made up for the test.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 3, "user", "Why"),
            (1, 4, None, "So."), (2, None, "system", " "), (2, None, None, None), (4, 0, "user", "One?")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,)], "conv_id long")
    found = {r["conv_id"]: r for r in conversations.repair_conversations(turns, ids).collect()}
    assert found[1][1:8] == (1, 0, 1, 1, 2, 6, "KKDKR")
    assert [t["text"] for t in found[1]["repaired"]] == ["Hi.", "Hello!", "Why", "So."]
    assert found[2][1:8] == (0, 2, 0, 0, 1, 6, "DD") and found[3][1:8] == (0, 0, 0, 0, 0, 0, "") == (*[0] * 6, "")
    assert found[4]["audit"] == "KI" and found[4]["repaired"][1]["role"] == "assistant"
    assert conversations.repair_conversations(turns.limit(0)).collect() == []
    assert conversations.summarise_repairs(conversations.repair_conversations(turns)).count() == 3


def test_long_conversations_are_repaired():
    rng = random.Random(8)
    initials, faults = rng.choices("suaua", k=20_000), rng.choices([None] * 8 + ["blank"], k=20_000)
    cost, letters = conversations.cheapest_edits(conversations.Lattice(initials, faults))
    assert cost > 0 and len(letters) - letters.count("I") == 20_000


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoder_equals_the_library(tokenizer):
    encode, rng = packing.Encoder(tokenizer), random.Random(2)
    parts = ["a", " ", "  ", "\n", "\t", "'s", "é", " ", "　", "漢", "1", "²", ".", "<|endoftext|>", "\x1c", "\x85", "word", "\r\n", "🙂"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert np.frombuffer(encode(text), "<u4").tolist() == encode.exact.encode(text, add_special_tokens=False).ids


def test_packing_is_a_round_trip_without_padding(spark, tokenizer, monkeypatch):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["some", "words", "of", "prose,", "naïve"], k=rng.randint(0, 90))) for _ in range(300)]
    texts += [None, "", "many words " * 20_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    # Two tasks a merge, so that unfilled windows take several steps.
    monkeypatch.setattr(packing, "MERGED_TASKS", 2)
    found = packing.pack_documents(rows, tokenizer, length=256, most_open=3).collect()
    docs, sequences, encode = defaultdict(dict), defaultdict(dict), packing.Encoder(tokenizer)
    for r in found:
        docs[r["doc_id"]][r["start"]] = bytes(r["ids"])
        sequences[r["sequence_id"]][r["offset"]] = len(r["ids"]) // 4
    for i, text in enumerate(texts):
        assert b"".join(v for _, v in sorted(docs[i].items())) == encode(text or "") + b"\1\0\0\0"
    sizes = [sum(s.values()) for s in sequences.values()]
    assert all(sum(v for k, v in s.items() if k < at) == at for s in sequences.values() for at in s)
    assert sorted(s for s in sizes if s != 256) == sorted(1 << b for b in range(8) if sum(sizes) >> b & 1)
    assert packing.pack_documents(rows.limit(0), tokenizer).collect() == []
