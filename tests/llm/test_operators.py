"""Operators on training text against brute-force versions, planted cases and odd rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flatwatch.llm import (
    decontamination,
    languages,
    line_templates,
    mixing,
    periodic_runs,
    repeated_text,
    simhash,
    surrogates,
    token_counts,
    toxicity,
    vector_search,
)

COLUMNS = "doc_id long, text string, lang string, source string"


def prose(rng: random.Random, words: int, letters: str = "etaoinshrdlu") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus():
    """Random prose with copies, near copies, a shared passage, and null, empty and wordless texts."""
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(1, 400)) for _ in range(60)]
    shared = prose(rng, 90)
    texts += [texts[0], texts[0], texts[5] + " end", f"{texts[7]}\n{shared}", f"{shared} {texts[8]}", "é" * 500, "a" * 900]
    texts += [None, "", "   ", "12 34", None, ""]
    return [(i, t, None if t is None else "en", ["a", "b", None][i % 3]) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, COLUMNS).repartition(5)


def test_repeated_strings_equal_brute_force(spark, docs, corpus):
    # A text longer than a slice repeats a passage around its first cut, as does another text.
    long = prose(random.Random(4), 32_000)
    passage = long[repeated_text.SLICE - 900:repeated_text.SLICE + 700]
    corpus = [*corpus, (1000, long, "en", "a"), (1001, f"{passage} and {long[:50]}", "en", "a"), (1002, f"{passage[300:]}!", "en", "a")]
    docs = docs.union(spark.createDataFrame(corpus[-3:], COLUMNS))
    seen, texts = Counter(), {i: (t or "").encode() for i, t, _, _ in corpus}
    for raw in texts.values():
        seen.update(raw[p:p + 400] for p in range(len(raw) - 399))
    for row in repeated_text.remove_repeats(docs).collect():
        raw = texts[row["doc_id"]]
        covered = np.zeros(len(raw) + 1, dtype=bool)
        for p in range(len(raw) - 399):
            if seen[raw[p:p + 400]] > 1:
                covered[p:p + 400] = True
        kept = np.frombuffer(raw, np.uint8)[~covered[:-1]].tobytes()
        spans = int((np.diff(np.concatenate([[False], covered]).astype(int)) == 1).sum())
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(raw), len(raw) - len(kept), spans)
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_fuzzy_keys_find_every_pair_up_to_four_bits():
    rng = np.random.default_rng(5)
    a = rng.integers(0, 1 << 64, 3000, dtype=np.uint64)
    b = a.copy()
    for i in range(len(b)):
        for bit in rng.choice(64, rng.integers(0, 5), replace=False):
            b[i] ^= np.uint64(1) << np.uint64(bit)
    tables = simhash.close_codewords()

    def keys(fps, changed):
        found = [set() for _ in fps]
        for row, key, is_change in zip(*(x.tolist() for x in simhash.search_keys(fps, *tables)), strict=True):
            if changed or not is_change:
                found[row].add(key)
        return found

    every, plain = (keys(a, True), keys(b, True)), (keys(a, False), keys(b, False))
    assert all(every[0][i] & plain[1][i] or every[1][i] & plain[0][i] for i in range(len(a)))


def test_near_duplicate_groups_equal_brute_force(docs, corpus):
    fps = {i: simhash.fingerprint(t) for i, t, _, _ in corpus}
    group = {i: i for i in fps}
    for _ in fps:
        for i in fps:
            group[i] = min(group[j] for j in fps if (fps[i] ^ fps[j]).bit_count() <= 4)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (f"{fps[i]:016x}", group[i]) for i in fps}
    kept = {r["doc_id"] for r in simhash.drop_near_duplicates(docs).collect()}
    assert kept == set(group.values())


def test_fingerprint_by_definition(spark):
    words = "one two three four five".split()
    shingles = [" ".join(words[i:i + 4]) for i in range(2)]
    hashes = [r[0] & (1 << 64) - 1 for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()]
    wanted = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1)
    assert simhash.fingerprint("One  two\tTHREE four\nfive") == wanted
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_token_counts_equal_the_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [None, "", " ", "  two  spaces ", "line\n\nbreaks\n x", "tab\tand\r\nreturn", "a▁b ▁", "<s> </s> <unk>",
             "naïve 漢字 🙂", "x" * 5000, "\n", "a\0b", "word " * 3000]
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in token_counts.token_counts(rows, path, limit=100).collect()}
    for i, text in enumerate(texts):
        n = len(model.encode(text or ""))
        assert (found[i]["n_bytes"], found[i]["n_tokens"], found[i]["over_limit"]) == (len((text or "").encode()), n, n > 100)


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(0, 0.2, (300, 16)), 1)  # rounding makes ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(300, None), (301, [0.1] * 15 + [None]), (302, [float("nan")] * 16), (303, [float("inf")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    levels = np.floor(64 * vectors.astype(np.float32).astype(np.float64)).astype(int)
    found: dict[int, list] = {}
    for r in vector_search.top_k(table, table.filter("vec_id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 300, 20))
    for q, best in found.items():
        scores = levels @ levels[q]
        order = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:20]
        assert best == [(i, scores[i]) for i in order]


def test_few_candidates_are_all_returned_once(spark):
    rows = [(0, [1.0]), (1, [2.0]), (2, [1.0])]
    table = spark.createDataFrame(rows + rows, "vec_id long, embedding array<float>")
    found = vector_search.top_k(table, table.filter("vec_id = 0"), 20).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(1, 8192), (2, 4096)]


def test_mix_meets_its_targets(docs, corpus):
    rows = mixing.copies_taken(docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.copies_taken(docs.repartition(2)).collect()))
    source = {i: s for i, _, _, s in corpus}
    size = {i: len((t or "").split()) for i, t, _, _ in corpus}
    for name, weight in (("a", 5), ("b", 2), (None, 1)):
        own = [r for r in rows if source[r["doc_id"]] == name]
        assert sum(size[r["doc_id"]] for r in own) == own[0]["source_size"]
        assert own[0]["target"] <= 2 * own[0]["source_size"] and all(r["taken"] <= 2 * r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(size.values()), weight
    assert sum({source[r["doc_id"]]: r["target"] for r in rows}.values()) == pytest.approx(1.5 * sum(size.values()))
    assert mixing.mix_sources(docs).count() == sum(r["copies"] for r in rows)


def test_recurring_templates_are_dropped_but_for_the_first(spark):
    rng = random.Random(9)
    own = [prose(rng, 12) for _ in range(30)]
    rows = [(i, f"{t}\nPage {i} of 30 printed by the archive\nshort one") for i, t in enumerate(own)] + [(30, None), (31, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_repeated_lines(table).collect()}
    assert found[0] == rows[0][1] and found[30] is None and found[31] == ""
    assert all(found[i] == f"{own[i]}\nshort one" for i in range(1, 30))


def test_copies_of_one_text_are_no_template(spark):
    text = "the very same line of prose\nand another line of prose"
    table = spark.createDataFrame([(i, text) for i in range(40)], "doc_id long, text string")
    assert {r["text"] for r in line_templates.drop_repeated_lines(table).collect()} == {text}


def test_equal_lines_of_two_texts_are_dropped_in_any_script(spark):
    # The lines are made up for the test.
    shared = ["Subscribe to our weekly letter and never miss a story", "版权所有，未经书面许可不得转载本站内容", "Tel: 555 123 4567"]
    rows = [(i, "\n".join([f"text {name} has words of its own", *shared, "Re."])) for i, name in enumerate(["one", "two"])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_repeated_lines(table).collect()}
    assert found == {0: rows[0][1], 1: "text two has words of its own\nRe."}


def test_sentences_that_start_alike_are_no_template(spark):
    # The places and lines are made up for the test.
    places = [f"{a}{b}" for a in ("Nor", "Sul", "Wes", "Ost") for b in ("dal", "heim", "burg")]
    rows = [(i, f"She was born in {p}.\nThe team wrote to {p} that all rights to this text remain with the archive")
            for i, p in enumerate(places)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_repeated_lines(table).collect()}
    assert found == {i: t if i == 0 else t.split("\n")[0] for i, t in rows}


def test_reworded_questions_are_found_if_their_slots_agree(spark):
    items = spark.createDataFrame([(1, "Tom has 3 apples and gives them to Ann before Tom walks home with 7 km to go")],
                                  "item_id long, text string")
    texts = ["so: Eve has 14 apples and gives them to Bob before Eve walks home with 2 km to go",
             "Eve has 14 apples and gives them to Bob before Jim walks home with 2 km to go",
             "someone else has apples and gives them away before walking home", None, "",
             "Tom has 3 apples and gives them to Ann before Tom walks home with 7 km to go"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shares = {r["doc_id"]: r["share"] for r in decontamination.find_leaks(table, items).collect()}
    assert shares == {0: 1.0, 5: 1.0}
    assert {r["doc_id"] for r in decontamination.drop_leaks(table, items).collect()} == {1, 2, 3, 4}


def test_a_common_phrase_of_an_item_is_no_leak(spark):
    item = ("at the end of the day it was clear that a farmer who sells half of the eggs "
            "and then gives away two more must have started with an even number")
    texts = ["we were tired but at the end of the day it was all worth the long walk", f"question: {item}, right?"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r["doc_id"] for r in decontamination.drop_leaks(table, items).collect()] == [0]


def test_short_and_unspaced_items_and_items_full_of_slots_are_found(spark):
    # The questions are made up for the test.
    items = ["Who wrote the play Hamlet?", "Add 12 and 3,450 and 77 and 8 and 91 and 1,206 and 5", "红楼梦的作者是谁？", "",
             "小明有三个苹果，他把其中两个送给了小红，请问他还剩几个苹果？"]
    texts = [f"Today's quiz: {items[0].lower()} Nobody knew.", f"Task. {items[1]}.", f"请回答：{items[2]}谢谢", "x",
             f"老师问大家：{items[4]}没有人回答。", "Who wrote the play Macbeth?",
             items[1].replace("450", "451"), "红楼梦的主角是谁？", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_leaks(table, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.filter("share = 1").collect()} == {(i, i) for i in (0, 1, 2, 4)}
    assert {r["doc_id"] for r in decontamination.drop_leaks(table, items=spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string")).collect()} == {3, 5, 6, 7, 8}


def test_surrogates_keep_format_and_identity(spark):
    # All persons, numbers and tokens here are made up for the test.
    texts = ["Mr. Tom Smith, tom@mail.example.com, +1 (415) 555-1234. Smith called.",
             "TOM@MAIL.EXAMPLE.COM or +1 415 555-1234, 10.1.2.3", "Frau Anna Weber 4111 1111 1111 1111", None, "", "plain text"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r["text"] for r in surrogates.replace_personal_data(table, "secret").orderBy("doc_id").collect()]
    assert found[3:] == [None, "", "plain text"]
    for secret in ("Smith", "tom@", "555-1234", "10.1.2.3", "Weber", "4111 1111"):
        assert secret.lower() not in " ".join(found[:3]).lower()
    name, mail = found[0].split(",")[0].split()[-1], found[0].split(", ")[1]
    assert found[0].startswith("Mr. ") and found[0].endswith(f" {name} called.")
    assert found[1].startswith(mail.upper())
    digits = ["".join(c for c in t if c.isdigit())[-11:] for t in (found[0], found[1].split(",")[0])]
    assert digits[0] == digits[1]


def test_names_in_any_spelling_and_plain_phone_numbers_are_replaced(spark):
    # All persons and numbers here are made up for the test.
    texts = ["Mr. McDonald met Mrs. O'Brien and Frau Weber-Lange. McDonald left, O'Brien and Weber-Lange stayed. MCDONALD! mcdonald",
             "Anna Weber wrote a letter to Prof. Dr. Lindqvist. Weber's letter was long.", "call 4155551234 today",
             "Mr. Do said so. What do they want?"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r["text"] for r in surrogates.replace_personal_data(table, "secret").orderBy("doc_id").collect()]
    for secret in ("mcdonald", "brien", "weber", "lange", "anna", "lindqvist", "4155551234"):
        assert secret not in " ".join(found).lower()
    assert found[1].endswith("'s letter was long.") and " wrote a letter to Prof. Dr. " in found[1]
    assert found[2].startswith("call ") and found[2].endswith(" today") and len(found[2]) == len(texts[2])
    assert found[3].endswith(" said so. What do they want?") and "Mr. Do " not in found[3]


def test_colliding_surrogates_are_drawn_again(spark):
    from flatwatch.llm.scratch import Scratch

    # Two-letter hosts leave few addresses to draw from.
    mails = spark.createDataFrame([("email", f"{a}@{b}.io") for a in "abcdefghijklmnop" for b in "abcdefghijklmnop"],
                                  "kind string, value string")
    found = surrogates.assign_surrogates(mails, "k", Scratch(spark, "test")).collect()
    assert len(found) == len({r["value"] for r in found}) == len({r["surrogate"] for r in found}) == 256
    assert not {r["surrogate"] for r in found} & {r["value"] for r in found}


def test_all_numbers_of_a_length_get_surrogates(spark):
    from flatwatch.llm.scratch import Scratch

    # Every number of five digits that starts with 7 is an entity here, so none is free.
    numbers = spark.range(70_000, 80_000).selectExpr("'phone' as kind", "string(id) as value")
    found = surrogates.assign_surrogates(numbers, "k", Scratch(spark, "test")).collect()
    assert {r["surrogate"] for r in found} == {r["value"] for r in found} and len(found) == 10_000
    assert sum(r["surrogate"] == r["value"] for r in found) < 20


def test_long_texts_of_one_pattern_are_searched(spark):
    # The addresses and names are made up for the test.
    texts = ["x@" + "ab." * 300_000 + "com", "." * 1_000_000, "12-" * 300_000, "7" * 1_000_000, "Mr. " * 250_000,
             "Anna " * 200_000, "Mr. A" + "-bc" * 300_000, "a@b." * 250_000, "1.2." * 250_000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert surrogates.replace_personal_data(table, "secret").selectExpr("count(text)").first()[0] == len(texts)


def test_toxicity_ratios_by_definition(spark):
    rng = random.Random(5)
    base = 1 << toxicity.SIGN_BITS
    counts = {sum(rng.randrange(3) * base ** k for k in range(4)): (rng.randrange(4), 1 + rng.randrange(4)) for _ in range(50)}
    found = toxicity.log_ratios(spark.createDataFrame([(s, *c) for s, c in counts.items()], "string long, toxic long, ordinary long"))

    def probability(string: int, label: int) -> float:
        shorter = string % base ** 3
        before = sum(s % base ** 3 == shorter for s in counts)
        shared = before / sum(s % base ** 3 // base == shorter // base for s in counts)
        around = [c[label] for s, c in counts.items() if s // base == string // base]
        if not sum(around):
            return shared
        freed = toxicity.DISCOUNT * sum(c > 0 for c in around)
        return (max(counts[string][label] - toxicity.DISCOUNT, 0) + freed * shared) / sum(around)

    for r in found.collect():
        assert r["ratio"] == pytest.approx(np.log(probability(r["string"], 0) / probability(r["string"], 1)), abs=1e-4)


@pytest.fixture(scope="module")
def labelled(small_dir, spark):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    return docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def test_languages_of_held_out_documents(labelled):
    docs, out = labelled
    found = languages.predict_languages(docs, languages.fit_languages(docs.filter(~out)))
    right = found.filter(out).join(docs.select("doc_id", "lang"), "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_toxicity_of_held_out_documents(spark, labelled, small_dir):
    docs, out = labelled
    known = docs.join(spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id")
    rows = toxicity.score_toxicity(docs, toxicity.fit_toxicity(known.filter(~out))).filter(out).join(
        known.select("doc_id", "toxic"), "doc_id").collect()
    toxic = [r["score"] for r in rows if r["toxic"] == 1]
    other = [r["score"] for r in rows if r["toxic"] == 0]
    assert np.mean([t > o for t in toxic for o in other]) > 0.85
    assert np.mean([r["predicted"] for r in rows if r["toxic"] == 0]) < 0.05


OPERATORS = {
    "repeats": lambda d, s: repeated_text.remove_repeats(d),
    "near duplicates": lambda d, s: simhash.near_duplicates(d),
    "one of each group": lambda d, s: simhash.drop_near_duplicates(d),
    "tokens": lambda d, s: token_counts.token_counts(d, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")),
    "copies taken": lambda d, s: mixing.copies_taken(d),
    "mix": lambda d, s: mixing.mix_sources(d),
    "lines": lambda d, s: line_templates.drop_repeated_lines(d),
    "leaks": lambda d, s: decontamination.drop_leaks(d, d.select(F.col("doc_id").alias("item_id"), "text").limit(0)),
    "surrogates": lambda d, s: surrogates.replace_personal_data(d, "k"),
    "languages": lambda d, s: languages.predict_languages(d, languages.fit_languages(d)),
    "known languages": lambda d, s: languages.keep_languages(d, languages.fit_languages(d), 0.2),
    "toxicity": lambda d, s: toxicity.score_toxicity(d, toxicity.fit_toxicity(d.withColumn("toxic", F.lit(1)))),
}
OPERATORS["runs"] = lambda d, s: periodic_runs.collapse_runs(d)
PER_ROW = set(OPERATORS) - {"one of each group", "mix", "known languages"}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    """Null ids, repeated rows and columns named like the operators' own neither fail nor lose rows."""
    rows = [(None, "one two three", None, None), (1, None, "en", "a"), (1, None, "en", "a"), (2, "", "en", None),
            (3, "some words here " * 200, "de", "b"), (3, "some words here " * 200, "de", "b"), (4, "12 34", None, "b")]
    table = spark.createDataFrame(rows, COLUMNS)
    for column in ("score", "row", "copies", "fp", "leaf", "text_key", "match", "drops", "size", "cut", "_repeat", "_leaked"):
        table = table.withColumn(column, F.lit(1))
    found = OPERATORS[name](table, spark).collect()
    assert len(found) == len(rows) if name in PER_ROW else len(found) > 0
    assert OPERATORS[name](table.limit(0), spark).collect() == []
