"""Copies, near copies and shared passages against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash

from helpmatch.llm.decontamination import ItemIndex, with_benchmark_matches
from helpmatch.llm.repeated_passages import _neighbours, repeated_passages
from helpmatch.llm.shared_windows import _repeated, frequent_hashes, without_repeats
from helpmatch.llm.simhash import near_duplicates, simhash
from helpmatch.llm.text import WordHashes


def made_up_texts(n=300, seed=5):
    draw = random.Random(seed)
    passages = [[draw.choice("abcdefgh") for _ in range(draw.randint(5, 40))] for _ in range(12)]
    texts = []
    for _ in range(n):
        words = []
        for _ in range(draw.randint(0, 5)):
            words += draw.choice(passages) if draw.random() < .6 else [
                str(draw.random()) for _ in range(draw.randint(1, 20))]
        texts.append(" ".join(words))
    return texts


def test_words_under_repeated_windows_go(spark):
    texts = [*made_up_texts(), None, "", "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    width, seen = 12, Counter()
    words = {i: (t or "").split() for i, t in enumerate(texts)}
    for w in words.values():
        seen.update(tuple(w[k:k + width]) for k in range(len(w) - width + 1))
    want = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - width + 1):
            if seen[tuple(w[k:k + width])] > 1:
                gone.update(range(k, k + width))
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert any(n for _, n, _ in want.values())
    assert len(frequent_hashes(docs, width, fraction=0.9)) > 20
    for fraction in (0.005, 0.9):  # without and with passages known to be frequent
        rows = without_repeats(docs, width=width, fraction=fraction).collect()
        assert {r[0]: tuple(r)[1:] for r in rows} == want


def test_many_different_windows_of_one_group_are_no_repeats():
    n = 300_000
    windows = np.random.default_rng(1).integers(0, 1 << 63, n + 1, np.uint64)
    windows[-1] = windows[7]

    def found(count):
        return _repeated(pa.table({
            "group": np.full(count, 5), "row": np.arange(count), "start": np.zeros(count, np.int32),
            "shift": np.zeros(count, np.int32), "prints": [w.tobytes() for w in windows[:count]]}), 35)

    assert found(n).num_rows == 0
    assert sorted(found(n + 1).column(0).to_pylist()) == [7, n]


def test_odd_rows_keep_their_words_or_count_as_copies(odd_docs):
    rows = without_repeats(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r["n_removed"] for r in rows if r["doc_id"] == 1} == {60}
    assert without_repeats(odd_docs.limit(0)).count() == 0


def test_long_shared_passages_are_found(spark, odd_docs):
    draw = random.Random(2)
    fresh = lambda n: [str(draw.random()) for _ in range(n)]
    shared = fresh(55)
    texts = [fresh(30) + shared + fresh(20), shared + fresh(90), fresh(200), fresh(25) + shared[:30]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string")
    found = {r["doc_id"]: r["passages"] for r in repeated_passages(docs).collect()}
    assert set(found) == {0, 1}
    (passage,) = found[0]
    assert 30 <= passage["start"] <= 33 and 82 <= passage["end"] <= 85
    assert {r["doc_id"] for r in repeated_passages(odd_docs).collect()} == {None, 1, 8}


def test_every_repeat_of_a_shared_passage_is_found(spark):
    draw = random.Random(3)
    fresh = lambda n: [str(draw.random()) for _ in range(n)]
    shared = fresh(60)
    often = [word for _ in range(12) for word in fresh(40) + shared]
    docs = spark.createDataFrame([(0, " ".join(often)), (1, " ".join(shared))],
                                 "doc_id bigint, text string")
    found = {r["doc_id"]: r["passages"] for r in repeated_passages(docs).collect()}
    assert len(found[0]) == 12 and len(found[1]) == 1
    places = np.array([1, 0, 0, 0, 2])
    one, other = _neighbours(places)
    assert set(zip(one.tolist(), other.tolist())) == {
        (0, 1), (1, 0), (2, 0), (3, 0), (1, 4), (2, 4), (3, 4), (4, 3)}


def test_a_common_ending_does_not_hide_a_shared_passage(spark):
    draw = random.Random(6)
    fresh = lambda n: [str(draw.random()) for _ in range(n)]
    ending = fresh(30)
    texts = []
    for _ in range(60):
        passage = fresh(21) + ending
        texts += [fresh(30) + passage + fresh(30), fresh(30) + passage + fresh(30)]
    texts += [fresh(40) + ending + fresh(40) for _ in range(200)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string")
    assert {r["doc_id"] for r in repeated_passages(docs).collect()} == set(range(120))


def test_fingerprints_and_components(spark, odd_docs):
    texts = [*made_up_texts(400, 9), None, "", "One two", "one TWO", "one two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r["doc_id"]: r for r in near_duplicates(docs, radius=6).collect()}
    prints = np.array([rows[i]["fingerprint"] for i in range(len(texts))], np.int64).view(np.uint64)
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, j in zip(*np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 6)):
            if group[j] > group[i]:
                group[j], changed = group[i], True
    assert [rows[i]["component_id"] for i in range(len(texts))] == group
    assert len({rows[i]["fingerprint"] for i in (402, 403, 404)}) == 1
    assert near_duplicates(odd_docs).count() == odd_docs.count()
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_fingerprint_bits_are_majorities():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c d")]
    assert simhash("A b\tC d", 3) & (1 << 64) - 1 == hashes[0] & hashes[1]
    assert simhash("a b", 3) & (1 << 64) - 1 == xxhash.xxh64_intdigest("a b", 42)
    assert simhash(None, 3) == 0


def test_benchmark_items_are_found_in_long_documents(spark, odd_docs):
    draw = random.Random(4)
    fresh = lambda n: [f"w{draw.randint(0, 10**9)}" for _ in range(n)]
    items = [fresh(n) for n in (5, 12, 25, 40, 100)]
    texts = [fresh(700) + item + fresh(900) for item in items]
    texts += [fresh(50) + items[3][:20] + fresh(50), fresh(300)]
    docs = spark.createDataFrame([(i, " ".join(t).upper()) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string")
    benchmark = spark.createDataFrame(
        [(i, " ".join(t)) for i, t in enumerate(items)] + [(8, None), (9, "too short"), (None, "")],
        "item_id bigint, text string")
    for size in (20_000_000, 500):  # one block of items, and several
        found = with_benchmark_matches(docs, benchmark, block_chars=size).collect()
        assert {r["doc_id"]: [m["item_id"] for m in r["matches"]] for r in found} == {
            **{i: [i] for i in range(5)}, 5: [], 6: []}
    assert with_benchmark_matches(odd_docs, benchmark).columns == [*odd_docs.columns, "matches"]


def test_benchmark_matches_equal_brute_force(spark, capsys):
    texts, items = made_up_texts(300, 21), [t for t in made_up_texts(60, 22) if len(t.split()) > 4]
    items += [" ".join(t.split()[3:60]) for t in texts[:100]]

    def shingles(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[i:] for i in range(5))))

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    rows = with_benchmark_matches(docs, benchmark, block_chars=sum(map(len, items)) // 3)
    found = {(r["doc_id"], m["item_id"]) for r in rows.collect() for m in r["matches"]}
    want = {(i, j) for j, item in enumerate(map(shingles, items)) if item
            for i, text in enumerate(map(shingles, texts)) if len(item & text) >= 0.8 * len(item)}
    assert len(want) > 100 and found == want
    rows.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1  # one block of items at a time


def test_no_short_benchmark_item_is_missed():
    draw = random.Random(8)
    fresh = lambda n: " ".join(f"w{draw.randint(0, 10**9)}" for _ in range(n))
    items = [(i, fresh(5 + i % 2)) for i in range(400)]
    index = ItemIndex(items, width=5, containment=0.8, hashes=32)
    for i, item in items:
        found = index.matches(f"{fresh(60)} {item} {fresh(60)}", WordHashes())
        assert [m["item_id"] for m in found] == [i]
