"""Ranked search equals scoring every document; rows are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from helpmatch.llm.lexical_search import Searches, _block, _keys, _LEVELS, search, terms_of

ITEMS = "item_id bigint, text string, score int"


def _terms(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def _ranked(docs, items, k):
    docs = [(i, Counter(_terms(text))) for i, text in docs]
    docs = [(i, terms) for i, terms in docs if terms]
    n, total = len(docs), sum(sum(terms.values()) for _, terms in docs)
    held = Counter(term for _, terms in docs for term in terms)
    rows = []
    for item, text in set(items):
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                   for t in set(_terms(text)) if t in held}
        scores = []
        for i, terms in docs:
            m = 10 + 90 * sum(terms.values()) * n // total
            score = sum(w * (10**9 * terms[t] // (1000 * terms[t] + 8 * m))
                        for t, w in weights.items() if t in terms)
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        rows += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


def test_terms_keep_digits_and_letters_beyond_ascii():
    assert terms_of("É-mail: ÀB12_cd\x7fE F") == [t.encode() for t in _terms("É-mail: ÀB12_cd\x7fE F")]
    assert terms_of(None) == terms_of("... \n") == []


def test_equals_scoring_every_document(spark):
    draw = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [" ".join(draw.choices(vocabulary, [1 / (i + 1) for i in range(300)], k=draw.choice([3, 40, 400])))
             for _ in range(400)]
    docs = list(enumerate(texts)) + [(i, texts[0]) for i in range(500, 540)]
    items = [(i, " ".join(draw.choices(vocabulary, k=8))) for i in range(20)] + [(20, texts[0])]
    docs_table = spark.createDataFrame(docs, "doc_id bigint, text string")
    for size in (2_000_000, 200):  # all items at once, and in several blocks
        found = search(docs_table, spark.createDataFrame([(*r, 1) for r in items], ITEMS), k=5, block_chars=size)
        assert sorted(map(tuple, found.collect()), key=str) == _ranked(docs, items, 5)


def test_odd_rows(spark, odd_docs):
    items = [(1, "word1 word2 word30 A"), (1, "été b"), (2, None), (None, "start tail"), (3, "!!"),
             (4, "x" * 50_000), (5, "nowhere"), (1, "été b")]
    found = search(odd_docs, spark.createDataFrame([(*r, 1) for r in items], ITEMS))
    docs = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    assert sorted(map(tuple, found.collect()), key=str) == _ranked(docs, items, 10)


@pytest.mark.parametrize("empty", ["docs", "items"])
def test_empty_tables(spark, odd_docs, empty):
    items = spark.createDataFrame([(1, "word1", 1)], ITEMS)
    docs = odd_docs.where("false") if empty == "docs" else odd_docs
    assert search(docs, items.where("false") if empty == "items" else items).collect() == []


def test_bounds_are_never_below_the_score():
    draw = random.Random(3)
    texts = [Counter(f"t{int(draw.expovariate(0.1))}".encode() for _ in range(120)) for _ in range(60)]
    held = Counter(t for terms in texts for t in terms)
    searches = Searches([list(held)[i::3] for i in range(3)], len(texts), 120 * len(texts), held)
    from helpmatch.llm.text import WordHashes
    rows = []
    for terms in texts:
        hashes, often = WordHashes().of(list(terms)), np.array(list(terms.values()))
        rows.append((1, 120, np.concatenate([_keys(hashes[often >= n], i) for i, n in enumerate(_LEVELS)])))
    for bits in (256, 4096):  # a signature that is far too small, and one that is large enough
        slices = np.frombuffer(_block(bits, rows)[-1], np.uint8).reshape(bits, -1)
        bounds = searches.bounds(bits, np.full(60, 120), slices)
        scores = np.array([[searches.score(i, terms, int(searches.damping(120))) for terms in texts]
                           for i in range(3)])
        assert (bounds >= scores).all()
    assert (bounds < 1.5 * scores).mean() > 0.9
