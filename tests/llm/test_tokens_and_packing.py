"""Packed pieces give back every document's token ids."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from helpmatch.llm.packing import SumOfSquares, pack
from helpmatch.llm.tokens import WordTokens, tokenizer_json
from helpmatch.llm.training_order import permuted, read_training_order, write_training_order

DEFINITION = tokenizer_json()
WHOLE, BY_WORD = Tokenizer.from_str(DEFINITION), WordTokens(DEFINITION, limit=50)


def ids_of(text):
    return [*WHOLE.encode(text or "", add_special_tokens=False).ids, 1]


@settings(deadline=None)
@given(st.text(alphabet="abXYéÉßÿ'.,!<|>_-9 µİσΣ́e\t\x1c\x85你", max_size=40))
def test_word_by_word_ids_equal_those_of_the_whole_text(text):
    assert BY_WORD.ids(text, 1).tolist() == ids_of(text)


@given(st.lists(st.integers(1, 50), max_size=80), st.integers(1, 10))
def test_every_id_is_packed_once_and_one_window_stays_open(sizes, max_open):
    packer = SumOfSquares(16, max_open)
    for doc, size in enumerate(sizes):
        packer.place(doc, np.arange(size))
    packer.finish()
    pieces = defaultdict(list)
    for window in packer.closed:
        for doc, start, ids, total in window:
            assert ids[0] == start and total == sizes[doc]
            pieces[doc] += ids.tolist()
    assert {d: sorted(p) for d, p in pieces.items()} == {
        d: list(range(n)) for d, n in enumerate(sizes)}
    filled = sorted(sum(len(p[2]) for p in w) for w in packer.closed)
    assert all(n == 16 for n in filled[1:]) and all(n <= 16 for n in filled)


def test_pieces_of_odd_documents(spark, odd_docs):
    rows = pack(odd_docs, DEFINITION, length=64).collect()
    sequences, found = defaultdict(list), defaultdict(int)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        found[r["doc_id"]] += r["length"]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    want = defaultdict(int)
    for r in odd_docs.collect():
        want[r["doc_id"]] += len(ids_of(r["text"]))
    assert found == want
    assert pack(odd_docs.limit(0), DEFINITION).count() == 0


def test_training_order_holds_every_token_once(spark, odd_docs, tmp_path):
    path = str(tmp_path / "order")
    write_training_order(odd_docs, path, DEFINITION, key=5, length=64, per_shard=7)
    rows = read_training_order(spark, path, 64, 7).orderBy("slot").collect()
    assert [r["slot"] for r in rows] == list(range(len(rows)))
    assert all(r["offset"] == r["slot"] % 7 * 128 for r in rows)
    assert sum(r["n_tokens"] for r in rows) == sum(len(ids_of(r["text"])) for r in odd_docs.collect())
    later = read_training_order(spark, path, 64, 7, first_slot=10).orderBy("slot").collect()
    assert later == rows[10:]


def test_the_shards_hold_the_ids_in_the_permuted_order(spark, odd_docs, tmp_path):
    path, docs = str(tmp_path / "order"), odd_docs.coalesce(1)
    write_training_order(docs, path, DEFINITION, key=5, length=64, per_shard=7)
    rows = {r["slot"]: r for r in read_training_order(spark, path, 64, 7).collect()}
    in_order = [rows[slot] for slot in permuted(np.arange(len(rows)), len(rows), 5)]
    written = b"".join(bytes(r["ids"])[:2 * r["n_tokens"]] for r in in_order)
    want = np.concatenate([ids_of(r["text"]) for r in docs.collect()])
    assert (np.frombuffer(written, "<u2") == want).all()
    write_training_order(docs.limit(0), str(tmp_path / "none"), DEFINITION)
    assert read_training_order(spark, str(tmp_path / "none")).count() == 0


def test_ids_too_large_for_two_bytes_are_refused(odd_docs, tmp_path):
    with pytest.raises(ValueError, match="65,536"):
        write_training_order(odd_docs, str(tmp_path / "order"), DEFINITION, end_id=1 << 16)


def test_an_open_window_keeps_its_piece_alone():
    packer = SumOfSquares(2048, 100)
    packer.place(1, np.arange(1_000_005, dtype=np.uint32))
    (window,) = [w for same in packer.windows.values() for w in same]
    assert window[0][2].base is None and len(window[0][2]) == 1_000_005 % 2048


def test_the_order_is_a_permutation():
    for size in (1, 2, 3, 17, 1000):
        assert sorted(permuted(np.arange(size), size, 3)) == list(range(size))
