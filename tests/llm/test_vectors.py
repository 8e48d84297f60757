"""Vector codes equal plain Lloyd rounds; neighbours are held against all pairs. Vectors are made up."""

import math

import numpy as np
import pyarrow as pa
import pytest

from helpmatch.llm import nearest_vectors as nearest
from helpmatch.llm import vector_codes as codes

VECTORS = "vec_id bigint, embedding array<float>, label int, ids string, cell int, error int"


def _table(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", 1, 1) for i, v, label in rows], VECTORS)


def _clustered(n, width=32, seed=5):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(8, width))
    return (centres[draw.integers(8, size=n)] + 0.3 * draw.normal(size=(n, width))).astype(np.float32)


def _rows(n):
    """Clustered vectors; a third of the rows are one vector, and some are unusable."""
    vectors = _clustered(n).tolist()
    rows = [(i, vectors[0] if i % 3 == 0 else v, i % 4 or None) for i, v in enumerate(vectors)]
    odd = [None, [None] * 32, [math.nan] * 32, [math.inf] + [0.0] * 31]
    return rows + [(n + i, v, 1) for i, v in enumerate(odd)]


def test_cover_tree_finds_the_nearest_entry_of_every_point():
    draw = np.random.default_rng(1)
    rows = draw.integers(-60, 60, size=(3000, 3))
    rows[::3] = rows[0]
    tree, place = codes.CoverTree.build(rows)
    tree = codes.CoverTree.unpacked(tree.packed())
    assert (tree.points[place] == rows).all() and tree.sizes[-1] == len(rows)
    for node in range(len(tree.start)):
        covered = tree.points[tree.start[node]:tree.end[node]]
        assert np.sqrt(((covered - covered[0]) ** 2).sum(axis=1)).max() <= tree.radius[node]
    entries = np.r_[rows[:20], rows[:5], [[1000, 1000, 1000]]]  # with equal entries
    start, end, entry = tree.nearest(entries)
    assert (end - start).sum() == len(tree.points) and len(start) < len(tree.points)
    found = np.empty(len(tree.points), np.int64)
    for a, b, e in zip(start, end, entry):
        found[a:b] = e
    assert (found[place] == ((rows[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)).all()


@pytest.mark.parametrize("n", [5, 700])
def test_codes_equal_plain_rounds(spark, n):
    rows = _rows(n) + [(None, [0.5] * 32, None)]
    found, books = codes.compress(_table(spark, rows).repartition(3), parts=8, size=16, rounds=2)
    kept = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    kept.sort(key=lambda r: (r[0] is None, r[0]))
    parts = np.floor(256 * np.array([r[1] for r in kept], np.float64)).astype(int).reshape(
        len(kept), 8, -1).transpose(1, 0, 2)
    want = parts[:, :16].copy()
    for last in (False, False, True):
        chosen = np.stack([((p[:, None] - c) ** 2).sum(axis=2).argmin(axis=1) for p, c in zip(parts, want)])
        for p, c, book in zip(parts, chosen, want) if not last else ():
            for entry in set(c):
                book[entry] = p[c == entry].sum(axis=0) // (c == entry).sum()
    errors = sum(((p - book[c]) ** 2).sum(axis=1) for p, c, book in zip(parts, chosen, want))
    assert (books == want).all()
    got = {r["vec_id"]: (r["label"], bytes(r["codes"]), r["error"]) for r in found.collect()}
    assert got == {r[0]: (None if r[2] is None else str(r[2]), bytes(chosen[:, i].tolist()), int(errors[i]))
                   for i, r in enumerate(kept)}


def test_the_digest_covers_codebooks_and_labels(spark, tmp_path):
    rows = _rows(90)
    _table(spark, rows).select("vec_id", "embedding", "label").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = codes.compressed_embeddings(spark, str(tmp_path)).collect()
    assert len(got) == 90 and len({r["codebooks_sha256"] for r in got}) == 1
    labels = {r["vec_id"]: r["label_error"] for r in got}
    for i in range(4):
        assert labels[i] == sum(r["error"] for r in got if r["vec_id"] % 4 == i)


def test_unfit_and_empty_vectors(spark):
    found, _ = codes.compress(_table(spark, [(1, None, 1)]))
    assert found.collect() == []
    with pytest.raises(ValueError, match="same length"):
        codes.cut_vectors(pa.array([[1.0, 2.0, 3.0]]), 2)
    none = _table(spark, [(1, None, 1), (2, [0.0] * 32, 1), (None, [1.0] * 32, 1)])
    assert nearest.nearest_vectors(none, none).collect() == []


def test_a_heap_visits_the_best_cells_first():
    rows = _clustered(500).astype(np.float64)
    cells = nearest.Cells.fit(rows, 9)
    counts = np.bincount(cells.of(rows), minlength=81)
    first, second = (part @ entries.T for part, entries in zip(cells.split(rows[:1]), cells.halves))
    scores = (first[0][:, None] + second[0]).ravel()
    visited = cells.visited(rows[0], counts, 200)
    best = [c for c in np.argsort(-scores, kind="stable") if counts[c]][:len(visited)]
    assert np.allclose(scores[visited], scores[best]) and counts[visited].sum() >= 200
    assert sorted(cells.visited(rows[0], counts, 10**9)) == np.flatnonzero(counts).tolist()


@pytest.mark.parametrize("list_length", [50, 50_000])
def test_neighbours_against_all_pairs(spark, list_length):
    rows = _rows(900) + [(7, _clustered(900)[7].tolist(), 1), (2000, [0.0] * 32, 1), (None, [1.0] * 32, 1)]
    table = _table(spark, rows).repartition(4)
    found = nearest.nearest_vectors(table, table.where("vec_id % 20 = 0"), k=10, list_length=list_length)
    got = {}
    for r in found.collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (-r["score"], r["vec_id"])
    vectors = {i: np.array(v, np.float64) for i, v, _ in rows[:900]}
    hits = 0
    assert sorted(got) == list(range(0, 900, 20))
    for query, ranks in got.items():
        assert sorted(ranks) == list(range(1, 11))
        answers = [ranks[i] for i in range(1, 11)]
        assert answers == sorted(answers) and query not in {i for _, i in answers}
        want = sorted((-(vectors[query] * v).sum(), i) for i, v in vectors.items() if i != query)[:10]
        hits += len({i for _, i in want} & {i for _, i in answers})
        assert all(abs(s + vectors[query] @ vectors[i]) < 1e-9 for s, i in answers)
    assert hits >= 0.9 * 10 * len(got)


def test_few_vectors_are_all_found(spark):
    table = _table(spark, _rows(6)[:6])
    found = nearest.nearest_vectors(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert sorted(r["vec_id"] for r in found) == [1, 2, 3, 4, 5]
