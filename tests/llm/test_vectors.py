"""Vector searches against all pairs, odd rows included. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from staylens.llm import hard_negatives, top_k, vectors
from staylens.llm.hard_negatives import MultiIndex, fit_centres, hard_negatives as mined
from staylens.llm.vectors import whole_vectors

COLUMNS = "vec_id long, embedding array<float>, label int, score double, rank int, vector string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Vectors in loose groups, with copies of one vector, ties, gaps and components that can't be used."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 10))
    data = [(k, (centres[k % 6] + rng.normal(scale=0.3, size=10)).round(3).tolist(), k % 4) for k in range(400)]
    data += [(1000 + k, data[5][1], k % 2) for k in range(90)]  # many equal vectors
    data += [(2000, None, 1), (2001, [None] * 10, 1), (2002, [float("nan")] * 10, 1), (2003, [float("-inf")] * 10, 1), (2004, [1e30] * 10, 1)]
    data += [(2005, [], 1), (2006, [1.0, 2.0], 2), (2007, [0.0] * 10, 3), (None, data[0][1], 1), (2008, data[0][1], None), (3000, (-np.array(data[5][1])).tolist(), 0)]
    return data


@pytest.fixture(scope="module")
def table(spark, rows):
    """The rows in a table whose other columns have names that the searches use themselves."""
    return spark.createDataFrame([(*r, 0.5, 7, "x") for r in rows], COLUMNS).repartition(5)


def usable(rows: list[tuple]) -> dict[int, np.ndarray]:
    """Whole-number vectors by id, shorter ones filled up with zeros."""
    fine = lambda v: v is not None and all(x is not None and abs(x) < 2**20 for x in v)
    filled = lambda v: np.floor(256 * np.array(v + [0.0] * (10 - len(v)), np.float32).astype(float)).astype(int)
    return {i: filled(v) for i, v, *_ in rows if i is not None and fine(v)}


def best(query: np.ndarray, others: dict[int, np.ndarray]) -> list[tuple[int, int]]:
    return sorted(((-int(query @ v), i) for i, v in others.items()))


def test_top_k_matches_all_pairs(table, rows):
    known = usable(rows)
    found = whole_vectors(table, "label", "score", "rank")
    got = {tuple(r) for r in top_k.top_k(found, found.where("vec_id % 5 = 0"), 4).collect()}
    want = set()
    for q in (q for q in known if q % 5 == 0):
        first = best(known[q], {i: v for i, v in known.items() if i != q})[:4]
        want |= {(q, place + 1, i, -score) for place, (score, i) in enumerate(first)}
    assert got == want


def test_top_k_in_many_blocks_and_with_few_candidates(table, rows, monkeypatch):
    found = whole_vectors(table.where("vec_id < 30"))
    whole = {tuple(r) for r in top_k.top_k(found, found, 40).collect()}
    assert len(whole) == 30 * 29
    monkeypatch.setattr(vectors, "BLOCK_BYTES", 800)
    assert {tuple(r) for r in top_k.top_k(found, found, 40).collect()} == whole


def test_segment_statistics_bound_inner_products():
    rng = np.random.default_rng(0)
    one, other = rng.normal(size=(50, 21)), rng.normal(size=(60, 21))
    for segments in (1, 4, 8):
        assert (top_k.segment_statistics(one, segments) @ top_k.segment_statistics(other, segments).T >= one @ other.T - 1e-9).all()


def test_hard_negatives_match_all_pairs(table, rows):
    known, labels = usable(rows), {i: label for i, _, label in rows if label is not None}
    known = {i: v for i, v in known.items() if i in labels}
    found = whole_vectors(table.withColumn("anchor_id", table["label"]), "label", "rank", "anchor_id")
    got = {tuple(r) for r in mined(found, found.where("vec_id % 5 = 0")).collect()}
    want = set()
    for a in (a for a in known if a % 5 == 0):
        order = best(known[a], {i: v for i, v in known.items() if i != a})
        for score, positive in [r for r in order if labels[r[1]] == labels[a]][: hard_negatives.POSITIVES]:
            near = [r for r in order if labels[r[1]] != labels[a] and 50 * -score <= 100 * -r[0] <= 95 * -score]
            want |= {(a, positive, k + 1, i, -score, -s) for k, (s, i) in enumerate(near[: hard_negatives.NEGATIVES])}
    assert got == want and len(want) > 300


def test_index_visits_every_row_under_its_bound():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 9))
    codebooks = [fit_centres(points[:500, :5]), fit_centres(points[:500, 5:])]
    index = MultiIndex(np.arange(3000), np.zeros(3000, int), points, codebooks)
    groups = list(index.visit(points[0]))
    seen = np.concatenate([rows for _, rows in groups])
    assert sorted(seen.tolist()) == list(range(3000)) and len(groups) > 2
    for k, (bound, _) in enumerate(groups):
        later = np.concatenate([rows for _, rows in groups[k:]])
        assert (index.vectors[later] @ points[0]).max() <= bound + 1e-9


def test_searches_of_nothing(table):
    nothing = whole_vectors(table.where("vec_id < 0"), "label")
    some = whole_vectors(table.where("vec_id < 9"), "label")
    for rows, asked in ((nothing, nothing), (some, nothing), (nothing, some)):
        assert not top_k.top_k(rows, asked, 3).collect()
        assert not mined(rows, asked).collect()


def test_rows_repeated_under_one_id(spark):
    """Copies are found as often as they occur, but not by themselves; a repeated query is answered once."""
    data = [(1, [1.0]), (1, [1.0]), (2, [0.5]), (2, [0.5])]
    found = whole_vectors(spark.createDataFrame(data, "vec_id long, embedding array<float>"))
    got = sorted(tuple(r) for r in top_k.top_k(found, found, 3).collect())
    assert got == [(1, 1, 2, 256 * 128), (1, 2, 2, 256 * 128), (2, 1, 1, 256 * 128), (2, 2, 1, 256 * 128)]
