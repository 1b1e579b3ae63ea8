"""Clusters and codes of vectors against brute-force versions.  The vectors are made up for the tests."""

import hashlib
import math

import numpy as np
import pytest

from shelfcast.llm.clustering import NearestCentroid, cluster_vectors
from shelfcast.llm.vector_codes import build_cover_tree, compress_vectors, nearest_entries

SCHEMA = "vec_id bigint, embedding array<float>, label string, vector int, code int"


def rows(count, seed, dimensions=8):
    """Points around a few centres, with ties, repeated rows and rows that can't be measured."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, dimensions))
    data = np.round(centres[rng.integers(0, 6, count)] + rng.normal(size=(count, dimensions)) / 4, 2).astype("f4")
    data[count // 2:count // 2 + count // 3] = data[0]
    found = [(i * 7 % 1009, v, "xyz"[i % 3] if i % 4 else None, 1, 2) for i, v in enumerate(data.tolist())]
    odd = [[math.nan] * dimensions, [math.inf] + [0.0] * (dimensions - 1), [None] * dimensions, [1.0], [], None]
    return found + found[:3] + [(5000 + i, v, "x", 1, 2) for i, v in enumerate(odd)]


def measured(table, dimensions=8):
    return [(r[0], tuple(math.floor(256 * x) for x in r[1]), r[2]) for r in table
            if r[1] and len(r[1]) == dimensions and all(x is not None and math.isfinite(x) for x in r[1])]


def apart(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


def closest(vector, centres):
    return min((apart(vector, c), i) for i, c in enumerate(centres))


def moved(vectors, centres):
    groups = [[] for _ in centres]
    for v in vectors:
        groups[closest(v, centres)[1]].append(v)
    return [tuple(sum(x) // len(g) for x in zip(*g, strict=True)) if g else c for g, c in zip(groups, centres, strict=True)]


def test_clusters_equal_brute_force(spark):
    table = rows(300, 1)
    assigned, centroids = cluster_vectors(
        spark.createDataFrame(table, SCHEMA).repartition(5), count=9, rounds=3, seed=4, dimensions=8)
    kept = measured(table)
    ordered = sorted(kept, key=lambda r: (hashlib.sha256(f"4:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [r[1] for r in ordered[:9]]
    for _ in range(3):
        centres = moved([r[1] for r in kept], centres)
    assert [tuple(c) for c in centroids.tolist()] == centres
    expected = sorted((r[0], *reversed(closest(r[1], centres))) for r in kept)
    assert sorted(map(tuple, assigned.collect())) == expected


@pytest.mark.parametrize("spread", [1, 3, 400])
def test_search_finds_the_nearest_centroid_with_ties(spread):
    rng = np.random.default_rng(spread)
    centroids = rng.integers(-spread, spread + 1, (40, 5))
    centroids[30:] = centroids[:10]
    vectors = rng.integers(-2 * spread, 2 * spread + 1, (3000, 5))
    every = ((vectors[:, None] - centroids[None]) ** 2).sum(-1)
    best, distance = NearestCentroid(centroids)(vectors)
    assert (best == every.argmin(1)).all() and (distance == every.min(1)).all()


@pytest.mark.parametrize("spread", [1, 6, 3000])
def test_cover_trees_hold_their_rules_and_find_the_nearest_entries(spread):
    rng = np.random.default_rng(spread)
    points = (rng.normal(size=(4000, 4)) * spread).astype("i8")
    points[:900] = points[0]
    tree = build_cover_tree(points)
    assert (points[tree.order] == tree.points).all() and sorted(tree.order) == list(range(4000))
    for node in range(1, len(tree.begin)):
        above = tree.parent[node]
        assert tree.begin[above] <= tree.begin[node] < tree.end[node] <= tree.end[above]
        assert 4 * tree.reach[node] <= tree.reach[above]
    for above in range(0, len(tree.begin), 7):
        centres = tree.centre[tree.parent == above]
        between = ((centres[:, None] - centres[None]) ** 2).sum(-1)[~np.eye(len(centres), dtype=bool)]
        assert (between > tree.reach[above] // 4).all()
    entries = np.concatenate([points[1000:1030], points[1000:1002]])
    begin, end, entry = nearest_entries(tree, entries)
    found = np.full(4000, -1)
    for a, b, e in zip(begin, end, entry, strict=True):
        assert (found[a:b] == -1).all()
        found[a:b] = e
    assert (found == ((tree.points[:, None] - entries[None]) ** 2).sum(-1).argmin(1)).all()
    assert spread < 3000 or (end - begin).max() > 1


def test_codes_equal_brute_force(spark):
    table = rows(300, 2)
    coded, codebooks = compress_vectors(
        spark.createDataFrame(table, SCHEMA).repartition(5), ("vec_id", "label"), parts=4, entries=12, dimensions=8)
    kept = measured(table)
    cut = [[r[1][i:i + 2] for i in range(0, 8, 2)] for r in kept]
    first = [[v[i:i + 2] for i in range(0, 8, 2)] for _, v, _ in sorted(kept, key=lambda r: r[:2])[:12]]
    books = [[v[part] for v in first] for part in range(4)]
    for _ in range(2):
        books = [moved([v[part] for v in cut], book) for part, book in enumerate(books)]
    assert codebooks.tolist() == [[list(e) for e in book] for book in books]
    expected = []
    for (vec_id, _, label), parts in zip(kept, cut, strict=True):
        found = [closest(p, book) for p, book in zip(parts, books, strict=True)]
        expected.append((vec_id, label or "", "".join(f"{i:02x}" for _, i in found), sum(d for d, _ in found)))
    assert sorted((r[0], r[1] or "", r[2], r[3]) for r in coded.collect()) == sorted(expected)


def test_tables_without_vectors_give_no_rows(spark):
    nothing = spark.createDataFrame([(None, None, None, 1, 2), (3, [math.nan] * 64, "x", 1, 2)], SCHEMA)
    for table in (nothing, nothing.where("false")):
        assert cluster_vectors(table)[0].count() == 0
        assert compress_vectors(table)[0].count() == 0


def test_vectors_without_an_id_and_fewer_vectors_than_centroids(spark):
    table = spark.createDataFrame([(None, [1.0] * 64, None, 1, 2), (3, [2.0] * 64, "x", 1, 2)], SCHEMA)
    assert sorted(map(tuple, cluster_vectors(table)[0].collect()), key=str) == [(3, 0, 0), (None, 1, 0)]
    assert {(r.vec_id, r.code, r.error) for r in compress_vectors(table)[0].collect()} == {
        (3, "00" * 16, 0), (None, "01" * 16, 0)}
