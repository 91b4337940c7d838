"""Shards, source mixes and nearest neighbours on small invented tables."""

import collections
import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from fundlake.llm import mixing, sharding, vector_search

ODD_ROWS = [(1, None, None), (1, None, None), (2, "", "a"), (3, "one", ""), (None, "one two", "a"), (4, "w " * 50_000, "b")]


def documents(spark, n):
    random.seed(n)
    rows = [(i, "word " * random.choice([1, 5, 30, 200]) + str(i % (n // 2 + 1)), f"s{i % 4}") for i in range(10, n + 10)]
    return spark.createDataFrame([(*r, 0, 0) for r in ODD_ROWS + rows], "doc_id long, text string, source string, size int, shard int")


def test_shards_are_even_and_keep_equal_texts_together(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK", 40)  # several levels of blocks
    docs = documents(spark, 600)
    got = sharding.shard_documents(docs, shards=4).collect()
    assert len(got) == docs.count()
    slots, size = collections.defaultdict(list), collections.Counter()
    for row in got:
        slots[row.shard].append(row.slot)
        size[row.shard] += row.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # One text outweighs all others, which share the remaining shards evenly.
    others = sorted(size.values())[:-1]
    assert max(others) - min(others) < 0.02 * max(others)
    assert len({r.shard for r in got if r.text_crc32 == 0}) == 1
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_differencing_is_tighter_than_dealing_out():
    rng = np.random.default_rng(1)
    partial = np.zeros((500, 8), np.int64)
    partial[:, 0] = np.minimum(rng.pareto(1.5, 500) * 1000, 20_000)
    final, total = sharding.combine(partial)
    assert np.array_equal(np.bincount(final[:, 0], partial[:, 0], 8), total)
    assert all(sorted(row) == list(range(8)) for row in final.tolist())
    assert np.ptp(total) <= 10  # dealing out in order of size is off by hundreds


def expected_targets(size, weights=(5, 2, 1)):
    names = sorted((s for s in size if s is not None)) + [None] * (None in size)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, total = {}, 1.5 * sum(size.values())
    while True:
        rest, open_ = total - sum(target.values()), [s for s in names if s not in target]
        share = {s: rest * weight[s] / sum(weight[s] for s in open_) for s in open_}
        full = [s for s in open_ if share[s] > 2 * size[s]]
        if not full:
            return target | share
        target |= {s: 2 * size[s] for s in full}


def test_sources_meet_their_targets(spark):
    docs = documents(spark, 800)
    got = mixing.mix_sources(docs).collect()
    assert len(got) == docs.count() and all(0 <= r.copies <= 2 for r in got)
    size, taken, target = collections.Counter(), collections.Counter(), {}
    for row in got:
        source = None if row.source_key == "1" else row.source_key[1:]
        size[source] += row.size
        taken[source] += row.size * row.copies
        target[source] = row.target
    expected = expected_targets(size)
    for source, words in expected.items():
        assert abs(target[source] - words) < 1e-6 * max(words, 1)
        if source != "b":  # a single document
            assert abs(taken[source] - words) <= max(5, 0.01 * words)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(7)).collect()))

    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = mixed.groupBy("source").agg(F.sum(mixing.word_count("text")).alias("n")).collect()
    assert {r.source: r.n for r in words if r.n} == {s: n for s, n in taken.items() if n}
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def brute_force_rates(size, target, most=2.0):
    """Halve the range of the multiplier until the expected words meet the target."""
    size = np.array(size, float)
    low, high = -1.0, 1.0
    for _ in range(200):
        middle = (low + high) / 2
        given = (size * np.minimum(most, np.exp(np.minimum(middle * size, 1)))).sum()
        low, high = (middle, high) if given < target else (low, middle)
    return np.minimum(most, np.exp(np.minimum(high * size, 1)))


def test_rates_match_a_brute_force_solution(spark):
    rng = np.random.default_rng(6)
    rows = [(i, "w " * int(n), f"s{i % 5}") for i, n in enumerate(np.minimum(rng.pareto(1.0, 4000) * 20 + 1, 6000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for share in (0.3, 1.5):
        got = collections.defaultdict(list)
        for row in mixing.mix_sources(docs, share=share).collect():
            got[row.source_key].append(row)
        for part in got.values():
            rates = brute_force_rates([r.size for r in part], part[0].target)
            assert np.allclose([r.rate for r in part], rates, atol=1e-6)
            assert abs(sum(r.size * r.copies for r in part) - part[0].target) <= 0.01 * part[0].target
            assert all(r.copies <= 2 for r in part)
            # Short and long documents alike are taken about as often as their rate says.
            short = np.array([r.size <= 40 for r in part])
            copies = np.array([r.copies for r in part])
            assert abs(copies[short].mean() - rates[short].mean()) < 0.1


def test_a_long_document_does_not_keep_a_source_from_its_target(spark):
    for first in range(0, 400, 100):  # other ids, so another order
        rows = [(first + i, "w " * (100 + 7 * i), "a") for i in range(50)] + [(first + 50, "w " * 20_000, "a")]
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
        got = mixing.mix_sources(docs, share=0.8).collect()
        target, taken = got[0].target, sum(r.size * r.copies for r in got)
        assert 0.98 * target <= taken <= target
        assert all(r.copies or r.size > target - taken for r in got)


def test_neighbours_reach_recall_and_exact_scores(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((1500, 16)) + 2 * rng.standard_normal((12, 16))[rng.integers(0, 12, 1500)]
    vectors[200:240] = vectors[200]  # ties
    odd = [(-1, None), (-2, [0.0] * 16), (-3, [None] + [1.0] * 15), (-4, [float("nan")] * 16), (-5, [1.0, 2.0]), (None, [1.0] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, list string")
    got = collections.defaultdict(list)
    for r in vector_search.nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.id, r.score))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    assert sorted(got) == list(range(0, 1500, 50))
    for query, found in got.items():
        cosine = unit @ unit[query]
        cosine[query] = -2
        best = np.lexsort((np.arange(1500), -np.round(cosine, 12)))[:5]
        hits += len(set(best) & {i for i, _ in found})
        assert np.allclose([s for _, s in found], cosine[[i for i, _ in found]], atol=1e-12)
    assert hits / (5 * len(got)) >= 0.9
    assert [i for i, _ in got[200]] == [201, 202, 203, 204, 205]
    few = vector_search.nearest_neighbours(table.where("vec_id IN (0, 1, 2)"), F.lit(True)).collect()
    assert len(few) == 6
    assert vector_search.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
    short = spark.createDataFrame([(1, [3.0, 4.0]), (2, [3.0, 4.0, 0.0]), (3, [0.0, 0.0, 1.0])], "vec_id long, embedding array<double>")
    pairs = vector_search.nearest_neighbours(short, F.col("vec_id") == 1).orderBy("rank").collect()
    assert [(r.id, round(r.score, 12)) for r in pairs] == [(2, 1.0), (3, 0.0)]


def test_recall_holds_with_many_lists(spark):
    vectors = np.random.default_rng(5).standard_normal((12_000, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = vector_search.nearest_neighbours(table, F.col("vec_id") % 100 == 0, density=11).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosine = unit[::100] @ unit.T
    cosine[np.arange(120), np.arange(0, 12_000, 100)] = -2
    best = np.argsort(-cosine, axis=1)[:, :5]
    recall = np.mean([r.id in best[r.query_id // 100] for r in got])
    assert len(got) == 600 and recall >= 0.9


def test_centroids_are_fitted_in_bounded_memory():
    sample = np.random.default_rng(4).standard_normal((30_000, 8))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    tracemalloc.start()
    graph = vector_search.fit_centroids(sample, 2_000, rounds=1)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 150e6  # all cosines at once would take 480 MB
    cosine = graph.centroids[:5] @ graph.centroids.T
    assert [set(row) for row in graph.neighbours[:5]] == [set(row) for row in np.argsort(-cosine, axis=1)[:, 1:17]]


def test_drawn_vectors_are_the_first_by_hash(spark):
    rows = spark.range(20_000).selectExpr("id", "array(double(id)) AS vector", "id % 50 = 0 AS is_query")
    first = rows.where("NOT is_query").orderBy(F.xxhash64("id")).limit(500).collect()
    assert [v[0] for v in vector_search.draw_vectors(rows, 500, 19_600)] == [r.id for r in first]
    assert len(vector_search.draw_vectors(rows, 30_000, 19_600)) == 20_000
