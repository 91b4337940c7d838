"""Exact and near duplicates against brute-force groups, on small invented texts."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fundlake.llm import exact_duplicates, near_duplicates
from fundlake.llm.components import connected_components

SPACE = re.compile(r"[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, size string, digest string, id int"


def table(spark, rows):
    """Documents with extra columns whose names clash with those used inside the operators."""
    return spark.createDataFrame([(i, t, "x", None, 1) for i, t in rows], SCHEMA)


ODD_TEXTS = [
    (5, "a  b"), (3, "a\tb"), (9, "a b"), (9, "a b"), (4, None), (6, ""), (7, " "), (8, "A b"),
    (None, "no id"), (None, "no id"), (10, "no id"), (11, "x " * 60_000), (12, "x\n" * 60_000), (13, "é b"),
]


@pytest.mark.parametrize("digest", [exact_duplicates.sha256, lambda c: (F.length(c) % 2).cast("string")])
def test_exact_groups_match_brute_force_even_when_digests_collide(spark, digest):
    groups = {}
    for i, t in ODD_TEXTS:
        groups.setdefault(SPACE.sub(" ", t or ""), []).append(i)
    expected = []
    for ids in groups.values():
        known = [i for i in ids if i is not None]
        expected += [(i, min(known) if known else None, len(ids)) for i in ids]
    got = exact_duplicates.duplicate_groups(table(spark, ODD_TEXTS), digest=digest).drop("digest").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_dropping_duplicates_keeps_one_row_of_each_text(spark):
    docs = table(spark, ODD_TEXTS)
    kept = exact_duplicates.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 7, 8, 10, 11, 13]
    assert exact_duplicates.drop_duplicates(docs.limit(0)).count() == 0


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return set(zip(*(words[k:] for k in range(width))))


def brute_force(rows, width):
    sets = {i: shingles(t, width) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("width", [2, 5])
def test_near_groups_match_brute_force(spark, width):
    random.seed(width)
    vocabulary = [f"w{k}" for k in range(400)]
    rows = [(0, None), (1, ""), (2, "One"), (3, "one"), (4, "one two"), (5, " \n "), (6, "É é"), (7, "é é")]
    for family in range(12):
        text = random.choices(vocabulary, k=random.choice([8, 40, 300]))
        for _ in range(12):
            # Each copy drifts from the one before, so groups hang together by chains.
            text = list(text)
            for _ in range(max(1, len(text) // 40)):
                text[random.randrange(len(text))] = random.choice(vocabulary)
            rows.append((len(rows), " ".join(text)))
    random.shuffle(rows)
    got = near_duplicates.near_duplicate_groups(table(spark, rows), shingle_words=width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, width)


def test_near_groups_of_empty_and_repeated_rows(spark):
    rows = [(1, "same text here"), (1, "same text here"), (2, "same text here"), (None, "same text here")]
    got = near_duplicates.near_duplicate_groups(table(spark, rows)).collect()
    assert sorted((r.doc_id, r.component_id) for r in got if r.doc_id) == [(1, 1), (1, 1), (2, 1)]
    assert [r.component_id for r in got if r.doc_id is None] == [None]
    assert near_duplicates.near_duplicate_groups(table(spark, rows).limit(0)).count() == 0


def test_texts_that_share_an_id_are_dropped_each_by_its_own_group(spark):
    one, two, three = (" ".join(f"{name}{k}" for k in range(100)) for name in "abc")
    rows = [(1, one), (7, one + " more"), (7, two), (8, two + " more"), (9, three), (9, three + " more"), (None, one), (10, None)]
    docs = table(spark, rows)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    got = sorted(((r.doc_id, (r.text or "-")[0]) for r in kept.collect()), key=str)
    assert got == [(1, "a"), (10, "-"), (7, "b"), (9, "c"), (None, "a")]
    unique = corpus_pipeline.drop_near_duplicates(spark, docs.where("doc_id IN (1, 8) OR text LIKE 'a% more'"), "")
    assert sorted(r.doc_id for r in unique.collect()) == [1, 8]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + k) for k in range(1, 30)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component_id for r in got} == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 130)}}
