"""Resampling, vector codes and line deduplication against brute-force versions."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from fundlake.llm import line_duplicates, queries, target_resampling, vector_codes


def as_dict(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


# Made-up texts with common, rare, accented and very long words.
WORDS = ["the", "fund", "Price", "año", "zürich", "日本", "x" * 90, "42", "of"]


def made_up_text(rng, n):
    return "".join(str(rng.choice(WORDS)) + str(rng.choice([" ", "-", "\n", "  "])) for _ in range(n))


def features(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def brute_resample(docs, target):
    s = Counter(b for _, text in docs for b in features(text)[1])
    t = Counter(b for text in target for b in features(text)[1])
    n_s, n_t = s.total() + 10000, t.total() + 10000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in s}
    rows = {}
    for doc_id, text in docs:
        n_words, found = features(text)
        weight = sum(gain[b] for b in found)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = {"n_words": n_words, "n_features": len(found), "weight": weight, "score": score, "rank": None}
    ranked = sorted((d for d in rows if rows[d]["n_words"] >= 20), key=lambda d: (-rows[d]["score"], d))
    for place, doc_id in enumerate(ranked[: len(ranked) * 5 // 100], 1):
        rows[doc_id]["rank"] = place
    return {d: {"doc_id": d} | {k: v for k, v in r.items() if k != "n_words"} for d, r in rows.items()}


@pytest.mark.parametrize("block", [target_resampling.BLOCK, 64])
def test_resampling_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(target_resampling, "BLOCK", block)
    rng = np.random.default_rng(1)
    docs = [(i, made_up_text(rng, int(rng.integers(0, 120)))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "..."), (203, "word"), (204, docs[5][1])]
    target = [made_up_text(rng, 60) + " benchmark", None]
    result = target_resampling.resample(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(t,) for t in target], "text string"),
    )
    expected = brute_resample(docs, target)
    assert as_dict(result, "doc_id") == expected
    assert sum(r["rank"] is not None for r in expected.values()) >= 3


def test_frequent_and_rare_words_share_buckets():
    words = [w.lower().encode() for w in WORDS]
    known = target_resampling.Head(
        {w: zlib.crc32(w) for w in words[:4]}, {(words[0], words[1]): zlib.crc32(b"the fund") % 10000}
    )
    none = target_resampling.Head({}, {})
    got, plain = (target_resampling.feature_buckets(words, h) for h in (known, none))
    assert got.tolist() == plain.tolist()


def test_resampling_repeated_ids_nulls_and_no_rows(spark):
    text = "one two three " * 10
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (7, "other")], "doc_id long, text string")
    empty = docs.limit(0)
    rows = target_resampling.resample(docs, empty, percent=100).collect()
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3]
    assert len(rows) == 4
    assert target_resampling.resample(empty, docs).count() == 0


def brute_codes(rows):
    kept = sorted((i, v, lab) for i, v, lab in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    ints = [[math.floor(1024 * x) for x in v] for _, v, _ in kept]
    width = len(ints[0]) // 4
    parts = [[v[p * width : (p + 1) * width] for v in ints] for p in range(4)]
    books = [[list(v) for v in part[:256]] for part in parts]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), e) for e, entry in enumerate(book))

    for _ in range(4):
        for p in range(4):
            groups = defaultdict(list)
            for x in parts[p]:
                groups[nearest(x, books[p])[1]].append(x)
            for e, members in groups.items():
                books[p][e] = [sum(c) // len(members) for c in zip(*members)]
    out, by_label = {}, Counter()
    for n, (vec_id, _, label) in enumerate(kept):
        found = [nearest(parts[p][n], books[p]) for p in range(4)]
        out[vec_id] = ["".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found), label]
        by_label[label] += out[vec_id][1]
    return {i: (code, error, by_label[label]) for i, (code, error, label) in out.items()}, books


@pytest.mark.parametrize("size", [1.0, 3000.0])
def test_vector_codes_match_brute_force(spark, size):
    rng = np.random.default_rng(2)
    rows = [(i * 3, (rng.standard_normal(8) * size).tolist(), int(i % 5) if i % 7 else None) for i in range(400)]
    rows += [(2000, None, 1), (2001, [1.0, None] * 4, 1), (2002, [float("nan")] * 8, 1), (2003, [float("-inf")] * 8, 1)]
    rows += [(2004, rows[0][1], 2), (2005, [0.0] * 8, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    coded, books = vector_codes.compress(table)
    expected, expected_books = brute_codes(rows)
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in coded.collect()} == expected
    assert books.tolist() == expected_books


def test_dot_products_are_exact_beyond_doubles():
    rng = np.random.default_rng(3)
    a, b = (rng.integers(-(1 << 26), 1 << 26, (n, 16)) for n in (5, 7))
    expected = [[sum(x * y for x, y in zip(r, c)) for c in b.tolist()] for r in a.tolist()]
    assert vector_codes.dot_products(a, b).tolist() == expected


def test_vector_codes_of_few_uneven_and_no_vectors(spark):
    rows = [(1, [1.0] * 5, 1), (1, [1.0] * 5, 1), (2, [3.0], 1), (None, [], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    coded, books = vector_codes.compress(table)
    assert books.shape == (4, 4, 2)
    assert sorted(r.error for r in coded.collect()) == [0, 0, 0, 0]
    coded, books = vector_codes.compress(table.limit(0))
    assert coded.count() == 0 and books.shape == (4, 0, 1)


def brute_lines(docs, min_chars=40, min_docs=5):
    spaces = " \t\n\x0b\x0c\r"

    def key(line):
        return re.sub("[A-Z]", lambda m: m.group().lower(), line.strip(spaces))

    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [
            x for x in lines
            if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or doc_id == max(holders[key(x)])
        ]
        out[doc_id] = {"doc_id": doc_id, "text": "\n".join(kept), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)}
    return out


def test_repeated_lines_match_brute_force(spark):
    rng = np.random.default_rng(4)
    shared = [f"Shared line number {i} of the made-up licence ÄÖ".ljust(40 + i, "é") for i in range(12)]
    docs = []
    for i in range(80):
        lines = [str(rng.choice(shared)) for _ in range(rng.integers(0, 9))] + [f"only here {i} " * 5, "short", ""]
        lines = [x.upper() if rng.random() < 0.1 else f" {x}\t\r" if rng.random() < 0.2 else x for x in lines]
        docs.append((i, "\n".join(rng.permutation(lines).tolist())))
    docs += [(100, None), (101, ""), (102, "\n\n"), (103, "\n".join(shared * 300)), (99, "\n".join(shared[:2] * 2))]
    result = line_duplicates.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(7))
    assert as_dict(result, "doc_id") == brute_lines(docs)


def test_repeated_lines_with_repeated_and_missing_ids(spark):
    line = "a line of the made-up test that is long enough to count"
    docs = [(i, line) for i in range(3)] + [(3, line), (3, f"x\n{line}"), (None, line), (None, "y")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    rows = line_duplicates.drop_repeated_lines(table).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in rows) == [
        (-1, ""), (-1, "y"), (0, ""), (1, ""), (2, ""), (3, line), (3, f"x\n{line}"),
    ]
    assert line_duplicates.drop_repeated_lines(table.limit(0)).count() == 0


def write_tables(spark, folder, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_jobs_over_a_folder(spark, tmp_path):
    line = "the same made-up sentence stands in every one of these documents"
    docs = [(i, f"{line}\nown {i}") for i in range(6)]
    vectors = [(i, [float(i)] * 4, i % 2) for i in range(6)]
    folder = write_tables(
        spark, tmp_path / "in",
        documents=spark.createDataFrame(docs, "doc_id long, text string"),
        benchmark=spark.createDataFrame([(1, line)], "item_id long, text string"),
        embeddings=spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int"),
    )
    lines = as_dict(queries.repeated_lines(spark, folder), "doc_id")
    assert lines[0] == {"doc_id": 0, "n_lines": 2, "n_dropped": 1, "kept_sha256": hashlib.sha256(b"own 0").hexdigest()}
    assert lines[5]["kept_sha256"] == hashlib.sha256(docs[5][1].encode()).hexdigest()
    codes = as_dict(queries.vector_byte_codes(spark, folder), "vec_id")
    books = ",".join(str(i * 1024) for _ in range(4) for i in range(6))
    assert codes[3] == {
        "vec_id": 3, "code": "03030303", "error": 0, "label_error": 0,
        "codebooks_sha256": hashlib.sha256(books.encode()).hexdigest(),
    }
    draw = queries.target_draw(spark, folder)
    assert draw.columns == ["doc_id", "n_features", "weight", "score", "rank"] and draw.count() == 6
