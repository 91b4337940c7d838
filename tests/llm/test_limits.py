"""Very long and repeated texts: secret scans and training samples keep their bounds."""

import time
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fundlake import runtime
from fundlake.llm import near_duplicates, queries, secrets, tables, toxicity
from fundlake.runtime import BATCH_CONF


def texts(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, text string")


def test_secret_scan_of_very_long_strings(spark):
    rng = np.random.default_rng(1)
    letters = np.array(list(secrets.ALPHABET[:62]))
    # Made-up strings: a path that is no key, a random key, and one character repeated.
    path, key, same = "ab/" * 300_000 + "A1", "".join(letters[rng.integers(0, 62, 1_000_000)]), "z1" * 500_000
    started = time.monotonic()
    rows = secrets.find_secrets(texts(spark, [path, key, same, ""]), "doc_id").orderBy("doc_id").collect()
    assert [r.spans for r in rows] == ["", "entropy:0:1000000", "", ""]
    assert time.monotonic() - started < 120


def sample_of(spark, docs, labels, most):
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    return sorted((r.label, r.text) for r in tables.training_sample(docs, labels, "toxic", most).collect())


def test_training_sample_keeps_its_bounds(spark, monkeypatch):
    ids = [i for i in range(60) if not is_held_out(i)]
    many = [(i, f"text {i} {n}") for i in ids for n in range(50)]
    labels = [(i, i % 2) for i in ids] * 2 + [(None, 1), (ids[0], None)]
    found = sample_of(spark, many, labels, {0: 4, 1: 3})
    assert [y for y, _ in found] == [0] * 4 + [1] * 3
    assert found == sample_of(spark, many[::-1] + many, labels, {0: 4, 1: 3})
    monkeypatch.setattr(tables, "LONGEST_TEXT", 100)
    monkeypatch.setattr(tables, "SAMPLE_BYTES", 250)
    long = [(i, "x" * (101 if i % 4 == 0 else 90)) for i in ids]
    assert [len(t) for _, t in sample_of(spark, long, labels, {0: 50, 1: 50})] == [90] * 4


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_network_learns_the_same_from_one_run_or_many(spark, monkeypatch):
    # Made-up texts in which one word marks the toxic ones.
    rows = [(f"word{i} and {'vile' if i % 3 == 0 else 'kind'} people {i}", int(i % 3 == 0)) for i in range(90)]
    sample = spark.createDataFrame(rows + [("", 0), (None, 0)], "text string, label int")
    one = toxicity.train(sample, epochs=2)
    monkeypatch.setattr(toxicity, "SAMPLE_RUN", 100)
    many = toxicity.train(sample, epochs=2)
    for name, value in one.p.items():
        assert many.p[name] == pytest.approx(value, abs=1e-3)


def test_scores_of_no_documents_and_null_ids(spark, tmp_path):
    docs = spark.createDataFrame([(None, "some text"), (1, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0, 1)], "doc_id long, toxic int, quality int")
    for name, table in (("some", docs), ("none", docs.limit(0))):
        table.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
    for job in (queries.quality_scores, queries.toxicity_scores):
        rows = job(spark, f"{tmp_path}/some").collect()
        assert {r.doc_id: r.held_out for r in rows} == {None: False, 1: False}
        assert all(0 <= r.score <= 1 and r.predicted in (0, 1) for r in rows)
        assert job(spark, f"{tmp_path}/none").count() == 0


def test_toxicity_is_scored_in_bounded_memory():
    rng = np.random.default_rng(2)
    words = np.array([f"word{n}" for n in range(20_000)])
    many = pd.Series([" ".join(words[rng.integers(0, len(words), 300)]) for _ in range(500)])
    network = toxicity.WindowNetwork()
    tracemalloc.start()
    scores = toxicity.text_scores(many, network)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(scores) == 500 and (scores > 0).all()
    assert most < 30e6  # runs of 1 MB take 40 MB


def test_near_duplicates_are_compared_in_bounded_memory(spark):
    rng = np.random.default_rng(2)
    words = np.array([f"word{n}" for n in range(20_000)])
    long = [" ".join(words[rng.integers(0, len(words), 5_000)]) for _ in range(60)]
    # Every third text is compared with itself plus a word, the others with another text.
    other = [t + " more" if i % 3 == 0 else long[i - 1] for i, t in enumerate(long)]
    tracemalloc.start()
    sketched = pd.concat(near_duplicates.sketches(5).func(iter([pd.Series(long)])))
    similar = near_duplicates._similar(5, 80).func(pd.Series(long), pd.Series(other))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(sketched) == 60 and similar.tolist() == [i % 3 == 0 for i in range(60)]
    assert most < 30e6  # all at once take over 200 MB


def test_near_duplicates_hand_few_texts_to_one_worker_a_task(spark, monkeypatch, capsys):
    seen, write = [], near_duplicates.materialize

    def watched(df):
        df.explain()
        plan = capsys.readouterr().out
        seen.append((plan.count("ArrowEvalPython"), spark.conf.get(BATCH_CONF)))
        return write(df)

    monkeypatch.setattr(near_duplicates, "materialize", watched)
    before = spark.conf.get(BATCH_CONF)
    words = [f"word{n}" for n in range(100)]
    docs = texts(spark, [" ".join(words), " ".join(words[1:]), " ".join(words[50:]), ""])
    groups = near_duplicates.near_duplicate_groups(docs)
    assert {r.doc_id: r.component_id for r in groups.collect()} == {0: 0, 1: 0, 2: 2, 3: 3}
    assert max(n for n, _ in seen) == 1
    assert {size for _, size in seen} == {str(near_duplicates.BATCH_BYTES)}
    assert spark.conf.get(BATCH_CONF) == before


def test_scores_and_tokens_are_made_of_few_texts_at_once(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(1, "a", "some plain text"), (2, "b", None)], "doc_id long, source string, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    seen, write = [], runtime.materialize
    monkeypatch.setattr(runtime, "materialize", lambda df: seen.append((df.columns, spark.conf.get(BATCH_CONF))) or write(df))
    before = spark.conf.get(BATCH_CONF)
    jobs = [
        corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)),
        corpus_pipeline.tokenize(spark, docs, str(tmp_path)),
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.token_round_trip(spark, str(tmp_path)),
    ]
    assert [sorted(r.doc_id for r in job.collect()) for job in jobs] == [[1, 2]] * 4
    assert [columns[0] for columns, _ in seen] == ["doc_id"] * 4
    assert {size for _, size in seen} == {str(runtime.BATCH_BYTES)} != {before}
    assert spark.conf.get(BATCH_CONF) == before


def test_sketches_are_compared_register_by_register(spark):
    rng = np.random.default_rng(4)
    a = rng.integers(0, 1 << 12, (300, near_duplicates.REGISTERS))
    b = np.where(rng.random(a.shape) < rng.random((300, 1)), a, a ^ (1 << rng.integers(0, 12, a.shape)))
    n = rng.integers(1, 400, 300)
    shift = np.arange(near_duplicates.ROWS) * near_duplicates.REGISTER_BITS
    packed = [(x.reshape(300, near_duplicates.BANDS, -1) << shift).sum(axis=2).tolist() for x in (a, b)]
    rows = spark.createDataFrame(list(zip(*packed, n.tolist())), "a array<long>, b array<long>, n long")
    found = [r[0] for r in rows.select(near_duplicates._may_match("a", "b", F.col("n"), 0.8)).collect()]
    estimate = ((a == b).mean(axis=1) - near_duplicates.COLLISION) / (1 - near_duplicates.COLLISION)
    error = np.sqrt(0.8 * (1 - 0.8) / np.minimum(n, near_duplicates.REGISTERS))
    assert found == (estimate >= 0.8 - near_duplicates.MARGIN * error).tolist()
    assert 0 < sum(found) < 300
