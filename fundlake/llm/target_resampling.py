"""Draw documents that look like a target set, by importance resampling.

A document's features are its runs of one to three words, hashed into buckets.
A bucket's gain compares its share in the target texts with its share in the
corpus; a document's weight is the sum of its features' gains. Random noise
fixed by the document's id turns the highest scores into a draw in proportion
to the weights.

Features are hashed by CRC-32, which can go on from the state it had after a
word. The states of frequent words and the buckets of frequent pairs travel
with the tasks; everything else is hashed where it is met. Both ways give the
same bucket, so which words count as frequent changes the speed alone.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from operator import add
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.operators.positions import with_global_position
from fundlake.runtime import materialize

BUCKETS = 10_000
# Lower-cased words: runs of digits, letters a to z and anything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_GAP = re.compile(rb"[^0-9a-z\x80-\xff]")
# Bytes of a text taken apart at once.
BLOCK = 1 << 20

# Most frequent words and pairs kept, and the longest word among them: together below 10 MB.
HEAD_WORDS, HEAD_PAIRS, HEAD_BYTES = 20_000, 50_000, 64
# A word or pair is a candidate if it makes up this share of some run of words.
_RUN, _SHARE = 100_000, 2_000


class Head(NamedTuple):
    """CRC states of frequent words, and buckets of frequent pairs."""

    states: dict[bytes, int]
    pairs: dict[tuple[bytes, bytes], int]


def word_blocks(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text, in blocks of about a megabyte; null has none."""
    data = text.encode("utf-8", "surrogatepass").lower() if isinstance(text, str) else b""
    at = 0
    while at < len(data):
        gap = _GAP.search(data, at + BLOCK)
        end = gap.start() if gap else len(data)
        yield WORD.findall(data, at, end)
        at = end


def feature_buckets(words: list[bytes], head: Head, seen: int = 0) -> np.ndarray:
    """Buckets of the features that end after the first ``seen`` (at most two) words."""
    states = [crc32(w) if s is None else s for w, s in zip(words, map(head.states.get, words))]
    spaced = [b" " + w for w in words[1:]]
    known = map(head.pairs.get, zip(words, words[1:]))
    pairs = [crc32(w, s) if b is None else b for w, s, b in zip(spaced, states, known)]
    triples = map(crc32, map(add, spaced, spaced[1:]), states)
    found = chain(states[seen:], pairs[max(seen - 1, 0) :], triples)
    return np.fromiter(found, dtype=np.int64) % BUCKETS


def _text_buckets(text: str | None, head: Head) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words and the feature buckets of each block of a text."""
    last: list[bytes] = []
    for words in word_blocks(text):
        yield len(words), feature_buckets(last + words, head, len(last))
        last = (last + words)[-2:]


def frequent_features(texts: DataFrame, text_col: str = "text") -> Head:
    """The most frequent words and word pairs of all texts.

    Tasks report what is common in some run of 100,000 words, at most 2,000
    words and pairs each, so neither they nor the driver hold a vocabulary.
    """

    def common(words: Counter, pairs: Counter) -> pd.DataFrame:
        least = max(words.total() // _SHARE, 2)
        found = [(w, b"", n) for w, n in words.items() if n >= least and len(w) <= HEAD_BYTES]
        found += [(*p, n) for p, n in pairs.items() if n >= least and max(map(len, p)) <= HEAD_BYTES]
        return pd.DataFrame(found, columns=["first", "second", "n"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, pairs = Counter(), Counter()
        for batch in batches:
            for text in batch["text"]:
                for block in word_blocks(text):
                    words.update(block)
                    pairs.update(zip(block, block[1:]))
                    if words.total() >= _RUN:
                        yield common(words, pairs)
                        words, pairs = Counter(), Counter()
        yield common(words, pairs)

    counted = texts.select(F.col(text_col).alias("text")).mapInPandas(count, "first binary, second binary, n long")
    counted = materialize(counted.groupBy("first", "second").agg(F.sum("n").alias("n")))

    def top(rows: DataFrame, most: int) -> list:
        return rows.orderBy(F.desc("n"), "first", "second").limit(most).collect()

    is_word = F.length("second") == 0
    states = {bytes(r.first): crc32(r.first) for r in top(counted.where(is_word), HEAD_WORDS)}
    pairs = [(bytes(r.first), bytes(r.second)) for r in top(counted.where(~is_word), HEAD_PAIRS)]
    return Head(states, {p: crc32(b" ".join(p)) % BUCKETS for p in pairs})


def bucket_totals(texts: DataFrame, head: Head, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                for _, buckets in _text_buckets(text, head):
                    total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counted = texts.select(F.col(text_col).alias("text")).mapInPandas(count, "bucket long, n long")
    totals = np.zeros(BUCKETS, dtype=np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Rounded-down thousandths of the log ratio of smoothed bucket shares, target to corpus."""
    n_corpus, n_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1) * n_corpus / ((s + 1) * n_target) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def text_weight(text: str | Column, gains: np.ndarray, head: Head) -> Column:
    """A struct of ``n_words``, ``n_features`` and ``weight``, the sum of the features' gains."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = np.zeros((len(texts), 3), dtype=np.int64)
            for i, text in enumerate(texts):
                for n_words, buckets in _text_buckets(text, head):
                    out[i] += n_words, len(buckets), gains[buckets].sum()
            yield pd.DataFrame(out, columns=["n_words", "n_features", "weight"])

    return weigh(text)


def _noise(id_col: str, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the id; a null id counts as an empty one."""
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(named.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, those most like ``target``.

    Returns one row per row of ``docs``: the id, ``n_features``, ``weight``,
    ``score`` and ``rank``, which is 1 for the highest score and null for
    documents that are not drawn. Ties go to the smaller id, a null one first;
    repeated rows are documents of their own. Texts that are null or without
    words weigh 0. Without target texts, rare features gain. An empty table
    gives no rows. Other columns are ignored, whatever their names.
    """
    head = frequent_features(docs, text_col)
    gains = bucket_gains(bucket_totals(docs, head, text_col), bucket_totals(target, head, text_col))
    weighed = docs.select(F.col(id_col).alias("id"), text_weight(text_col, gains, head).alias("w"))
    scored = weighed.select("id", "w.*", (F.col("w.weight") + _noise("id", seed)).alias("score"))
    eligible = F.col("n_words") >= min_words
    placed = with_global_position(scored, [eligible.desc(), F.desc("score"), "id"], "place")
    drawn = placed.where(eligible).count() * percent // 100
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    return placed.select(F.col("id").alias(id_col), "n_features", "weight", "score", rank.alias("rank"))
