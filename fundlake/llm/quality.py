"""Quality classifier: logistic regression on hashed word n-grams.

Weights are learned with follow-the-regularised-leader updates, whose L1 term
keeps n-grams without evidence at exactly zero, and texts are scored as sparse
dot products in the tasks that read them.

A token is a run of letters, of digits or of punctuation. Two streams of
n-grams are hashed into one table: the tokens themselves, and their shapes
(kind, letter case, whether the token repeats the one before), so that
shouting, markup debris and repetition are recognised in unseen words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.llm.text_hashing import SPACES, ByteRanges, chunks, mix

BUCKETS = 1 << 18

_CLASSES = np.full(256, 3, dtype=np.uint8)
_CLASSES[SPACES] = 0
_CLASSES[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_CLASSES[48:58] = 2
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True


def ngram_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The text index and hash bucket of every n-gram of a run of texts."""
    tokens = ByteRanges(texts, _CLASSES)
    if len(tokens.doc) == 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    word = tokens.hashes(tokens.start, tokens.end)
    upper = tokens.count(_UPPER[tokens.raw])
    length = tokens.end - tokens.start
    case = np.where(upper == 0, 0, np.where((upper == length) & (length > 1), 2, 1))
    repeats = np.concatenate(([False], (word[1:] == word[:-1]) & (tokens.doc[1:] == tokens.doc[:-1])))
    shape = mix((tokens.kind * 8 + case * 2 + repeats).astype(np.uint64) + np.uint64(11))
    # Punctuation is its own shape.
    shape = np.where(tokens.kind == 3, word, shape)

    docs, hashes = [tokens.doc, tokens.doc], [word, shape + np.uint64(1)]
    for stream, width in ((word, 2), (shape, 2), (shape, 3)):
        gram = stream
        for step in range(1, width):
            gram = mix(gram[:-1] * np.uint64(31) + stream[step:])
        same = tokens.doc[width - 1 :] == tokens.doc[: len(gram)]
        docs.append(tokens.doc[: len(gram)][same])
        hashes.append(gram[same] + np.uint64(width))
    bucket = (np.concatenate(hashes) >> np.uint64(20)).astype(np.int64) & (BUCKETS - 1)
    return np.concatenate(docs), bucket


_FEATURES = T.StructType().add("buckets", T.ArrayType(T.IntegerType())).add("counts", T.ArrayType(T.FloatType()))


@F.pandas_udf(_FEATURES)
def _features(texts: pd.Series) -> pd.DataFrame:
    out = []
    for _, run in chunks(texts):
        doc, bucket = ngram_buckets(run)
        pairs, count = np.unique(doc * BUCKETS + bucket, return_counts=True)
        bounds = np.searchsorted(pairs, np.arange(1, len(run)) * BUCKETS)
        index = (pairs % BUCKETS).astype(np.int32)
        out.extend(zip(np.split(index, bounds), np.split(count.astype(np.float32), bounds)))
    return pd.DataFrame(out, columns=["buckets", "counts"])


def train(
    sample: DataFrame,
    epochs: int = 4,
    alpha: float = 0.1,
    beta: float = 1.0,
    l1: float = 0.05,
    l2: float = 0.01,
) -> tuple[np.ndarray, float]:
    """Fit weights on a bounded sample of (text, label) rows.

    Texts become sparse counts on the executors; the driver receives at most
    one entry per hash bucket for each sampled text. Rows are visited in an
    order fixed by their content, so reruns agree. Without rows every weight
    is zero and all texts score 0.5.
    """
    rows = [
        (np.asarray(r.f.buckets, dtype=np.int64), np.asarray(r.f.counts, dtype=np.float64), r.label)
        for r in sample.select(_features("text").alias("f"), "label").collect()
    ]
    rows.sort(key=lambda r: (len(r[0]), r[1].sum(), r[0].sum(), r[2]))
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(index):
        zi = z[index]
        value = -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(n[index])) / alpha + l2)
        return np.where(np.abs(zi) <= l1, 0.0, value)

    rng = np.random.default_rng(1)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            index, counts, label = rows[i]
            x = np.append(counts / np.sqrt(max(counts.sum(), 1.0)), 1.0)
            index = np.append(index, BUCKETS)
            w = weights(index)
            p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
            g = (p - label) * x
            z[index] += g - (np.sqrt(n[index] + g * g) - np.sqrt(n[index])) / alpha * w
            n[index] += g * g
    w = weights(np.arange(BUCKETS + 1))
    return w[:-1].astype(np.float32), float(w[-1])


def quality_score(text: str | Column, model: tuple[np.ndarray, float]) -> Column:
    """Probability that a text is of good quality, from 0 to 1.

    The whole text counts. Null and empty texts score by the bias alone. The
    model is a fixed-size table that travels with the task.
    """
    weights, bias = model

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = np.zeros(len(texts))
            for first, run in chunks(texts):
                doc, bucket = ngram_buckets(run)
                total = np.bincount(doc, weights[bucket], len(run))
                size = np.maximum(np.bincount(doc, minlength=len(run)), 1)
                out[first : first + len(run)] = total / np.sqrt(size)
            yield pd.Series(1 / (1 + np.exp(-np.clip(out + bias, -30, 30))))

    return score(text)
