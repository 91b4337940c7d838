"""Toxicity classifier: a bidirectional gated recurrent network over words.

Each word enters as the sum of a hashed word embedding and the embeddings of
its character n-grams, so inflected and unseen forms of a known stem are
recognised. Two gated recurrent passes read overlapping windows of words,
attention pools the states of a window, and a text is as toxic as its most
toxic window. The network is trained in numpy on a bounded sample and scores
texts inside the tasks that read them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.text_hashing import SPACES, ByteRanges, chunks

WINDOW, STRIDE = 24, 18
BUCKETS = 1 << 17
SIZE = 8
NGRAMS = (4, 5, 6)
# Most texts to train on, by label: 2,000 in all.
SAMPLE = {1: 500, 0: 1500}
# Bytes of text hashed at once, which takes about a hundred times as much memory.
SAMPLE_RUN = 1 << 18
_LETTERS = (~SPACES).astype(np.uint8)
_LETTERS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 0


def word_inputs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of a run of texts and their hashed inputs.

    Returns each token's text and distinct-word number, and for every input
    of a distinct word its word number and embedding bucket. Inputs are the
    word itself and its character n-grams; an n-gram at the start of a word
    includes the separator before it, which marks stems.
    """
    tokens = ByteRanges(texts, _LETTERS)
    if len(tokens.doc) == 0:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none
    word, first, number = np.unique(
        tokens.hashes(tokens.start, tokens.end), return_index=True, return_inverse=True
    )
    start, end = tokens.start[first], tokens.end[first]
    owners, buckets = [np.arange(len(word))], [word >> np.uint64(47)]
    for width in NGRAMS:
        # The separator before the word may differ; its hash is that of a space.
        count = np.maximum(end - start - width + 2, 0)
        owner = np.repeat(np.arange(len(word)), count)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        begin = start[owner] - 1 + offset
        stem = offset == 0
        gram = tokens.hashes(np.where(stem, begin + 1, begin), begin + width)
        owners.append(owner)
        buckets.append((gram + stem.astype(np.uint64) * np.uint64(1 << 50)) >> np.uint64(47))
    return tokens.doc, number, np.concatenate(owners), np.concatenate(buckets).astype(np.int64)


def windows(doc: np.ndarray, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over every token: (text of each window, token positions).

    Positions beyond the end of a text are -1. The last window of a text is
    the first one to reach its end.
    """
    length = np.bincount(doc, minlength=n_docs)
    first = np.cumsum(length) - length
    count = np.where(length > 0, np.maximum(-(-(length - WINDOW) // STRIDE), 0) + 1, 0)
    owner = np.repeat(np.arange(n_docs), count)
    begin = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * STRIDE
    inside = begin[:, None] + np.arange(WINDOW)
    return owner, np.where(inside < length[owner][:, None], first[owner][:, None] + inside, -1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class WindowNetwork:
    """Embeddings, two gated recurrent passes, attention pooling and a logit."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)

        def normal(*shape, scale):
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        self.p = {"embed": normal(BUCKETS, SIZE, scale=0.01), "attend": normal(2 * SIZE, scale=0.1),
                  "out": normal(2 * SIZE, scale=0.3), "bias": np.zeros(1, np.float32)}
        for way in ("ahead", "back"):
            self.p[f"{way}_in"] = normal(SIZE, 3 * SIZE, scale=SIZE**-0.5)
            self.p[f"{way}_state"] = normal(SIZE, 3 * SIZE, scale=SIZE**-0.5)
            self.p[f"{way}_bias"] = np.zeros(3 * SIZE, np.float32)

    def embed(self, owner: np.ndarray, bucket: np.ndarray, n_words: int) -> np.ndarray:
        """Sum the embeddings of each distinct word's inputs."""
        out = np.empty((n_words, SIZE), np.float32)
        for k in range(SIZE):
            out[:, k] = np.bincount(owner, self.p["embed"][bucket, k], n_words)
        return out

    def _pass(self, way: str, projected: np.ndarray, index: np.ndarray, keep: list | None) -> np.ndarray:
        """States of one direction, (steps, windows, SIZE); padding keeps the state."""
        steps, rows = index.shape
        state, states = np.zeros((rows, SIZE), np.float32), np.empty((steps, rows, SIZE), np.float32)
        weights = self.p[f"{way}_state"]
        for t in range(steps) if way == "ahead" else range(steps - 1, -1, -1):
            x = projected[index[t]]
            h = state @ weights
            gates = _sigmoid(x[:, : 2 * SIZE] + h[:, : 2 * SIZE])
            update, reset = gates[:, :SIZE], gates[:, SIZE:]
            fresh = np.tanh(x[:, 2 * SIZE :] + reset * h[:, 2 * SIZE :])
            present = (index[t] >= 0)[:, None]
            step = np.where(present, update * (fresh - state), 0)
            if keep is not None:
                keep.append((t, state, h, update, reset, fresh, present))
            state = state + step
            states[t] = state
        return states

    def forward(self, words: np.ndarray, index: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Logit of each window. ``index``: (steps, windows) rows of ``words``, -1 for padding."""
        parts = []
        for way in ("ahead", "back"):
            projected = words @ self.p[f"{way}_in"] + self.p[f"{way}_bias"]
            kept = keep.setdefault(way, []) if keep is not None else None
            parts.append(self._pass(way, projected, index, kept))
        states = np.concatenate(parts, axis=2)
        weight = np.where(index >= 0, states @ self.p["attend"], -1e9)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbk->bk", weight, states)
        if keep is not None:
            keep |= {"states": states, "weight": weight, "pooled": pooled}
        return pooled @ self.p["out"] + self.p["bias"]

    def gradients(self, words: np.ndarray, index: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy; ``words`` holds that of the word inputs."""
        keep: dict = {}
        error = (_sigmoid(self.forward(words, index, keep)) - target).astype(np.float32) / len(target)
        states, weight, pooled = keep["states"], keep["weight"], keep["pooled"]
        g = {"out": pooled.T @ error, "bias": error.sum(keepdims=True), "words": np.zeros_like(words)}
        d_pooled = error[:, None] * self.p["out"]
        d_weight = weight * (np.einsum("tbk,bk->tb", states, d_pooled) - (pooled * d_pooled).sum(axis=1))
        g["attend"] = np.einsum("tb,tbk->k", d_weight, states)
        d_states = weight[:, :, None] * d_pooled + d_weight[:, :, None] * self.p["attend"]
        for way, columns in (("ahead", slice(0, SIZE)), ("back", slice(SIZE, None))):
            recurrent, carry = self.p[f"{way}_state"], np.zeros((len(target), SIZE), np.float32)
            g_state = np.zeros_like(recurrent)
            d_inputs = np.zeros((*index.shape, 3 * SIZE), np.float32)
            for t, state, h, update, reset, fresh, present in reversed(keep[way]):
                carry = carry + d_states[t][:, columns]
                d_step = np.where(present, carry, 0)
                d_fresh = d_step * update * (1 - fresh * fresh)
                d_update = d_step * (fresh - state) * update * (1 - update)
                d_reset = d_fresh * h[:, 2 * SIZE :] * reset * (1 - reset)
                d_inputs[t] = np.concatenate((d_update, d_reset, d_fresh), axis=1)
                d_hidden = np.concatenate((d_update, d_reset, d_fresh * reset), axis=1)
                g_state += state.T @ d_hidden
                carry = carry - d_step * update + d_hidden @ recurrent.T
            flat, rows = d_inputs.reshape(-1, 3 * SIZE), index.reshape(-1)
            summed = np.stack([np.bincount(rows + 1, flat[:, k], len(words) + 1)[1:] for k in range(3 * SIZE)], 1)
            g[f"{way}_state"], g[f"{way}_bias"] = g_state, summed.sum(axis=0)
            g[f"{way}_in"] = words.T @ summed
            g["words"] += (summed @ self.p[f"{way}_in"].T).astype(np.float32)
        return g


def _sample_inputs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The text and the word numbers of every window, and the inputs of every word.

    Texts are hashed a run at a time; a word has one number in each run.
    """
    text_of, index, owner, bucket, n_words = [], [], [], [], 0
    for first, run in chunks(texts, SAMPLE_RUN):
        doc, number, own, inputs = word_inputs(run)
        window_of, position = windows(doc, len(run))
        if len(window_of) == 0:
            continue
        text_of.append(first + window_of)
        index.append(np.where(position >= 0, n_words + number[position], -1).astype(np.int32))
        order = np.argsort(own, kind="stable")
        owner.append((n_words + own[order]).astype(np.int32))
        bucket.append(inputs[order].astype(np.int32))
        n_words += int(number.max()) + 1
    if not index:
        none = np.zeros(0, np.int32)
        return none, np.zeros((0, WINDOW), np.int32), none, none
    return np.concatenate(text_of), np.concatenate(index), np.concatenate(owner), np.concatenate(bucket)


def train(sample: DataFrame, epochs: int = 6, batch: int = 1024, rate: float = 0.02) -> WindowNetwork:
    """Fit the network on a bounded sample of (text, label) rows, on the driver.

    Labels mark whole texts, but toxicity sits in a few of their windows. In
    the first two epochs all windows carry their text's label; after that, a
    toxic text teaches only by its most toxic windows, and a clean text by
    those that the network does not yet clear.
    """
    rows = sorted((r.text or "", r.label) for r in sample.select("text", "label").toLocalIterator())
    network = WindowNetwork()
    if not rows:
        return network
    texts = [t for t, _ in rows]
    text_of, index, owner, bucket = _sample_inputs(texts)
    label = np.array([y for _, y in rows], np.float32)[text_of]
    n_words = int(index.max(initial=-1)) + 1
    bounds = np.searchsorted(owner, np.arange(n_words + 1))
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.p.items()}
    rng, step = np.random.default_rng(5), 0
    for epoch in range(epochs):
        chosen = np.arange(len(index))
        if epoch >= 2:
            logit = _window_logits(network, owner, bucket, index, n_words)
            best = np.full(len(texts), -np.inf)
            np.maximum.at(best, text_of, logit)
            most_toxic = (logit >= np.maximum(best[text_of] - 1.0, 0)) | (logit == best[text_of])
            chosen = np.flatnonzero(np.where(label == 1, most_toxic, logit > -5))
        if len(chosen) == 0:
            break
        for part in np.array_split(rng.permutation(chosen), max(1, len(chosen) // batch)):
            used, local = np.unique(index[part], return_inverse=True)
            offset = int(used[0] == -1)
            used, local = used[offset:], local.reshape(len(part), WINDOW) - offset
            count = bounds[used + 1] - bounds[used]
            mine = np.repeat(np.arange(len(used)), count)
            picked = bucket[np.arange(len(mine)) + np.repeat(bounds[used] - (np.cumsum(count) - count), count)]
            g = network.gradients(network.embed(mine, picked, len(used)), local.T.copy(), label[part])
            from_words = g.pop("words")
            g["embed"] = np.stack([np.bincount(picked, from_words[mine, k], BUCKETS) for k in range(SIZE)], 1)
            step += 1
            for name, gradient in g.items():
                first, second = moments[name]
                first += 0.1 * (gradient - first)
                second += 0.01 * (gradient * gradient - second)
                scale = rate / (1 - 0.9**step) * np.sqrt(1 - 0.99**step)
                # The larger floor keeps words seen once from moving as far as frequent ones.
                floor = 1e-3 if name == "embed" else 1e-7
                network.p[name] -= (scale * first / (np.sqrt(second) + floor)).astype(np.float32)
    return network


def _window_logits(network, owner, bucket, index, n_words) -> np.ndarray:
    words = network.embed(owner, bucket, n_words)
    parts = [network.forward(words, index[i : i + 4096].T) for i in range(0, len(index), 4096)]
    return np.concatenate(parts) if parts else np.zeros(0, np.float32)


def text_scores(texts: pd.Series, network: WindowNetwork) -> pd.Series:
    """Score of each text; the texts are read in short runs to save memory."""
    out = np.zeros(len(texts))
    for first, run in chunks(texts, SAMPLE_RUN):
        doc, number, owner, bucket = word_inputs(run)
        text_of, position = windows(doc, len(run))
        if len(text_of) == 0:
            continue
        index = np.where(position >= 0, number[position], -1)
        logit = _window_logits(network, owner, bucket, index, number.max() + 1)
        np.maximum.at(out, first + text_of, _sigmoid(logit.astype(np.float64)))
    return pd.Series(out)


def toxicity_score(text: str | Column, network: WindowNetwork) -> Column:
    """Toxicity of a whole text, from 0 to 1: that of its most toxic window.

    Null texts and texts without words score 0.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield text_scores(texts, network)

    return score(text)
