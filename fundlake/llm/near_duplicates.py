"""Near-duplicate groups by HyperMinHash sketches with exact verification.

A document is the set of its word shingles. The sketch splits hashed shingles
over registers; each register keeps the position of the leading one bit of its
smallest hash and a few bits after it, so it fits in 12 bits. Documents that
agree on all registers of a band become candidates. The share of equal
registers, corrected for equal values by chance, estimates their similarity;
candidates that may reach the threshold are confirmed on their full sets.

Groups of copies never expand into all pairs. Equal sets are merged first.
Candidates are then compared with one leader per document, then with the
leaders of their other buckets. Only documents that are still in different
groups are compared with each other, and only if they share one of their rarest
shingles, as every pair above the threshold does: a passage that many documents
quote does not make them candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.llm.components import connected_components
from fundlake.llm.text_hashing import chunks, mix, word_shingles
from fundlake.runtime import BATCH_BYTES, arrow_batches, materialize

BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
MANTISSA_BITS, REGISTER_BITS = 7, 12
# Chance that registers of different minima are equal: the leading bit has the
# same position with probability 1/3, and then all mantissa bits must agree.
COLLISION = 1 / 3 / 2**MANTISSA_BITS
# Standard errors below the threshold at which an estimate rules a pair out.
MARGIN = 6.0
# Text hashed at once, which takes about forty times as much memory in each Python worker.
RUN = 1 << 18

# Order in which an empty register looks for a filled one to borrow from.
_BORROW = np.argsort(np.random.default_rng(17).random((REGISTERS, REGISTERS)), axis=1)

_SKETCH = (
    T.StructType()
    .add("n_shingles", T.LongType())
    .add("set_a", T.LongType())
    .add("set_b", T.LongType())
    .add("bands", T.ArrayType(T.LongType()))
)


def registers(doc: np.ndarray, shingle: np.ndarray, n_docs: int) -> np.ndarray:
    """HyperMinHash registers (documents, REGISTERS) of sorted distinct shingles; all 0 without any."""
    out = np.zeros((n_docs, REGISTERS), np.int64)
    if len(doc) == 0:
        return out
    # Hashes are sorted, and their high bits choose the register: a run's first hash is its least.
    scaled = (shingle >> np.uint64(32)) * np.uint64(REGISTERS)
    register = (scaled >> np.uint64(32)).astype(np.int64)
    first = np.concatenate(([True], (doc[1:] != doc[:-1]) | (register[1:] != register[:-1])))
    rest = (scaled[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # frexp gives the number of bits up to and including the leading one.
    bits = np.frexp(rest.astype(np.float64))[1].astype(np.int64)
    mantissa = np.where(bits > MANTISSA_BITS, rest >> np.maximum(bits - 1 - MANTISSA_BITS, 0), rest)
    value = np.minimum(32 - bits, 30) + 1 << MANTISSA_BITS | mantissa & (2**MANTISSA_BITS - 1)
    out[doc[first], register[first]] = value
    row, column = np.nonzero((out == 0) & (out.any(axis=1))[:, None])
    filled, step = out.copy(), 0
    while len(row):
        borrowed = filled[row, _BORROW[column, step]]
        out[row, column] = borrowed
        row, column, step = row[borrowed == 0], column[borrowed == 0], step + 1
    return out


def sketches(shingle_words: int):
    """A function of texts: set size, 128-bit identity of the set, and packed bands."""

    @F.pandas_udf(_SKETCH)
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shift = np.arange(ROWS) * REGISTER_BITS
        for texts in batches:
            parts = []
            for _, run in chunks(texts, RUN):
                doc, shingle = word_shingles(run, shingle_words)
                size = np.bincount(doc, minlength=len(run))
                ends = np.concatenate(([0], np.cumsum(size)))
                identity = []
                for salt in (1, 2):
                    total = np.cumsum(np.concatenate(([np.uint64(0)], mix(shingle ^ np.uint64(salt)))), dtype=np.uint64)
                    identity.append((total[ends[1:]] - total[ends[:-1]]).view(np.int64))
                packed = (registers(doc, shingle, len(run)).reshape(-1, BANDS, ROWS) << shift).sum(axis=2)
                parts.append(
                    pd.DataFrame({"n_shingles": size, "set_a": identity[0], "set_b": identity[1], "bands": list(packed)})
                )
            yield pd.concat(parts) if parts else pd.DataFrame(columns=_SKETCH.names)

    # Otherwise a join on the identity filters by a second sketch of each text, in a worker of its own.
    return sketch.asNondeterministic()


def _may_match(a: str, b: str, smaller: Column, threshold: float) -> Column:
    """Whether the estimated similarity of two sketches leaves the pair possible.

    This runs in Spark's own expressions: a Python function here would take a
    second worker in each task that compares texts.
    """
    top = sum(1 << REGISTER_BITS * (i + 1) - 1 for i in range(ROWS))
    below = sum((1 << REGISTER_BITS - 1) - 1 << REGISTER_BITS * i for i in range(ROWS))

    def unequal(x: Column, y: Column) -> Column:
        """How many registers of a band differ: adding carries any differing bit to its register's top bit."""
        bits = x.bitwiseXOR(y)
        return F.bit_count((bits.bitwiseAND(F.lit(below)) + F.lit(below)).bitwiseOR(bits).bitwiseAND(F.lit(top)))

    differing = F.aggregate(F.zip_with(a, b, unequal), F.lit(0), lambda total, n: total + n)
    estimate = ((REGISTERS - differing) / REGISTERS - COLLISION) / (1 - COLLISION)
    # A set with fewer shingles than registers gives fewer independent ones.
    samples = F.least(smaller, F.lit(REGISTERS))
    return estimate >= threshold - MARGIN * F.sqrt(threshold * (1 - threshold) / samples)


def _similar(shingle_words: int, percent: int):
    """A function of two texts: whether their full shingle sets reach the threshold."""

    @F.pandas_udf(T.BooleanType())
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out, first = np.zeros(len(a), bool), 0
        size = np.concatenate(([0], np.cumsum([len(x) + len(y) for x, y in zip(a, b)], dtype=np.int64)))
        while first < len(a):
            # Both texts of a pair must fall into one run.
            last = max(first + 1, int(np.searchsorted(size, size[first] + RUN, side="right")) - 1)
            both = [t.encode("utf-8", "surrogatepass") for pair in zip(a[first:last], b[first:last]) for t in pair]
            doc, shingle = word_shingles(both, shingle_words)
            pair = doc // 2
            total = np.bincount(pair, minlength=last - first)
            order = np.lexsort((shingle, pair))
            same = (np.diff(shingle[order]) == 0) & (np.diff(pair[order]) == 0)
            common = np.bincount(pair[order][1:][same], minlength=last - first)
            out[first:last] = 100 * common >= percent * (total - common)
            first = last
        return pd.Series(out)

    return similar


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent``.

    Words are lower-cased (A to Z) and split at ASCII white space. Returns
    ``(<id_col>, n_shingles, component_id)``, one row per input row;
    ``component_id`` is the smallest id reachable over links, and the own id
    for documents without links. Null texts and texts without words have no
    shingles and no links; rows without an id have no links either.
    """
    with arrow_batches(docs.sparkSession, BATCH_BYTES):
        return _groups(docs, id_col, text_col, shingle_words, percent)


def _groups(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, percent: int) -> DataFrame:
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketched = rows.select("id", sketches(shingle_words)("text").alias("s")).select("id", "s.*")
    sketched = materialize(sketched)

    # One representative for each distinct set.
    sets = sketched.where("n_shingles > 0 and id is not null").groupBy("set_a", "set_b", "n_shingles")
    sets = materialize(sets.agg(F.min("id").alias("rep"), F.first("bands").alias("bands")))
    buckets = sets.select("rep", "n_shingles", F.posexplode("bands").alias("band", "key"))
    buckets = materialize(_with_leaders(buckets))
    involved = buckets.select(F.col("rep").alias("id")).distinct()
    # An id may stand on several rows with different texts; the sketch's identity tells which text is meant.
    texts = rows.where("id is not null").join(involved, "id", "left_semi")
    texts = texts.withColumn("s", sketches(shingle_words)("text")).select("id", "text", "s.set_a", "s.set_b")
    texts = texts.dropDuplicates(["id", "set_a", "set_b"])
    known = materialize(
        sets.withColumnRenamed("rep", "id").join(texts, ["id", "set_a", "set_b"]).select("id", "n_shingles", "bands", "text")
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose texts are similar."""
        for side in ("a", "b"):
            sketch = known.select(F.col("id").alias(side), F.col("bands").alias(f"bands_{side}"), F.col("n_shingles").alias(f"n_{side}"))
            pairs = pairs.join(sketch, side)
        smaller, larger = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
        pairs = pairs.where(100 * smaller >= percent * larger)
        pairs = pairs.where(_may_match("bands_a", "bands_b", smaller, percent / 100)).select("a", "b")
        for side in ("a", "b"):
            pairs = pairs.join(known.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)
        return materialize(pairs.where(_similar(shingle_words, percent)("text_a", "text_b")).select("a", "b"))

    def still_mixed(keyed: DataFrame, links: DataFrame) -> DataFrame:
        """Rows (band, key, rep, ...) of keys whose documents are in several groups, with the group."""
        groups = connected_components(links).withColumnRenamed("id", "rep")
        keyed = keyed.join(groups, "rep", "left")
        keyed = keyed.withColumn("group", F.coalesce("component_id", "rep")).drop("component_id")
        mixed = keyed.groupBy("band", "key").agg(F.min("group").alias("low"), F.max("group").alias("high"))
        return materialize(keyed.join(mixed.where("low != high").select("band", "key"), ["band", "key"]))

    led = buckets.groupBy("rep").agg(F.max(F.struct("fame", "leader")).getField("leader").alias("leader"))
    led = led.where("rep != leader").select(F.col("rep").alias("a"), F.col("leader").alias("b"))
    links = confirmed(led)
    links = links.union(confirmed(_other_leaders(still_mixed(buckets, links))))
    open_ = still_mixed(buckets, links).select(F.col("rep").alias("id")).distinct()
    rare = _rarest_shingles(known.join(open_, "id", "left_semi"), shingle_words, percent)
    links = links.union(confirmed(_across_groups(still_mixed(rare, links), percent)))
    groups = connected_components(links)

    # From representatives back to all documents, over the identity of their sets.
    of_set = sets.select("set_a", "set_b", "n_shingles", "rep")
    of_set = of_set.join(groups.withColumnRenamed("id", "rep"), "rep", "left")
    of_set = of_set.select("set_a", "set_b", "n_shingles", F.coalesce("component_id", "rep").alias("component_id"))
    linked = sketched.drop("bands").join(of_set, ["set_a", "set_b", "n_shingles"], "left")
    own = F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component_id")).otherwise(F.col("id"))
    return linked.select(F.col("id").alias(id_col), "n_shingles", own.alias("component_id"))


def drop_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id, with all its columns.

    Where an id stands on several rows, id and text together tell them apart,
    so each text is kept or dropped by its own group. Rows without an id stay.
    """
    known = F.col(id_col).isNotNull()
    repeated = not docs.where(known).groupBy(id_col).count().where("count > 1").isEmpty()
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)
    own = F.when(known, F.struct(F.col(id_col).alias("id"), digest.alias("digest"))) if repeated else F.col(id_col)
    rows = docs.select(F.struct("*").alias("row"), own.alias("own"), F.col(text_col).alias("text"))
    groups = near_duplicate_groups(rows, "own", "text", shingle_words, percent)
    dropped = groups.where("component_id < own").select("own")
    return rows.join(dropped, "own", "left_anti").select("row.*")


def _with_leaders(buckets: DataFrame) -> DataFrame:
    """Buckets of several documents, each row with its bucket's leader and the leader's fame.

    A document's fame is the number of documents in all its buckets. The
    original of many altered copies shares more registers with each copy than
    the copies do with each other, so it leads most of their buckets.
    """
    shared = buckets.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = buckets.join(shared, ["band", "key"])
    fame = buckets.groupBy("rep").agg(F.sum("n").alias("fame"))
    ranked = buckets.join(fame, "rep").groupBy("band", "key").agg(F.max(F.struct("fame", "rep")).alias("first"))
    ranked = ranked.select("band", "key", "first.fame", F.col("first.rep").alias("leader"))
    return buckets.drop("n").join(ranked, ["band", "key"])


def _other_leaders(grouped: DataFrame) -> DataFrame:
    """Pairs of a document with its buckets' leaders from other groups."""
    leader = grouped.where("rep = leader").select("band", "key", F.col("group").alias("led"))
    pairs = grouped.join(leader, ["band", "key"]).where("group != led")
    return pairs.select(F.col("rep").alias("a"), F.col("leader").alias("b")).distinct()


def _rarest_shingles(known: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Rows (band, key, rep, n_shingles, n_left) for the rarest shingles of each document.

    With all shingles in one order, two sets above the threshold share one of
    the first ``n - ceil(percent% of n) + 1`` of each. ``n_left`` counts a
    document's shingles from this one on.
    """

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def shingles(texts: pd.Series) -> pd.Series:
        out = []
        for _, run in chunks(texts, RUN):
            doc, shingle = word_shingles(run, shingle_words)
            out += np.split(shingle.view(np.int64), np.searchsorted(doc, np.arange(1, len(run))))
        return pd.Series(out)

    rows = materialize(known.select(F.col("id").alias("rep"), "n_shingles", F.explode(shingles("text")).alias("key")))
    common = rows.groupBy("key").count()
    order = F.row_number().over(Window.partitionBy("rep").orderBy("count", "key"))
    first = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1
    rare = rows.join(common, "key").withColumn("order", order)
    rare = rare.where((F.col("order") <= first) & (F.col("count") > 1))
    left = (F.col("n_shingles") - F.col("order") + 1).alias("n_left")
    return materialize(rare.select(F.lit(0).alias("band"), "key", "rep", "n_shingles", left))


def _across_groups(grouped: DataFrame, percent: int) -> DataFrame:
    """All pairs of one key from different groups that may reach the similarity.

    A key's largest group is never compared with itself: only the documents
    outside it look for partners.
    """
    sizes = grouped.groupBy("band", "key", "group").count()
    main = sizes.groupBy("band", "key").agg(F.max(F.struct("count", "group")).getField("group").alias("main"))
    outside = grouped.join(main, ["band", "key"]).where("group != main")
    outside = outside.select(
        "band", "key", "main", F.col("rep").alias("a"), F.col("group").alias("group_a"),
        F.col("n_shingles").alias("n_a"), F.col("n_left").alias("left_a"),
    )
    pairs = outside.join(grouped, ["band", "key"])
    pairs = pairs.where((F.col("group") == F.col("main")) | (F.col("group") > F.col("group_a")))
    # The rarest shingle that two sets share has all others that they share after it. Where
    # too few are left, either a rarer one makes the pair or the sets are not similar.
    most = F.least("left_a", "n_left")
    pairs = pairs.where(100 * most >= percent * (F.col("n_a") + F.col("n_shingles") - most))
    return pairs.select("a", F.col("rep").alias("b")).distinct()
