"""Vector code compression: each vector becomes one byte per part.

Vectors are cut into equal consecutive parts, and each part is replaced by the
number of the nearest entry in its codebook. Codebooks are refined over all
vectors by repeated assignment and averaging.

Everything is integer arithmetic, so results do not depend on how the rows are
split over tasks. The costly step, the dot products of parts and entries, still
runs as floating-point matrix products: integers are cut into limbs so small
that every sum stays below 2**53 and is exact, and the products are put
together again as 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.operators.joins import join_small
from fundlake.runtime import materialize

SCALE = 1024
# Vectors compared at once: their distances to 256 entries take 8 MB.
BLOCK = 4096


def _limbs(values: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Cut integers into limbs, lowest first: values = sum(limb[i] * 2**(bits * i))."""
    while np.abs(values).max(initial=0) >= 1 << bits:
        yield (values & ((1 << bits) - 1)).astype(np.float64)
        values = values >> bits
    yield values.astype(np.float64)


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact ``a @ b.T`` of integer matrices whose products fit into 64 bits."""
    bits = (53 - a.shape[1].bit_length()) // 2
    total = np.zeros((len(a), len(b)), dtype=np.int64)
    right = list(_limbs(b, bits))
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(right):
            total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest_entries(parts: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, the first of equals, and the squared distances summed by vector.

    ``parts`` is (vectors, parts, width) and ``books`` (parts, entries, width).
    """
    code = np.empty(parts.shape[:2], dtype=np.int64)
    error = (parts * parts).sum(axis=(1, 2))
    for p, book in enumerate(books):
        gap = (book * book).sum(axis=1) - 2 * dot_products(parts[:, p], book)
        code[:, p] = gap.argmin(axis=1)
        error += gap.min(axis=1)
    return code, error


def integer_parts(vectors: pa.ListArray, n_parts: int, width: int) -> np.ndarray:
    """floor(1024 * x) of each component, shorter vectors filled up with zeros.

    Components are held within a bound that keeps squared distances inside 64
    bits: 65,536 in size for parts of 16 components.
    """
    length = np.asarray(vectors.value_lengths())
    out = np.zeros((len(vectors), n_parts * width))
    out[np.arange(n_parts * width) < length[:, None]] = np.asarray(vectors.flatten())
    bound = 1 << (58 - width.bit_length()) // 2
    return np.floor(out * SCALE).clip(-bound, bound).astype(np.int64).reshape(len(vectors), n_parts, width)


def _blocks(batches: Iterator[pa.RecordBatch], n_parts: int, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(at, BLOCK)
            yield rows, integer_parts(rows.column("vector"), n_parts, width)


def _averaged(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks in which each used entry is the rounded-down mean of the parts nearest to it."""
    n_parts, entries, width = books.shape

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(books), np.zeros((n_parts, entries), dtype=np.int64)
        for _, parts in _blocks(batches, n_parts, width):
            code, _ = nearest_entries(parts, books)
            for p in range(n_parts):
                order = np.argsort(code[:, p], kind="stable")
                used, first, n = np.unique(code[order, p], return_index=True, return_counts=True)
                total[p, used] += np.add.reduceat(parts[order, p], first)
                count[p, used] += n
        p, e = np.nonzero(count)
        sums = pa.array(list(total[p, e]), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(p), pa.array(e), pa.array(count[p, e]), sums], ["p", "e", "n", "sums"])

    partial = vectors.select("vector").mapInArrow(collect, "p long, e long, n long, sums array<long>")
    # One row per codebook entry reaches the driver.
    summed = partial.groupBy("p", "e").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[k]) for k in range(width)]).alias("sums")
    )
    books = books.copy()
    for row in summed.collect():
        books[row.p, row.e] = np.array(row.sums, dtype=np.int64) // row.n
    return books


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def compress(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    n_parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks to read them with, (parts, entries, width).

    The rows are ``(<id_col>, code, error, label_error)``: two hexadecimal
    digits per part, the squared distance between the vector and what its code
    stands for, and the sum of those distances over all rows with the same
    label, null being one of them. Vectors that are null or hold null or
    non-finite components have no row. Codebooks start from the vectors with
    the smallest ids (a null id first; of equal ids, the smaller vector); with
    fewer vectors than ``entries``, they are shorter. Vectors shorter than the
    longest one, or not divisible into parts, are filled up with zeros.
    Repeated rows are kept and count each time. An empty table gives no rows.
    """
    kept = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    ).where(_usable(F.col("vector")))
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // n_parts)
    first = kept.select("id", "vector").orderBy("id", "vector").limit(entries).select("vector").toArrow()
    start = integer_parts(first.column("vector").combine_chunks(), n_parts, width)
    books = start.transpose(1, 0, 2)
    for _ in range(rounds if len(start) else 0):
        books = _averaged(kept, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, parts in _blocks(batches, n_parts, width):
            code, error = nearest_entries(parts, books)
            digits = code.astype(np.uint8).tobytes().hex()
            text = [digits[i : i + 2 * n_parts] for i in range(0, len(digits), 2 * n_parts)]
            columns = [rows.column("id"), rows.column("label"), pa.array(text, pa.string()), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "code", "error"])

    schema = T.StructType([kept.schema["id"], kept.schema["label"]]).add("code", "string").add("error", "long")
    coded = materialize(kept.mapInArrow(encode, schema))
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    joined = join_small(coded, by_label, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select(F.col("id").alias(id_col), "code", "error", "label_error"), books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, as decimals joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
