"""Byte-level BPE encoding and decoding with DuckDB queries inside Spark tasks.

Spark cuts texts into the pieces of the split pattern; each task encodes the
distinct pieces of a batch in one recursive query. Token-position rows join
the merge table, which gives each piece its adjacent pairs' ranks; every step
then contracts the leftmost pair of least rank in each piece, until no pair
can merge. Decoding joins token positions with the vocabulary and aggregates
the bytes in order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The vocabulary's split pattern, with Unicode white space named explicitly.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
    r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+"
)
# Bytes of distinct pieces per query, and tokens per decoding query; they bound a task's memory.
ENCODE_BYTES = 1 << 18
DECODE_TOKENS = 1 << 17
# Texts whose ids are put together, and handed back to Spark, at a time.
TEXTS_AT_ONCE = 256

ENCODE = """
WITH RECURSIVE step AS (
    SELECT piece, list(token) AS tokens, list(coalesce(merged, $none)) AS ranks
    FROM (SELECT piece, token, merged FROM positions LEFT JOIN merges USING (pair) ORDER BY position)
    GROUP BY piece
  UNION ALL
    SELECT piece,
           tokens[:at_ - 1] || [best] || tokens[at_ + 2:],
           CASE WHEN at_ > 1 THEN ranks[:at_ - 2] || [coalesce(l.merged, $none)] ELSE [] END
               || [coalesce(r.merged, $none)] || ranks[at_ + 2:]
    FROM (SELECT *, list_min(ranks) AS best, list_position(ranks, list_min(ranks)) AS at_
          FROM step WHERE list_min(ranks) < $none)
    LEFT JOIN merges l ON l.pair = tokens[at_ - 1]::BIGINT * $none + best
    LEFT JOIN merges r ON r.pair = best::BIGINT * $none + tokens[at_ + 2]
)
SELECT tokens FROM step WHERE list_min(ranks) = $none ORDER BY piece
"""

# Bytes travel as the characters of the same code, as tokens may end inside a character.
DECODE = """
SELECT string_agg(bytes, '') AS content
FROM (SELECT text, bytes FROM positions JOIN vocabulary USING (token) ORDER BY position)
GROUP BY text ORDER BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a rank file (base64 token and rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_vocabulary(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _database(name: str, rows: dict) -> duckdb.DuckDBPyConnection:
    """An in-memory database with one table."""
    db = duckdb.connect(config={"threads": 1, "memory_limit": "128MB"})
    db.register("loading", pa.table(rows))
    db.execute(f"CREATE TABLE {name} AS FROM loading")
    db.unregister("loading")
    return db


def _query(db: duckdb.DuckDBPyConnection, sql: str, positions: dict, **parameters) -> pa.ChunkedArray:
    """The first column of a query over token-position rows."""
    db.register("positions", pa.table(positions))
    found = db.sql(sql, params=parameters or None).to_arrow_table().column(0)
    db.unregister("positions")
    return found


class Encoder:
    """A vocabulary's merge table: the rank at which two adjacent tokens merge."""

    def __init__(self, ranks: dict[bytes, int]):
        self.none = max(ranks.values()) + 1
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        merges = np.fromiter(self._merges(ranks), [("pair", np.int64), ("merged", np.int32)])
        self.db = _database("merges", {name: np.ascontiguousarray(merges[name]) for name in merges.dtype.names})

    def _merges(self, ranks: dict[bytes, int]) -> Iterator[tuple[int, int]]:
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    yield left * self.none + right, rank

    def encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        """Token ids of each (non-empty) piece."""
        offsets = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset :][: len(pieces) + 1]
        data = np.frombuffer(pieces.buffers()[2], np.uint8)
        done, first = [], 0
        while first < len(pieces):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + ENCODE_BYTES, side="right")) - 1)
            token = self.of_byte[data[offsets[first] : offsets[last]]]
            piece = np.repeat(np.arange(last - first), np.diff(offsets[first : last + 1]))
            pair = token.astype(np.int64) * self.none + np.append(token[1:], 0)
            pair[np.append(piece[1:] != piece[:-1], True)] = -1
            positions = {"piece": piece, "position": np.arange(len(token)), "token": token, "pair": pair}
            done.extend(_query(self.db, ENCODE, positions, none=self.none).chunks)
            first = last
        return pa.concat_arrays(done) if done else pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.ListArray) -> Iterator[pa.ListArray]:
        """Token ids of texts given as lists of pieces, few texts at a time; equal pieces are encoded once."""
        pieces = texts.flatten().dictionary_encode()
        encoded = self.encode_pieces(pieces.dictionary.cast(pa.string()))
        counts = texts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        bounds = np.concatenate(([0], np.cumsum(counts)))
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            own = bounds[first : first + TEXTS_AT_ONCE + 1]
            ids = encoded.take(pieces.indices.slice(own[0], own[-1] - own[0]))
            ends = np.concatenate(([0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))))
            offsets = pa.array(ends[own - own[0]].astype(np.int32))
            yield pa.ListArray.from_arrays(offsets, ids.flatten().cast(pa.int32()))


class Decoder:
    """A vocabulary's token bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = pa.array(ranks.values(), pa.int32())
        self.db = _database("vocabulary", {"token": tokens, "bytes": [t.decode("latin-1") for t in ranks]})

    def decode(self, texts: pa.ListArray) -> list[bytes]:
        """Bytes of each list of token ids."""
        lengths = texts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths)
        tokens = texts.flatten().to_numpy(zero_copy_only=False)
        out = [[] for _ in range(len(texts))]
        for first in range(0, len(tokens), DECODE_TOKENS):
            part = tokens[first : first + DECODE_TOKENS]
            text = np.searchsorted(ends, np.arange(first, first + len(part)), side="right")
            content = _query(self.db, DECODE, {"text": text, "position": np.arange(len(part)), "token": part})
            for i, piece in zip(np.unique(text), content.to_pylist()):
                out[i].append(piece.encode("latin-1"))
        return [b"".join(parts) for parts in out]


def encode(text: str | Column, vocabulary: str) -> Column:
    """Token ids of whole texts, without special tokens; null and empty texts have none.

    ``vocabulary`` is the path of a rank file readable by the driver; its
    tokens, a table of fixed size, travel with the tasks.
    """
    ranks = read_ranks(vocabulary)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def to_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks)
        for texts in batches:
            yield from encoder.encode(texts)

    return to_ids(_pieces(text))


def _pieces(text: str | Column) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PATTERN), 0)


def decode(ids: str | Column, vocabulary: str) -> Column:
    """The bytes that token ids stand for; null and empty lists give no bytes."""
    ranks = read_ranks(vocabulary)

    @F.arrow_udf(T.BinaryType())
    def to_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(ranks)
        for lists in batches:
            yield pa.array(decoder.decode(lists), pa.binary())

    return to_bytes(ids)


def round_trip(text: str | Column, vocabulary: str) -> Column:
    """Token ids of whole texts and the bytes they decode to: a struct (ids, content).

    Gives what ``encode`` and ``decode`` give, in one Python worker per task
    instead of two.
    """
    ranks = read_ranks(vocabulary)
    schema = T.StructType().add("ids", T.ArrayType(T.IntegerType())).add("content", T.BinaryType())

    @F.arrow_udf(schema)
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = Encoder(ranks), Decoder(ranks)
        for texts in batches:
            for ids in encoder.encode(texts):
                content = pa.array(decoder.decode(ids), pa.binary())
                yield pa.StructArray.from_arrays([ids, content], ["ids", "content"])

    return there_and_back(_pieces(text))
