"""Compressing vectors into short codes with one codebook per part, in exact integers.

Vectors become integers and are cut into parts. Each part position has a codebook whose entries
are refined in rounds: every part joins its nearest entry, and every entry moves to the mean of
its parts. A part and the entries are compared through their Walsh-Hadamard transforms, which
keep distances up to a known factor and gather most of a difference in the first coefficients.
Summing squared differences in order of sequency therefore rules out most entries early, and
integers make every comparison exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.llm.storage import read_rows, small_side, stored

#: Vectors of a batch that are compared with the codebooks at once.
ROWS_AT_ONCE = 4096


def walsh_hadamard(values: np.ndarray) -> np.ndarray:
    """Transform the last axis, padded with zeros to a power of two, into order of sequency.

    The squared distance of two transforms is that of the values times the padded length.
    """
    bits = max(values.shape[-1] - 1, 0).bit_length()
    out = np.zeros((*values.shape[:-1], 1 << bits), np.int64)
    out[..., :values.shape[-1]] = values
    for bit in range(bits):
        pairs = out.reshape(*values.shape[:-1], -1, 2, 1 << bit)
        low, high = pairs[..., 0, :], pairs[..., 1, :]
        out = np.stack([low + high, low - high], axis=-2).reshape(out.shape)
    # The row with s sign changes stands at the bit-reversed Gray code of s.
    gray = np.arange(1 << bits) ^ (np.arange(1 << bits) >> 1)
    place = np.zeros_like(gray)
    for bit in range(bits):
        place |= ((gray >> bit) & 1) << (bits - 1 - bit)
    return out[..., place]


def nearest_entries(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each row's nearest entry (ties: the lowest) and the squared distance, of transforms."""
    width = rows.shape[1]
    head = max(1, width // 4)
    partial = sum((rows[:, None, c] - entries[None, :, c]) ** 2 for c in range(head))
    # The full distance of a promising entry bounds all others.
    bound = ((rows - entries[partial.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(partial <= bound[:, None])
    total = partial[row, entry]
    for c in range(head, width):
        total = total + (rows[row, c] - entries[entry, c]) ** 2
        left = total <= bound[row]
        row, entry, total = row[left], entry[left], total[left]
    order = np.lexsort((entry, total, row))
    first = order[np.unique(row[order], return_index=True)[1]]
    return entry[first], total[first]


def _blocks(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of a batch with vectors of one length, and their parts (row, part, position)."""
    column = batch.column("cells")
    sizes = np.asarray(column.value_lengths())
    starts = np.cumsum(sizes) - sizes
    flat = np.asarray(column.flatten(), np.int64)
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        for at in range(0, len(rows), ROWS_AT_ONCE):
            some = rows[at:at + ROWS_AT_ONCE]
            cells = flat[starts[some, None] + np.arange(size)].reshape(len(some), parts, size // parts)
            # Squared distances of transforms must stay below 2**63.
            width = max(1, size // parts)
            if cells.size and int(np.abs(cells).max()) ** 2 >= (1 << 63) // (8 * width * width):
                raise OverflowError("vector components are too large to be compared exactly")
            yield some, cells


def _assign(cells: np.ndarray, codebooks: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance of every part: two arrays (row, part)."""
    books = codebooks[cells.shape[1] * cells.shape[2]]
    near = [nearest_entries(walsh_hadamard(cells[:, p]), walsh_hadamard(books[p]))
            for p in range(len(books))]
    padded = 1 << max(cells.shape[2] - 1, 0).bit_length()
    return (np.stack([entry for entry, _ in near], axis=1),
            np.stack([total // padded for _, total in near], axis=1))


def _sum_members(codebooks: dict[int, np.ndarray], parts: int) -> Callable:
    """Sums and counts of the parts that join each entry, once per partition: size, cell, value."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {size: np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
                for size, books in codebooks.items()}
        for batch in batches:
            for _, cells in _blocks(batch, parts):
                entries, _ = _assign(cells, codebooks)
                counted = np.concatenate([cells, np.ones((*cells.shape[:2], 1), np.int64)], axis=2)
                for p, joined in enumerate(entries.T):
                    order = np.argsort(joined, kind="stable")
                    used, first = np.unique(joined[order], return_index=True)
                    sums[cells.shape[1] * cells.shape[2]][p, used] += np.add.reduceat(
                        counted[order, p], first, axis=0)
        for size, values in sums.items():
            yield pa.record_batch({"size": pa.array(np.full(values.size, size, np.int32)),
                                   "cell": pa.array(np.arange(values.size, dtype=np.int32)),
                                   "value": pa.array(values.ravel())})

    return run


def _encode(codebooks: dict[int, np.ndarray], parts: int) -> Callable:
    digests = {size: hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
               for size, books in codebooks.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, cells in _blocks(batch, parts):
                entries, errors = _assign(cells, codebooks)
                digest = digests[cells.shape[1] * cells.shape[2]]
                picked = batch.take(pa.array(rows))
                yield pa.record_batch({
                    "vec_id": picked.column("vec_id"), "label": picked.column("label"),
                    "code": pa.array([row.tobytes().hex() for row in entries.astype(np.uint8)]),
                    "error": pa.array(errors.sum(axis=1)),
                    "codebooks_sha256": pa.array([digest] * len(rows))})

    return run


def _first_codebooks(cells: DataFrame, parts: int, entries: int) -> dict[int, np.ndarray]:
    """By vector length: the parts of the vectors with the smallest ids (part, entry, position)."""
    books = {}
    for (size,) in cells.select(F.size("cells")).distinct().collect():
        alike = cells.where(F.size("cells") == size)
        ids = alike.select(F.col("vec_id").alias("id")).distinct().orderBy(
            F.col("id").asc_nulls_last()).limit(entries)
        chosen = (alike.join(F.broadcast(ids), F.col("vec_id").eqNullSafe(F.col("id")), "left_semi")
                  .groupBy("vec_id").agg(F.min("cells").alias("cells"))
                  .orderBy(F.col("vec_id").asc_nulls_last()).collect())
        vectors = np.array([r.cells for r in chosen], np.int64).reshape(len(chosen), parts, size // parts)
        books[size] = vectors.transpose(1, 0, 2)
    return books


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                     scale: int = 4096) -> DataFrame:
    """Codes of the rows of ``vectors`` (vec_id, embedding, label).

    Returns vec_id, label, code (the entry of each part, two hex digits each), error (squared
    distance to the coded vector, in units of 1 / scale) and codebooks_sha256 (digest of all entries).
    Rows whose vector is null or has null or non-finite components are left out. Vectors of
    another length have codebooks of their own; a length that the parts do not divide is padded
    with zeros. Codebooks start from the smallest ids (null last; the smallest vector, if an id
    repeats); repeated rows count as often as they occur. An empty table gives no rows, other
    columns are ignored, and components too large for exact 64-bit distances (about 2 ** 29 / scale
    for parts of eight) are an error. The driver holds the codebooks only.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a part's code has two hex digits: 1 to 256 entries")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    padding = F.array_repeat(F.lit(0).cast("bigint"), F.pmod(-F.size("embedding"), F.lit(parts)))
    cells = stored(vectors.where(finite).select(
        "vec_id", "label", F.concat(whole, padding).alias("cells")), "vector_cells")
    codebooks = _first_codebooks(cells, parts, entries)
    for _ in range(rounds):
        sums = (cells.select("cells")
                .mapInArrow(_sum_members(codebooks, parts), "size int, cell int, value bigint")
                .groupBy("size", "cell").agg(F.sum("value").alias("value")).collect())
        moved = {size: np.zeros((*b.shape[:2], b.shape[2] + 1), np.int64) for size, b in codebooks.items()}
        for size, cell, value in sums:
            moved[size].flat[cell] = value
        for size, books in codebooks.items():
            counts = moved[size][..., -1:]
            codebooks[size] = np.where(counts > 0, moved[size][..., :-1] // np.maximum(counts, 1), books)
    label = vectors.schema["label"].dataType.simpleString()
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return cells.mapInArrow(_encode(codebooks, parts), f"vec_id {kind}, label {label}, code string, "
                                                       "error bigint, codebooks_sha256 string")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, with the error of each vector and of all vectors of its label."""
    coded = stored(compress_vectors(read_rows(spark, folder, "embeddings")), "vector_codes")
    errors = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")),
                    "label_errors")
    return (coded.join(small_side(errors), F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", "codebooks_sha256"))
