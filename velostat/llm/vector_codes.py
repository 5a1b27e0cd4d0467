"""Compressing vectors to a few bytes each: product quantization with ball k-means.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in its position's codebook. The codebooks are fitted to all vectors
by a fixed number of k-means rounds, in whole numbers, so that every run and every
split of the table gives the same codes.

The parts that an entry held in the round before form a ball around it. Only
entries nearer to it than twice the ball's radius can take parts from it. A part
in the ball's stable core, closer to the entry than half way to its next
neighbour, stays without further work. The others lie in rings around the core,
and a part's ring says which neighbours it has to be held against. The result is
that of comparing every part with every entry.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velostat.plans.io import write_and_read
from velostat.session import new_run_dir

LARGEST = 1 << 26  # whole numbers beyond this are held at it, so that no squared distance overflows
BLOCK = 4096  # vectors worked on at a time


def nearest_entries(points: np.ndarray, own: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry of book, on a tie the first, and its squared distance.

    own is the entry that each point belonged to; any will do, a near one saves work.
    """
    distance = lambda at, entry: np.square(points[at] - book[entry]).sum(axis=1)
    own, least = own.copy(), distance(slice(None), own)
    between = np.square(book[:, None] - book).sum(axis=2)
    radius = np.full(len(book), -1, np.int64)
    np.maximum.at(radius, own, least)
    # All distances are squared here, so twice a distance is four times the number.
    beyond = np.iinfo(np.int64).max
    rings = np.where(between <= 4 * radius[:, None], between, beyond)
    neighbours = np.argsort(rings, axis=1, kind="stable")
    rings = np.take_along_axis(rings, neighbours, axis=1)
    if len(book) == 1:
        return own, least
    moving = np.flatnonzero(4 * least >= rings[own, 1])  # the rest lie in stable cores
    if len(moving):
        candidates = (rings[own[moving]] <= 4 * least[moving, None]).sum(axis=1)
        first = np.cumsum(candidates) - candidates
        point = np.repeat(moving, candidates)
        entry = neighbours[own[point], np.arange(len(point)) - np.repeat(first, candidates)]
        found = distance(point, entry)
        best = np.minimum.reduceat(found, first)
        own[moving] = np.minimum.reduceat(np.where(found == np.repeat(best, candidates), entry, len(book)), first)
        least[moving] = best
    return own, least


def _whole_numbers(vectors: pa.Array, scale: int, parts: int) -> np.ndarray:
    """Vector x part x place in the part."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64)
    return whole.reshape(len(vectors), parts, -1)


def _coder(books: np.ndarray, scale: int, names: list[str]):
    """Give each vector its code under books, beginning at the code it has."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(at, BLOCK)
                vectors = _whole_numbers(batch.column("vector"), scale, len(books))
                codes = _codes(batch.column("code"), len(books)) if "code" in batch.schema.names else np.zeros(vectors.shape[:2], int)
                found = [nearest_entries(vectors[:, p], codes[:, p], book) for p, book in enumerate(books)]
                packed = np.stack([own for own, _ in found], axis=1).astype(np.uint8)
                error = sum(least for _, least in found)
                values = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(vectors) + 1) * vectors[0].size, pa.int32()), pa.array(vectors.ravel(), pa.int32())
                )
                made = [values, pa.array([row.tobytes() for row in packed], pa.binary()), pa.array(error, pa.int64())]
                yield pa.RecordBatch.from_arrays([batch.column("row"), *made], names=names)

    return encode


def _codes(packed: pa.Array, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(-1, parts).astype(int)


def _summer(parts: int, entries: int, width: int):
    """For every part and entry of a task's vectors: how many parts it holds, and the sum of each of their places."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            vectors = _whole_numbers(batch.column("vector"), 1, parts)
            entry = (_codes(batch.column("code"), parts) + entries * np.arange(parts)).ravel()
            order = np.argsort(entry, kind="stable")
            held, first = np.unique(entry[order], return_index=True)
            total[held, 1:] += np.add.reduceat(vectors.reshape(-1, width)[order], first)
            total[:, 0] += np.bincount(entry, minlength=len(total))
        used = np.flatnonzero(total[:, 0])
        columns = [pa.array(used), *map(pa.array, total[used].T)]
        yield pa.RecordBatch.from_arrays(columns, ["entry", "parts", *(f"sum_{i}" for i in range(width))])

    return add_up


def _refitted(coded: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of the parts that it holds, rounded down; unused ones stay."""
    parts, entries, width = books.shape
    names = ["parts", *(f"sum_{i}" for i in range(width))]
    schema = ", ".join(f"{name} bigint" for name in ["entry", *names])
    sums = coded.select("vector", "code").mapInArrow(_summer(parts, entries, width), schema)
    books = books.copy().reshape(-1, width)
    for row in sums.groupBy("entry").agg(*(F.sum(name).alias(name) for name in names)).collect():  # one row per entry
        books[row["entry"]] = [row[name] // row["parts"] for name in names[1:]]
    return books.reshape(parts, entries, width)


def is_finite(vector: Column) -> Column:
    """Whether a vector has components, none of them NULL, NaN or infinite."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, odd), F.lit(False))


def encode_vectors(
    df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> tuple[DataFrame, np.ndarray]:
    """df's other columns with code and error for every usable vector, and the codebooks.

    A vector's components are multiplied by scale and rounded down. code has one
    byte per part, the number of its entry; error is the squared distance between
    the whole-number vector and its entries. The codebooks are an array of part,
    entry and place. They start as the vectors of the smallest keys (at most 256;
    equal keys by vector, a NULL key last) and are refitted to all vectors in each
    round.

    Vectors that are NULL, empty, or hold a component that is NULL or not finite
    are left out, and so are those of another length than the first one kept.
    Repeated rows all count. Columns of df called code or error are replaced. An
    empty df gives no rows and no entries. parts must divide the vectors' length.
    """
    spark = df.sparkSession
    numbers = F.col(vector).cast("array<double>")
    others = [F.col(c) for c in df.columns if c.lower() not in (vector.lower(), "code", "error")]
    kept = df.where(is_finite(numbers)).select(F.struct(*others).alias("row"), numbers.alias("vector"))
    first = lambda n: [r["vector"] for r in kept.orderBy(F.col(f"row.{key}").asc_nulls_last(), "vector").limit(n).collect()]
    kept = kept.where(F.size("vector") == max(map(len, first(1)), default=0))
    smallest = first(entries)
    start = pa.array(smallest, pa.list_(pa.float64()))
    books = _whole_numbers(start, scale, parts).swapaxes(0, 1) if smallest else np.zeros((parts, 0, 0), np.int64)

    made = StructType.fromDDL("vector array<int>, code binary, error bigint")
    schema = StructType([kept.schema["row"], *made])
    coded = kept.mapInArrow(_coder(books, scale, schema.names), schema)
    for _ in range(rounds if smallest else 0):
        coded = write_and_read(spark, coded, new_run_dir(spark, "vector_codes"))
        books = _refitted(coded, books)
        coded = coded.select("row", "vector", "code").mapInArrow(_coder(books, 1, schema.names), schema)
    codes = write_and_read(spark, coded.select("row.*", "code", "error"), new_run_dir(spark, "vector_codes"))
    return codes, books
