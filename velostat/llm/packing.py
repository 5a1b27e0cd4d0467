"""Packing tokenized documents into as few fixed-length training sequences as possible.

Pieces are packed by patterns, such as "one of 600 tokens and one of 424". The
lengths of all pieces form a histogram of bounded size. Patterns of up to three
lengths that fill a sequence are enumerated, and non-negative least squares finds
how often to repeat each so that together they use up the histogram. The counts
are rounded, and what is left over is packed best-fit, largest first. The plan
names pieces only by length and rank, so its size doesn't depend on the corpus;
the pieces look up their own places in it.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velostat.llm.tokens import Encoder
from velostat.plans.io import write_and_read
from velostat.session import new_run_dir

Plan = list[tuple[tuple[int, ...], int]]  # lengths that share a sequence, and how many such sequences


def _patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """Up to three of the given lengths, largest first, each with the longest last one that fits; 0 for none."""
    longest = np.zeros(size + 1, int)  # the longest length that fits into a room
    longest[lengths] = lengths
    longest = np.maximum.accumulate(longest)
    pairs = np.stack([lengths, longest[size - lengths], np.zeros_like(lengths)], axis=1)
    a, b = (x.ravel() for x in np.meshgrid(lengths, lengths, indexing="ij"))
    fits = (a >= b) & (a + b < size)
    a, b = a[fits], b[fits]
    triples = np.stack([a, b, longest[size - a - b]], axis=1)
    return np.unique(np.sort(np.concatenate([pairs, triples]), axis=1)[:, ::-1], axis=0)


def _repeats(patterns: np.ndarray, wanted: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative repeat counts of patterns whose lengths add up to the wanted counts in least squares.

    Projected gradient descent with momentum. Column 0 of the histogram takes
    the empty places of short patterns and is left out.
    """
    use = lambda x: np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]), len(wanted))
    slope = lambda rest: np.where(patterns > 0, rest[patterns], 0).sum(axis=1)
    # The largest eigenvalue, by a few power steps, bounds the step.
    x = np.ones(len(patterns))
    for _ in range(20):
        used = use(x)
        used[0] = 0
        x = slope(used)
        largest = np.linalg.norm(x)
        x /= largest
    found = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(rounds):
        rest = wanted - use(ahead)
        rest[0] = 0
        better = np.maximum(0, ahead + slope(rest) / (1.1 * largest))
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = np.maximum(0, better + (pace - 1) / faster * (better - found))
        found, pace = better, faster
    return found


def _best_fit(left: np.ndarray, size: int) -> Plan:
    """Pack the remaining pieces, longest first, each into the fullest sequence with room for it.

    Works on groups of equal sequences, so its time doesn't depend on the number of pieces.
    """
    groups: dict[int, list[tuple[tuple[int, ...], int]]] = {size: []}

    def fill(pattern: tuple[int, ...], room: int, sequences: int, length: int, pieces: int) -> int:
        """Put as many pieces as fit into each of the sequences; return the pieces left."""
        each = room // length
        full = min(sequences, pieces // each)
        some = [(each, full), (pieces % each, 1 if full < sequences and pieces % each else 0)]
        for n, count in some:
            if count:
                groups.setdefault(room - n * length, []).append((pattern + (length,) * n, count))
                pieces -= n * count
                sequences -= count
        if sequences:
            groups.setdefault(room, []).append((pattern, sequences))
        return pieces

    for length in range(size, 0, -1):
        pieces = int(left[length])
        while pieces:
            rooms = [r for r in groups if r >= length and groups[r]]
            if rooms:
                pattern, sequences = groups[min(rooms)].pop()
                pieces = fill(pattern, min(rooms), sequences, length, pieces)
            else:
                pieces = fill((), size, -(-pieces // (size // length)), length, pieces)
    return [group for same in groups.values() for group in same]


def packing_plan(counts: np.ndarray, size: int) -> Plan:
    """Sequences that hold counts[n] pieces of every length n up to size, each piece once."""
    left, plan = counts.astype(np.int64).copy(), []
    if left[size]:
        plan.append(((size,), int(left[size])))
        left[size] = 0
    lengths = np.flatnonzero(left)
    if len(lengths):
        patterns = _patterns(lengths, size)
        repeats = np.floor(_repeats(patterns, left.astype(float)) + 0.5).astype(np.int64)
        fullest_first = np.lexsort((-repeats, -patterns.sum(axis=1)))
        for p in fullest_first[repeats[fullest_first] > 0]:
            pattern = tuple(int(n) for n in patterns[p] if n)
            times = min(int(repeats[p]), *(int(left[n]) // k for n, k in Counter(pattern).items()))
            if times and sum(pattern) == size:  # others are left to the best fit
                plan.append((pattern, times))
                for n in pattern:
                    left[n] -= times
    return plan + _best_fit(left, size)


def _places(plan: Plan, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For pieces by length and rank: where each stretch of ranks starts, its first sequence and its offset."""
    used, sequence, rows = np.zeros(size + 1, np.int64), 0, []
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            rows.append(((length << 48) + int(used[length]), sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2]


PIECE = "piece int, start bigint, length bigint, ids binary, ids_crc32 bigint, part int, part_rank bigint"
_PIECE_ARROW = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int64()]


def _cutter(vocabulary, end_id: int, size: int, text: str, names: list[str], flush_ids: int = 1 << 20):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(vocabulary.value)
        part, ranks = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            texts, others = batch.column(text), batch.drop_columns([text])
            owners, rows, ids, waiting = [], [], [], 0

            def out() -> pa.RecordBatch:
                piece, start, length, crc, rank = (np.array(c, np.int64) for c in zip(*rows))
                packed = pa.array([x.astype("<u2").tobytes() for x in ids], pa.binary())
                columns = [piece, start, length, packed, crc, np.full(len(rows), part), rank]
                made = [c if isinstance(c, pa.Array) else pa.array(c).cast(t) for c, t in zip(columns, _PIECE_ARROW)]
                kept = others.take(pa.array(owners))
                for x in (owners, rows, ids):
                    x.clear()
                return pa.RecordBatch.from_arrays([*kept.columns, *made], names=names)

            for i in range(batch.num_rows):
                found = encode(texts[i].as_py(), end_marker=True)
                tokens = np.append(found, end_id).astype("<u4")
                start, length = 0, (len(tokens) - 1) % size + 1
                piece = 0
                while start < len(tokens):
                    own = tokens[start : start + length]
                    rows.append((piece, start, length, zlib.crc32(own.tobytes()), ranks[length]))
                    owners.append(i)
                    ids.append(own)
                    ranks[length] += 1
                    piece, start, length = piece + 1, start + length, size
                waiting += len(tokens)
                if waiting >= flush_ids:
                    yield out()
                    waiting = 0
            if rows:
                yield out()

    return cut


def pack_documents(
    df: DataFrame, keys: list[str], vocabulary: bytes, text: str = "text", size: int = 1024, end_id: int = 2
) -> DataFrame:
    """Tokenize, cut and pack every text; one row per piece.

    A document is its text's tokens, in which "<|endoftext|>" is a single one,
    and end_id; a NULL text counts as empty, so every row of df gives a piece.
    Only documents longer than size are cut: into pieces of size tokens, of
    which the first may be shorter. Columns: keys as
    in df (they can't have the names that follow), piece (from 0), start (tokens
    of the document before the piece), length, ids (16 bits each, little-endian;
    see token_ids), ids_crc32 (of the ids as little-endian unsigned 32-bit
    numbers), sequence_id and offset, the piece's place. The pieces of a sequence
    follow each other without a gap, from 0.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    plain = df.select(*keys, F.col(text).cast("string").alias(text))
    schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(PIECE)])
    cut = plain.mapInArrow(_cutter(shared, end_id, size, text, schema.names), schema)
    pieces = write_and_read(spark, cut, new_run_dir(spark, "packing"))

    # A piece's rank among all of its length: those in earlier parts, then those before it in its part.
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("pieces"))
    counts = np.zeros(size + 1, np.int64)
    for row in by_part.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():  # size rows at most
        counts[row["length"]] = row["pieces"]
    first_ranks = by_part.select("length", "part", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    # Stored, so that Spark knows how small it is and leaves the pieces where they are.
    first_ranks = write_and_read(spark, first_ranks, new_run_dir(spark, "packing_ranks"))
    starts, sequences, offsets = _places(packing_plan(counts, size), size)

    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        wanted = (lengths.to_numpy() << 48) + ranks.to_numpy()
        row = np.searchsorted(starts, wanted, side="right") - 1
        sequence = sequences[row] + wanted - starts[row]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offsets[row])], ["sequence_id", "offset"])

    found = F.arrow_udf(place, "struct<sequence_id:bigint,offset:bigint>")
    return (
        pieces.join(first_ranks, ["length", "part"])
        .withColumn("place", found("length", F.col("before") + F.col("part_rank")))
        .select(*keys, "piece", "start", "length", "ids", "ids_crc32", "place.*")
    )


def token_ids(packed: Column) -> Column:
    """An array of the ids that a piece or a sequence holds."""

    def unpack(values: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(v.as_buffer(), "<u2").astype(np.int32) for v in values], pa.list_(pa.int32()))

    return F.arrow_udf(unpack, "array<int>")(packed)


def sequences(packed: DataFrame, key: str) -> DataFrame:
    """The packed sequences: sequence_id, ids, and the key and length of each piece in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", F.col(key).alias("key"), "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids(F.aggregate("parts", F.lit(b""), lambda acc, x: F.concat(acc, x["ids"]))).alias("ids"),
            F.transform("parts", lambda x: x["key"]).alias(f"{key}s"),
            F.transform("parts", lambda x: x["length"]).alias("lengths"),
        )
    )
