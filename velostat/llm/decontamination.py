"""Finding documents that hold benchmark passages, reordered ones too.

Greedy string tiling: the longest run of words that a document shares with a
benchmark item is marked in both, then the longest among the unmarked words, and
so on while runs are long enough. The marked share of the item is its coverage.
As the runs may lie anywhere, a passage whose sentences were moved about is still
covered.

Only pairs that share a seed, a run of the shortest length that counts, are
tiled. A fixed-size bit map of the benchmark's seeds sorts out nearly all other
seeds where the documents are read, so little is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velostat.llm.shingles import WordHashes, shingle_hashes, word_hashes
from velostat.plans.io import write_and_read
from velostat.session import new_run_dir

SEED_WORDS = 5
BLOCK_WORDS = 1 << 15  # of short texts that are searched for seeds together
BITS = 1 << 26  # of the map, 8 MB: with 10 million seeds it still sorts out 6 of 7

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class _Rolling:
    """Karp-Rabin hashes of all runs of a sequence of numbers, whatever their length."""

    def __init__(self, numbers: np.ndarray, longest: int):
        power = lambda base, n: np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base)]), dtype=np.uint64)
        up, self.down = power(_ODD, max(longest, len(numbers))), power(_INVERSE, len(numbers))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(numbers * up[: len(numbers)], dtype=np.uint64)])

    def runs(self, length: int) -> np.ndarray:
        count = len(self.sums) - length
        return (self.sums[length:] - self.sums[:count]) * self.down[:count]


def tile(item: np.ndarray, places: np.ndarray, seeds: np.ndarray, width: int = SEED_WORDS) -> int:
    """Words of an item that greedy string tiling marks in a document.

    item has the hash of each seed of the item in order. places and seeds are
    the document's seeds that may be the item's, and the words where they start.
    """
    ours = np.isin(seeds, item)
    places, seeds = places[ours], seeds[ours]
    if not len(places):
        return 0
    # Words far from any seed are left out; a gap stays wide enough that no two runs touch.
    at = np.concatenate([[0], np.cumsum(np.minimum(np.diff(places), width + 1))])
    text = np.zeros(at[-1] + 1, np.uint64)
    text[at] = seeds
    sides = [(item, _Rolling(item, 0)), (text, _Rolling(text, 0))]
    marked = [np.zeros(len(numbers) + width - 1, bool) for numbers, _ in sides]

    def shared(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of unmarked runs of length seeds that both sides have, and where each side has them."""
        found = []
        for (_, rolling), mark in zip(sides, marked):
            before = np.concatenate([[0], np.cumsum(mark)])
            words = length + width - 1
            free = np.flatnonzero(before[words:] == before[:-words])
            found.append((rolling.runs(length)[free], free))
        (a, a_at), (b, b_at) = found
        return np.intersect1d(a, b), np.stack([a, a_at.astype(np.uint64)]), np.stack([b, b_at.astype(np.uint64)])

    top = min(len(item), len(text))
    while top and np.count_nonzero(~marked[0]) >= width:
        low, high = 0, top  # runs of low seeds are shared, longer ones than high aren't
        middle = top  # first, as many documents hold an item in one piece
        while low < high:
            low, high = (middle, high) if len(shared(middle)[0]) else (low, middle - 1)
            middle = (low + high + 1) // 2
        if not low:
            break
        common, a, b = shared(low)
        words = low + width - 1
        for run in common:
            free = [[int(x) for x in side[1][side[0] == run]] for side in (a, b)]
            for x in free[0]:
                if marked[0][x : x + words].any():
                    continue
                y = next((y for y in free[1] if not marked[1][y : y + words].any()), None)
                if y is None:
                    break
                marked[0][x : x + words] = marked[1][y : y + words] = True
        top = low
    return int(marked[0].sum())


def _hashed_texts(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The word hashes of texts in order, short texts many at a time, and which text is the first of them."""
    known, first, own, words = WordHashes(), 0, [], 0
    for i, value in enumerate(texts):
        own.append(word_hashes(value.as_py(), known))
        words += len(own[-1])
        if words >= BLOCK_WORDS:
            yield first, own
            first, own, words = i + 1, [], 0
    if own:
        yield first, own


def _seeds(width: int, bits: np.ndarray | None, text: str, names: list[str]):
    """Each text's seeds and where they start; with bits, only seeds whose bit is set and texts that have one."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed = bits.value if bits else None
        for batch in batches:
            others = batch.drop_columns([text])
            for first, own in _hashed_texts(batch.column(text)):
                words = np.array([len(x) for x in own])
                ends = np.cumsum(words)
                found = shingle_hashes(np.concatenate(own), width)
                at = np.arange(len(found))
                if allowed is not None:
                    place = found & np.uint64(BITS - 1)
                    at = np.flatnonzero(allowed[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
                of = np.searchsorted(ends, at, "right")  # the text of each seed's first word
                whole = at + width <= ends[of]  # others run on into the next text
                at, of = at[whole], of[whole]
                kept = np.arange(len(own)) if allowed is None else np.unique(of)
                firsts = pa.array(np.searchsorted(of, [*kept, len(own)]), pa.int32())
                made = [
                    pa.array(words[kept], pa.int32()),
                    pa.ListArray.from_arrays(firsts, pa.array(at - (ends - words)[of], pa.int32())),
                    pa.ListArray.from_arrays(firsts, pa.array(found[at].view(np.int64))),
                ]
                if len(kept):
                    yield pa.RecordBatch.from_arrays([*others.take(pa.array(first + kept)).columns, *made], names=names)

    return find


def _with_seeds(df: DataFrame, text: str, width: int, bits=None) -> DataFrame:
    made = StructType.fromDDL("words int, places array<int>, seeds array<bigint>")
    schema = StructType([*df.drop(text).schema, *made])
    return df.mapInArrow(_seeds(width, bits, text, schema.names), schema)


def _bit_map(seeds: DataFrame) -> np.ndarray:
    """The benchmark's seeds as BITS bits, whatever their number."""
    place = F.col("seed").bitwiseAND(F.lit(BITS - 1)) + 1  # Spark's bit maps count from 1
    rows = (
        seeds.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        .collect()
    )
    whole = np.zeros(BITS // 8, np.uint8)
    for row in rows:  # each has 4,096 bytes
        whole[(row["bucket"] - 1) * 4096 :][:4096] = np.frombuffer(row["bits"], np.uint8)
    return whole


def _without_common_seeds(by_seed: DataFrame, doc_seeds: DataFrame, width: int, least_coverage: float) -> DataFrame:
    """The items' seeds (item_row, seed) but for the most common, and how many of them a document needs to share.

    A run of n seeds covers n + width - 1 words, so a document that covers an
    item shares at least a certain number of its seeds. Leaving out half that
    number still leaves it the other half to share. So a phrase that many
    documents and many items have needn't bring them all together.
    """
    common = doc_seeds.groupBy("seed").agg(F.count("*").alias("documents"))
    by_use = Window.partitionBy("item_row").orderBy(F.desc("documents"), "seed")
    shared = F.greatest(F.ceil(F.col("of") * least_coverage / width - 1e-9), F.lit(1))
    left_out = F.floor(shared / 2)
    return (
        by_seed.join(common, "seed")
        .select("item_row", "seed", (shared - left_out).alias("needed"), left_out.alias("left_out"), F.row_number().over(by_use).alias("place"))
        .where("place > left_out")
        .select("item_row", "seed", "needed")
    )


def find_contaminated(
    df: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    least_coverage: float = 0.8,
    width: int = SEED_WORDS,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it covers to least_coverage or more.

    Columns: key and item as given, coverage (share of the item's words), and
    words, the item's length. Runs of fewer than width words don't count, so
    items shorter than that, NULL or empty are never found. Rows that repeat a
    key or an item are tiled one by one and may give repeated pairs. Letter case
    and punctuation don't matter.
    """
    spark = df.sparkSession
    items = _with_seeds(benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")), "text", width)
    items = items.withColumn("item_row", F.monotonically_increasing_id())
    items = write_and_read(spark, items, new_run_dir(spark, "benchmark_seeds"))
    by_seed = items.select("item_row", F.size("seeds").alias("of"), F.explode("seeds").alias("seed"))
    bits = spark.sparkContext.broadcast(_bit_map(by_seed))

    plain = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    hits = _with_seeds(plain, "text", width, bits).withColumn("row", F.monotonically_increasing_id())
    hits = write_and_read(spark, hits, new_run_dir(spark, "document_seeds"))
    doc_seeds = hits.select("row", F.explode(F.array_distinct("seeds")).alias("seed"))
    rare = write_and_read(spark, _without_common_seeds(by_seed, doc_seeds, width, least_coverage), new_run_dir(spark, "rare_seeds"))
    pairs = (
        doc_seeds.join(rare, "seed")
        .groupBy("row", "item_row")
        .agg((F.count("*") >= F.first("needed")).alias("enough"))
        .where("enough")
    )

    def covered(own: pa.Array, places: pa.Array, seeds: pa.Array) -> pa.Array:
        rows = zip(own, places, seeds)
        numbers = lambda x: x.values.to_numpy(zero_copy_only=False)
        return pa.array(
            [tile(numbers(a).view(np.uint64), numbers(b), numbers(c).view(np.uint64), width) for a, b, c in rows],
            pa.int32(),
        )

    tiled = F.arrow_udf(covered, "int")
    found = (
        pairs.join(hits.select("row", "key", "places", "seeds"), "row")
        .join(items.select("item_row", "item", "words", F.col("seeds").alias("item_seeds")), "item_row")
        .select("key", "item", "words", (tiled("item_seeds", "places", "seeds") / F.col("words")).alias("coverage"))
    )
    return found.where(F.col("coverage") >= least_coverage).select(
        F.col("key").alias(key), F.col("item").alias(item), "coverage", "words"
    )
