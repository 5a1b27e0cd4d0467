"""Groups of texts that are nearly the same.

A text is the weighted set of its five-word shingles: how often a shingle occurs
in it (TF) times the mean inverse document frequency of its words (IDF), so that
stock phrases count for less. Improved consistent weighted sampling draws samples
that two texts share with the probability of their weighted Jaccard similarity.
Samples are put together into bands, and texts that agree in a band are compared
exactly.

The inverse frequency is that of words, not of whole shingles: a passage's own
frequency would rise with the number of its copies and so hide the largest groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velostat.llm.exprs import rows_at_a_time
from velostat.llm.shingles import WordHashes, shingle_hashes, word_hashes
from velostat.operators.components import connected_components
from velostat.plans.io import write_and_read
from velostat.session import new_run_dir

SHINGLE_WORDS = 5
BANDS, ROWS = 14, 5  # texts of similarity 0.8 agree in a band with probability 0.996, of 0.3 with 0.03
# Words in fewer documents than this share weigh alike, so the table of words has at most
# the mean number of a text's distinct words times 1,000 rows, whatever the corpus.
COMMON = 1e-3
BLOCK = 1 << 19  # characters of text that are compared with as many others at a time


def _word_counter(text: str):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total, parts, waiting = WordHashes(), np.empty((2, 0), np.int64), [], 0

        def summed() -> np.ndarray:
            words, group = np.unique(np.concatenate([total[0], *parts]), return_inverse=True)
            counts = np.concatenate([total[1], np.ones(len(group) - total.shape[1], np.int64)])
            return np.stack([words, np.bincount(group, counts, len(words)).astype(np.int64)])

        out = lambda: pa.RecordBatch.from_arrays([pa.array(x) for x in total], names=["word", "documents"])
        for batch in batches:
            for value in batch.column(text):
                parts.append(np.unique(word_hashes(value.as_py(), known)).view(np.int64))
                waiting += len(parts[-1])
                if waiting >= 1 << 21:
                    total, parts, waiting = summed(), [], 0
                    if total.shape[1] >= 1 << 21:  # other rows of the same words may follow
                        yield out()
                        total = total[:, :0]
        total = summed()
        yield out()

    return count


class Weights:
    """Weighted shingle sets under given word frequencies."""

    def __init__(self, words: np.ndarray, idf: np.ndarray, rare: float):
        self.words, self.idf, self.rare, self.known = words, idf, rare, None

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct shingles and their weights. A text of fewer than five words is one shingle."""
        self.known = WordHashes() if self.known is None else self.known
        words = word_hashes(text, self.known)
        if not len(words):
            return words, np.empty(0)
        width = min(SHINGLE_WORDS, len(words))
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        idf = np.where(self.words[at] == words, self.idf[at], self.rare)
        sums = np.concatenate([[0.0], np.cumsum(idf)])
        # Equal shingles weigh the same in every text, to the last bits too.
        means = np.round((sums[width:] - sums[:-width]) / width, 6)
        shingles, first, counts = np.unique(shingle_hashes(words, width), return_index=True, return_counts=True)
        return shingles, means[first] * counts


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller weights over sum of the larger ones; 0 if either set is empty."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = np.minimum(a[1][i], b[1][j]).sum()
    either = a[1].sum() + b[1].sum() - both
    return float(both / either) if len(a[0]) and len(b[0]) else 0.0


class Sampler:
    """Improved consistent weighted sampling with samples from a table of random numbers.

    For each of the draws, a shingle's hash picks a row of the table: r and c
    from the gamma distribution (2, 1) and b from the uniform one. With t =
    floor(ln(weight) / r + b), the shingle of the smallest ln(c) - r (t - b + 1)
    is drawn, and it counts as the same only together with t. The table is small
    enough for a processor's cache; of shingles with equal rows the smaller wins.
    """

    def __init__(self, draws: int, seed: int = 11, bits: int = 14):
        rng = np.random.default_rng(seed)
        r, c, b = rng.gamma(2, 1, 1 << bits), rng.gamma(2, 1, 1 << bits), rng.random(1 << bits)
        self.table = [x.astype(np.float32) for x in (1 / r, b, r, np.log(c) + r * (b - 1))]
        self.shift = np.uint64(64 - bits)
        self.factors = rng.integers(1, 1 << 63, draws, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def draw(self, shingles: np.ndarray, weights: np.ndarray, block: int = 1024) -> np.ndarray:
        """One 64-bit number for each draw."""
        logs = np.log(weights).astype(np.float32)
        least = np.full(len(self.factors), np.inf, np.float32)
        drawn, lines = np.zeros(len(self.factors), np.uint64), np.arange(len(self.factors))
        for at in range(0, len(shingles), block):
            own = shingles[at : at + block]
            row = ((own * self.factors[:, None]) >> self.shift).view(np.int64)
            inverse, b, r, rest = (column.take(row, mode="clip") for column in self.table)
            inverse *= logs[at : at + block]
            inverse += b
            t = np.floor(inverse, out=inverse)
            r *= t
            value = np.subtract(rest, r, out=rest)
            best = value.argmin(axis=1)
            low = value[lines, best]
            better = low < least
            least = np.where(better, low, least)
            steps = t[lines, best].astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            drawn = np.where(better, own[best] ^ steps, drawn)
        return drawn


def _signer(weights, text: str, names: list[str]):
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, sampler = Weights(*weights.value), Sampler(BANDS * ROWS)
        number = np.arange(BANDS, dtype=np.uint64)[:, None]  # part of each band, so that bands never mix
        for batch in batches:
            bands = []
            for value in batch.column(text):
                shingles, own = sets.of(value.as_py())
                drawn = sampler.draw(shingles, own) if len(shingles) else np.empty(0, np.uint64)
                rows = np.append(drawn.reshape(-1, ROWS), number[: len(drawn) // ROWS], 1)
                bands.append(shingle_hashes(rows.ravel(), ROWS + 1)[:: ROWS + 1].view(np.int64))
            bands = pa.array(bands, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.drop_columns([text]).columns, bands], names=names)

    return sign


def word_weights(texts: DataFrame, text: str) -> tuple[np.ndarray, np.ndarray, float]:
    """Sorted hashes of the common words, their inverse document frequency, and that of all other words."""
    rows = texts.count()
    counts = texts.select(text).mapInArrow(_word_counter(text), "word bigint, documents bigint")
    common = counts.groupBy("word").agg(F.sum("documents").alias("documents"))
    found = common.where(F.col("documents") >= rows * COMMON).toPandas()
    words = found["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    idf = np.log1p(rows / found["documents"].to_numpy(float))
    # One word more keeps the table from being empty.
    return np.append(words[order], ~np.uint64(0)), np.append(idf[order], math.log1p(1 / COMMON)), math.log1p(1 / COMMON)


def _similar(pairs: DataFrame, texts: DataFrame, weights, least: float) -> DataFrame:
    """Those of the pairs (a, b) whose texts have a similarity of least or more."""

    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        sets, last, own = Weights(*weights.value), None, None
        for left, right in batches:
            found = []
            for a, b in zip(left, right):
                a = a.as_py()
                if a != last:  # many pairs in a row share their first text
                    last, own = a, sets.of(a)
                found.append(weighted_jaccard(own, sets.of(b.as_py())))
            yield pa.array(found, pa.float64())

    side = lambda name: texts.select(F.col("digest").alias(name), F.col("text").alias(f"{name}_text"))
    joined = pairs.join(side("b"), "b").join(side("a"), "a")
    similarity = F.arrow_udf(compare, "double")
    return joined.select("a", "b", similarity("a_text", "b_text").alias("similarity")).where(F.col("similarity") >= least).select("a", "b")


def _joining_pairs(sets: list[tuple[np.ndarray, np.ndarray]], groups: list, least: float) -> Iterator[tuple[int, int]]:
    """Pairs of similar sets that join the groups, as few as join all that similar sets can join.

    A product of matrices bounds the similarity of every two sets from above,
    as the smaller of two weights is at most the root of their product. Pairs
    that the bound leaves are compared exactly.
    """
    _, column, counts = np.unique(np.concatenate([s for s, _ in sets]), return_inverse=True, return_counts=True)
    weights = np.concatenate([w for _, w in sets])
    row = np.repeat(np.arange(len(sets)), [len(s) for s, _ in sets])
    order = np.argsort(column, kind="stable")
    order = order[counts[column[order]] > 1]
    column, row, roots = (np.cumsum(counts > 1) - 1)[column[order]], row[order], np.sqrt(weights[order])
    both = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int((counts > 1).sum()), 4096):
        at = slice(*np.searchsorted(column, (first, first + 4096)))
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[at], column[at] - first] = roots[at]
        both += part @ part.T
    totals = np.array([w.sum() for _, w in sets])
    group = np.unique(groups, return_inverse=True)[1]
    # The margin covers the rounding of single-precision sums.
    close = both >= (least - 1e-3) * (totals[:, None] + totals - both)
    for i, j in np.argwhere(np.triu(close & (group[:, None] != group))):
        if group[i] != group[j] and weighted_jaccard(sets[i], sets[j]) >= least:
            group[group == group[j]] = group[i]
            yield i, j


def _joining_links(blocks: DataFrame, weights, least: float) -> DataFrame:
    """Links (a, b) between texts of different components, found within each pair of blocks.

    blocks holds the columns band, i, j, component, digest and text. A task reads
    one pair of blocks at a time.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = Weights(*weights.value)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for _, block in groupby(rows, itemgetter(0, 1, 2)):
            components, digests, own = zip(*((row[3], row[4], sets.of(row[5])) for row in block))
            if len(set(components)) > 1:
                found = [(digests[i], digests[j]) for i, j in _joining_pairs(own, components, least)]
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.binary()) for k in (0, 1)], ["a", "b"])

    keys = ["band", "i", "j"]
    dealt = blocks.select(*keys, "component", "digest", "text").repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(compare, "a binary, b binary")


def _pairs_of_blocks(placed: DataFrame) -> DataFrame:
    """The texts of each bucket in every pair of blocks that can hold a link not yet looked for.

    placed holds the columns band, first, digest, component and size. The first
    text of a bucket has been compared with all others. Texts outside its
    component form blocks 0 to outer - 1, the texts in it the blocks from there
    on, and pairs of two blocks of the latter kind are left out.
    """
    centres = placed.where("digest = first").select("band", F.col("component").alias("centre"))
    rest = placed.where("digest != first").join(centres, "band").withColumn("outside", F.col("component") != F.col("centre"))
    blocks = lambda outside: F.ceil(F.sum(F.when(F.col("outside") == outside, F.col("size")).otherwise(0)) / BLOCK)
    buckets = rest.groupBy("band").agg(
        blocks(True).alias("outer"),
        blocks(False).alias("inner"),
        F.min("component").alias("least"),
        F.max("component").alias("most"),
    )
    rest = rest.join(buckets.where("least != most"), "band")
    dealt = lambda blocks: F.pmod(F.xxhash64("digest"), F.col(blocks))
    block = F.when(F.col("outside"), dealt("outer")).otherwise(F.col("outer") + dealt("inner"))
    others = F.col("outer") + F.when(F.col("outside"), F.col("inner")).otherwise(0)
    rest = rest.select("band", "digest", "component", block.alias("block"), F.explode(F.sequence(F.lit(0), others - 1)).alias("other"))
    return rest.select("band", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "component", "digest")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """key and class_id, the smallest key of the texts nearly equal to the row's, for every row of df.

    Texts of similarity least or more are in one class, and so are those that a
    chain of such texts joins. Equal texts are always in one class, NULL texts
    (all in one) and texts without a word too. Letter case and punctuation don't
    matter to the similarity. Rows that repeat a key keep their own classes.

    In each bucket of a band, every text is first compared with one of them, so
    a large group of copies takes as many comparisons as it has texts. Only
    texts that this leaves outside the group are then held against all others of
    the bucket, in blocks of bounded size.
    """
    spark = df.sparkSession
    store = lambda table, name: write_and_read(spark, table, new_run_dir(spark, name))
    texts = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))))
    size = (F.coalesce(F.length("text"), F.lit(0)) + 1024).cast("long")  # a block has few texts, short ones too
    weights = spark.sparkContext.broadcast(word_weights(texts, "text"))

    signatures = StructType.fromDDL("digest binary, size bigint, bands array<bigint>")
    schema = StructType([texts.schema["key"], *signatures])
    signed = texts.select("key", "digest", size.alias("size"), "text").mapInArrow(_signer(weights, "text", schema.names), schema)
    signed = store(signed, "near_signatures")
    # Equal texts have equal bands, so one of them stands for all.
    nodes = signed.groupBy("digest").agg(F.first("bands").alias("bands"), F.first("size").alias("size"), F.min("key").alias("key"))
    members = nodes.select("digest", "size", "key", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("digest").alias("first"), F.count("*").alias("texts")).where("texts > 1")
    members = store(members.join(shared.select("band", "first"), "band"), "near_buckets")
    wanted = members.select("digest", "key").distinct()
    matches = texts["digest"].eqNullSafe(wanted["digest"]) & texts["key"].eqNullSafe(wanted["key"])
    candidates = texts.join(wanted, matches, "left_semi").select("digest", "text").dropDuplicates(["digest"])  # of repeated rows, one
    candidates = store(candidates, "near_texts")

    stars = members.where("digest != first").select(F.col("first").alias("a"), F.col("digest").alias("b")).distinct()
    with rows_at_a_time(spark, 500):  # the copies of a long text stand together
        links = store(_similar(stars, candidates, weights, least), "near_links")
    found = connected_components(links)

    placed = members.join(found, members["digest"] == found["node"], "left").select(
        "band", "first", "digest", F.coalesce("component", "digest").alias("component"), "size"
    )
    blocks = _pairs_of_blocks(store(placed, "near_placed")).join(candidates, "digest")
    with rows_at_a_time(spark, 500):
        links = links.unionByName(store(_joining_links(blocks, weights, least), "near_joining_links"))
    found = connected_components(links)

    rows = signed.select("key", "digest").join(found, signed["digest"] == found["node"], "left")
    rows = store(rows.select("key", F.coalesce("component", "digest").alias("component")), "near_classes")
    classes = rows.groupBy("component").agg(F.min("key").alias("class_id"))
    return rows.join(classes, "component").select(F.col("key").alias(key), "class_id")
