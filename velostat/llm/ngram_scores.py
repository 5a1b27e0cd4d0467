"""Scoring texts by a language model of the corpus itself, with stupid backoff.

The score of a token after its context is the n-gram's share of the context's
count. If no other document has the n-gram, it backs off to the shorter context
at a fixed discount. Counts cover all documents.

N-gram counts are summed in each task, then in a table partitioned by context, so
that a context's total lies beside its n-grams. The counts of shorter n-grams are
sums of those of longer ones. Joins turn the tables into one of scores; documents
explode into n-grams, join it and sum up. N-grams that make up a ten-millionth of
the corpus or more, at most ten million by that, are looked up where the documents
are read, so no key of the join is hot.
"""

from __future__ import annotations

import math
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

# An n-gram is a number: 16 bits for each token, the last one lowest, so an order of 3 at most.
START = 0xFFFF  # stands before the first token
BACKOFF = 0.4
FREQUENT = 1e-7
SEVERAL = -1  # in place of a document's number where an n-gram has more than one
# Texts are worked on in blocks of about so many tokens and of fewer than 2^16 texts, so that an n-gram and its
# text fit in one 64-bit number.
BLOCK, MOST_TEXTS = 1 << 21, (1 << 16) - 1


def _ngrams(tokens: np.ndarray, size: int) -> np.ndarray:
    """For every token the n-gram that ends with it."""
    padded = np.concatenate([np.full(size - 1, START, np.int64), tokens.astype(np.int64)])
    found = np.zeros(len(tokens), np.int64)
    for k in range(size):
        found = (found << 16) | padded[k : k + len(tokens)]
    return found


def _in_blocks(texts: pa.Array, encode: Encoder, order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Where each block starts, its texts' lengths in tokens, and their n-grams with the text's place in the lower 16 bits, sorted."""
    start, lengths, keys, waiting = 0, [], [], 0

    def block() -> tuple[int, np.ndarray, np.ndarray]:
        every = np.concatenate(keys)
        every.sort()
        return start, np.array(lengths), every

    for i, text in enumerate(texts):
        tokens = encode(text.as_py())
        keys.append((_ngrams(tokens, order).view(np.uint64) << np.uint64(16)) | np.uint64(len(lengths)))
        lengths.append(len(tokens))
        waiting += len(tokens)
        if waiting >= BLOCK or len(lengths) == MOST_TEXTS:
            yield block()
            start, lengths, keys, waiting = i + 1, [], [], 0
    if lengths:
        yield block()


def _counter(vocabulary, order: int):
    """The count of every n-gram in a block, and the number of the document that has it, or SEVERAL."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = Encoder(vocabulary.value), TaskContext.get().partitionId() << 33
        for batch in batches:
            for start, _, keys in _in_blocks(batch.column(0), encode, order):
                if not len(keys):
                    continue
                grams = keys >> np.uint64(16)
                first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
                end = np.append(first[1:], len(keys))
                text = lambda at: (keys[at] & np.uint64(0xFFFF)).view(np.int64)
                document = np.where(text(first) == text(end - 1), number + start + text(first), SEVERAL)
                columns = [grams[first].view(np.int64), end - first, document]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["gram", "count", "document"])
            number += batch.num_rows

    return count


def _lookup(vocabulary, frequent, order: int, names: list[str]):
    """Sum up the scores of known n-grams in each text, and list the others."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(vocabulary.value)
        known, scores = frequent.value
        for batch in batches:
            others = batch.drop_columns(["text"])
            for start, lengths, keys in _in_blocks(batch.column("text"), encode, order):
                grams, text = (keys >> np.uint64(16)).view(np.int64), (keys & np.uint64(0xFFFF)).astype(np.uint16)
                at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                found = known[at] == grams
                sums = np.bincount(text[found], scores[at[found]], len(lengths))
                grams, text = grams[~found], text[~found]
                ends = np.append(0, np.cumsum(np.bincount(text, minlength=len(lengths)))).astype(np.int32)
                rest = pa.ListArray.from_arrays(pa.array(ends), pa.array(grams[np.argsort(text, kind="stable")]))
                columns = [pa.array(lengths, pa.int64()), pa.array(sums, pa.float64()), rest]
                yield pa.RecordBatch.from_arrays([*others.slice(start, len(lengths)).columns, *columns], names=names)

    return score


def _counts(rows: DataFrame, gram: Column, size: int, summed: bool = False) -> DataFrame:
    """The stored counts of n-grams of a size, summed over rows, each with that of its context: gram, count, document, followed.

    Rows that tasks have summed already are dealt by context at once; others are summed before.
    """
    by_context = Window.partitionBy("context")  # of single tokens, fewer than 2^16, it is the same
    merged = F.when(F.min("document") == F.max("document"), F.min("document")).otherwise(SEVERAL)
    rows = rows.select(F.shiftright(gram, 16).alias("context"), gram.alias("gram"), "count", "document")
    counted = (
        (rows.repartition("context") if summed else rows)
        .groupBy("context", "gram")
        .agg(F.sum("count").alias("count"), merged.alias("document"))
        .select("gram", "count", "document", F.sum("count").over(by_context).alias("followed"))
    )
    return write_and_read(rows.sparkSession, counted, new_run_dir(rows.sparkSession, f"ngram_counts_{size}"))


def score_table(texts: DataFrame, vocabulary, order: int) -> DataFrame:
    """Every n-gram of the given order in texts with its count and log score."""
    spark = texts.sparkSession
    found = texts.mapInArrow(_counter(vocabulary, order), "gram bigint, count bigint, document bigint")
    by_size = {order: _counts(found, F.col("gram"), order, summed=True)}
    for size in range(order - 1, 0, -1):
        by_size[size] = _counts(by_size[size + 1], F.col("gram").bitwiseAND((1 << 16 * size) - 1), size)
    share = F.log(F.col("count") / F.col("followed"))
    scores = by_size[1].select("gram", "count", share.alias("score"))
    for size in range(2, order + 1):
        known = by_size[size].where(F.col("document") == SEVERAL).select("gram", "count", share.alias("score"))
        shorter = F.col("gram").bitwiseAND((1 << 16 * (size - 1)) - 1).alias("shorter")
        less = scores.select(F.col("gram").alias("shorter"), (F.col("score") + math.log(BACKOFF)).alias("score"))
        unknown = by_size[size].where(F.col("document") != SEVERAL).select("gram", "count", shorter).join(less, "shorter")
        scores = known.unionByName(unknown.select("gram", "count", "score"))
        scores = write_and_read(spark, scores, new_run_dir(spark, f"ngram_scores_{size}"))
    return scores


def score_documents(
    df: DataFrame, vocabulary: bytes, key: str = "doc_id", text: str = "text", order: int = 3
) -> DataFrame:
    """key, tokens, log_score (the sum over all tokens, by natural logarithm) and mean_score of every row of df.

    An n-gram counts as known if two rows or more have it. A NULL or empty text
    has no tokens, a log_score of 0 and a NULL mean_score. Repeated rows are
    scored one by one and count as different documents.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    texts = df.select(F.col(text).cast("string").alias("text"))
    table = score_table(texts, shared, order)
    total = table.agg(F.sum("count")).first()[0] or 0
    least = max(1.0, total * FREQUENT)
    frequent = table.where(F.col("count") >= least).select("gram", "score").toArrow().sort_by("gram")
    # One that no text has keeps the table from being empty.
    grams = np.append(frequent["gram"].to_numpy(), np.iinfo(np.int64).max)
    local = spark.sparkContext.broadcast((grams, np.append(frequent["score"].to_numpy(), 0.0)))

    plain = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = StructType([plain.schema["key"], *StructType.fromDDL("tokens bigint, known double, rest array<bigint>")])
    looked_up = plain.mapInArrow(_lookup(shared, local, order, schema.names), schema)
    looked_up = looked_up.withColumn("row", F.monotonically_increasing_id())
    looked_up = write_and_read(spark, looked_up, new_run_dir(spark, "ngram_lookup"))
    rest = (
        looked_up.select("row", F.explode("rest").alias("gram"))
        .join(table.where(F.col("count") < least).select("gram", "score"), "gram")
        .groupBy("row")
        .agg(F.sum("score").alias("joined"))
    )
    score = F.col("known") + F.coalesce("joined", F.lit(0.0))
    return looked_up.join(rest, "row", "left").select(
        F.col("key").alias(key),
        "tokens",
        score.alias("log_score"),
        F.when(F.col("tokens") > 0, score / F.col("tokens")).alias("mean_score"),
    )
