"""Shuffling a table into shards of equal row counts, for training in random order.

A two-pass external shuffle. The first pass sends every record to one of many
buckets by a seeded hash of its key, and of its row number where keys repeat;
there are as many buckets as it takes for each to fit in a task's memory. The second pass shuffles each bucket in memory
(``shuffle`` is a Fisher-Yates shuffle) and writes it. The buckets in order are
then one random permutation of the table, which is cut into shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostat.llm.exprs import free_name
from velostat.plans.io import write_and_read
from velostat.session import new_run_dir


def _bucket(keys: list[str], seed: int, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(buckets)).cast("int")


def _place(position: Column, rows: int, shards: int) -> tuple[Column, Column]:
    """Shard and slot of a position when the first rows % shards shards hold one row more."""
    small, larger = divmod(rows, shards)
    cut = larger * (small + 1)
    early = position < cut
    rest = position - F.lit(cut)
    at = lambda p, size: (F.floor(p / F.lit(max(size, 1))).cast("int"), F.pmod(p, F.lit(max(size, 1))))
    (a, a_slot), (b, b_slot) = at(position, small + 1), at(rest, small)
    return F.when(early, a).otherwise(b + larger), F.when(early, a_slot).otherwise(b_slot).cast("long")


def write_shards(
    df: DataFrame,
    path: str,
    keys: list[str],
    size: Column,
    shards: int = 16,
    seed: int = 17,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Write df in random order into shards at path; return the stored table.

    The table has the columns shard (a folder each), slot (the row's place in
    its shard, from 0 without gaps) and record (the whole row as a struct, so
    any column names will do). Row counts of shards differ by one at most.

    keys name the columns that tell rows apart; size is a row's bytes. Rows
    with equal keys (NULLs are equal here) are all kept. If there are any, the
    rows are first stored with a number each, which spreads them over all
    buckets however many share a key. An empty df gives an empty table. The
    same rows and seed give the same order if no keys are equal; otherwise it
    also depends on how df is split into partitions.
    """
    spark, columns = df.sparkSession, df.columns
    by_key = df.groupBy(F.xxhash64(*keys).alias("key")).agg(F.count("*").alias("n"), F.sum(size).alias("bytes"))
    rows, total, most = by_key.agg(F.coalesce(F.sum("n"), F.lit(0)), F.sum("bytes"), F.max("n")).first()
    if (most or 0) > 1:
        row = free_name(df, "row_number")
        # Stored, as the rows are read twice and numbers could change in between.
        numbered = df.withColumn(row, F.monotonically_increasing_id())
        df, keys = write_and_read(spark, numbered, new_run_dir(spark, "shard_rows")), [*keys, row]
    parallel = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(parallel, math.ceil((total or 0) / bucket_bytes))
    bucket = _bucket(keys, seed, buckets)
    # One row per bucket: the number of rows in the buckets before it.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
        .select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_position"))
    )
    order = F.xxhash64(F.lit(seed + 1), *keys)
    scattered = df.select(
        bucket.alias("bucket"), F.struct(order.alias("order"), F.struct(*columns).alias("record")).alias("row")
    ).repartition(buckets, "bucket")
    ordered = F.array_sort(
        "rows", lambda a, b: F.when(a["order"] < b["order"], -1).when(a["order"] > b["order"], 1).otherwise(0)
    )
    shuffled = (
        scattered.groupBy("bucket")
        .agg(F.collect_list("row").alias("rows"))
        .join(F.broadcast(offsets), "bucket")
        .select("first_position", F.posexplode(F.shuffle(ordered, seed)).alias("place", "row"))
    )
    shard, slot = _place(F.col("first_position") + F.col("place"), rows, shards)
    out = shuffled.select(shard.alias("shard"), slot.alias("slot"), "row.record")
    out.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return spark.read.schema(out.schema).parquet(path).select("shard", "slot", "record")
