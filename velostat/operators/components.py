"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.plans.io import write_and_read
from velostat.session import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node that links lead to, for every node of links (columns a and b).

    Alternating star rounds: each node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows, until only stars are left.
    Every round is stored, so a lost executor costs one round at most, and the
    number of rounds grows with the logarithm of the longest chain. No node's
    neighbours are gathered in one place.
    """
    spark = links.sparkSession
    store = lambda df: write_and_read(spark, df, new_run_dir(spark, "components"))
    ordered = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    stars = store(ordered(links))
    mark = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    before = mark(stars)
    while before[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = store(ordered(larger))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        smaller = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        stars = store(ordered(smaller))
        after = mark(stars)
        if after == before:
            break
        before = after
    centres = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
