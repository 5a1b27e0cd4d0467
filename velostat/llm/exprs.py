"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of anything but these blanks: space, tab, newline, vertical tab, form feed, return.
BLANKS = r"\x20\x09-\x0D"

BLOCK = 256  # items that are worked on together where a text has very many


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with value worked out once per row.

    Catalyst would otherwise copy the expression to each place that uses it,
    inside another function's per-element code too.
    """
    return F.transform(F.array(value), body)[0]


def fold_to_list(items: Column, state: Column, made: str, step: Callable[[Column, Column], Column]) -> Column:
    """F.aggregate for steps that append to a list: the state after all items, the list field made in full.

    Each append copies the list, so it is kept short: every BLOCK items it is
    set aside and begun anew. A step may not look at what is in it.
    """
    none = F.slice(state[made], 1, 0)

    def fold_block(acc: Column, first: Column) -> Column:
        return let(
            F.aggregate(F.slice(items, first, BLOCK), acc["state"], step),
            lambda x: F.struct(x.withField(made, none).alias("state"), F.concat(acc["done"], F.array(x[made])).alias("done")),
        )

    firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))
    start = F.struct(state.alias("state"), F.slice(F.array(none), 1, 0).alias("done"))
    return F.aggregate(firsts, start, fold_block, lambda acc: acc["state"].withField(made, F.flatten(acc["done"])))


def words_of(text: Column) -> Column:
    """The words of a text as an array; none for a NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"[{BLANKS}]+"), lambda w: w != "")


def free_name(df: DataFrame, name: str) -> str:
    """name, with underscores added until df has no such column (upper and lower case are equal)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


@contextmanager
def rows_at_a_time(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand Python at most so many rows at a time in the jobs that run within.

    Spark counts rows, whatever their length, so a task that meets many long
    texts in a row would hold them all at once.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), rows) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)
