"""How many bikes and docks the rides need at once.

Both reports turn each ride into movements at instants and keep a running balance
within a few minutes or within a station's day. The movements are shuffled once, to
where their group is put in order; groups are small, so a busy hour or station is
dealt over many tasks. Ordering them takes far more memory than the few bytes that
they are shuffled in, so tasks aren't put together by their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostat.functions.exprs import CASUAL, MEMBER
from velostat.plans.io import spread_groups

PART_MINUTES = 5  # an hour's movements are dealt over 12 tasks


def _since(instant: Column, minutes: int) -> Column:
    """The last full hour, or full number of minutes of it, at or before an instant, as wall-clock time."""
    into = F.make_dt_interval(F.lit(0), F.lit(0), F.minute(instant) % minutes, F.date_part(F.lit("SECOND"), instant))
    return instant - into


def _up_to_now(*keys: str, by: str):
    """All rows of the same keys up to this one's place in order, those at the same place included."""
    return Window.partitionBy(*keys).orderBy(by).rangeBetween(Window.unboundedPreceding, Window.currentRow)


def peak_bikes_in_use(clean: DataFrame) -> DataFrame:
    """The most rides under way at one instant of each clock hour: all, members' and casual riders'.

    A ride is under way from its start up to, not including, its end, in every
    hour that this touches. Rides without a start or an end are left out.
    """
    hour = F.expr("INTERVAL '1' HOUR")
    final = F.col("ended_at") - F.expr("INTERVAL '0.000001' SECOND")
    touched = (
        clean.where("started_at < ended_at")
        .select("started_at", "ended_at", "member_casual")
        .withColumn("hour", F.explode(F.sequence(_since(F.col("started_at"), 60), _since(final, 60), hour)))
    )
    move = lambda at, change: F.struct(at.alias("at"), F.lit(change).alias("change"))
    begin = move(F.greatest("started_at", "hour"), 1)
    # An end in a later hour changes nothing in this one.
    end = F.when(F.col("ended_at") < F.col("hour") + hour, move(F.col("ended_at"), -1))
    moves = touched.select("member_casual", F.inline(F.array_compact(F.array(begin, end))))
    of = lambda rider: F.when(F.col("member_casual") == rider, F.col("change")).otherwise(0)
    counts = {"rides": F.col("change"), "member": of(MEMBER), "casual": of(CASUAL)}
    # Dealt by an expression, the part itself needn't be shuffled: an instant tells it.
    part = _since(F.col("at"), PART_MINUTES)
    in_part = spread_groups(moves, part).select(part.alias("part"), "at", *(c.alias(name) for name, c in counts.items()))
    so_far = _up_to_now("part", by="at")
    running = in_part.select("part", "at", *(F.sum(c).over(so_far).alias(c) for c in counts))
    # The last movement of a part knows all of its balance and its peak, so nothing need be grouped.
    last = F.lead("at").over(Window.partitionBy("part").orderBy("at")).isNull()
    peaks = (F.max(c).over(so_far).alias(f"{c}_peak") for c in counts)
    parts = running.select("part", *counts, *peaks, last.alias("last")).where("last")
    # A part's peak counts from its own start: add what the hour's earlier parts left under way.
    of_hour = parts.withColumn("hour", _since(F.col("part"), 60))
    before = lambda c: F.sum(c).over(_up_to_now("hour", by="part")) - F.col(c)
    whole = of_hour.select("hour", *((before(c) + F.col(f"{c}_peak")).alias(c) for c in counts))
    return (
        whole.groupBy("hour")
        .agg(*(F.max(c).alias(name) for c, name in zip(counts, ("peak_rides", "member_peak", "casual_peak"))))
        .orderBy("hour")
    )


def station_dock_demand(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """Docks that each station needs on each day if no bike is moved by hand, against those it has.

    Each day starts at a balance of 0; a bike taken lowers it by one and a bike
    brought raises it. The docks needed are the highest minus the lowest balance.
    The capacity is that which the registry states for the start of the day.
    """
    move = lambda side, change: F.struct(
        F.col(f"{side}_station_id").alias("station_id"),
        F.col(f"{'started' if side == 'start' else 'ended'}_at").alias("at"),
        F.lit(change).alias("change"),
    )
    moves = clean.select(F.inline(F.array(move("start", -1), move("end", 1)))).where(
        F.col("station_id").isNotNull() & F.col("at").isNotNull()
    )
    ride_date = F.to_date("at")
    balance = F.sum("change").over(_up_to_now("station_id", "ride_date", by="at"))
    days = (
        spread_groups(moves, "station_id", ride_date)
        .withColumn("ride_date", ride_date)
        .withColumn("balance", balance)
        .groupBy("station_id", "ride_date")
        .agg(
            F.count_if(F.col("change") < 0).alias("starts"),
            F.count_if(F.col("change") > 0).alias("ends"),
            (F.greatest(F.max("balance"), F.lit(0)) - F.least(F.min("balance"), F.lit(0))).alias("docks_needed"),
        )
    )
    until = F.lead("valid_from").over(Window.partitionBy("station_id").orderBy("valid_from"))
    stated = registry.select("station_id", "valid_from", "capacity").dropDuplicates(["station_id", "valid_from"])
    stated = stated.withColumn("until", until).withColumnRenamed("station_id", "registered_id")
    midnight = F.col("ride_date").cast("timestamp_ntz")
    holds = (F.col("valid_from") <= midnight) & (F.col("until").isNull() | (midnight < F.col("until")))
    return days.join(stated, (F.col("station_id") == F.col("registered_id")) & holds, "left").select(
        "station_id",
        "ride_date",
        "starts",
        "ends",
        "docks_needed",
        "capacity",
        F.when(F.col("capacity").isNotNull(), F.greatest(F.col("docks_needed") - F.col("capacity"), F.lit(0))).alias(
            "missing_docks"
        ),
    )
