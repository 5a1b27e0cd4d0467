"""The choice of campaign stations against plain Python, and how well members are told from casual riders."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from velostat.operators import campaign
from velostat.plans import jobs
from velostat.schema import STATION_REGISTRY_SCHEMA
from velostat.sources.tables import read_station_registry


def _metres(a, b):
    (lat1, lng1), (lat2, lng2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def test_stations_are_chosen_as_by_hand(spark, root):
    data = f"{root}/sf0.001"
    clean = jobs.clean_trips(spark, data)
    latest = {}
    for r in sorted(read_station_registry(spark, data).collect(), key=lambda r: r.valid_from):
        latest[r.station_id] = r
    usable = {k: (r.lat, r.lng) for k, r in latest.items() if None not in (r.lat, r.lng, r.capacity) and r.capacity > 0}
    starts = [(r.start_lat, r.start_lng) for r in clean.where("member_casual = 'casual'").collect()]
    reach = {k: {i for i, start in enumerate(starts) if _metres(start, at) <= 500} for k, at in usable.items()}
    expected, done = [], set()
    while len(expected) < 20:
        best = min(reach, key=lambda k: (-len(reach[k] - done), k))
        new = len(reach[best] - done)
        if not new:
            break
        done |= reach[best]
        expected.append((len(expected) + 1, best, new, len(done), math.floor(10_000 * len(done) / len(starts) + 0.5) / 100))
    assert [tuple(r) for r in jobs.campaign_stations(spark, data).collect()] == expected
    assert len(expected) > 1
    none = spark.createDataFrame([], STATION_REGISTRY_SCHEMA)
    assert campaign.campaign_stations(clean, none).count() == 0
    assert campaign.campaign_stations(clean.limit(0), none).count() == 0


def test_scores_beat_the_members_share(spark, root):
    clean = jobs.clean_trips(spark, f"{root}/sf0.01")
    scored = campaign.score_member_likeness(clean)
    outcome = (F.col("member_casual") == "member").cast("double")
    error, share, least, most = scored.agg(
        F.avg(F.pow(F.col("member_score") - outcome, 2)), F.avg(outcome), F.min("member_score"), F.max("member_score")
    ).first()
    assert error <= 0.8 * share * (1 - share)
    assert 0 <= least < most <= 1
    assert scored.count() == clean.where("started_at >= '2022-10-01' AND member_casual IN ('member', 'casual')").count()


def test_scores_ignore_rider_and_id(spark, root):
    clean = jobs.clean_trips(spark, f"{root}/sf0.001").where("member_casual IN ('member', 'casual')")
    later = F.col("started_at") >= F.lit("2022-10-01").cast("timestamp_ntz")
    changed = clean.withColumn("ride_id", F.when(later, "x").otherwise(F.col("ride_id"))).withColumn(
        "member_casual", F.when(later, "casual").otherwise(F.col("member_casual"))
    )
    scores = lambda df: sorted(r.member_score for r in campaign.score_member_likeness(df).collect())
    assert scores(clean) == scores(changed)
    assert campaign.score_member_likeness(clean.limit(0)).count() == 0
