"""Answers to the live stream, and forecasts: restarts, stored models and plain Python."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from roomheat.functions.tiers import tier_of_rank
from roomheat.operators import alerts as A
from roomheat.operators import forecast as N
from roomheat.operators import messages as M
from roomheat.operators import models as ML
from roomheat.operators.tiers import assign_heat_tiers
from roomheat.plans import model_jobs, stream_jobs
from roomheat.streaming import live
from roomheat.streaming import messages as S
from tests.oracle import assert_matches


def _land(messages, part, folder):
    (messages.where(F.pmod("offset", F.lit(3)) == part).coalesce(1)
     .write.mode("append").parquet(folder))


def test_alerts_equal_plain_python(spark):
    # Heats made up for the test: (room, day of January, heat).
    past = [(1, 1, 10), (1, 1, 20), (1, 3, 1000), (2, 1, -5), (3, 5, 1), (4, 2, 2**62), (4, 2, 2**62)]
    new = [(1, 2, 30), (1, 2, 31), (1, 3, 31), (1, 4, 686), (1, 4, 687), (1, 9, 5000), (2, 2, 9),
           (3, 5, 99), (3, 6, 3), (4, 3, 2**63 - 1), (5, 1, 9)]

    def frame(rows):
        return spark.createDataFrame([(r, dt.date(2020, 1, d), 7, h) for r, d, h in rows],
                                     "room_id long, day date, hour int, room_hot long")

    want = defaultdict(int)
    for room, day, hot in new:
        before = [h for r, d, h in past if r == room and d < day]
        if before and sum(before) > 0 and hot * len(before) > 2 * sum(before):
            want[room, day] = max(want[room, day], hot)
    got = A.heat_alerts(frame(new), A.usual_heat(frame(past))).collect()
    assert {(r.room_id, r.day.day): r.room_hot for r in got} == want
    assert len(got) == len(want) == 5


def test_alerts_go_on_after_restarts(spark, sf001, tmp_path):
    landing, out, usual = (str(tmp_path / n) for n in ("landing", "alerts", "usual"))
    A.usual_heat(stream_jobs.snapshots(spark, sf001)).write.parquet(usual)
    messages = spark.read.parquet(sf001 + "/messages.parquet")
    for part in (2, 0, 1):
        _land(messages, part, landing)
        stream = S.message_source(spark, stream_jobs.TOPIC, path=landing)
        live.start_alerts(stream, usual, out, available_now=True, merge_every=2).awaitTermination()
    assert assert_matches(live.read_alerts(spark, out), sf001, stream_jobs.STREAM_HEAT_ALERTS_SQL) > 0


@pytest.fixture(scope="module")
def tier_model(spark, sf001, tmp_path_factory):
    return model_jobs.store_logistic_tiers(spark, sf001, str(tmp_path_factory.mktemp("m") / "model"))


def test_restarts_score_no_message_twice(spark, sf001, tmp_path, tier_model):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "scores")
    messages = spark.read.parquet(sf001 + "/messages.parquet")
    # The last run starts with a new checkpoint and reads everything again.
    for part, checkpoint in ((1, None), (0, None), (2, str(tmp_path / "other"))):
        _land(messages, part, landing)
        stream = S.message_source(spark, stream_jobs.TOPIC, path=landing)
        live.start_scoring(stream, tier_model, out, checkpoint_dir=checkpoint,
                           available_now=True).awaitTermination()
    got = sorted(map(tuple, live.read_scores(spark, out).collect()))
    once = stream_jobs.stream_tier_scoring(spark, sf001, tier_model)
    assert got == sorted(map(tuple, once.collect()))
    accepted = stream_jobs.stream_snapshot_ingest(spark, sf001)
    assert sorted(r[:3] for r in got) == sorted(map(tuple, accepted.select(*M.POSITION).collect()))


def test_unseen_categories_get_a_tier_whatever_their_heat(spark, tier_model):
    rows = [("t", 0, n, b"2020-01-05&07&%s&1&t&5&n&%d" % (name, hot))
            for n, (name, hot) in enumerate([(b"never seen", 1), (b"never seen", 10**7)])]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary") \
        .withColumn("timestamp", F.lit(dt.datetime(2020, 1, 5)).cast("timestamp_ntz"))
    scored = ML.score_rows(PipelineModel.load(tier_model),
                           assign_heat_tiers(M.accepted_snapshots(M.classify_messages(df))))
    cold, hot = scored.orderBy("offset").collect()
    assert cold.prediction == hot.prediction and cold.prediction in range(6)
    assert cold.label != hot.label


def test_forecasts_are_as_good_as_repeating_the_last_tier(spark, sf01, tmp_path):
    path = str(tmp_path / "forecaster")
    got = model_jobs.forecast_next_hour_tier(spark, sf01, model_path=path).collect()
    snapshots = spark.read.parquet(sf01 + "/stored_snapshots.parquet")
    peaks = {(r.room_id, dt.datetime.combine(r.day, dt.time(r.hour))): r.hot for r in snapshots
             .groupBy("room_id", "day", "hour").agg(F.max("room_hot").alias("hot")).collect()}
    tier = {r.hot: r.tier for r in spark.createDataFrame([(h,) for h in set(peaks.values())], "hot long")
            .select("hot", tier_of_rank(N.bucket_of(F.col("hot"), N.DEFAULT_SPLITS)).alias("tier"))
            .collect()}
    hour = dt.timedelta(hours=1)
    want = {key: (tier[hot], tier[peaks[key[0], key[1] - hour]]) for key, hot in peaks.items()
            if key[1] >= dt.datetime(2020, 3, 16) and (key[0], key[1] - hour) in peaks}
    rows = {(r.room_id, dt.datetime.combine(r.day, dt.time(r.hour))): r for r in got}
    assert len(rows) == len(got) and rows.keys() == want.keys()
    assert all(rows[key].label == label for key, (label, _) in want.items())
    right = sum(r.label == r.prediction for r in got) / len(got)
    repeated = sum(label == before for label, before in want.values()) / len(want)
    assert right >= repeated - 0.01 - 1.5 / len({r.room_id for r in got}) ** 0.5

    newest = max(t for _, t in peaks)
    coming = model_jobs.forecast_coming_hour(spark, sf01, path).collect()
    assert {r.room_id for r in coming} == {room for room, t in peaks if t == newest}
    assert {dt.datetime.combine(r.day, dt.time(r.hour)) for r in coming} == {newest + hour}


def test_forecasts_use_nothing_from_their_own_hour_on(spark, sf001):
    snapshots = spark.read.parquet(sf001 + "/stored_snapshots.parquet")
    cut = "2020-02-01"
    features = ["room_id", "day", "hour", *N.FEATURES]

    def before(df):
        rows = N.next_hour_cases(df).where(F.col("day") < cut).select(*features).collect()
        return sorted(map(tuple, rows))

    assert before(snapshots) == before(snapshots.where(F.col("day") < cut))
