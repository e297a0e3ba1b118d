import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomheat.operators import models as ML
from roomheat.operators import tiers as T
from roomheat.plans import model_jobs as J
from roomheat.sources.workspace import checkpointed
from tests.oracle import assert_matches


def test_assign_heat_tiers_matches_sql(spark, sf01):
    df = J.assign_heat_tiers(spark, sf01)
    assert assert_matches(df, sf01, J.ASSIGN_HEAT_TIERS_SQL) > 0


def test_assign_heat_tiers_boundaries(spark):
    rows = [(h,) for h in (-5, 0, 1, 4999, 5000, 49999, 50000, 299999, 300000, 1999999, 2000000)]
    df = spark.createDataFrame(rows, "room_hot bigint")
    got = [r.label for r in T.assign_heat_tiers(df).orderBy("room_hot").collect()]
    assert got == [0, 0, 4, 4, 3, 3, 1, 1, 5, 5, 2]


def _exact_cost(xs, k):
    xs = np.sort(np.asarray(xs))
    vals, counts = np.unique(xs, return_counts=True)
    w = counts.astype(float)
    cuts = [0] + T.optimal_groups(w, w * vals, w * vals * vals, k) + [len(vals)]
    return sum(((vals[a:b] - np.average(vals[a:b], weights=w[a:b])) ** 2 * w[a:b]).sum()
               for a, b in zip(cuts, cuts[1:]))


def test_kmeans_close_to_exact_optimum(spark, sf001):
    out = J.kmeans_heat_tiers(spark, sf001)
    rows = out.collect()
    pos = [(r.x, r.label) for r in rows if r.x is not None]
    assert all(r.label == 0 for r in rows if r.room_hot <= 0)
    groups = {}
    for x, lab in pos:
        groups.setdefault(lab, []).append(x)
    # every group is an interval of x, ordered coldest to hottest as 0, 4, 3, 1, 5, 2
    spans = sorted((min(v), max(v), lab) for lab, v in groups.items())
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    assert [s[2] for s in spans] == [0, 4, 3, 1, 5, 2][:len(spans)]
    cost = sum(((np.array(v) - np.mean(v)) ** 2).sum() for v in groups.values())
    assert cost <= 1.02 * _exact_cost([x for x, _ in pos], 6) + 1e-9


def _lowest_accuracy(df):
    """The share of the commonest label, less what the choice of rooms may change."""
    counts = [r["count"] for r in df.groupBy("label").count().collect()]
    rooms = df.select("room_id").distinct().count()
    return max(counts) / sum(counts) - 0.01 - 1.5 / rooms ** 0.5


@pytest.mark.parametrize("kind", ["logistic", "forest"])
def test_classifiers_beat_majority(spark, sf01, kind):
    if kind == "logistic":
        df = J.train_logistic_tiers(spark, sf01)
        assert df.select("run").distinct().collect()[0].run == "lrmlres100"
    else:
        df = J.train_forest_tiers(spark, sf01)
        assert df.select("run").distinct().collect()[0].run == "rfmlres1020"
    assert df.where(F.pmod("room_id", F.lit(5)) != 0).count() == 0
    n_test = J._labelled(spark, sf01).where(F.pmod("room_id", F.lit(5)) == 0).count()
    assert df.count() == n_test
    assert df.where("prediction NOT BETWEEN 0 AND 5").count() == 0
    acc = df.select(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert acc >= _lowest_accuracy(df)


def test_grid_scores_every_setting(spark, sf001, monkeypatch):
    kept = []
    monkeypatch.setattr(J, "checkpointed", lambda df: kept.append(df.columns) or checkpointed(df))
    runs = J.model_grid_search(spark, sf001).collect()
    # What the fits share must not grow with the rooms.
    assert kept and not any("room_id" in columns for columns in kept)
    assert sorted(r.run for r in runs) == sorted(run for run, _ in ML.grid_settings())
    best = min(runs, key=lambda r: (-r.accuracy, r.run))
    assert [r.run for r in runs if r.best] == [best.run]
    assert len({r.n_test for r in runs}) == 1
    held_out = J._labelled(spark, sf001).where(F.pmod("room_id", F.lit(5)) == 0)
    assert min(r.accuracy for r in runs) >= _lowest_accuracy(held_out)


def test_training_tables_part_the_rooms(spark):
    rows = [(room, "a", 10, dt.date(2020, 3, 2), 4) for room in (1, 2, 3, 5, 5, 6, 10, 12)]
    cases = ML.weighted_cases(spark.createDataFrame(
        rows, "room_id long, game_name string, hour int, day date, label int"))
    weights = {part: [r.weight for r in ML.training_table(cases, part).collect()]
               for part in ("all", "fit", "validation", "test")}
    assert weights == {"all": [5.0], "fit": [3.0], "validation": [2.0], "test": [3.0]}
