"""Jobs that label snapshots with heat tiers and train the tier classifiers."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomheat.operators import forecast as N
from roomheat.operators import models as ML
from roomheat.operators import tiers as T
from roomheat.plans.common import SNAPSHOTS_SQL, snapshots
from roomheat.sources.tables import read_table
from roomheat.sources.workspace import checkpointed, job_dir


def assign_heat_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every snapshot with its tier under the fixed heat boundaries."""
    return T.assign_heat_tiers(snapshots(spark, base_dir))


ASSIGN_HEAT_TIERS_SQL = "WITH" + SNAPSHOTS_SQL + """
SELECT *, CAST(list_extract([0, 4, 3, 1, 5, 2],
         1 + (room_hot >= 1)::INT + (room_hot >= 5000)::INT + (room_hot >= 50000)::INT
           + (room_hot >= 300000)::INT + (room_hot >= 2000000)::INT) AS INTEGER) AS label
FROM snapshots"""


def kmeans_heat_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every snapshot with a tier learned by clustering log heat."""
    return T.kmeans_heat_tiers(snapshots(spark, base_dir))


def _labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.assign_heat_tiers(snapshots(spark, base_dir))


def train_logistic_tiers(spark: SparkSession, base_dir: str, max_iter: int = 100) -> DataFrame:
    """Held-out predictions of a logistic regression tier model."""
    return ML.train_logistic_tiers(_labelled(spark, base_dir), max_iter)


def train_forest_tiers(spark: SparkSession, base_dir: str, max_depth: int = 10,
                       num_trees: int = 20) -> DataFrame:
    """Held-out predictions of a random forest tier model."""
    return ML.train_forest_tiers(_labelled(spark, base_dir), max_depth, num_trees)


def model_grid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test accuracy of all fourteen model settings and the best run.

    The labelled snapshots are read once, for the weighted cases that every fit shares. The
    regularisation is chosen on the validation rooms, once for the regressions (at 100
    iterations) and once for each depth of the forests (with 20 trees). Models are
    scored on the distinct, weighted test rows, whose number is bounded.
    """
    cases = checkpointed(ML.weighted_cases(_labelled(spark, base_dir)))
    searches = [(lambda t, r: ML.fit_logistic(t, 100, r), ML.L2_CHOICES)]
    searches += [(lambda t, w, depth=depth: ML.fit_forest(t, depth, 20, w),
                  ML.MIN_LEAF_WEIGHT_CHOICES) for depth in ML.FOREST_DEPTHS]
    with ThreadPoolExecutor(len(searches)) as pool:
        l2, *leaf = pool.map(lambda search: ML.select_setting(cases, *search), searches)
    models = ML.fit_grid(checkpointed(ML.training_table(cases).repartition(1)), l2,
                         dict(zip(ML.FOREST_DEPTHS, leaf)))
    test = checkpointed(ML.training_table(cases, "test").repartition(1))
    n_test = int(test.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0])
    scores = {run: ML.weighted_accuracy(model, test) for run, model in models.items()}
    best = min(scores, key=lambda run: (-scores[run], run))
    return spark.createDataFrame(
        [(run, n_test, accuracy, run == best) for run, accuracy in scores.items()],
        "run string, n_test bigint, accuracy double, best boolean")


def store_logistic_tiers(spark: SparkSession, base_dir: str, path: str | None = None) -> str:
    """Train the regression of ``train_logistic_tiers`` and store it; returns its path."""
    path = path or job_dir(spark, "tier-model")
    ML.fit_logistic_tiers(_labelled(spark, base_dir)).save(path)
    return path


def forecast_next_hour_tier(spark: SparkSession, base_dir: str, test_from: str = "2020-03-16",
                            model_path: str | None = None) -> DataFrame:
    """Forecasts of rooms' tiers an hour ahead, from ``test_from`` on, beside the true ones.

    The model learns from hours before that day only. It is stored at ``model_path``, which
    must be new, from where ``forecast_coming_hour`` can use it.
    """
    cases = N.next_hour_cases(read_table(spark, base_dir, "stored_snapshots"))
    path = model_path or job_dir(spark, "forecaster")
    N.fit_forecaster(cases.where(F.col("next_day") < test_from)).save(path)
    tested = cases.where((F.col("next_day") >= test_from) & F.col("label").isNotNull())
    return N.forecast(PipelineModel.load(path), tested)


def forecast_coming_hour(spark: SparkSession, base_dir: str, model_path: str) -> DataFrame:
    """The tier each room of the newest round will have in the hour after it."""
    return N.forecast_coming_hour(PipelineModel.load(model_path),
                                  read_table(spark, base_dir, "stored_snapshots"))
