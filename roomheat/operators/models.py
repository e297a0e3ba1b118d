"""Classifiers that predict a snapshot's heat tier from when and where it aired.

Features are the category, the hour and the day of the week; heat itself
is never a feature, since the tier is derived from it. Rooms whose id is a
multiple of five are held out for testing.

Each model's regularisation (the L2 penalty of the regression, the minimum
leaf weight of the forest) is chosen on a validation slice of the training
rooms (ids ending in 1 or 6): the strongest setting whose validation
accuracy is within a small margin of the best one wins, and the model is
then refitted on all training rooms. Where category and time
carry little signal about a room's heat this falls back towards the most
common tier instead of memorising noise.

Training rows are first collapsed to distinct (features, label) pairs with
a weight, so the fitted data is bounded by categories x 24 x 7 x 6 however
many snapshots there are. Weighted logistic regression on that table is the
same model as on the expanded rows; the forest weighs the pairs instead of
resampling individual rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomheat.sources.workspace import checkpointed

LOGISTIC_ITERATIONS = (5, 20, 100, 200, 2000, 8000)
# Candidate settings, strongest regularisation first.
L2_CHOICES = (10.0, 1.0, 0.1)
MIN_LEAF_WEIGHT_CHOICES = (0.2, 0.05, 0.0)
# A weaker setting must beat the strongest one by this much validation accuracy.
SELECTION_MARGIN = 0.01
FOREST_DEPTHS = (10, 30)
FOREST_TREES = (10, 20, 30, 50)
# Fits that run at a time; each is a row of small tasks.
PARALLEL_FITS = 8


def with_features(labelled: DataFrame) -> DataFrame:
    """Adds ``weekday`` (1 = Sunday) and ``is_test`` (room id a multiple of 5)."""
    return labelled.withColumn("weekday", F.dayofweek("day")) \
        .withColumn("is_test", F.pmod(F.col("room_id"), F.lit(5)) == 0)


def weighted_cases(labelled: DataFrame) -> DataFrame:
    """Distinct (category, hour, weekday, label) of each fifth of the rooms, with weights.

    All training, validation and test tables are made of these rows, whose number is
    bounded, so the snapshots are read once however many models are fitted.
    """
    return (with_features(labelled)
            .groupBy("game_name", "hour", "weekday", "label",
                     F.pmod(F.col("room_id"), F.lit(5)).alias("fifth"))
            .agg(F.count(F.lit(1)).cast("double").alias("weight")))


def training_table(cases: DataFrame, part: str = "all") -> DataFrame:
    """Distinct (category, hour, weekday, label) of the training rooms, with weights.

    ``cases`` are the ``weighted_cases``. ``part`` is ``all`` for every training room,
    ``fit`` without the validation rooms, ``validation`` for those alone, or ``test``
    for the rooms held out.
    """
    rows = cases.where({"all": "fifth != 0", "fit": "fifth > 1", "validation": "fifth = 1",
                        "test": "fifth = 0"}[part])
    return (rows.groupBy("game_name", "hour", "weekday", "label")
            .agg(F.sum("weight").alias("weight"))
            .withColumn("label", F.col("label").cast("double")))


def _indexer() -> StringIndexer:
    return StringIndexer(inputCol="game_name", outputCol="game_idx", handleInvalid="keep",
                         stringOrderType="alphabetAsc")


def with_crosses(df: DataFrame) -> DataFrame:
    """Adds category-by-hour and category-by-weekday keys for the regression."""
    return (df.withColumn("game_hour", F.concat_ws("|", "game_name", F.col("hour").cast("string")))
            .withColumn("game_weekday",
                        F.concat_ws("|", "game_name", F.col("weekday").cast("string"))))


def fit_logistic(train: DataFrame, max_iter: int = 100, reg: float = 0.1) -> PipelineModel:
    """Multinomial logistic regression on one-hot category, hour and weekday.

    Category-by-hour and category-by-weekday indicators let the additive
    model express a category's own daily and weekly rhythm.
    """
    stages = [
        StringIndexer(inputCols=["game_name", "game_hour", "game_weekday"],
                      outputCols=["game_idx", "game_hour_idx", "game_weekday_idx"],
                      handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=["game_idx", "hour", "weekday", "game_hour_idx",
                                 "game_weekday_idx"],
                      outputCols=["game_vec", "hour_vec", "weekday_vec", "game_hour_vec",
                                  "game_weekday_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["game_vec", "hour_vec", "weekday_vec", "game_hour_vec",
                                   "game_weekday_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           family="multinomial", maxIter=max_iter, regParam=reg),
    ]
    return Pipeline(stages=stages).fit(with_crosses(train))


def fit_forest(train: DataFrame, max_depth: int = 10, num_trees: int = 20,
               min_leaf_weight: float = 0.0, seed: int = 42) -> PipelineModel:
    """Random forest on category (as a categorical feature), hour and weekday."""
    n_categories = train.select("game_name").distinct().count()
    stages = [
        _indexer(),
        VectorAssembler(inputCols=["game_idx", "hour", "weekday"], outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                               maxDepth=max_depth, numTrees=num_trees, seed=seed,
                               maxBins=max(64, n_categories + 2),
                               minWeightFractionPerNode=min_leaf_weight),
    ]
    return Pipeline(stages=stages).fit(train)


def weighted_accuracy(model: PipelineModel, table: DataFrame) -> float:
    """Accuracy of ``model`` on a weighted (features, label) table."""
    scored = model.transform(with_crosses(table))
    hit = F.when(F.col("prediction") == F.col("label"), F.col("weight")).otherwise(0.0)
    row = scored.agg(F.sum(hit), F.sum("weight")).first()
    return (row[0] or 0.0) / row[1] if row[1] else 0.0


def select_setting(cases: DataFrame, fit, choices):
    """The strongest setting whose validation accuracy is near the best one.

    The weighted tables are bounded in size, so they are kept in a single
    partition: every optimiser step is then one small task.
    """
    fit_table = checkpointed(training_table(cases, "fit").repartition(1))
    validation = checkpointed(training_table(cases, "validation").repartition(1))
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        scores = list(pool.map(
            lambda choice: weighted_accuracy(fit(fit_table, choice), validation), choices))
    top = max(scores)
    return next(c for c, a in zip(choices, scores) if a >= top - SELECTION_MARGIN)


def select_and_fit(labelled: DataFrame, fit, choices) -> PipelineModel:
    """Fit each setting on the fit rooms, pick one on validation, refit on all rooms."""
    cases = checkpointed(weighted_cases(labelled))
    best = select_setting(cases, fit, choices)
    return fit(checkpointed(training_table(cases).repartition(1)), best)


def score_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Labelled rows with the tier that ``model`` predicts, unseen categories included."""
    return (model.transform(with_crosses(with_features(rows)))
            .withColumn("prediction", F.col("prediction").cast("int")))


def score_test_rooms(model: PipelineModel, labelled: DataFrame, run: str) -> DataFrame:
    """Predictions for every held-out snapshot, as ``run, room_id, day, hour, label, prediction``."""
    scored = score_rows(model, labelled.where(F.pmod(F.col("room_id"), F.lit(5)) == 0))
    return scored.select(F.lit(run).alias("run"), "room_id", "day", "hour",
                         F.col("label").cast("int"), "prediction")


def fit_logistic_tiers(labelled: DataFrame, max_iter: int = 100) -> PipelineModel:
    """Logistic regression on the training rooms, its penalty chosen on the validation rooms."""
    return select_and_fit(labelled, lambda t, reg: fit_logistic(t, max_iter, reg), L2_CHOICES)


def train_logistic_tiers(labelled: DataFrame, max_iter: int = 100) -> DataFrame:
    """Fit logistic regression on training rooms and score the held-out rooms."""
    return score_test_rooms(fit_logistic_tiers(labelled, max_iter), labelled,
                            "lrmlres%d" % max_iter)


def train_forest_tiers(labelled: DataFrame, max_depth: int = 10,
                       num_trees: int = 20) -> DataFrame:
    """Fit a random forest on training rooms and score the held-out rooms."""
    model = select_and_fit(labelled, lambda t, w: fit_forest(t, max_depth, num_trees, w),
                           MIN_LEAF_WEIGHT_CHOICES)
    return score_test_rooms(model, labelled, "rfmlres%d%d" % (max_depth, num_trees))


def grid_settings() -> list[tuple[str, dict]]:
    """The fourteen model settings offered: six logistic, eight forest."""
    runs = [("lrmlres%d" % i, {"max_iter": i}) for i in LOGISTIC_ITERATIONS]
    runs += [("rfmlres%d%d" % (d, t), {"max_depth": d, "num_trees": t})
             for d in FOREST_DEPTHS for t in FOREST_TREES]
    return runs


def fit_grid(train: DataFrame, l2: float, leaf: dict[int, float]) -> dict[str, PipelineModel]:
    """A model for each of the ``grid_settings``, fitted side by side.

    ``leaf`` has the minimum leaf weight for each depth. A regression that stops before
    its limit is also the model for every higher limit, so it is fitted once.
    """
    def regressions() -> dict[str, PipelineModel]:
        models, model, done = {}, None, False
        for run, params in grid_settings():
            if "max_iter" in params:
                if not done:
                    model = fit_logistic(train, params["max_iter"], l2)
                    done = model.stages[-1].summary.totalIterations < params["max_iter"]
                models[run] = model
        return models

    # The largest forests first, as they take longest.
    forests = [(run, params) for run, params in reversed(grid_settings()) if "num_trees" in params]
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        linear = pool.submit(regressions)
        fits = {run: pool.submit(fit_forest, train, params["max_depth"], params["num_trees"],
                                 leaf[params["max_depth"]]) for run, params in forests}
        return linear.result() | {run: fit.result() for run, fit in fits.items()}
