"""Forecasting jobs: training runs, held-out evaluation, persistence, scoring and backtests.

A :class:`ForecastRun` holds one feature table (checkpointed once, so the
series windows are computed once), its split and the lazily fitted models.
Every job makes its own run, so it always sees the current data; jobs that
should share one fit take the same ``run``.
"""

from __future__ import annotations

import datetime as _dt
import logging
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import MODEL_FOREST, MODEL_LINEAR
from shelfwise.operators import features as feat
from shelfwise.operators import forecast as fc
from shelfwise.session import fresh_folder, materialize, work_root
from shelfwise.sources import sinks
from shelfwise.sources.tables import Tables

log = logging.getLogger(__name__)

#: A backtest month is scored only with at least this many earlier rows.
MIN_BACKTEST_TRAIN_ROWS = 1000

class ForecastRun:
    """Feature rows, split and fitted models of one training setup.

    ``leak_free`` builds rolling values from earlier lines only; ``split`` is
    ``"random"`` (stable 80/20 by id), ``"chronological"`` (80% cutoff date) or
    ``"none"`` (all rows train).
    """

    def __init__(self, spark: SparkSession, root: str, leak_free: bool = False, split: str = "random",
                 forest_params: dict | None = None):
        self.spark = spark
        self.root = root
        self.forest_params = forest_params
        work_root(spark)
        tables = Tables(spark, root)
        lines = materialize(tables.sales().select(*feat.SERIES_INPUT), "series_lines")
        codes = materialize(feat.label_codes(lines), "label_codes")
        self.labels = fc.encoder_labels(codes)
        table = feat.feature_table(lines, include_current=not leak_free, codes=codes)
        if split == "random":
            table = feat.train_test_split(table)
        elif split == "chronological":
            table = feat.chronological_split(table)
        elif split == "none":
            table = table.withColumn("is_test", F.lit(False))
        else:
            raise ValueError(f"unknown split: {split}")
        self.features = materialize(table, "features")
        self.train = self.features.where(~F.col("is_test"))
        self.test = self.features.where(F.col("is_test"))
        self._models: dict = {}
        self._lock = threading.Lock()

    def model(self, name: str):
        with self._lock:
            if name not in self._models:
                assembled = fc.assemble(self.train).cache()
                try:
                    if name == MODEL_LINEAR:
                        reg = fc.fit_linear(assembled)
                    else:
                        reg = fc.fit_forest(assembled, self.forest_params)
                finally:
                    assembled.unpersist()
                self._models[name] = fc.as_pipeline(self.labels, reg)
            return self._models[name]

    def models(self) -> fc.DemandModels:
        """Both models; if neither was fitted before, they share one layout of the training rows."""
        with self._lock:
            if not self._models:
                self._models = fc.fit_models(self.train, self.labels, self.forest_params).by_name()
        return fc.DemandModels(linear=self.model(MODEL_LINEAR), forest=self.model(MODEL_FOREST), labels=self.labels)

    def predictions(self) -> DataFrame:
        return fc.predict_test_rows(self.models(), self.test)

    def model_predictions(self, name: str) -> DataFrame:
        """One model's test-row predictions, floored at 0."""
        return fc.predict_model(self.model(name), self.test)


def linear_forecast(spark: SparkSession, root: str, run: ForecastRun | None = None) -> DataFrame:
    """Test-row predictions of the least-squares model, floored at 0."""
    return (run or ForecastRun(spark, root)).model_predictions(MODEL_LINEAR)


def forest_forecast(spark: SparkSession, root: str, run: ForecastRun | None = None) -> DataFrame:
    """Test-row predictions of the 100-tree forest, floored at 0."""
    return (run or ForecastRun(spark, root)).model_predictions(MODEL_FOREST)


def regression_metrics(spark: SparkSession, root: str, run: ForecastRun | None = None) -> DataFrame:
    return fc.regression_metrics((run or ForecastRun(spark, root)).predictions())


def model_comparison(spark: SparkSession, root: str, run: ForecastRun | None = None) -> DataFrame:
    return fc.model_comparison(fc.regression_metrics((run or ForecastRun(spark, root)).predictions()))


def feature_importance(spark: SparkSession, root: str, run: ForecastRun | None = None) -> DataFrame:
    return fc.feature_importance(spark, (run or ForecastRun(spark, root)).model(MODEL_FOREST))


def actual_vs_predicted(spark: SparkSession, root: str, run: ForecastRun | None = None) -> DataFrame:
    return fc.actual_vs_predicted((run or ForecastRun(spark, root)).predictions())


def model_roundtrip(spark: SparkSession, root: str, model_dir: str | None = None,
                    run: ForecastRun | None = None) -> DataFrame:
    """Save both pipelines, load them in a new session, and pair fitted and loaded test predictions."""
    run = run or ForecastRun(spark, root)
    model_dir = model_dir or fresh_folder(spark, "models")
    fitted = run.models()
    fc.save_models(fitted, model_dir)
    loaded = fc.load_models(model_dir, session=spark.newSession())
    return fc.prediction_pairs(fitted, loaded, run.test)


def score_scenarios(spark: SparkSession, root: str, model_dir: str | None = None,
                    run: ForecastRun | None = None) -> DataFrame:
    """Score every planner request in ``forecast_scenarios`` with both saved models."""
    run = run or ForecastRun(spark, root)
    model_dir = model_dir or fresh_folder(spark, "models")
    fc.save_models(run.models(), model_dir)
    loaded = fc.load_models(model_dir)
    return fc.score_scenarios(loaded, Tables(spark, root).forecast_scenarios())


def forecast_training_run(spark: SparkSession, root: str, out_dir: str | None = None,
                          run: ForecastRun | None = None) -> DataFrame:
    """Build features, split, fit both models, score, compare, and save models, importances and predictions.

    Returns one row per model: test rows, R squared, RMSE, accuracy percent
    and the winner flag.
    """
    run = run or ForecastRun(spark, root)
    out_dir = out_dir or fresh_folder(spark, "training")
    models = run.models()
    fc.save_models(models, f"{out_dir}/models")
    sinks.replace_table(fc.feature_importance(spark, models.forest), f"{out_dir}/feature_importance")
    sinks.replace_table(run.predictions(), f"{out_dir}/test_predictions")
    predictions = spark.read.parquet(f"{out_dir}/test_predictions")
    metrics = fc.regression_metrics(predictions)
    for row in metrics.collect():
        log.info("%s: r2=%s rmse=%s on %s test rows", row["model"], row["r2"], row["rmse"], row["test_rows"])
    comparison = fc.model_comparison(metrics)
    return comparison.join(metrics.select("model", "test_rows"), "model").select(
        "model", "test_rows", "r2", "rmse", "accuracy_pct", "is_best"
    )


def stock_out_forecast(spark: SparkSession, root: str, forest_params: dict | None = None) -> DataFrame:
    """Forecasts each series' next sale for the day after the data ends and flags those its stock won't cover.

    The category is that of the series' last line.  Both models train on all
    leak-free rows.  Without any, forecasts are null.
    """
    run = ForecastRun(spark, root, leak_free=True, split="none", forest_params=forest_params)
    rows = materialize(feat.next_line_features(Tables(spark, root).sales()), "next_lines")
    if run.train.isEmpty():
        rows = rows.withColumns({c: F.lit(None).cast("double") for c in ("predicted_linear", "predicted_forest")})
    else:
        for column, model in (("predicted_linear", MODEL_LINEAR), ("predicted_forest", MODEL_FOREST)):
            rows = fc.add_prediction(run.model(model), rows, column)
    return rows.select(
        *feat.SERIES_KEYS, "category", "forecast_date", "lag_7_units", "lag_14_units", "rolling_7_mean",
        "predicted_linear", "predicted_forest", "current_stock",
        (F.col("predicted_forest") > F.col("current_stock")).alias("stock_out_expected"),
    )


def scenario_outcomes(spark: SparkSession, root: str, run: ForecastRun | None = None) -> DataFrame:
    """Each planner request's forecasts beside the mean units of the lines sold on its day, and their errors."""
    tables = Tables(spark, root)
    forecasts = score_scenarios(spark, root, run=run)
    asked = tables.forecast_scenarios().select("scenario_id", "branch_id", "category", F.col("scenario_date").alias("sale_date"))
    sold = tables.sales().groupBy("branch_id", "category", "sale_date").agg(
        F.count("*").alias("actual_lines"), F.avg("units_sold").alias("actual_units")
    )
    compared = asked.join(sold, ["branch_id", "category", "sale_date"], "left").join(forecasts, "scenario_id")
    return compared.select(
        "scenario_id", F.coalesce("actual_lines", F.lit(0)).cast("long").alias("actual_lines"), "actual_units",
        "predicted_linear", "predicted_forest",
        *((F.col(f"predicted_{m}") - F.col("actual_units")).alias(f"error_{m}") for m in ("linear", "forest")),
    )


def _evaluate(train: DataFrame, test: DataFrame, labels: dict, forest_params: dict | None) -> list:
    models = fc.fit_models(train, labels, forest_params)
    metrics = fc.regression_metrics(fc.predict_test_rows(models, test))
    return metrics.collect()


def chronological_forecast_eval(spark: SparkSession, root: str) -> DataFrame:
    """Leak-free features, time-ordered 80/20 split: both models' held-out metrics."""
    run = ForecastRun(spark, root, leak_free=True, split="chronological")
    metrics = fc.regression_metrics(run.predictions())
    train_rows = run.features.select(F.count_if(~F.col("is_test")).cast("long")).scalar()
    return metrics.select("model", train_rows.alias("train_rows"), "test_rows", "r2", "rmse")


def walk_forward_backtest(spark: SparkSession, root: str, min_train_rows: int = MIN_BACKTEST_TRAIN_ROWS,
                          parallelism: int = 2) -> DataFrame:
    """For each month with enough earlier rows: train on all earlier leak-free rows, score the month.

    Months are evaluated concurrently (each fit is its own distributed job).
    """
    run = ForecastRun(spark, root, leak_free=True, split="random")
    rows = run.features.drop("is_test")
    per_month = (
        rows.groupBy(F.trunc("sale_date", "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("month_start")
        .collect()
    )
    months, before = [], 0
    for r in per_month:
        if before >= min_train_rows:
            months.append(r["month_start"])
        before += r["n"]

    def one(month_start: _dt.date):
        nxt = (month_start.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
        train = rows.where(F.col("sale_date") < F.lit(month_start))
        test = rows.where((F.col("sale_date") >= F.lit(month_start)) & (F.col("sale_date") < F.lit(nxt)))
        metrics = _evaluate(train, test, run.labels, run.forest_params)
        n_train = train.count()
        return [(m["model"], month_start, n_train, m["test_rows"], m["r2"], m["rmse"]) for m in metrics]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = [row for part in pool.map(one, months) for row in part]
    schema = "model string, month_start date, train_rows long, test_rows long, r2 double, rmse double"
    return spark.createDataFrame(results, schema)
