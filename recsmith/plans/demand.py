"""Jobs over the hourly demand table: profiling, attribute analysis, features and regressors.

``folder`` holds ``hourly_demand.parquet``. Profiling and analysis read all rows as
delivered, re-sent copies included. Model jobs split the rows 70/30 with seed 123,
fit Spark ML pipelines (feature assembler + regressor) and save them whole.
"""

from __future__ import annotations

import datetime
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from recsmith.operators import features as feat
from recsmith.operators import metrics, profile, regression, sampling
from recsmith.session import checkpointed, new_run_folder
from recsmith.sources import sinks, text
from recsmith.sources.tables import read_table

log = logging.getLogger(__name__)

#: Numeric columns summarised by the profile.
SUMMARY_COLUMNS = ["instant", "casual", "registered", "cnt", "temp", "atemp", "hum", "windspeed", "hr"]
#: Categorical columns counted by the profile.
CATEGORY_COLUMNS = ["season", "yr", "mnth", "hr", "weekday", "weathersit", "holiday", "workingday"]
#: Continuous attributes of the correlation matrix (with the label).
CONTINUOUS_COLUMNS = ["temp", "atemp", "hum", "windspeed", "cnt"]
#: Integer-coded attributes correlated with the label.
CODED_COLUMNS = ["season", "holiday", "weekday", "workingday", "weathersit"]
#: Columns of the contingency table against season.
CONTINGENCY_COLUMNS = ["holiday", "weekday", "workingday", "weathersit"]
#: Order of the columns kept by the 70/30 split, also the column order of the written test part.
SPLIT_COLUMNS = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit", "temp", "hum", "cnt"]
SPLIT_SEED = 123
TRAIN_FRACTION = 0.7

SPLIT_SCHEMA = StructType(
    [StructField(c, DoubleType() if c in ("temp", "hum") else IntegerType(), True) for c in SPLIT_COLUMNS]
)


def demand(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hourly_demand")


# ---------------------------------------------------------------- profiling


def demand_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each column of the demand table with its type and null count."""
    return profile.null_counts(demand(spark, folder))


def demand_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of the numeric columns, in one pass."""
    return profile.numeric_summary(demand(spark, folder), SUMMARY_COLUMNS)


def demand_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rows per value of each categorical attribute (null included)."""
    return profile.category_counts(demand(spark, folder), CATEGORY_COLUMNS)


def _profile_sections(df: DataFrame) -> dict[str, DataFrame]:
    nulls = profile.null_counts(df).select(
        F.lit("nulls").alias("section"), "column_name", F.lit("").alias("value_label"),
        F.col("n_null").cast("double").alias("value"))
    summary = profile.numeric_summary(df, SUMMARY_COLUMNS).select(
        F.lit("summary").alias("section"), "column_name",
        F.inline(F.array(*[F.struct(F.lit(m).alias("value_label"), F.col(m).cast("double").alias("value"))
                           for m in ("n", "mean", "stddev", "min", "max")])))
    summary = summary.withColumn("value_label", F.when(F.col("value_label") == "n", "count").otherwise(F.col("value_label")))
    cats = profile.category_counts(df, CATEGORY_COLUMNS).select(
        F.lit("categories").alias("section"), "column_name",
        F.coalesce(F.col("value").cast("string"), F.lit("null")).alias("value_label"),
        F.col("n_rows").cast("double").alias("value"))
    return {"nulls": nulls, "summary": summary, "categories": cats}


def demand_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts, numeric summaries and category counts as one long report; each section exported."""
    sections = _profile_sections(demand(spark, folder))
    run = new_run_folder(spark, "demand_profile")
    saved = []
    for name, part in sections.items():
        part = checkpointed(part)
        sinks.write_report(part, f"{run}/{name}")
        saved.append(part)
    log.info("demand profile sections written to %s", run)
    return sampling.union_all(saved)


def _mean_by(spark: SparkSession, folder: str, key: str, job: str) -> DataFrame:
    result = checkpointed(profile.mean_by(demand(spark, folder), key, "cnt", "mean_cnt").select(key, "mean_cnt", "n_rows"))
    path = sinks.write_report(result, f"{new_run_folder(spark, job)}/report")
    log.info("%s written to %s", job, path)
    return result


def mean_demand_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Mean hourly rentals and row count per month; exported with a header."""
    return _mean_by(spark, folder, "mnth", "mean_demand_by_month")


def mean_demand_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rentals and row count per hour of day; exported with a header."""
    return _mean_by(spark, folder, "hr", "mean_demand_by_hour")


def demand_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson matrix of temperature, felt temperature, humidity, wind and count (25 rows)."""
    return profile.correlation_matrix(demand(spark, folder), CONTINUOUS_COLUMNS)


def demand_target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of each integer-coded calendar and weather attribute with the count."""
    return profile.target_correlation(demand(spark, folder), CODED_COLUMNS, "cnt")


def season_contingency(df: DataFrame) -> DataFrame:
    return profile.contingency_table(df, "season", CONTINGENCY_COLUMNS)


def season_contingency_table(spark: SparkSession, folder: str) -> DataFrame:
    """Season against each observed (holiday, weekday, workingday, weathersit); exported."""
    table = checkpointed(season_contingency(demand(spark, folder)))
    path = sinks.write_report(table, f"{new_run_folder(spark, 'season_contingency_table')}/report")
    log.info("contingency table written to %s", path)
    return table


def demand_attribute_report(spark: SparkSession, folder: str) -> DataFrame:
    """Target correlations, correlation matrix and monthly/hourly means as one long table.

    Every part and the season contingency table are exported as separate reports.
    """
    df = demand(spark, folder)
    parts = {
        "target_r": profile.target_correlation(df, CODED_COLUMNS, "cnt").select(
            F.lit("target_r").alias("kind"), "attribute", F.col("r").alias("value")),
        "matrix_r": profile.correlation_matrix(df, CONTINUOUS_COLUMNS).select(
            F.lit("matrix_r").alias("kind"), F.concat_ws("|", "col_a", "col_b").alias("attribute"),
            F.col("r").alias("value")),
        "month_mean": profile.mean_by(df, "mnth", "cnt", "value").select(
            F.lit("month_mean").alias("kind"), F.col("mnth").cast("string").alias("attribute"), "value"),
        "hour_mean": profile.mean_by(df, "hr", "cnt", "value").select(
            F.lit("hour_mean").alias("kind"), F.col("hr").cast("string").alias("attribute"), "value"),
    }
    run = new_run_folder(spark, "demand_attribute_report")
    saved = []
    for name, part in parts.items():
        part = checkpointed(part)
        sinks.write_report(part, f"{run}/{name}")
        saved.append(part)
    sinks.write_report(season_contingency(df), f"{run}/season_contingency")
    log.info("attribute reports written to %s", run)
    return sampling.union_all(saved)


# ---------------------------------------------------------------- features


def demand_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Record id, the ten features as doubles in model order, and the count as label.

    Rows with a null feature are written aside and their number is logged.
    """
    df = demand(spark, folder)
    aside = feat.incomplete_feature_rows(df)
    path = f"{new_run_folder(spark, 'demand_feature_vectors')}/incomplete_rows"
    aside.write.mode("overwrite").parquet(path)
    log.info("%d rows with a null feature set aside in %s", spark.read.parquet(path).count(), path)
    return feat.assemble_features(df)


def one_hot_demand_features(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot vectors (last category dropped) of the six categorical codes."""
    return feat.one_hot(demand(spark, folder))


def split_rows(df: DataFrame, fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED) -> DataFrame:
    """Each row independently 'train' with probability ``fraction``, else 'test'; materialised once."""
    return checkpointed(sampling.with_bernoulli_side(df, fraction, seed))


def split_demand_observations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Unused columns dropped, rows split 70/30; the test part is written as headerless CSV."""
    kept = feat.drop_columns(demand(spark, folder)).select(*SPLIT_COLUMNS)
    marked = split_rows(kept)
    path = out or f"{new_run_folder(spark, 'split_demand_observations')}/test"
    sinks.write_headerless_csv(marked.where(F.col("side") == "test").select(*SPLIT_COLUMNS), path)
    log.info("test part written to %s", path)
    return marked.select("side", *SPLIT_COLUMNS)


def read_test_part(spark: SparkSession, path: str) -> DataFrame:
    """Read the written test part back by position."""
    return spark.read.csv(path, schema=SPLIT_SCHEMA, header=False)


# ---------------------------------------------------------------- models


def hour_mean_baseline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Error of predicting each row's count by the mean count of its hour of day."""
    df = demand(spark, folder).select("hr", "cnt")
    means = df.groupBy("hr").agg(F.avg(F.col("cnt").cast("double")).alias("prediction"))
    # One row per hour value, so the mean table is tiny and joins by broadcast.
    scored = df.join(F.broadcast(means), on="hr", how="left")
    return metrics.regression_metrics(scored, label="cnt").select("n_rows", "rmse", "mse", "mae", "r2")


def _model_rows(spark: SparkSession, folder: str) -> DataFrame:
    df = demand(spark, folder)
    return split_rows(df.where(feat.has_all(feat.DEMAND_FEATURES)))


def _fit_and_save(spark: SparkSession, folder: str, family: str, job: str):
    marked = _model_rows(spark, folder)
    train = marked.where(F.col("side") == "train")
    test = marked.where(F.col("side") == "test")
    model = regression.fit(train, family, **regression.BEST_PARAMS[family])
    path = f"{new_run_folder(spark, job)}/model"
    model.write().save(path)
    log.info("%s model saved to %s", family, path)
    return model, train, test


def fit_demand_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic-net linear regression (regParam 0.13, elasticNetParam 0.808): coefficients."""
    model, _, _ = _fit_and_save(spark, folder, "linear", "fit_demand_linear")
    return spark.createDataFrame(regression.linear_terms(model), "term string, coefficient double")


def _scored_test(spark: SparkSession, folder: str, family: str, job: str) -> DataFrame:
    model, _, test = _fit_and_save(spark, folder, family, job)
    return model.transform(test).select("instant", "cnt", F.col("prediction").cast("double"))


def fit_demand_gbt(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-boosted trees (maxDepth 7, maxIter 20): held-out predictions."""
    return _scored_test(spark, folder, "gbt", "fit_demand_gbt")


def fit_demand_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest (maxDepth 13, numTrees 15): held-out predictions."""
    return _scored_test(spark, folder, "forest", "fit_demand_forest")


def fit_demand_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Single regression tree (maxDepth 12, maxBins 32): held-out predictions."""
    return _scored_test(spark, folder, "tree", "fit_demand_tree")


def tune_all(train: DataFrame, grids: dict | None = None) -> list[regression.TuningResult]:
    """Cross-validate the four families; their searches run at the same time from four threads.

    ``grids`` gives a grid and a number of folds for each family.
    """
    grids = grids or regression.GRIDS
    train = train.select(*feat.DEMAND_FEATURES, feat.DEMAND_LABEL).persist()
    try:
        with ThreadPoolExecutor(max_workers=len(regression.FAMILIES)) as pool:
            return list(pool.map(lambda family: regression.cross_validate(train, family, *grids[family]), regression.FAMILIES))
    finally:
        train.unpersist()


def _candidates(spark: SparkSession, results: list[regression.TuningResult]) -> DataFrame:
    rows = [(r.family, p, m) for r in results for p, m in r.candidates]
    return spark.createDataFrame(rows, "family string, params string, mean_rmse double")


def cross_validate_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fold RMSE of all 63 candidates of the four regressor grids."""
    train = _model_rows(spark, folder).where(F.col("side") == "train")
    return _candidates(spark, tune_all(train))


def best_of(candidates: DataFrame) -> DataFrame:
    """Lowest mean RMSE per family (ties by params text)."""
    best = F.min_by(F.struct("params", "mean_rmse"), F.struct("mean_rmse", "params"))
    return candidates.groupBy("family").agg(best.alias("b")).select("family", "b.params", "b.mean_rmse")


def best_demand_params(spark: SparkSession, folder: str) -> DataFrame:
    """Winning parameters and mean fold RMSE of each family."""
    return best_of(cross_validate_demand(spark, folder))


def train_demand_regressors(spark: SparkSession, folder: str) -> DataFrame:
    """Whole training job: profile, drop, split 70/30, write the test part, tune, save winners.

    Returns one row per family with the winning parameters, mean fold RMSE and model path.
    """
    run = new_run_folder(spark, "train_demand_regressors")
    df = demand(spark, folder)
    for name, part in _profile_sections(df).items():
        sinks.write_report(part, f"{run}/profile/{name}")
    marked = split_rows(feat.drop_columns(df).select(*SPLIT_COLUMNS))
    sinks.write_headerless_csv(marked.where(F.col("side") == "test").select(*SPLIT_COLUMNS), f"{run}/test")
    train = marked.where((F.col("side") == "train") & feat.has_all(feat.DEMAND_FEATURES))
    rows = []
    for result in tune_all(train):
        path = f"{run}/models/{result.family}"
        result.best_model.write().save(path)
        best_text, best_rmse = min(result.candidates, key=lambda c: c[1])
        rows.append((result.family, best_text, best_rmse, path))
    log.info("demand models saved under %s", run)
    return spark.createDataFrame(rows, "family string, params string, mean_rmse double, model_path string")


def save_family_models(spark: SparkSession, folder: str, run: str) -> tuple[str, dict[str, str]]:
    """Split, write the test part and save one model per family fitted with its best parameters."""
    kept = feat.drop_columns(demand(spark, folder)).select(*SPLIT_COLUMNS)
    marked = split_rows(kept)
    test_path = f"{run}/test"
    sinks.write_headerless_csv(marked.where(F.col("side") == "test").select(*SPLIT_COLUMNS), test_path)
    train = marked.where((F.col("side") == "train") & feat.has_all(feat.DEMAND_FEATURES)).persist()

    def fit_and_save(family: str) -> tuple[str, str]:
        path = f"{run}/models/{family}"
        regression.fit(train, family, **regression.BEST_PARAMS[family]).write().save(path)
        return family, path

    try:
        with ThreadPoolExecutor(max_workers=len(regression.FAMILIES)) as pool:
            paths = dict(pool.map(fit_and_save, regression.FAMILIES))
    finally:
        train.unpersist()
    return test_path, paths


def evaluate_saved_models(spark: SparkSession, test_path: str, model_paths: dict[str, str]) -> DataFrame:
    """Reload the test part by position and every saved model; held-out metrics per family."""
    test = read_test_part(spark, test_path).where(feat.has_all(feat.DEMAND_FEATURES))
    scored = [
        PipelineModel.load(path).transform(test).select(F.lit(family).alias("family"), "cnt", "prediction")
        for family, path in model_paths.items()
    ]
    return metrics.regression_metrics(sampling.union_all(scored), label="cnt", by=("family",))


def evaluate_demand_models(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out RMSE, MSE, MAE and R² of the four saved family models, side by side."""
    run = new_run_folder(spark, "evaluate_demand_models")
    test_path, paths = save_family_models(spark, folder, run)
    return evaluate_saved_models(spark, test_path, paths).select("family", "n_rows", "rmse", "mse", "mae", "r2")


def promote_best_demand_model(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the family with the lowest held-out RMSE: save it whole, reload it, evaluate again."""
    run = new_run_folder(spark, "promote_best_demand_model")
    test_path, paths = save_family_models(spark, folder, run)
    compared = evaluate_saved_models(spark, test_path, paths).collect()  # one row per family
    best = min(compared, key=lambda r: (r["rmse"], r["family"]))
    promoted = f"{run}/promoted"
    PipelineModel.load(paths[best["family"]]).write().save(promoted)
    again = evaluate_saved_models(spark, test_path, {best["family"]: promoted}).collect()[0]
    return spark.createDataFrame([(best["family"], float(best["rmse"]), float(again["rmse"]))],
                                 "family string, rmse_before double, rmse_after double")


def trial_demand_regressors(spark: SparkSession, path: str, grids: dict | None = None) -> DataFrame:
    """Quick trial of the four regressor families on a delivered CSV with a header row.

    Columns are found by name and their null counts reported. Complete rows are split 70/30, each family is tuned
    over a small grid and refitted, and its error on the test rows is returned beside that of its folds.
    """
    df = text.read_csv_inferred(spark, path)
    report = sinks.write_report(profile.null_counts(df), f"{new_run_folder(spark, 'trial_demand_regressors')}/nulls")
    log.info("null counts of the columns read written to %s", report)
    marked = split_rows(df.where(feat.has_all(feat.DEMAND_FEATURES)))
    train, test = (marked.where(F.col("side") == side) for side in ("train", "test"))
    tuned = tune_all(train, grids or regression.TRIAL_GRIDS)
    scored = [r.best_model.transform(test).select(F.lit(r.family).alias("family"), feat.DEMAND_LABEL, "prediction") for r in tuned]
    errors = {r["family"]: r for r in metrics.regression_metrics(sampling.union_all(scored), feat.DEMAND_LABEL, by=("family",)).collect()}
    n_train, n_test, rows = train.count(), test.count(), []
    for result in tuned:
        params, cv_rmse = min(result.candidates, key=lambda c: c[1])
        held = errors.get(result.family, {"rmse": None, "mae": None, "r2": None})
        rows.append((result.family, params, cv_rmse, n_train, n_test, held["rmse"], held["mae"], held["r2"]))
    return spark.createDataFrame(rows, "family string, params string, cv_rmse double, n_train bigint, n_test bigint, rmse double, mae double, r2 double")


def calendar_features(day: str = "dteday"):
    """The features that follow from a day, by name. Holidays aren't known ahead, so there are none."""
    weekday = F.dayofweek(day) - 1
    return {"season": F.quarter(day), "yr": F.year(day) - 2021, "mnth": F.month(day), "holiday": F.lit(0), "weekday": weekday,
            "workingday": weekday.between(1, 5).cast("int")}


def forecast_week(rows: DataFrame, start) -> DataFrame:
    """Expected count for each hour of the seven days from ``start``, learned from ``rows``.

    The weather is assumed to be the mean of the learned rows of the same month, or of all if there are none.
    """
    weather = ["temp", "hum", "weathersit"]
    means = rows.groupBy("mnth").agg(*[F.avg(c).alias(c) for c in weather])  # twelve rows at most
    overall = rows.agg(*[F.avg(c).alias(c) for c in weather]).first()
    hours = rows.sparkSession.range(7 * 24).select(
        F.date_add(F.lit(start), F.expr("cast(id div 24 as int)")).alias("dteday"), (F.col("id") % 24).cast("int").alias("hr"))
    asked = hours.withColumns(calendar_features()).join(F.broadcast(means), "mnth", "left")
    asked = asked.withColumns({c: F.coalesce(F.col(c), F.lit(overall[c])) for c in weather})
    model = regression.fit(rows, "gbt", **regression.BEST_PARAMS["gbt"])
    return model.transform(asked).select("dteday", "hr", *weather, F.col("prediction").alias("forecast"))


def forecast_next_week_demand(spark: SparkSession, folder: str) -> DataFrame:
    """How many rentals must a zone expect in each hour of the coming week?

    The last known week is forecast first, from earlier records only, which shows how far the forecast can be
    trusted; its error is reported. ``actual`` is the mean count of the zones in that hour.
    """
    usable = feat.has_all(feat.DEMAND_FEATURES) & ~F.isnan("temp") & ~F.isnan("hum")
    rows = checkpointed(demand(spark, folder).where(usable).select("dteday", *feat.DEMAND_FEATURES, feat.DEMAND_LABEL))
    actual = rows.groupBy("dteday", "hr").agg(F.avg("cnt").alias("actual"))
    last = rows.agg(F.max("dteday")).first()[0]
    out = "phase string, dteday date, hr int, temp double, hum double, weathersit double, forecast double, actual double"
    if last is None:
        return spark.createDataFrame([], out)
    day = datetime.timedelta(days=1)
    earlier = rows.where(F.col("dteday") < F.lit(last - 6 * day))
    weeks = [forecast_week(rows, last + day).withColumn("phase", F.lit("next"))]
    if earlier.head(1):
        week = checkpointed(forecast_week(earlier, last - 6 * day).withColumn("phase", F.lit("check")))
        errors = metrics.regression_metrics(rows.join(week.select("dteday", "hr", "forecast"), ["dteday", "hr"]), "cnt", "forecast")
        path = sinks.write_report(errors, f"{new_run_folder(spark, 'forecast_next_week_demand')}/checked_week")
        log.info("error of the checked week written to %s: %s", path, errors.first())
        weeks.append(week)
    return sampling.union_all(weeks).join(actual, ["dteday", "hr"], "left").select(
        "phase", "dteday", "hr", "temp", "hum", "weathersit", "forecast", "actual")
