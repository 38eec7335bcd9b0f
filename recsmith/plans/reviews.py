"""Jobs over product review records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.operators import als, dictionary, sampling
from recsmith.session import checkpointed, new_run_folder
from recsmith.sources import sinks
from recsmith.sources.tables import read_table

log = logging.getLogger(__name__)

HOLDOUT_FRACTION = 0.2
HOLDOUT_SEED = 7
TRAIN_FRACTION = 0.8
#: The small grid for trials on review files.
TRIAL_GRID = {"rank": [2, 3, 5], "regParam": [0.01, 0.1, 0.2], "maxIter": [5, 7, 10]}


def read_reviews_json(spark: SparkSession, path: str) -> DataFrame:
    """Reviews delivered as JSON Lines, with the three fields the recommender uses. Other fields aren't parsed."""
    return spark.read.json(path, schema="reviewerID string, asin string, overall double")


def index_review_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Index reviewer, product and review day by descending binary order; drop the text columns.

    The three key columns are never null; hot keys (one product holds a tenth of the
    reviews) are salted over several tasks in the joins.
    """
    reviews = read_table(spark, folder, "reviews").select("overall", "reviewerID", "asin", "reviewTime")
    out = reviews
    for column in ("reviewerID", "asin", "reviewTime"):
        ids = dictionary.alphabetical_ids(reviews, column, f"{column}_num", descending=True, keep_count=True)
        out = dictionary.encode_counted(out, ids, column, f"{column}_num")
    return out.select("overall", "reviewerID_num", "asin_num", "reviewTime_num")


def reviews_to_indexed_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Dense reviewer and product indices (most reviewed first) with the star rating; a random
    fifth of the rows is written as a headerless CSV holdout."""
    reviews = read_table(spark, folder, "reviews").select("reviewerID", "asin", "overall")
    _, with_reviewers = dictionary.encode_by_frequency(reviews, "reviewerID", "reviewer_index")
    _, with_products = dictionary.encode_by_frequency(with_reviewers, "asin", "asin_index")
    indexed = checkpointed(with_products.select("reviewer_index", "asin_index", "overall"))
    holdout = sampling.with_draw(indexed, HOLDOUT_SEED).where(F.col("_draw") < HOLDOUT_FRACTION).drop("_draw")
    path = sinks.write_headerless_csv(holdout, f"{new_run_folder(spark, 'reviews_to_indexed_ratings')}/holdout")
    log.info("review holdout written to %s", path)
    return indexed


def train_review_recommender(spark: SparkSession, path: str, grid: dict | None = None) -> DataFrame:
    """Whole job from review files (JSON Lines) to a saved recommender and its test error, as one row.

    Reviews without stars are left out. The keys get dense ids, a fifth of the rows is set aside as test rows,
    and the candidates of a small grid are compared on two folds of the rest. The best is refitted, saved with
    its dictionaries and scored on the test rows whose reviewer and product it knows.
    """
    run = new_run_folder(spark, "train_review_recommender")
    reviews = checkpointed(read_reviews_json(spark, path).where(F.col("overall").isNotNull() & ~F.isnan("overall")))
    users, items = (dictionary.frequency_ids(reviews, key, "id", keep_count=True).withColumnRenamed(key, "key") for key in ("reviewerID", "asin"))
    marked = checkpointed(sampling.with_bernoulli_side(reviews, TRAIN_FRACTION, HOLDOUT_SEED))
    train, test = (marked.where(F.col("side") == side).drop("side") for side in ("train", "test"))
    sinks.write_headerless_csv(test, f"{run}/test")
    encoded = checkpointed(als.encode_pairs(train, "reviewerID", "asin", users, items, "overall"))
    tuned = als.tune(encoded, grid or TRIAL_GRID)
    rank, reg, max_iter = tuned.best
    errors = spark.createDataFrame(tuned.rows, "rank int, reg_param double, max_iter int, mean_rmse double")
    sinks.write_report(errors, f"{run}/fold_errors")
    als.save_bundle(als.Bundle(tuned.model, users, items), f"{run}/bundle")
    scored = tuned.model.transform(als.encode_pairs(test, "reviewerID", "asin", users, items, "overall"))
    e = F.col("rating").cast("double") - F.col("prediction")
    held = scored.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(e * e)).alias("rmse")).first()
    log.info("review recommender, fold errors of %d candidates and test rows saved in %s", len(tuned.rows), run)
    row = (reviews.count(), users.count(), items.count(), train.count(), test.count(), held["n"], rank, reg, max_iter,
           min(r[3] for r in tuned.rows), held["rmse"])
    return spark.createDataFrame([row], "n_ratings bigint, n_users bigint, n_items bigint, n_train bigint, n_test bigint, n_scored bigint, "
                                        "rank int, reg_param double, max_iter int, cv_rmse double, test_rmse double")
