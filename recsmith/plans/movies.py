"""Jobs over the movie ratings, the catalogue and a saved factor model.

``folder`` holds ``movie_ratings``, ``movies``, ``movie_user_factors`` and
``movie_factors``. Scores are dot products of factor vectors in double precision;
rankings break ties by the smaller id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recsmith.operators import als, factors, ranking
from recsmith.session import checkpointed
from recsmith.sources.tables import read_table

TOP_K = 10
SUBSET_K = 3
#: Movie ids used as the query set of the subset and similarity jobs.
QUERY_MOVIES = list(range(1, 51))


def _ratings(spark, folder):
    return read_table(spark, folder, "movie_ratings")


def _users(spark, folder):
    return read_table(spark, folder, "movie_user_factors")


def _movies_f(spark, folder):
    return read_table(spark, folder, "movie_factors")


def _titles(spark, folder):
    return read_table(spark, folder, "movies").select("movie_id", "title")


def epoch_month(col: str):
    """First day of the UTC month of an epoch in seconds."""
    return F.trunc(F.date_from_unix_date(F.floor(F.col(col) / 86400).cast("int")), "month")


def predict_from_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating row scored by the saved model; rows it cannot score are dropped."""
    scored = factors.score_pairs(_ratings(spark, folder), _users(spark, folder), _movies_f(spark, folder),
                                 "user_id", "movie_id")
    return scored.select("user_id", "movie_id", "rating", "prediction")


def predict_pair(spark: SparkSession, folder: str, user_id: int | None = None, movie_id: int = 1) -> DataFrame:
    """Score of one (user, movie) pair; NaN when either has no factors.

    Without ``user_id`` the smallest user id of the factor table is used.
    """
    users = _users(spark, folder)
    if user_id is None:
        user_id = users.agg(F.min("user_id")).first()[0]
    pair = spark.createDataFrame([(int(user_id), int(movie_id))], "user_id bigint, movie_id bigint")
    return factors.score_pairs(pair, users, _movies_f(spark, folder), "user_id", "movie_id",
                               cold_start="nan").select("user_id", "movie_id", "prediction")


def recommend_all_users(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 movies for every user of the factor model (seen movies not excluded)."""
    return factors.recommend(_users(spark, folder), _movies_f(spark, folder), TOP_K, "user_id", "movie_id")


def recommend_all_items(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 users for every movie of the factor model."""
    return factors.recommend(_movies_f(spark, folder), _users(spark, folder), TOP_K, "movie_id", "user_id")


def recommend_user_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 movies for the users who rated movie 1 (repeats collapse, unknown users vanish)."""
    chosen = _ratings(spark, folder).where(F.col("movie_id") == 1).select("user_id").distinct()
    users = _users(spark, folder).join(chosen, on="user_id", how="left_semi")
    return factors.recommend(users, _movies_f(spark, folder), SUBSET_K, "user_id", "movie_id")


def recommend_item_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 users for movies 1 to 50 (movies without factors give nothing)."""
    movies = _movies_f(spark, folder).where(F.col("movie_id").isin(QUERY_MOVIES))
    return factors.recommend(movies, _users(spark, folder), SUBSET_K, "movie_id", "user_id")


def recommend_titles(spark: SparkSession, folder: str, user_id: int | None = None) -> DataFrame:
    """One user's top 10 movies with titles (null when the catalogue lacks the movie)."""
    users = _users(spark, folder)
    if user_id is None:
        user_id = users.agg(F.min("user_id")).first()[0]
    one = users.where(F.col("user_id") == F.lit(user_id))
    recs = factors.recommend(one, _movies_f(spark, folder), TOP_K, "user_id", "movie_id")
    return recs.join(_titles(spark, folder), on="movie_id", how="left").select("rank", "movie_id", "score", "title")


def factor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, smallest and largest rank and all-zero vectors of each factor table."""
    return factors.factor_summary(_users(spark, folder), "user").unionByName(
        factors.factor_summary(_movies_f(spark, folder), "movie"))


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """For movies 1 to 50, the 10 most similar other movies by factor cosine, with titles."""
    movie_f = _movies_f(spark, folder)
    queries = movie_f.where(F.col("movie_id").isin(QUERY_MOVIES))
    sims = factors.similar_items(queries, movie_f, TOP_K, "movie_id")
    titles = _titles(spark, folder).withColumnRenamed("movie_id", "similar_id")
    return sims.join(titles, on="similar_id", how="left").select("movie_id", "rank", "similar_id", "cosine", "title")


def approx_similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 10 nearest movies by factor cosine for every movie with a non-zero vector.

    Computed exactly with the blocked top-k, which is within any recall allowance.
    """
    movie_f = _movies_f(spark, folder)
    return factors.similar_items(movie_f, movie_f, TOP_K, "movie_id").select("movie_id", "similar_id", "cosine")


def _recs(spark, folder):
    return factors.recommend(_users(spark, folder), _movies_f(spark, folder), TOP_K, "user_id", "movie_id")


def ranked_item_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's top-10 movie ids in rank order."""
    return ranking.ranked_lists(_recs(spark, folder), "user_id", "movie_id", "movie_ids")


def user_item_truth_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Every movie each user rated, sorted, repeats kept, with the list length."""
    return ranking.truth_lists(_ratings(spark, folder), "user_id", "movie_id", "movie_ids").select(
        "user_id", "movie_ids", "n")


def average_precision_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user AP@10 of the top-10 lists against every rated movie (repeats in the denominator)."""
    return ranking.average_precision_at_k(_recs(spark, folder), _ratings(spark, folder), "user_id", "movie_id", TOP_K)


def map_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """MAP of the top-10 lists at cut-offs 10, 500 and 2000 over all users with recommendations."""
    return ranking.map_at_k(_recs(spark, folder), _ratings(spark, folder), "user_id", "movie_id", (10, 500, 2000))


def mean_average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Library-style MAP of the top-10 lists (sums divided by distinct relevant movies)."""
    return ranking.mean_average_precision(_recs(spark, folder), _ratings(spark, folder), "user_id", "movie_id")


def rating_error_from_factors(spark: SparkSession, folder: str) -> DataFrame:
    """MSE, RMSE and MAE of the saved model on every rating it can score."""
    scored = predict_from_factors(spark, folder)
    e = F.col("rating").cast("double") - F.col("prediction")
    return scored.agg(F.count(F.lit(1)).alias("n_pairs"), F.avg(e * e).alias("mse"),
                      F.avg(F.abs(e)).alias("mae")).select("n_pairs", "mse", F.sqrt("mse").alias("rmse"), "mae")


def cold_start_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows the model can score, and counts of rows lacking user factors, movie factors or a catalogue entry."""
    rows = _ratings(spark, folder).select("user_id", "movie_id")
    users = _users(spark, folder).select("user_id", F.lit(True).alias("_u"))
    movies = _movies_f(spark, folder).select("movie_id", F.lit(True).alias("_m"))
    catalog = _titles(spark, folder).select("movie_id", F.lit(True).alias("_c"))
    marked = rows.join(users, "user_id", "left").join(movies, "movie_id", "left").join(catalog, "movie_id", "left")
    return marked.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_u").isNotNull() & F.col("_m").isNotNull()).alias("n_scored"),
        F.count_if(F.col("_u").isNull()).alias("n_no_user"),
        F.count_if(F.col("_m").isNull()).alias("n_no_movie"),
        F.count_if(F.col("_c").isNull()).alias("n_unknown_movie"),
    )


def recommend_unseen_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 titled movies per user among movies the user has not rated."""
    seen = _ratings(spark, folder).select("user_id", "movie_id").distinct()
    recs = factors.recommend(_users(spark, folder), _movies_f(spark, folder), TOP_K, "user_id", "movie_id",
                             exclude=seen)
    return recs.join(_titles(spark, folder), on="movie_id", how="left").select(
        "user_id", "rank", "movie_id", "score", "title")


def recommend_to_new_users(spark: SparkSession, folder: str, reg: float = als.DEFAULT_REG) -> DataFrame:
    """Top 10 unseen movies for users who joined after the factor model was saved, without training again.

    A new user's vector is the one that fits their own ratings best with the saved movie vectors held fixed.
    Users without a rated movie that the model knows get no list.
    """
    new = _ratings(spark, folder).join(_users(spark, folder), "user_id", "left_anti").select(
        "user_id", "movie_id", F.col("rating").cast("double").alias("rating"))
    new = checkpointed(new)
    movie_f = _movies_f(spark, folder).select("movie_id", F.col("features").cast("array<double>").alias("features"))
    rank = movie_f.select(F.max(F.size("features"))).first()[0] or 1
    vectors = checkpointed(als.solved_side(new, movie_f, "user_id", "movie_id", rank, reg))
    recs = factors.recommend(vectors, movie_f, TOP_K, "user_id", "movie_id", exclude=new.select("user_id", "movie_id").distinct())
    return recs.join(_titles(spark, folder), on="movie_id", how="left").select("user_id", "rank", "movie_id", "score", "title")


def top_rated_movies_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's ten best-rated movies (highest rating per movie, ties by id) with titles."""
    best = _ratings(spark, folder).groupBy("user_id", "movie_id").agg(F.max("rating").alias("rating"))
    w = Window.partitionBy("user_id").orderBy(F.col("rating").desc(), F.col("movie_id").asc())
    top = best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= TOP_K)
    return top.join(_titles(spark, folder), on="movie_id", how="left").select(
        "user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "rating", "title")


def movie_popularity_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings, distinct raters and mean rating per movie and UTC month."""
    return _ratings(spark, folder).withColumn("month", epoch_month("ts")).groupBy("movie_id", "month").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
        F.avg(F.col("rating").cast("double")).alias("rating_mean"))


def movie_rating_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form profile: rows, distinct users and movies, time range, mean and rows per rating value."""
    df = _ratings(spark, folder)
    stats = df.agg(
        F.count(F.lit(1)).cast("double").alias("n_rows"),
        F.count_distinct("user_id").cast("double").alias("n_users"),
        F.count_distinct("movie_id").cast("double").alias("n_movies"),
        F.min("ts").cast("double").alias("ts_min"), F.max("ts").cast("double").alias("ts_max"),
        F.avg(F.col("rating").cast("double")).alias("rating_mean"),
    )
    names = ["n_rows", "n_users", "n_movies", "ts_min", "ts_max", "rating_mean"]
    head = stats.select(F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n in names])))
    hist = df.groupBy("rating").agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.concat(F.lit("rating_"), F.format_number(F.col("rating").cast("double"), 1)).alias("metric"), "value")
    return head.unionByName(hist)
