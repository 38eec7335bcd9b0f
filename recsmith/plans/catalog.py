"""Every named job of the package, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from recsmith.plans import approx, backtests, demand, lines, movies, product, recommender, reviews, streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # product ratings: cleaning and reviewer behaviour
    "holdout_except": product.holdout_except,
    "latest_rating_per_pair": product.latest_rating_per_pair,
    "flag_burst_users": product.flag_burst_users,
    "flag_monotone_users": product.flag_monotone_users,
    "remove_flagged_users": product.remove_flagged_users,
    "clean_training_ratings": product.clean_training_ratings,
    "user_time_dispersion": product.user_time_dispersion,
    "user_rating_shares": product.user_rating_shares,
    "user_dominant_share": product.user_dominant_share,
    "reviewer_behaviour_report": product.reviewer_behaviour_report,
    # product ratings: profile, ids and splits
    "rating_histogram": product.rating_histogram,
    "format_rating_times": product.format_rating_times,
    "rating_null_counts": product.rating_null_counts,
    "rating_row_counts": product.rating_row_counts,
    "hash_encode_keys": product.hash_encode_keys,
    "hash_id_collisions": product.hash_id_collisions,
    "user_rating_history": product.user_rating_history,
    "lookup_item_keys": product.lookup_item_keys,
    "item_rating_summary": product.item_rating_summary,
    "distinct_users_items": product.distinct_users_items,
    "product_ratings_profile": product.product_ratings_profile,
    "build_id_dictionaries": product.build_id_dictionaries,
    "encode_product_ratings": product.encode_product_ratings,
    "split_product_ratings": product.split_product_ratings,
    "subsample_ratings": product.subsample_ratings,
    # product recommender
    "tune_product_als": recommender.tune_product_als,
    "product_als_holdout_rmse": recommender.product_als_holdout_rmse,
    "train_product_recommender": recommender.train_product_recommender,
    "serve_product_recommender": recommender.serve_product_recommender,
    "recommend_products": recommender.recommend_products,
    # rating files and reviews
    "ingest_rating_lines": lines.ingest_rating_lines,
    "quarantine_rating_lines": lines.quarantine_rating_lines,
    "rating_line_errors": lines.rating_line_errors,
    "index_review_columns": reviews.index_review_columns,
    "reviews_to_indexed_ratings": reviews.reviews_to_indexed_ratings,
    # hourly demand
    "demand_profile": demand.demand_profile,
    "demand_null_counts": demand.demand_null_counts,
    "demand_numeric_summary": demand.demand_numeric_summary,
    "demand_category_counts": demand.demand_category_counts,
    "mean_demand_by_month": demand.mean_demand_by_month,
    "mean_demand_by_hour": demand.mean_demand_by_hour,
    "demand_correlation_matrix": demand.demand_correlation_matrix,
    "demand_target_correlation": demand.demand_target_correlation,
    "season_contingency_table": demand.season_contingency_table,
    "demand_attribute_report": demand.demand_attribute_report,
    "demand_feature_vectors": demand.demand_feature_vectors,
    "one_hot_demand_features": demand.one_hot_demand_features,
    "split_demand_observations": demand.split_demand_observations,
    "hour_mean_baseline_metrics": demand.hour_mean_baseline_metrics,
    "fit_demand_linear": demand.fit_demand_linear,
    "fit_demand_gbt": demand.fit_demand_gbt,
    "fit_demand_forest": demand.fit_demand_forest,
    "fit_demand_tree": demand.fit_demand_tree,
    "cross_validate_demand": demand.cross_validate_demand,
    "best_demand_params": demand.best_demand_params,
    "train_demand_regressors": demand.train_demand_regressors,
    "evaluate_demand_models": demand.evaluate_demand_models,
    "promote_best_demand_model": demand.promote_best_demand_model,
    # movies and the saved factor model
    "predict_from_factors": movies.predict_from_factors,
    "predict_pair": movies.predict_pair,
    "recommend_all_users": movies.recommend_all_users,
    "recommend_all_items": movies.recommend_all_items,
    "recommend_user_subset": movies.recommend_user_subset,
    "recommend_item_subset": movies.recommend_item_subset,
    "recommend_titles": movies.recommend_titles,
    "factor_summary": movies.factor_summary,
    "similar_movies": movies.similar_movies,
    "ranked_item_lists": movies.ranked_item_lists,
    "user_item_truth_lists": movies.user_item_truth_lists,
    "average_precision_at_k": movies.average_precision_at_k,
    "map_at_k": movies.map_at_k,
    "mean_average_precision": movies.mean_average_precision,
    "rating_error_from_factors": movies.rating_error_from_factors,
    "cold_start_coverage": movies.cold_start_coverage,
    "recommend_unseen_titles": movies.recommend_unseen_titles,
    "top_rated_movies_per_user": movies.top_rated_movies_per_user,
    "movie_popularity_by_month": movies.movie_popularity_by_month,
    "movie_rating_profile": movies.movie_rating_profile,
    "encode_movie_ids": recommender.encode_movie_ids,
    "fit_movie_als": recommender.fit_movie_als,
    "fit_movie_als_nonnegative": recommender.fit_movie_als_nonnegative,
    "refresh_movie_factors": recommender.refresh_movie_factors,
    "recommend_to_new_users": movies.recommend_to_new_users,
    # deliveries, backtests and trials
    "merge_delivered_ratings": lines.merge_delivered_ratings,
    "backtest_movie_recommender": backtests.backtest_movie_recommender,
    "backtest_demand_forecast": backtests.backtest_demand_forecast,
    "forecast_next_week_demand": demand.forecast_next_week_demand,
    "compare_cleaning_strategies": recommender.compare_cleaning_strategies,
    # these two take the path of delivered files (JSON Lines, CSV with a header) instead of a folder of tables
    "train_review_recommender": reviews.train_review_recommender,
    "trial_demand_regressors": demand.trial_demand_regressors,
    # streaming
    "stream_ingest_rating_lines": streams.stream_ingest_rating_lines,
    "stream_latest_rating_upsert": streams.stream_latest_rating_upsert,
    "stream_burst_user_alerts": streams.stream_burst_user_alerts,
    "stream_rating_histogram": streams.stream_rating_histogram,
    "stream_hourly_demand_totals": streams.stream_hourly_demand_totals,
    # approximate statistics
    "approx_distinct_users_items": approx.approx_distinct_users_items,
    "approx_user_activity_quantiles": approx.approx_user_activity_quantiles,
    "approx_demand_quantiles": approx.approx_demand_quantiles,
    "approx_top_products": approx.approx_top_products,
    "approx_similar_movies": movies.approx_similar_movies,
}
