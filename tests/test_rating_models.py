"""Tests for splits, the factor model and its jobs, using NumPy references and held-out ratings."""

import math

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from tallymill.functions.vectors import MAX_UNROLLED_LENGTH, dot
from tallymill.jobs import recommender, refresh, training_curve
from tallymill.models.als import (
    FactorSettings,
    fit_factors,
    fit_matrix,
    run_iteration,
    grid_search,
    init_movie_factors,
)
from tallymill.models.bias import fit_biases
from tallymill.models.factors import FactorModel
from tallymill.models.matching import find_top_matches
from tallymill.models.matrix import MOVIE_MEMORY, RatingMatrix
from tallymill.operators.evaluation import evaluate_by_activity, evaluate_predictions
from tallymill.operators.ratings import USER_MOVIE_KEYS, filter_valid_ratings
from tallymill.operators.splits import keyed_split, random_split
from tallymill.plans import recommendations
from tallymill.plans.files import CHECKED_RATING_LINES_SQL
from tallymill.plans.ratings import VALID_RATINGS_SQL
from tallymill.schemas import MOVIES, RATINGS
from tallymill.sources.csv import write_csv
from tallymill.sources.tables import load_table, table_path
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.crashes import crash_before_commit

FAST_SETTINGS = FactorSettings(n_factors=3, penalty=0.05, n_iterations=2)


@pytest.fixture(scope="module")
def odd_ratings(spark, odd_dir):
    return load_table(spark, odd_dir, "ratings")


@pytest.fixture(scope="module")
def odd_model(odd_ratings):
    return fit_factors(odd_ratings, FAST_SETTINGS)


def collect_factor_vectors(factors_df):
    return {row.entity_id: np.array(row.factors) for row in factors_df.collect()}


def refit_reference_factors(rows, key, fixed_key, fixed_factors, penalty):
    """Solve a ridge regression for each user or movie, holding the other side's factors fixed."""
    fitted = {}
    for entity_id in {row[key] for row in rows}:
        entity_rows = [row for row in rows if row[key] == entity_id]
        design = np.array([fixed_factors[row[fixed_key]] for row in entity_rows])
        ridge = penalty * len(entity_rows) * np.eye(design.shape[1])
        rhs = design.T @ [row.rating for row in entity_rows]
        fitted[entity_id] = np.linalg.solve(design.T @ design + ridge, rhs)
    return fitted


def vectors_to_rows(vectors):
    return [(key, vector.tolist()) for key, vector in vectors.items()]


def assert_same_vectors(factors_df, expected):
    assert_same_rows(
        factors_df.select("entity_id", "factors"), vectors_to_rows(expected)
    )


def brute_force_top_k(queries, items, excluded, k):
    """Score all non-excluded pairs and yield each query's top k as (query, rank, item, score)."""
    for query, vector in queries.items():
        scores = {
            key: float(vector @ items[key])
            for key in items
            if (query, key) not in excluded
        }
        ranked = sorted(scores, key=lambda key: (-round(scores[key], 12), key))
        yield from (
            (query, rank, key, scores[key]) for rank, key in enumerate(ranked[:k], 1)
        )


def test_random_split_preserves_rows_and_is_reproducible(odd_ratings):
    split = random_split(odd_ratings)
    assert_same_rows(split.train.union(split.test), odd_ratings)
    assert_same_rows(random_split(odd_ratings).rows, split.rows)
    n_train, n_test = split.sizes().first()
    assert (n_train, n_test) == (split.train.count(), split.test.count())
    assert n_test == pytest.approx(
        (n_train + n_test) / 5, abs=2 * math.sqrt(n_train + n_test)
    )


def test_ratings_random_split_is_proportional_per_rating_value(
    spark, odd_dir, odd_ratings
):
    split_df = recommendations.ratings_random_split(spark, odd_dir)
    assert_same_rows(split_df.drop("split_name"), odd_ratings)
    sizes = split_df.groupBy("rating").agg(
        F.count("*"), F.count_if(F.col("split_name") == "test")
    )
    for _, n_rows, n_test in sizes.collect():
        assert n_test == pytest.approx(n_rows / 5, abs=2 * math.sqrt(n_rows))


def test_random_split_samples_duplicates_independently(spark):
    duplicates = spark.range(10_000).select(F.lit(1).alias("x"))
    assert random_split(duplicates, (3, 1), seed=5).test.count() == pytest.approx(
        2500, abs=200
    )


@pytest.mark.parametrize(
    "bad_call",
    [
        lambda df: random_split(df, (0, 0)),
        lambda df: keyed_split(df, USER_MOVIE_KEYS, test_tenths=11),
        lambda df: fit_biases(df, n_iterations=0),
        lambda df: grid_search(df, df, []),
        lambda df: fit_factors(df, FactorSettings(penalty=0)),
    ],
)
def test_invalid_settings_are_rejected(odd_ratings, bad_call):
    with pytest.raises(ValueError):
        bad_call(odd_ratings)


def test_duplicate_ratings_and_predictions_do_not_fan_out(spark):
    rating_rows = [(1, 1, 1.0), (1, 1, 1.0), (1, 2, 4.0), (9, 9, 3.0)]
    prediction_rows = [(1, 1, 4.0), (1, 1, 4.0), (1, 2, 4.0)]
    test = spark.createDataFrame(rating_rows, [*USER_MOVIE_KEYS, "rating"])
    predictions = spark.createDataFrame(
        prediction_rows, [*USER_MOVIE_KEYS, "prediction"]
    )
    assert evaluate_predictions(test, predictions).first().asDict() == {
        "n_test": 4,
        "n_scored": 3,
        "n_false_pos": 2,
        "false_pos_rate": 0.5,
        "mae": 2.0,
    }


@pytest.mark.usefixtures("as_if_large")
def test_biases_match_sql_when_movies_exceed_broadcast_limit(odd_dir, odd_ratings):
    biases = fit_biases(odd_ratings, movie_memory=0)
    assert_matches_sql(biases, recommendations.RATING_BIASES_SQL, odd_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("movie_memory", [MOVIE_MEMORY, 0], ids=["broadcast", "blocks"])
def test_fit_matches_reference_als(odd_ratings, monkeypatch, movie_memory):
    monkeypatch.setattr("tallymill.models.matrix.MOST_RATINGS_PER_TASK", 300)
    monkeypatch.setattr("tallymill.models.matrix.PAIRS_PER_PIECE", 12)
    with RatingMatrix(odd_ratings, movie_memory) as matrix:
        movies = collect_factor_vectors(init_movie_factors(matrix, FAST_SETTINGS))
        model = fit_matrix(matrix, FAST_SETTINGS)
    rows = filter_valid_ratings(odd_ratings).collect()
    for _ in range(FAST_SETTINGS.n_iterations):
        users = refit_reference_factors(
            rows, "user_id", "movie_id", movies, FAST_SETTINGS.penalty
        )
        movies = refit_reference_factors(
            rows, "movie_id", "user_id", users, FAST_SETTINGS.penalty
        )
    assert_same_vectors(model.users, users)
    assert_same_vectors(model.movies, movies)
    for factors_df, key in [(model.users, "user_id"), (model.movies, "movie_id")]:
        counts = filter_valid_ratings(odd_ratings).groupBy(key).count()
        assert_same_rows(factors_df.select("entity_id", "n_ratings"), counts)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("limit", ["PAIRS_PER_BUNDLE", "USERS_PER_BUNDLE"])
def test_rating_bundles_are_size_limited_and_built_once(
    odd_ratings, odd_model, monkeypatch, limit
):
    monkeypatch.setattr(f"tallymill.models.kernels.{limit}", 3)
    with RatingMatrix(odd_ratings) as matrix:
        assert matrix.bundles().count() > 3 * matrix.n_tasks
        monkeypatch.setattr("tallymill.models.kernels._arranged", None)
        model = fit_matrix(matrix, FAST_SETTINGS)
    assert_same_vectors(model.users, collect_factor_vectors(odd_model.users))
    assert_same_vectors(model.movies, collect_factor_vectors(odd_model.movies))


def test_fit_is_exact_with_hot_user_and_high_cardinality_ratings(spark, monkeypatch):
    monkeypatch.setattr("tallymill.models.matrix.MOST_RATINGS_PER_TASK", 1000)
    monkeypatch.setattr("tallymill.models.matrix.PAIRS_PER_PIECE", 100)
    ratings = spark.range(2000).selectExpr(
        "if(id < 1000, 7, xxhash64(id % 600)) AS user_id",
        "id % 256 AS movie_id",
        "id / 400D AS rating",
    )
    with RatingMatrix(ratings) as matrix:
        initial_factors = init_movie_factors(matrix, FAST_SETTINGS)
        model = run_iteration(matrix, initial_factors, FAST_SETTINGS)
        rows = ratings.collect()
        users = refit_reference_factors(
            rows,
            "user_id",
            "movie_id",
            collect_factor_vectors(initial_factors),
            FAST_SETTINGS.penalty,
        )
        assert_same_vectors(model.users, users)
        assert_same_vectors(
            model.movies,
            refit_reference_factors(
                rows, "movie_id", "user_id", users, FAST_SETTINGS.penalty
            ),
        )


def test_fit_is_unchanged_after_cache_eviction(spark, odd_ratings, odd_model):
    with RatingMatrix(odd_ratings) as matrix:
        model = run_iteration(
            matrix, init_movie_factors(matrix, FAST_SETTINGS), FAST_SETTINGS
        )
        cached_rdds = list(spark.sparkContext._jsc.getPersistentRDDs().values())
        assert cached_rdds
        for rdd in cached_rdds:
            rdd.unpersist(True)
        model = run_iteration(matrix, model.movies, FAST_SETTINGS)
        assert_same_vectors(model.movies, collect_factor_vectors(odd_model.movies))


def test_iteration_fails_on_missing_movie_vector(odd_ratings, odd_model):
    with RatingMatrix(odd_ratings) as matrix, pytest.raises(
        Exception, match="no vector"
    ):
        run_iteration(
            matrix, odd_model.movies.where("entity_id <> 1"), FAST_SETTINGS
        ).movies.collect()


@pytest.mark.usefixtures("as_if_large")
def test_new_users_are_fitted_against_saved_movie_factors(spark, odd_model, tmp_path):
    eligible = [(901, 1, 5.0), (901, 1, 4.0), (901, 2, 1.0), (2**62, 3, 2.0)]
    ignored = [
        (4169, 1, 1.0),
        (901, 777, 1.0),
        (902, 777, 1.0),
        (903, 1, math.nan),
        (None, 1, 1.0),
    ]
    schema = RATINGS.only(*USER_MOVIE_KEYS, "rating").schema
    model_path = str(tmp_path / "model")
    ratings_path = str(tmp_path / "new.parquet")
    spark.createDataFrame(eligible + ignored, schema).write.parquet(ratings_path)
    odd_model.save(model_path)
    recommender.add_users(spark, model_path, ratings_path)

    movies = collect_factor_vectors(odd_model.movies)
    rows = spark.createDataFrame(eligible, schema).collect()
    users = collect_factor_vectors(odd_model.users) | refit_reference_factors(
        rows, "user_id", "movie_id", movies, FAST_SETTINGS.penalty
    )
    updated_model = FactorModel.load(spark, model_path)
    assert_same_vectors(updated_model.users, users)
    assert_same_vectors(updated_model.movies, movies)


def test_every_new_user_with_a_known_movie_gets_a_vector(spark, odd_dir):
    sql = f"""
        WITH train AS ({VALID_RATINGS_SQL})
        SELECT user_id, count(*) AS n_ratings, 20 AS factors FROM ({CHECKED_RATING_LINES_SQL})
        ANTI JOIN train USING (user_id) WHERE movie_id IN (SELECT movie_id FROM train) GROUP BY 1
    """
    users = recommendations.new_user_factors(spark, odd_dir)
    assert_matches_sql(users.withColumn("factors", F.size("factors")), sql, odd_dir)


def test_errors_are_reported_per_activity_bucket(spark):
    counts = [(1, 1), (2, 4), (3, 7), (4, 8), (5, 2**40 + 1)]
    activity = spark.createDataFrame(counts, ["user_id", "n_ratings"])
    rows = [(1, 1.0, 4.0), (2, 3.0, 2.0), (3, 3.0, 3.0), (3, 3.0, None), (5, 1.0, 2.0)]
    scored = spark.createDataFrame(
        [*rows, (9, 2.0, None)], ["user_id", "rating", "prediction"]
    )
    assert_same_rows(
        evaluate_by_activity(scored, activity).drop("false_pos_rate"),
        [
            (0, 1, 0, 0, None),
            (1, 1, 1, 1, 3.0),
            (4, 3, 2, 0, 0.5),
            (2**40, 1, 1, 0, 1.0),
        ],
    )


def test_activity_buckets_cover_every_test_row(spark, odd_dir):
    buckets = recommendations.rating_error_by_activity(spark, odd_dir)
    totals = buckets.agg(
        F.sum("n_test").alias("n_test"), F.sum("n_scored").alias("n_scored")
    )
    sql = f"SELECT n_test, n_scored FROM ({recommendations.BASELINE_EVALUATION_SQL})"
    assert_matches_sql(totals, sql, odd_dir)


@pytest.mark.parametrize("length", [1, MAX_UNROLLED_LENGTH, MAX_UNROLLED_LENGTH + 1])
def test_dot_product_matches_numpy_for_any_length(spark, length):
    left, right = np.random.default_rng(0).normal(size=(2, length))
    df = spark.createDataFrame(
        [(left.tolist(), right.tolist()), (None, right.tolist())]
    )
    assert_same_rows(
        df.select(dot("_1", "_2", length)), [(float(left @ right),), (None,)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_predictions_are_dot_products_and_null_for_unknown_ids(odd_ratings, odd_model):
    users = collect_factor_vectors(odd_model.users)
    movies = collect_factor_vectors(odd_model.movies)
    pairs = odd_ratings.select(*USER_MOVIE_KEYS)
    products = {(u, m): float(users[u] @ movies[m]) for u in users for m in movies}
    expected = [(*pair, products.get(pair)) for pair in pairs.collect()]
    assert_same_rows(odd_model.predict(pairs), expected)


def test_holdout_error_beats_mean_baseline_and_matches_mllib(spark, typical_dir):
    split = keyed_split(
        filter_valid_ratings(load_table(spark, typical_dir, "ratings")), USER_MOVIE_KEYS
    )
    scored = recommendations.rating_holdout_predictions(spark, typical_dir).toPandas()
    mean = split.train.agg(F.avg("rating")).first()[0]
    assert scored.abs_error.mean() < 0.65 * (scored.rating - mean).abs().mean()

    train, test = (
        df.withColumn("user", F.hash("user_id")) for df in (split.train, split.test)
    )
    als = ALS(
        rank=20, regParam=0.01, itemCol="movie_id", coldStartStrategy="drop", seed=0
    )
    mllib_scored = als.fit(train).transform(test).toPandas()
    assert len(scored) == len(mllib_scored)
    assert (
        scored.abs_error.mean()
        < 1.02 * (mllib_scored.rating - mllib_scored.prediction).abs().mean()
    )


def test_grid_search_marks_lowest_error_setting_as_best(odd_ratings):
    grid = [FactorSettings(2, 5.0, 1), FactorSettings(2, 0.1, 1)]
    valid_df = filter_valid_ratings(odd_ratings)
    low_penalty, high_penalty = (
        grid_search(valid_df, valid_df, grid).orderBy("penalty").collect()
    )
    assert low_penalty.n_scored == high_penalty.n_scored == valid_df.count()
    assert low_penalty.mae < high_penalty.mae
    assert (low_penalty.is_best, high_penalty.is_best) == (True, False)


def test_grid_search_prefers_simplest_setting_on_empty_input(spark, empty_dir):
    assert_same_rows(
        recommendations.rating_model_search(spark, empty_dir),
        [
            (n, p, 0, 0, None, (n, p) == (10, 0.1))
            for n in (10, 20)
            for p in (0.1, 0.01)
        ],
    )


@pytest.mark.parametrize(
    "query",
    [
        recommendations.rating_factor_model,
        recommendations.rating_training_curve,
        recommendations.rating_holdout_predictions,
        recommendations.new_user_factors,
        recommendations.recommend_top_movies,
        recommendations.similar_movies,
    ],
)
def test_query_returns_no_rows_on_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_training_resumes_after_crash_and_reports_correct_cost(
    spark, odd_dir, odd_ratings, odd_model, tmp_path
):
    def train():
        path = table_path(odd_dir, "ratings")
        return training_curve.run(
            spark,
            path,
            str(tmp_path),
            FAST_SETTINGS.n_factors,
            FAST_SETTINGS.penalty,
            2,
        )

    with crash_before_commit("curve"):
        train()
    first, second = train().orderBy("round_no").collect()

    resumed = FactorModel.load(spark, str(tmp_path / "model"))
    users = collect_factor_vectors(odd_model.users)
    movies = collect_factor_vectors(odd_model.movies)
    assert_same_vectors(resumed.users, users)
    assert_same_vectors(resumed.movies, movies)
    rows = [
        (users[r.user_id], movies[r.movie_id], r.rating)
        for r in filter_valid_ratings(odd_ratings).collect()
    ]
    mse = np.mean([(rating - user @ movie) ** 2 for user, movie, rating in rows])
    penalty = FAST_SETTINGS.penalty * np.mean(
        [user @ user + movie @ movie for user, movie, _ in rows]
    )
    expected = (2, len(rows), math.sqrt(mse), penalty, mse + penalty)
    assert tuple(second) == pytest.approx(expected)
    assert second.mean_cost < first.mean_cost
    for mismatched_params in [
        (4, FAST_SETTINGS.penalty),
        (FAST_SETTINGS.n_factors, 1.0),
    ]:
        with pytest.raises(ValueError, match="stored model"):
            training_curve.run(
                spark, table_path(odd_dir, "ratings"), str(tmp_path), *mismatched_params
            )


def test_cost_decreases_monotonically_over_ten_iterations(spark, small_dir):
    curve = (
        recommendations.rating_training_curve(spark, small_dir)
        .orderBy("round_no")
        .toPandas()
    )
    stddev = (
        filter_valid_ratings(load_table(spark, small_dir, "ratings"))
        .agg(F.stddev("rating"))
        .first()[0]
    )
    assert curve.round_no.tolist() == list(range(1, 11))
    assert curve.mean_cost.is_monotonic_decreasing
    assert curve.rmse.iloc[-1] < stddev / 2


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("vector_memory", [1 << 20, 150], ids=["broadcast", "shards"])
def test_top_matches_are_exact_with_ties_and_exclusions(
    spark, monkeypatch, vector_memory
):
    monkeypatch.setattr("tallymill.models.kernels.QUERIES_AT_ONCE", 2)
    monkeypatch.setattr("tallymill.models.kernels.ITEMS_AT_ONCE", 3)
    rng = np.random.default_rng(0)
    queries = {key: rng.integers(-2, 3, 2).astype(float) for key in range(15)}
    items = {
        key * 2**40: rng.integers(-2, 3, 2).astype(float) for key in range(-10, 10)
    }
    excluded = [(query, item) for query in queries for item in list(items)[: 2 * query]]
    unmatched_pairs = [(0, 12345), (99, 0), (None, 0), (1, None)]
    matches = find_top_matches(
        spark.createDataFrame(vectors_to_rows(queries), ["query_id", "vector"]),
        spark.createDataFrame(vectors_to_rows(items), ["item_id", "vector"]),
        spark.createDataFrame(
            excluded * 2 + unmatched_pairs, "query_id bigint, item_id bigint"
        ),
        length=2,
        k=5,
        vector_memory=vector_memory,
    )
    assert_same_rows(matches, brute_force_top_k(queries, items, excluded, 5))


def test_recommendations_are_top_scoring_unseen_movies(
    spark, odd_dir, odd_ratings, odd_model
):
    catalogue = load_table(spark, odd_dir, "movies")
    titles = {row.movie_id: row.title for row in catalogue.collect()}
    seen = {
        (row.user_id, row.movie_id)
        for row in filter_valid_ratings(odd_ratings).collect()
    }
    movies = {
        key: v
        for key, v in collect_factor_vectors(odd_model.movies).items()
        if key in titles
    }
    matches = brute_force_top_k(
        collect_factor_vectors(odd_model.users), movies, seen, 10
    )
    expected = [
        (user, rank, movie, titles[movie], score)
        for user, rank, movie, score in matches
    ]
    assert_same_rows(
        odd_model.recommend(catalogue, filter_valid_ratings(odd_ratings)), expected
    )


def test_recommended_movies_have_above_average_holdout_ratings(spark, typical_dir):
    test = keyed_split(
        filter_valid_ratings(load_table(spark, typical_dir, "ratings")), USER_MOVIE_KEYS
    ).test
    hits = test.join(
        recommendations.recommend_top_movies(spark, typical_dir), USER_MOVIE_KEYS
    )
    overall_mean, recommended_mean = (
        df.agg(F.avg("rating")).first()[0] for df in (test, hits)
    )
    assert recommended_mean > overall_mean + 0.5


def test_saved_movie_factors_are_optimal_given_user_factors(
    spark, odd_dir, odd_ratings
):
    model = recommendations.rating_factor_model(spark, odd_dir)
    users = collect_factor_vectors(model.where("side = 'user'"))
    rows = filter_valid_ratings(odd_ratings).collect()
    assert {len(vector) for vector in users.values()} == {20}
    movies = refit_reference_factors(rows, "movie_id", "user_id", users, 0.01)
    assert_same_vectors(model.where("side = 'movie'"), movies)


def test_each_scorable_holdout_row_is_predicted_once(spark, odd_dir):
    predictions = recommendations.rating_holdout_predictions(spark, odd_dir)
    sql = f"""
        WITH {recommendations.BASELINE_PREDICTIONS_SQL}
        SELECT user_id, movie_id, rating FROM scored WHERE prediction IS NOT NULL
    """
    assert_matches_sql(predictions.select(*USER_MOVIE_KEYS, "rating"), sql, odd_dir)
    assert all(
        row.abs_error == abs(row.rating - row.prediction)
        for row in predictions.collect()
    )


def test_similar_movies_have_highest_cosine_similarity(spark, odd_dir):
    rows = recommendations.similar_movies(spark, odd_dir).collect()
    unit_vectors = {
        row.movie_id: row.factors / np.linalg.norm(row.factors) for row in rows
    }
    for row in rows:
        query = unit_vectors[row.movie_id]
        cosines = {
            key: query @ other
            for key, other in unit_vectors.items()
            if key != row.movie_id
        }
        assert row.cosines == pytest.approx(sorted(cosines.values(), reverse=True)[:10])
        assert row.cosines == pytest.approx([cosines[key] for key in row.similar_ids])


def test_recommender_job_counts_all_edge_case_rows(spark, odd_dir, odd_ratings):
    [result] = recommendations.movie_recommender_job(spark, odd_dir).collect()
    rows = odd_ratings.collect()
    movies = {row.movie_id for row in rows}
    users = {row.user_id for row in rows}
    assert result[:4] == (
        len(rows),
        len(movies),
        len(users),
        filter_valid_ratings(odd_ratings).count(),
    )
    assert result.n_false_pos <= result.n_scored <= result.n_test < result.n_train
    assert math.isfinite(result.mae)


def test_recommender_job_returns_zeros_on_empty_input(spark, empty_dir):
    assert_same_rows(
        recommendations.movie_recommender_job(spark, empty_dir), [(*[0] * 8, None)]
    )


def test_similar_movies_are_ranked_by_cosine_similarity(spark):
    vectors = {1: [3.0, 4.0], 2: [6.0, 8.0], 3: [0.0, 0.0], 4: [-1.0, 0.0]}
    movies = spark.createDataFrame(
        [(key, 1, vector) for key, vector in vectors.items()],
        ["entity_id", "n_ratings", "factors"],
    )
    assert_same_rows(
        FactorModel(movies, movies, 2).similar_movies(k=2).drop("n_ratings", "factors"),
        [
            (1, [2, 3], [1.0, 0.0]),
            (2, [1, 3], [1.0, 0.0]),
            (3, [1, 2], [0.0, 0.0]),
            (4, [3, 1], [0.0, -0.6]),
        ],
    )
    single_movie_result = FactorModel(
        movies, movies.where("entity_id = 1"), 2
    ).similar_movies()
    assert_same_rows(single_movie_result, [(1, 1, [3.0, 4.0], [], [])])


def test_recommender_job_runs_on_csv_files(spark, small_dir, tmp_path, capsys):
    ratings = load_table(spark, small_dir, "ratings")
    write_csv(ratings.toDF(*RATINGS.headers), str(tmp_path / "ratings"))
    movies = load_table(spark, small_dir, "movies")
    write_csv(movies.toDF(*MOVIES.headers), str(tmp_path / "movies"))
    [result] = recommender.run(
        spark, str(tmp_path / "ratings"), str(tmp_path / "movies")
    ).collect()

    assert result.n_ratings == spark.table("ratings").count() == ratings.count()
    assert [spark.table(name).columns for name in ("ratings", "movies")] == [
        RATINGS.names,
        MOVIES.names,
    ]
    assert result.n_users == ratings.select("user_id").distinct().count()
    assert (
        result.n_train + result.n_test
        == result.n_usable
        == filter_valid_ratings(ratings).count()
    )
    assert result.n_false_pos < 0.9 * result.n_test < result.n_scored <= result.n_test
    assert result.mae < 0.7
    assert "Most active users" in capsys.readouterr().out


def test_saved_model_scores_and_recommends_in_a_later_run(
    spark, odd_dir, odd_model, tmp_path
):
    ratings_path = table_path(odd_dir, "ratings")
    movies_path = table_path(odd_dir, "movies")
    model_path = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError):
        FactorModel.load(spark, model_path)
    odd_model.save(model_path)
    scores = recommender.score(
        spark, model_path, ratings_path, str(tmp_path / "scores")
    )
    assert_same_rows(
        scores,
        odd_model.predict(spark.read.parquet(ratings_path).select(*USER_MOVIE_KEYS)),
    )
    metrics = recommender.evaluate(
        spark, ratings_path, str(tmp_path / "scores")
    ).first()
    assert (
        metrics.n_scored
        == metrics.n_test
        == filter_valid_ratings(spark.read.parquet(ratings_path)).count()
    )
    top_movies = recommender.recommend(
        spark, model_path, ratings_path, movies_path, str(tmp_path / "best"), k=1
    )
    assert {row.place for row in top_movies.collect()} == {1}


def test_best_grid_search_setting_beats_mean_baseline(spark, typical_dir):
    sql = f"""
        WITH {recommendations.BASELINE_PREDICTIONS_SQL}
        SELECT count(*) AS n, avg(abs(rating - (SELECT avg(rating) FROM train))) AS error
        FROM scored WHERE prediction IS NOT NULL
    """
    [baseline] = run_sql(sql, typical_dir).to_pylist()
    report = (
        recommendations.rating_model_search(spark, typical_dir)
        .toPandas()
        .sort_values("mae")
    )
    assert (report.n_scored == baseline["n"]).all()
    assert report.is_best.tolist() == [True, False, False, False]
    assert report.mae.min() < 0.75 * baseline["error"]


def test_refresh_ingests_new_ratings_and_publishes_better_model(
    spark, small_dir, tmp_path
):
    ratings_path = table_path(small_dir, "ratings")
    csv_path = table_path(small_dir, "rating_csv")
    sql = f"""
        WITH pairs AS (
            SELECT true AS is_old, user_id, movie_id FROM ({VALID_RATINGS_SQL}) UNION ALL
            SELECT false, user_id, movie_id FROM ({CHECKED_RATING_LINES_SQL}) WHERE status = 'ok'
        )
        SELECT count(*) FILTER (is_old) AS old, count(*) AS new FROM pairs
        WHERE ('0x' || md5(user_id || ':' || movie_id)[1:8])::BIGINT % 10 < 8
    """
    recommender.train(
        spark, ratings_path, str(tmp_path), 3, 0.05, n_iterations=1, hold_out=True
    )
    old, new = refresh.run(spark, str(tmp_path), ratings_path, csv_path).collect()
    assert [{"old": old.n_train, "new": new.n_train}] == run_sql(
        sql, small_dir
    ).to_pylist()
    assert new.n_scored > old.n_scored and new.mae < old.mae
    assert (old.published, new.published) == (False, True)
    published = FactorModel.load(spark, str(tmp_path))
    assert (published.n_factors, published.penalty) == (3, 0.05)
    assert published.users.agg(F.sum("n_ratings")).first()[0] == new.n_train


def test_refresh_does_not_recompute_hashes_or_joins(
    spark, odd_dir, tmp_path, monkeypatch
):
    plans = []

    def capture_input_plan(method):
        def wrapper(self, df):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
            return method(self, df)

        return wrapper

    monkeypatch.setattr(
        RatingMatrix, "__init__", capture_input_plan(RatingMatrix.__init__)
    )
    monkeypatch.setattr(FactorModel, "predict", capture_input_plan(FactorModel.predict))
    ratings_path = table_path(odd_dir, "ratings")
    csv_path = table_path(odd_dir, "rating_csv")
    recommender.train(
        spark, ratings_path, str(tmp_path), 3, 0.05, n_iterations=1, hold_out=True
    )
    refresh.run(spark, str(tmp_path), ratings_path, csv_path)
    assert len(plans) == 4
    assert not [plan for plan in plans if "md5(" in plan or "Join " in plan]


def test_refresh_rejects_model_trained_on_holdout_rows(
    spark, odd_dir, odd_model, tmp_path
):
    odd_model.save(str(tmp_path / "model"))
    (tmp_path / "none.csv").touch()
    paths = tmp_path / "model", table_path(odd_dir, "ratings"), tmp_path / "none.csv"
    with pytest.raises(ValueError, match="held out"):
        refresh.run(spark, *map(str, paths))


def test_refresh_publishes_new_model_on_empty_input(spark, empty_dir):
    assert_same_rows(
        recommendations.recommender_refresh_job(spark, empty_dir),
        [("old", 0, 0, None, False), ("new", 0, 0, None, True)],
    )
