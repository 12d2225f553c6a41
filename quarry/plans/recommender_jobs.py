"""Movie recommendation jobs over ratings, the movie catalogue and request tables.

The rating model is explicit ALS with rank 10, regularisation 0.1 and ten
sweeps, fitted on every rating row with a non-null rating (or on the
training side of a seeded 80/20 split for evaluation).  The service fits
once per state of the ratings and answers whole request tables in one job each:

* top movies for a user (with titles; the catalogue may lack a movie, so
  ranks keep their positions and gaps),
* top movies a user has not rated yet (gapless ranks),
* users most likely to rate a movie highly,
* the predicted rating of a (user, movie) pair,
* the rating histories of users and of movies,

and a JSON reply per request.  Each query is a function ``(spark, root)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.prepare import conform, enrich, with_keys_in
from quarry.operators.recommend import Recommender, fit_recommender, rmse, split_column
from quarry.operators.reports import value_at_rank
from quarry.operators.similar import most_similar
from quarry.plans.reuse import once
from quarry.session import cut_lineage, side_by_side, work_dir
from quarry.sources.sinks import write_parquet
from quarry.sources.tables import read_table

# Jobs this module offers, by name.
JOBS = [
    "conform_movies",
    "ratings_with_titles",
    "split_ratings",
    "recommender_holdout_eval",
    "score_holdout",
    "recommend_all_users",
    "recommend_all_items",
    "recommend_for_users",
    "recommend_unseen_for_users",
    "recommend_for_items",
    "predict_ratings",
    "user_history",
    "item_history",
    "recommendations_json",
    "recommender_service",
    "recommender_refit_gain",
    "recommender_tuning",
    "similar_movies",
]


SEED = 1
TEST_FRACTION = 0.2
TOP_K = 10
MODEL_RANKS = (5, 10, 20)
REGULARIZATIONS = (0.01, 0.1, 1.0)
# Users who must have rated both of two movies before their ratings are compared.
MIN_COMMON_USERS = 5
MOVIE_ATTRIBUTES = [
    "imdb_id", "spanish_title", "imdb_picture_url", "year", "rt_id",
    "rt_all_critics_rating", "rt_all_critics_num_reviews", "rt_all_critics_num_fresh",
    "rt_all_critics_num_rotten", "rt_all_critics_score", "rt_top_critics_rating",
    "rt_top_critics_num_reviews", "rt_top_critics_num_fresh", "rt_top_critics_num_rotten",
    "rt_top_critics_score", "rt_audience_rating", "rt_audience_num_ratings",
    "rt_audience_score", "rt_picture_url",
]

def ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ratings")


def movies(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue reduced to (movie_id, title)."""
    return conform(read_table(spark, root, "movies"), drop=MOVIE_ATTRIBUTES)


def requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rating_requests")


def conform_movies(spark: SparkSession, root: str) -> DataFrame:
    """The movie catalogue as id and title only; titles untouched."""
    return movies(spark, root)


def ratings_with_titles(spark: SparkSession, root: str) -> DataFrame:
    """Ratings with their movie's title; ratings of movies not in the catalogue drop out."""
    return enrich(ratings(spark, root).drop("timestamp"), movies(spark, root), "movie_id").select(
        "user_id", "movie_id", "rating", "title"
    )


# ---- evaluation -----------------------------------------------------------


def split_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every rating row once, tagged 'train' (about 80%) or 'test' by a seeded draw."""
    return split_column(ratings(spark, root), TEST_FRACTION, SEED)


def _holdout(spark: SparkSession, root: str):
    def build():
        tagged = cut_lineage(split_ratings(spark, root), "rating_split")
        train = tagged.where(F.col("split") == "train")
        model = fit_recommender(train, "user_id", "movie_id", "rating", seed=SEED)
        return tagged, model.save(work_dir(spark, "holdout_model"))

    return once(spark, root, ["ratings"], "holdout", build)


def score_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Predictions for test rows (non-null rating) whose user and movie were seen in training."""
    tagged, model = _holdout(spark, root)
    test = tagged.where((F.col("split") == "test") & F.col("rating").isNotNull()).select("user_id", "movie_id", "rating")
    return model.score(model.known(test)).select("user_id", "movie_id", "rating", F.col("prediction").cast("float").alias("prediction"))


def recommender_holdout_eval(spark: SparkSession, root: str) -> DataFrame:
    """The evaluation job: split, fit on training rows, score test rows, report RMSE.

    Also reports the RMSE of predicting the mean training rating on the same
    rows, which the model has to beat.
    """
    tagged, model = _holdout(spark, root)
    sides = {r["split"]: r["n"] for r in tagged.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    mean_train = tagged.where((F.col("split") == "train")).agg(F.avg("rating")).first()[0]
    scored = score_holdout(spark, root)
    stats = scored.agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.lit(mean_train) - F.col("rating"), 2))).alias("baseline_rmse"),
    ).first()
    row = (sides.get("train", 0), sides.get("test", 0), stats["scored_rows"], stats["rmse"], stats["baseline_rmse"])
    return spark.createDataFrame(
        [row], "train_rows bigint, test_rows bigint, scored_rows bigint, rmse double, baseline_rmse double"
    )


def recommender_refit_gain(spark: SparkSession, root: str) -> DataFrame:
    """Whether refitting pays: errors on the newest tenth of ratings of a model without and with the tenth before.

    Both errors are over the rows that the older model can score.
    """
    rated = cut_lineage(ratings(spark, root).where(F.col("rating").isNotNull()), "timed_ratings")
    columns = "test_rows bigint, old_scored_rows bigint, new_scored_rows bigint, old_rmse double, new_rmse double"
    rows = rated.count()
    if not rows:
        return spark.createDataFrame([(0, 0, 0, None, None)], columns)
    models = []
    for tenths in (8, 9):
        until = value_at_rank(rated, "timestamp", -(-rows * tenths // 10))
        fitted = fit_recommender(rated.where(F.col("timestamp") <= until), "user_id", "movie_id", "rating", seed=SEED)
        models.append(fitted.save(work_dir(spark, f"model_of_{tenths}_tenths")))
    old, new = models
    test = rated.where(F.col("timestamp") > until).select("user_id", "movie_id", "rating")
    scored = new.score(old.score(old.known(test), "old"), "new")
    errors = scored.agg(F.count("*"), *[F.sqrt(F.avg(F.pow(F.col(x) - F.col("rating"), 2))) for x in ("old", "new")]).first()
    row = (test.count(), errors[0], new.known(test).count(), errors[1], errors[2])
    return spark.createDataFrame([row], columns)


def recommender_tuning(spark: SparkSession, root: str) -> DataFrame:
    """Errors on held-out ratings for nine settings of the model, the best one marked."""
    tagged, default = _holdout(spark, root)
    rated = tagged.where(F.col("rating").isNotNull()).select("split", "user_id", "movie_id", "rating")
    # Which rows can be scored depends on the training rows alone.
    test = cut_lineage(default.known(rated.where("split = 'test'").drop("split")), "scorable_ratings")
    train = cut_lineage(rated.where("split = 'train'").drop("split"), "training_ratings")

    def error(setting: tuple[int, float]) -> float | None:
        rank, regularization = setting
        fitted = fit_recommender(train, "user_id", "movie_id", "rating", rank=rank, reg_param=regularization, seed=SEED)
        return rmse(fitted.save(work_dir(spark, "tuned_model")).score(test), "rating", "prediction")

    settings = [(rank, regularization) for rank in MODEL_RANKS for regularization in REGULARIZATIONS]
    errors = side_by_side(error, settings)
    best = min(range(len(settings)), key=lambda i: errors[i] or 0.0)
    scored = test.count()
    return spark.createDataFrame(
        [(*setting, scored, errors[i], i == best) for i, setting in enumerate(settings)],
        "model_rank int, regularization double, scored_rows bigint, rmse double, is_best boolean",
    )


# ---- movies alike ---------------------------------------------------------


def similar_movies(spark: SparkSession, root: str) -> DataFrame:
    """For every movie, the ten others whose ratings by the same users have the largest cosine."""
    return most_similar(ratings(spark, root), "user_id", "movie_id", TOP_K, MIN_COMMON_USERS)


# ---- the service ----------------------------------------------------------


def _service(spark: SparkSession, root: str) -> Recommender:
    """The service model: fitted once on all ratings, saved, and served from the saved copy."""
    def build():
        fitted = fit_recommender(ratings(spark, root), "user_id", "movie_id", "rating", seed=SEED)
        return fitted.save(work_dir(spark, "recommender_model"))

    return once(spark, root, ["ratings"], "service", build)


def recommend_all_users(spark: SparkSession, root: str) -> DataFrame:
    """Ten best-scored movies of every user, written as a table and read back."""
    lists = _service(spark, root).items_for_all(TOP_K).select("user_id", "rank", "movie_id", "score")
    path = work_dir(spark, "recommend_all_users")
    write_parquet(lists, path)
    return spark.read.parquet(path)


def recommend_all_items(spark: SparkSession, root: str) -> DataFrame:
    """Ten best-scored users of every movie, written as a table and read back."""
    lists = _service(spark, root).users_for_all(TOP_K).select("movie_id", "rank", "user_id", "score")
    path = work_dir(spark, "recommend_all_items")
    write_parquet(lists, path)
    return spark.read.parquet(path)


def top_movies_for(model: Recommender, reqs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each request's top ``list_size`` movies with titles; catalogue gaps keep their rank."""
    lists = model.items_for_each(reqs.select("user_id", F.col("list_size").alias("n")))
    answered = reqs.select("request_id", "user_id", "list_size").join(lists, "user_id").where(F.col("rank") <= F.col("list_size"))
    return enrich(answered, catalogue, "movie_id").select("request_id", "user_id", "rank", "movie_id", "title", "score")


def recommend_for_users(spark: SparkSession, root: str) -> DataFrame:
    """For each request, its user's top ``list_size`` movies that are in the catalogue, with titles."""
    return top_movies_for(_service(spark, root), requests(spark, root), movies(spark, root))


def recommend_unseen_for_users(spark: SparkSession, root: str) -> DataFrame:
    """For each request, the top catalogue movies its user has never rated, ranks without gaps."""
    reqs = requests(spark, root)
    model = _service(spark, root)
    catalogue = movies(spark, root)
    wants = reqs.select("user_id", F.col("list_size").alias("n"))
    lists = model.unseen_items_for(wants, ratings(spark, root).select("user_id", "movie_id"), catalogue.select("movie_id"))
    answered = reqs.select("request_id", "user_id", "list_size").join(lists, "user_id").where(F.col("rank") <= F.col("list_size"))
    return enrich(answered, catalogue, "movie_id").select("request_id", "user_id", "rank", "movie_id", "title", "score")


def recommend_for_items(spark: SparkSession, root: str) -> DataFrame:
    """For each request, the ``list_size`` users most likely to rate its movie highly, with its title."""
    reqs = requests(spark, root)
    catalogue = movies(spark, root)
    known = reqs.join(catalogue, "movie_id")
    lists = _service(spark, root).users_for_each(known.select("movie_id", F.col("list_size").alias("n")))
    return (
        known.select("request_id", "movie_id", "title", "list_size")
        .join(lists, "movie_id")
        .where(F.col("rank") <= F.col("list_size"))
        .select("request_id", "movie_id", "title", "rank", "user_id", "score")
    )


def predict_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The model's score of each requested (user, movie) pair; unknown users or movies give nothing."""
    scored = _service(spark, root).score(requests(spark, root).select("request_id", "user_id", "movie_id"))
    return scored.select("request_id", "user_id", "movie_id", F.col("prediction").cast("float").alias("prediction"))


def user_history(spark: SparkSession, root: str) -> DataFrame:
    """Every rating of the requested users (each user once), with titles."""
    picked = with_keys_in(ratings(spark, root), requests(spark, root), "user_id")
    return enrich(picked, movies(spark, root), "movie_id").select("user_id", "movie_id", "rating", "title")


def item_history(spark: SparkSession, root: str) -> DataFrame:
    """Every rating of the requested movies (each movie once), with titles."""
    picked = with_keys_in(ratings(spark, root), requests(spark, root), "movie_id")
    return enrich(picked, movies(spark, root), "movie_id").select("movie_id", "user_id", "rating", "title")


def recommendations_json(spark: SparkSession, root: str) -> DataFrame:
    """Each answered request's top-movie list as one JSON array of {movie_id, title, rank}."""
    rows = recommend_for_users(spark, root)
    return rows.groupBy("request_id").agg(
        F.to_json(
            F.transform(
                F.array_sort(F.collect_list(F.struct("rank", "movie_id", "title"))),
                lambda e: F.struct(e["movie_id"].alias("movie_id"), e["title"].alias("title"), e["rank"].alias("rank")),
            )
        ).alias("payload")
    )


def recommender_service(spark: SparkSession, root: str) -> DataFrame:
    """The service job: load, fit once, answer the request table five ways, write each answer.

    Returns one row per answer with its name, folder and row count.
    """
    out = work_dir(spark, "recommender_service")
    answers = {
        "top_movies": recommend_for_users(spark, root),
        "top_users": recommend_for_items(spark, root),
        "predictions": predict_ratings(spark, root),
        "user_history": user_history(spark, root),
        "movie_history": item_history(spark, root),
    }
    summary = []
    for name, answer in answers.items():
        path = f"{out}/{name}"
        write_parquet(answer, path)
        summary.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(summary, "answer string, path string, rows bigint")


# ---------------------------------------------------------------------------
# Oracles for the parts with one exact answer (tables ratings, movies, rating_requests).

CONFORM_MOVIES_SQL = "SELECT movie_id, title FROM movies"

RATINGS_WITH_TITLES_SQL = """
SELECT r.user_id, r.movie_id, r.rating, m.title
FROM ratings r JOIN movies m ON m.movie_id = r.movie_id
"""

USER_HISTORY_SQL = """
SELECT r.user_id, r.movie_id, r.rating, m.title
FROM ratings r JOIN movies m ON m.movie_id = r.movie_id
WHERE r.user_id IN (SELECT user_id FROM rating_requests)
"""

ITEM_HISTORY_SQL = """
SELECT r.movie_id, r.user_id, r.rating, m.title
FROM ratings r JOIN movies m ON m.movie_id = r.movie_id
WHERE r.movie_id IN (SELECT movie_id FROM rating_requests)
"""

SIMILAR_MOVIES_SQL = """
WITH latest AS (
    SELECT user_id, movie_id, max_by(rating, (timestamp, rating)) AS rating
    FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY ALL),
lengths AS (SELECT movie_id, sqrt(sum(rating * rating)) AS length FROM latest GROUP BY movie_id),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, sum(a.rating * b.rating) AS product, count(*) AS common_users
    FROM latest a JOIN latest b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL HAVING count(*) >= 5),
scored AS (
    SELECT p.movie_id, similar_movie_id, round(product / (x.length * y.length), 9) AS similarity, common_users
    FROM pairs p JOIN lengths x ON x.movie_id = p.movie_id JOIN lengths y ON y.movie_id = similar_movie_id
    WHERE x.length > 0 AND y.length > 0)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id) AS INTEGER) AS rank,
       similar_movie_id, similarity, common_users
FROM scored QUALIFY rank <= 10
"""
