"""What the rating model is worth for ratings that come after it was fitted.

The older model is fitted on the first four fifths of all ratings by time and
stored.  Users who only arrive later get their suggestions from it at once, and its
lists are judged by what users then go on to like.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.recommend import Recommender, fit_recommender
from quarry.operators.reports import value_at_rank
from quarry.operators.top_items import top_items
from quarry.plans.recommender_jobs import SEED, TOP_K, ratings
from quarry.plans.reuse import once
from quarry.session import cut_lineage, work_dir
from quarry.sources.sinks import write_parquet

# Jobs this module offers, by name.
JOBS = ["newcomer_recommendations", "recommender_ranking_eval"]

LIKED = 4.0


def older_model(spark: SparkSession, root: str) -> tuple[DataFrame, int, Recommender] | None:
    """All rated rows, the time up to which the model knows them, and the stored model; None without any row."""

    def build():
        rated = cut_lineage(ratings(spark, root).where(F.col("rating").isNotNull()), "timed_ratings")
        rows = rated.count()
        if not rows:
            return None
        until = value_at_rank(rated, "timestamp", -(-rows * 8 // 10))
        fitted = fit_recommender(rated.where(F.col("timestamp") <= until), "user_id", "movie_id", "rating", seed=SEED)
        return rated, until, fitted.save(work_dir(spark, "older_model"))

    return once(spark, root, ["ratings"], "older_model", build)


def newcomer_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten movies for every user who came after the older model, which stays as it is.

    A newcomer's vector is the one that fits their own ratings best with the movies'
    vectors held fixed.  Movies they have any row for are left out.  The lists are
    written as a table and read back.
    """
    older = older_model(spark, root)
    if older is None:
        return spark.createDataFrame([], "user_id bigint, rank int, movie_id bigint, score float")
    rated, until, model = older
    newcomers = cut_lineage(rated.groupBy("user_id").agg(F.min("timestamp").alias("first")).where(F.col("first") > until).select("user_id"), "newcomers")
    vectors = model.fold_in(rated.join(newcomers, "user_id", "left_semi"))
    seen = ratings(spark, root).join(newcomers, "user_id", "left_semi").groupBy("user_id").agg(F.collect_set("movie_id").alias("barred"))
    asked = vectors.join(seen, "user_id").withColumn("n", F.lit(TOP_K))
    lists = top_items(asked, model.item_vectors(), "user_id", "movie_id")
    path = work_dir(spark, "newcomer_recommendations")
    write_parquet(lists.withColumn("score", F.col("score").cast("float")), path)
    return spark.read.parquet(path)


def recommender_ranking_eval(spark: SparkSession, root: str) -> DataFrame:
    """How many movies that users go on to like are in their ten suggestions, and in a list of the most rated movies."""
    columns = "users bigint, liked_pairs bigint, popular_hits bigint, popular_hit_rate double, model_hits bigint, model_hit_rate double"
    older = older_model(spark, root)
    if older is None:
        return spark.createDataFrame([(0, 0, 0, None, 0, None)], columns)
    rated, until, model = older
    pair = ["user_id", "movie_id"]
    old = rated.where(F.col("timestamp") <= until).select(*pair)
    later = rated.where((F.col("timestamp") > until) & (F.col("rating") >= LIKED)).select(*pair).distinct()
    liked = cut_lineage(later.join(old, "user_id", "left_semi").join(old, pair, "left_anti"), "liked_later")
    users = liked.select("user_id").distinct()
    barred = old.join(users, "user_id", "left_semi").groupBy("user_id").agg(F.collect_set("movie_id").alias("barred"))
    asked = cut_lineage(barred.withColumn("n", F.lit(TOP_K)), "judged_users")
    # The most rated movies are the best-scored ones where a movie's only number is how often it was rated.
    counts = old.groupBy("movie_id").agg(F.array(F.count("*").cast("double")).alias("vector"))
    popular = top_items(asked.withColumn("vector", F.array(F.lit(1.0))), counts, *pair)
    served = top_items(asked.join(model.user_vectors(), "user_id"), model.item_vectors(), *pair)
    pairs = liked.count()
    hits = [liked.join(lists, pair, "left_semi").count() for lists in (popular, served)]
    rates = [n / pairs if pairs else None for n in hits]
    return spark.createDataFrame([(users.count(), pairs, hits[0], rates[0], hits[1], rates[1])], columns)
