"""Items alike in who rated them and how."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

#: About how many pairs one task makes and sums up: some hundreds of MB.
PAIRS = 3_000_000


def _dealt(rated: DataFrame) -> DataFrame:
    """``rated(user, item, ..)`` dealt by user, so that no task's share leads to many more than ``PAIRS`` pairs of items.

    The pairs outgrow the rows they come from, so the rows' size says nothing about a task's memory.
    """
    sizes = rated.groupBy("user").agg(F.count("*").alias("items"))
    pairs = sizes.agg(F.coalesce(F.sum(F.col("items") * (F.col("items") - 1)), F.lit(0))).first()[0] // 2
    tasks = max(rated.sparkSession.sparkContext.defaultParallelism, -(-pairs // PAIRS))
    return rated.repartition(tasks, "user")


def most_similar(
    ratings: DataFrame, user: str, item: str, count: int, min_common: int, rating: str = "rating", time: str = "timestamp"
) -> DataFrame:
    """``(item, rank, similar_<item>, similarity, common_users)``: each item's ``count`` most similar others.

    Similarity is the cosine of two items' ratings over all users, 0 where a user
    hasn't rated, rounded to nine decimals; of equal ones the smaller id comes first.
    A user's latest rating of an item counts, the highest if several are
    latest.  Null and NaN ratings don't count, nor do pairs with fewer
    than ``min_common`` users in common.

    A user contributes a pair for any two items rated, at most the square of the catalogue,
    so a popular item costs no more than its users' other ratings.  Pairs are summed before
    they are shuffled, and each is made once and mirrored afterwards.
    """
    valid = ratings.where(F.col(rating).isNotNull() & ~F.isnan(rating))
    latest = valid.groupBy(user, item).agg(F.max(F.struct(time, rating)).getField(rating).cast("double").alias("value"))
    latest = cut_lineage(latest, "latest_ratings")
    items = cut_lineage(
        latest.groupBy(item)
        .agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("length"), F.count("*").alias("users"))
        .where((F.col("length") > 0) & (F.col("users") >= min_common)),
        "rated_items",
    )
    usable = _dealt(latest.join(items, item).select(F.col(user).alias("user"), F.col(item).alias("item"), "value", "length"))
    a, b = usable.alias("a"), usable.alias("b")
    pairs = (
        a.join(b, (F.col("a.user") == F.col("b.user")) & (F.col("a.item") < F.col("b.item")))
        .groupBy(F.col("a.item").alias("low"), F.col("b.item").alias("high"))
        .agg(
            F.sum(F.col("a.value") * F.col("b.value")).alias("product"),
            F.first(F.col("a.length") * F.col("b.length")).alias("lengths"),
            F.count("*").alias("common_users"),
        )
        .where(F.col("common_users") >= min_common)
        .withColumn("similarity", F.round(F.col("product") / F.col("lengths"), 9))
    )
    ends = F.explode(F.array(*[F.struct(F.col(x).alias(item), F.col(y).alias(f"similar_{item}")) for x, y in (("low", "high"), ("high", "low"))]))
    both = pairs.select(ends.alias("pair"), "similarity", "common_users").select("pair.*", "similarity", "common_users")
    ranked = Window.partitionBy(item).orderBy(F.desc("similarity"), f"similar_{item}")
    return (
        both.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= count)
        .select(item, "rank", f"similar_{item}", "similarity", "common_users")
    )
