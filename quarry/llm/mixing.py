"""Mixing a corpus to target weights over a tree of domains, languages and sources.

A token budget flows down the tree: siblings share their parent's budget by
weight.  A node that cannot use its share, because its texts may be repeated at
most ``max_epochs`` times, leaves the shortage to its siblings; only when they
are all full does it reach the siblings of their parent.  A leaf reads its
documents in whole epochs, each in an order of its own that the seed decides, and
stops within the last epoch at the document that reaches the budget.

Everything is a DataFrame expression.  Per document, only sums are gathered; a
leaf's cut is found from sums over 4,096 ranges of its order and then within one
range, so a leaf with a third of all documents is never sorted in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

SEED = 1
MAX_EPOCHS = 4


def tokens(text_column: str = "text") -> Column:
    """A document's size in tokens, about, and one for its end.

    Four characters of ASCII or one other count as a token.  Byte-pair vocabularies
    make more or fewer of a text, but by nearly the same factor in all languages, also
    those written without spaces.
    """
    return F.regexp_count(F.coalesce(text_column, F.lit("")), F.lit(r"[\x21-\x7E]{1,4}|[^\x00-\x7F]")).cast("long") + 1


def _order(epoch: Column, seed: int) -> Column:
    """A document's place in the order of an epoch."""
    return F.xxhash64(F.lit(seed), epoch, F.col("id"))


def budgets(leaves: DataFrame, depth: int, weights: Sequence[Mapping[str, float]], total: Column, max_epochs: int) -> DataFrame:
    """Add ``budget`` to ``leaves(level_0, ..., tokens)``.

    Among siblings in ascending order of capacity per weight, each is full if the
    budget left by those before it gives it more than it can use; the others share
    what the full ones leave.  A node of weight 0, or less, and all below it get nothing.
    """
    levels = [f"level_{i}" for i in range(depth)]

    def weight(i: int) -> Column:
        known = F.create_map(*[F.lit(x) for pair in weights[i].items() for x in pair]) if weights[i] else None
        return F.greatest(F.coalesce(known[F.col(levels[i])], F.lit(1.0)) if weights[i] else F.lit(1.0), F.lit(0.0)).cast("double")

    usable = F.when(F.least(F.lit(1.0), *[weight(i) for i in range(depth)]) > 0, F.col("tokens") * max_epochs).otherwise(0)
    shared = leaves.groupBy().agg(total.alias("budget"))
    for i in range(depth):
        nodes = leaves.groupBy(*levels[: i + 1]).agg(F.sum(usable).cast("double").alias("capacity")).withColumn("weight", weight(i))
        nodes = nodes.join(shared, levels[:i]) if i else nodes.join(F.broadcast(shared))
        siblings = Window.partitionBy(*levels[:i])
        ranked = siblings.orderBy(F.coalesce(F.try_divide("capacity", "weight"), F.lit(0.0)), levels[i])
        before = F.coalesce(F.sum("capacity").over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        others = F.sum("weight").over(ranked.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        nodes = nodes.withColumn("rate", F.coalesce(F.try_divide(F.col("budget") - before, others), F.lit(0.0)))
        nodes = nodes.withColumn("full", F.col("capacity") <= F.col("rate") * F.col("weight"))
        rate = F.max(F.when(~F.col("full"), F.col("rate"))).over(siblings)
        nodes = nodes.withColumn("budget", F.when(F.col("full"), F.col("capacity")).otherwise(rate * F.col("weight")))
        shared = nodes.select(*levels[: i + 1], "budget")
    return leaves.join(shared, levels)


def mix(
    docs: DataFrame,
    levels: Sequence[Column],
    weights: Sequence[Mapping[str, float]],
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
    id_column: str = "doc_id",
    size: Column | None = None,
) -> DataFrame:
    """``(doc, path, tokens, copies)``: each document's row and how often the mix reads it.

    ``levels`` gives each document's node at every level from the root down, and
    ``weights`` the relative weights of nodes by name at each level; a node not
    named has weight 1, and one of weight 0 is left out.  The budget is ``budget_share`` of the corpus' tokens.
    ``doc`` holds all columns of the input.  A null at any level is a node named
    by the empty string.  Rows that repeat an id are read equally often.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    path = [F.coalesce(level.cast("string"), F.lit("")).alias(name) for level, name in zip(levels, names)]
    sizes = tokens() if size is None else size
    rows = cut_lineage(docs.select(*path, F.col(id_column).alias("id"), sizes.alias("tokens")), "document-sizes")
    leaves = rows.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    shares = budgets(leaves, len(levels), weights, F.sum("tokens") * budget_share, max_epochs)
    plan = cut_lineage(
        shares.select(
            *names,
            F.floor(F.round("budget") / F.col("tokens")).alias("epochs"),
            (F.round("budget").cast("long") % F.col("tokens")).alias("rest"),
        ),
        "leaf-budgets",
    )
    ordered = rows.join(plan.where("rest > 0"), names).withColumn("place", _order(F.col("epochs"), seed))
    ordered = ordered.withColumn("range", F.shiftright("place", 52))
    ranges = ordered.groupBy(*names, "range", "rest").agg(F.sum("tokens").alias("tokens"))
    until = Window.partitionBy(*names).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last = cut_lineage(
        ranges.withColumn("before", F.coalesce(F.sum("tokens").over(until), F.lit(0)))
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("tokens") >= F.col("rest")))
        .select(*names, "range", "before"),
        "last-ranges",
    )
    within = Window.partitionBy(*names).orderBy("place", "id").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        ordered.join(last, [*names, "range"])
        .withColumn("before", F.col("before") + F.coalesce(F.sum("tokens").over(within), F.lit(0)))
        .where(F.col("before") < F.col("rest"))
        .groupBy(*names)
        .agg(F.max("place").alias("cut"))
    )
    plan = cut_lineage(plan.join(cuts, names, "left"), "leaf-plan")
    extra = F.coalesce(_order(F.col("epochs"), seed) <= F.col("cut"), F.lit(False)).cast("long")
    return (
        docs.select(F.struct("*").alias("doc"), *path, F.col(id_column).alias("id"), sizes.alias("tokens"))
        .join(plan, names)
        .select("doc", F.struct(*names).alias("path"), "tokens", (F.col("epochs") + extra).alias("copies"))
    )
