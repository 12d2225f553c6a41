"""Market baskets: item sets per invoice, frequent itemsets, association rules, completion.

Frequent itemsets are grown item by item.  Each task counts a size's sets within
its part of the baskets, and a distributed aggregation adds the counts up.
Everything after the mining works on exact integer frequencies with DataFrame joins:

* a rule ``X -> y`` comes from a frequent set ``S = X + {y}`` joined to the
  frequency of ``X`` and of ``{y}``;
* completing baskets joins each basket's (basket, item) pairs to the rules'
  (rule, antecedent item) pairs and keeps the rules all of whose antecedent
  items matched, so the rule table is never collected on the driver and
  broadcast whole (MLlib's own ``transform`` does that);
* a threshold sweep is one conditional aggregation over the itemsets mined
  at the lowest support.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.arrays import sorted_set
from quarry.session import cut_lineage, ship_by_value

#: Frequent items that are sent to every task: some tens of MB.
SMALL_SETS = 500_000
#: Most entries of a task's table of frequent items by baskets, and of its table of counted pairs.
ENTRIES = 20_000_000
#: Baskets that are worth a task of their own.
BASKETS = 10_000


def collect_items(lines: DataFrame, id_col: str, item_col: str, items: str = "items") -> DataFrame:
    """One row per id with the item of every line whose item is not null, repeats kept, sorted."""
    return lines.groupBy(id_col).agg(F.array_sort(F.collect_list(item_col)).alias(items))


def baskets(lines: DataFrame, id_col: str, item_col: str, items: str = "items", also: Sequence[Column] = ()) -> DataFrame:
    """One row per id with the set of its distinct non-null items, sorted by code point.

    No line is filtered out: an id whose items are all null gets an empty set.
    ``also`` are further aggregates of an id's lines.
    """
    return lines.groupBy(id_col).agg(F.array_sort(F.collect_set(item_col)).alias(items), *also)


def min_count(min_support: float, n: int) -> int:
    """Smallest frequency that reaches ``min_support`` of ``n`` baskets: ceil(min_support * n).

    Computed on the decimal value of ``min_support`` so that, e.g., 0.02 of
    1,450 baskets is exactly 29.
    """
    return math.ceil(Fraction(str(min_support)) * n)


@dataclass
class Patterns:
    """Frequent itemsets of a basket table at one minimum support.

    ``itemsets`` has columns ``items`` (sorted array) and ``freq`` (bigint);
    ``n_baskets`` is the number of baskets mined.
    """

    itemsets: DataFrame
    n_baskets: int
    min_support: float
    min_freq: int

    def rules(self, min_confidence: float) -> DataFrame:
        """Single-consequent rules ``X -> y`` with ``freq(X+y)/freq(X) >= min_confidence``.

        Columns: antecedent, consequent (one-element array), confidence, lift,
        support, plus ``freq`` of the whole set for later filtering.
        """
        return rules_from_itemsets(self.itemsets, self.n_baskets).where(F.col("confidence") >= F.lit(min_confidence))

    def at_support(self, min_support: float) -> Patterns:
        """The itemsets reaching a higher support, without mining again."""
        m = min_count(min_support, self.n_baskets)
        if m < self.min_freq:
            raise ValueError("can only raise the support of mined patterns")
        return Patterns(self.itemsets.where(F.col("freq") >= m), self.n_baskets, min_support, m)


def mine(basket_df: DataFrame, min_support: float, items: str = "items", least: int = 1) -> Patterns:
    """Mine all itemsets contained in at least ``ceil(min_support * N)`` of the N baskets, and in ``least`` of them.

    Every basket counts in N, empty ones included.  Arrays must hold distinct
    items (as :func:`baskets` makes them).

    Sets grow by one item at a time.  Two frequent sets that differ only in their last item
    are counted together, from a table that says which of a part's baskets hold which item, so
    the work grows with the number of baskets and not with the pairs of items in a long one.
    """
    n = basket_df.count()
    m = max(min_count(min_support, n), least, 1)
    singles = basket_df.select(F.explode(items).alias("item")).groupBy("item").agg(F.count("*").alias("freq")).where(F.col("freq") >= m)
    singles = cut_lineage(singles.select("item", "freq", F.monotonically_increasing_id().alias("number")), "frequent_items")
    tasks = 2 * basket_df.sparkSession.sparkContext.defaultParallelism
    frequent = singles.count()
    parts = max(1, -(-n * frequent // ENTRIES), min(tasks, n // BASKETS))
    numbered = basket_df.select(F.monotonically_increasing_id().alias("basket"), items)
    shared = F.array_intersect(items, "_frequent")
    # The outer form needs no filter on the shared items, for which Spark would work them out again.
    held = numbered.crossJoin(F.broadcast(singles.agg(F.collect_list("item").alias("_frequent")))).select("basket", F.explode_outer(shared).alias("item"))
    held = held.join(F.broadcast(singles) if frequent <= SMALL_SETS else singles, "item")
    held = cut_lineage(held.select(F.pmod(F.xxhash64("basket"), F.lit(parts)).cast("int").alias("part"), "basket", "number"), "held_itemsets")
    levels = []
    longer = singles.select(F.array().cast("array<bigint>").alias("set"), F.col("number").alias("next"))
    while True:
        alike = longer.groupBy("set").agg(F.array_sort(F.collect_list("next")).alias("nexts")).where(F.size("nexts") > 1)
        alike = cut_lineage(alike.withColumn("id", F.monotonically_increasing_id()), "sets_to_extend")
        if alike.isEmpty():
            break
        pairs = _pairs_held(held, alike, parts).groupBy("id", "one", "other").agg(F.sum("baskets").alias("freq")).where(F.col("freq") >= m)
        longer = pairs.join(alike, "id").select(F.concat("set", F.array("one")).alias("set"), F.col("other").alias("next"), "freq")
        longer = cut_lineage(longer, "itemsets_of_a_size")
        levels.append(longer.select(F.concat("set", F.array("next")).alias("set"), "freq"))
    itemsets = singles.select(F.array("item").alias("items"), "freq")
    if levels:
        numbers = reduce(DataFrame.unionByName, levels).select("set", "freq", F.explode("set").alias("number"))
        named = numbers.join(singles.select("number", "item"), "number").groupBy("set", "freq").agg(F.array_sort(F.collect_list("item")).alias("items"))
        itemsets = itemsets.unionByName(named.select("items", "freq"))
    return Patterns(itemsets, n, min_support, m)


def _pairs_held(held: DataFrame, alike: DataFrame, parts: int) -> DataFrame:
    """How many baskets of each part hold a set of ``alike(id, set, nexts)`` and two of its ``nexts``: (id, one, other, baskets)."""
    ship_by_value(__name__)
    most = ENTRIES

    def counted(mine: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
        found = [(np.empty(0, np.int64),) * 4]
        numbers, rows = np.unique(mine["number"].to_numpy(), return_inverse=True)
        baskets, columns = np.unique(mine["basket"].to_numpy(), return_inverse=True)
        holds = np.zeros((len(numbers), len(baskets)), bool)
        holds[rows, columns] = True
        for id, whole, nexts in zip(sets["id"], sets["set"], sets["nexts"]):
            if not np.isin(whole, numbers).all():
                continue
            nexts = nexts[np.isin(nexts, numbers)]
            within = np.flatnonzero(holds[np.searchsorted(numbers, whole)].all(axis=0))
            table = holds[np.ix_(np.searchsorted(numbers, nexts), within)].astype(np.float32)
            step = max(1, most // max(1, len(nexts)))
            for start in range(0, len(nexts), step):
                both = np.triu(table[start : start + step] @ table[start:].T, 1)
                one, other = np.nonzero(both)
                found.append((np.full(len(one), id), nexts[start + one], nexts[start + other], both[one, other].astype(np.int64)))
        return pd.DataFrame(dict(zip(["id", "one", "other", "baskets"], map(np.concatenate, zip(*found)))))

    copies = alike.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    left, right = (side.repartitionById(parts, "part").groupBy("part") for side in (held, copies))
    return left.cogroup(right).applyInPandas(counted, "id long, one long, other long, baskets long")


def rules_from_itemsets(itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """All single-consequent rules derivable from a downward-closed itemset table."""
    whole = itemsets.where(F.size("items") >= 2).select(
        F.col("items").alias("_set"), F.col("freq"), F.explode("items").alias("_y")
    )
    with_x = whole.withColumn("antecedent", F.array_remove("_set", F.col("_y")))
    antecedents = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_freq_x"))
    singles = itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("_y"), F.col("freq").alias("_freq_y"))
    joined = with_x.join(antecedents, "antecedent").join(singles, "_y")
    confidence = F.col("freq") / F.col("_freq_x")
    return joined.select(
        "antecedent",
        F.array(F.col("_y")).alias("consequent"),
        confidence.alias("confidence"),
        (confidence / (F.col("_freq_y") / F.lit(float(n_baskets)))).alias("lift"),
        (F.col("freq") / F.lit(float(n_baskets))).alias("support"),
        "freq",
    )


def _by_antecedent_item(rules: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """One written row per rule and item of its antecedent."""
    parts = rules.select("antecedent", F.col("consequent")[0].alias("_y"), *also)
    return cut_lineage(parts.select("*", F.size("antecedent").alias("_need"), F.explode("antecedent").alias("_item")), "rule_items")


def _applying(sets: DataFrame, rule_items: DataFrame, items: str) -> DataFrame:
    """Each basket ``_key`` with every rule whose whole antecedent it holds."""
    # explode_outer: an empty basket yields a null item that matches no rule,
    # and no size filter is pushed below the baskets' partitioning.
    pairs = sets.select("_key", F.explode_outer(items).alias("_item"))
    rule = [c for c in rule_items.columns if c != "_item"]
    counted = pairs.join(rule_items, "_item").groupBy("_key", *rule).agg(F.count(F.lit(1)).alias("_hits"))
    return counted.where(F.col("_hits") == F.col("_need"))


def complete(
    basket_df: DataFrame,
    rules: DataFrame,
    id_col: str,
    items: str = "items",
    prediction: str = "prediction",
) -> DataFrame:
    """For each basket, the consequents of all rules whose antecedent it contains, less its items.

    Baskets are taken as sets (repeats ignored, nulls skipped); a null or
    empty basket gets an empty prediction.  Returns ``id_col``, ``items`` and
    ``prediction`` (sorted array).

    A rule applies when every item of its antecedent matched one of the
    basket's items: the (basket, item) pairs are joined to (rule, antecedent
    item) pairs on the item and the matches counted per (basket, rule).  The
    exploded rules are written first, so Spark knows their size: it broadcasts
    a small table, and for a large one shuffles both sides on the item and splits
    a hot item's partition.
    """
    # Baskets are keyed by struct(id): never null itself (so the optimizer
    # infers no not-null filter that would make the two uses of the basket
    # table differ), and a null id still matches only itself.
    sets = basket_df.select(F.struct(F.col(id_col)).alias("_key"), sorted_set(items).alias(items))
    rule_items = _by_antecedent_item(rules)
    # Partition the baskets by key once: a broadcast join keeps that
    # partitioning, so counting matches per (basket, rule), gathering
    # them per basket and joining back to the baskets shuffle nothing more.
    sets = sets.repartition("_key")
    matches = _applying(sets, rule_items, items).groupBy("_key").agg(F.collect_set("_y").alias("_suggested"))
    return sets.join(matches, "_key", "left").select(
        F.col(f"_key.{id_col}").alias(id_col),
        F.col(items),
        F.array_sort(
            F.array_except(F.coalesce(F.col("_suggested"), F.array().cast("array<string>")), F.col(items))
        ).alias(prediction),
    )


def sweep(patterns: Patterns, thresholds: Sequence[tuple[float, float]]) -> DataFrame:
    """Itemset count, rule count and largest itemset size at each (support, confidence) pair.

    ``patterns`` must be mined at a support no higher than any requested
    one; every row then equals a separate mining run at its thresholds.
    Both counts come from one aggregation per table, no join per threshold;
    only the resulting handful of numbers reaches the driver.
    """
    n = patterns.n_baskets
    cuts = [(s, c, min_count(s, n)) for s, c in thresholds]
    if any(m < patterns.min_freq for _, _, m in cuts):
        raise ValueError("patterns were mined at a higher support than requested")
    low_conf = min(c for _, c, _ in cuts) if cuts else 1.0
    sets = patterns.itemsets.agg(
        *[F.count(F.when(F.col("freq") >= m, 1)).alias(f"i{k}") for k, (_, _, m) in enumerate(cuts)],
        *[F.max(F.when(F.col("freq") >= m, F.size("items"))).alias(f"l{k}") for k, (_, _, m) in enumerate(cuts)],
    )
    rules = patterns.rules(low_conf).agg(
        *[
            F.count(F.when((F.col("freq") >= m) & (F.col("confidence") >= F.lit(c)), 1)).alias(f"r{k}")
            for k, (_, c, m) in enumerate(cuts)
        ]
    )
    counts = sets.first().asDict()
    counts.update(rules.first().asDict())
    rows = [
        (float(s), float(c), counts[f"i{k}"], counts[f"r{k}"], counts[f"l{k}"])
        for k, (s, c, _) in enumerate(cuts)
    ]
    return patterns.itemsets.sparkSession.createDataFrame(
        rows, "min_support double, min_confidence double, itemsets bigint, rules bigint, largest_itemset int"
    )


def completion_hits(
    patterns: Patterns, basket_df: DataFrame, thresholds: Sequence[tuple[float, float]], id_col: str, items: str = "items"
) -> DataFrame:
    """How often the rules at each (support, confidence) pair suggest an item taken out of a basket.

    Every item of every basket of two or more is taken out in turn: a case.  The
    cases are never built.  A rule leads back to an item of the basket in that
    item's own case only, and to a new item in all cases but those of an item that
    the antecedents of all rules to it need.  ``patterns`` must be mined at a support
    no higher than any requested one.
    """
    cuts = [min_count(s, patterns.n_baskets) for s, _ in thresholds]
    if any(m < patterns.min_freq for m in cuts):
        raise ValueError("patterns were mined at a higher support than requested")
    reached = F.array(
        *[F.when((F.col("freq") >= m) & (F.col("confidence") >= F.lit(c)), F.lit(k)) for k, (m, (_, c)) in enumerate(zip(cuts, thresholds))]
    )
    rules = patterns.rules(min(c for _, c in thresholds)).withColumn("_pairs", F.array_compact(reached)).where(F.size("_pairs") > 0)
    sets = basket_df.select(F.struct(F.col(id_col)).alias("_key"), items).where(F.size(items) >= 2).repartition("_key")
    cases = sets.agg(F.coalesce(F.sum(F.size(items)), F.lit(0))).first()[0]
    needed = F.aggregate("_antecedents", F.get("_antecedents", F.lit(0)), F.array_intersect)
    found = (
        _applying(sets, _by_antecedent_item(rules, ["_pairs"]), items)
        .select("_key", "_y", "antecedent", F.explode("_pairs").alias("_pair"))
        .groupBy("_key", "_pair", "_y")
        .agg(F.collect_list("antecedent").alias("_antecedents"))
        .join(sets, "_key")
        .select("_pair", F.array_contains(items, F.col("_y")).alias("_hit"), (F.size(items) - F.size(needed)).alias("_others"))
        .groupBy("_pair")
        .agg(F.count_if("_hit").alias("hits"), F.sum(F.when(F.col("_hit"), 1).otherwise(F.col("_others"))).alias("suggestions"))
    )
    counts = {row["_pair"]: (row["hits"], row["suggestions"]) for row in found.collect()}  # one row a pair
    rows = []
    for k, (s, c) in enumerate(thresholds):
        hits, suggestions = counts.get(k, (0, 0))
        rows.append((float(s), float(c), patterns.n_baskets, cases, hits, suggestions, hits / cases if cases else None))
    return basket_df.sparkSession.createDataFrame(
        rows,
        "min_support double, min_confidence double, training_baskets bigint, cases bigint, hits bigint, suggestions bigint, hit_rate double",
    )


def describe_items(lines: DataFrame, codes: DataFrame, code_col: str, description_col: str) -> DataFrame:
    """Every distinct (code, description) pair recorded on lines for the given codes.

    Descriptions compare exactly, so case and spacing variants are separate
    rows and a null description is a row of its own.
    """
    wanted = codes.select(F.col(code_col)).distinct()
    return lines.select(code_col, description_col).join(wanted, code_col, "left_semi").distinct()
