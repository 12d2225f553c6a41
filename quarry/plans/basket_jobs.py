"""Market-basket jobs over retail invoice lines.

Invoices become item sets; from them come the itemsets reaching a minimum
support; single-consequent rules follow from their exact frequencies; rules
complete existing invoices and new carts.  The four mining thresholds used
in practice are (support, confidence) = (0.5, 0.6), (0.05, 0.06),
(0.02, 0.03) and (0.01, 0.02); 0.02/0.03 is the working pair.

Each query is a function ``(spark, root)`` reading ``<root>/invoice_lines.parquet``
(and ``cart_probes.parquet`` for new carts).  The ``*_SQL`` constants state
the same results in SQL over tables of those names, as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import month_day_year
from quarry.operators import baskets as B
from quarry.session import cut_lineage, work_dir
from quarry.sources.sinks import write_parquet
from quarry.sources.sql import query
from quarry.sources.tables import literal_table, read_table

# Jobs this module offers, by name.
JOBS = [
    "build_baskets",
    "collect_invoice_items",
    "frequent_itemsets",
    "association_rules",
    "complete_baskets",
    "complete_new_baskets",
    "complete_new_baskets_low",
    "threshold_sweep",
    "describe_probe_items",
    "rule_item_descriptions",
    "basket_rule_mining",
    "cancelled_basket_rules",
    "basket_completion_eval",
    "typed_cart_advice",
]


# Support and confidence pairs of the mining runs, in the order they are reported.
THRESHOLDS = [(0.5, 0.6), (0.05, 0.06), (0.02, 0.03), (0.01, 0.02)]
SUPPORT, CONFIDENCE = 0.02, 0.03
LOW_SUPPORT, LOW_CONFIDENCE = 0.01, 0.02
# Invoices from this day on test the rules that earlier ones gave.
TEST_FROM = "2022-10-01"


def invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "invoice_lines")


def invoice_baskets(spark: SparkSession, root: str) -> DataFrame:
    """One row per invoice with its distinct stock codes, materialised for reuse."""
    return cut_lineage(B.baskets(invoice_lines(spark, root), "invoice_no", "stock_code"), "baskets")


def mined(spark: SparkSession, root: str, min_support: float) -> tuple[DataFrame, B.Patterns]:
    basket_df = invoice_baskets(spark, root)
    patterns = B.mine(basket_df, min_support)
    patterns.itemsets = cut_lineage(patterns.itemsets, "itemsets")
    return basket_df, patterns


def cart_sets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cart_probes").select("probe_id", "items")


def build_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Each invoice's distinct non-null stock codes, sorted; cancellations included."""
    return B.baskets(invoice_lines(spark, root), "invoice_no", "stock_code")


def collect_invoice_items(spark: SparkSession, root: str) -> DataFrame:
    """Each invoice's stock code of every line, repeats kept, sorted."""
    return B.collect_items(invoice_lines(spark, root), "invoice_no", "stock_code")


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """All code sets contained in at least 2% of invoices, with their frequency."""
    _, patterns = mined(spark, root, SUPPORT)
    return patterns.itemsets.select("items", "freq")


def _rule_columns(rules: DataFrame) -> DataFrame:
    return rules.select("antecedent", "consequent", "confidence", "lift", "support")


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Single-consequent rules among 2%-frequent sets with confidence at least 0.03."""
    _, patterns = mined(spark, root, SUPPORT)
    return _rule_columns(patterns.rules(CONFIDENCE))


def complete_baskets(spark: SparkSession, root: str) -> DataFrame:
    """For every invoice, the codes the 0.02/0.03 rules suggest adding."""
    basket_df, patterns = mined(spark, root, SUPPORT)
    return B.complete(basket_df, patterns.rules(CONFIDENCE), "invoice_no")


def _complete_carts(spark: SparkSession, root: str, support: float, confidence: float) -> DataFrame:
    _, patterns = mined(spark, root, support)
    done = B.complete(cart_sets(spark, root), patterns.rules(confidence), "probe_id")
    return done.select("probe_id", "prediction")


def complete_new_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Suggested codes for each new cart from rules mined at 0.02/0.03."""
    return _complete_carts(spark, root, SUPPORT, CONFIDENCE)


def complete_new_baskets_low(spark: SparkSession, root: str) -> DataFrame:
    """Suggested codes for each new cart from rules mined at 0.01/0.02."""
    return _complete_carts(spark, root, LOW_SUPPORT, LOW_CONFIDENCE)


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Itemset count, rule count and largest set size at each of the four thresholds.

    Mines once at the lowest support; each row equals a separate run.
    """
    _, patterns = mined(spark, root, min(s for s, _ in THRESHOLDS))
    return B.sweep(patterns, THRESHOLDS)


DESCRIPTIONS_OF_CODES = """
SELECT stock_code AS suggested_code, array_sort(collect_set(description)) AS descriptions
FROM {lines} WHERE array_contains(:codes, stock_code) GROUP BY stock_code
"""


def advise(lines: DataFrame, carts: DataFrame, patterns: B.Patterns, thresholds: list[tuple[float, float]]) -> DataFrame:
    """What the rules at each (support, confidence) pair suggest for a few ``carts(cart_id, items)``, and what those items are.

    One row per cart, pair and suggested code, with every description that ``lines`` record for the code.
    """
    advice = None
    for support, confidence in thresholds:
        done = B.complete(carts, patterns.at_support(support).rules(confidence), "cart_id")
        rows = done.select(
            "cart_id", "items", F.lit(support).alias("min_support"), F.lit(confidence).alias("min_confidence"), F.explode("prediction").alias("suggested_code")
        )
        advice = rows if advice is None else advice.unionByName(rows)
    advice = cut_lineage(advice, "cart_advice")
    # As few as the items that a few carts can lead to.
    codes = [row[0] for row in advice.select("suggested_code").distinct().collect()]
    described = query(lines.sparkSession, DESCRIPTIONS_OF_CODES, {"lines": lines}, {"codes": codes or [""]})
    none = F.array().cast("array<string>")
    return advice.join(described, "suggested_code", "left").select(
        "cart_id", "items", "min_support", "min_confidence", "suggested_code", F.coalesce("descriptions", none).alias("descriptions")
    )


def typed_cart_advice(spark: SparkSession, root: str) -> DataFrame:
    """Advice for three carts typed in by hand: the item on most invoices, the next two, and the next three."""
    basket_df, patterns = mined(spark, root, LOW_SUPPORT)
    counts = basket_df.select(F.explode("items").alias("code")).groupBy("code").count()
    codes = [row["code"] for row in counts.orderBy(F.desc("count"), "code").limit(6).collect()]
    typed = [("0", codes[:1]), ("1", codes[1:3]), ("2", codes[3:])]
    carts = literal_table(spark, typed, "cart_id string, items array<string>")
    return advise(invoice_lines(spark, root), carts, patterns, [(SUPPORT, CONFIDENCE), (LOW_SUPPORT, LOW_CONFIDENCE)])


def describe_probe_items(spark: SparkSession, root: str) -> DataFrame:
    """Every description each code in the probe carts has on invoice lines."""
    codes = cart_sets(spark, root).select(F.explode("items").alias("stock_code")).where(F.col("stock_code").isNotNull())
    return B.describe_items(invoice_lines(spark, root), codes, "stock_code", "description")


def rule_item_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Each 0.02/0.03 rule with every recorded description of its consequent code."""
    _, patterns = mined(spark, root, SUPPORT)
    rules = patterns.rules(CONFIDENCE).select(
        "antecedent", "consequent", "confidence", F.col("consequent")[0].alias("stock_code")
    )
    described = (
        invoice_lines(spark, root)
        .where(F.col("description").isNotNull())
        .select("stock_code", "description")
        .join(rules.select("stock_code").distinct(), "stock_code", "left_semi")
        .distinct()
    )
    return rules.join(described, "stock_code", "left").select("antecedent", "consequent", "confidence", "description")


def basket_rule_mining(spark: SparkSession, root: str) -> DataFrame:
    """The whole basket job, writing each intermediate table.

    Reads invoice lines with their declared schema, writes the basket table,
    mines once at the lowest support and writes the itemsets and rules of
    each threshold, then writes and returns the completions of the probe
    carts under the 0.02/0.03 rules.
    """
    out = work_dir(spark, "basket_rule_mining")
    write_parquet(B.baskets(invoice_lines(spark, root), "invoice_no", "stock_code"), f"{out}/baskets")
    basket_df = spark.read.parquet(f"{out}/baskets")
    lowest = B.mine(basket_df, min(s for s, _ in THRESHOLDS))
    write_parquet(lowest.itemsets, f"{out}/itemsets_lowest")
    lowest.itemsets = spark.read.parquet(f"{out}/itemsets_lowest")
    write_parquet(lowest.rules(min(c for _, c in THRESHOLDS)), f"{out}/rules_lowest")
    rules = spark.read.parquet(f"{out}/rules_lowest")
    for support, confidence in THRESHOLDS:
        tag = f"support={support}_confidence={confidence}"
        at = lowest.at_support(support)
        write_parquet(at.itemsets, f"{out}/itemsets/{tag}")
        reached = (F.col("freq") >= at.min_freq) & (F.col("confidence") >= F.lit(confidence))
        write_parquet(_rule_columns(rules.where(reached)), f"{out}/rules/{tag}")
    rules = spark.read.parquet(f"{out}/rules/support={SUPPORT}_confidence={CONFIDENCE}")
    done = B.complete(cart_sets(spark, root), rules, "probe_id").select("probe_id", "prediction")
    write_parquet(done, f"{out}/completions")
    return spark.read.parquet(f"{out}/completions")


def cancelled_basket_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules at 0.02/0.03 over cancelled invoices alone: which items are returned together.

    Items that were returned together only once form no pattern.
    """
    cancelled = invoice_lines(spark, root).where(F.startswith("invoice_no", F.lit("C")))
    basket_df = cut_lineage(B.baskets(cancelled, "invoice_no", "stock_code"), "cancelled_baskets")
    patterns = B.mine(basket_df, SUPPORT, least=2)
    patterns.itemsets = cut_lineage(patterns.itemsets, "cancelled_itemsets")
    return _rule_columns(patterns.rules(CONFIDENCE))


def basket_completion_eval(spark: SparkSession, root: str) -> DataFrame:
    """How often rules from earlier invoices suggest an item taken out of a later one, at each threshold.

    An invoice's day is the earliest on its lines; invoices without one take no part.
    """
    day = F.min(month_day_year("invoice_date")).alias("day")
    dated = cut_lineage(B.baskets(invoice_lines(spark, root), "invoice_no", "stock_code", also=[day]), "dated_baskets")
    test_from = F.lit(TEST_FROM).cast("date")
    patterns = B.mine(dated.where(F.col("day") < test_from), min(s for s, _ in THRESHOLDS))
    patterns.itemsets = cut_lineage(patterns.itemsets, "itemsets")
    return B.completion_hits(patterns, dated.where(F.col("day") >= test_from), THRESHOLDS, "invoice_no")


# ---------------------------------------------------------------------------
# The same results in SQL over tables invoice_lines and cart_probes (test oracles).
# Itemsets are grown level by level: a frequent set of k+1 codes extends a
# frequent set of k codes by a larger code, so extending only frequent sets
# finds them all.

MAX_LEVELS = 8

BUILD_BASKETS_SQL = """
SELECT invoice_no,
       COALESCE(list_sort(list_distinct(list(stock_code) FILTER (WHERE stock_code IS NOT NULL))), []::VARCHAR[]) AS items
FROM invoice_lines
GROUP BY invoice_no
"""

COLLECT_INVOICE_ITEMS_SQL = """
SELECT invoice_no,
       COALESCE(list_sort(list(stock_code) FILTER (WHERE stock_code IS NOT NULL)), []::VARCHAR[]) AS items
FROM invoice_lines
GROUP BY invoice_no
"""


def itemsets_sql(min_support: float, levels: int = MAX_LEVELS) -> str:
    """SQL for the frequent itemsets (items, freq) at ``min_support``, as CTEs plus a final select."""
    ctes = [
        "pairs AS (SELECT DISTINCT invoice_no, stock_code FROM invoice_lines WHERE stock_code IS NOT NULL)",
        "n AS (SELECT COUNT(DISTINCT invoice_no) AS n FROM invoice_lines)",
        f"m AS (SELECT CAST(ceil(CAST('{min_support}' AS DECIMAL(18,6)) * n) AS BIGINT) AS m FROM n)",
        "o1 AS (SELECT invoice_no, [stock_code] AS items FROM pairs)",
        "f1 AS (SELECT items, COUNT(*) AS freq FROM o1 GROUP BY items HAVING COUNT(*) >= (SELECT m FROM m))",
    ]
    for k in range(2, levels + 1):
        ctes.append(
            f"o{k} AS (SELECT o.invoice_no, list_append(o.items, p.stock_code) AS items "
            f"FROM o{k-1} o JOIN f{k-1} f ON o.items = f.items "
            f"JOIN pairs p ON p.invoice_no = o.invoice_no AND p.stock_code > o.items[{k-1}])"
        )
        ctes.append(
            f"f{k} AS (SELECT items, COUNT(*) AS freq FROM o{k} GROUP BY items HAVING COUNT(*) >= (SELECT m FROM m))"
        )
    union = " UNION ALL ".join(f"SELECT items, freq FROM f{k}" for k in range(1, levels + 1))
    ctes.append(f"itemsets AS ({union})")
    return "WITH " + ",\n".join(ctes)


def rules_sql(min_support: float, min_confidence: float) -> str:
    return (
        itemsets_sql(min_support)
        + """,
whole AS (SELECT items, freq, unnest(items) AS y FROM itemsets WHERE len(items) >= 2),
rules AS (
  SELECT list_filter(w.items, lambda x: x <> w.y) AS antecedent, [w.y] AS consequent,
         w.freq / a.freq AS confidence,
         (w.freq / a.freq) / (s.freq / (SELECT n FROM n)) AS lift,
         w.freq / (SELECT n FROM n) AS support,
         w.freq AS freq
  FROM whole w
  JOIN itemsets a ON a.items = list_filter(w.items, lambda x: x <> w.y)
  JOIN itemsets s ON s.items = [w.y]
)"""
    )


FREQUENT_ITEMSETS_SQL = itemsets_sql(SUPPORT) + "\nSELECT items, freq FROM itemsets"

ASSOCIATION_RULES_SQL = (
    rules_sql(SUPPORT, CONFIDENCE)
    + f"\nSELECT antecedent, consequent, confidence, lift, support FROM rules WHERE confidence >= {CONFIDENCE}"
)


def _completion_sql(support: float, confidence: float, source: str, id_col: str, with_items: bool) -> str:
    items_col = "b.items, " if with_items else ""
    return (
        rules_sql(support, confidence)
        + f""",
sets AS (SELECT {id_col},
                COALESCE(list_sort(list_distinct(list_filter(items, lambda x: x IS NOT NULL))), []::VARCHAR[]) AS items
         FROM {source}),
hits AS (
  SELECT b.{id_col}, r.consequent[1] AS y
  FROM sets b JOIN rules r ON r.confidence >= {confidence} AND list_has_all(b.items, r.antecedent)
)
SELECT b.{id_col}, {items_col}
       COALESCE(list_sort(list_distinct(list(h.y) FILTER (WHERE h.y IS NOT NULL AND NOT list_contains(b.items, h.y)))),
                []::VARCHAR[]) AS prediction
FROM sets b LEFT JOIN hits h ON h.{id_col} = b.{id_col}
GROUP BY b.{id_col}, b.items
"""
    )


_BASKETS_CTE = f"({BUILD_BASKETS_SQL}) AS baskets_source"

COMPLETE_BASKETS_SQL = _completion_sql(SUPPORT, CONFIDENCE, _BASKETS_CTE, "invoice_no", True)
COMPLETE_NEW_BASKETS_SQL = _completion_sql(SUPPORT, CONFIDENCE, "cart_probes", "probe_id", False)
COMPLETE_NEW_BASKETS_LOW_SQL = _completion_sql(LOW_SUPPORT, LOW_CONFIDENCE, "cart_probes", "probe_id", False)
BASKET_RULE_MINING_SQL = COMPLETE_NEW_BASKETS_SQL


def _sweep_sql() -> str:
    low = min(s for s, _ in THRESHOLDS)
    parts = []
    for s, c in THRESHOLDS:
        cut = f"CAST(ceil(CAST('{s}' AS DECIMAL(18,6)) * (SELECT n FROM n)) AS BIGINT)"
        parts.append(
            f"SELECT CAST({s} AS DOUBLE) AS min_support, CAST({c} AS DOUBLE) AS min_confidence, "
            f"(SELECT COUNT(*) FROM itemsets WHERE freq >= {cut}) AS itemsets, "
            f"(SELECT COUNT(*) FROM rules WHERE freq >= {cut} AND confidence >= {c}) AS rules, "
            f"(SELECT CAST(MAX(len(items)) AS INTEGER) FROM itemsets WHERE freq >= {cut}) AS largest_itemset"
        )
    return rules_sql(low, min(c for _, c in THRESHOLDS)) + "\n" + "\nUNION ALL\n".join(parts)


THRESHOLD_SWEEP_SQL = _sweep_sql()

DESCRIBE_PROBE_ITEMS_SQL = """
SELECT DISTINCT l.stock_code, l.description
FROM invoice_lines l
WHERE l.stock_code IN (SELECT DISTINCT unnest(items) FROM cart_probes)
"""

RULE_ITEM_DESCRIPTIONS_SQL = (
    rules_sql(SUPPORT, CONFIDENCE)
    + f""",
described AS (SELECT DISTINCT stock_code, description FROM invoice_lines WHERE description IS NOT NULL)
SELECT r.antecedent, r.consequent, r.confidence, d.description
FROM rules r LEFT JOIN described d ON d.stock_code = r.consequent[1]
WHERE r.confidence >= {CONFIDENCE}
"""
)
