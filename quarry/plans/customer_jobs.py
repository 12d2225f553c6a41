"""What the retail invoices say about customers: who is worth keeping, and what they buy next.

The ``*_SQL`` constants state the same results in SQL over a table ``invoice_lines``,
as test oracles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import month_day_year
from quarry.operators.baskets import min_count
from quarry.operators.prepare import dense_sequence
from quarry.plans.basket_jobs import invoice_lines
from quarry.session import cut_lineage

# Jobs this module offers, by name.
JOBS = ["customer_scores", "next_purchase_rules"]

GRADES = 5
# Share of customers that a follow-up rule holds for at least, and its confidence.
RULE_SUPPORT, RULE_CONFIDENCE = 0.02, 0.03


def _dated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines of known customers with their day."""
    return invoice_lines(spark, root).withColumn("day", month_day_year("invoice_date")).where("customer_id is not null and day is not null")


def _grade(customers: DataFrame, measure: str, worst_first: Column, name: str) -> DataFrame:
    """Add the grade ``name``, 1 to 5, by the share of customers with a worse ``measure``.

    Places come from a distributed sort, and equal values take the first of theirs.
    """
    places = dense_sequence(customers.select(measure), [worst_first], "place")
    worse = cut_lineage(places.groupBy(measure).agg(F.min("place").alias("worse")), f"{name}s")
    grade = 1 + F.floor(F.lit(GRADES) * F.col("worse") / F.lit(max(1, customers.count())))
    return customers.join(worse, measure).withColumn(name, grade.cast("int")).drop("worse")


def customer_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every customer graded from 1 to 5 by how recently, how often and for how much they buy.

    Only lines with a positive quantity are purchases; returns lower what was spent.
    """
    bought = F.col("quantity") > 0
    price = F.nanvl("unit_price", F.lit(0.0)).cast("decimal(20,6)")
    customers = (
        _dated_lines(spark, root)
        .groupBy("customer_id")
        .agg(
            F.max(F.when(bought, F.col("day"))).alias("last"),
            F.count_distinct(F.when(bought, F.col("invoice_no"))).alias("invoices"),
            # Summed exactly, so that neither the order of lines nor rounding makes a difference.
            F.round(F.sum(F.col("quantity") * price), 2).cast("double").alias("spent"),
        )
        .where("last is not null")
    )
    customers = cut_lineage(customers, "customers")
    latest = customers.agg(F.max("last")).first()[0]
    customers = cut_lineage(customers.withColumn("recency_days", F.datediff(F.lit(latest), "last")), "customer_measures")
    graded = _grade(customers, "recency_days", F.desc("recency_days"), "recency_score")
    graded = _grade(graded, "invoices", F.asc("invoices"), "invoices_score")
    graded = _grade(graded, "spent", F.asc("spent"), "spent_score")
    return graded.select("customer_id", "recency_days", "invoices", "spent", "recency_score", "invoices_score", "spent_score")


CUSTOMER_SCORES_SQL = """
WITH dated AS (
    SELECT *, TRY_STRPTIME(split_part(invoice_date, ' ', 1), '%m/%d/%Y')::DATE AS day
    FROM invoice_lines WHERE customer_id IS NOT NULL AND regexp_full_match(split_part(invoice_date, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')),
customers AS (
    SELECT customer_id, max(day) FILTER (quantity > 0) AS last, count(DISTINCT invoice_no) FILTER (quantity > 0) AS invoices,
           CAST(round(sum(quantity * CAST(CASE WHEN isnan(unit_price) THEN 0 ELSE unit_price END AS DECIMAL(20, 6))), 2) AS DOUBLE) AS spent
    FROM dated WHERE day IS NOT NULL GROUP BY customer_id HAVING last IS NOT NULL),
measured AS (SELECT *, CAST((SELECT max(last) FROM customers) - last AS INTEGER) AS recency_days, count(*) OVER () AS n FROM customers)
SELECT customer_id, recency_days, invoices, spent,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // n AS INTEGER) AS invoices_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // n AS INTEGER) AS spent_score
FROM measured
"""


def next_purchase_rules(spark: SparkSession, root: str) -> DataFrame:
    """What customers buy on a later day after an item, for pairs that enough of them bought in that order.

    A customer bought one item before another if their first day with the one is before
    their last day with the other, so one row per customer and item is enough.  Items
    with too few buyers are in no such pair and go before pairs are made.
    """
    bought = _dated_lines(spark, root).where("quantity > 0 and stock_code is not null")
    owned = cut_lineage(bought.groupBy("customer_id", "stock_code").agg(F.min("day").alias("first"), F.max("day").alias("last")), "customer_items")
    customers = _dated_lines(spark, root).where("quantity > 0").select("customer_id").distinct().count()
    least = max(2, min_count(RULE_SUPPORT, customers))
    buyers = cut_lineage(owned.groupBy("stock_code").agg(F.count("*").alias("buyers")).where(F.col("buyers") >= least), "item_buyers")
    owned = owned.join(buyers, "stock_code")
    earlier = owned.select("customer_id", F.col("stock_code").alias("first_code"), "first", F.col("buyers").alias("first_buyers"))
    later = owned.select("customer_id", F.col("stock_code").alias("later_code"), "last", F.col("buyers").alias("later_buyers"))
    pairs = (
        earlier.join(later, "customer_id")
        .where(F.col("first") < F.col("last"))
        .groupBy("first_code", "later_code", "first_buyers", "later_buyers")
        .agg(F.count("*").alias("customers"))
    )
    confidence = F.col("customers") / F.col("first_buyers")
    return pairs.where((F.col("customers") >= least) & (confidence >= RULE_CONFIDENCE)).select(
        "first_code",
        "later_code",
        "customers",
        confidence.alias("confidence"),
        (confidence / (F.col("later_buyers") / F.lit(float(customers)))).alias("lift"),
    )


NEXT_PURCHASE_RULES_SQL = """
WITH bought AS (
    SELECT DISTINCT customer_id, stock_code, TRY_STRPTIME(split_part(invoice_date, ' ', 1), '%m/%d/%Y')::DATE AS day
    FROM invoice_lines
    WHERE customer_id IS NOT NULL AND quantity > 0
      AND regexp_full_match(split_part(invoice_date, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')),
dated AS (SELECT * FROM bought WHERE day IS NOT NULL),
total AS (SELECT count(DISTINCT customer_id) AS n FROM dated),
buyers AS (SELECT stock_code, count(DISTINCT customer_id) AS buyers FROM dated GROUP BY stock_code),
pairs AS (
    SELECT a.stock_code AS first_code, b.stock_code AS later_code, count(DISTINCT a.customer_id) AS customers
    FROM dated a JOIN dated b ON a.customer_id = b.customer_id AND a.day < b.day
    GROUP BY ALL)
SELECT first_code, later_code, customers, customers / x.buyers AS confidence, customers / x.buyers / (y.buyers / n) AS lift
FROM pairs JOIN buyers x ON x.stock_code = first_code JOIN buyers y ON y.stock_code = later_code, total
WHERE customers >= greatest(2, (2 * n + 99) // 100) AND customers / x.buyers >= 0.03
"""
