"""Jobs that follow workloads, models and messages over time, against SQL and brute force."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from oracle_compare import assert_same_rows, duck_for

from quarry.functions.dates import clock_seconds
from quarry.operators import baskets as B
from quarry.plans import basket_jobs, clustering_jobs, road_reports, stream_jobs


@pytest.mark.parametrize(
    "job,sql",
    [
        (road_reports.event_clearance_times, road_reports.EVENT_CLEARANCE_TIMES_SQL),
        (stream_jobs.topic_quality_by_hour, stream_jobs.TOPIC_QUALITY_BY_HOUR_SQL),
        (stream_jobs.crime_points_refresh, stream_jobs.CRIME_POINTS_REFRESH_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_jobs_match_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_for(sf001), sql)


def test_clock_seconds(spark):
    texts = {
        "01/01/1970 12:00:01 AM": 1,
        "01/02/1970 12:00:00 pm": 129600,
        "02/30/2016 01:00:00 AM": None,
        "1/2/1970 12:00:00 PM": None,
        "01/02/1970 13:00:00 PM": None,
        "01/02/1970 12:00:00 PM\n": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(clock_seconds("t")).collect()] == list(texts.values())


def test_completion_hits_equal_every_case_tried_in_turn(spark):
    rng = np.random.default_rng(5)
    sets = [sorted({"abcdefg"[i] for i in rng.integers(0, 7, rng.integers(0, 6))}) for _ in range(60)]
    train, test = sets[:40], sets[40:]
    frames = [spark.createDataFrame([(i, s) for i, s in enumerate(x)], "id int, items array<string>") for x in (train, test)]
    thresholds = [(0.5, 0.6), (0.2, 0.5), (0.05, 0.1)]
    patterns = B.mine(frames[0], 0.05)
    rules = [(set(r.antecedent), r.consequent[0], r.freq, r.confidence) for r in patterns.rules(0.0).collect()]
    expected = []
    for support, confidence in thresholds:
        usable = [(x, y) for x, y, freq, c in rules if freq >= B.min_count(support, 40) and c >= confidence]
        cases = hits = suggestions = 0
        for basket in test:
            for y in basket if len(basket) > 1 else []:
                cart = set(basket) - {y}
                suggested = {c for x, c in usable if x <= cart} - cart
                cases, hits, suggestions = cases + 1, hits + (y in suggested), suggestions + len(suggested)
        expected.append((support, confidence, 40, cases, hits, suggestions, hits / cases))
    assert expected[-1][4] > 0
    assert [tuple(r) for r in B.completion_hits(patterns, frames[1], thresholds, "id").collect()] == expected


def test_completion_eval_counts_every_item_of_later_baskets(spark, sf001):
    rows = basket_jobs.basket_completion_eval(spark, sf001).collect()
    assert [(r.min_support, r.min_confidence) for r in rows] == basket_jobs.THRESHOLDS
    assert len({(r.training_baskets, r.cases) for r in rows}) == 1 and rows[0].cases > 0


def test_cancelled_rules_come_from_cancelled_baskets(spark, sf001):
    carts = [set(r["items"]) for r in basket_jobs.build_baskets(spark, sf001).where("invoice_no like 'C%'").collect()]
    rules = basket_jobs.cancelled_basket_rules(spark, sf001).collect()
    least = max(2, B.min_count(0.02, len(carts)))
    for r in rules:
        both = sum(set(r.antecedent) | set(r.consequent) <= c for c in carts)
        assert both >= least and r.support == pytest.approx(both / len(carts))
        assert r.confidence == pytest.approx(both / sum(set(r.antecedent) <= c for c in carts))


def test_tier_changes_share_tiers_between_halves(spark, sf001):
    rows = clustering_jobs.organization_tier_changes(spark, sf001).collect()
    assert rows
    tier_of = {}
    for r in rows:
        assert r.first_tier != r.second_tier
        for total, tier, center in ((r.first_total, r.first_tier, r.first_center), (r.second_total, r.second_tier, r.second_center)):
            assert tier_of.setdefault(total, (tier, center)) == (tier, center)
    tiers = [tier_of[total] for total in sorted(tier_of)]
    assert tiers == sorted(tiers)


def test_cluster_profile(spark, sf001):
    clusters = defaultdict(set)
    for r in clustering_jobs.crime_point_clusters(spark, sf001).collect():
        clusters[r.cluster].add(r.dr_number)
    kinds = defaultdict(set)
    for r in spark.read.parquet(f"{sf001}/crime_reports.parquet").select("dr_number", "crime_code_description").collect():
        kinds[r.crime_code_description].add(r.dr_number)
    everyone = set().union(*clusters.values())
    expected = {
        (c, kind): (len(ids & own), len(ids & own) / len(own), len(ids & everyone) / len(everyone))
        for c, own in clusters.items()
        for kind, ids in kinds.items()
        if ids & own
    }
    rows = clustering_jobs.crime_cluster_profile(spark, sf001).collect()
    assert {(r.cluster, r.crime_code_description): (r.reports, r.share, r.overall_share) for r in rows} == expected
    assert len(rows) == len(expected)


def test_centre_drift(spark, sf001):
    rows = stream_jobs.batch_centre_drift(spark, sf001).collect()
    centres = defaultdict(dict)
    for r in rows:
        centres[r.partition, r.batch_no][r.cluster] = (r.center_lat, r.center_lon)
    for r in rows:
        before = centres.get((r.partition, r.batch_no - 1), {})
        nearest = min(((math.dist((r.center_lat, r.center_lon), c), i) for i, c in before.items()), default=(None, None))
        assert r.previous_cluster == nearest[1]
        assert r.distance == (nearest[0] if nearest[0] is None else pytest.approx(nearest[0]))
    assert any(r.distance is not None for r in rows)
