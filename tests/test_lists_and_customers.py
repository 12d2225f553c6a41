"""Best-scored lists, newcomers, customers, open events and typed carts."""

from __future__ import annotations

import numpy as np
import pytest
from oracle_compare import assert_same_rows, duck_for
from quarry.plans import basket_jobs, customer_jobs, later_ratings, open_events, recommender_jobs


@pytest.mark.parametrize(
    "job,sql",
    [
        (customer_jobs.customer_scores, customer_jobs.CUSTOMER_SCORES_SQL),
        (customer_jobs.next_purchase_rules, customer_jobs.NEXT_PURCHASE_RULES_SQL),
        (open_events.organization_open_load, open_events.ORGANIZATION_OPEN_LOAD_SQL),
    ],
    ids=["customer_scores", "next_purchase_rules", "organization_open_load"],
)
def test_jobs_match_sql(spark, sf0001, odd, job, sql):
    for root in (sf0001, odd):
        assert_same_rows(job(spark, root), duck_for(root), sql)


def test_newcomers_get_lists_from_the_model_as_it_was(spark, sf0001):
    rated, until, model = later_ratings.older_model(spark, sf0001)
    got = later_ratings.newcomer_recommendations(spark, sf0001).toPandas()
    rows = rated.toPandas()
    new = rows[rows.groupby("user_id").timestamp.transform("min") > until]
    vectors = {r.movie_id: np.array(r.vector, float) for r in model.item_vectors().collect()}
    everything = recommender_jobs.ratings(spark, sf0001).toPandas()
    errors, plain = [], []
    mean = rows[rows.timestamp <= until].rating.mean()
    known = new[new.movie_id.isin(vectors)]
    assert set(got.user_id) == set(known.user_id) and len(got)
    for user, own in known.groupby("user_id"):
        v = np.stack([vectors[m] for m in own.movie_id])
        fitted = np.linalg.solve(v.T @ v + 0.1 * len(own) * np.eye(v.shape[1]), v.T @ own.rating.to_numpy())
        errors += list(v @ fitted - own.rating)
        plain += list(mean - own.rating)
        seen = set(everything[everything.user_id == user].movie_id)
        best = sorted((float(x @ fitted) for m, x in vectors.items() if m not in seen), reverse=True)[:10]
        found = got[got.user_id == user].sort_values("rank")
        assert not seen & set(found.movie_id) and np.allclose(found.score, best, atol=1e-4)
    assert np.square(errors).mean() < np.square(plain).mean()


def test_ranking_counts_liked_movies_in_the_lists(spark, sf0001):
    rated, until, _ = later_ratings.older_model(spark, sf0001)
    rows = rated.toPandas()
    old, late = rows[rows.timestamp <= until], rows[(rows.timestamp > until) & (rows.rating >= 4)]
    pairs = set(zip(old.user_id, old.movie_id))
    liked = {(u, m) for u, m in zip(late.user_id, late.movie_id) if u in set(old.user_id) and (u, m) not in pairs}
    counts = old.groupby("movie_id").size()
    popular = sorted(counts.index, key=lambda m: (-counts[m], m))
    hits = sum(m in [x for x in popular if (u, x) not in pairs][:10] for u, m in liked)
    got = later_ratings.recommender_ranking_eval(spark, sf0001).first()
    assert (got.users, got.liked_pairs, got.popular_hits) == (len({u for u, _ in liked}), len(liked), hits)
    assert 0 <= got.model_hits <= len(liked)


def test_typed_carts_get_described_advice(spark, sf0001):
    got = basket_jobs.typed_cart_advice(spark, sf0001).toPandas()
    assert dict(zip(got.cart_id, got["items"].map(len))).items() <= {"0": 1, "1": 2, "2": 3}.items() and len(got)
    strict, loose = (set(zip(x.cart_id, x.suggested_code)) for x in (got[got.min_support == 0.02], got[got.min_support == 0.01]))
    assert strict <= loose
    lines = basket_jobs.invoice_lines(spark, sf0001).toPandas()
    for code, descriptions in zip(got.suggested_code, got.descriptions):
        assert list(descriptions) == sorted(set(lines[lines.stock_code == code].description.dropna()))
