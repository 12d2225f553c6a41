"""Recommender: split properties, scores equal factor products, top-k equals brute force."""

from __future__ import annotations

import json

import numpy as np
import pytest
from oracle_compare import assert_same_rows, duck_for
from pyspark.sql import functions as F

from quarry.operators import similar
from quarry.operators.reports import value_at_rank
from quarry.operators.similar import most_similar
from quarry.plans import recommender_jobs as rj


def _factors(model):
    users = {r.id: np.array(r.features) for r in model.model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.model.itemFactors.collect()}
    return users, items


@pytest.mark.parametrize(
    "query,sql",
    [(rj.conform_movies, rj.CONFORM_MOVIES_SQL), (rj.ratings_with_titles, rj.RATINGS_WITH_TITLES_SQL),
     (rj.user_history, rj.USER_HISTORY_SQL), (rj.item_history, rj.ITEM_HISTORY_SQL)],
    ids=["conform_movies", "ratings_with_titles", "user_history", "item_history"],
)
def test_relational_parts_match_sql(spark, sf001, odd, query, sql):
    assert_same_rows(query(spark, sf001), duck_for(sf001), sql)
    assert_same_rows(query(spark, odd), duck_for(odd), sql)


def test_split_is_whole_repeatable_and_about_a_fifth(spark, sf001):
    tagged = rj.split_ratings(spark, sf001)
    rows = tagged.groupBy("split").count().collect()
    counts = {r.split: r["count"] for r in rows}
    total = sum(counts.values())
    assert total == rj.ratings(spark, sf001).count()
    assert abs(counts["test"] / total - 0.2) <= 0.01
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        again = {r.split: r["count"] for r in rj.split_ratings(spark, sf001).groupBy("split").count().collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert again == counts


def test_scores_are_factor_products_and_top_lists_exact(spark, sf001):
    model = rj._service(spark, sf001)
    users, items = _factors(model)
    preds = rj.predict_ratings(spark, sf001).collect()
    assert preds
    for r in preds[:50]:
        assert r.prediction == pytest.approx(float(users[r.user_id] @ items[r.movie_id]), rel=1e-4, abs=1e-4)
    item_ids = np.array(sorted(items))
    mat = np.stack([items[i] for i in item_ids])
    lists = rj.recommend_all_users(spark, sf001).toPandas()
    for uid, part in list(lists.groupby("user_id"))[:40]:
        scores = mat @ users[uid]
        best = np.sort(scores)[::-1][: len(part)]
        got = part.sort_values("rank")["score"].to_numpy()
        assert np.allclose(got, best, rtol=1e-4, atol=1e-4)
        assert (np.diff(got) <= 1e-6).all()


def test_unseen_lists_against_brute_force(spark, sf001):
    model = rj._service(spark, sf001)
    users, items = _factors(model)
    rated = rj.ratings(spark, sf001).select("user_id", "movie_id").toPandas()
    seen = rated.groupby("user_id")["movie_id"].apply(set).to_dict()
    catalogue = set(rj.movies(spark, sf001).toPandas().movie_id)
    reqs = rj.requests(spark, sf001).toPandas()
    got = rj.recommend_unseen_for_users(spark, sf001).toPandas()
    for _, req in reqs.head(60).iterrows():
        mine = got[got.request_id == req.request_id].sort_values("rank")
        if req.user_id not in users:
            assert mine.empty
            continue
        cands = [i for i in items if i in catalogue and i not in seen.get(req.user_id, set())]
        scores = np.sort(np.array([users[req.user_id] @ items[i] for i in cands]))[::-1][: req.list_size]
        assert list(mine["rank"]) == list(range(1, len(scores) + 1))
        assert np.allclose(mine.score.to_numpy(), scores, rtol=1e-4, atol=1e-4)
        assert not (set(mine.movie_id) & seen.get(req.user_id, set()))


def test_cold_requests_return_nothing(spark, sf001):
    users, items = _factors(rj._service(spark, sf001))
    reqs = rj.requests(spark, sf001).toPandas()
    answered = set(rj.recommend_for_users(spark, sf001).toPandas().request_id)
    cold = set(reqs[~reqs.user_id.isin(list(users))].request_id)
    assert cold and not (answered & cold)
    predicted = set(rj.predict_ratings(spark, sf001).toPandas().request_id)
    known = set(reqs[reqs.user_id.isin(list(users)) & reqs.movie_id.isin(list(items))].request_id)
    assert predicted == known


def test_json_reply_matches_rows(spark, sf001):
    rows = rj.recommend_for_users(spark, sf001).toPandas()
    replies = rj.recommendations_json(spark, sf001).collect()
    assert len(replies) == rows.request_id.nunique()
    for r in replies[:30]:
        payload = json.loads(r.payload)
        mine = rows[rows.request_id == r.request_id].sort_values("rank")
        assert [p["rank"] for p in payload] == list(mine["rank"])
        assert [p["movie_id"] for p in payload] == list(mine.movie_id)
        assert [p["title"] for p in payload] == list(mine.title)
        assert all(set(p) == {"movie_id", "title", "rank"} for p in payload)


def test_pair_predictions_beat_the_mean_on_rated_pairs(spark, sf001):
    preds = rj.predict_ratings(spark, sf001)
    rated = rj.ratings(spark, sf001).where(F.col("rating").isNotNull())
    mean = rated.agg(F.avg("rating")).first()[0]
    pairs = preds.join(rated, ["user_id", "movie_id"])
    stats = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("model"),
        F.sqrt(F.avg(F.pow(F.lit(mean) - F.col("rating"), 2))).alias("mean"),
    ).first()
    assert stats.n > 0
    assert stats.model < stats["mean"]


def test_lists_of_users_equal_brute_force(spark, sf0001):
    model = rj._service(spark, sf0001).model
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    movies = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    best = {m: sorted((-float(f @ u) for u in users.values())) for m, f in movies.items()}
    found = {}
    for r in rj.recommend_all_items(spark, sf0001).collect():
        found.setdefault(r.movie_id, {})[r.rank] = r.score
        assert r.score == pytest.approx(float(movies[r.movie_id] @ users[r.user_id]), abs=1e-4)
    assert found.keys() == movies.keys()
    for movie, scores in found.items():
        assert [scores[i] for i in sorted(scores)] == pytest.approx([-x for x in best[movie][: rj.TOP_K]], abs=1e-4)
        assert sorted(scores) == list(range(1, len(scores) + 1))

    titles = {r.movie_id: r.title for r in rj.movies(spark, sf0001).collect()}
    asked = {r.request_id: r for r in rj.requests(spark, sf0001).collect()}
    answers = {}
    for r in rj.recommend_for_items(spark, sf0001).collect():
        assert (r.movie_id, r.title) == (asked[r.request_id].movie_id, titles[r.movie_id])
        answers.setdefault(r.request_id, {})[r.rank] = r.score
    for request, r in asked.items():
        known = r.movie_id in movies and r.movie_id in titles and r.list_size > 0
        expected = [-x for x in best[r.movie_id][: r.list_size]] if known else []
        scores = answers.get(request, {})
        assert [scores[i] for i in sorted(scores)] == pytest.approx(expected, abs=1e-4)


def test_requests_without_length_get_no_lists(spark, sf0001):
    wants = spark.createDataFrame([(1, 0), (2, -1)], "user_id bigint, n int")
    assert rj._service(spark, sf0001).items_for_each(wants).isEmpty()


def test_refit_gain_counts(spark, sf001):
    rated = [tuple(r) for r in rj.ratings(spark, sf001).where("rating is not null").select("timestamp", "user_id", "movie_id").collect()]
    times = sorted(t for t, _, _ in rated)
    old, new = (times[-(-len(times) * x // 10) - 1] for x in (8, 9))
    test = [(u, m) for t, u, m in rated if t > new]

    def scored(until):
        users, movies = ({r[i] for r in rated if r[0] <= until} for i in (1, 2))
        return sum(u in users and m in movies for u, m in test)

    row = rj.recommender_refit_gain(spark, sf001).first()
    assert tuple(row)[:3] == (len(test), scored(old), scored(new))
    assert 0 < row.old_rmse < 5 and 0 < row.new_rmse < 5


def test_value_at_rank(spark):
    values = [-(2**63), -5, -5, -1, 0, 0, 7, 65536, 2**40, 2**63 - 1]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    assert [value_at_rank(df, "v", i) for i in range(1, 11)] == values


def test_tuning_scores_the_same_rows_with_every_setting(spark, sf001):
    rows = rj.recommender_tuning(spark, sf001).collect()
    evaluated = rj.recommender_holdout_eval(spark, sf001).first()
    assert {(r.model_rank, r.regularization) for r in rows} == {(n, x) for n in (5, 10, 20) for x in (0.01, 0.1, 1.0)}
    assert {r.scored_rows for r in rows} == {evaluated.scored_rows}
    assert [r.rmse for r in rows if r.is_best] == [min(r.rmse for r in rows)]
    assert min(r.rmse for r in rows) < evaluated.baseline_rmse
    assert next(r.rmse for r in rows if (r.model_rank, r.regularization) == (10, 0.1)) == pytest.approx(evaluated.rmse, rel=0.02)


def test_similar_movies_match_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_same_rows(rj.similar_movies(spark, root), duck_for(root), rj.SIMILAR_MOVIES_SQL, digits=9)


def test_similar_items_of_odd_ratings(spark):
    rows = [(u, m, r, t) for u in range(5) for m, r, t in ((1, 4.0, 1), (1, 2.0, 2), (1, 3.0, 2), (2, 3.0, 1), (3, 0.0, 1), (4, float("nan"), 1), (5, None, 1))]
    rows += [(9, 1, 4.0, 1), (8, 6, 1.0, 1)]
    got = most_similar(spark.createDataFrame(rows, "user_id long, movie_id long, rating double, timestamp long"), "user_id", "movie_id", 10, 5)
    # Movie 1 has a sixth user; its latest ratings of 3 beat the earlier 4, and on a tie the 2.
    cosine = round(5 * 9 / ((5 * 9 + 16) ** 0.5 * (5 * 9) ** 0.5), 9)
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1, 2, cosine, 5), (2, 1, 1, cosine, 5)]


def test_tasks_share_the_pairs_of_similar_items(spark, monkeypatch):
    monkeypatch.setattr(similar, "PAIRS", 100)
    rated = spark.createDataFrame([(u, m) for u in range(90) for m in range(20)], "user long, item long")
    # 190 pairs a user.
    assert similar._dealt(rated).rdd.getNumPartitions() == 171
