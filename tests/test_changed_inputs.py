"""Jobs answer from the files as they are now, and requests may name any id."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from oracle_compare import assert_same_rows, duck_for

from quarry.plans import clustering_jobs, recommender_jobs


def test_replaced_crime_reports_change_the_export(spark, sf0001, odd, tmp_path):
    for root in (sf0001, odd):
        shutil.copyfile(f"{root}/crime_reports.parquet", f"{tmp_path}/crime_reports.parquet")
        assert_same_rows(clustering_jobs.crime_points_export(spark, str(tmp_path)), duck_for(root), clustering_jobs.CRIME_POINTS_EXPORT_SQL)


@pytest.fixture(scope="module")
def asked(sf0001, tmp_path_factory):
    """The tables with requests for one known and for unknown ids, some beyond 32 bits."""
    root = tmp_path_factory.mktemp("asked")
    for name in ("ratings", "movies"):
        shutil.copyfile(f"{sf0001}/{name}.parquet", root / f"{name}.parquet")
    rows = pq.read_table(root / "ratings.parquet").to_pylist()
    titled = set(pq.read_table(root / "movies.parquet")["movie_id"].to_pylist())
    known = next(r for r in rows if r["rating"] is not None and r["movie_id"] in titled)
    users = [known["user_id"], 3_000_000_000, -5, known["user_id"]]
    movies = [known["movie_id"], known["movie_id"], known["movie_id"], 2**40]
    table = pa.table({"request_id": [1, 2, 3, 4], "user_id": users, "movie_id": movies, "list_size": pa.array([3] * 4, pa.int32())})
    pq.write_table(table, root / "rating_requests.parquet")
    return str(root)


@pytest.mark.parametrize(
    "job,answered",
    [
        (recommender_jobs.predict_ratings, {1}),
        (recommender_jobs.recommend_for_users, {1, 4}),
        (recommender_jobs.recommend_unseen_for_users, {1, 4}),
        (recommender_jobs.recommend_for_items, {1, 2, 3}),
        (recommender_jobs.recommendations_json, {1, 4}),
    ],
)
def test_unknown_ids_get_no_answer(spark, asked, job, answered):
    assert {r.request_id for r in job(spark, asked).collect()} == answered


def test_new_ratings_change_the_recommender(spark, asked):
    before = recommender_jobs.recommend_all_users(spark, asked)
    users = before.select("user_id").distinct().count()
    path = os.path.join(asked, "ratings.parquet")
    table = pq.read_table(path)
    new = table.slice(0, 1).set_column(0, "user_id", pa.array([987_654], pa.int64())).set_column(2, "rating", pa.array([5.0]))
    pq.write_table(pa.concat_tables([table, new.cast(table.schema)]), path)
    after = recommender_jobs.recommend_all_users(spark, asked)
    assert after.select("user_id").distinct().count() == users + 1


def test_every_movie_gets_its_ten_best_users(spark, asked):
    model = recommender_jobs._service(spark, asked).model
    users = {r.id: r.features for r in model.userFactors.collect()}
    lists = recommender_jobs.recommend_all_items(spark, asked).toPandas()
    for item in model.itemFactors.limit(5).collect():
        got = lists[lists["movie_id"] == item.id].sort_values("rank")
        best = sorted((sum(a * b for a, b in zip(f, item.features)) for f in users.values()), reverse=True)[:10]
        assert got["score"].tolist() == pytest.approx(best, abs=1e-4) and len(got) == min(10, len(users))
