"""K-means jobs: fixed-point checks, exact small cases and brute-force silhouettes."""

from __future__ import annotations

import numpy as np
import pytest
from oracle_compare import assert_same_rows, duck_for

from quarry.operators import clustering as C
from quarry.plans import clustering_jobs as cj


def _brute_silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    d = ((points[:, None, :] - points[None, :, :]) ** 2).sum(axis=2)
    scores = []
    for i in range(len(points)):
        own = labels == labels[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in np.unique(labels) if c != labels[i])
        scores.append((b - a) / max(a, b))
    return float(np.mean(scores))


def _assert_fixed_point(points: np.ndarray, labels: np.ndarray):
    used = np.unique(labels)
    assert list(used) == list(range(len(used)))
    centres = np.stack([points[labels == c].mean(axis=0) for c in used])
    d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(points)), labels]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    order = [tuple(c) for c in centres]
    assert order == sorted(order)


def test_small_clustering_centres_and_silhouette(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 2.0), (10.0, 0.0), (10.0, 2.0)], "x double, y double")
    model = C.fit_clusters(df, ["x", "y"], 2)
    labelled = model.assign(df)
    centres = {r.cluster: (r.cx, r.cy, r.points) for r in C.cluster_centers(labelled, ["x", "y"], ["cx", "cy"]).collect()}
    assert centres == {0: (0.0, 1.0, 2), 1: (10.0, 1.0, 2)}
    row = C.silhouette(labelled, ["x", "y"]).first()
    assert row.clusters == 2
    assert row.silhouette == pytest.approx(98 / 102)


def test_fewer_distinct_points_than_k(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (5.0,)], "x double")
    model = C.fit_clusters(df, ["x"], 7)
    got = sorted((r.x, r.cluster) for r in model.assign(df).collect())
    assert got == [(1.0, 0), (1.0, 0), (5.0, 1)]


@pytest.mark.parametrize("totals", [[*range(1, 30), 10**6], [2**i for i in range(30)], [1] * 20 + [*range(2, 10), 10**9]])
def test_skewed_totals_fill_all_clusters(spark, totals):
    df = spark.createDataFrame([(float(t),) for t in totals], "x double")
    rows = C.fit_clusters(df, ["x"], 7).assign(df).collect()
    assert len({r.cluster for r in rows}) == 7
    _assert_fixed_point(np.array([[r.x] for r in rows]), np.array([r.cluster for r in rows]))


def test_compared_clusterings_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    points = np.vstack([rng.normal(size=(40, 2)) + 50, np.full((3, 2), 7.0), [[0.0, 0.0]]])
    labels = {n: np.append(rng.integers(1, n, 43), 0) for n in (2, 3, 5)} | {1: np.zeros(44, int)}
    rows = [(n, *map(float, p), int(c)) for n, own in labels.items() for p, c in zip(points, own)]
    got = C.compare_clusterings(spark.createDataFrame(rows, "n int, x double, y double, cluster int"), ["x", "y"], "n")
    found = {r.n: r for r in got.collect()}
    for n, own in labels.items():
        centres = {c: points[own == c].mean(axis=0) for c in set(own.tolist())}
        assert np.allclose(found[n].centers, sorted(tuple(c) for c in centres.values()))
        assert found[n].cost == pytest.approx(sum(((p - centres[c]) ** 2).sum() for p, c in zip(points, own.tolist())))
        assert found[n].silhouette == (None if n == 1 else pytest.approx(_brute_silhouette(points, own)))


@pytest.mark.parametrize("empty", [False, True])
def test_sweep_compares_every_count_of_every_set(spark, sf0001, tmp_path, empty):
    root = sf0001
    if empty:
        root = str(tmp_path)
        for table in ("road_events", "crime_reports"):
            spark.read.parquet(f"{sf0001}/{table}.parquet").limit(0).write.parquet(f"{root}/{table}.parquet")
    rows = {(r.point_set, r.k): r for r in cj.cluster_count_sweep(spark, root).collect()}
    assert sorted(rows) == [(s, k) for s in ("crimes", "incidents", "organizations") for k in range(2, 11)]
    if empty:
        assert all((r.centers, r.cost, r.silhouette) == ([], 0.0, None) for r in rows.values())
        return
    points = np.array([[r.lat, r.lon] for r in cj.crime_point_clusters(spark, root).collect()])
    for k in range(2, 11):
        centres = np.array(rows["crimes", k].centers)
        squares = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        labels = squares.argmin(axis=1)
        assert len(centres) == k and np.allclose(centres, [points[labels == c].mean(axis=0) for c in range(k)])
        assert rows["crimes", k].cost == pytest.approx(squares.min(axis=1).sum())
        assert rows["crimes", k].silhouette == pytest.approx(_brute_silhouette(points, labels))


def test_single_cluster_silhouette_is_null(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 0)], "x double, cluster int")
    row = C.silhouette(df, ["x"]).first()
    assert (row.clusters, row.silhouette) == (1, None)


def test_incident_clusters_are_a_fixed_point(spark, sf001):
    labels = cj.incident_location_clusters(spark, sf001).toPandas()
    pts = labels[["latitude", "longitude"]].to_numpy()
    _assert_fixed_point(pts, labels["cluster"].to_numpy())
    complete = duck_for(sf001).execute(f"SELECT COUNT(*) FROM ({cj.COMPLETE_ROAD_EVENTS_SQL})").fetchall()[0][0]
    assert len(labels) == complete
    centres = cj.incident_cluster_centers(spark, sf001).toPandas().sort_values("cluster")
    assert centres["points"].sum() == complete
    for _, c in centres.iterrows():
        mine = labels[labels.cluster == c.cluster]
        assert c.center_latitude == pytest.approx(mine.latitude.mean())
    sil = cj.incident_cluster_silhouette(spark, sf001).first()
    assert sil.clusters == len(centres)


def test_silhouette_matches_pairwise_definition(spark, sf001):
    labels = cj.crime_point_clusters(spark, sf001).toPandas()
    pts = labels[["lat", "lon"]].to_numpy()
    _assert_fixed_point(pts, labels["cluster"].to_numpy())
    sample = labels.sample(n=min(len(labels), 1200), random_state=3)
    sdf = spark.createDataFrame(sample)
    got = C.silhouette(sdf, ["lat", "lon"]).first().silhouette
    assert got == pytest.approx(_brute_silhouette(sample[["lat", "lon"]].to_numpy(), sample["cluster"].to_numpy()), abs=1e-6)


def test_workload_tiers_are_contiguous_ranges(spark, sf001):
    tiers = cj.organization_workload_tiers(spark, sf001).toPandas()
    _assert_fixed_point(tiers[["total_events"]].to_numpy(dtype=float), tiers["tier"].to_numpy())
    ranges = cj.organization_tier_centers(spark, sf001).toPandas().sort_values("tier")
    assert list(ranges.tier) == list(range(len(ranges)))
    assert all(ranges.max_total.iloc[i] < ranges.min_total.iloc[i + 1] for i in range(len(ranges) - 1))
    assert ranges.organizations.sum() == len(tiers)
    sil = cj.organization_tier_silhouette(spark, sf001).first()
    assert sil.silhouette == pytest.approx(
        _brute_silhouette(tiers[["total_events"]].to_numpy(dtype=float), tiers["tier"].to_numpy()), abs=1e-9
    )


def test_organization_totals_match_sql(spark, sf001):
    assert_same_rows(cj.organization_totals(spark, sf001), duck_for(sf001), cj.ORGANIZATION_TOTALS_SQL)


def test_crime_points_export_matches_sql(spark, sf001):
    assert_same_rows(cj.crime_points_export(spark, sf001), duck_for(sf001), cj.CRIME_POINTS_EXPORT_SQL)


def test_crime_points_export_on_odd_rows(spark, odd):
    assert_same_rows(cj.crime_points_export(spark, odd), duck_for(odd), cj.CRIME_POINTS_EXPORT_SQL)


def test_clean_points_small_case(spark):
    from quarry.operators.prepare import clean_points

    df = spark.createDataFrame(
        [(1, "(34.05, -118.25)"), (1, "(34.05, -118.25)"), (2, None), (3, "unknown"), (4, "(0, 0)"),
         (5, "( 40.1 ,-74.2 )"), (6, "40.5, -74.5"), (7, "(NaN, 1)"), (8, "(1.5)")],
        "id long, loc string",
    )
    got = sorted(tuple(r) for r in clean_points(df, "id", "loc").collect())
    assert got == [(1, 34.05, -118.25), (3, None, None), (4, 0.0, 0.0), (5, 40.1, -74.2), (6, 40.5, -74.5),
                   (7, None, 1.0), (8, 1.5, None)]


def test_lloyd_fixed_point_per_group(spark):
    rng = np.random.default_rng(0)
    rows = []
    for g in range(3):
        centres = rng.uniform(0, 100, size=(7, 2))
        for i in range(300):
            c = centres[i % 7]
            rows.append((g, i, float(c[0] + rng.normal()), float(c[1] + rng.normal())))
    rows.append((3, 0, 1.0, 1.0))
    rows.append((3, 1, 1.0, 1.0))
    df = spark.createDataFrame(rows, "g long, i long, x double, y double")
    out = C.cluster_groups(df, ["g"], ["x", "y"], 7).toPandas()
    for g, part in out.groupby("g"):
        _assert_fixed_point(part[["x", "y"]].to_numpy(), part["cluster"].to_numpy())
        assert part["cluster"].nunique() == (7 if g < 3 else 1)
    again = C.cluster_groups(df.repartition(5), ["g"], ["x", "y"], 7).toPandas()
    merged = out.merge(again, on=["g", "i"])
    assert (merged.cluster_x == merged.cluster_y).all()


def test_fixed_points_on_odd_rows(spark, odd):
    labels = cj.incident_location_clusters(spark, odd).toPandas()
    _assert_fixed_point(labels[["latitude", "longitude"]].to_numpy(), labels["cluster"].to_numpy())
    crime = cj.crime_point_clusters(spark, odd).toPandas()
    assert crime[["lat", "lon"]].notna().all().all()
    _assert_fixed_point(crime[["lat", "lon"]].to_numpy(), crime["cluster"].to_numpy())
    tiers = cj.organization_workload_tiers(spark, odd).toPandas()
    assert tiers.organization_name.notna().all() and tiers.organization_name.is_unique
    _assert_fixed_point(tiers[["total_events"]].to_numpy(dtype=float), tiers["tier"].to_numpy())


def test_empty_input_gives_empty_clustering(spark):
    df = spark.createDataFrame([], "x double, y double")
    model = C.fit_clusters(df, ["x", "y"], 4)
    assert model.clusters == 0
    assert model.assign(df).count() == 0
    row = C.silhouette(model.assign(df), ["x", "y"]).first()
    assert (row.clusters, row.silhouette) == (0, None)
