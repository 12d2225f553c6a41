"""K-means clustering of points: one large model, or one small model per group.

* :func:`fit_clusters` fits one model over a whole table with MLlib's
  distributed K-means (k-means|| start, Lloyd iterations).  It iterates
  until no centre moves, so the result is a fixed point: every centre is
  the mean of its points and every point is nearest its own centre.
* :func:`cluster_groups` fits an independent model inside every group of a
  table whose groups are bounded in size (count batches of a stream): one
  shuffle brings each group to one task, where a vectorised Lloyd loop runs
  to its fixed point.  Thousands of small fits thus run in parallel instead
  of one after another from the driver.

Clusters are numbered from 0 by ascending centre coordinates (first column,
then the next), so labels do not depend on the fitting's internal order.
Distances are plain Euclidean on the unscaled columns.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from quarry.session import cut_lineage, ship_by_value

# Lloyd iterations after which a fit that still moves is an error.
MAX_ITER = 500
# Starts from drawn points after which a fit that still leaves a cluster empty is an error.
MAX_STARTS = 20
# Centres count as unmoved below this share of the largest value: sums added up in another
# order by other tasks differ by less.
UNMOVED = 1e-10


def with_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into an unscaled vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


@dataclass
class Clustering:
    """A fitted K-means model plus the canonical numbering of its clusters."""

    model: KMeansModel | None
    cols: list[str]
    label_of: dict[int, int]

    @property
    def clusters(self) -> int:
        return len(self.label_of)

    def assign(self, df: DataFrame, label: str = "cluster") -> DataFrame:
        """Add the canonical label of the nearest centre to every row of ``df``."""
        if self.model is None:
            return df.withColumn(label, F.lit(None).cast("int"))
        mapping = F.create_map(*[x for old, new in sorted(self.label_of.items()) for x in (F.lit(old), F.lit(new))])
        scored = self.model.setFeaturesCol("_features").setPredictionCol("_prediction").transform(with_features(df, self.cols, "_features"))
        return scored.withColumn(label, mapping[F.col("_prediction")].cast("int")).drop("_features", "_prediction")


def _fit(features: DataFrame, tol: float, **settings) -> KMeansModel:
    model = KMeans(tol=tol, **settings).fit(features)
    if model.summary.numIter >= settings["maxIter"]:
        raise RuntimeError(f"K-means still moved after {settings['maxIter']} iterations")
    return model


def _used(model: KMeansModel) -> list[int]:
    """The model's clusters that hold any point."""
    return [i for i, size in enumerate(model.summary.clusterSizes) if size > 0]


def fit_clusters(
    df: DataFrame, cols: Sequence[str], k: int, seed: int = 1, max_iter: int = MAX_ITER
) -> Clustering:
    """Fit K-means with ``k`` clusters on rows of ``df`` (no nulls in ``cols``).

    Fewer distinct points than ``k`` give as many clusters as distinct
    points.  Iterations stop only when no centre moves; a fit that hasn't
    come to rest after ``max_iter`` of them raises an error.  No rows give an
    empty clustering that labels nothing.
    """
    cols = list(cols)
    if df.isEmpty():
        return Clustering(None, cols, {})
    largest = df.agg(F.greatest(F.lit(0.0), *[F.max(F.abs(F.col(c).cast("double"))) for c in cols])).first()[0]
    tol = UNMOVED * largest
    model = _fit(with_features(df.select(*cols), cols), tol, k=k, seed=seed, maxIter=max_iter)
    if len(_used(model)) < k:
        # Where a few points lie very far out, the usual start draws too few of the others.
        # A start from any k distinct points has all of them.
        weighted = with_features(df.groupBy(*cols).agg(F.count("*").alias("weight")), cols)
        possible = weighted.limit(k).count()
        seeds = iter(range(seed, seed + MAX_STARTS))
        while len(_used(model)) < possible:
            start = next(seeds, None)
            if start is None:
                raise RuntimeError(f"K-means left clusters empty from {MAX_STARTS} starts")
            model = _fit(weighted, tol, k=possible, seed=start, maxIter=max_iter, initMode="random", weightCol="weight")
    centers = model.clusterCenters()
    order = sorted(_used(model), key=lambda i: tuple(float(v) for v in centers[i]))
    return Clustering(model, cols, {old: new for new, old in enumerate(order)})


def cluster_centers(assigned: DataFrame, cols: Sequence[str], names: Sequence[str], by: Sequence[str] = (), label: str = "cluster", size: str = "points") -> DataFrame:
    """Mean of each column per cluster (repeated rows counted each time) and the cluster size."""
    keys = [*by, label]
    return assigned.groupBy(*keys).agg(
        *[F.avg(c).alias(n) for c, n in zip(cols, names)], F.count(F.lit(1)).alias(size)
    )


def silhouette(assigned: DataFrame, cols: Sequence[str], label: str = "cluster") -> DataFrame:
    """Mean silhouette with squared Euclidean distance, and the number of non-empty clusters.

    For a point in a cluster of more than one point, a is its mean squared
    distance to the other points of its cluster and b the smallest mean
    squared distance to another cluster's points; s = (b - a) / max(a, b).
    A point alone in its cluster scores 0.  MLlib computes this from
    per-cluster sums in two passes, never pairwise.  The columns are centred
    first: the measure does not change under translation, and the sums then
    lose far less precision.  With fewer than two clusters the silhouette is
    undefined and reported as null.
    """
    spark = assigned.sparkSession
    cols = list(cols)
    means = assigned.agg(*[F.avg(c).alias(c) for c in cols], F.countDistinct(label).alias("_k")).first()
    clusters = int(means["_k"])
    if clusters < 2:
        return spark.createDataFrame([(clusters, None)], "clusters int, silhouette double")
    centred = assigned.select(F.col(label).cast("double").alias(label), *[(F.col(c) - F.lit(means[c])).alias(c) for c in cols])
    evaluator = ClusteringEvaluator(
        featuresCol="_features", predictionCol=label, metricName="silhouette", distanceMeasure="squaredEuclidean"
    )
    score = evaluator.evaluate(with_features(centred, cols, "_features"))
    return spark.createDataFrame([(clusters, float(score))], "clusters int, silhouette double")


def compare_clusterings(labelled: DataFrame, cols: Sequence[str], by: str, label: str = "cluster") -> DataFrame:
    """``(by, centers, cost, silhouette)`` of several clusterings, whose rows are told apart by ``by``.

    ``centers`` are in ascending order, ``cost`` is the sum of squared distances
    from every point to its centre, and ``silhouette`` is that of
    :func:`silhouette`.  All clusterings are measured in the same two passes: the mean
    squared distance to a cluster's points is the squared distance to its
    centre plus their spread around it.
    """
    clusters = labelled.groupBy(by, label).agg(
        F.array(*[F.avg(c) for c in cols]).alias("center"),
        F.count("*").alias("size"),
        sum(F.var_pop(c) for c in cols).alias("spread"),
    )
    # One row per clustering with one entry per cluster.
    known = cut_lineage(
        clusters.groupBy(by).agg(F.array_sort(F.collect_list(F.struct("center", "size", "spread", label))).alias("clusters")),
        "compared_clusters",
    )

    def to_center(cluster: Column) -> Column:
        return sum((F.col(c) - cluster["center"][i]) ** 2 for i, c in enumerate(cols))

    def to_points(cluster: Column) -> Column:
        return to_center(cluster) + cluster["spread"]

    own = F.filter("clusters", lambda c: c[label] == F.col(label))[0]
    others = F.filter("clusters", lambda c: c[label] != F.col(label))
    # Without the point itself, whose distance is 0.
    within = F.try_divide(to_points(own) * own["size"], own["size"] - 1)
    nearest = F.array_min(F.transform(others, to_points))
    score = F.coalesce(F.try_divide(nearest - within, F.greatest(nearest, within)), F.lit(0.0))
    measured = (
        labelled.join(F.broadcast(known), by)
        .groupBy(by)
        .agg(F.sum(to_center(own)).alias("cost"), F.avg(F.when(F.size("clusters") > 1, score)).alias("silhouette"))
    )
    return known.join(measured, by).select(by, F.col("clusters.center").alias("centers"), "cost", "silhouette")


# ---------------------------------------------------------------------------
# One model per bounded group.


def lloyd_fixed_point(points: np.ndarray, k: int, seed: int, max_iter: int = MAX_ITER) -> np.ndarray:
    """Labels of a K-means fixed point of ``points`` (n x d) with at most ``k`` clusters.

    Starts from k-means++ seeding, then alternates assignment and mean steps
    until the assignment stops changing.  A cluster left empty takes the
    point farthest from its centre, so k distinct points always give k
    non-empty clusters.  Labels are canonical: ordered by centre coordinates.
    """
    n = len(points)
    if n == 0:
        return np.zeros(0, dtype=np.int32)
    distinct = np.unique(points, axis=0)
    if len(distinct) <= k:
        centres = distinct
        labels = _nearest(points, centres)
        return _canonical(points, labels)
    rng = np.random.default_rng(seed)
    centres = np.empty((k, points.shape[1]))
    centres[0] = points[rng.integers(n)]
    d2 = ((points - centres[0]) ** 2).sum(axis=1)
    for j in range(1, k):
        total = d2.sum()
        idx = rng.choice(n, p=d2 / total) if total > 0 else rng.integers(n)
        centres[j] = points[idx]
        d2 = np.minimum(d2, ((points - centres[j]) ** 2).sum(axis=1))
    labels = _nearest(points, centres)
    for _ in range(max_iter):
        labels = _fill_empty(points, labels, centres, k)
        centres = np.stack([points[labels == j].mean(axis=0) for j in range(k)])
        new = _nearest(points, centres)
        if np.array_equal(new, labels):
            return _canonical(points, labels)
        labels = new
    raise RuntimeError(f"K-means still moved after {max_iter} iterations")


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1)


def _fill_empty(points: np.ndarray, labels: np.ndarray, centres: np.ndarray, k: int) -> np.ndarray:
    labels = labels.copy()
    for j in range(k):
        if (labels == j).any():
            continue
        dist = ((points - centres[labels]) ** 2).sum(axis=1)
        counts = np.bincount(labels, minlength=k)
        dist[counts[labels] <= 1] = -1.0  # never empty another cluster
        labels[int(dist.argmax())] = j
    return labels


def _canonical(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    used = np.unique(labels)
    means = [tuple(points[labels == j].mean(axis=0)) for j in used]
    order = sorted(range(len(used)), key=lambda i: means[i])
    rank = {int(used[i]): r for r, i in enumerate(order)}
    return np.array([rank[int(x)] for x in labels], dtype=np.int32)


def cluster_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    cols: Sequence[str],
    k: int,
    seed: int = 1,
    label: str = "cluster",
    order_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Fit an independent K-means model inside every group and label its rows.

    Meant for groups of bounded size (a count batch holds at most its batch
    size of rows): each group is shuffled to one task and clustered there in
    memory.  Rows must have non-null ``cols``.  Within a group the rows are
    put in ``order_cols`` order (default: all columns) and the group's seed is
    derived from ``seed`` and its key, so results are repeatable whatever
    order the shuffle delivers the rows in.
    """
    ship_by_value(__name__)
    group_cols, cols = list(group_cols), list(cols)
    names = df.columns
    order = list(order_cols) if order_cols is not None else names
    out_schema = StructType([*df.schema.fields, StructField(label, IntegerType())])

    def fit_one(pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty:
            return pdf.assign(**{label: pd.Series(dtype="int32")})[names + [label]]
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        key = [zlib.crc32(str(pdf[c].iloc[0]).encode()) for c in group_cols]
        group_seed = int(np.random.SeedSequence([seed, *key]).generate_state(1)[0])
        labels = lloyd_fixed_point(pdf[cols].to_numpy(dtype=np.float64), k, seed=group_seed)
        out = pdf[names].copy()
        out[label] = labels
        return out

    return df.groupBy(*group_cols).applyInPandas(fit_one, schema=out_schema)
