"""Clustering jobs: incident locations, organization workload tiers, crime locations.

* Incident locations: complete road-event rows, k = 4 on (latitude, longitude).
* Workload tiers: per-organization event totals over complete rows, k = 7
  on the single total, so each tier is a contiguous range of totals.
* Crime locations: the crime reports cleaned into distinct (report number,
  lat, lon) rows, exported as delimited text, read back by header and
  clustered with k = 7.

Every model uses seed 1 and runs to a fixed point; clusters are numbered
by ascending centre.  A fitted model is kept as long as its input files stay
the same, so the labels, centres and silhouette of one job all describe the
same clustering.

Each query is a function ``(spark, root)`` over the tables under ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import month_day_year
from quarry.operators import clustering as C
from quarry.operators.prepare import clean_points, complete_rows
from quarry.plans.reuse import once
from quarry.plans.road_reports import COMPLETE_ROAD_EVENTS_SQL
from quarry.session import cut_lineage, side_by_side, work_dir
from quarry.sources.sinks import write_csv, write_parquet
from quarry.sources.tables import read_delimited, read_table

# Jobs this module offers, by name.
JOBS = [
    "organization_totals",
    "incident_location_clusters",
    "incident_cluster_centers",
    "incident_cluster_silhouette",
    "organization_workload_tiers",
    "organization_tier_centers",
    "organization_tier_silhouette",
    "crime_points_export",
    "crime_point_clusters",
    "crime_cluster_centers",
    "crime_cluster_silhouette",
    "organization_tier_changes",
    "crime_cluster_profile",
    "cluster_count_sweep",
]


SEED = 1
INCIDENT_K = 4
TIER_K = 7
CRIME_K = 7
COMPARED_K = range(2, 11)
# First day of the later of the two periods whose workloads are compared.
SECOND_HALF_FROM = "2015-01-01"
POINT_SCHEMA = "dr_number bigint, lat double, lon double"

# ---- incident locations ---------------------------------------------------


def _incident_clustering(spark: SparkSession, root: str) -> tuple[DataFrame, C.Clustering]:
    def build():
        events = complete_rows(read_table(spark, root, "road_events"))
        points = cut_lineage(events.select("event_id", "latitude", "longitude"), "incident_points")
        return points, C.fit_clusters(points, ["latitude", "longitude"], INCIDENT_K, seed=SEED)

    return once(spark, root, ["road_events"], "incidents", build)


def incident_location_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The clustering job: four location clusters over complete road events, every event labelled.

    Also writes the cluster centres and the silhouette beside the labels.
    """
    points, model = _incident_clustering(spark, root)
    labels = model.assign(points).select("event_id", "latitude", "longitude", "cluster")
    out = work_dir(spark, "incident_location_clusters")
    write_parquet(labels, f"{out}/labels")
    labels = spark.read.parquet(f"{out}/labels")
    write_parquet(_incident_centers(labels), f"{out}/centers")
    write_parquet(C.silhouette(labels, ["latitude", "longitude"]), f"{out}/silhouette")
    return labels


def _incident_centers(labels: DataFrame) -> DataFrame:
    return C.cluster_centers(labels, ["latitude", "longitude"], ["center_latitude", "center_longitude"])


def incident_cluster_centers(spark: SparkSession, root: str) -> DataFrame:
    """Centre (mean coordinates) and size of each incident location cluster."""
    points, model = _incident_clustering(spark, root)
    return _incident_centers(model.assign(points))


def incident_cluster_silhouette(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared-distance silhouette of the incident location clustering."""
    points, model = _incident_clustering(spark, root)
    return C.silhouette(model.assign(points), ["latitude", "longitude"])


# ---- organization workload tiers -----------------------------------------


def organization_totals(spark: SparkSession, root: str) -> DataFrame:
    """Events per organization over complete road-event rows (a null anywhere drops the row)."""
    events = complete_rows(read_table(spark, root, "road_events"))
    return events.groupBy("organization_name").agg(F.count(F.lit(1)).alias("total_events"))


def _tiering(spark: SparkSession, root: str) -> tuple[DataFrame, C.Clustering]:
    def build():
        totals = cut_lineage(organization_totals(spark, root), "organization_totals")
        return totals, C.fit_clusters(totals, ["total_events"], TIER_K, seed=SEED)

    return once(spark, root, ["road_events"], "tiers", build)


def organization_workload_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Organizations in seven workload tiers, tier 0 the lightest, by clustering their totals."""
    totals, model = _tiering(spark, root)
    return model.assign(totals, "tier").select("organization_name", "total_events", "tier")


def organization_tier_centers(spark: SparkSession, root: str) -> DataFrame:
    """Centre, size and total range of each workload tier."""
    tiers = organization_workload_tiers(spark, root)
    return tiers.groupBy("tier").agg(
        F.avg("total_events").alias("center_total"),
        F.count(F.lit(1)).alias("organizations"),
        F.min("total_events").alias("min_total"),
        F.max("total_events").alias("max_total"),
    )


def organization_tier_silhouette(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared-distance silhouette of the workload tiers."""
    return C.silhouette(organization_workload_tiers(spark, root), ["total_events"], label="tier")


def organization_tier_changes(spark: SparkSession, root: str) -> DataFrame:
    """Organizations that moved to another workload tier from the first half of the years to the second.

    The totals of both halves are clustered together, so a tier is the same
    workload in both.
    """
    events = complete_rows(read_table(spark, root, "road_events")).select(
        "organization_name", (month_day_year("create_time") >= F.lit(SECOND_HALF_FROM).cast("date")).alias("later")
    )
    totals = events.where(F.col("later").isNotNull()).groupBy("organization_name").agg(
        F.array(F.count_if(~F.col("later")), F.count_if("later")).alias("totals")
    )
    halves = cut_lineage(totals.select("organization_name", F.posexplode("totals").alias("half", "total")), "half_totals")
    tiers = cut_lineage(C.fit_clusters(halves, ["total"], TIER_K, seed=SEED).assign(halves, "tier"), "half_tiers")
    centers = tiers.groupBy("tier").agg(F.avg("total").alias("center"))

    def of(half: int, name: str) -> DataFrame:
        return tiers.join(centers, "tier").where(F.col("half") == half).select(
            "organization_name",
            F.col("total").alias(f"{name}_total"),
            F.col("tier").alias(f"{name}_tier"),
            F.col("center").alias(f"{name}_center"),
        )

    both = of(0, "first").join(of(1, "second"), "organization_name")
    return both.where("first_tier <> second_tier").select(
        "organization_name", "first_total", "second_total", "first_tier", "second_tier", "first_center", "second_center"
    )


# ---- crime locations ------------------------------------------------------


def clean_crime_points(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (dr_number, location) pairs of the crime reports as (dr_number, lat, lon)."""
    return clean_points(read_table(spark, root, "crime_reports"), "dr_number", "location")


def _export(spark: SparkSession, root: str) -> str:
    def build():
        path = f"{work_dir(spark, 'crime_points_export')}/points"
        write_csv(clean_crime_points(spark, root), path)
        return path

    return once(spark, root, ["crime_reports"], "crime_export", build)


def read_points_file(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported points folder back by its header line, with declared types.

    The header must name the columns dr_number, lat, lon; a file whose header
    differs is an error rather than silently read by position.
    """
    return read_delimited(spark, path, schema=POINT_SCHEMA, header=True, check_header=True).select("dr_number", "lat", "lon")


def crime_points_export(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning job: write clean crime points as CSV with a header; return the rows written."""
    return read_points_file(spark, _export(spark, root))


def _crime_clustering(spark: SparkSession, root: str) -> tuple[DataFrame, C.Clustering]:
    def build():
        exported = read_points_file(spark, _export(spark, root))
        points = cut_lineage(exported.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()), "crime_points")
        return points, C.fit_clusters(points, ["lat", "lon"], CRIME_K, seed=SEED)

    return once(spark, root, ["crime_reports"], "crime", build)


def crime_point_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Seven location clusters over the exported crime points with both coordinates."""
    points, model = _crime_clustering(spark, root)
    return model.assign(points).select("dr_number", "lat", "lon", "cluster")


def crime_cluster_centers(spark: SparkSession, root: str) -> DataFrame:
    """Centre and size of each crime location cluster."""
    points, model = _crime_clustering(spark, root)
    return C.cluster_centers(model.assign(points), ["lat", "lon"], ["center_lat", "center_lon"])


def crime_cluster_silhouette(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared-distance silhouette of the crime location clustering."""
    points, model = _crime_clustering(spark, root)
    return C.silhouette(model.assign(points), ["lat", "lon"])


def crime_cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    """Which kinds of crime each location cluster holds, beside their share of all clustered reports.

    A report counts once in every cluster that holds one of its points.
    """
    points, model = _crime_clustering(spark, root)
    labels = model.assign(points)
    centers = C.cluster_centers(labels, ["lat", "lon"], ["center_lat", "center_lon"]).drop("points")
    # At most one entry a cluster; the null one stands for all clusters together.
    places = F.array_append(F.collect_set("cluster"), F.lit(None).cast("int"))
    reports = cut_lineage(labels.groupBy("dr_number").agg(places.alias("places")), "clustered_reports")
    kinds = read_table(spark, root, "crime_reports").select("dr_number", "crime_code_description").distinct()

    def counted(rows: DataFrame, name: str, *keys: str) -> DataFrame:
        return rows.select(F.explode("places").alias("cluster"), *keys).groupBy("cluster", *keys).agg(F.count("*").alias(name))

    sizes = counted(reports, "size")
    filed = cut_lineage(counted(reports.join(kinds, "dr_number"), "reports", "crime_code_description"), "reports_by_kind")
    everywhere = filed.where("cluster is null").select("crime_code_description", F.col("reports").alias("all_reports"))
    total = sizes.where("cluster is null").select(F.col("size").alias("all_size"))  # one row
    return (
        filed.join(sizes.join(centers, "cluster"), "cluster")
        .join(everywhere, "crime_code_description")
        .join(F.broadcast(total))
        .select(
            "cluster",
            "crime_code_description",
            "reports",
            (F.col("reports") / F.col("size")).alias("share"),
            (F.col("all_reports") / F.col("all_size")).alias("overall_share"),
            "center_lat",
            "center_lon",
        )
    )


# ---- the number of clusters -----------------------------------------------


def _compared(points: DataFrame, fitted: C.Clustering, k: int, cols: list[str]) -> DataFrame:
    """Centres, cost and silhouette of ``points`` for every compared number of clusters; ``fitted`` has ``k``."""
    models = side_by_side(lambda n: fitted if n == k else C.fit_clusters(points, cols, n, seed=SEED), COMPARED_K)
    labels = points.select(*cols)
    for n, model in zip(COMPARED_K, models):
        labels = model.assign(labels, f"of_{n}")
    labels = cut_lineage(labels, "compared_labels")
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("k"), F.col(f"of_{n}").alias("cluster")) for n in COMPARED_K]))
    return C.compare_clusterings(labels.select(*cols, each.alias("own")).select(*cols, "own.*"), cols, "k")


def cluster_count_sweep(spark: SparkSession, root: str) -> DataFrame:
    """How well two to ten clusters fit each of the three point sets, to check the numbers in use."""
    compared = [
        _compared(*_incident_clustering(spark, root), INCIDENT_K, ["latitude", "longitude"]).withColumn("point_set", F.lit("incidents")),
        _compared(*_tiering(spark, root), TIER_K, ["total_events"]).withColumn("point_set", F.lit("organizations")),
        _compared(*_crime_clustering(spark, root), CRIME_K, ["lat", "lon"]).withColumn("point_set", F.lit("crimes")),
    ]
    found = compared[0].unionByName(compared[1]).unionByName(compared[2])
    # A set without points has rows too.
    sets = F.explode(F.array(*[F.lit(x) for x in ("incidents", "organizations", "crimes")]))
    asked = spark.range(COMPARED_K.start, COMPARED_K.stop).select(sets.alias("point_set"), F.col("id").cast("int").alias("k"))
    return asked.join(found, ["point_set", "k"], "left").select(
        "point_set", "k", F.coalesce("centers", F.array().cast("array<array<double>>")).alias("centers"), F.coalesce("cost", F.lit(0.0)).alias("cost"), "silhouette"
    )


# ---------------------------------------------------------------------------
# Oracles for the parts with one exact answer.

ORGANIZATION_TOTALS_SQL = f"""
SELECT organization_name, COUNT(*) AS total_events
FROM ({COMPLETE_ROAD_EVENTS_SQL}) AS complete
GROUP BY organization_name
"""

_PART_SQL = """
CASE WHEN regexp_matches(trim(replace(replace(split_part(location, ',', {i}), '(', ''), ')', ''), ' \t\n\r'),
                         '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
     THEN CAST(trim(replace(replace(split_part(location, ',', {i}), '(', ''), ')', ''), ' \t\n\r') AS DOUBLE) END
"""

CRIME_POINTS_EXPORT_SQL = f"""
SELECT dr_number, {_PART_SQL.format(i=1)} AS lat, {_PART_SQL.format(i=2)} AS lon
FROM (SELECT DISTINCT dr_number, location FROM crime_reports WHERE location IS NOT NULL) AS pairs
"""
