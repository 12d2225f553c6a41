"""Topic decoding, count batches, the batch store under restarts, and per-batch clustering."""

from __future__ import annotations

import glob
import os
import shutil
import subprocess
import sys
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from oracle_compare import assert_same_rows, duck_for
from pyspark.sql import functions as F

from quarry.functions.messages import decode_point, encode_point_line
from quarry.plans import arriving_points, clustering_jobs
from quarry.plans import stream_jobs as sj
from quarry.sources.schemas import TOPIC_MESSAGES
from quarry.streaming import batches as S


@pytest.mark.parametrize(
    "query,sql",
    [(sj.stream_ingest, sj.STREAM_INGEST_SQL), (sj.stream_count_batches, sj.STREAM_COUNT_BATCHES_SQL),
     (sj.stream_bounded, sj.STREAM_BOUNDED_SQL), (sj.stream_batch_sink, sj.STREAM_BATCH_SINK_SQL),
     (sj.scan_batches, sj.SCAN_BATCHES_SQL)],
    ids=["stream_ingest", "stream_count_batches", "stream_bounded", "stream_batch_sink", "scan_batches"],
)
def test_stream_queries_match_sql(spark, sf001, odd, query, sql):
    assert_same_rows(query(spark, sf001), duck_for(sf001), sql)
    assert_same_rows(query(spark, odd), duck_for(odd), sql)


def test_batches_follow_offsets_over_ranges_and_partitions(spark):
    rows = [(p, o * S.RANGE // 3, 100 + o, 1.0, 2.0) for p in (0, 1) for o in range(8 - p)]
    got = S.count_batches(spark.createDataFrame(rows, S.RECORD_SCHEMA), size=3).orderBy("partition", "offset")
    assert [r.batch_no for r in got.collect()] == [1, 1, 1, 2, 2, 2, 3, 3] + [1, 1, 1, 2, 2, 2, 3]


def test_decode_rejects_malformed_messages(spark):
    # Message values made up for the test: good lines, the header, and broken ones.
    values = [b'"7,34.05,-118.25\\n"', b'"8,,\\n"', b'"9,-75,41\\n"', b'"dr_number,lat,lon\\n"', b"not json",
              b'{"dr_number": null}', b'"12', b'"a,b,c\\n"', b'"1,2\\n"', b'"1,2,3,4\\n"', b"5", b'"\xff\\n"',
              b'"99999999999999999999,1,2\\n"', b'"10,1e5,2\\n"', b'"7,1,2\\r\\n"', b'"7,1,2\\r"', b'"7,1,2\\n\\n"',
              b'"7,1,2"] "x"', b'"7,1,2", "x"', b'"7,1,2" x']
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = [r[0] for r in df.select(decode_point(F.col("value"))).collect()]
    assert [tuple(p) if p else None for p in got] == [
        (7, 34.05, -118.25), (8, None, None), (9, -75.0, 41.0)] + [None] * 17


def test_publish_round_trip(spark, sf001):
    sent = sj.stream_publish(spark, sf001).orderBy("seq").collect()
    assert [r.seq for r in sent] == list(range(len(sent)))
    assert all(r.key == str(r.seq) for r in sent)
    assert all(r.value.startswith('"') and r.value.endswith('\\n"') for r in sent)
    decoded = spark.createDataFrame([(r.seq, r.value) for r in sent], "seq long, value string").select(
        "seq", decode_point(F.col("value")).alias("p")
    )
    points = sj.clean_crime_points(spark, sf001)
    back = decoded.select("p.*")
    assert back.exceptAll(points).count() == 0 and points.exceptAll(back).count() == 0
    keys = [(r.p.dr_number, r.p.lat is not None, r.p.lat or 0.0, r.p.lon is not None, r.p.lon or 0.0)
            for r in decoded.orderBy("seq").collect()]
    assert keys == sorted(keys)


def _topic_in_files(src: str, folder: str, pieces: int) -> list[str]:
    """The topic dealt to files row by row, so that every file holds offsets from everywhere."""
    os.makedirs(folder)
    table = pq.read_table(src)
    paths = [os.path.join(folder, f"part-{i:03d}.parquet") for i in range(pieces)]
    for i, path in enumerate(paths):
        pq.write_table(table.take(np.arange(i, table.num_rows, pieces)), path)
    return paths


@pytest.mark.parametrize("files_at_once", ["7", "1000"])
def test_file_layout_and_micro_batches_do_not_change_the_batches(spark, sf001, tmp_path, files_at_once):
    _topic_in_files(os.path.join(sf001, "crime_messages.parquet"), f"{tmp_path}/topic", 100)
    store = S.BatchStore(f"{tmp_path}/store")
    options = {"path": f"{tmp_path}/topic", "maxFilesPerTrigger": files_at_once}
    for _ in range(2):  # the second run finds nothing new
        S.run_batching(spark, "parquet", options, store)
        assert_same_rows(S.read_batches(spark, store), duck_for(sf001), sj.STREAM_COUNT_BATCHES_SQL)
    total = pq.ParquetFile(os.path.join(sf001, "crime_messages.parquet")).metadata.num_rows
    assert S.read_quarantine(spark, store).count() + S.read_records(spark, store).count() == total


def test_a_growing_topic_is_taken_up_where_it_was_left(spark, sf001, tmp_path):
    table = pq.read_table(os.path.join(sf001, "crime_messages.parquet")).sort_by("offset")
    os.makedirs(f"{tmp_path}/crime_messages.parquet")
    job = (
        "import sys; from pyspark.sql import SparkSession; from quarry.plans.stream_jobs import stream_batch_sink; "
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', False)"
        ".config('spark.checkpoint.dir', sys.argv[2]).getOrCreate(); print(stream_batch_sink(spark, sys.argv[1]).count())"
    )
    stored = []
    for i, part in enumerate((table.slice(0, 1500), table.slice(1500))):
        pq.write_table(part, f"{tmp_path}/crime_messages.parquet/part-{i}.parquet")
        run = subprocess.run(  # a process of its own, as after a stop
            [sys.executable, "-c", job, str(tmp_path), f"{tmp_path}/progress"], capture_output=True, text=True, check=True
        )
        stored.append(int(run.stdout.split()[-1]))
    [progress] = glob.glob(f"{tmp_path}/progress/quarry/counted_batches-*")
    assert len(glob.glob(f"{progress}/_checkpoint/commits/[0-9]")) == 2
    batches = S.read_batches(spark, S.BatchStore(progress))
    assert 0 < stored[0] < stored[1] == batches.count()
    assert_same_rows(batches, duck_for(sf001), sj.STREAM_COUNT_BATCHES_SQL)


def test_a_message_behind_stored_batches_is_an_error(spark, tmp_path):
    def deliver(offsets):
        rows = [("t", 0, o, None, f'"{o},1,2\\n"'.encode(), None, 0) for o in offsets]
        spark.createDataFrame(rows, TOPIC_MESSAGES).write.mode("append").parquet(f"{tmp_path}/topic")
        S.run_batching(spark, "parquet", {"path": f"{tmp_path}/topic"}, S.BatchStore(f"{tmp_path}/store"), size=2)

    deliver([1, 2, 3])
    with pytest.raises(ValueError, match="after later offsets"):
        deliver([0])


def deliver(spark, topic, partition, offsets):
    """Add a file of made-up points to a topic."""
    rows = [("t", partition, o, None, f'"{o},{o % 9},{o % 7}\\n"'.encode(), None, 0) for o in offsets]
    spark.createDataFrame(rows, TOPIC_MESSAGES).coalesce(1).write.mode("append").parquet(topic)


def test_a_run_numbers_and_clusters_only_new_messages(spark, tmp_path):
    store, topic = S.BatchStore(f"{tmp_path}/store"), f"{tmp_path}/topic"
    clustered = []

    def label(batches):
        clustered.append(sorted({(r.partition, r.batch_no) for r in batches.collect()}))
        return batches.withColumn("cluster", F.lit(len(clustered)))

    def run():
        S.run_batching(spark, "parquet", {"path": topic}, store, size=10)
        labels = S.once_per_batch(spark, store, "labels", label, size=10).collect()
        assert sorted((r.partition, r.offset, r.batch_no) for r in labels) == sorted((p, o, o // 10 + 1) for p, o in sent)
        return set(glob.glob(f"{tmp_path}/store/batches/*/*/*.parquet"))

    sent = [(0, o) for o in range(25)]
    deliver(spark, topic, 0, range(25))
    first = run()
    assert clustered == [[(0, 1), (0, 2)], [(0, 3)]]
    assert run() == first and clustered[2:] == [[(0, 3)]]
    sent += [(0, o) for o in range(25, 31)] + [(4, o) for o in range(3)]
    deliver(spark, topic, 0, range(25, 31))
    deliver(spark, topic, 4, range(3))
    # A run that was ended between writing its batches and its progress writes nothing twice.
    S.run_batching(spark, "parquet", {"path": topic}, store, size=10)
    [progress] = set(glob.glob(f"{store.progress}/run=*")) - {f"{store.progress}/run=0"}
    os.rename(progress, f"{tmp_path}/lost")
    added = run() - first
    assert {os.path.dirname(f).split("batches/")[1] for f in added} == {"partition=0/batch_no=3", "partition=0/batch_no=4", "partition=4/batch_no=1"}
    assert clustered[3:] == [[(0, 3)], [(0, 4), (4, 1)]]


def test_a_bounded_consumer_leaves_later_files_unread(spark, tmp_path):
    store, topic = S.BatchStore(f"{tmp_path}/store"), f"{tmp_path}/topic"
    for i, part in enumerate([(0, range(8)), (1, range(4, 8)), (1, range(4)), (0, range(8, 16)), (1, range(8, 16))]):
        deliver(spark, topic, *part)
        for path in glob.glob(f"{topic}/part-*"):
            if os.path.getmtime(path) > 1e9:
                os.utime(path, (1000 + i, 1000 + i))  # files are read in this order
    S.run_batching(spark, "parquet", {"path": topic, "maxFilesPerTrigger": "1"}, store, size=2, max_batches=3, partitions=[0, 1])
    assert S.read_messages(spark, store).count() == 16  # the third file was needed: offsets 0 to 3 were still to come
    assert sorted((r.partition, r.offset, r.batch_no) for r in S.read_batches(spark, store).collect()) == [(p, o, o // 2 + 1) for p in (0, 1) for o in range(6)]


def test_arriving_points_get_the_nearest_cluster_of_the_reports(spark, sf0001, tmp_path):
    topic = pq.read_table(os.path.join(sf0001, "crime_messages.parquet")).sort_by("offset")
    shutil.copyfile(f"{sf0001}/crime_reports.parquet", f"{tmp_path}/crime_reports.parquet")
    os.makedirs(f"{tmp_path}/crime_messages.parquet")
    before = None
    for i, part in enumerate((topic.slice(0, 100), topic.slice(100))):
        pq.write_table(part, f"{tmp_path}/crime_messages.parquet/part-{i}.parquet")
        got = arriving_points.crime_stream_labels(spark, str(tmp_path)).toPandas()
        assert before is None or len(got.merge(before)) == len(before)  # earlier labels stay as they were
        before = got
    centers = clustering_jobs.crime_cluster_centers(spark, str(tmp_path)).toPandas().sort_values("cluster")[["center_lat", "center_lon"]].to_numpy()
    assert len(got) == sj.stream_ingest(spark, sf0001).count()
    located = got.dropna(subset=["lat", "lon"])
    distances = np.hypot(*(located[["lat", "lon"]].to_numpy()[:, None] - centers[None]).transpose(2, 0, 1))
    assert np.allclose(located.distance, distances.min(axis=1)) and (located.cluster == distances.argmin(axis=1)).all()
    assert np.allclose(located[["center_lat", "center_lon"]], centers[located.cluster.astype(int)])
    assert got[got.lat.isna() | got.lon.isna()][["cluster", "center_lat", "distance"]].isna().all(axis=None)


def test_replacing_a_single_file_topic_changes_the_result(spark, sf001, odd, tmp_path):
    for root in (sf001, odd):
        shutil.copyfile(f"{root}/crime_messages.parquet", f"{tmp_path}/crime_messages.parquet")
        assert_same_rows(sj.stream_ingest(spark, str(tmp_path)), duck_for(root), sj.STREAM_INGEST_SQL)


def test_batch_store_layout(spark, sf001):
    store = sj._batched(spark, sf001, None).batches.replace("file:", "")
    folders = [d for d in os.listdir(store) if d.startswith("partition=")]
    assert folders
    for folder in folders:
        assert all(x.startswith("batch_no=") for x in os.listdir(os.path.join(store, folder)))


def _assert_batch_fixed_points(labels):
    for _, part in labels.groupby(["partition", "batch_no"]):
        pts = part[["lat", "lon"]].to_numpy()
        lab = part["cluster"].to_numpy()
        used = np.unique(lab)
        assert list(used) == list(range(len(used)))
        centres = np.stack([pts[lab == c].mean(axis=0) for c in used])
        d = ((pts[:, None, :] - centres[None]) ** 2).sum(axis=2)
        assert np.all(d[np.arange(len(pts)), lab] <= d.min(axis=1) + 1e-9)
        assert [tuple(c) for c in centres] == sorted(tuple(c) for c in centres)
        assert len(used) == min(7, len(np.unique(pts, axis=0)))


def test_per_batch_clusters(spark, sf001):
    bounded = sj.stream_to_clusters(spark, sf001).toPandas()
    _assert_batch_fixed_points(bounded)
    every = sj.cluster_per_batch(spark, sf001).toPandas()
    _assert_batch_fixed_points(every)
    same = every[every.batch_no <= 3].merge(bounded, on=["partition", "offset"])
    assert len(same) == len(bounded)
    assert (same.cluster_x == same.cluster_y).all()
    centres = sj.batch_cluster_centers(spark, sf001).toPandas()
    assert centres.points.sum() == len(bounded)


def test_cluster_lookup_matches_a_join(spark, sf001):
    got = sj.cluster_lookup(spark, sf001)
    labels = sj.stream_to_clusters(spark, sf001).toPandas()
    lookups = pq.read_table(os.path.join(sf001, "point_lookups.parquet")).to_pandas()
    expected = lookups.merge(labels, on=["batch_no", "dr_number"])
    assert got.count() == len(expected)
    assert set(r.lookup_id for r in got.collect()) == set(expected.lookup_id)


def test_per_batch_clusters_on_odd_rows(spark, odd):
    _assert_batch_fixed_points(sj.cluster_per_batch(spark, odd).toPandas())
    lookups = sj.cluster_lookup(spark, odd).toPandas()
    assert lookups.cluster.notna().all()


def test_encode_decode_round_trip_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    coordinate = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))
    point = st.tuples(st.integers(min_value=0, max_value=2**63 - 1), coordinate, coordinate)

    @settings(max_examples=4, deadline=None, database=None)
    @given(st.lists(point, min_size=1, max_size=300))
    def check(points):
        df = spark.createDataFrame(points, "dr_number long, lat double, lon double")
        line = encode_point_line(F.col("dr_number"), F.col("lat"), F.col("lon"))
        back = df.select("dr_number", "lat", "lon", decode_point(line.cast("binary")).alias("p")).collect()
        for r in back:
            assert r.p is not None
            assert (r.p.dr_number, r.p.lat, r.p.lon) == (r.dr_number, r.lat, r.lon)

    check()


def test_published_topic_streams_back_to_the_points(spark, sf001):
    from pyspark.sql import functions as F

    from quarry.streaming.topic import publish, to_messages

    points = sj.clean_crime_points(spark, sf001)
    order = [F.col(c).asc_nulls_first() for c in ("dr_number", "lat", "lon")]
    folder = os.path.join(tempfile.mkdtemp(prefix="quarry-topic-"), "topic")
    publish(to_messages(points, ["dr_number", "lat", "lon"], order), "parquet", {"path": folder}, topic="crime_points")
    store = S.BatchStore(tempfile.mkdtemp(prefix="quarry-ingest-"))
    S.run_ingest(spark, "parquet", {"path": folder}, store)
    back = S.read_records(spark, store)
    assert S.read_quarantine(spark, store).count() == 0
    assert sorted(r.offset for r in back.select("offset").collect()) == list(range(points.count()))
    got = back.select("dr_number", "lat", "lon")
    assert got.exceptAll(points).count() == 0 and points.exceptAll(got).count() == 0
