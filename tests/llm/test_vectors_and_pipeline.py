"""Vector search against all inner products, and the stages of the corpus pipeline."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from quarry.llm import jobs, vector_search


def test_search_finds_nearly_all_true_neighbours(spark, sf001):
    got = jobs.nearest_vectors(spark, sf001).toPandas()
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").orderBy("vec_id").toPandas()
    vectors, ids = np.stack(rows["embedding"]).astype(float), rows["vec_id"].to_numpy()
    hits = total = 0
    for query in ids[ids % 20 == 0]:
        scores = vectors @ vectors[ids == query][0]
        true = [i for i in ids[np.lexsort((ids, -scores))] if i != query][:20]
        found = got[got["query_id"] == query].sort_values("rank")
        assert found["rank"].tolist() == list(range(1, 21)) and (found["score"].diff().dropna() <= 0).all()
        hits, total = hits + len(set(true) & set(found["vec_id"])), total + 20
    assert hits / total >= 0.9


def test_vectors_without_a_direction_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, [2.0, 0.0]), (6, [2.0, 0.0]), (7, []), (20, [1.0, 2.0, 3.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    index = vector_search.build(vectors)
    got = vector_search.search(index, vectors.where("vec_id % 20 = 0")).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 5, 2.0), (0, 2, 6, 2.0)]
    assert vector_search.search(vector_search.build(vectors.limit(0)), vectors.limit(0)).count() == 0


def test_queries_in_small_shards_and_among_copies_get_all_their_neighbours(spark):
    rnd = np.random.default_rng(7)
    # By number of components: tables of few vectors, and one in which 16 are copies.
    tables = {8: rnd.standard_normal((12, 8)), 16: rnd.standard_normal((25, 16)), 24: rnd.standard_normal((30, 24)), 32: rnd.standard_normal((400, 32))}
    tables[32][1:16] = tables[32][0]
    rows = [(size * 1000 + i, (v / np.linalg.norm(v)).tolist()) for size, table in tables.items() for i, v in enumerate(table)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    queries = vectors.where("vec_id % 1000 = 0")
    got = vector_search.search(vector_search.build(vectors), queries).toPandas()
    for size, table in tables.items():
        own = {i: np.array(v) for i, v in rows if i // 1000 == size}
        others = sorted((i for i in own if i != size * 1000), key=lambda i: (-round(float(own[i] @ own[size * 1000]), 9), i))[:20]
        found = got[got["query_id"] == size * 1000]["vec_id"].tolist()
        assert len(found) == min(20, len(table) - 1) and len(set(found) & set(others)) >= 0.9 * len(others), size


def test_stages_keep_the_columns_and_the_right_documents(spark, tmp_path):
    text = "the quick brown fox jumps over the lazy dog and runs through the green field until the sun goes down " * 8
    texts = [text, text + " ", None, "123", "un petit chat noir dort sur la table", text.replace("sun", "SUN")]
    rows = [(i, t, lang, None, 0, 9) for i, (t, lang) in enumerate(zip(texts, ["en", "en", "en", None, "fr", None]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, digest int")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "digest"]
        left.append(sorted({r.doc_id for r in docs.select("doc_id").collect()}))
    assert left[:3] == [[0, 1, 4, 5], [1, 4, 5], [1, 4]]
    sequences = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {i for r in sequences.collect() for i in r.doc_ids} == set(left[3])


def test_one_row_of_each_text_stays_whatever_ids_repeat(spark, tmp_path):
    fox = "the quick brown fox jumps over the lazy dog and runs through the green field until the sun goes down " * 8
    sea = "a small boat left the harbour before dawn and came back with nets full of silver fish for the market " * 8
    sky = "nobody had counted the stars above this village since the old teacher moved away to live by the coast " * 8
    texts = [(1, fox), (1, fox), (1, fox + " "), (2, fox), (2, sea), (3, sky), (3, sea), (None, None), (None, None), (5, sky.replace("old", "OLD"))]
    docs = spark.createDataFrame([(i, t, "en", None, 0, 9) for i, t in texts], "doc_id long, text string, lang string, source string, n_chars long, digest int")

    def left(stage, rows):
        kept = stage(spark, rows, str(tmp_path))
        assert kept.columns == docs.columns
        return kept, sorted(((r.doc_id or 0, r.text or "") for r in kept.collect()))

    exact, rows = left(corpus_pipeline.drop_exact_copies, docs)
    assert rows == sorted([(0, ""), (1, fox + " "), (2, sea), (3, sky), (5, sky.replace("old", "OLD"))])
    assert left(corpus_pipeline.drop_near_copies, exact)[1] == [(0, ""), (1, fox + " "), (2, sea), (3, sky)]
    assert left(corpus_pipeline.drop_near_copies, docs)[1] == [(0, ""), (1, fox + " "), (2, sea), (3, sky)]


def test_empty_corpus_gives_no_sequences(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
