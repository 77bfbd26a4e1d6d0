import contextlib
import datetime as dt
import io

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkfold.operators import vectors as vec
from sparkfold.plans import vector_jobs
from tests.oracle import assert_matches

CASES = [
    (vector_jobs.l2_normalize_vectors, vector_jobs.L2_NORMALIZE_VECTORS_SQL),
    (vector_jobs.similarity_join, vector_jobs.SIMILARITY_JOIN_SQL),
    (vector_jobs.distance_join, vector_jobs.DISTANCE_JOIN_SQL),
    (vector_jobs.binary_distance_join, vector_jobs.BINARY_DISTANCE_JOIN_SQL),
    (vector_jobs.weighted_mean_vectors, vector_jobs.WEIGHTED_MEAN_VECTORS_SQL),
    (vector_jobs.standardize_vectors, vector_jobs.STANDARDIZE_VECTORS_SQL),
    (vector_jobs.enroll_gallery, vector_jobs.ENROLL_GALLERY_SQL),
    (vector_jobs.prune_gallery, vector_jobs.PRUNE_GALLERY_SQL),
    (vector_jobs.match_gallery, vector_jobs.MATCH_GALLERY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, fn, sql):
    tables = f"{data_root}/{folder}"
    assert_matches(fn(spark, tables), sql, tables, digits=5)


def _faces(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, camera_id string, person string, captured_at timestamp, vector array<float>")


def test_enroll_two_of_two(spark):
    t = dt.datetime(2026, 2, 1)
    faces = _faces(spark, [(1, "c", "p", t, [1.0, 0.0]), (2, "c", "p", t + dt.timedelta(seconds=1), [0.0, 1.0]),
                           (3, "c", "p", t + dt.timedelta(seconds=2), [0.0, 1.0])])
    g = vec.enroll_gallery(vec.usable(faces), confirm=2).collect()
    assert len(g) == 1 and g[0].centroid == [0.5, 0.5] and g[0].last_vec_id == 2


def test_match_threshold_and_ties(spark):
    t = dt.datetime(2026, 2, 1)
    gallery = spark.createDataFrame(
        [("p", 1, t, [0.5, 0.5]), ("q", 1, t + dt.timedelta(1), [1.0, 0.0]), ("r", 1, t, [1.0, 0.0])],
        "person string, enrolled_seq int, enrolled_at timestamp, centroid array<double>")
    probes = vec.usable(_faces(spark, [(10, "c", None, t, [1.0, 0.0]), (11, "c", None, t, [0.0, 1.0])]))
    got = {r.vec_id: (r.person, r.score) for r in vec.match_gallery(probes, gallery, 0.55).collect()}
    assert got[10] == ("r", 1.0)
    assert got[11] == (None, 0.5)


def test_every_probe_meets_the_whole_gallery(spark, monkeypatch):
    monkeypatch.setattr(vec, "BLOCK", 3)
    monkeypatch.setattr(vec, "PROBES_TOGETHER", 2)
    rng = np.random.default_rng(4)
    centroids, probes = rng.normal(size=(10, 4)), rng.normal(size=(40, 4))
    t = dt.datetime(2026, 2, 1)
    gallery = spark.createDataFrame([(f"p{i}", 1, t, c.tolist()) for i, c in enumerate(centroids)],
                                    "person string, enrolled_seq int, enrolled_at timestamp, centroid array<double>")
    faces = vec.usable(_faces(spark, [(i, "c", None, t, p.tolist()) for i, p in enumerate(probes)]))
    got = {r.vec_id: r.person for r in vec.match_gallery(faces, gallery, -10.0).collect()}
    assert got == {i: f"p{int(np.argmax(centroids @ p))}" for i, p in enumerate(probes)}


def test_pair_joins_match_brute_force_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(vec, "BLOCK", 7)
    rng = np.random.default_rng(3)
    rows = [(i, f"c{i % 2}", None, None, [float(x) for x in rng.normal(size=8)]) for i in range(60)]
    faces = spark.createDataFrame(rows, "vec_id long, camera_id string, person string, captured_at timestamp, vector array<double>")
    got = {(r.a_id, r.b_id): r.distance for r in vec.distance_join(faces, "cityblock", 6.0).collect()}
    want = {}
    for a in rows:
        for b in rows:
            if a[1] == b[1] and a[0] < b[0]:
                d = float(np.abs(np.array(a[4]) - np.array(b[4])).sum())
                if d <= 6.0:
                    want[(a[0], b[0])] = d
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_anomaly_scores_match_numpy(spark):
    rng = np.random.default_rng(6)
    z, centers, errors = rng.normal(size=(30, 5)), rng.normal(size=(3, 5)), [0.5, 1.0, 0.1]
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(z)] + [(30, [1e9] * 5)], "id long, z array<double>")
    got = {r.id: r.anomaly for r in vec.anomaly_scores(table, centers.tolist(), errors).collect()}
    want = (np.linalg.norm(z[:, None] - centers, axis=2) - errors).min(axis=1)
    assert [got[i] for i in range(30)] == pytest.approx(list(want))
    assert got[30] == 1000.0


def test_anomaly_scores_cover_every_vector(spark, sf001):
    out = vector_jobs.anomaly_score(spark, sf001)
    assert out.filter(F.col("anomaly") > 1000).count() == 0
    assert out.count() == spark.read.parquet(f"{sf001}/face_vectors.parquet").filter("vector is not null").count()


@pytest.mark.parametrize("metric,bound", [("euclidean", 3.2), ("cityblock", 9.0), ("minkowski", 4.0)])
def test_norm_pruned_joins_match_brute_force(spark, monkeypatch, metric, bound):
    monkeypatch.setattr(vec, "BLOCK", 6)
    rng = np.random.default_rng(8)
    rows = []
    for i in range(70):
        scale = rng.choice([0.3, 1.0, 3.0])
        rows.append((i, f"c{i % 2}", None, None, [float(x) for x in rng.normal(size=6) * scale]))
    faces = spark.createDataFrame(rows, "vec_id long, camera_id string, person string, captured_at timestamp, vector array<double>")
    p = 3.0 if metric != "minkowski" else 1.5
    got = {(r.a_id, r.b_id): r.distance for r in vec.distance_join(faces, metric, bound, p=p).collect()}
    want = {}
    for a in rows:
        for b in rows:
            if a[1] == b[1] and a[0] < b[0]:
                d = np.abs(np.array(a[4]) - np.array(b[4]))
                v = {"euclidean": np.sqrt((d * d).sum()), "cityblock": d.sum(), "minkowski": (d ** p).sum() ** (1 / p)}[metric]
                if v <= bound:
                    want[(a[0], b[0])] = float(v)
    assert got.keys() == want.keys() and len(want) > 0
    dots = {(r.a_id, r.b_id) for r in vec.similarity_join(faces, "dot", 4.0).collect()}
    want_dot = {(a[0], b[0]) for a in rows for b in rows
                if a[1] == b[1] and a[0] < b[0] and float(np.dot(a[4], b[4])) >= 4.0}
    assert dots == want_dot


def _clustered(spark, n=160, people=8):
    """Vectors near a few directions, of different lengths, some equal."""
    rng = np.random.default_rng(12)
    centres = rng.normal(size=(people, 24))
    points = np.array([(centres[i % people] + rng.normal(size=24) * 0.05) * rng.choice([1.0, 2.0]) for i in range(n)])
    points[1] = points[1 + people]
    rows = [(i, f"c{i % 3 // 2}", None, None, p.tolist()) for i, p in enumerate(points)]
    schema = "vec_id long, camera_id string, person string, captured_at timestamp, vector array<double>"
    return points, [r[1] for r in rows], spark.createDataFrame(rows, schema)


PIVOT_CASES = [("similarity", "cosine", 0.97), ("similarity", "sq_distance", 0.05), ("similarity", "dot", 80.0),
               ("distance", "euclidean", 0.4), ("distance", "cityblock", 1.6), ("distance", "chebyshev", 0.15),
               ("distance", "minkowski", 0.3), ("distance", "cosine", 0.002)]


@pytest.mark.parametrize("kind,metric,bound", PIVOT_CASES)
def test_joins_that_skip_blocks_match_brute_force(spark, monkeypatch, kind, metric, bound):
    monkeypatch.setattr(vec, "BLOCK", 5)
    points, cameras, faces = _clustered(spark)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    gap = np.abs(points[:, None] - points[None])
    value = {
        ("similarity", "cosine"): unit @ unit.T, ("similarity", "dot"): points @ points.T,
        ("similarity", "sq_distance"): ((unit[:, None] - unit[None]) ** 2).sum(2),
        ("distance", "euclidean"): np.sqrt((gap ** 2).sum(2)), ("distance", "cityblock"): gap.sum(2),
        ("distance", "chebyshev"): gap.max(2), ("distance", "minkowski"): (gap ** 3).sum(2) ** (1 / 3),
        ("distance", "cosine"): 1 - unit @ unit.T,
    }[kind, metric]
    near = value >= bound if metric == "dot" or (kind, metric) == ("similarity", "cosine") else value <= bound
    want = {(a, b) for a in range(len(points)) for b in range(a + 1, len(points)) if near[a, b] and cameras[a] == cameras[b]}
    join = vec.similarity_join if kind == "similarity" else vec.distance_join
    assert {(r.a_id, r.b_id) for r in join(faces, metric, bound).collect()} == want and want


def test_most_blocks_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(vec, "BLOCK", 5)
    _, _, faces = _clustered(spark, n=320)  # eight blocks for each direction
    compared = []
    pairs = vec._block_pairs
    monkeypatch.setattr(vec, "_block_pairs", lambda *a: compared.append(pairs(*a)) or compared[-1])
    vec.similarity_join(faces, "cosine", 0.97, group=())
    vec.distance_join(faces, "canberra", 1.0, group=())  # no bound is known for this one: it compares all blocks
    few, all_pairs = (frame.count() for frame in compared)
    assert few * 3 < all_pairs


def test_gallery_is_not_broadcast(spark):
    unit = [1.0, 0.0]
    gallery = spark.createDataFrame([("ann", 1, unit)], "person string, enrolled_seq int, centroid array<double>").withColumn(
        "enrolled_at", F.timestamp_seconds(F.lit(0)))
    probes = spark.createDataFrame([(1, unit)], "vec_id long, unit array<double>")
    matched = vec.match_gallery(probes, gallery)
    assert [(r.vec_id, r.person) for r in matched.collect()] == [(1, "ann")]
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        matched.explain()
    assert "SortMergeJoin [pgroup" in plan.getvalue()


def test_pairs_leave_block_by_block():
    block = {"same": False, "v_a": [[0.0], [1.0]], "v_b": [[0.0], [1.0]]}
    batch = pd.DataFrame([block | {"ids_a": [1, 2], "ids_b": [3, 4]}, block | {"ids_a": [1, 2], "ids_b": [5, 6]}])
    parts = vec._compare(iter([batch]), "v", lambda a, b: (a @ b.T, a @ b.T >= 0), "value")
    assert [sorted(zip(p["a_id"], p["b_id"])) for p in parts] == [
        [(1, 3), (1, 4), (2, 3), (2, 4)], [(1, 5), (1, 6), (2, 5), (2, 6)]]
