"""Face-embedding jobs over the ``face_vectors`` table."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.functions.vectors import l2_normalize
from sparkfold.operators import vectors as vec
from sparkfold.session import cut_lineage
from sparkfold.sources.tables import read_table


def _faces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "face_vectors")


def l2_normalize_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _faces(spark, tables_dir).select("vec_id", l2_normalize(F.col("vector")).alias("unit"))


def gallery(spark: SparkSession, tables_dir: str, confirm: int = 5) -> DataFrame:
    samples = vec.usable(_faces(spark, tables_dir)).filter(F.col("person").isNotNull())
    return vec.enroll_gallery(samples, confirm=confirm)


def enroll_gallery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gallery(spark, tables_dir)


def prune_gallery(spark: SparkSession, tables_dir: str, mode: str = "capacity",
                  name: str | None = None) -> DataFrame:
    kept = vec.prune_gallery(gallery(spark, tables_dir), mode=mode, name=name)
    return kept.select("camera_id", "person", "enrolled_seq", "enrolled_at")


def probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vec.usable(_faces(spark, tables_dir)).filter(F.col("person").isNull())


def match_gallery(spark: SparkSession, tables_dir: str, threshold: float = 0.55) -> DataFrame:
    return vec.match_gallery(probes(spark, tables_dir), gallery(spark, tables_dir), threshold)


def similarity_join(spark: SparkSession, tables_dir: str, metric: str = "cosine",
                    bound: float = 0.9) -> DataFrame:
    return vec.similarity_join(_faces(spark, tables_dir), metric=metric, bound=bound)


def distance_join(spark: SparkSession, tables_dir: str, metric: str = "euclidean",
                  bound: float = 8.0) -> DataFrame:
    return vec.distance_join(_faces(spark, tables_dir), metric=metric, bound=bound)


def binary_distance_join(spark: SparkSession, tables_dir: str, metric: str = "hamming",
                         bound: float = 0.3) -> DataFrame:
    return vec.binary_distance_join(_faces(spark, tables_dir), metric=metric, bound=bound)


def weighted_mean_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    faces = _faces(spark, tables_dir).filter(F.col("person").isNotNull())
    return vec.weighted_mean(faces, ["person"])


def standardize_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    faces = _faces(spark, tables_dir)
    return vec.standardize(faces, vec.fit_standardizer(faces)).select("vec_id", "z")


def anomaly_score(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Standardize all vectors, cluster the enrolled identities' vectors with
    k-means, take each cluster's largest member distance as its max error, and
    score every vector by its smallest distance minus that error (capped at 1000)."""
    faces = _faces(spark, tables_dir)
    # the standardized table feeds the fit, the cluster errors and the scoring; materialize it once
    z = cut_lineage(vec.standardize(faces, vec.fit_standardizer(faces)).withColumn(
        "zf", F.transform("z", lambda v: F.coalesce(v, F.lit(0.0)))))
    train = z.filter(F.col("person").isNotNull()).withColumn("features", array_to_vector("zf"))
    model = KMeans(k=k, seed=seed, featuresCol="features").fit(train)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = model.transform(train)
    dist = F.sqrt(F.aggregate(F.zip_with("zf", F.element_at(F.array(*[
        F.array(*[F.lit(v) for v in c]) for c in centers]), F.col("prediction") + 1),
        lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v))
    errs = {r.prediction: r.e for r in assigned.groupBy("prediction").agg(F.max(dist).alias("e")).collect()}
    max_errors = [float(errs.get(i, 0.0)) for i in range(len(centers))]
    scored = vec.anomaly_scores(z, centers, max_errors, col="zf")
    return scored.select("vec_id", "person", "anomaly")


# DuckDB statements of the embedding queries at their default parameters.
L2_NORMALIZE_VECTORS_SQL = """
SELECT vec_id,
       CASE WHEN list_sum(list_transform(vector, lambda x: x::DOUBLE * x::DOUBLE)) > 0
            THEN list_transform(vector, lambda x: x::DOUBLE /
                 sqrt(list_sum(list_transform(vector, lambda y: y::DOUBLE * y::DOUBLE)))) END AS unit
FROM face_vectors
"""

SIMILARITY_JOIN_SQL = """
WITH v AS (SELECT vec_id, camera_id, vector::DOUBLE[] AS x FROM face_vectors
           WHERE vector IS NOT NULL AND list_sum(list_transform(vector, lambda e: abs(e))) > 0)
SELECT a.vec_id AS a_id, b.vec_id AS b_id, list_cosine_similarity(a.x, b.x) AS value
FROM v a JOIN v b ON a.camera_id = b.camera_id AND a.vec_id < b.vec_id
WHERE list_cosine_similarity(a.x, b.x) >= 0.9
"""

DISTANCE_JOIN_SQL = """
WITH v AS (SELECT vec_id, camera_id, vector::DOUBLE[] AS x FROM face_vectors WHERE vector IS NOT NULL)
SELECT a.vec_id AS a_id, b.vec_id AS b_id, list_distance(a.x, b.x) AS distance
FROM v a JOIN v b ON a.camera_id = b.camera_id AND a.vec_id < b.vec_id
WHERE list_distance(a.x, b.x) <= 8.0
"""

BINARY_DISTANCE_JOIN_SQL = """
WITH v AS (SELECT vec_id, camera_id, list_transform(vector, lambda e: e > 0) AS x
           FROM face_vectors WHERE vector IS NOT NULL),
p AS (SELECT a.vec_id AS a_id, b.vec_id AS b_id,
             len(list_filter(list_zip(a.x, b.x), lambda t: t[1] <> t[2])) / 512.0 AS distance
      FROM v a JOIN v b ON a.camera_id = b.camera_id AND a.vec_id < b.vec_id)
SELECT * FROM p WHERE distance <= 0.3
"""

WEIGHTED_MEAN_VECTORS_SQL = """
WITH v AS (SELECT person, vector, sqrt(list_sum(list_transform(vector, lambda e: e::DOUBLE * e::DOUBLE))) AS w
           FROM face_vectors WHERE person IS NOT NULL AND vector IS NOT NULL),
u AS (SELECT person, w, unnest(vector)::DOUBLE AS x, unnest(generate_series(1, len(vector))) AS i
      FROM v WHERE w > 0),
t AS (SELECT person, count(*) AS n, sum(w) AS total_weight FROM v WHERE w > 0 GROUP BY person),
s AS (SELECT person, i, sum(x) AS sx FROM u GROUP BY person, i)
SELECT t.person, t.n, t.total_weight, list(s.sx / t.total_weight ORDER BY s.i) AS mean
FROM t JOIN s ON s.person = t.person GROUP BY t.person, t.n, t.total_weight
"""

STANDARDIZE_VECTORS_SQL = """
WITH u AS (SELECT vec_id, unnest(vector)::DOUBLE AS x, unnest(generate_series(1, len(vector))) AS i
           FROM face_vectors WHERE vector IS NOT NULL),
st AS (SELECT i, avg(x) AS m, stddev_pop(x) AS s FROM u GROUP BY i)
SELECT vec_id, list(CASE WHEN s <> 0 THEN (x - m) / s END ORDER BY u.i) AS z
FROM u JOIN st ON st.i = u.i GROUP BY vec_id
"""

ENROLL_GALLERY_SQL = """
WITH s AS (SELECT *, row_number() OVER (PARTITION BY person ORDER BY captured_at, vec_id) - 1 AS pos,
                  list_transform(vector, lambda e: e::DOUBLE /
                     sqrt(list_sum(list_transform(vector, lambda y: y::DOUBLE * y::DOUBLE)))) AS unit
           FROM face_vectors
           WHERE person IS NOT NULL AND vector IS NOT NULL
             AND list_sum(list_transform(vector, lambda e: e::DOUBLE * e::DOUBLE)) > 0),
r AS (SELECT person, pos // 5 AS run, count(*) AS n,
             arg_min(vec_id, pos) AS first_vec_id, arg_max(vec_id, pos) AS last_vec_id,
             arg_max(camera_id, pos) AS camera_id, arg_max(captured_at, pos) AS enrolled_at
      FROM s GROUP BY person, pos // 5 HAVING count(*) = 5),
e AS (SELECT s.person, s.pos // 5 AS run, i, avg(unit[i]) AS c
      FROM s, range(1, 513) t(i) GROUP BY s.person, s.pos // 5, i)
SELECT r.person, CAST(r.run + 1 AS INTEGER) AS enrolled_seq, r.first_vec_id, r.last_vec_id,
       r.camera_id, r.enrolled_at, list(e.c ORDER BY e.i) AS centroid
FROM r JOIN e ON e.person = r.person AND e.run = r.run
GROUP BY r.person, r.run, r.first_vec_id, r.last_vec_id, r.camera_id, r.enrolled_at
"""

PRUNE_GALLERY_SQL = "WITH g AS (" + ENROLL_GALLERY_SQL + """)
SELECT camera_id, person, enrolled_seq, enrolled_at FROM (
  SELECT *, row_number() OVER (PARTITION BY camera_id
                               ORDER BY enrolled_at DESC, person DESC, enrolled_seq DESC) AS r FROM g)
WHERE r <= 7
"""

MATCH_GALLERY_SQL = "WITH g AS (" + ENROLL_GALLERY_SQL + """),
p AS (SELECT vec_id, list_transform(vector, lambda e: e::DOUBLE /
             sqrt(list_sum(list_transform(vector, lambda y: y::DOUBLE * y::DOUBLE)))) AS u
      FROM face_vectors
      WHERE person IS NULL AND vector IS NOT NULL
        AND list_sum(list_transform(vector, lambda e: e::DOUBLE * e::DOUBLE)) > 0),
s AS (SELECT p.vec_id, g.person, g.enrolled_seq, g.enrolled_at, list_dot_product(p.u, g.centroid) AS score
      FROM p, g),
b AS (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY score DESC, enrolled_at, person, enrolled_seq) AS r
      FROM s)
SELECT p.vec_id, CASE WHEN b.score >= 0.55 THEN b.person END AS person,
       CASE WHEN b.score >= 0.55 THEN b.enrolled_seq END AS enrolled_seq, b.score
FROM p LEFT JOIN b ON b.vec_id = p.vec_id AND b.r = 1
"""
