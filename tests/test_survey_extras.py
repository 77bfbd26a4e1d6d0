import pytest
from pyspark.sql import functions as F

from sparkfold.functions.scores import map_labels
from sparkfold.operators import ml, sets, signals


def test_int_range_and_random_ints(spark):
    assert [r.n for r in sets.int_range(spark, 1, 22, 7).collect()] == [1, 8, 15, 22]
    a = sets.random_ints(spark, 1000, 3, 4)
    b = sets.random_ints(spark, 1000, 3, 7)
    assert a.filter((F.col("n") < 0) | (F.col("n") >= 1000)).count() == 0
    assert sorted(r.n for r in a.collect()) == sorted(r.n for r in b.collect())


def test_map_labels(spark):
    df = spark.createDataFrame([("spam",), ("ham",), ("other",)], "label string")
    got = [r[0] for r in df.select(map_labels(F.col("label"), {"spam": 0, "ham": 1})).collect()]
    assert got == [0, 1, None]
    with pytest.raises(Exception):
        df.select(map_labels(F.col("label"), {"spam": 0, "ham": 1}, strict=True)).collect()


def test_profile_and_assembly(spark):
    m = spark.createDataFrame([(1, 0, 1.0), (1, 2, 3.0), (2, 2, 1.0)], "line_id long, term_id int, value double")
    r = ml.dataset_profile(m).first()
    assert (r.n_rows, r.n_features, r.nnz) == (2, 2, 3)
    a = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "k long, features array<double>")
    b = spark.createDataFrame([(1, [5.0, 6.0])], "k long, features array<double>")
    assert [r.features for r in ml.assemble_features([a, b], ["k"]).collect()] == [[1.0, 5.0, 6.0]]


def test_interpolation(spark):
    grid = spark.createDataFrame([(i, 0.0, 2.0, float(i * i)) for i in range(4)], "i long, x0 double, dx double, y double")
    pts = spark.createDataFrame([(-1.0,), (1.0,), (3.0,), (100.0,)], "x double")
    got = [r.interpolated for r in signals.interpolate_linear(pts, grid).orderBy("x").collect()]
    assert got == [0.0, 0.5, 2.5, 9.0]
    g2 = spark.createDataFrame([(c, r, float(c + 10 * r)) for c in range(3) for r in range(3)], "col long, row long, z double")
    p2 = spark.createDataFrame([(0.5, 0.5), (2.0, 2.0), (3.5, 1.0)], "x double, y double")
    got2 = [r.interpolated for r in signals.interpolate_bilinear(p2, g2).orderBy("x").collect()]
    assert got2 == [5.5, 22.0, 0.0]
