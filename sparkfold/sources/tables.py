"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema keeps the plan independent of file footers and
lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CANDIDATE = T.StructType(
    [
        T.StructField("level", T.IntegerType()),
        T.StructField("class_id", T.IntegerType()),
        T.StructField("score", T.FloatType()),
        T.StructField("x1", T.FloatType()),
        T.StructField("y1", T.FloatType()),
        T.StructField("x2", T.FloatType()),
        T.StructField("y2", T.FloatType()),
        T.StructField("landmarks", T.ArrayType(T.FloatType())),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "corpus_lines": T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("path", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "message_lines": T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("archive", T.StringType()),
            T.StructField("member", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "draws": T.StructType(
        [
            T.StructField("draw_id", T.LongType()),
            T.StructField("run_id", T.LongType()),
            T.StructField("n", T.LongType()),
        ]
    ),
    "questions": T.StructType(
        [
            T.StructField("question_id", T.LongType()),
            T.StructField("question_text", T.StringType()),
            T.StructField("pub_date", T.TimestampType()),
        ]
    ),
    "choices": T.StructType(
        [
            T.StructField("choice_id", T.LongType()),
            T.StructField("question_id", T.LongType()),
            T.StructField("choice_text", T.StringType()),
            T.StructField("votes", T.IntegerType()),
        ]
    ),
    "ballots": T.StructType(
        [
            T.StructField("ballot_id", T.LongType()),
            T.StructField("question_id", T.LongType()),
            T.StructField("choice_id", T.LongType()),
            T.StructField("cast_at", T.TimestampType()),
        ]
    ),
    "posts": T.StructType(
        [
            T.StructField("post_id", T.LongType()),
            T.StructField("slug", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("date", T.DateType()),
            T.StructField(
                "taxonomies", T.MapType(T.StringType(), T.ArrayType(T.StringType()))
            ),
            T.StructField("body", T.StringType()),
            T.StructField("weight", T.IntegerType()),
        ]
    ),
    "exam_scores": T.StructType(
        [
            T.StructField("row_id", T.LongType()),
            T.StructField("test_1", T.DoubleType()),
            T.StructField("test_2", T.DoubleType()),
            T.StructField("accepted", T.IntegerType()),
            T.StructField("split", T.StringType()),
        ]
    ),
    "sensor_samples": T.StructType(
        [
            T.StructField("sample_id", T.LongType()),
            T.StructField("device_id", T.StringType()),
            T.StructField("metric", T.StringType()),
            T.StructField("seq", T.LongType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("received_at", T.TimestampType()),
        ]
    ),
    "window_scores": T.StructType(
        [
            T.StructField("score_id", T.LongType()),
            T.StructField("device_id", T.StringType()),
            T.StructField("window_end", T.TimestampType()),
            T.StructField("scores", T.ArrayType(T.FloatType())),
            T.StructField("anomaly", T.DoubleType()),
        ]
    ),
    "camera_frames": T.StructType(
        [
            T.StructField("frame_id", T.LongType()),
            T.StructField("camera_id", T.StringType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("width", T.IntegerType()),
            T.StructField("height", T.IntegerType()),
            T.StructField("format", T.StringType()),
            T.StructField("data", T.BinaryType()),
            T.StructField("person_score", T.IntegerType()),
            T.StructField("candidates", T.ArrayType(_CANDIDATE)),
        ]
    ),
    "face_vectors": T.StructType(
        [
            T.StructField("vec_id", T.LongType()),
            T.StructField("camera_id", T.StringType()),
            T.StructField("person", T.StringType()),
            T.StructField("captured_at", T.TimestampType()),
            T.StructField("vector", T.ArrayType(T.FloatType())),
        ]
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``tables_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
