"""sparkfold: DataFrame and Structured Streaming jobs for text, small relational
tables, classifiers, face embeddings, sensor signals and camera detections.

Every public function takes and returns Spark DataFrames (or a SparkSession plus
paths) and is built from Spark's own operators, so the same code runs on a laptop
and on a large cluster.
"""

__all__ = ["sources", "operators", "functions", "plans", "streaming"]
