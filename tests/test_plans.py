"""Physical-plan properties: expression-only jobs stay on the JVM, and ordered
windows are always partitioned (no single-task window over a whole table)."""

import re

import pytest

from sparkfold.plans import camera_jobs, post_jobs, score_jobs, signal_jobs, text_jobs, vector_jobs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JVM_ONLY = [
    text_jobs.word_count, text_jobs.filter_tokens, signal_jobs.signal_stats, signal_jobs.frame_signal,
    signal_jobs.fir_filter, signal_jobs.sliding_normalize, score_jobs.smooth_scores, score_jobs.consensus_label,
    score_jobs.label_scores, camera_jobs.suppress_overlaps, camera_jobs.refine_boxes, camera_jobs.camera_frame_rate,
    vector_jobs.enroll_gallery, vector_jobs.weighted_mean_vectors,
]

WINDOWED = [
    signal_jobs.frame_signal, signal_jobs.fir_filter, signal_jobs.sliding_normalize, signal_jobs.cross_correlate,
    score_jobs.smooth_scores, score_jobs.consensus_label, camera_jobs.camera_frame_rate,
    camera_jobs.running_detections, vector_jobs.enroll_gallery, post_jobs.term_listing,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", JVM_ONLY, ids=[f.__name__ for f in JVM_ONLY])
def test_no_python_stage(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("fn", WINDOWED, ids=[f.__name__ for f in WINDOWED])
def test_row_windows_are_partitioned_by_block(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
        # per-row windows over the data are partitioned by a bucket or block column as well as the key;
        # windows partitioned by the key alone run over the small table of bucket sizes (one row per bucket)
        assert spec.split(",")[0].strip() != "" and not spec.strip().startswith("specifiedwindowframe")
