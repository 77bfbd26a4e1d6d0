"""Inference with a user's model, loaded once per Python worker.

``score_model`` wraps ``pyspark.ml.functions.predict_batch_udf``: rows reach the
model as numpy batches over Arrow, and the model object is built once per worker
by ``make_predictor`` and cached there, never shipped per row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column
from pyspark.sql import types as T

Layers = list[tuple[np.ndarray, np.ndarray]]


def seeded_dense_network(sizes: Sequence[int], seed: int = 0) -> Layers:
    """Weights of a small fully connected network (a stand-in for a trained model)."""
    rng = np.random.default_rng(seed)
    return [(rng.normal(0, 1 / np.sqrt(a), size=(a, b)), rng.normal(0, 0.1, size=b))
            for a, b in zip(sizes[:-1], sizes[1:])]


def dense_forward(layers: Layers, x: np.ndarray) -> np.ndarray:
    """ReLU hidden layers and a softmax output."""
    h = np.asarray(x, dtype=np.float64)
    for i, (w, b) in enumerate(layers):
        h = h @ w + b
        if i < len(layers) - 1:
            h = np.maximum(h, 0.0)
    h = h - h.max(axis=1, keepdims=True)
    e = np.exp(h)
    return e / e.sum(axis=1, keepdims=True)


def dense_predictor(layers: Layers) -> Callable[[], Callable[[np.ndarray], np.ndarray]]:
    """A ``make_predictor`` for ``score_model`` from network weights."""
    def make():
        return lambda x: dense_forward(layers, x)
    return make


def score_model(features: Column, make_predictor: Callable[[], Callable[[np.ndarray], np.ndarray]],
                n_inputs: int, batch_size: int = 512) -> Column:
    """Model scores (array<double>) for a fixed-length feature array column."""
    udf = predict_batch_udf(make_predictor, return_type=T.ArrayType(T.DoubleType()), batch_size=batch_size,
                            input_tensor_shapes=[[n_inputs]])
    return udf(features)
