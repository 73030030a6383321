"""Persist a model so that a streaming query reuses it across restarts."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

from tonemill import files
from tonemill.learning.classifier import TextClassifier
from tonemill.learning.sentence_model import SentenceModel

Model = TypeVar("Model", TextClassifier, SentenceModel)


def load_or_train(
    spark: SparkSession,
    model_dir: str,
    model_cls: type[Model],
    train_fn: Callable[[], Model],
) -> Model:
    """Load the model in ``model_dir``, training and saving one first if none exists.

    This keeps predictions consistent across stream restarts, even if the training data has changed.
    Uncommitted models left by an interrupted save are ignored.
    """
    for name in files.list_child_names(spark, model_dir):
        if files.is_committed(spark, f"{model_dir}/{name}"):
            return model_cls.load(f"{model_dir}/{name}")
    path = f"{model_dir}/{uuid.uuid4().hex}"
    train_fn().save(path)
    files.commit(spark, path)
    return model_cls.load(path)
