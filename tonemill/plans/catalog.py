"""Registry of predefined jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tonemill.plans import (
    features,
    history,
    intake,
    labelled,
    live,
    metrics,
    scoring,
    serving,
    topics,
    training,
)

Job = Callable[[SparkSession, str], DataFrame]

MODULES = (
    intake,
    scoring,
    live,
    topics,
    history,
    labelled,
    features,
    training,
    serving,
    metrics,
)

JOBS: dict[str, Job] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
