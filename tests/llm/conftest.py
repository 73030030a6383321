from __future__ import annotations

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tonemill.llm import components
from tonemill.operators import joins


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch, configure):
    """Run a test with broadcast joins, then with shuffle joins to simulate a large corpus."""
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(components, "MAX_BROADCAST_LINKS", -1)
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
        configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
