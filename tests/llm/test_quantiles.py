from __future__ import annotations

import numpy as np
import pytest

from tests.support import create_df, to_sorted_tuples
from tonemill.llm.quantiles import merge, quantiles, sketch

SCHEMA = "kind string, value double"
PROBABILITIES = [0.0, 0.25, 0.5, 0.75, 1.0]
DISTRIBUTIONS = {
    "wide": np.random.default_rng(0).lognormal(0, 5, 3000).tolist(),
    "signed": np.random.default_rng(1).normal(0, 1, 1001).tolist(),
    "tied": [0.0] * 60 + [1.0] * 40,
    None: [7.0],
}


@pytest.fixture
def values(spark):
    rows = [
        (kind, value)
        for kind, samples in DISTRIBUTIONS.items()
        for value in [*samples, None]
    ]
    return create_df(spark, SCHEMA, *rows, ("only nulls", None))


@pytest.mark.parametrize("precision", [0.05, 0.001])
def test_quantiles_are_within_relative_error_bound(values, precision):
    result = to_sorted_tuples(
        quantiles(sketch(values, ["kind"], "value", precision), ["kind"], PROBABILITIES)
    )
    assert {kind: count for kind, count, _ in result} == {
        k: len(v) for k, v in DISTRIBUTIONS.items()
    }
    for kind, _, estimates in result:
        exact = np.quantile(DISTRIBUTIONS[kind], PROBABILITIES, method="inverted_cdf")
        assert estimates == pytest.approx(exact, rel=precision)


def test_merged_group_sketches_match_global_sketch(values):
    merged_df = merge(sketch(values.repartition(7), ["kind"], "value", 0.01), [])
    assert sorted(to_sorted_tuples(merged_df)) == sorted(
        to_sorted_tuples(sketch(values.coalesce(1), [], "value", 0.01))
    )
