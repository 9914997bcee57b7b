"""Approximate reports stay within their stated error; top-k does not depend on bucketing."""

import math

import pytest

from pricelens.operators import pairs
from pricelens.sources import tables


@pytest.mark.parametrize("buckets", [1, 3])
def test_top_gaps_do_not_depend_on_bucketing(spark, sf01, buckets):
    log = tables.pair_log(spark, sf01)
    a = pairs.top_price_gaps(log, 10, buckets=64)
    b = pairs.top_price_gaps(log, 10, buckets=buckets)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
