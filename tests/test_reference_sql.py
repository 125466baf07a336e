"""Every job that reference SQL can state gives exactly the reference rows."""

import os

import pytest

from compare import diff, duck_rows, spark_rows
from tickflow.plans.catalog import JOBS
from tickflow.plans.reference_sql import REFERENCE_SQL


#: Sums of doubles, which differ in their last digits with the order of the rows.
SUMS_IN_ANY_ORDER = {"window_vwap", "feed_delivery_lag", "symbol_correlation"}


def _check_mean(got, want):
    """Same keys and measures; a mean on a half cent may round either way."""
    def by_key(rows):
        return {(r[0], r[4]): r for r in rows.elements()}

    g, w = by_key(got), by_key(want)
    assert g.keys() == w.keys()
    for k in g:
        a, b = g[k], w[k]
        assert (a[2], a[3], a[5]) == (b[2], b[3], b[5])
        assert abs(a[1] - b[1]) <= 0.010000001, (a, b)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    digits = 6 if name in SUMS_IN_ANY_ORDER else None
    cols, got = spark_rows(JOBS[name](spark, base), digits)
    want = duck_rows(base, REFERENCE_SQL[name], cols, digits)
    if name == "window_summary_mean":
        _check_mean(got, want)
    else:
        assert got == want, diff(got, want)
