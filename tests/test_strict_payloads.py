"""Payloads that are nearly JSON, and prices at the edge of what a double holds (all made up for the test)."""

import pytest

from pyspark.sql import functions as F

from tickflow.functions.rounding import fold_ranked_prices, running_averages_py
from tickflow.operators.decode import with_tick_payload

BROKEN = ['{"price":1}{"price":2}', '{"price":1} x}', "{'price':1}", '{"symbol":"a\tb","price":1}', '[{"price":1}]', '{"price":1},{"price":2}', '{"price":1', "null", "", "{}]", '{"price":NaN}']
GOOD = {'{"price":1}': 1.0, ' {"price": 2.5, "symbol": "}{"}\n': 2.5, "{}": 0.0, '{"price":1e17}': 1e17}


def test_only_one_complete_object_is_a_tick(spark):
    values = [*BROKEN, *GOOD, '{"price":1e999}', '{"price":1,"_payload_md5":"x"}', None]
    found = {r.value: (r.reason, r.price) for r in with_tick_payload(spark.createDataFrame([(v,) for v in values], "value string")).collect()}
    assert {v: found[v] for v in BROKEN} == dict.fromkeys(BROKEN, ("not_json_object", None))
    assert {v: found[v] for v in GOOD} == {v: (None, p) for v, p in GOOD.items()}
    assert [found[v][0] for v in values[-3:]] == ["bad_type", "unknown_field", "null_value"]


@pytest.mark.parametrize("prices", [[1e17, 3e17, 5.0], [1e300, -1e300], [0.005, 0.015, -0.005]])
def test_average_of_any_price(spark, prices):
    rows = spark.createDataFrame([(list(enumerate(prices, 1)),)], "prices array<struct<_n:long,price:double>>")
    assert rows.select(fold_ranked_prices(rows.prices, F.lit(0.0))).first()[0] == running_averages_py(prices)[-1]
