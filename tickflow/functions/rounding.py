"""The cent-rounded running average that the summarizer keeps per window.

After the n-th tick of a window the average becomes

    a[n] = r((a[n-1] * (n - 1) + price[n]) / n * 100) / 100,   a[0] = 0

in IEEE double arithmetic in exactly that order, where r rounds half up
(ties toward positive infinity): r(y) = floor(y) + (1 if y - floor(y) >= 0.5).
Rounding feeds back into the next step, so the result depends on arrival
order and is not the mean.  Spark's round() and bround() both differ from r.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A step moves the average only when the price is half a cent per tick away from it.  The average itself strays from the
# plain mean by up to half as much, through all the roundings before; so this much, per tick, is safe.
STILL_PER_TICK = 0.0025

# Relative error of the double arithmetic on prices, summed up over a window.
SUM_ERROR = 2.0**-47

# From this size on every double is a whole number, so there is nothing to round.
WHOLE_FROM = 2.0**53


def half_up_cents(y: Column) -> Column:
    """r(y) / 100 for a double column y holding a value in cents."""
    small = F.abs(y) < F.lit(WHOLE_FROM)
    f = F.floor(F.when(small, y).otherwise(F.lit(0.0)))
    rounded = f + F.when(y - f >= F.lit(0.5), F.lit(1)).otherwise(F.lit(0))
    return F.when(small, rounded.cast("double")).otherwise(y) / F.lit(100.0)


def fold_step(average: Column, count_before: Column, price: Column) -> Column:
    """a[n] from a[n-1] (average), n - 1 (count_before) and price[n]."""
    return half_up_cents((average * count_before + price) / (count_before + F.lit(1)) * F.lit(100.0))


def fold_ranked_prices(ticks: Column, start: Column) -> Column:
    """Final average of an array of structs (_n, price) sorted by _n, from `start` on.

    _n is the tick's rank in its window; ticks that cannot move the average may be missing.
    """
    return F.aggregate(ticks, start, lambda a, x: fold_step(a, x["_n"] - F.lit(1), x["price"]))


def can_move(price: Column, count: Column, price_sum: Column, size_sum: Column) -> Column:
    """Whether the tick of rank `count` can change its window's rounded average.

    price_sum and size_sum are the sums of prices and of absolute prices up to and including the tick.  A tick close
    enough to the mean of the earlier ones leaves the average as it is, the closer the fewer there are.
    """
    mean = (price_sum - price) / F.greatest(count - F.lit(1), F.lit(1))
    return F.abs(price - mean) >= count * F.lit(STILL_PER_TICK) - size_sum * F.lit(SUM_ERROR)


def half_up_cents_py(y: float) -> float:
    if abs(y) >= WHOLE_FROM:
        return y / 100.0
    f = math.floor(y)
    return (f + (1 if y - f >= 0.5 else 0)) / 100.0


def running_averages_py(prices) -> list[float]:
    """Python model of the fold: the average after each price, in order."""
    out = []
    a = 0.0
    for n, p in enumerate(prices, 1):
        a = half_up_cents_py((a * (n - 1) + p) / n * 100.0)
        out.append(a)
    return out
