"""Column expressions with exact, partition-order-independent semantics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Short month labels, January first, as the reports print them by default
# (Indonesian abbreviations).
MONTH_NAMES_ID = ["Jan", "Feb", "Mar", "Apr", "Mei", "Jun", "Jul", "Agu", "Sep", "Okt", "Nov", "Des"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` places, ties to even, as NumPy does.

    Scales, rounds to the nearest integer with ``rint`` and scales back, which
    agrees with ``numpy.round`` on binary floats where ``bround`` does not.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def mean_half_even(c: Column | str, digits: int) -> Column:
    """Round a value derived from means of integers, ties to even, as if it had been computed exactly.

    Such a value is a fraction, and the tie it may stand for is lost when doubles
    end a few units beside it. Anything within 1e-9 of a tie, in units of the
    last digit, therefore counts as one.
    """
    scale = float(10 ** digits)
    return F.rint(F.rint(_col(c) * F.lit(scale) * F.lit(1e9)) / F.lit(1e9)) / F.lit(scale)


def ratio_half_even(numerator: Column | str, denominator: Column | str, digits: int) -> Column:
    """Exact ratio of two integers, rounded half to even to ``digits`` places, as a double.

    A double quotient such as 203 / 200 lies slightly beside the tie it stands
    for, so the decision is made on integers. Null when the denominator is 0 or
    either side is null.
    """
    top, bottom = _col(numerator).cast("long"), _col(denominator).cast("long")
    scaled, size = F.abs(top) * F.lit(10 ** digits), F.abs(bottom)
    whole = F.call_function("div", scaled, F.nullif(size, F.lit(0).cast("long")))
    twice = (scaled - whole * size) * 2
    up = (twice > size) | ((twice == size) & (F.pmod(whole, F.lit(2)) == 1))
    rounded = (whole + up.cast("long")) * F.signum(top).cast("long") * F.signum(bottom).cast("long")
    return rounded.cast("double") / F.lit(float(10 ** digits))


def cents(c: Column | str) -> Column:
    """A price-like double read as a 2-dp decimal, in integer cents."""
    return (_col(c).cast("decimal(18,2)") * F.lit(100)).cast("long")


def mean_cents_half_even(sum_cents: Column, n: Column, precision: int = 10) -> Column:
    """Exact mean of integer cents, rounded half to even, as ``decimal(precision, 2)``.

    Works in integer arithmetic, so the result never depends on the order in
    which partitions were summed. Null when ``n`` is 0.
    """
    magnitude = F.abs(sum_cents)
    r = F.pmod(magnitude, n)
    # An exact multiple of n divided by n: the quotient is an exact integer.
    q = ((magnitude - r) / n).cast("long")
    twice = r * 2
    bump = (F.when(twice > n, 1)
            .when((twice == n) & (F.pmod(q, F.lit(2)) == 1), 1)
            .otherwise(0))
    rounded = F.signum(sum_cents).cast("long") * (q + bump)
    return F.when(n > 0, (rounded.cast(f"decimal({precision + 8},0)") / 100).cast(f"decimal({precision},2)"))


def first_non_null_by(c: Column | str, order: Column | str) -> Column:
    """First non-null value of ``c`` in ``order`` order; an aggregate.

    ``min_by`` skips rows whose ordering value is null, so nulls of ``c`` are
    masked out of the ordering. Partial aggregation keeps one candidate per
    group and partition, so hot groups do not pile up in one task.
    """
    col = _col(c)
    return F.min_by(col, F.when(col.isNotNull(), _col(order)))


def keyed_hash(seed: Column | str | int, tag: str, key: Column | str) -> Column:
    """Repeatable integer from the first 8 hex digits of ``md5('seed:tag:key')``."""
    seed_col = F.lit(str(seed)) if isinstance(seed, int) else _col(seed).cast("string")
    text = F.concat(seed_col, F.lit(f":{tag}:"), _col(key))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def month_label(month: Column | str, names: Sequence[str] = MONTH_NAMES_ID) -> Column:
    """Label of calendar month 1-12 from a list of twelve names."""
    if len(names) != 12:
        raise ValueError("month_names needs twelve labels")
    return F.element_at(F.array(*[F.lit(n) for n in names]), _col(month).cast("int"))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame is
    returned unhinted and the planner falls back to a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
