"""Column expressions shared by the operators."""

from shelfcast.functions.exprs import (
    MONTH_NAMES_ID,
    broadcast_if_small,
    cents,
    first_non_null_by,
    keyed_hash,
    mean_cents_half_even,
    mean_half_even,
    month_label,
    ratio_half_even,
    round_half_even,
)

__all__ = [
    "MONTH_NAMES_ID", "broadcast_if_small", "cents", "first_non_null_by", "keyed_hash",
    "mean_cents_half_even", "mean_half_even", "month_label", "ratio_half_even", "round_half_even",
]
