"""Column expressions shared by the operators.

Every helper returns a built-in Spark ``Column``, so the expressions stay
inside whole-stage code generation; none of them is a Python UDF.
"""

from eventmart.functions.columns import (
    COUNTED_SHARE,
    counted_stream,
    epoch_millis_to_timestamp,
    floor_int,
    hour_label,
    listen_share,
    username,
)

__all__ = [
    "COUNTED_SHARE",
    "counted_stream",
    "epoch_millis_to_timestamp",
    "floor_int",
    "hour_label",
    "listen_share",
    "username",
]
