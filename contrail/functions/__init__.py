"""Column expressions shared by the operators; all are Spark built-ins."""

from contrail.functions.columns import (
    date_key, epoch_micros, great_circle_km, is_plain_decimal, standard_model,
    truncated_div, typecode_is_valid, upper_code, whole_seconds_between,
)

__all__ = [
    "date_key", "epoch_micros", "great_circle_km", "is_plain_decimal", 
    "standard_model", "truncated_div", "typecode_is_valid", "upper_code",
    "whole_seconds_between",
]
