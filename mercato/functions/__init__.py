"""Column expressions shared by every layer: conversions and text cleaning."""

from mercato.functions.convert import (
    date_key,
    strip_invisible,
    to_coordinate,
    to_count,
    to_date,
    to_money,
    to_time,
    trim_space,
)
from mercato.functions.text import STATE_NAMES, clean_city, display_city, expand_state

__all__ = [
    "STATE_NAMES",
    "clean_city",
    "date_key",
    "display_city",
    "expand_state",
    "strip_invisible",
    "to_coordinate",
    "to_count",
    "to_date",
    "to_money",
    "to_time",
    "trim_space",
]
