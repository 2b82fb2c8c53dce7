"""Column expressions: text splitting, strict time parsing, zone display."""

from rivulet.functions.text import (
    NONWORD_RUN,
    csv_fields,
    nonword_split,
    split_dropping_trailing,
    sql_split,
    trim_control,
)
from rivulet.functions.times import (
    DEFAULT_DISPLAY_ZONE,
    DISPLAY_FORMAT,
    EVENT_TIME_PATTERN,
    format_in_zone,
    parse_event_time,
)

__all__ = [
    "NONWORD_RUN",
    "csv_fields",
    "nonword_split",
    "split_dropping_trailing",
    "sql_split",
    "trim_control",
    "DEFAULT_DISPLAY_ZONE",
    "DISPLAY_FORMAT",
    "EVENT_TIME_PATTERN",
    "format_in_zone",
    "parse_event_time",
]
