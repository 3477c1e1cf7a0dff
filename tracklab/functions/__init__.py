"""Column expressions shared by the operators."""

from tracklab.functions.scalar import (
    KEY_NAMES,
    asc_last,
    decade,
    default_names,
    desc_last,
    ellipsize,
    entity_url,
    format_duration,
    format_total_duration,
    key_name,
    overlap_label,
    percent,
    release_year,
    release_year_int,
    round_half_up,
    share_of_total,
    track_uri,
    trim_space,
)

__all__ = [
    "KEY_NAMES",
    "asc_last",
    "decade",
    "default_names",
    "desc_last",
    "ellipsize",
    "entity_url",
    "format_duration",
    "format_total_duration",
    "key_name",
    "overlap_label",
    "percent",
    "release_year",
    "release_year_int",
    "round_half_up",
    "share_of_total",
    "track_uri",
    "trim_space",
]
