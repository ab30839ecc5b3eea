"""Column expressions shared by the operators (all built-in, JVM-side)."""

from spreadlens.functions.expressions import (
    INFORMATION,
    MISINFORMATION,
    clean_name,
    complement_share,
    friends_followers_ratio,
    is_misinformation,
    label_of,
    overlap_passes,
    round_half_up,
    share_percent,
    signed_floor_percent,
    utc_day,
)
from spreadlens.functions.numbering import with_global_position

__all__ = [
    "INFORMATION", "MISINFORMATION", "clean_name", "complement_share",
    "friends_followers_ratio", "is_misinformation", "label_of", "overlap_passes",
    "round_half_up", "share_percent", "signed_floor_percent", "utc_day",
    "with_global_position",
]
