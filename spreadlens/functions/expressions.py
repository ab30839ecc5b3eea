"""Scalar column expressions with the exact arithmetic the analyses rely on.

The numbers are part of the results: percentages are rounded half-up on a
scaled double (``floor(x + 0.5)``), community leanings are floored, and a
zero follower count gives a fixed sentinel ratio instead of an error.
Spark's own ``round`` rounds half-up on decimals, which differs on values
such as 23/40, so it is not used here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The one source label the analyses single out (compared ignoring case).
MISINFORMATION = "misinformation"
#: The label given to every other source type.
INFORMATION = "information"

#: Ratio reported for an account with friends but no followers: the largest
#: 64-bit integer, divided by 100, as a double.
ZERO_FOLLOWER_RATIO = 9.223372036854776e16

#: Characters kept by :func:`clean_name`.
_NOT_NAME_CHAR = "[^a-zA-Z0-9]"
#: A name eligible for overlap communities: ASCII letters and digits only,
#: the empty string included.  ``\\A``/``\\z`` anchor the whole string.
ASCII_ALNUM_NAME = r"\A[a-zA-Z0-9]*\z"


def clean_name(c: Column) -> Column:
    """Drop every character that is not an ASCII letter or digit; keep case."""
    return F.regexp_replace(c, _NOT_NAME_CHAR, "")


def is_misinformation(type_page: Column) -> Column:
    """True when the lower-cased label is exactly ``misinformation``."""
    return F.lower(type_page) == F.lit(MISINFORMATION)


def label_of(type_page: Column) -> Column:
    """``misinformation`` or ``information`` for a raw label."""
    return F.when(is_misinformation(type_page), F.lit(MISINFORMATION)).otherwise(F.lit(INFORMATION))


def round_half_up(x: Column) -> Column:
    """``floor(x + 0.5)`` as a double."""
    return F.floor(x + F.lit(0.5)).cast("double")


def friends_followers_ratio(friends: Column, followers: Column) -> Column:
    """Friends per follower rounded to two places.

    Zero followers give the sentinel :data:`ZERO_FOLLOWER_RATIO` when the
    account follows someone, and 0.0 when it follows nobody (0/0).
    """
    exact = friends.cast("double") / followers.cast("double") * F.lit(100.0)
    return (
        F.when(followers != 0, round_half_up(exact) / F.lit(100.0))
        .when(friends > 0, F.lit(ZERO_FOLLOWER_RATIO))
        .when(friends < 0, F.lit(-ZERO_FOLLOWER_RATIO))
        .otherwise(F.lit(0.0))
    )


def share_percent(part: Column, total: Column) -> Column:
    """``part / total`` as a percentage rounded half-up to two places."""
    return round_half_up(part.cast("double") / total.cast("double") * F.lit(10000.0)) / F.lit(100.0)


def complement_share(share: Column) -> Column:
    """``100 - share``, rounded half-up to two places."""
    return round_half_up((F.lit(100.0) - share) * F.lit(100.0)) / F.lit(100.0)


def signed_floor_percent(total: Column, size: Column) -> Column:
    """``floor(total / size * 10000) / 100``: -2/6 gives -33.34, 2/6 gives 33.33."""
    return F.floor(total.cast("double") / size.cast("double") * F.lit(10000.0)).cast("double") / F.lit(100.0)


def overlap_passes(n: Column, overlap: Column, boundary: str = "float") -> Column:
    """Whether at least 80% of the smaller set (``n`` members) is shared.

    ``missing = n - overlap``.  Below the boundary (``5 * missing < n``) the
    pair passes and above it fails.  On the boundary, ``boundary='exact'``
    accepts; the default ``'float'`` starts from 1.0, subtracts the double
    ``1.0 / n`` once per missing member and accepts if the result is still
    ``>= 0.8``, which accepts n = 10, 15, 30 and rejects n = 20, 25, 35, 40.
    """
    missing = n - overlap
    if boundary == "exact":
        return F.lit(5) * missing <= n
    if boundary != "float":
        raise ValueError(f"boundary must be 'float' or 'exact', not {boundary!r}")
    folded = F.aggregate(
        F.array_repeat(F.lit(1.0) / n.cast("double"), missing.cast("int")),
        F.lit(1.0),
        lambda acc, step: acc - step,
    ) >= F.lit(0.8)
    return F.when(F.lit(5) * missing == n, folded).otherwise(F.lit(5) * missing < n)


def utc_day(ts: Column) -> Column:
    """Calendar date of a post time.

    Post times are stored as UTC wall-clock values without a zone
    (``timestamp_ntz``), so the date is taken as is, independent of the
    session time zone.
    """
    return F.to_date(ts.cast("timestamp_ntz"))
