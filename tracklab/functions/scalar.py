"""Scalar column functions: formatting, rounding, years, labels.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pitch-class names for keys 0 to 11.
KEY_NAMES = ["C", "C#", "D", "D#", "E", "F", "F#", "G", "G#", "A", "A#", "B"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, places: int) -> Column:
    """Round half away from zero for non-negative values: floor(x * 10^d + 0.5) / 10^d.

    One definition for every report, so results do not depend on which
    engine's built-in rounding is used.
    """
    scale = float(10**places)
    return (F.floor(_col(c).cast("double") * scale + 0.5) / scale).cast("double")


def percent(part, whole, places: int | None = None) -> Column:
    """100 * part / whole, 0 when whole is 0 or NULL."""
    value = F.coalesce(F.try_divide(_col(part).cast("double") * 100.0, _col(whole).cast("double")), F.lit(0.0))
    return round_half_up(value, places) if places is not None else value


def trim_space(c) -> Column:
    """Trim all white space (spaces, tabs, line breaks) at both ends; Spark's trim only removes spaces."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def share_of_total(c, places: int | None = 1) -> Column:
    """100 * c / the sum of c over all rows, for small aggregated tables (one window over all rows)."""
    from pyspark.sql import Window

    return percent(_col(c), F.sum(_col(c)).over(Window.partitionBy()), places)


def asc_last(c) -> Column:
    """Ascending sort key with NULLs last."""
    return _col(c).asc_nulls_last()


def desc_last(c) -> Column:
    """Descending sort key with NULLs last."""
    return _col(c).desc_nulls_last()


def format_duration(ms) -> Column:
    """Milliseconds as H:MM:SS, or M:SS under an hour; truncated."""
    total = F.floor(_col(ms).cast("long") / 1000)
    hours = F.floor(total / 3600)
    minutes = F.floor((total % 3600) / 60)
    seconds = total % 60
    return F.when(_col(ms).isNull(), F.lit(None)).when(
        hours > 0, F.format_string("%d:%02d:%02d", hours, minutes, seconds)
    ).otherwise(F.format_string("%d:%02d", minutes, seconds))


def format_total_duration(ms) -> Column:
    """Milliseconds as 'Xh Ym'; truncated, hours unbounded."""
    total_min = F.floor(_col(ms).cast("long") / 60000)
    return F.when(_col(ms).isNull(), F.lit(None)).otherwise(
        F.format_string("%dh %dm", F.floor(total_min / 60), total_min % 60)
    )


def entity_url(prefix: str, c) -> Column:
    """A link for a track or artist id; NULL id gives NULL."""
    return F.concat(F.lit(prefix), _col(c))


def track_uri(c, prefix: str = "spotify:track:") -> Column:
    """A track URI: the prefix is added unless the id already carries the scheme."""
    scheme = prefix.split(":", 1)[0] + ":"
    return F.when(_col(c).startswith(scheme), _col(c)).otherwise(F.concat(F.lit(prefix), _col(c)))


def release_year(c="release_date") -> Column:
    """First four characters of the release date, as text (keeps '0000')."""
    return F.substring(_col(c), 1, 4)


def release_year_int(c="release_date") -> Column:
    """Release year as an integer; NULL for NULL, '0000' or a non-numeric year."""
    y = F.substring(_col(c), 1, 4).try_cast("int")
    return F.when(y > 0, y)


def decade(year) -> Column:
    """Floor of the year to its decade."""
    return (F.floor(_col(year) / 10) * 10).cast("int")


def overlap_label(n, sources) -> Column:
    """Label for a track found in n of all sources."""
    n = _col(n)
    return (
        F.when(n == 1, F.lit("Only in one playlist"))
        .when(n == _col(sources), F.lit("In ALL playlists"))
        .otherwise(F.concat(F.lit("In "), n.cast("string"), F.lit(" playlists")))
    )


def default_names(run_date=None) -> tuple[Column, Column]:
    """Default name and description of a merged list for a run date."""
    d = F.current_date() if run_date is None else F.to_date(F.lit(run_date))
    ds = F.date_format(d, "yyyy-MM-dd")
    name = F.concat(F.lit("Master Library "), ds)
    description = F.concat(F.lit("Deduplicated merge of all source playlists, created "), ds)
    return name, description


def key_name(c="key") -> Column:
    """Pitch-class name of a key 0..11; 'Unknown' otherwise."""
    k = _col(c)
    names = F.array(*[F.lit(n) for n in KEY_NAMES])
    return F.when(k.between(0, 11), F.get(names, k)).otherwise(F.lit("Unknown"))


def ellipsize(c, n: int) -> Column:
    """First n characters plus '...' when the text is longer."""
    return F.when(F.length(_col(c)) > n, F.concat(F.substring(_col(c), 1, n), F.lit("..."))).otherwise(_col(c))
