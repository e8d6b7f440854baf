"""Time helpers: local date-times, zone offsets and ISO text.

The results never depend on the session time zone: local values are counted
from the epoch in UTC, without a cast that would read them in that zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Zone at which order date-times are local (UTC-02:00).
ORDER_ZONE = "-02:00"
#: Zone in which word windows are shown; the applications name it by the short
#: id ``CST``, which maps to America/Chicago with daylight saving.
DISPLAY_ZONE = "America/Chicago"

#: Local date-time text the decoders accept: ``yyyy-MM-ddTHH:mm[:ss[.f{1,9}]]``.
LOCAL_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?\z"


def parse_local_datetime(text: Column) -> Column:
    """Local date-time text to ``timestamp_ntz``; null when malformed.

    Fractions beyond microseconds are truncated.
    """
    return F.when(text.rlike(LOCAL_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def local_to_instant(local: Column, zone: str = ORDER_ZONE) -> Column:
    """Read a ``timestamp_ntz`` as wall-clock time at ``zone``; returns an instant."""
    since_epoch = F.convert_timezone(F.lit(zone), F.lit("UTC"), local) - _epoch()
    return F.timestamp_micros(F.lit(0)) + since_epoch


def instant_to_local(ts: Column, zone: str = DISPLAY_ZONE) -> Column:
    """Wall-clock ``timestamp_ntz`` at ``zone`` of an instant."""
    seconds = F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _epoch() + F.make_dt_interval(secs=seconds.cast("decimal(18,6)")))


def truncate_millis(ts: Column) -> Column:
    """Truncate an instant to whole milliseconds."""
    return F.timestamp_millis(F.unix_millis(ts))


def iso_local_text(local: Column) -> Column:
    """ISO text of a local date-time: seconds always, then a fraction only if
    non-zero, without trailing zeros (``2022-12-05T08:55:27``, ``…:27.5``)."""
    return F.translate(local.cast("string"), " ", "T")
