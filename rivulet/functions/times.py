"""Strict parsing of event-time text and display of instants in a time zone.

Event times travel as ``yyyy-MM-dd HH:mm:ss[.fraction]`` in UTC.  Month, day and
hour may have one or two digits, minutes and seconds exactly two, and the
fraction 1 to 9 digits (kept to microseconds).  Anything else, including
impossible dates such as February 30, parses to NULL instead of failing the
job, so callers can route the line to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-M[M]-d[d] H[H]:mm:ss[.f{1,9}], anchored at both ends of the text.
EVENT_TIME_PATTERN = r"\A(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?\z"

# Parser layout for text that already matched EVENT_TIME_PATTERN, with "Z" appended.
_PARSE_FORMAT = "yyyy-M-d H:mm:ss[.SSSSSSSSS]X"

# Text layout of local display times.
DISPLAY_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Zone used when a display zone is not given: UTC+8 without daylight saving.
DEFAULT_DISPLAY_ZONE = "Asia/Shanghai"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """UTC ``TIMESTAMP`` for valid event-time text, NULL otherwise.

    The shape is checked with ``EVENT_TIME_PATTERN``; the calendar (month
    lengths, hour < 24, minute and second < 60) by the parser.  The text is
    read as UTC whatever the session time zone, and fractions beyond
    microseconds are cut, never rounded, so ``59.9999999`` stays in its second.
    """
    t = _col(text)
    ts = F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit(_PARSE_FORMAT))
    return F.when(t.rlike(EVENT_TIME_PATTERN), ts)


def format_in_zone(ts: Column | str, zone: str = DEFAULT_DISPLAY_ZONE) -> Column:
    """Wall-clock text of a UTC instant in ``zone``, fraction cut.

    Expects the session time zone to be UTC (see ``rivulet.session.use_utc``).
    """
    return F.date_format(F.from_utc_timestamp(_col(ts), zone), DISPLAY_FORMAT)
