"""Column expressions that take an access-log line apart.

A line is ``ip<TAB>time<TAB>request<TAB>status<TAB>referrer`` with optional
extra fields.  Every rule here is a native Spark expression, so a whole
cleaning stage stays inside one whole-stage-codegen span and never calls
Python.  The rules follow the classic Java ``String.split`` behaviour the
log producers were written against: trailing empty fields (and trailing
empty request pieces) do not count.

Regular expressions end in ``\\z`` rather than ``$``: in Java ``$`` also
matches before a final line break, which would let ``'10\\r'`` pass as a
number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a well-formed time field: yyyy-MM-dd HH:mm:ss, ASCII digits, padded.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A course page: the first path segment starts with /class, the second holds
# an optionally signed integer followed by a dot (/class/112.html, /classic/7.x).
COURSE_URL_PATTERN = r"^/class[^/]*/([+-]?[0-9]+)[.]"
# A status code: optional sign and ASCII digits, nothing around them.
STATUS_PATTERN = r"^[+-]?[0-9]+\z"
# The referring host: the piece after the scheme, provided another non-empty
# piece follows it (applied after every '//' became '/').
REFERRER_HOST_PATTERN = r"^[^/]*/([^/]*)/+[^/]"

# Reasons a line is rejected, in the order the checks run.
REJECT_REASONS = ("fields", "time", "request", "course_id", "status")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_fields(value: Column | str) -> Column:
    """Tab-separated fields of a line, trailing empty fields dropped.

    A null line gives null; an empty line gives one empty field.
    """
    return F.split(F.rtrim(_col(value), F.lit("\t")), "\t")


def field(fields: Column, position: int) -> Column:
    """1-based field of ``fields``; null when the line is shorter."""
    return F.get(fields, position - 1)


def event_time_from_text(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` wall-clock time as TIMESTAMP_NTZ, else null.

    Impossible calendar times (30 February, hour 24), unpadded or suffixed
    text, fractional seconds and ISO ``T`` separators all give null.  No
    session time zone is involved.
    """
    t = _col(text)
    return F.when(t.rlike(TIME_PATTERN), t.try_cast("timestamp_ntz"))


def compact_time(event_time: Column | str) -> Column:
    """``yyyyMMddHHmmss`` text of a TIMESTAMP_NTZ with whole seconds."""
    return F.translate(_col(event_time).cast("string"), "-: ", "")


def request_url(request: Column | str) -> Column:
    """Second piece of the request split on single spaces, or null.

    Trailing spaces are dropped first, so ``'GET '`` has no URL while
    ``'GET  /x'`` has the empty URL.
    """
    pieces = F.split(F.rtrim(_col(request)), " ")
    return F.get(pieces, 1)


def course_id_from_url(url: Column | str) -> Column:
    """Course id of a URL: the integer of a course page, 0 for other pages.

    Null when the URL is null, or starts with ``/class`` but holds no
    integer within INT range.  The check is case-sensitive.
    """
    u = _col(url)
    return (
        F.when(u.isNull(), F.lit(None).cast("int"))
        .when(u.startswith("/class"), F.regexp_extract(u, COURSE_URL_PATTERN, 1).try_cast("int"))
        .otherwise(F.lit(0))
    )


def status_from_text(text: Column | str) -> Column:
    """Status code as INT: optional sign and ASCII digits only, else null."""
    t = _col(text)
    return F.when(t.rlike(STATUS_PATTERN), t.try_cast("int"))


def referrer_host(referrer: Column | str) -> Column:
    """Referring host of a referrer URL; ``''`` when there is none.

    Case, ports and underscores are kept; ``'-'``, bare hosts and URLs that
    end at the host (with or without ``/``) give ``''``.
    """
    r = _col(referrer)
    return F.regexp_extract(F.replace(r, F.lit("//"), F.lit("/")), REFERRER_HOST_PATTERN, 1)
