"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a URL with optional scheme, user info and port. Group 1 is the host and group 2 is the path.
_URL_PATTERN = r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def inclusive_range(start: Column | int, stop: Column) -> Column:
    """Return the integers from ``start`` to ``stop``. Empty if ``stop < start``, where ``sequence`` would descend."""
    return F.when(stop >= start, F.sequence(F.lit(start), stop)).otherwise(F.array())


def uniform(*seed_columns: Column | str) -> Column:
    """Return a hash-based pseudorandom number in the open interval (0, 1), deterministic across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*seed_columns), 12) + 0.5) / float(1 << 52)


def sanitize_utf8(column_name: str) -> Column:
    """Make a text column safe to decode in Python: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(
        F.make_valid_utf8(F.col(column_name).cast("string")), F.lit("")
    ).alias(column_name)


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host, without user info, port or trailing dot."""
    return F.rtrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit("."))


def url_path(url: Column | str) -> Column:
    """Extract the path, without query string or fragment."""
    return F.trim(F.regexp_extract(url, _URL_PATTERN, 2))
