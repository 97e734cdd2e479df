"""String cleaning for export fields: trimming, blank handling and repository name extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the four ASCII information separators, and the negated character class.
WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
NON_WHITESPACE_PATTERN = WHITESPACE_PATTERN.replace("[", "[^")
TRIMMED_TEXT_PATTERN = f"(?s){NON_WHITESPACE_PATTERN}(?:.*{NON_WHITESPACE_PATTERN})?"

UNKNOWN_SPONSOR = "Unknown"


def trim_whitespace(text: Column) -> Column:
    """Remove all leading and trailing whitespace; Spark's ``trim`` only removes spaces."""
    return F.regexp_extract(text, TRIMMED_TEXT_PATTERN, 0)


def cleaned(text: Column) -> Column:
    """Trim the text and convert blank strings to null."""
    is_trimmed = _starts_with_visible_ascii(text) & _starts_with_visible_ascii(
        F.substring(text, -1, 1)
    )
    return F.when(is_trimmed, text).when(
        text.rlike(NON_WHITESPACE_PATTERN), trim_whitespace(text)
    )


def is_filled(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character, or null for null input."""
    return _starts_with_visible_ascii(text) | text.rlike(NON_WHITESPACE_PATTERN)


def _starts_with_visible_ascii(text: Column) -> Column:
    """Return true only if the first character is visible ASCII. This fast path avoids a regex for most values."""
    return text.between("!", "~")


def sponsor_name(sponsor: Column | str) -> Column:
    """Return the display name for a cleaned sponsor, falling back to ``UNKNOWN_SPONSOR`` if it is null."""
    return F.coalesce(sponsor, F.lit(UNKNOWN_SPONSOR))


def repo_slug(url: Column | str, repo_home: str) -> Column:
    """Extract the repository name: the path segment after ``repo_home``, or else the URL's last segment."""
    segment_after_home = F.regexp_substr(
        url, F.lit(rf"(?i)(?<=\Q{repo_home.rstrip('/')}/\E)[^/#?]+")
    )
    last_segment = F.substring_index(F.rtrim(url, F.lit("/")), "/", -1)
    return F.coalesce(segment_after_home, F.nullif(last_segment, F.lit("")))
