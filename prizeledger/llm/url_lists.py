"""Point-in-time matching of captures against a URL blocklist, as of each capture's fetch time.

A blocklist is a changelog of timestamped entries. Each has a ``pattern``: a domain, which also matches its
subdomains, optionally followed by a path, which also matches its subpaths. Its ``action`` is ``block``, ``allow``
(an exception to a broader block) or ``remove``. An entry is valid from ``listed_at`` until the pattern's next
entry or its own ``expires_at``, whichever comes first.

Histories are bucketed by day, so no window partition holds all of a pattern's entries, a capture joins to only
one day's entries per pattern, and an interval is stored at most twice regardless of its duration.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prizeledger.llm.columns import inclusive_range, let, url_host, url_path
from prizeledger.llm.tables import wrap_rows, unwrap_rows
from prizeledger.operators.joins import lookup
from prizeledger.session import materialize

# In ascending order of precedence, used to break ties between entries with the same pattern and timestamp.
ACTIONS = ["remove", "allow", "block"]

_MICROSECONDS_PER_DAY = 86_400 * 10**6


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert ``pattern``, ``action``, ``category``, ``listed_at`` and ``expires_at`` into non-overlapping intervals.

    Each interval has a normalized ``pattern``, ``action``, ``category``, ``valid_from`` (inclusive), ``valid_to``
    (exclusive, null if open-ended) and ``replaced_at``, the timestamp of the pattern's next entry. Entries without
    a host, a timestamp or a known action are ignored, as are duplicates and extra columns.
    """
    precedence = F.array_position(F.lit(ACTIONS), F.lower(F.trim("action"))).cast("int")
    tiebreaker = F.struct(
        "precedence",
        F.col("expires_at").isNull().alias("lasting"),
        "expires_at",
        "category",
    )
    changes = (
        entries.where(
            (url_host("pattern") != "")
            & F.col("listed_at").isNotNull()
            & (precedence > 0)
        )
        .select(
            _build_pattern(_host_labels("pattern"), _path_segments("pattern")).alias(
                "pattern"
            ),
            F.col("listed_at").cast("timestamp").alias("valid_from"),
            F.col("expires_at").cast("timestamp"),
            precedence.alias("precedence"),
            "category",
        )
        .groupBy("pattern", "valid_from")
        .agg(F.max(tiebreaker).alias("terms"))
        .select(
            "pattern", "valid_from", _epoch_day("valid_from").alias("day"), "terms.*"
        )
    )
    day_buckets = (
        changes.groupBy("pattern", "day")
        .agg(F.min("valid_from").alias("first_change"))
        .withColumn(
            "next_day_change",
            F.lead("first_change").over(Window.partitionBy("pattern").orderBy("day")),
        )
    )
    next_change = F.lead("valid_from").over(
        Window.partitionBy("pattern", "day").orderBy("valid_from")
    )
    return (
        changes.join(day_buckets, ["pattern", "day"])
        .withColumn("replaced_at", F.coalesce(next_change, "next_day_change"))
        .select(
            "pattern",
            F.element_at(F.lit(ACTIONS), F.col("precedence")).alias("action"),
            "category",
            "valid_from",
            F.least("replaced_at", "expires_at").alias("valid_to"),
            "replaced_at",
        )
        .where("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the blocklist decision to each row of ``captures`` (``url``, ``fetched_at``).

    Among the matching patterns valid at fetch time, the longest domain takes precedence, then the longest path.
    Adds ``blocked`` and the matched entry's ``pattern``, ``category``, ``valid_from`` and ``valid_to``, overwriting
    existing columns of the same name. Matching ignores scheme, user, port, query and host case.

    All rows are returned, including duplicates. A row with a null URL or timestamp is unmatched and not blocked.
    An empty blocklist blocks nothing, and empty ``captures`` produces an empty result.
    """
    intervals = materialize(_index_intervals_by_day(build_validity_intervals(entries)))
    max_sizes = intervals.agg(
        *[
            F.max(F.size(split_fn("pattern")))
            for split_fn in (_host_labels, _path_segments)
        ]
    ).first()
    days_by_pattern = intervals.groupBy("pattern").agg(
        F.collect_set("day").alias("days")
    )

    rows = wrap_rows(
        captures, url=F.col("url"), fetched_at=F.col("fetched_at").cast("timestamp")
    )
    candidate_patterns = _covering_patterns(
        "url", max_labels=max_sizes[0] or 0, max_segments=max_sizes[1] or 0
    )
    probes = (
        rows.select("url", "fetched_at")
        .dropna()
        .withColumn("pattern", F.explode(candidate_patterns))
    )
    last_change_day = F.array_max(
        F.filter("days", lambda day: day <= _epoch_day("fetched_at"))
    )
    bucketed_probes = (
        lookup(probes, days_by_pattern, "pattern")
        .withColumn("day", last_change_day)
        .drop("days")
    )

    output_columns = ["pattern", "category", "valid_from", "valid_to"]
    specificity = F.instr("pattern", "/").alias("host_length"), F.length(
        "pattern"
    ).alias("length")
    best_matches = (
        lookup(bucketed_probes, intervals, ["pattern", "day"])
        .where(
            "valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)"
        )
        .groupBy("url", "fetched_at")
        .agg(F.max(F.struct(*specificity, "action", *output_columns)).alias("entry"))
        .select("url", "fetched_at", "entry.*")
    )
    joined = lookup(rows, best_matches, ["url", "fetched_at"], "left")
    return unwrap_rows(
        joined.withColumn("blocked", F.col("action").eqNullSafe("block")),
        "blocked",
        *output_columns,
    )


def _index_intervals_by_day(intervals: DataFrame) -> DataFrame:
    """Bucket each interval by its start day and replacement day; the pattern has no changes in between."""
    days = F.array_distinct(
        F.array_compact(F.array(_epoch_day("valid_from"), _epoch_day("replaced_at")))
    )
    return intervals.withColumn("day", F.explode(days)).drop("replaced_at")


def _covering_patterns(url: str, max_labels: int, max_segments: int) -> Column:
    """Return every pattern that would match the URL, up to ``max_labels`` host labels and ``max_segments`` segments."""

    def build_patterns(labels: Column, segments: Column) -> Column:
        def build_domain_patterns(num_labels: Column) -> Column:
            depths = inclusive_range(0, F.least(F.size(segments), F.lit(max_segments)))
            domain = F.slice(labels, -num_labels, num_labels)
            return F.transform(
                depths,
                lambda depth: _build_pattern(domain, F.slice(segments, 1, depth)),
            )

        return F.flatten(
            F.transform(
                inclusive_range(1, F.least(F.size(labels), F.lit(max_labels))),
                build_domain_patterns,
            )
        )

    return let(
        _host_labels(url),
        lambda labels: let(
            _path_segments(url), lambda segments: build_patterns(labels, segments)
        ),
    )


def _host_labels(url: str) -> Column:
    return F.split(url_host(url), r"\.")


def _path_segments(url: str) -> Column:
    return F.array_remove(F.split(url_path(url), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("/"), F.array_join(segments, "/"))


def _epoch_day(timestamp_col: str) -> Column:
    return F.floor(F.unix_micros(timestamp_col) / _MICROSECONDS_PER_DAY)
