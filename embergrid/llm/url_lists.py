"""Classify captured URLs against blocklists and allowlists as of their fetch time, in pure Spark SQL.

A list entry has a `list_name`, a `pattern`, an `action` (block, allow or remove), a `listed_at` time and an optional
`expires_at`. A pattern such as `example.org/forum` matches that host and its subdomains, at that path and below.

The as-of join sorts lookups and validity intervals together by time and forward-fills the latest interval, so a
capture joins to one interval per matching pattern, regardless of the length of that pattern's history.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from embergrid.llm.bloom import bloom_prefilter
from embergrid.llm.frames import salt_hot_keys
from embergrid.llm.urls import host_labels, path_segments
from embergrid.runtime import materialize, materialize_with_metric

_MIN_TIMESTAMP = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_MAX_TIMESTAMP = "TIMESTAMP_NTZ '9999-12-31 23:59:59'"
_PATTERN_COLUMNS = ["host", "path"]
_CAPTURE_COLUMNS = ["page_id", "url", "fetched_at"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return validity intervals with `list_name`, `host`, `path`, `action`, `valid_from` and `valid_to` (exclusive).

    An entry is valid until it expires or the list's next entry for the pattern supersedes it. Otherwise `valid_to` is
    null. Entries that only renew the previous one are merged into it, so daily snapshots add no intervals. For entries
    with the same timestamp, the precedence is block, allow, remove. An undated entry is valid from the minimum
    timestamp, and entries without a host or a recognized action are ignored.
    """
    valid_entries = entries.selectExpr(
        "list_name",
        f"array_join({host_labels('pattern')}, '.') AS host",
        f"array_join({path_segments('pattern')}, '/') AS path",
        "array_position(array('remove', 'allow', 'block'), lower(trim(action))) AS severity",
        f"coalesce(CAST(listed_at AS TIMESTAMP_NTZ), {_MIN_TIMESTAMP}) AS valid_from",
        f"coalesce(CAST(expires_at AS TIMESTAMP_NTZ), {_MAX_TIMESTAMP}) AS expires_at",
    ).filter("host != '' AND severity > 0")
    window = "(PARTITION BY list_name, host, path ORDER BY valid_from)"
    return (
        valid_entries.groupBy("list_name", "host", "path", "valid_from")
        .agg(expr("max(struct(severity, expires_at)) AS entry"))
        .selectExpr(
            "*",
            "entry.severity",
            f"least(entry.expires_at, lead(valid_from) OVER {window}) AS valid_to",
        )
        .filter("severity > 1 AND valid_from < valid_to")
        .selectExpr(
            "*",
            f"lag(struct(severity, valid_to)) OVER {window} <=> struct(severity, valid_from) AS renews",
        )
        .selectExpr("*", f"count_if(NOT renews) OVER {window} AS spell")
        .groupBy(
            "list_name",
            "host",
            "path",
            "spell",
            expr("if(severity = 2, 'allow', 'block') AS action"),
        )
        .agg(
            expr("min(valid_from) AS valid_from"),
            expr(f"nullif(max(valid_to), {_MAX_TIMESTAMP}) AS valid_to"),
        )
        .drop("spell")
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify captures (`page_id`, `url`, `fetched_at`) by the highest-precedence entry valid at their fetch time.

    Precedence goes to the longest host, then the longest path, then block over allow. Returns the three capture
    columns, `blocked`, and the winning entry's `list_name`, `pattern`, `valid_from` and `valid_to` (null if none).

    A URL that is null or has no host matches nothing, and long URLs are expanded only to the maximum pattern depth.
    A capture without a timestamp is matched against open-ended entries only. Captures are deduplicated, and ties
    between lists go to the name that sorts last. Other columns are ignored regardless of name. Empty lists block
    nothing, and empty input produces empty output.

    The lists may be of any size. Only URL patterns that pass a Bloom filter of the lists are shuffled, and only the
    history of hot patterns is replicated, to the tasks that process their salted captures.
    """
    timeline = _resolve_entry_precedence(
        materialize(build_validity_intervals(entries), as_table=True)
    )
    timeline, (n_changes, max_labels, max_segments) = materialize_with_metric(
        timeline.withColumn("pattern_hash", xxhash64(*_PATTERN_COLUMNS)),
        "struct(count(1), max(entry.n_labels), max(entry.n_segments))",
        as_table=True,
    )
    captures = captures.selectExpr(
        "page_id", "url", "CAST(fetched_at AS TIMESTAMP_NTZ) AS fetched_at"
    )
    lookups = bloom_prefilter(
        _explode_url_patterns(captures, max_labels or 1, max_segments or 0),
        timeline,
        "pattern_hash",
        n_changes,
    )
    lookups, timeline = salt_hot_keys(
        lookups, timeline, ["pattern_hash"], spread_by=", ".join(_CAPTURE_COLUMNS)
    )
    matched = _as_of_join(lookups, timeline, [*_PATTERN_COLUMNS, "salt"]).select(
        *_CAPTURE_COLUMNS, "entry"
    )
    combined = matched.unionByName(captures, allowMissingColumns=True)
    resolved = combined.groupBy(*_CAPTURE_COLUMNS).agg(expr("max(entry) AS entry"))
    return resolved.selectExpr(
        *_CAPTURE_COLUMNS,
        "entry.action <=> 'block' AS blocked",
        "entry.list_name",
        "trim(TRAILING '/' FROM entry.host || '/' || entry.path) AS pattern",
        "entry.valid_from",
        "entry.valid_to",
    )


def _explode_url_patterns(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each capture into every `host` and `path` that could match it, with the lookup time as `moment`."""
    host_depths = f"sequence(1, greatest(least(size(labels), {max_labels}), 1))"
    path_depths = f"sequence(0, least(size(segments), {max_segments}))"
    return (
        captures.selectExpr(
            "*",
            f"{host_labels('url')} AS labels",
            f"{path_segments('url')} AS segments",
        )
        .selectExpr(
            "*",
            f"explode(transform({host_depths}, n -> array_join(slice(labels, -n, n), '.'))) AS host",
        )
        .selectExpr(
            "*",
            f"explode(transform({path_depths}, n -> array_join(slice(segments, 1, n), '/'))) AS path",
        )
        .selectExpr(
            *_CAPTURE_COLUMNS,
            *_PATTERN_COLUMNS,
            f"coalesce(fetched_at, {_MAX_TIMESTAMP}) AS moment",
        )
        .withColumn("pattern_hash", xxhash64(*_PATTERN_COLUMNS))
    )


def _resolve_entry_precedence(intervals: DataFrame) -> DataFrame:
    """Return the highest-precedence valid `entry`, if any, for each pattern at each `moment` that a list changes it."""
    depth = "size(split(host, '[.]')) AS n_labels, size(array_remove(split(path, '/'), '')) AS n_segments"
    entry = (
        f"struct({depth}, action, list_name, host, path, valid_from, valid_to) AS entry"
    )
    changes = intervals.selectExpr(
        *_PATTERN_COLUMNS,
        "explode(array_compact(array(valid_from, valid_to))) AS moment",
    )
    lookups = changes.distinct().join(
        intervals.select(*_PATTERN_COLUMNS, "list_name").distinct(), _PATTERN_COLUMNS
    )
    per_list = _as_of_join(
        lookups,
        intervals.selectExpr("*", "valid_from AS moment", entry),
        [*_PATTERN_COLUMNS, "list_name"],
    )
    return per_list.groupBy(*_PATTERN_COLUMNS, "moment").agg(
        expr("max(entry) AS entry")
    )


def _as_of_join(
    lookups: DataFrame, history: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join each row to the latest `entry` for its keys as of its `moment`. Drop it if that is missing or expired."""
    combined = lookups.withColumn("is_asked", lit(True)).unionByName(
        history.select(*join_keys, "moment", "entry"), allowMissingColumns=True
    )
    window = f"PARTITION BY {', '.join(join_keys)} ORDER BY moment, is_asked NULLS FIRST ROWS UNBOUNDED PRECEDING"
    latest = combined.withColumn("entry", expr(f"last(entry, true) OVER ({window})"))
    return latest.filter(
        "is_asked AND entry IS NOT NULL AND (moment < entry.valid_to) IS NOT FALSE"
    ).drop("is_asked")
