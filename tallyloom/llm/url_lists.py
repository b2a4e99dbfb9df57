"""Evaluate web captures against URL blocklists and allowlists as of each capture's fetch time.

Implemented entirely with Spark SQL expressions; no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ranking import number_rows, running_totals
from tallyloom.sources.workspace import materialize

# In precedence order: the first wins when changes to the same entry share a timestamp.
ACTIONS = ("block", "allow", "remove")
VERDICT_COLUMNS = ("blocked", "list_name", "entry", "valid_from", "valid_to")

# Matches an optional scheme and userinfo, the host (group 1), an optional port and the path (2).
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the :data:`VERDICT_COLUMNS` to ``captures``, based on ``url`` and ``fetched_at``.

    ``changes`` is the list change log accepted by :func:`build_validity_intervals`. An entry
    matches its host and all subdomains, and its path and all subpaths. Scheme, userinfo, port,
    query, fragment and host case are ignored. Among active entries, the longest host takes
    precedence, then the longest path; ties go to a block, then to the first list by name.

    A capture with no matching entry, no host or no fetch time is not blocked, and its other
    verdict columns are null. All rows and columns are preserved, including duplicate rows;
    existing verdict columns are overwritten. Either input may be empty.
    """
    intervals = number_rows(
        build_validity_intervals(changes), ["entry", "list_name", "valid_from"]
    )
    join_key = F.struct("url", "fetched_at")
    fetches = captures.select("url", "fetched_at").dropna().distinct()
    verdict = F.struct(
        (F.col("action") == "block").alias("blocked"), *VERDICT_COLUMNS[1:]
    )
    precedence = F.struct(
        -F.col("n_labels"), -F.col("n_segments"), ~verdict.blocked, "list_name"
    )
    verdicts = (
        _join_intervals_as_of(_match_list_entries(fetches, intervals), intervals)
        .groupBy(join_key.alias("fetch"))
        .agg(F.min_by(verdict, precedence).alias("verdict"))
    )

    keyed_captures = captures.drop(*VERDICT_COLUMNS).select(
        join_key.alias("fetch"), F.struct("*").alias("row")
    )
    # Both sides are shuffled only for this join, so AQE can split partitions skewed by a hot key.
    return keyed_captures.join(materialize(verdicts), "fetch", "left").select(
        "row.*",
        F.coalesce("verdict.blocked", F.lit(False)).alias("blocked"),
        *[f"verdict.{name}" for name in VERDICT_COLUMNS[1:]],
    )


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert a change log into half-open ``[valid_from, valid_to)`` validity intervals.

    Each change has a ``list_name``, a ``pattern`` (a host with an optional path), an ``action``
    from :data:`ACTIONS`, a ``listed_at`` and an ``expires_at``. It is valid until it expires or is
    superseded by the next change to the same ``entry`` in the same list; a null ``valid_to`` is
    open-ended. Changes without a host, a ``listed_at`` or a known action are ignored. A null list
    name is treated as a separate list.
    """
    labels = _host_labels(F.col("pattern"))
    segments = _path_segments(F.col("pattern"))
    parsed = changes.filter(
        F.col("action").isin(*ACTIONS) & F.col("listed_at").isNotNull()
    ).select(
        _format_entry(labels, segments).alias("entry"),
        "list_name",
        F.col("listed_at").alias("valid_from"),
        F.size(labels).alias("n_labels"),
        F.size(segments).alias("n_segments"),
        "action",
        "expires_at",
    )
    action_rank = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    precedence = F.struct(-action_rank, F.isnull("expires_at"), "expires_at", "action")
    deduplicated = (
        parsed.filter(F.col("n_labels") > 0)
        .groupBy("entry", "list_name", "valid_from", "n_labels", "n_segments")
        .agg(F.max(precedence).alias("change"))
    )
    # Self-join on global row numbers instead of using a window, so a hot entry can't skew a task.
    numbered = number_rows(deduplicated, ["entry", "list_name", "valid_from"])
    numbered = numbered.withColumn("subject", F.struct("entry", "list_name"))
    next_changes = numbered.select(
        (F.col("position") - 1).alias("position"),
        "subject",
        F.col("valid_from").alias("next_at"),
    )
    return (
        numbered.join(next_changes, ["position", "subject"], "left")
        .select(
            "entry",
            "list_name",
            "change.action",
            "valid_from",
            F.least("next_at", "change.expires_at").alias("valid_to"),
            "n_labels",
            "n_segments",
        )
        .filter("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")
    )


def _match_list_entries(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each fetch to every ``entry`` and ``list_name`` matching its URL, regardless of time."""
    # Cap lookups at the deepest list entry, so long URLs don't generate more join keys.
    max_labels, max_segments = intervals.agg(
        F.max("n_labels"), F.max("n_segments")
    ).first()
    labels = F.col("labels")
    segments = F.col("segments")
    parsed = fetches.withColumns(
        {"labels": _host_labels(F.col("url")), "segments": _path_segments(F.col("url"))}
    )
    n_labels = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels or 1)))
    n_segments = F.sequence(
        F.lit(0), F.least(F.size(segments), F.lit(max_segments or 0))
    )

    def build_lookup_keys(label_count: Column) -> Column:
        host = F.slice(labels, -label_count, label_count)
        return F.transform(
            n_segments, lambda depth: _format_entry(host, F.slice(segments, 1, depth))
        )

    lookup_key = F.explode(F.flatten(F.transform(n_labels, build_lookup_keys))).alias(
        "entry"
    )
    candidates = parsed.filter(F.size(labels) > 0).select(
        "url", "fetched_at", lookup_key
    )
    list_entries = intervals.select("entry", "list_name").distinct()
    return materialize(lookup_join(candidates, list_entries, "entry"))


def _join_intervals_as_of(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each candidate to the interval of its entry that contains its fetch time.

    Fetches and interval starts are sorted into one timeline. The running count of starts at a
    fetch is the position of the latest interval, so each fetch joins to at most one interval. The
    sort is range-partitioned, which distributes a hot host across many tasks.
    """
    starts = intervals.select(
        "entry",
        "list_name",
        F.col("valid_from").alias("fetched_at"),
        F.lit(1).alias("is_start"),
    )
    timeline = candidates.withColumn("is_start", F.lit(0)).unionByName(starts, True)
    sort_keys = ["entry", "list_name", "fetched_at", F.desc("is_start")]
    with_position = running_totals(timeline, [], sort_keys, {"position": "is_start"})
    entry_key = F.struct("entry", "list_name")
    fetches = with_position.filter("is_start = 0").select(
        "url", "fetched_at", "position", entry_key.alias("subject")
    )
    is_active = F.isnull("valid_to") | (F.col("fetched_at") < F.col("valid_to"))
    return lookup_join(fetches, intervals, "position").filter(
        (F.col("subject") == entry_key) & is_active
    )


def _host_labels(url: Column) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url: Column) -> Column:
    return F.array_remove(F.split(F.regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _format_entry(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.concat_ws(".", labels), segments)
