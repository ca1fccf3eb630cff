"""SQL expressions for parsing URLs. The scheme is optional, and text that is not a URL yields empty components."""

_URL_PATTERN = r"r'^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/\\?#]*@)?(\[[^\]]*\]|[^/\\?#:\s]*)[^/\\?#]*([^?#\s]*)'"


def host_labels(url: str) -> str:
    """Return SQL for the lowercased host labels, excluding user info, port and any trailing dot."""
    return f"array_remove(split(lower(regexp_extract(coalesce({url}, ''), {_URL_PATTERN}, 1)), '[.]'), '')"


def path_segments(url: str) -> str:
    """Return SQL for the percent-decoded path segments, excluding the query, fragment and empty segments."""
    path = f"regexp_extract(coalesce({url}, ''), {_URL_PATTERN}, 2)"
    return rf"array_remove(split(coalesce(try_url_decode(replace({path}, '+', '%2B')), {path}), r'[/\\]'), '')"


def site_levels(url: str) -> tuple[str, str]:
    """Return SQL for the host and for the first path segment, which is null if the path is empty."""
    return f"array_join({host_labels(url)}, '.')", f"get({path_segments(url)}, 0)"
