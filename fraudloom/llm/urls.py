"""Column expressions for parsing URLs and extracting canonical links and redirects from HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking parameters identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = (
    r"^(?:utm_[a-z]*|ref|fbclid|gclid|yclid|msclkid|mc_cid|mc_eid)(?:=|$)"
)
# Host prefixes under which sites mirror their pages.
_MIRROR_PREFIX_PATTERN = r"^(?:www|m|mobile|amp)\.(?=[^/?]*\.)"
# Also match comments and scripts so that tags inside them are skipped.
_HEAD_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no `://`."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if there is no `://`."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal. Return null if there is no host.

    Removes the scheme, default port, trailing slashes, tracking parameters and fragment, and sorts the parameters.
    """
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    host_and_path = concat(
        regexp_replace(extract_host(url), r":(?:80|443)\z", ""),
        rtrim(extract_path(url), lit("/")),
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    return when(_extract_url_part(url, 1) != "", concat_ws("?", host_and_path, query))


def strip_mirror_prefix(normalized_url: Column) -> Column:
    """Strip a host prefix such as `www.` or `m.` from a normalized URL."""
    return regexp_replace(normalized_url, _MIRROR_PREFIX_PATTERN, "")


def extract_canonical_and_redirect_urls(url: Column, html: Column) -> Column:
    """Extract a page's canonical links and meta refresh redirects as absolute URLs."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.rlike("(?i)^link") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(?:^|\s)canonical(?:\s|$)"
        )
        is_refresh = tag.rlike("(?i)^meta") & (
            lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        )
        refresh_url = regexp_extract(
            _extract_attribute(tag, "content"),
            r"""(?i)[;,]\s*+(?:url\s*+=\s*+)?['"]?([^'"]*)""",
            1,
        )
        raw_target = when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )
        return trim(replace(raw_target, lit("&amp;"), lit("&")))

    tags = array_remove(
        regexp_extract_all(coalesce(html, lit("")), lit(_HEAD_TAGS_PATTERN), 1), ""
    )
    references = F.filter(
        transform(tags, extract_target), lambda reference: reference != ""
    )
    return array_distinct(
        array_compact(
            transform(references, lambda reference: resolve_url(url, reference))
        )
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve `reference` against the `base` URL (RFC 3986). Return null if the result has no host."""
    origin = nullif(regexp_extract(base, r"^[^:/?#]*://[^/?#]+", 0), lit(""))
    path, query_and_fragment = (
        regexp_extract(reference, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = regexp_extract(extract_path(base), r"(?s)^(.*)/", 1)
    absolute_path = when(path.startswith("/"), path).otherwise(
        concat(base_dir, lit("/"), path)
    )
    return (
        when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*+://"), reference)
        .when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*+:"), None)
        .when(
            reference.startswith("//"),
            concat(substring_index(origin, "//", 1), reference),
        )
        .when(reference.startswith("#"), when(origin.isNotNull(), base))
        .when(path == "", concat(origin, extract_path(base), query_and_fragment))
        .otherwise(
            concat(origin, _remove_dot_segments(absolute_path), query_and_fragment)
        )
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))


def _extract_attribute(tag: Column, name: str) -> Column:
    raw_value = regexp_extract(
        tag, rf"""(?i)\s{name}\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"']++)""", 1
    )
    return regexp_replace(raw_value, r"""^["']|["']\z""", "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(concat(acc, array(segment)))
        )

    resolved_path = array_join(
        aggregate(split(path, "/"), array().cast("array<string>"), apply_segment), "/"
    )
    return when(path.contains("/."), resolved_path).otherwise(path)
