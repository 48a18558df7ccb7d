"""Apply allow and block rules to URLs, and propagate blocks to their aliases.

Two URLs are aliases if redirects or canonical links connect them, directly or transitively. A URL with a host prefix
such as `www.` or `m.` is an alias of the same URL without it. All steps are Spark expressions and joins.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    inline,
    length,
    lit,
    size,
    split,
    struct,
    substr,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from fraudloom.graph.components import connected_components
from fraudloom.llm import urls
from fraudloom.llm.tables import Workspace, materialize, pack, unpack
from fraudloom.operators.skew import join_dimension
from fraudloom.session import create_small_df

ALLOW, BLOCK = "allow", "block"


def create_rules_df(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """A few rules, each an `action` and a `rule` such as `example.com/en/`, as a table."""
    return create_small_df(
        spark, rules, StructType.fromDDL("action string, rule string")
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Label each row of `pages` as allowed or blocked. Requires `page_id`, `url` and `html` columns.

    A `rule` is a host followed by a path prefix, and its `action` is `allow` or `block`. It matches URLs on that
    host or any subdomain whose path starts with the prefix. The longest match wins, and ties go to `allow`. A page
    with no matching rule is blocked if a rule blocks any of its aliases, crawled or not. An explicit allow is
    therefore never overridden by an alias, but does not propagate to aliases either.

    `redirects` optionally adds `source` and `target` URLs observed by a crawler. Every row is returned with its
    `host`, `path`, winning `rule` or null, `verdict`, and `blocked_alias`, the smallest URL it inherited a block from.

    A null URL, or one without `://`, has an empty host and path, no rule and no aliases, and is allowed. Null
    `html` yields no links. Rows with the same URL get the same verdict. Rules and redirects containing nulls, and
    rules with an unknown action, are ignored.
    """
    url = col("url")
    with Workspace(pages.sparkSession) as workspace:
        links_df = pages.select(
            url,
            explode_outer(
                urls.extract_canonical_and_redirect_urls(url, col("html"))
            ).alias("target"),
        )
        links_df = workspace.pin(
            links_df
            if redirects is None
            else links_df.union(redirects.select("source", "target"))
        )
        urls_df = links_df.select(explode(array("url", "target")).alias("url")).filter(
            urls.extract_host(url) != ""
        )
        url_rules_df = workspace.pin(
            _match_rules(workspace.pin(urls_df.distinct()), rules, workspace)
        )
        verdicts_df = materialize(
            _propagate_blocks_to_aliases(
                url_rules_df, _find_alias_components(links_df), workspace
            )
        )
    packed_df = pack(pages, url=url, spread=col("page_id"))
    packed_df = join_dimension(packed_df, verdicts_df, "url", spread_by="spread")
    result_cols = {
        "host": urls.extract_host(url),
        "path": urls.extract_path(url),
        "verdict": coalesce("verdict", lit(ALLOW)),
    }
    return unpack(
        packed_df.withColumns(result_cols),
        "host",
        "path",
        "rule",
        "verdict",
        "blocked_alias",
    )


def _match_rules(
    urls_df: DataFrame, rules: DataFrame, workspace: Workspace
) -> DataFrame:
    """Find the winning `rule` and `action` for each distinct `url`, using an equi-join on host suffixes."""
    rule_url = concat(lit("://"), "rule")
    rules = rules.select(
        "action",
        "rule",
        urls.extract_host(rule_url).alias("suffix"),
        urls.extract_path(rule_url).alias("prefix"),
    )
    rules = workspace.pin(
        rules.filter(
            col("action").isin(ALLOW, BLOCK) & (col("suffix") != "")
        ).distinct()
    )
    # Truncate the path to each prefix length in the host's rules so that the prefix can be part of the join key.
    prefix_lengths_df = workspace.pin(
        rules.groupBy("suffix").agg(collect_set(length("prefix")).alias("lengths"))
    )
    max_labels = (
        prefix_lengths_df.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1
    )

    parsed_df = urls_df.select(
        "url",
        urls.extract_host(col("url")).alias("host"),
        urls.extract_path(col("url")).alias("path"),
    )
    suffixes = array_distinct(
        array(
            *(
                substring_index("host", ".", -num_labels)
                for num_labels in range(1, max_labels + 1)
            )
        )
    )
    candidates_df = join_dimension(
        parsed_df.withColumn("suffix", explode(suffixes)),
        prefix_lengths_df,
        "suffix",
        "inner",
        spread_by="url",
    )
    candidates_df = candidates_df.withColumn("length", explode("lengths"))
    candidates_df = candidates_df.select(
        "url", concat("suffix", substr("path", lit(1), "length")).alias("place")
    )
    rule_lookup_df = rules.select(
        concat("suffix", "prefix").alias("place"), "rule", "action"
    )
    matches_df = join_dimension(
        candidates_df, rule_lookup_df, "place", "inner", spread_by="url"
    )
    precedence = struct(length("place"), col("action") == ALLOW, "rule", "action")
    best_matches_df = (
        matches_df.groupBy("url")
        .agg(F.max(precedence).alias("best"))
        .select("url", "best.rule", "best.action")
    )
    return urls_df.join(best_matches_df, "url", "left").withColumn(
        "node", urls.normalize_url(col("url"))
    )


def _find_alias_components(links_df: DataFrame) -> DataFrame:
    """Return the connected `component` of every normalized URL (`node`) that has an alias."""
    normalized_df = links_df.select(
        urls.normalize_url(col("url")).alias("own"),
        urls.normalize_url(col("target")).alias("other"),
    )
    source, target = col("own"), col("other")
    pairs = [
        (source, target),
        (source, urls.strip_mirror_prefix(source)),
        (target, urls.strip_mirror_prefix(target)),
    ]
    edges_df = normalized_df.select(
        inline(
            array(*(struct(a.alias("node"), b.alias("neighbour")) for a, b in pairs))
        )
    )
    return connected_components(
        edges_df.filter(col("node") != col("neighbour")).distinct()
    )


def _propagate_blocks_to_aliases(
    url_rules_df: DataFrame, components_df: DataFrame, workspace: Workspace
) -> DataFrame:
    url_components_df = join_dimension(
        url_rules_df, components_df, "node", spread_by="url"
    )
    url_components_df = workspace.pin(
        url_components_df.withColumn("component", coalesce("component", "node")).drop(
            "node"
        )
    )
    blocked_df = (
        url_components_df.filter(col("action") == BLOCK)
        .groupBy("component")
        .agg(F.min("url").alias("cause"))
    )
    blocked_alias = when(col("action").isNull(), col("cause"))
    verdict = coalesce("action", when(col("cause").isNotNull(), BLOCK))
    joined_df = join_dimension(
        url_components_df, blocked_df, "component", spread_by="url"
    )
    return joined_df.select(
        "url", "rule", verdict.alias("verdict"), blocked_alias.alias("blocked_alias")
    )
