"""URL allow and block rules that propagate to a page's aliases. Uses only built-in Spark functions.

URLs connected by redirects or canonical links serve the same content. They are grouped into
connected components, and a rule that matches one member propagates to members without their own rule.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from foldwright.llm.components import connected_components
from foldwright.llm.hot_keys import join_salted, join_lookup_salted
from foldwright.llm.tables import text_or_empty, join_lookup, add_group_aggregates
from foldwright.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_HEAD_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_REFRESH_TARGET_PATTERN = r"""(?i)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, links: DataFrame, url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, any matching ``rule``, the ``verdict`` and any ``alias_rule`` that determined it.

    ``rules`` has the columns ``action`` (allow or block), ``host`` and ``path``. A rule matches its
    host and all subdomains when its path is a prefix of the URL's path. The longest match wins, with
    ties resolved to allow. ``links`` contains pairs of absolute URLs, such as crawler redirects or
    the output of ``extract_alias_links``. Links are undirected and may pass through URLs that are
    not in ``pages``.

    A direct match always takes precedence. Otherwise, a URL is allowed if any alias is explicitly
    allowed, so a blocked site cannot block a trusted page by linking to it. Failing that, it is blocked
    if any alias is blocked, and allowed by default. Alias matching ignores scheme, default port and fragment.

    A null URL, or one without ``://``, has an empty host and path and no aliases, and is allowed.
    Rules with no host or an unknown action are ignored; a null path matches every path. Duplicate
    pages get the same result, and duplicate rules and links have no extra effect. Output columns
    overwrite existing columns with the same names, and empty input produces empty output.
    """
    valid_rules = rules.where(col("action").isin(ALLOW, BLOCK) & (col("host") != ""))
    rules = valid_rules.select(
        "action",
        _lower_case(col("host")).alias("domain"),
        text_or_empty("path").alias("prefix"),
    )
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1

    url = text_or_empty(url_column)
    urls = materialize(pages.select(url.alias("key")).distinct())
    direct_rules = _match_best_rules(
        urls.select(_parse_host_and_path(col("key")).alias("key")), rules, max_depth
    )
    alias_rules = _propagate_alias_rules(links, rules, max_depth)
    joined = join_lookup_salted(
        urls,
        _parse_host_and_path(col("key")),
        direct_rules,
        lambda match: {"own": match["rule"]},
    )
    joined = join_lookup(
        joined,
        _normalise_url(col("key")),
        alias_rules,
        lambda match: {"inherited": match["rule"]},
    )

    def build_verdict_columns(match: Column) -> dict[str, Column]:
        return {
            "host": _parse_host_and_path(url)["host"],
            "path": _parse_host_and_path(url)["path"],
            "rule": match["own"]["name"],
            "verdict": coalesce(
                match["own"]["action"], match["inherited"]["action"], lit(ALLOW)
            ),
            "alias_rule": when(match["own"].isNull(), match["inherited"]["name"]),
        }

    matched_urls = materialize(joined.dropna(how="all", subset=["own", "inherited"]))
    return join_lookup_salted(pages, url, matched_urls, build_verdict_columns)


def extract_alias_links(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return ``source, target`` for each canonical link and meta refresh redirect outside comments and scripts.

    Relative targets are resolved against the page's URL. Pages with a null URL or HTML produce no links.
    """
    tags = array_remove(
        regexp_extract_all(text_or_empty(html_column), lit(_HEAD_TAGS_PATTERN), 1), ""
    )
    page_tags = pages.select(
        text_or_empty(url_column).alias("source"), explode(tags).alias("tag")
    )
    tag = col("tag")
    is_canonical = tag.rlike("(?i)^link") & _extract_attribute(tag, "rel").rlike(
        r"(?i)(^|\s)canonical(\s|$)"
    )
    is_refresh = tag.rlike("(?i)^meta") & _extract_attribute(tag, "http-equiv").rlike(
        "(?i)^refresh$"
    )
    reference = when(is_canonical, _extract_attribute(tag, "href")).when(
        is_refresh,
        regexp_extract(_extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1),
    )
    references = page_tags.select(
        "source", replace(trim(reference), lit("&amp;"), lit("&")).alias("reference")
    )
    valid_references = references.where(
        (col("reference") != "") & col("source").contains("://")
    )
    return valid_references.select(
        "source", _resolve_url(col("source"), col("reference")).alias("target")
    )


def _match_best_rules(
    parsed_urls: DataFrame, rules: DataFrame, max_depth: int
) -> DataFrame:
    """Return ``key, rule`` with the best rule for each matched URL. Rule hosts have at most ``max_depth`` labels."""
    host = col("key.host")
    depths = sequence(lit(1), lit(max_depth))
    domains = transform(
        depths, lambda n: call_function("substring_index", host, lit("."), -n)
    )
    url_domains = parsed_urls.withColumn("domain", explode(array_distinct(domains)))
    candidates = join_salted(url_domains, rules, ["domain"], "key")
    name = concat("domain", "prefix")
    rule = struct(col("action"), name.alias("name"))
    priority = struct(-length(name), rule)
    return (
        candidates.where("startswith(key.path, prefix)")
        .groupBy("key")
        .agg(min_by(rule, priority).alias("rule"))
    )


def _propagate_alias_rules(
    links: DataFrame, rules: DataFrame, max_depth: int
) -> DataFrame:
    """Return ``key, rule`` for each linked URL whose component has a rule match. Allow sorts before block."""
    source, target = (_normalise_url(text_or_empty(name)) for name in links.columns)
    components = connected_components(
        links.select(source.alias("source"), target.alias("target")), task_edges=0
    )
    parsed_urls = components.withColumn(
        "key", _parse_host_and_path(concat(lit("://"), "node"))
    )
    joined = parsed_urls.join(
        _match_best_rules(parsed_urls.select("key"), rules, max_depth), "key", "left"
    )
    propagated = add_group_aggregates(
        joined, "component", "node", {"decisive": (F.min, col("rule"))}
    )
    return propagated.where("decisive IS NOT NULL").selectExpr(
        "node AS key", "decisive AS rule"
    )


def _lower_case(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _parse_host_and_path(url: Column) -> Column:
    host, path = (regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2))
    return struct(_lower_case(host).alias("host"), path.alias("path"))


def _normalise_url(url: Column) -> Column:
    """Return host, path and query, dropping the scheme, default port and fragment. Null if there is no host."""
    host = regexp_replace(_parse_host_and_path(url)["host"], r":(80|443)\z", "")
    path = _parse_host_and_path(url)["path"]
    path_and_query = concat(
        when(path == "", "/").otherwise(path),
        regexp_extract(url, _URL_PARTS_PATTERN, 3),
    )
    return when(host != "", concat(host, path_and_query))


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", 1
    )
    return regexp_replace(value, r"""(?s)\A(["'])(.*)\1\z""", "$2")


def _resolve_url(base: Column, reference: Column) -> Column:
    scheme, origin = substring_index(base, "//", 1), regexp_extract(
        base, r"(?s)\A.*?://[^/?#]*", 0
    )
    path, suffix = (
        regexp_extract(reference, r"(?s)\A([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = regexp_replace(_parse_host_and_path(base)["path"], r"/[^/]*\z", "")
    absolute_path = when(path.startswith("/"), path).otherwise(
        concat(base_dir, lit("/"), path)
    )
    return (
        when(reference.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), concat(scheme, reference))
        .when(reference.startswith("#"), base)
        .when(
            reference.startswith("?"),
            concat(origin, _parse_host_and_path(base)["path"], reference),
        )
        .otherwise(concat(origin, _remove_dot_segments(absolute_path), suffix))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*\z", "")
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(concat_ws("/", acc, segment))
        )

    segments = split(
        regexp_replace(substr(path, lit(2)), r"(\A|/)(\.\.?)\z", "$1$2/"), "/"
    )
    return aggregate(segments, lit(""), apply_segment)
