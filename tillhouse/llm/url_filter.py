"""Apply allow and block rules to URLs, and propagate blocks to aliases of the same page.

Redirects and canonical links connect URLs that refer to the same page. The connected components of this graph
are alias groups, which prevent a blocked page from bypassing the filter through a mirror or link shortener.
"""

import re
from contextlib import suppress
from urllib import parse

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import let
from tillhouse.llm.corpus import null_to_empty, enrich_from_lookup
from tillhouse.llm.markup import Tag, tokenize_html
from tillhouse.llm.urls import normalize_url, extract_host, extract_path
from tillhouse.llm.words import text_udf
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Maximum number of labels in a domain name.
_MAX_LABELS = 127
_REFRESH_TARGET = re.compile(
    r"""[\s\d.]*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    default: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``alias_group`` and ``blocked_via`` to every row.

    ``rules`` has ``host``, ``path`` and ``action`` (allow or block) columns. A rule matches URLs on its host and
    all subdomains by path prefix. The longest matching rule takes precedence, with ties resolved to allow.

    A URL that matches a rule gets that rule's verdict, so an explicit allow is never overridden. Any other URL is
    blocked if a rule blocks one of its aliases, crawled or not, and ``blocked_via`` records that alias. Remaining
    URLs get ``default``. Aliases come from canonical links and meta refresh tags in ``html``, and from
    ``redirects``, an optional crawler-supplied table of ``url`` and ``target``. ``alias_group`` is the smallest
    normalized URL in the group.

    A URL that is null or has no host matches no rule and has no aliases. Null HTML yields no links. Rules without
    a host or a known action are ignored, and a null path matches all paths. Duplicates do not affect verdicts.
    """
    links = extract_url_aliases(pages)
    links = materialize(
        links if redirects is None else links.union(redirects.select("url", "target"))
    )
    components = connected_components(
        links.select(
            normalize_url("url").alias("url"), normalize_url("target").alias("target")
        )
    )
    urls = pages.select("url").union(links.select(F.explode(F.array("url", "target"))))

    url_actions = lookup(
        _with_best_rule(urls, rules).withColumn("node", normalize_url("url")),
        components,
        "node",
    )
    url_actions = materialize(
        url_actions.select(
            "url", "rule", "action", F.coalesce("root", "node").alias("alias_group")
        )
    )
    blocked_groups = (
        url_actions.where(F.col("action") == BLOCK)
        .groupBy("alias_group")
        .agg(F.min("url").alias("blocked_via"))
    )
    verdicts = lookup(url_actions, blocked_groups, "alias_group").select(
        F.struct("url").alias("key"),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        "rule",
        F.coalesce(
            "action", F.when(F.isnotnull("blocked_via"), BLOCK), F.lit(default)
        ).alias("verdict"),
        "alias_group",
        F.when(F.isnull("action"), F.col("blocked_via")).alias("blocked_via"),
    )
    return enrich_from_lookup(pages, F.struct("url"), verdicts)


def extract_url_aliases(pages: DataFrame) -> DataFrame:
    """Return one row of ``url`` and absolute ``target`` for each canonical link and meta refresh tag."""
    candidates = pages.select("url", "html").where(
        F.isnotnull("url") & F.col("html").rlike("(?i)canonical|refresh")
    )

    def extract_targets(htmls: pa.Array, urls: pa.Array) -> pa.Array:
        return pa.array(
            map(_extract_alias_targets, htmls.to_pylist(), urls.to_pylist()),
            pa.list_(pa.string()),
        )

    return candidates.select(
        "url",
        F.explode(text_udf(extract_targets, "array<string>")("html", "url")).alias(
            "target"
        ),
    )


def _with_best_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct URL with its best ``rule`` and ``action``. Joining on domain scales to large rule tables."""
    valid_rules = rules.where(
        (F.col("host") != "") & F.col("action").isin(ALLOW, BLOCK)
    ).select(
        extract_host(F.concat(F.lit("://"), "host")).alias("domain"),
        null_to_empty("path").alias("prefix"),
        "action",
    )

    def get_domain_suffixes(labels: Column) -> Column:
        counts = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(_MAX_LABELS)))
        return F.transform(
            counts, lambda count: F.array_join(F.slice(labels, -count, count), ".")
        )

    domain = F.explode(
        let(F.split(extract_host("url"), r"\."), get_domain_suffixes)
    ).alias("domain")
    candidates = lookup(
        urls.select("url", extract_path("url").alias("path"), domain),
        valid_rules,
        "domain",
    )
    rule = F.concat("domain", "prefix")
    priority = F.struct(
        F.length(rule), F.col("action") == ALLOW, rule.alias("rule"), "action"
    )
    best_rules = candidates.groupBy("url").agg(
        F.max(F.when(F.startswith("path", "prefix"), priority)).alias("best")
    )
    return best_rules.select("url", "best.rule", "best.action")


def _extract_alias_targets(page: str, url: str) -> list[str]:
    base_url, targets = url, []
    for tag in tokenize_html(page):
        if not isinstance(tag, Tag) or tag.name not in ("base", "link", "meta"):
            continue
        attributes = tag.attributes()
        href = attributes.get("href", "").strip()
        # Skip malformed URLs, since they cannot identify a page.
        with suppress(ValueError):
            if tag.name == "base":
                base_url = parse.urljoin(url, href)
            elif href and "canonical" in attributes.get("rel", "").lower().split():
                targets.append(parse.urljoin(base_url, href))
            elif attributes.get("http-equiv", "").lower() == "refresh":
                if match := _REFRESH_TARGET.match(attributes.get("content", "")):
                    targets.append(parse.urljoin(base_url, match[1].strip()))
    return targets
