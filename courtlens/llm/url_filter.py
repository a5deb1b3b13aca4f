"""Filter web pages by URL using allow/block rules, falling back to host reputation."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    when,
)

from courtlens.llm.expressions import lower_ascii
from courtlens.llm.link_graph import PropagationConfig, compute_host_reputation
from courtlens.llm.skew import skew_join
from courtlens.operators.frames import union_by_name, with_parsed_columns
from courtlens.storage import snapshot

ALLOW, BLOCK = "allow", "block"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Captures the host of an anchor's absolute URL, skipping nofollow links.
_LINKED_HOST_PATTERN = (
    r"(?i)<a(?![^<>]*\srel\s*=[^<>=]*nofollow)"
    r"""(?:\s[^<>]*?)?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class UrlRule:
    """A rule that assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.host != self.host.lower()
        ):
            raise ValueError(
                f"A rule needs the verdict {ALLOW} or {BLOCK}, and a host in lower case."
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    links: DataFrame,
    rules: Sequence[UrlRule] = (),
    listed_hosts: DataFrame | None = None,
    settings: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return each ``page_id`` with its ``host``, ``path``, ``rule``, ``verdict`` and host ``trust`` and ``distrust``.

    The longest rule matching ``url`` takes precedence, with ties going to block rules. If no rule matches,
    the ``(host, verdict)`` rows in ``listed_hosts`` apply; a host listed with both verdicts is blocked.
    Remaining pages fall back to :func:`compute_host_reputation` over ``links``, seeded with the listed
    hosts and with the fractions of each host's pages that the rules allow and block.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed, like any unknown host.
    URLs are not truncated, duplicate rows get the same verdict, other columns are ignored, and empty
    input produces an empty result.
    """
    url = col("url")
    parsed = with_parsed_columns(
        pages.select("page_id", "url"), host=extract_host(url), path=extract_path(url)
    )
    with_rules = parsed.select(
        "page_id", "host", "path", _match_longest_rule(rules).alias("rule")
    )

    def verdict_rate(verdict: str) -> Column:
        return avg(col("rule.verdict").eqNullSafe(verdict).cast("double"))

    host_aggs = [
        count("*").alias("n_rows"),
        verdict_rate(ALLOW).alias("trust"),
        verdict_rate(BLOCK).alias("distrust"),
    ]
    joined = skew_join(
        with_rules,
        _classify_hosts(
            snapshot(with_rules.groupBy("host").agg(*host_aggs)),
            links,
            listed_hosts,
            settings,
        ),
        "host",
    )
    verdict = coalesce("rule.verdict", "verdict").alias("verdict")
    return joined.select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        verdict,
        "trust",
        "distrust",
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return ``(source, target)`` edges from the host of each page's ``url`` to every host linked in its ``html``."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN), 1))
    links = pages.select(
        extract_host(col("url")).alias("source"), explode(targets).alias("target")
    )
    return links.filter(col("source") != "").withColumn(
        "target", lower_ascii(col("target"))
    )


def block_hosts_by_keyword(pages: DataFrame, keywords: Iterable[str]) -> DataFrame:
    """Build a blocklist of page hosts that contain one of ``keywords`` as a token delimited by non-letters."""
    hosts = pages.select(extract_host(col("url")).alias("host")).distinct()
    has_keyword = arrays_overlap(split("host", "[^a-z]+"), lit(list(keywords)))
    return hosts.filter(has_keyword).withColumn("verdict", lit(BLOCK))


def extract_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    return lower_ascii(regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 2)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    host, path = col("host"), col("path")
    matches = [
        when(rule.fits(host, path), struct(lit(rule.name), lit(rule.verdict)))
        for rule in sorted_rules
    ]
    return coalesce(*matches, lit(None)).cast("struct<name: string, verdict: string>")


def _classify_hosts(
    hosts: DataFrame,
    links: DataFrame,
    listed_hosts: DataFrame | None,
    settings: PropagationConfig,
) -> DataFrame:
    if listed_hosts is None:
        listed_hosts = hosts.select("host", lit(BLOCK).alias("verdict")).limit(0)
    is_blocked = bool_or(col("verdict") == BLOCK).alias("is_blocked")
    listed_hosts = snapshot(
        listed_hosts.filter(col("verdict").isin(ALLOW, BLOCK))
        .groupBy("host")
        .agg(is_blocked)
    )
    distrust = col("is_blocked").cast("double")
    seeds = union_by_name(
        [
            hosts,
            listed_hosts.select(
                "host", (1 - distrust).alias("trust"), distrust.alias("distrust")
            ),
        ]
    )

    scored = (
        hosts.select("host", "n_rows")
        .join(compute_host_reputation(links, seeds, settings), "host", "left")
        .fillna(0.0)
    )
    should_block = coalesce(
        "is_blocked", settings.blocks(col("trust"), col("distrust"))
    )
    return snapshot(
        scored.join(listed_hosts, "host", "left").withColumn(
            "verdict", when(should_block, BLOCK).otherwise(ALLOW)
        )
    )
