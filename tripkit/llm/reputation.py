"""Filter web pages by the reputation of their host.

Labelled page outcomes are counted per host, registered domain and public
suffix. Each level is a beta-binomial model whose prior is the level above: a
host with few labels is judged mostly by its domain, a domain with few labels
by its suffix. How strongly a level leans on its prior is estimated from the
data. A page is blocked when even the upper bound of its host's share of good
pages is too low.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Public suffixes of two labels under which anyone can register a domain.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "org.uk")


class UrlRule(NamedTuple):
    """A verdict for a host with its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first '://' up to '/', '?', '#' or the end, A-Z lower-cased; empty for other texts and null."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to '?', '#' or the end; empty for texts without '://' and null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does."""
    fits = [
        F.when(
            ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _with_domain(hosts: DataFrame) -> DataFrame:
    labels = F.split("host", r"\.")
    last_two = F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(2)), 2), ".")
    suffix_size = F.when(last_two.isin(*TWO_LABEL_SUFFIXES), 2).otherwise(1)
    tail = lambda size: F.array_join(F.slice(labels, -F.least(F.size(labels), size), size), ".")
    return hosts.withColumns({"suffix": tail(suffix_size), "domain": tail(suffix_size + 1)})


def host_reputation(labelled_hosts: DataFrame, confidence: float = 1.645, least_correlation: float = 0.01) -> DataFrame:
    """Estimate each host's share of good pages from (host, labelled, good) counts, one row per host.

    Adds `reputation`, the posterior mean, and `reputation_bound`, its upper
    bound `confidence` standard deviations above. Hosts without labels get what
    their domain and suffix suggest. With no labels at all every host has a
    reputation of 0.5. `least_correlation` limits how far a level may rely on the
    level above: 0.01 counts the prior as at most 99 labelled pages.
    """
    hosts = _with_domain(labelled_hosts)
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("labelled").alias("domain_labelled"), F.sum("good").alias("domain_good"))
    suffixes = domains.groupBy("suffix").agg(F.sum("domain_labelled").alias("suffix_labelled"), F.sum("domain_good").alias("suffix_good"))
    levels = domains.join(suffixes, "suffix")
    joined = hosts.join(levels.drop("suffix"), "domain")

    total = suffixes.agg(F.sum("suffix_labelled").alias("n"), F.sum("suffix_good").alias("good")).first()
    overall = total["good"] / total["n"] if total["n"] else 0.5

    def correlation(labelled: str, good: str, share: Column) -> Column:
        """How much alike two pages of one group are, beyond the share that all groups have in common."""
        noise = share * (1 - share)
        surplus = F.sum(F.when(F.col(labelled) > 0, F.col(labelled) * F.pow(F.try_divide(F.col(good), F.col(labelled)) - share, 2) - noise))
        return F.try_divide(surplus, F.sum(F.when(F.col(labelled) > 0, noise * (F.col(labelled) - 1))))

    def strength(value: float | None) -> float:
        return 1 / min(max(value or 0.0, least_correlation), 0.5) - 1

    upper = levels.agg(correlation("domain_labelled", "domain_good", F.try_divide("suffix_good", "suffix_labelled")).alias("domain")).first()
    top = suffixes.agg(correlation("suffix_labelled", "suffix_good", F.lit(overall)).alias("suffix")).first()
    lower = joined.agg(correlation("labelled", "good", F.try_divide("domain_good", "domain_labelled")).alias("host")).first()
    of_suffix, of_domain, of_host = strength(top["suffix"]), strength(upper["domain"]), strength(lower["host"])

    shrunk = lambda good, labelled, prior, weight: (F.col(good) + prior * weight) / (F.col(labelled) + weight)
    suffix_mean = shrunk("suffix_good", "suffix_labelled", F.lit(overall), of_suffix)
    domain_mean = shrunk("domain_good", "domain_labelled", suffix_mean, of_domain)
    mean = F.col("reputation")
    return joined.withColumn("reputation", shrunk("good", "labelled", domain_mean, of_host)).select(
        "host", "labelled", "reputation",
        F.least(F.lit(1.0), mean + confidence * F.sqrt(mean * (1 - mean) / (F.col("labelled") + of_host + 1))).alias("reputation_bound"),
    )


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: Sequence[UrlRule] = (), least_good: float = 0.5, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Allow or block every page by its url.

    `outcomes` has the id column and a boolean `good` for some pages; null
    outcomes are skipped, and repeated ones all count. A fitting rule decides;
    otherwise a page is blocked when its host's `reputation_bound` is below
    `least_good`. The result has one row per page: the id column, host, path,
    rule (null if none fits), verdict, reputation and reputation_bound.

    Null urls and texts without '://' share the empty host. Repeated pages are
    judged each. Other columns are ignored. An empty table gives no rows.
    """
    urls = pages.select(F.col(id_column), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"))
    labels = outcomes.where("good is not null").groupBy(id_column).agg(F.count("*").alias("labelled"), F.count_if("good").alias("good"))
    known = urls.select(id_column, "host").join(labels, id_column, "left")
    hosts = known.groupBy("host").agg(F.coalesce(F.sum("labelled"), F.lit(0)).alias("labelled"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
    judged = urls.join(host_reputation(hosts).drop("labelled"), "host", "left").withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_reputation = F.when(F.col("reputation_bound") < least_good, "block").otherwise("allow")
    return judged.select(
        id_column, "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), by_reputation).alias("verdict"), "reputation", "reputation_bound",
    )
