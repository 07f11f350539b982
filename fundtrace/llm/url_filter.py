"""URL filter: a list of rules, and the reputation of hosts that it doesn't cover.

The pages that a rule allows or blocks are labelled outcomes of their hosts.
A host's share of blocked pages is estimated by empirical Bayes: its outcomes are
added to a beta prior whose mean is the estimate for its registered domain, whose
prior in turn comes from its suffix, and that one's from all pages.  How much a
prior weighs is read from how much groups of one parent really differ.  So a host
with few labelled pages is judged like its domain, and one with many by its own.
A page without a rule is blocked only if the lower bound of its host's share
exceeds a limit: doubt lets it pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrace.llm.tables import text_table
from fundtrace.session import checkpointed

#: Rules (host, then the beginning of a path) and their verdicts.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

#: Suffixes of two labels under which domains are registered; all others have one label.
LONG_SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "or.jp", "com.br", "com.cn", "co.in", "co.kr", "com.mx", "co.za", "com.tr")

ADDRESS = r"://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both are empty for null or without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, ADDRESS, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits, or null.  A rule also fits all subdomains of its host."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def registered_domain(host: Column, long_suffixes: Sequence[str] = LONG_SUFFIXES) -> tuple[Column, Column]:
    """``(domain, suffix)`` of a host without its port; a host that is only a suffix is its own domain."""
    name = F.regexp_replace(host, r":[0-9]*$", "")
    labels = F.when(F.substring_index(name, ".", -2).isin(*long_suffixes), 2).otherwise(1)
    last = lambda n: F.when(n == 1, F.substring_index(name, ".", -1)).when(n == 2, F.substring_index(name, ".", -2)).otherwise(F.substring_index(name, ".", -3))
    return last(labels + 1), last(labels)


def with_posterior(groups: DataFrame) -> DataFrame:
    """``groups`` with ``alpha`` and ``beta``, the posterior of their share of blocked pages.

    Needs ``labelled`` and ``blocked`` pages and the ``prior`` mean.  The prior's
    weight follows from the moments of a beta-binomial distribution and lies
    between 1 and 1,000 pages.
    """
    p, n, k = F.col("prior"), F.col("labelled"), F.col("blocked")
    spread = F.when(n > 0, n * (k / n - p) * (k / n - p))
    chance = F.when(n > 0, p * (1 - p))
    seen = groups.agg(F.sum(spread).alias("spread"), F.sum(chance).alias("chance"), F.sum(chance * (n - 1)).alias("room")).first()
    alike = (seen["spread"] - seen["chance"]) / seen["room"] if seen["room"] else 0.0
    weight = 1 / min(max(alike, 1 / 1001), 0.5) - 1
    return groups.withColumn("alpha", k + p * weight).withColumn("beta", n - k + (1 - p) * weight)


def host_reputation(pages: DataFrame, deviations: float = 1.645) -> DataFrame:
    """One row per ``host`` with ``labelled`` and ``blocked`` pages, the estimated ``share``
    of blocked ones, and ``at_least``, its bound ``deviations`` standard deviations below.

    ``pages`` has ``host`` and ``blocked`` (true, false or null where nothing is
    known).  Hosts without labelled pages are judged like their domain.  An empty
    table has no hosts.
    """
    known = F.count("blocked").alias("labelled"), F.count(F.when(F.col("blocked"), 1)).alias("blocked")
    domain, suffix = registered_domain(F.col("host"))
    hosts = checkpointed(pages.groupBy("host").agg(*known).withColumn("domain", domain).withColumn("suffix", suffix))
    sums = F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")
    everywhere = hosts.agg(*sums).first()
    start = ((everywhere["blocked"] or 0) + 1) / ((everywhere["labelled"] or 0) + 2)
    mean = F.col("alpha") / (F.col("alpha") + F.col("beta"))
    suffixes = with_posterior(hosts.groupBy("suffix").agg(*sums).withColumn("prior", F.lit(start))).select("suffix", mean.alias("prior"))
    domains = checkpointed(hosts.groupBy("domain", "suffix").agg(*sums).join(suffixes, "suffix"))
    domains = with_posterior(domains).select("domain", mean.alias("prior"))
    judged = with_posterior(checkpointed(hosts.join(domains, "domain"))).withColumn("share", mean)
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("alpha") + F.col("beta") + 1))
    return judged.select("host", "labelled", "blocked", "share", F.greatest(F.lit(0.0), F.col("share") - deviations * deviation).alias("at_least"))


def url_verdicts(pages: DataFrame, rules: Mapping[str, str], limit: float = 0.5, url: str = "url", keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """``keep`` columns of every row with ``host``, ``path``, the ``rule`` that decides (or null) and the ``verdict``.

    ``rules`` maps a host and the beginning of a path, such as ``example.org/en/``,
    to ``allow`` or ``block``; the longest one that fits wins.  It is held in the
    query itself, so it should have hundreds of entries at most.  Without a rule,
    a page is blocked where at least a share ``limit`` of its host's pages is
    surely blocked.  Null urls and those without ``://`` have an empty host and
    path and are judged as one host; repeated rows each get a verdict; columns
    outside ``keep`` are not read.
    """
    host, path = url_parts(F.col(url))
    named = pages.select(F.struct(*keep).alias("kept"), host.alias("host"), path.alias("path"))
    named = named.withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(rules)))
    blocking = [rule for rule, verdict in rules.items() if verdict == "block"]
    ruled = F.when(F.col("rule").isNotNull(), F.col("rule").isin(*blocking))
    named = named.withColumn("blocked", ruled)
    known = host_reputation(named.select("host", "blocked")).select("host", (F.col("at_least") >= limit).alias("suspect"))
    judged = named.join(known, "host", "left")
    verdict = F.when(F.coalesce("blocked", "suspect"), "block").otherwise("allow")
    return judged.select("kept.*", "host", "path", "rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url may be used, by rule or by the reputation of its host."""
    return url_verdicts(text_table(spark, data_dir, "pages", ["page_id", "url"]), RULES)
