"""Allow or block URLs by explicit rules, falling back to learned host reputation when no rule matches.

Bad-page rates follow a hierarchical model: a host's beta prior is centered on the rate of its registered domain, a
domain's on that of its public suffix, and a suffix's on the global rate. Each level's prior strength is estimated
from the overdispersion of its members (empirical Bayes, method of moments). The more the members vary, the less one
member's pages affect the others, so a single large host cannot dominate its domain's reputation. A host is blocked
only if the lower credible bound of its posterior exceeds the threshold. One bad page is therefore not enough to block
a host, while an unseen host in a consistently bad domain is blocked.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.urls import (
    normalize_host,
    extract_host,
    extract_path,
    extract_public_suffix,
    extract_registered_domain,
)
from feedwright.scale.lookup import CheckpointedTable

HOST_LEVELS = ("suffix", "domain", "name")
# Bounds on prior strength, as page pseudo-counts. The minimum is also the default when it cannot be estimated.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1000.0


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class HostReputation:
    """Holds the ``posteriors`` of labelled members and the prior ``strengths`` for each of ``HOST_LEVELS``."""

    posteriors: dict[str, CheckpointedTable]
    strengths: dict[str, float]
    bad_share: float
    more_suffixes: Collection[str]

    @classmethod
    def fit(
        cls, outcomes_df: DataFrame, more_suffixes: Collection[str] = ()
    ) -> HostReputation:
        """Fit the model on ``outcomes_df`` (``url``, boolean ``bad``), counting each row once.

        Null outcomes are ignored, and URLs without a host are grouped under the empty host. Page counts are
        pre-aggregated per host before any shuffle.
        """
        by_host = outcomes_df.where("bad IS NOT NULL").groupBy(
            normalize_host(extract_host("url")).alias("name")
        )
        hosts_df = by_host.agg(
            F.count("*").alias("pages"), F.count_if("bad").alias("bad")
        )
        counts = {
            "name": CheckpointedTable.of(
                _add_suffix_and_domain(hosts_df, more_suffixes).withColumn(
                    "web", F.lit(0)
                )
            )
        }
        strengths: dict[str, float] = {"web": 1.0}
        hierarchy = ("web", *HOST_LEVELS)

        def effective_count(column: str, level: str) -> Column:
            """Scale a member's count to the effective number of independent pages it contributes to its parent."""
            return (
                F.col(column)
                * (strengths[level] + 1)
                / (F.col("pages") + strengths[level])
            )

        for depth in range(len(HOST_LEVELS), 0, -1):
            level, parent = hierarchy[depth], hierarchy[depth - 1]
            strengths[level] = _estimate_prior_strength(counts[level].frame, parent)
            totals = (
                F.sum(effective_count(column, level)).alias(column)
                for column in ("pages", "bad")
            )
            counts[parent] = CheckpointedTable.of(
                counts[level].frame.groupBy(*hierarchy[:depth]).agg(*totals)
            )

        posteriors = {"web": counts["web"].select("*", F.lit(0.5).alias("prior"))}
        for parent, level in pairwise(hierarchy):
            parent_stats = posteriors[parent].select(
                parent, F.struct("pages", "bad", "prior").alias("parent")
            )
            # Subtract the member's own contribution from its parent's counts to avoid double counting.
            pages, bad = (
                F.col("parent")[column] - effective_count(column, level)
                for column in ("pages", "bad")
            )
            prior = (bad + F.col("parent.prior") * strengths[parent]) / (
                pages + strengths[parent]
            )
            joined_df = parent_stats.attach(
                counts[level].frame, [parent], spread_by=[level]
            )
            posteriors[level] = CheckpointedTable.of(
                joined_df.select(level, "pages", "bad", prior.alias("prior"))
            )
        root = posteriors.pop("web").frame.first()
        return cls(
            posteriors,
            strengths,
            (root.bad + 0.5) / (root.pages + 1) if root else 0.5,
            more_suffixes,
        )

    def with_posterior(self, df: DataFrame) -> DataFrame:
        """Add the posterior ``alpha`` and ``beta`` of the bad-page rate for each ``host``, including unseen hosts."""
        result_df = _add_suffix_and_domain(
            df.withColumn("name", normalize_host("host")), self.more_suffixes
        )
        result_df = result_df.withColumns(
            {"alpha": F.lit(self.bad_share), "beta": F.lit(1 - self.bad_share)}
        )
        for level in HOST_LEVELS:
            result_df = self.posteriors[level].attach(
                result_df, [level], "left", spread_by=["host", "path"]
            )
            prior = F.coalesce("prior", F.expr("alpha / (alpha + beta)"))
            posterior = {
                "alpha": F.expr("coalesce(bad, 0)") + prior * self.strengths[level],
                "beta": F.expr("coalesce(pages - bad, 0)")
                + (1 - prior) * self.strengths[level],
            }
            result_df = result_df.withColumns(posterior).drop(
                level, "pages", "bad", "prior"
            )
        return result_df


def classify_urls(
    pages_df: DataFrame,
    reputation: HostReputation,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    credible_level: float = 0.95,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return the ID, ``host``, ``path``, longest matching ``rule`` and ``verdict`` for each row of ``pages_df``.

    If no rule matches, a page is blocked when ``bad_share_bound``, the lower bound of its host's ``bad_share`` at
    ``credible_level``, exceeds ``max_bad_share``. Ties in rule length go to the first rule listed. A null URL, or one
    without ``://``, gets an empty host and path. Null and duplicate IDs are preserved.
    """
    parsed_df = pages_df.select(
        F.col(id_column).alias("id"),
        extract_host(url_column).alias("host"),
        extract_path(url_column).alias("path"),
    )
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    scored_df = reputation.with_posterior(parsed_df).withColumns(
        {
            "rule": F.coalesce(
                *rule_matches, F.lit(None).cast("STRUCT<name: STRING, verdict: STRING>")
            ),
            "bound": beta_lower_bound(F.col("alpha"), F.col("beta"), credible_level),
        }
    )
    reputation_verdict = F.when(F.col("bound") > max_bad_share, "block").otherwise(
        "allow"
    )
    return scored_df.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", reputation_verdict).alias("verdict"),
        F.expr("alpha / (alpha + beta) AS bad_share"),
        F.col("bound").alias("bad_share_bound"),
    )


def beta_lower_bound(alpha: Column, beta: Column, credible_level: float) -> Column:
    """Return the one-sided lower bound of a beta distribution at ``credible_level``, using Paulson's approximation.

    The error is within 0.01 for shape parameters of 1, and much smaller for larger ones. A ``beta`` below 0.5 is
    clamped to 0.5 and an ``alpha`` below 0.5 returns 0, both of which can only lower the bound.
    """
    z = NormalDist().inv_cdf(credible_level)
    beta = F.greatest(beta, F.lit(0.5))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    margin = z * F.sqrt(
        F.greatest(a * (1 - b) ** 2 + b * (1 - a) ** 2 - z * z * a * b, F.lit(0.0))
    )
    ratio = (
        F.greatest((1 - a) ** 2 - z * z * a, F.lit(0.0)) / ((1 - a) * (1 - b) + margin)
    ) ** 3
    return F.when(alpha >= 0.5, 1 - beta / (beta + alpha * ratio)).otherwise(0.0)


def _add_suffix_and_domain(
    hosts_df: DataFrame, more_suffixes: Collection[str]
) -> DataFrame:
    with_suffix_df = hosts_df.withColumn(
        "suffix", extract_public_suffix(F.col("name"), more_suffixes)
    )
    return with_suffix_df.withColumn(
        "domain", extract_registered_domain(F.col("name"), F.col("suffix"))
    )


def _estimate_prior_strength(counts_df: DataFrame, parent_column: str) -> float:
    """Estimate prior strength from the variation in bad-page rates among members with the same parent.

    In a beta-binomial model, the variance of the true rates is ``1 / (strength + 1)`` times the per-page variance.
    """
    variances_df = (
        counts_df.where("pages >= 2")
        .withColumn("share", F.expr("bad / pages"))
        .groupBy(parent_column)
        .agg(
            F.expr("count(*) - 1 AS others"),
            F.expr("var_samp(share) - avg(share * (1 - share) / (pages - 1)) AS apart"),
            F.expr(
                "avg(share) * (1 - avg(share)) + var_samp(share) / count(*) AS overall"
            ),
        )
    )
    (correlation,) = variances_df.selectExpr(
        "try_divide(sum(others * apart), sum(others * overall))"
    ).first()
    if correlation is None:
        return MIN_STRENGTH
    return max(1 / max(correlation, 1 / (MAX_STRENGTH + 1)) - 1, MIN_STRENGTH)
