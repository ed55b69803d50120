"""Page filtering by URL rules and host reputation, using only native DataFrame operations.

A host's bad-page rate has a hierarchical beta prior: each host is centred on its registered domain,
each domain on its suffix, and each suffix on the global rate. The prior strength at each level is
estimated from the variance between siblings (empirical Bayes). Hosts with few labels shrink towards
their domain's rate, while those with many rely on their own. Counts are pre-aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from slot_planner.arguments import require_choice, require_columns, require_fraction
from slot_planner.llm.columns import text_or_empty
from slot_planner.operators.joins import lookup_join
from slot_planner.scratch import stage_to_parquet, workspace

ALLOW, BLOCK = VERDICTS = ("allow", "block")
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
LEVELS = ("root", "suffix", "domain", "site")

# Common multi-label public suffixes. Every top-level domain is also treated as a suffix.
COMPOUND_SUFFIXES = (
    *(
        "ac.uk",
        "co.uk",
        "gov.uk",
        "org.uk",
        "com.au",
        "net.au",
        "org.au",
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
    ),
    *("co.in", "co.jp", "co.kr", "co.nz", "co.za"),
)

# Prior strength, in equivalent labelled pages: minimum, default (when siblings give no evidence) and maximum.
LEAST_STRENGTH = 2.0
USUAL_STRENGTH = 10.0
MOST_STRENGTH = 200.0


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Mapping[str, str] | None = None,
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and ``bad_bound`` for each page.

    ``rules`` maps patterns such as ``example.org/es/`` to a verdict. A rule matches its host and all
    subdomains when its path is a prefix of the page's. The longest rule wins, with ties broken by the
    longer host. If no rule matches, a page is blocked when its host's bad-page rate, as estimated by
    ``host_reputation``, exceeds ``max_bad_share`` at the given ``confidence``.

    The host is parsed from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased, and the
    path from there up to ``?`` or ``#``. Both are empty if ``url`` is null or has no ``://``. Duplicate
    rows and null ids are preserved. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    require_columns(pages, ["page_id", "url"])
    require_fraction(max_bad_share, "max_bad_share")
    parsed = pages.select("page_id", _host().alias("host"), _url_part(2).alias("path"))
    parsed = parsed.withColumns(
        {"site": _site(col("host")), "ruling": _match_rule(rules or {})}
    )
    reputation = host_reputation(outcomes, pages, confidence, suffixes).select(
        "site", "bad_share", "bad_bound"
    )
    reputation_verdict = when(col("bad_bound") > max_bad_share, BLOCK).otherwise(ALLOW)
    verdict = coalesce("ruling.verdict", reputation_verdict).alias("verdict")
    scored = lookup_join(parsed, reputation, "site", "left")
    return scored.select(
        "page_id", "host", "path", "ruling.rule", verdict, "bad_share", "bad_bound"
    )


def host_reputation(
    outcomes: DataFrame,
    pages: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Estimate the posterior mean ``bad_share`` and its lower bound ``bad_bound`` for each ``site`` in either table.

    A site is a URL's host without userinfo, port or trailing dot. ``outcomes`` has ``url`` and a 0/1
    ``bad`` label; null labels contribute no evidence. The bound uses a normal approximation to the
    beta posterior. With no labels at all, the mean is 0.5 and the bound is below that.
    """
    require_columns(outcomes, ["url", "bad"])
    if not 0.5 <= confidence < 1:
        raise ValueError(
            f"confidence must be at least 0.5 and below 1, not {confidence!r}"
        )
    site = _site(_host()).alias("site")
    combined = outcomes.select(site, col("bad").cast("double")).unionByName(
        pages.select(site), allowMissingColumns=True
    )
    site_counts = combined.groupBy("site").agg(
        expr("double(count(bad)) AS n"), expr("coalesce(sum(bad), 0) AS bad")
    )

    with workspace(pages.sparkSession, "reputation") as materialize:
        # Bottom-up pass: cap each child's contribution to its parent at roughly the prior strength,
        # so that one very large host cannot dominate the estimates for its siblings.
        level_df, levels = (
            materialize(_with_domain_hierarchy(site_counts, suffixes)),
            [],
        )
        for depth in range(len(LEVELS) - 1, 0, -1):
            strength = _estimate_prior_strength(level_df, LEVELS[:depth])
            level_df = level_df.withColumn(
                "weight", (strength + 1) / (strength + col("n"))
            )
            levels.append((level_df, strength))
            weighted_sums = (
                F.sum(col(name) * col("weight")).alias(name) for name in ("n", "bad")
            )
            level_df = materialize(
                level_df.groupBy(*LEVELS[:depth]).agg(*weighted_sums)
            )

        # Top-down pass: centre each child's prior on its parent's posterior, excluding the child's own evidence.
        posterior = level_df.selectExpr("root", "bad + 1 AS alpha", "n + 2 AS mass")
        for depth, (level_df, strength) in enumerate(reversed(levels), start=1):
            prior_mean = expr("(alpha - bad * weight) / (mass - n * weight)")
            posterior = lookup_join(level_df, posterior, LEVELS[:depth]).select(
                *LEVELS[: depth + 1],
                (col("bad") + strength * prior_mean).alias("alpha"),
                (col("n") + strength).alias("mass"),
            )
        mean = col("alpha") / col("mass")
        bound = mean - NormalDist().inv_cdf(confidence) * sqrt(
            mean * (1 - mean) / (col("mass") + 1)
        )
        bound = greatest(bound, lit(0.0)).alias("bad_bound")
        return stage_to_parquet(
            posterior.select(
                "site", "domain", "suffix", mean.alias("bad_share"), bound
            ),
            "reputation",
        )


def _url_part(group: int) -> Column:
    return regexp_extract(text_or_empty("url"), HOST_AND_PATH_PATTERN, group)


def _host() -> Column:
    return translate(_url_part(1), ascii_uppercase, ascii_lowercase)


def _site(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _match_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest ``rule`` matching the ``host`` and ``path`` columns and its ``verdict``, or null if none."""
    candidates = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    ):
        require_choice(rules[rule], f"the verdict of {rule}", VERDICTS)
        host, slash, path = rule.partition("/")
        is_match = concat(lit("."), "host").endswith(f".{host}") & col(
            "path"
        ).startswith(slash + path)
        candidates.append(
            when(
                is_match,
                struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict")),
            )
        )
    return coalesce(
        *candidates, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _with_domain_hierarchy(sites: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``domain``, ``suffix`` and ``root``. An IP address is its own domain and has an empty suffix."""
    suffix, domain = substring_index("site", ".", -1), substring_index("site", ".", -2)
    for num_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_known_suffix = substring_index("site", ".", -num_labels).isin(*suffixes)
        suffix = when(
            is_known_suffix, substring_index("site", ".", -num_labels)
        ).otherwise(suffix)
        domain = when(
            is_known_suffix, substring_index("site", ".", -num_labels - 1)
        ).otherwise(domain)
    is_ip = col("site").rlike(r"^([0-9.]+|\[.*\])\z")
    domain, suffix = when(is_ip, col("site")).otherwise(domain), when(
        is_ip, ""
    ).otherwise(suffix)
    return sites.withColumns({"domain": domain, "suffix": suffix, "root": lit("")})


def _estimate_prior_strength(children: DataFrame, parent_cols: Sequence[str]) -> float:
    """Estimate the prior's alpha + beta by the method of moments, from overdispersion between siblings.

    This uses the ANOVA estimator of the intraclass correlation between pages of the same child.
    """
    parent_stats = (
        children.filter("n > 0")
        .groupBy(*parent_cols)
        .agg(
            expr("count(*) - 1 AS between_freedom"),
            expr("sum(n - 1) AS within_freedom"),
            expr("sum(bad * bad / n) - pow(sum(bad), 2) / sum(n) AS between"),
            expr("sum(bad - bad * bad / n) AS within"),
            expr("sum(n) - sum(n * n) / sum(n) AS size"),
        )
    )
    parent_stats = parent_stats.filter("between_freedom > 0").drop(*parent_cols)
    sums = parent_stats.agg(
        *(F.sum(name).alias(name) for name in parent_stats.columns)
    ).first()
    if (
        not sums.between_freedom
        or sums.within_freedom < 1
        or sums.between + sums.within < 1e-9
    ):
        return USUAL_STRENGTH
    within_var = sums.within / sums.within_freedom
    between_var = (sums.between - sums.between_freedom * within_var) / sums.size
    return (
        MOST_STRENGTH
        if between_var <= 0
        else min(max(within_var / between_var, LEAST_STRENGTH), MOST_STRENGTH)
    )
