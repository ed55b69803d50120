"""Detect secrets in text using only DataFrame operations.

Known formats are matched with regexes. Other secrets are detected as long tokens that are
statistically indistinguishable from random (see ``randomness``). Texts are read once and never
shuffled. Intermediate data holds only positions and p-values, never the secrets themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    concat,
    explode_outer,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from slot_planner.arguments import require_columns, require_fraction, require_integer
from slot_planner.llm.columns import text_or_empty
from slot_planner.llm.randomness import with_randomness_score, with_is_random
from slot_planner.scratch import stage_to_parquet

RANDOM_KIND = "random"


@dataclass(frozen=True)
class SecretPattern:
    """A rule for one ``kind`` of secret: a Java regex whose ``group`` must capture ``least`` or more characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    def matches(self, text: Column, rank: int) -> Column:
        """Return all non-overlapping matches from left to right, each with its ``gap`` from the previous match."""

        def build_match_struct(match: Column, gap: Column) -> Column:
            valid = (
                length(
                    regexp_extract(match, self.pattern, self.group)
                    if self.group
                    else match
                )
                >= self.least
            )
            fields = {
                "rank": lit(rank),
                "match": match,
                "gap": length(gap),
                "counts": valid,
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        entries = zip_with(
            regexp_extract_all(text, lit(self.pattern), 0),
            split(text, self.pattern),
            build_match_struct,
        )
        entries = F.filter(entries, lambda entry: entry["match"].isNotNull())
        return when(text.rlike(self.pattern), entries).otherwise(array())


# Matches assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN_SECRET_PATTERNS = (
    SecretPattern("assign", ASSIGNMENT_PATTERN, group=2, least=6),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = KNOWN_SECRET_PATTERNS,
    least_token_length: int = 20,
    false_discovery_rate: float = 0.01,
) -> DataFrame:
    """Scan each row's full text and return ``doc_id`` and ``spans``, structs of ``kind``, ``start`` and ``end``.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start, then
    by ``patterns`` order, with kind ``random`` last; spans of different kinds may overlap. Of the tokens
    rejected as non-random, at most about ``false_discovery_rate`` are actually random.

    A key may be embedded in a path or have a prefix, so each match is tested both in full and split on
    ``/``, ``-`` and ``_``. Every segment of at least ``least_token_length`` characters is tested in its
    own encoding. The full match is reported if any of these candidates is classified as random.

    Null or empty texts have no spans. Duplicate rows and null ids each get their own output row. Other
    columns are ignored. Empty input produces empty output.
    """
    require_columns(docs, ["doc_id", "text"])
    require_integer(least_token_length, "least_token_length", minimum=2)
    require_fraction(false_discovery_rate, "false_discovery_rate")
    patterns = [
        *patterns,
        SecretPattern(RANDOM_KIND, f"[A-Za-z0-9+/_-]{{{least_token_length},}}"),
    ]
    is_token = col("rank") == len(patterns) - 1

    texts = docs.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        text_or_empty().alias("text"),
    )
    all_matches = concat(
        *(pattern.matches(col("text"), rank) for rank, pattern in enumerate(patterns))
    )
    matches = texts.select("row", "doc_id", posexplode_outer(all_matches)).select(
        "row", "doc_id", "pos", "col.*"
    )
    matches = matches.withColumn("match_length", length("match"))
    tokens = explode_outer(
        when(is_token, _candidate_tokens(col("match"), least_token_length))
    )
    tokens = (
        matches.withColumn("token", tokens)
        .drop("match")
        .withColumn("length", length("token"))
    )
    tokens = stage_to_parquet(with_randomness_score(tokens).drop("token"), "matches")

    tokens = with_is_random(tokens, false_discovery_rate).repartition("row")
    matches = tokens.groupBy(
        "row",
        "doc_id",
        "rank",
        "pos",
        "gap",
        "counts",
        col("match_length").alias("length"),
    )
    matches = matches.agg(bool_or("is_random").alias("is_random"))
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("row", "rank").orderBy("pos")
    )
    span = expr(
        "if(coalesce(is_random, counts), struct(end - length AS start, rank, end), NULL)"
    )
    spans = matches.withColumn("end", end).groupBy("row", "doc_id")
    spans = spans.agg(sort_array(collect_list(span)).alias("spans"))

    def label_span(span: Column) -> Column:
        kind = lit([pattern.kind for pattern in patterns])[span["rank"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return spans.select("doc_id", transform("spans", label_span).alias("spans"))


def _candidate_tokens(match: Column, min_length: int) -> Column:
    segments = regexp_extract_all(match, lit(f"[A-Za-z0-9+]{{{min_length},}}"), 0)
    return when(match.rlike("[/_-]"), concat(array(match), segments)).otherwise(
        array(match)
    )
