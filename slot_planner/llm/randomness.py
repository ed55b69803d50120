"""Statistical randomness tests for tokens with false discovery rate control, using only DataFrame operations."""

from __future__ import annotations

import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    exp,
    expr,
    floor,
    inline,
    least,
    length,
    lit,
    log,
    pi,
    sqrt,
    struct,
    translate,
    when,
)

# P-values are rounded up into log-scale bins: STEPS_PER_NAT per factor of e, with the index capped at LAST_STEP.
STEPS_PER_NAT, LAST_STEP = 10, 400
# A token may be a multi-megabyte embedded file, so it is split into symbols one block at a time.
BLOCK_SYMBOLS = 1024


@dataclass(frozen=True)
class Encoding:
    """An alphabet split into character classes. A matching token must contain a symbol of each ``needed`` class."""

    name: str
    classes: tuple[str, ...]
    needed: tuple[int, ...] = ()

    def fits(self, token: Column) -> Column:
        lookaheads = "".join(
            f"(?=.*[{re.escape(self.classes[index])}])" for index in self.needed
        )
        return token.rlike(f"^{lookaheads}[{re.escape(''.join(self.classes))}]*$")

    def description(self) -> Column:
        """Return a struct with the alphabet, each symbol's class and value, and same-class probabilities.

        ``two_alike`` and ``three_alike`` are the probabilities that two or three random symbols share a class.
        Values are encoded as consecutive characters whose mean code point is ``middle``.
        """
        alphabet = "".join(self.classes)
        class_probs = [len(symbols) / len(alphabet) for symbols in self.classes]
        fields = {
            "encoding": self.name,
            "alphabet": alphabet,
            "class_names": "".join(
                str(index) * len(symbols) for index, symbols in enumerate(self.classes)
            ),
            "value_names": "".join(
                chr(ord("0") + value) for value in range(len(alphabet))
            ),
            "middle": ord("0") + (len(alphabet) - 1) / 2,
            "two_alike": sum(prob**2 for prob in class_probs),
            "three_alike": sum(prob**3 for prob in class_probs),
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))


# Ordered by alphabet size. Words and plain numbers fall through to base62, where they clearly fail the tests.
ENCODINGS = (
    Encoding("hex", (digits, "abcdef"), needed=(0, 1)),
    Encoding("upper_hex", (digits, "ABCDEF"), needed=(0, 1)),
    Encoding("base32", ("234567", ascii_uppercase), needed=(0, 1)),
    Encoding("base36", (digits, ascii_lowercase), needed=(0, 1)),
    Encoding("upper_base36", (digits, ascii_uppercase), needed=(0, 1)),
    Encoding("base62", (digits, ascii_uppercase, ascii_lowercase)),
    Encoding("base64", (ascii_uppercase, ascii_lowercase, digits, "+/")),
)


def with_randomness_score(tokens: DataFrame) -> DataFrame:
    """Add each ``token``'s ``encoding`` and ``log_p``, its log p-value assuming it is random in that encoding.

    Tokens must consist of at least two standard or URL-safe base64 symbols; null tokens yield null.
    Three tests are combined using Fisher's method:

    - chi-squared: whether symbols are uniformly distributed (Wilson-Hilferty approximation);
    - runs: whether digits, uppercase and lowercase letters alternate as often as expected by chance;
    - serial correlation: whether a symbol's value predicts the next one.
    """
    token = translate("token", "-_", "+/")
    encoding = coalesce(
        *(
            when(encoding.fits(col("symbols")), encoding.description())
            for encoding in ENCODINGS
        )
    )
    scored = tokens.withColumns({"symbols": token, "n": length("token")}).select(
        "*", inline(array(encoding))
    )

    def sum_array(values: str) -> str:
        return f"aggregate({values}, 0D, (total, value) -> total + value)"

    def sum_adjacent_pairs(symbols: str, term: str) -> str:
        """Build SQL summing ``term`` over adjacent symbols a and b. Blocks overlap by one to count each pair once."""
        blocks = f"regexp_extract_all({symbols}, '(?=(.{{2,{BLOCK_SYMBOLS + 1}}})).{{1,{BLOCK_SYMBOLS}}}', 1)"
        terms = f"zip_with(split(left(block, length(block) - 1), ''), split(substr(block, 2), ''), (a, b) -> {term})"
        return sum_array(f"transform({blocks}, block -> {sum_array(terms)})")

    squared_counts = "transform(split(alphabet, ''), symbol -> pow(n - length(replace(symbols, symbol)), 2))"
    projections = [
        {
            "freedom": "length(alphabet) - 1D",
            "values": "translate(symbols, alphabet, value_names)",
            "classes": "translate(symbols, alphabet, class_names)",
        },
        {
            "chi_squared": f"{sum_array(squared_counts)} * (freedom + 1) / n - n",
            "changes": sum_adjacent_pairs("classes", "int(a != b)"),
            "covariance": sum_adjacent_pairs(
                "values", "(ascii(a) - middle) * (ascii(b) - middle)"
            ),
        },
        {
            "z_uniformity": "(cbrt(chi_squared / freedom) - 1 + 2 / (9 * freedom)) / sqrt(2 / (9 * freedom))",
            "z_runs": "(changes - (n - 1) * (1 - two_alike)) / sqrt("
            "(n - 1) * two_alike * (1 - two_alike) + 2D * (n - 2) * (three_alike - two_alike * two_alike))",
            "z_serial": "covariance / (freedom * (freedom + 2) / 12) / sqrt(n - 1)",
        },
    ]
    for projection in projections:
        scored = scored.withColumns(
            {name: expr(formula) for name, formula in projection.items()}
        )

    log_p_vals = [
        log(lit(2.0)) + _log_normal_tail(F.abs(name))
        for name in ("z_uniformity", "z_runs", "z_serial")
    ]
    scored = scored.withColumn("surprise", -sum(log_p_vals))
    log_p = expr("log(1 + surprise + surprise * surprise / 2) - surprise")
    return scored.select(*tokens.columns, "encoding", log_p.alias("log_p"))


def with_is_random(scored: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Add ``is_random``: true unless the randomness hypothesis is rejected, and null where ``log_p`` is null.

    The Benjamini-Hochberg procedure limits the expected fraction of rejected tokens that are truly
    random to ``false_discovery_rate``. Test power depends on ``encoding`` and ``length``, so the
    procedure is stratified by encoding and power-of-two length bucket. It only needs a fixed-size
    histogram of the p-values.
    """
    stratum = ["encoding", "length_band"]
    p_bin = when(
        col("log_p").isNotNull(),
        least(floor(-col("log_p") * STEPS_PER_NAT), lit(LAST_STEP)),
    )
    binned = scored.withColumns({"length_band": length(F.bin("length")), "step": p_bin})
    histogram = binned.filter("step IS NOT NULL").groupBy(*stratum, "step").count()
    window = Window.partitionBy(*stratum)
    cumulative_fraction = F.sum("count").over(window.orderBy(desc("step"))) / F.sum(
        "count"
    ).over(window)
    significant_bins = histogram.withColumn(
        "allowed", false_discovery_rate * cumulative_fraction
    )
    significant_bins = significant_bins.filter(
        exp(-col("step") / STEPS_PER_NAT) <= col("allowed")
    )
    thresholds = significant_bins.groupBy(*stratum).agg(
        F.min("step").alias("patterned_from")
    )
    is_random = col("step") < coalesce("patterned_from", lit(LAST_STEP + 1))
    return binned.join(broadcast(thresholds), stratum, "left").select(
        *scored.columns, is_random.alias("is_random")
    )


def _log_normal_tail(z: Column) -> Column:
    """Return the log standard normal tail probability for z >= 0, within 0.3% (Börjesson and Sundberg, 1979)."""
    return -z * z / 2 - log(sqrt(2 * pi()) * (0.661 * z + 0.339 * sqrt(z * z + 5.51)))
