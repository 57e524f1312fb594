"""Filter documents using quality rules with adaptive limits per language and source instead of fixed thresholds.

Each rule's metric is summarized in a quantile sketch per language and source. Limits are set a multiple of the
interquartile range (IQR) beyond the quartiles, so unlike a fixed percentile cutoff they drop nothing from a clean
group. Groups too small to estimate quartiles fall back to their language's merged sketches, then to the whole corpus.

Null text is treated as empty and fails the base rule. A null language or source forms its own group.
Duplicate rows are counted individually and get the same result. Limits are inclusive. Empty input returns
no rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    greatest,
    inline,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from forecourt.llm.corpus import group_key, join_per_group, unique_column_name
from forecourt.llm.quantile_sketches import (
    build_sketches,
    merge_sketches,
    sketch_quantiles,
)
from forecourt.llm.text_statistics import text_statistics
from forecourt.operators.frames import skew_join_lookup, with_column_once
from forecourt.session import stored

# Base rule: texts that are too short or too repetitive fail in every group and are excluded when computing limits.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

MIN_GROUP_DOCS = 30


@dataclass(frozen=True)
class QualityRule:
    """An outlier rule on the ratio of two text statistics, with limits `ranges` IQRs beyond the quartiles.

    The IQR is floored at `min_range`. Otherwise, any nonzero ratio would fail in a group where most ratios are zero.
    """

    name: str
    part: str
    whole: str
    min_range: float
    ranges: float = 3.0
    two_sided: bool = False

    def measure(self, statistics: Column) -> Column:
        """Return the ratio, or null for a text with no words."""
        return try_divide(statistics[self.part], statistics[self.whole])

    def limits(self, lower_quartile: Column, upper_quartile: Column) -> Column:
        """Return a struct with the inclusive lower and upper limits for the ratio."""
        margin = self.ranges * greatest(
            upper_quartile - lower_quartile, lit(self.min_range)
        )
        low = lower_quartile - margin if self.two_sided else lit(0.0)
        return struct(low.alias("low"), (upper_quartile + margin).alias("high"))


RULES = (
    QualityRule("word_length", "word_chars", "n_words", min_range=0.5, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", min_range=0.03),
    QualityRule("punctuation", "n_marks", "word_chars", min_range=0.02),
    QualityRule("capitals", "n_capitals", "word_chars", min_range=0.04),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", min_range=0.15),
    QualityRule("repeated_words", "n_repeat_words", "n_words", min_range=0.06),
    QualityRule("echoed_words", "n_echoes", "n_words", min_range=0.1),
)


def fails_base_rule(statistics: Column) -> Column:
    """Return whether a text is too short or too repetitive, regardless of its group."""
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `source` and text `statistics`."""
    return docs.select(
        "doc_id", "lang", "source", text_statistics(col("text")).alias("statistics")
    )


def build_rule_sketches(
    stats_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build a sketch per `lang`, `source` and `rule`. Results can be unioned to cover their combined documents."""
    statistics = col("statistics")
    metrics = [
        struct(lit(rule.name).alias("rule"), rule.measure(statistics).alias("value"))
        for rule in rules
    ]
    metrics_df = stats_df.filter(~fails_base_rule(statistics)).select(
        "lang", "source", inline(array(*metrics))
    )
    return build_sketches(metrics_df, ["lang", "source", "rule"], "value")


def compute_adaptive_limits(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_docs: int = MIN_GROUP_DOCS,
) -> DataFrame:
    """Return one row per `lang` and `source`, with a `limits` struct holding each rule's `low` and `high`."""
    lang, source = col("lang"), col("source")
    scopes = posexplode(
        array(group_key(lang, source), group_key(lang), group_key())
    ).alias("width", "scope")
    keys = ["scope", "rule"]
    merged_df = merge_sketches(sketches.select("*", scopes), keys)
    quartiles = sketch_quantiles(merged_df, keys, {"lower": 0.25, "upper": 0.75})
    candidates_df = skew_join_lookup(
        sketches.select(lang, source).distinct().select("*", scopes),
        quartiles,
        ["scope"],
    )
    eligible_df = candidates_df.filter(
        (col("n") >= min_docs) | (col("scope") == group_key())
    )

    def get_narrowest_scope_limits(rule: QualityRule) -> Column:
        scope_level = when(col("rule") == rule.name, col("width"))
        return rule.limits(
            min_by("lower", scope_level), min_by("upper", scope_level)
        ).alias(rule.name)

    return stored(
        eligible_df.groupBy(lang, source).agg(
            struct(*map(get_narrowest_scope_limits, rules)).alias("limits")
        ),
        "limits",
    )


def _with_failed_rules(
    df: DataFrame,
    statistics: Column,
    limits: DataFrame,
    rules: Sequence[QualityRule],
    output_col: str,
) -> DataFrame:
    """Add an array column listing the rules each row fails. Rows in a group with no limits pass every rule."""
    join_key = unique_column_name(df, "group")
    group_expr = group_key(col("lang"), col("source"))
    lookup_df = limits.select(
        group_expr.alias(join_key), col("limits").alias(output_col)
    )
    joined_df = join_per_group(
        df.withColumn(join_key, group_expr), lookup_df, join_key
    ).drop(join_key)

    def check_rule(rule: QualityRule) -> Column:
        rule_limits = col(output_col)[rule.name]
        return when(
            ~rule.measure(statistics).between(rule_limits["low"], rule_limits["high"]),
            rule.name,
        )

    return joined_df.withColumn(
        output_col, array_compact(array(*map(check_rule, rules)))
    )


def evaluate_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_docs: int = MIN_GROUP_DOCS,
) -> DataFrame:
    """Return each row's `doc_id`, text statistics, `base_failed` and `kept` flags, and `failed_rules`.

    The texts are scanned once. Limits are computed from all documents that pass the base rule.
    """
    stats_df = stored(compute_document_statistics(docs), "statistics")
    statistics = col("statistics")
    limits = compute_adaptive_limits(
        stored(build_rule_sketches(stats_df, rules), "sketches"), rules, min_docs
    )
    base_failed = fails_base_rule(statistics)
    passes_all_rules = ~base_failed & (size("failed_rules") == 0)
    evaluated_df = _with_failed_rules(
        stats_df, statistics, limits, rules, "failed_rules"
    )
    return evaluated_df.select(
        "doc_id",
        "statistics.*",
        base_failed.alias("base_failed"),
        passes_all_rules.alias("kept"),
        "failed_rules",
    )


def filter_within_limits(
    docs: DataFrame, limits: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Keep rows that pass the base rule and their group's limits from `compute_adaptive_limits`, with all columns."""
    stats_col = unique_column_name(docs, "statistics")
    failures_col = unique_column_name(docs, "failures")
    stats_df = with_column_once(docs, stats_col, text_statistics(col("text")))
    base_passed_df = stats_df.filter(~fails_base_rule(col(stats_col)))
    evaluated_df = _with_failed_rules(
        base_passed_df, col(stats_col), limits, rules, failures_col
    )
    return evaluated_df.filter(size(failures_col) == 0).drop(stats_col, failures_col)
