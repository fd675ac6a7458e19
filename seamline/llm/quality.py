"""Document-level and host-level quality filtering, using only built-in DataFrame functions.

A host whose documents mostly fail the rules is a poor source even when an individual page passes. Raw failure
rates are unreliable for small hosts, so each rate is shrunk towards a beta prior fitted to all hosts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.cluster.lookups import lookup_join
from seamline.llm.frames import (
    INPUT_ROW_COLUMN,
    WORD_PATTERN,
    nest_columns,
    stored,
    unnest_columns,
    sanitize_text,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT_COLUMNS = (
    "base_failed",
    "kept",
    "failed_rules",
    "host_failure_rate",
    "host_rejected",
)

# The length and repetition rules apply to any kind of text; the others assume prose.
BASE_RULES = ("too_few_words", "repeated_words")

# Lower and upper bounds on the prior's effective sample size, in documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts. A value exactly at its threshold passes."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 30
    max_host_failure_rate: float = 0.5
    host_margin_deviations: float = 2.0

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition on a document's metric columns."""
        n_words = F.col("n_words")
        n_lines = F.col("n_lines")
        return {
            "too_few_words": n_words < self.min_words,
            "repeated_words": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "duplicate_lines": 100 * F.col("n_dup_lines")
            > self.max_duplicate_line_percent * n_lines,
        }


class BetaPrior(NamedTuple):
    """Beta prior on a host's failure rate, expressed as pseudo-counts of failures and passes."""

    failures: float
    passes: float

    @property
    def mean(self) -> float:
        return self.failures / (self.failures + self.passes)


def evaluate_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    host: str = "source",
    columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per document with the passthrough ``columns``, ``METRIC_COLUMNS`` and ``VERDICT_COLUMNS``.

    A document is ``kept`` if it passes every rule and its ``host`` is not rejected; see ``evaluate_hosts``.

    Texts are never truncated. A null or empty text has no words and fails. A document with a null host is
    evaluated on the document rules only and has no ``host_failure_rate``. Duplicate rows are preserved, and each
    counts towards its host. Other columns are ignored, and outputs replace passthrough columns of the same name.
    """
    return unnest_columns(
        _evaluate_quality(docs, rules, host, columns), *METRIC_COLUMNS, *VERDICT_COLUMNS
    )


def keep_good_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as kept, with all columns unchanged regardless of name."""
    return unnest_columns(_evaluate_quality(docs, rules, host, ("*",)).filter("kept"))


def evaluate_hosts(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return one row per ``host`` with its ``documents`` count, total and per-rule ``failures``, and verdict.

    ``host_failure_rate`` is the posterior mean. ``host_rejected`` is true if it exceeds both the threshold and
    the prior mean by more than the margin. A host is therefore not rejected just because of a few bad pages or
    a uniformly poor corpus.
    """
    return _add_host_verdicts(_apply_document_rules(docs, rules, host, (host,)), rules)


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit the prior to rows of ``documents`` and ``failures`` by the method of moments.

    Hosts are weighted equally, so a very large one does not dominate. Only the between-host variance that
    sampling noise cannot explain weakens the prior.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, noise = hosts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents"))
    ).first()
    mean, weight = mean or 0.0, STRONGEST_PRIOR
    if 0 < mean < 1 and noise < 1:
        correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        if correlation > 0:
            weight = min(max(1 / correlation - 1, WEAKEST_PRIOR), STRONGEST_PRIOR)
    return BetaPrior(mean * weight, (1 - mean) * weight)


def _evaluate_quality(
    docs: DataFrame, rules: QualityRules, host: str, columns: Sequence[str]
) -> DataFrame:
    """Compute metrics and verdicts. Metrics are materialized once and reused by the host aggregation and the join."""
    checked = stored(_apply_document_rules(docs, rules, host, columns))
    hosts = _add_host_verdicts(checked, rules)
    counts = hosts.select("host", F.col("documents").alias("count"))
    joined = lookup_join(
        checked,
        hosts.select("host", "host_failure_rate", "host_rejected"),
        ["host"],
        key_counts=counts,
    )
    is_rejected = F.coalesce("host_rejected", F.lit(False))
    return joined.withColumns(
        {
            "base_failed": F.arrays_overlap("failed_rules", F.lit(list(BASE_RULES))),
            "host_rejected": is_rejected,
            "kept": (F.size("failed_rules") == 0) & ~is_rejected,
        }
    )


def _add_host_verdicts(checked: DataFrame, rules: QualityRules) -> DataFrame:
    rule_counts = [
        F.count_if(F.array_contains("failed_rules", name)).alias(name)
        for name in rules.failures()
    ]
    failures = F.count_if(F.size("failed_rules") > 0).alias("failures")
    docs_with_host = checked.filter(F.col("host").isNotNull())
    hosts = stored(
        docs_with_host.groupBy("host").agg(
            F.count("*").alias("documents"), failures, *rule_counts
        )
    )

    prior = fit_prior(hosts)
    weight = F.col("documents") + prior.failures + prior.passes
    rate = (F.col("failures") + prior.failures) / weight
    margin = rules.host_margin_deviations * F.sqrt(rate * (1 - rate) / (weight + 1))
    threshold = max(rules.max_host_failure_rate, prior.mean)
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate - margin > threshold}
    )


def _apply_document_rules(
    docs: DataFrame, rules: QualityRules, host: str, columns: Sequence[str]
) -> DataFrame:
    """Compute each document's metrics and failed rules row by row, without a shuffle."""
    texts = nest_columns(
        docs, columns, host=F.col(host).cast("string"), text=sanitize_text()
    )
    tokenized = texts.withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size("repeated_places"),
    }
    doc_metrics = _with_repeated_positions(tokenized).select(
        INPUT_ROW_COLUMN,
        "host",
        *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )
    failed_rules = (F.when(failed, name) for name, failed in rules.failures().items())
    return doc_metrics.withColumn(
        "failed_rules", F.array_compact(F.array(*failed_rules))
    )


def _with_repeated_positions(tokenized: DataFrame) -> DataFrame:
    """Add the positions of the ``words`` that belong to a trigram occurring more than once.

    Each trigram is packed into one long, with its hash in the high bits and its position in the low bits. Sorting
    these is cheap and groups equal hashes. Only trigrams that share a hash are then sorted and compared as text,
    so the result is exact.
    """
    words = F.col("words")

    def encode_trigram(first_word: Column, pos: Column) -> Column:
        return (
            F.shiftleft(F.xxhash64(first_word, words[pos + 1], words[pos + 2]), 32)
            + pos
        )

    def decode_trigram(tag: Column) -> Column:
        pos = tag.bitwiseAND(2**32 - 1).cast("int")
        trigram = F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return F.struct(
            trigram.alias("window"), F.array(pos, pos + 1, pos + 2).alias("places")
        )

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    same_hash = _filter_adjacent_matches(
        F.col("tags"), lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0
    )
    same_text = _filter_adjacent_matches(
        F.col("suspects"), lambda a, b: a["window"] == b["window"]
    )
    return (
        tokenized.withColumn(
            "tags", F.sort_array(F.transform(first_words, encode_trigram))
        )
        .withColumn("suspects", F.sort_array(F.transform(same_hash, decode_trigram)))
        .withColumn("repeated_places", F.array_distinct(F.flatten(same_text["places"])))
    )


def _filter_adjacent_matches(
    items: Column, matches: Callable[[Column, Column], Column]
) -> Column:
    return F.filter(
        items,
        lambda item, i: matches(item, F.get(items, i - 1))
        | matches(item, F.get(items, i + 1)),
    )
