"""URL filtering using only built-in DataFrame functions: allow/block rules first, with a classifier as fallback.

The classifier is a logistic regression on hashed character n-grams of host and path. MLlib fits it on a small
labelled table, and its weights are then applied as a plain column expression.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.cluster.lookups import lookup_join
from seamline.llm.frames import (
    bounded_sample,
    nest_columns,
    stored,
    unnest_columns,
    sanitize_text,
)

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

# A host's rules are collected into a single array. Exceeding this limit raises an error.
MAX_RULES_PER_HOST = 10_000

NGRAM_SIZES = (3, 4, 5)

# Captures the host (from the first "://" to a slash, query or fragment) and then the path.
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Magnitude of the constant log-odds used when the training data has only one class.
_SATURATED_LOGIT = 10.0


@dataclass(frozen=True)
class UrlModel:
    """The log-odds of blocking are the intercept plus the weight of each bucket that an n-gram hashes to."""

    intercept: float
    weights: tuple[float, ...]


def hash_url_ngrams(host: Column, path: Column, num_buckets: int) -> Column:
    """Return the distinct hash buckets of the character n-grams of host and path, each with boundary markers."""

    def hash_ngrams(part: Column, name: str, n: int) -> Column:
        ngrams = F.regexp_extract_all(
            F.concat(F.lit("^"), part, F.lit("$")), F.lit(f"(?s)(?=(.{{{n}}}))")
        )
        return F.transform(
            ngrams, lambda ngram: F.pmod(F.hash(F.lit(name), ngram), F.lit(num_buckets))
        )

    parts = {"host": host, "path": path}
    return F.array_distinct(
        F.concat(
            *(hash_ngrams(parts[name], name, n) for name in parts for n in NGRAM_SIZES)
        )
    )


def train_url_model(
    labelled: DataFrame,
    num_buckets: int = 2**16,
    most_examples: int = 20_000,
    reg_param: float = 1e-3,
) -> UrlModel:
    """Fit the classifier on rows of ``url`` and ``verdict``; rows that are neither allowed nor blocked are ignored.

    Larger inputs are downsampled to the ``most_examples`` distinct rows with the lowest hashes. If all examples
    have the same verdict, the model always predicts it. With no examples, it allows everything.
    """
    valid = labelled.filter(F.col("verdict").isin(ALLOW, BLOCK))
    examples = valid.select(
        *_host_and_path(), (F.col("verdict") == BLOCK).cast("double").alias("label")
    )
    buckets = hash_url_ngrams(F.col("host"), F.col("path"), num_buckets).cast(
        "array<string>"
    )
    training = stored(
        bounded_sample(examples, most_examples).select(
            buckets.alias("buckets"), "label"
        )
    )
    block_rate = training.agg(F.avg("label")).first()[0]
    if block_rate in (None, 0.0, 1.0):
        return UrlModel(_SATURATED_LOGIT if block_rate else -_SATURATED_LOGIT, (0.0,))

    vocabulary = sorted(
        {
            "0",
            *(
                row[0]
                for row in training.select(F.explode("buckets")).distinct().collect()
            ),
        }
    )
    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "buckets", "features"
    ).transform(training)
    model = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=60
    ).fit(vectors)
    weights = dict(zip(map(int, vocabulary), model.coefficients.toArray().tolist()))
    return UrlModel(
        model.intercept,
        tuple(weights.get(bucket, 0.0) for bucket in range(num_buckets)),
    )


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased), ``path``, the best matching ``rule`` for each ``url``, and its ``verdict``.

    ``rules`` follows ``RULE_SCHEMA``. A rule matches URLs on its host or any subdomain whose path starts with the
    rule's path. The longest rule takes precedence; ties go to the longer host, then to the blocking rule. If no rule
    matches, ``rule`` and ``verdict`` are null. A rule without a path matches all paths; one without a host or a
    valid verdict is ignored.
    """
    rule_host = _ascii_lower(F.col("host"))
    rule_path = F.coalesce("path", F.lit(""))
    name = F.concat(rule_host, rule_path)
    entry = F.struct(
        F.length(name),
        F.length("host"),
        "verdict",
        name.alias("rule"),
        rule_path.alias("prefix"),
    )
    valid_rules = rules.filter(
        F.col("host").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    )
    counts = valid_rules.groupBy(rule_host.alias("domain")).count()
    max_rules_by_depth = dict(
        counts.groupBy(F.size(F.split("domain", r"\."))).agg(F.max("count")).collect()
    )
    if max(max_rules_by_depth.values(), default=0) > MAX_RULES_PER_HOST:
        raise ValueError(f"A host has more than {MAX_RULES_PER_HOST} rules")
    by_host = stored(
        valid_rules.groupBy(rule_host.alias("domain")).agg(
            F.collect_set(entry).alias("entries")
        )
    )

    host, path = _host_and_path()
    df = nest_columns(
        pages,
        host=host,
        path=path,
        best=F.lit(None).cast(by_host.schema["entries"].dataType.elementType),
    )
    matching_rules = F.filter(
        "entries", lambda candidate: F.startswith("path", candidate["prefix"])
    )
    # Join once per rule domain depth (number of labels) to avoid regrouping the pages afterwards.
    for depth in sorted(max_rules_by_depth) or [1]:
        df = lookup_join(
            df.withColumn("domain", F.substring_index("host", ".", -depth)),
            by_host,
            ["domain"],
        )
        df = df.withColumn(
            "best", F.greatest("best", F.array_max(matching_rules))
        ).drop("entries")
    result = df.withColumns(
        {"rule": F.col("best.rule"), "verdict": F.col("best.verdict")}
    )
    return unnest_columns(result, "host", "path", "rule", "verdict")


def classify_urls(
    pages: DataFrame, rules: DataFrame, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Run ``apply_rules``, then add the model's ``block_probability`` and verdict where no rule matches.

    A page is blocked if its probability exceeds ``threshold``. A null URL, or one without ``://``, has an empty
    host and path and falls back to the model. URLs are never truncated. All rows, including duplicates, are
    preserved with their other columns; outputs replace columns of the same name. Pages are shuffled only if the
    rules table is too large to broadcast.
    """
    is_unmatched = F.col("rule").isNull()
    probability = F.when(is_unmatched, _block_probability(model))
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    scored = apply_rules(pages, rules).withColumn("block_probability", probability)
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))


def _block_probability(model: UrlModel) -> Column:
    """Build the column expression for the model's probability of blocking a URL.

    The weights are embedded in the plan as one string literal, which the optimizer folds into a constant array.
    """
    weights = F.split(
        F.lit(",".join(f"{weight:.9g}" for weight in model.weights)), ","
    ).cast("array<double>")
    buckets = hash_url_ngrams(F.col("host"), F.col("path"), len(model.weights))
    log_odds = F.aggregate(
        buckets, F.lit(model.intercept), lambda acc, bucket: acc + weights[bucket]
    )
    return 1 / (1 + F.exp(-log_odds))


def _host_and_path() -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(sanitize_text("url"), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
