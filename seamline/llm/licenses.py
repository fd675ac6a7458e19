"""License notice detection: a trained classifier scores every paragraph, and template matching confirms its findings.

The classifier is a multinomial logistic regression on binary unigram and bigram features. ``unknown`` is a separate
class for ordinary text and licenses outside the known families, calibrated on held-out examples.
"""

import dataclasses
from collections.abc import Iterator, Mapping, Sequence
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from seamline.llm.frames import bounded_sample, apply_in_chunks, sanitize_text
from seamline.llm.license_notices import NOTICES, UNKNOWN
from seamline.llm.ragged import Ragged
from seamline.llm.words import (
    LETTER,
    NUMBER,
    ascii_lower,
    classify_bytes,
    character_kinds,
    ngram_hashes,
    extract_byte_runs,
)

FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "length": pa.int64(),
            "family": pa.string(),
            "probability": pa.float64(),
            "template": pa.string(),
            "similarity": pa.float64(),
            "confirmed": pa.bool_(),
        }
    )
)

# Every fifth example is held out from training and used for calibration.
HOLD_OUT_EVERY = 5


@dataclasses.dataclass(frozen=True)
class LicenseModel:
    """Weights by class and known n-gram, with ``unknown`` as class 0, and each family's templates as n-gram sets."""

    classes: tuple[str, ...]
    known_grams: pd.Index
    weights: np.ndarray
    intercepts: np.ndarray
    templates: dict[str, dict[str, frozenset[int]]]
    character_kinds: np.ndarray

    def scores(self, ngrams: Ragged) -> np.ndarray:
        """Compute the per-class logits for each row of n-gram hashes."""
        features = _feature_indices(ngrams, self.known_grams)
        row_indices = features.owners
        sums = [
            np.bincount(row_indices, weights[features.values], len(features))
            for weights in self.weights
        ]
        return np.column_stack(sums) + self.intercepts

    def closest_template(
        self, family: str, ngrams: np.ndarray
    ) -> tuple[float, str | None]:
        """Return the highest fraction of a template's n-grams in ``ngrams``, and the longest template with that score."""
        ngram_set = set(ngrams.tolist())
        templates = self.templates.get(family, {})
        matches = [
            (len(ngram_set & template_ngrams) / len(template_ngrams), text)
            for text, template_ngrams in templates.items()
        ]
        return max(
            matches, key=lambda match: (match[0], len(match[1])), default=(0.0, None)
        )

    def explained(
        self, family: str, ngrams: np.ndarray, min_similarity: float
    ) -> np.ndarray:
        """Return the n-grams of the family's templates whose containment in ``ngrams`` is at least ``min_similarity``."""
        ngram_set = set(ngrams.tolist())
        templates = self.templates.get(family, {}).values()
        matched = [
            template_ngrams
            for template_ngrams in templates
            if len(ngram_set & template_ngrams) / len(template_ngrams) >= min_similarity
        ]
        return np.fromiter(frozenset().union(*matched), np.uint64)


def train_license_model(
    examples: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    max_examples: int = 20_000,
) -> LicenseModel:
    """Fit and calibrate the classifier on paragraphs of ``text`` and ``family``; a null family is ``unknown``.

    Larger inputs are sampled down to the ``max_examples`` distinct rows with the lowest hashes. ``notices`` provides
    the templates. Raises ``ValueError`` unless there are enough examples of ``unknown`` and of at least one family.
    """
    labelled = examples.select(
        sanitize_text().alias("text"),
        F.coalesce("family", F.lit(UNKNOWN)).alias("family"),
    )
    sample = bounded_sample(labelled, max_examples).collect()
    holdout_rows = sample[::HOLD_OUT_EVERY]
    train_rows = [row for index, row in enumerate(sample) if index % HOLD_OUT_EVERY]
    families = {row.family for row in train_rows}
    if not families > {UNKNOWN}:
        raise ValueError(
            f"Training needs examples of a licence family and of '{UNKNOWN}'"
        )

    classes = (UNKNOWN, *sorted(families - {UNKNOWN}))
    char_kinds = character_kinds()
    ngrams = _hash_text_ngrams([row.text for row in train_rows], char_kinds)
    hashes, counts = np.unique(ngrams.values, return_counts=True)
    vocabulary = pd.Index(hashes[counts > 1])
    training_data = [
        (
            float(classes.index(row.family)),
            SparseVector(len(vocabulary), indices, np.ones(len(indices))),
        )
        for row, indices in zip(train_rows, _feature_indices(ngrams, vocabulary))
    ]
    regression = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=80
    )
    fitted = regression.fit(
        examples.sparkSession.createDataFrame(
            training_data, ["label", "features"]
        ).coalesce(1)
    )

    templates = {
        family: {
            text: frozenset(row.tolist())
            for text, row in zip(texts, _hash_text_ngrams(texts, char_kinds))
            if len(row)
        }
        for family, texts in notices.items()
    }
    weights = np.ascontiguousarray(fitted.coefficientMatrix.toArray())
    model = LicenseModel(
        classes,
        vocabulary,
        weights,
        fitted.interceptVector.toArray(),
        templates,
        char_kinds,
    )
    labels = np.array(
        [
            classes.index(row.family) if row.family in classes else 0
            for row in holdout_rows
        ]
    )
    return _calibrate(
        model, _hash_text_ngrams([row.text for row in holdout_rows], char_kinds), labels
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    max_unknown: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Add ``findings``, the paragraphs of ``text`` that look like a notice, and ``licenses``, the confirmed families.

    A paragraph ends at a line break after a sentence or at an empty line, so line-wrapped notices are not split.
    If its ``unknown`` probability is below ``max_unknown``, it is reported with the most likely family. A finding is
    confirmed if the paragraph contains at least ``min_similarity`` of the unigrams and bigrams of one of that
    family's templates. A paragraph that names several licenses gets an additional finding for each other
    confirmed family. ``start`` (zero-based) and ``length`` are measured in code points.

    Every paragraph is classified regardless of text length, without a shuffle. Null and empty texts have no
    findings. All rows (including duplicates) and other columns are preserved; existing ``findings`` and
    ``licenses`` columns are overwritten.
    """

    def scan_batch(texts: Ragged) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        for text_index, finding in _iter_findings(
            texts, model, max_unknown, min_similarity
        ):
            findings[text_index].append(finding)
        return pa.array(findings, FINDINGS_TYPE)

    confirmed_families = F.filter("findings", lambda finding: finding["confirmed"])[
        "family"
    ]
    scanned = docs.withColumn(
        "findings",
        apply_in_chunks(sanitize_text(), scan_batch, from_arrow_type(FINDINGS_TYPE)),
    )
    return scanned.withColumn(
        "licenses", F.sort_array(F.array_distinct(confirmed_families))
    )


def _iter_findings(
    texts: Ragged, model: LicenseModel, max_unknown: float, min_similarity: float
) -> Iterator[tuple[int, dict]]:
    """Yield ``(text_index, finding)`` for each finding in the batch."""
    paragraphs = _split_paragraphs(texts)
    ngrams = _hash_ngrams(paragraphs, model.character_kinds)
    probabilities = _softmax(model.scores(ngrams))
    continuation_bytes = np.flatnonzero((texts.values & 0xC0) == 0x80)
    for paragraph_index in np.flatnonzero(probabilities[:, 0] < max_unknown):
        text_index = (
            np.searchsorted(
                texts.offsets, paragraphs.offsets[paragraph_index], side="right"
            )
            - 1
        )
        byte_offsets = np.array(
            [
                texts.offsets[text_index],
                *paragraphs.offsets[paragraph_index : paragraph_index + 2],
            ]
        )
        start, length = np.diff(
            byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
        )
        paragraph_ngrams = ngrams.values[
            ngrams.offsets[paragraph_index] : ngrams.offsets[paragraph_index + 1]
        ]
        for prediction in _classify_paragraph(
            paragraph_ngrams,
            probabilities[paragraph_index],
            model,
            max_unknown,
            min_similarity,
        ):
            yield text_index, {"start": start, "length": length, **prediction}


def _classify_paragraph(
    ngrams: np.ndarray,
    probabilities: np.ndarray,
    model: LicenseModel,
    max_unknown: float,
    min_similarity: float,
) -> Iterator[dict]:
    """Yield a prediction for the paragraph's most likely family, then for any other families it names.

    The n-grams of a confirmed template are removed and the rest are reclassified. A second license therefore needs
    its own n-grams: the Lesser General Public License is not also reported as the General Public License.
    """
    remaining, is_first = ngrams, True
    while probabilities[0] < max_unknown:
        best_class = 1 + np.argmax(probabilities[1:])
        family = model.classes[best_class]
        is_matched = np.isin(remaining, model.explained(family, ngrams, min_similarity))
        if not (is_first or is_matched.any()):
            return
        similarity, template = model.closest_template(family, ngrams)
        match = {
            "template": template,
            "similarity": similarity,
            "confirmed": similarity >= min_similarity,
        }
        yield {"family": family, "probability": probabilities[best_class], **match}
        remaining = remaining[~is_matched]
        is_first = False
        probabilities = _softmax(
            model.scores(Ragged(remaining, np.array([0, len(remaining)])))
        )[0]


def _split_paragraphs(texts: Ragged) -> Ragged:
    """Split all texts into paragraphs, keeping each paragraph's trailing line break."""
    data = texts.values
    newlines = np.flatnonzero(data == ord("\n"))
    text_starts = texts.offsets[
        np.searchsorted(texts.offsets, newlines, side="right") - 1
    ]
    prev_positions = np.maximum(
        newlines - 1 - (data[newlines - 1] == ord("\r")), text_starts
    )
    ends_paragraph = np.isin(data[prev_positions], list(b".!?\n"))
    return Ragged(data, np.union1d(texts.offsets, newlines[ends_paragraph] + 1))


def _hash_ngrams(paragraphs: Ragged, char_kinds: np.ndarray) -> Ragged:
    """Hash each paragraph's word unigrams and bigrams, ignoring punctuation and ASCII case."""
    byte_kinds = classify_bytes(paragraphs, char_kinds)
    word_hashes = extract_byte_runs(
        ascii_lower(paragraphs), (byte_kinds == LETTER) | (byte_kinds == NUMBER)
    ).hashes()
    count = len(paragraphs)
    interleaved = Ragged(
        np.arange(2 * count).reshape(2, count).T.ravel(), 2 * np.arange(count + 1)
    )
    return interleaved.expand(
        Ragged.concatenate([ngram_hashes(word_hashes, 1), ngram_hashes(word_hashes, 2)])
    )


def _hash_text_ngrams(texts: Sequence[str], char_kinds: np.ndarray) -> Ragged:
    return _hash_ngrams(Ragged.of_bytes([text.encode() for text in texts]), char_kinds)


def _feature_indices(ngrams: Ragged, vocabulary: pd.Index) -> Ragged:
    """Return the sorted, deduplicated vocabulary indices of each row's known n-grams."""
    indices = vocabulary.get_indexer(ngrams.values)
    positions = np.flatnonzero(indices >= 0)
    row_indices = Ragged(positions, np.searchsorted(positions, ngrams.offsets)).owners
    packed_keys = np.sort(row_indices << 32 | indices[positions])
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
    return Ragged(
        packed_keys & 0xFFFFFFFF,
        np.searchsorted(packed_keys, np.arange(len(ngrams) + 1) << 32),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _calibrate(model: LicenseModel, ngrams: Ragged, labels: np.ndarray) -> LicenseModel:
    """Apply the temperature and ``unknown`` bias that minimize log loss on the held-out examples.

    As in Platt scaling, the targets are smoothed with a pseudocount of one error, so that an error-free
    holdout set does not make the model overconfident.
    """
    logits = model.scores(ngrams)
    one_hot = np.eye(len(model.classes))
    smoothing = 1 / (len(labels) + 2)
    targets = one_hot[labels] * (1 - smoothing) + smoothing / len(model.classes)

    def log_loss(params: tuple[float, float]) -> float:
        temperature, bias = params
        return -(
            targets
            * np.log(_softmax(logits / temperature + bias * one_hot[0]) + 1e-300)
        ).sum()

    temperature, bias = min(
        product(np.geomspace(0.25, 4, 17), np.linspace(-3, 3, 13)), key=log_loss
    )
    intercepts = model.intercepts / temperature + bias * one_hot[0]
    return dataclasses.replace(
        model, weights=model.weights / temperature, intercepts=intercepts
    )
