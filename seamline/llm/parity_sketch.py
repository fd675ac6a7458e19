"""Parity sketches of shingle sets, with block keys that similar sets are guaranteed to share.

Each shingle flips one bit of a sketch. A shingle that two sets share flips the same bit in both, so the
Hamming distance of their sketches is at most the size of their symmetric difference. Similar sets differ in at
most ``d`` shingles, and so in at most ``d`` blocks of the sketch. This allows prefix filtering: under any ordering
that depends only on a block's content, their first ``d + 1`` blocks have at least one block in common.

A block is one byte, so unrelated sets would often collide on it. Its join key is therefore wider: the XOR of
the full hashes of its shingles. Blocks with rare shingles sort first, so that boilerplate such as a footer does
not turn all the documents that contain it into candidate pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from seamline.llm.frames import map_chunks, collect_most_frequent
from seamline.llm.ragged import Ragged, lengths_to_offsets
from seamline.llm.words import ascii_lower, mix_hashes, ngram_hashes, extract_byte_runs

# The low bits of a block key hold its size band.
BAND_BITS = 6

# One in this many shingles is sampled from each document, and the most frequent ones count as common.
# This determines the block order, so it affects performance but not which pairs match.
SHINGLES_PER_VOTE = 32
MAX_COMMON_SHINGLES = 2**19

SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "band": pa.int32(),
        "is_own_band": pa.bool_(),
        "bits": pa.binary(),
        "rare_keys": pa.list_(pa.int64()),
        "common_keys": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are similar if their sets of word shingles have a Jaccard index of ``percent`` or more.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle
    yields a single shingle of all its words. A text without words has no shingles and matches nothing.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 70 <= self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and blocks tell sets apart only from 70 to 100 percent"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )

    def allows(
        self, differences: int | np.ndarray, total_size: int | np.ndarray
    ) -> bool | np.ndarray:
        """Return whether two sets are similar, given the size of their symmetric difference and their summed sizes."""
        return differences * (100 + self.percent) <= total_size * (100 - self.percent)

    def most_differences(self, smaller_size: int) -> int:
        """Return the maximum size of a similar pair's symmetric difference."""
        return smaller_size * (100 - self.percent) // self.percent

    def bands(self, size: int) -> range:
        """Return the bands (bit lengths of set sizes) to search. A pair is matched in its smaller set's band."""
        min_match_size = -(-size * self.percent // 100)
        return range(min_match_size.bit_length(), size.bit_length() + 1)


def sketch_documents(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one ``SKETCH_SCHEMA`` row per document (``doc_id``, ``text``) and band in which it may have a match.

    ``digest`` identifies the shingle set. Prefix block keys go in ``rare_keys`` if the block has a rare shingle,
    and otherwise in ``common_keys``. Only common keys can occur in a large fraction of the documents.
    """
    common_counts = _find_common_shingles(texts, similarity)

    def sketch_chunk(chunk: Ragged, batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = _sort_and_deduplicate(_shingle_hashes(chunk, similarity.shingle_words))
        ids = batch["doc_id"].to_pylist()
        counts = Ragged(
            common_counts.reindex(sets.values, fill_value=0).to_numpy(), sets.offsets
        )
        rows = [
            row
            for doc in zip(sets, counts, ids)
            for row in _sketch_rows(*doc, similarity)
        ]
        return pa.record_batch(
            [[row[i] for row in rows] for i in range(len(SKETCH_SCHEMA))], SKETCH_SCHEMA
        )

    return map_chunks(texts, sketch_chunk, from_arrow_schema(SKETCH_SCHEMA))


def _find_common_shingles(texts: DataFrame, similarity: SimilarityConfig) -> pd.Series:
    """Return the sample counts of the common shingles, indexed by hash."""

    def sample_shingles(chunk: Ragged, batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes = _shingle_hashes(chunk, similarity.shingle_words).values
        rng = np.random.default_rng(
            batch["doc_id"].drop_null().to_numpy()[:1].view(np.uint64)
        )
        is_sampled = (
            rng.integers(SHINGLES_PER_VOTE, size=len(hashes), dtype=np.uint8) == 0
        )
        return pa.record_batch({"item": hashes[is_sampled].view(np.int64)})

    sampled = map_chunks(texts, sample_shingles, "item long").withColumn(
        "count", F.lit(1)
    )
    common = collect_most_frequent(sampled, MAX_COMMON_SHINGLES, at_least=3)
    return pd.Series(
        common["count"].to_numpy(), common["item"].to_numpy().view(np.uint64)
    )


def _shingle_hashes(texts: Ragged, shingle_words: int) -> Ragged:
    """Return each text's 64-bit shingle hashes, including duplicates. A short text is padded to one shingle."""
    is_whitespace = (texts.values == 0x20) | (
        (texts.values >= 0x09) & (texts.values <= 0x0D)
    )
    words = extract_byte_runs(ascii_lower(texts), ~is_whitespace).hashes()
    pad_lengths = np.where(
        words.lengths > 0, np.maximum(shingle_words - words.lengths, 0), 0
    )
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    return ngram_hashes(
        Ragged(padded, lengths_to_offsets(words.lengths + pad_lengths)), shingle_words
    )


def _sort_and_deduplicate(hashes: Ragged) -> Ragged:
    """Sort and deduplicate the values within each row."""
    values = hashes.values.copy()
    for start, end in pairwise(hashes.offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[hashes.offsets] = True
    return Ragged(values[is_first[:-1]], lengths_to_offsets(is_first)[hashes.offsets])


def _sketch_rows(
    hashes: np.ndarray, counts: np.ndarray, doc_id: int, similarity: SimilarityConfig
) -> Iterator[tuple]:
    """Yield one sketch row per band for a document's shingle hashes.

    A sketch has about twice as many blocks as the prefix of the band's largest set, which leaves room to prefer
    rare blocks. A few extra blocks help the smallest sets.
    """
    size = len(hashes)
    digest = xxh3_128_digest(hashes)
    for band in similarity.bands(size):
        max_size = 2**band - 1
        num_blocks = 8 * (2 + similarity.most_differences(max_size) // 4)
        block_ids = ((hashes >> 32) * num_blocks >> 32).view(np.int64)
        bits = np.zeros(num_blocks, np.uint8)
        keys = mix_hashes(np.arange(num_blocks, dtype=np.uint64))
        np.bitwise_xor.at(bits, block_ids, 1 << (hashes.astype(np.uint8) & 7))
        np.bitwise_xor.at(keys, block_ids, hashes)
        keys = (keys << BAND_BITS | band).view(np.int64)

        scores = _block_frequency_scores(block_ids, counts, num_blocks)
        prefix = np.lexsort((keys, scores))[
            : similarity.most_differences(min(size, max_size)) + 1
        ]
        rare_keys, common_keys = np.split(
            keys[prefix], [np.count_nonzero(scores[prefix] < 0)]
        )
        yield doc_id, size, digest, band, size <= max_size, bits.tobytes(), rare_keys, common_keys


def _block_frequency_scores(
    block_ids: np.ndarray, counts: np.ndarray, num_blocks: int
) -> np.ndarray:
    """Score each block so that rare blocks sort first and empty blocks last.

    The score is the negated number of rare shingles, or the minimum sample count if none is rare.
    """
    min_counts = np.full(num_blocks, np.iinfo(np.int64).max)
    np.minimum.at(min_counts, block_ids, counts)
    return min_counts - np.bincount(block_ids[counts == 0], minlength=num_blocks)
