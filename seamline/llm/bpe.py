"""Byte-pair encoding (BPE) and decoding, with a precompiled lexicon of a corpus's most frequent words."""

import posixpath
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from seamline.cluster import paths
from seamline.cluster.scratch import get_checkpoint_dir
from seamline.llm.frames import (
    apply_in_chunks,
    map_chunks,
    collect_most_frequent,
    sanitize_text,
)
from seamline.llm.merging import TOKEN_ID
from seamline.llm.ragged import Ragged
from seamline.llm.transducer import Transducer
from seamline.llm.vocabulary import Vocabulary

# Longer pre-tokens fall back to BPE merging, so the lexicon's size is bounded by its word count.
MAX_LEXICON_WORD_LENGTH = 64


@dataclass(frozen=True)
class Lexicon:
    """A transducer file distributed through ``SparkFiles`` to all executors, including replacements."""

    file_name: str

    def open(self) -> Transducer:
        return Transducer.mapped(SparkFiles.get(self.file_name))


def compile_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, most_words: int = 65_536
) -> Lexicon:
    """Compile a lexicon mapping up to ``most_words`` of the most frequent pre-tokens in ``text`` to token IDs.

    The lexicon lasts for the lifetime of the application. It speeds up encoding without changing any IDs, so it
    can be reused on other texts with the same vocabulary. Empty input produces a valid, empty lexicon.
    """

    def count_pretokens(chunk: Ragged, _: pa.RecordBatch) -> pa.RecordBatch:
        words, word_indices = vocabulary.pretokenize(chunk)
        counts = np.bincount(word_indices.values, minlength=len(words))[: len(words)]
        counts_batch = pa.record_batch(
            {"item": words.to_binary().cast(pa.binary()), "count": counts}
        )
        return counts_batch.filter(words.lengths <= MAX_LEXICON_WORD_LENGTH)

    counts_df = map_chunks(
        docs.select(sanitize_text().alias("text")),
        count_pretokens,
        "item binary, count long",
    )
    frequent_words = collect_most_frequent(counts_df, most_words, at_least=2)[
        "item"
    ].to_pylist()
    ids = vocabulary.merged(Ragged.of_bytes(frequent_words))
    transducer = Transducer.compile(
        {word: word_ids.tolist() for word, word_ids in zip(frequent_words, ids)}
    )

    spark = docs.sparkSession
    folder = paths.create_temp_folder(spark, get_checkpoint_dir(spark), "lexicon")
    lexicon = Lexicon(f"{posixpath.basename(folder)}.bin")
    paths.write_bytes(spark, f"{folder}/{lexicon.file_name}", transducer.to_bytes())
    spark.sparkContext.addFile(
        paths.qualify_path(spark, f"{folder}/{lexicon.file_name}")
    )
    return lexicon


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    lexicon: Lexicon | None = None,
    packed: bool = False,
) -> DataFrame:
    """Tokenize each ``text`` into ``ids``, matching the tokenizers library with no extra tokens added.

    Words are looked up in ``lexicon`` and fall back to exact BPE merging. ``ids`` is an integer array or, if
    ``packed``, a binary value of little-endian unsigned 32-bit integers. No shuffle is required.

    Special tokens in the text map to their own IDs. Null and empty texts produce no IDs, and there is no length
    limit. All rows, including duplicates, keep their other columns; an existing ``ids`` column is overwritten.
    """

    def encode_chunk(texts: Ragged) -> pa.Array:
        pretokens = vocabulary.pretokenize(texts)
        ids = pretokens.texts.expand(
            vocabulary.with_specials(
                _encode_words(pretokens.spellings, vocabulary, lexicon)
            )
        )
        return ids.to_binary().cast(pa.binary()) if packed else ids.to_list(pa.int32())

    return docs.withColumn(
        "ids",
        apply_in_chunks(
            sanitize_text(), encode_chunk, "binary" if packed else "array<int>"
        ),
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids``, in either the array or packed format from ``encode``, into a ``decoded`` text column.

    Special tokens are included, and null or unknown IDs are skipped. Invalid UTF-8, such as a truncated
    character, becomes U+FFFD. Null or empty ``ids`` decode to an empty string. Raises ``ValueError`` if the
    vocabulary drops whitespace, since the text cannot be restored.
    """
    if not vocabulary.keeps_spaces:
        raise ValueError(
            "This vocabulary drops white space, so its ids cannot be decoded"
        )

    def decode_chunk(ids: Ragged) -> pa.Array:
        return pa.array(
            [
                text.decode(errors="replace")
                for text in vocabulary.spelled(ids).to_bytes()
            ],
            pa.string(),
        )

    is_packed = isinstance(encoded_df.schema["ids"].dataType, BinaryType)
    ids = F.coalesce("ids", F.lit(b"")) if is_packed else F.array_compact("ids")
    return encoded_df.withColumn(
        "decoded", apply_in_chunks(ids, decode_chunk, "string", TOKEN_ID)
    )


def _encode_words(
    words: Ragged, vocabulary: Vocabulary, lexicon: Lexicon | None
) -> Ragged:
    if lexicon is None:
        return vocabulary.merged(words)
    in_lexicon, ids = lexicon.open().translate(words)
    missing_indices = np.flatnonzero(~in_lexicon)
    row_indices = np.arange(len(words))
    row_indices[missing_indices] = len(words) + np.arange(len(missing_indices))
    return Ragged.concatenate(
        [ids, vocabulary.merged(words.take(missing_indices))]
    ).take(row_indices)
