"""Exact token counts, for budgeting a corpus and finding documents that exceed the context window."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.llm.frames import apply_in_chunks, sanitize_text
from seamline.llm.ragged import Ragged
from seamline.llm.vocabulary import Vocabulary


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = 2048
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for each full ``text``.

    Each task stores a batch's distinct pre-tokens as ragged arrays, applies BPE merges to all of them in rank
    order, and counts the remaining symbols. Per-document token ids are never materialized, and there is no shuffle.

    Counts match the tokenizers library without added tokens; a special token string within a text counts as one
    token. Null and empty texts have 0 bytes and 0 tokens, and there is no maximum text length. All rows and other
    columns are preserved, including duplicates and nulls. Existing columns with the three output names are replaced.
    """

    def count_chunk_tokens(texts: Ragged) -> pa.Array:
        pretokens = vocabulary.pretokenize(texts)
        symbols = vocabulary.with_specials(vocabulary.merged(pretokens.spellings))
        return pa.array(pretokens.texts.total(symbols.lengths))

    text = sanitize_text()
    sizes = {
        "n_bytes": F.octet_length(text).cast("long"),
        "n_tokens": apply_in_chunks(text, count_chunk_tokens, "long"),
    }
    return docs.withColumns(sizes).withColumn("over_limit", F.col("n_tokens") > limit)
