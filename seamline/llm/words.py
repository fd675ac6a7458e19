"""Split a batch of texts into words or pre-tokens using vectorized operations on their bytes."""

from typing import NamedTuple

import numpy as np
from tokenizers import Regex, normalizers
from xxhash import xxh3_64_intdigest

from seamline.llm.ragged import Ragged, lengths_to_offsets

OTHER, LETTER, NUMBER, SPACE = range(4)

# Contraction suffixes that stay attached to an apostrophe at the start of a pre-token.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Odd 64-bit constants with well-mixed bits.
_ROLL = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class DictionaryEncodedWords(NamedTuple):
    """A batch's distinct words, with each text stored as indices into them so that each word is processed once."""

    spellings: Ragged
    texts: Ragged

    def hashes(self) -> Ragged:
        """Return the 64-bit hashes of the words in each text."""
        hashes = np.fromiter(
            map(xxh3_64_intdigest, self.spellings.to_bytes()),
            np.uint64,
            len(self.spellings),
        )
        return Ragged(hashes[self.texts.values], self.texts.offsets)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit values so that high and low bits depend on each other."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    return hashes ^ (hashes >> np.uint64(29))


def ngram_hashes(word_hashes: Ragged, n: int) -> Ragged:
    """Hash each row's word n-grams in order. Rows with fewer than ``n`` words produce no hashes."""
    values = word_hashes.values
    offsets = word_hashes.offsets
    rolling_hashes = values.copy()
    within_row = np.ones(len(values), bool)
    for step in range(1, n):
        rolling_hashes *= _ROLL
        rolling_hashes[:-step] += values[step:]
        within_row[offsets[1:][word_hashes.lengths >= step] - step] = False
    return Ragged(
        mix_hashes(rolling_hashes[within_row]),
        lengths_to_offsets(np.maximum(word_hashes.lengths - n + 1, 0)),
    )


def ascii_lower(texts: Ragged) -> Ragged:
    """Lowercase the ASCII letters in each text."""
    data = texts.values
    return Ragged(
        data | ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5,
        texts.offsets,
    )


def extract_byte_runs(texts: Ragged, byte_mask: np.ndarray) -> DictionaryEncodedWords:
    """Extract the maximal runs of bytes selected by ``byte_mask``."""
    return _split_at_boundaries(
        texts, _changes(byte_mask) | _text_boundary_mask(texts), byte_mask
    )


def character_kinds() -> np.ndarray:
    """Classify every code point using the tokenizers library, whose Unicode version may differ from Python's."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    planes = np.arange(len(kinds), dtype="<u4").reshape(-1, 0x10000)
    for kind, pattern in ((LETTER, r"\P{L}+"), (NUMBER, r"\P{N}+"), (SPACE, r"\S+")):
        remove_other_kinds = normalizers.Replace(Regex(pattern), "").normalize_str
        for plane in planes:
            kinds[
                _code_points(
                    remove_other_kinds(plane.tobytes().decode("utf-32-le", "ignore"))
                )
            ] = kind
    return kinds


def classify_bytes(texts: Ragged, kind_by_code_point: np.ndarray) -> np.ndarray:
    """Label each byte with the kind of the character it belongs to."""
    kinds = np.frombuffer(
        bytearray(texts.values).translate(kind_by_code_point[:256].tobytes()), np.uint8
    )
    non_ascii_positions = np.flatnonzero(texts.values >= 0x80)
    non_ascii_bytes = texts.values[non_ascii_positions]
    code_points = _code_points(non_ascii_bytes.tobytes().decode())
    kinds[non_ascii_positions] = kind_by_code_point[code_points][
        np.cumsum(~_is_continuation_byte(non_ascii_bytes)) - 1
    ]
    return kinds


def pretokenize_space_prefixed(
    texts: Ragged, kinds: np.ndarray
) -> DictionaryEncodedWords:
    r"""Return the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.

    Matches are runs of one character kind, except that the last character of a whitespace run is split off when
    more text follows: a plain space prefixes the next run, and any other whitespace becomes its own pre-token.
    """
    data = texts.values
    text_boundaries = _text_boundary_mask(texts)
    split_mask = _changes(kinds) | text_boundaries
    last_whitespace = np.flatnonzero(
        (kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~text_boundaries[1:-1]
    )
    split_mask[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation := _is_continuation_byte(data[last_whitespace])).any():
        last_whitespace -= is_continuation
    split_mask[last_whitespace] = True
    _join_contractions(data, split_mask, text_boundaries)
    return _split_at_boundaries(texts, split_mask)


def pretokenize_spaceless(texts: Ragged, kinds: np.ndarray) -> DictionaryEncodedWords:
    r"""Return the matches of ``'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+``."""
    data = texts.values
    text_boundaries = _text_boundary_mask(texts)
    split_mask = _changes(kinds) | text_boundaries
    split_mask[:-1] |= (kinds == NUMBER) & ~_is_continuation_byte(data)
    _join_contractions(data, split_mask, text_boundaries)
    return _split_at_boundaries(texts, split_mask, kinds != SPACE)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) == 0x80


def _text_boundary_mask(texts: Ragged) -> np.ndarray:
    """Return a mask over byte offsets, including the end offset, marking where a text starts or ends."""
    boundaries = np.zeros(len(texts.values) + 1, bool)
    boundaries[texts.offsets] = True
    return boundaries


def _changes(kinds: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets, including the end offset, marking where adjacent bytes differ in kind."""
    changes = np.zeros(len(kinds) + 1, bool)
    changes[1:-1] = kinds[1:] != kinds[:-1]
    return changes


def _join_contractions(
    data: np.ndarray, split_mask: np.ndarray, text_boundaries: np.ndarray
) -> None:
    """Move the split after a leading apostrophe to the end of its contraction, updating ``split_mask`` in place."""
    apostrophes = np.flatnonzero((data == ord("'")) & split_mask[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[~text_boundaries[matches + step]]
            matches = matches[data[matches + step] == letter]
        split_mask[matches + 1] = False
        split_mask[matches + 1 + len(suffix)] = True


def _split_at_boundaries(
    texts: Ragged, split_mask: np.ndarray, byte_mask: np.ndarray | None = None
) -> DictionaryEncodedWords:
    """Split texts at ``split_mask``, keeping only the pieces selected by ``byte_mask`` if it is given."""
    split_offsets = np.flatnonzero(split_mask)
    pieces = Ragged(texts.values, split_offsets)
    starts = split_offsets[:-1]
    if byte_mask is not None:
        piece_mask = byte_mask[starts]
        pieces = Ragged(
            texts.values[byte_mask], lengths_to_offsets(pieces.lengths[piece_mask])
        )
        starts = starts[piece_mask]
    distinct_words, word_indices = pieces.distinct()
    return DictionaryEncodedWords(
        distinct_words, Ragged(word_indices, np.searchsorted(starts, texts.offsets))
    )
