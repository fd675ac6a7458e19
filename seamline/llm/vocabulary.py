"""A BPE vocabulary, loaded from a tokenizers ``.json`` file into arrays that are sent to the executors."""

import json
import os
import re
from dataclasses import dataclass

import numpy as np
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer

from seamline.llm.merging import TOKEN_ID, Merges
from seamline.llm.ragged import Ragged
from seamline.llm.words import (
    SPACE,
    DictionaryEncodedWords,
    classify_bytes,
    character_kinds,
    extract_byte_runs,
    pretokenize_space_prefixed,
    pretokenize_spaceless,
)

# Configs of the pre-tokenizers implemented in ``words``, as serialized in tokenizer files.
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
SPACE_PREFIXED_PRETOKENIZER = {**_BYTE_LEVEL_CONFIG, "use_regex": True}
SPACELESS_PRETOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        {**_BYTE_LEVEL_CONFIG, "use_regex": False},
    ],
}

# Normalizer used with the spaceless pre-tokenizer; the space-prefixed one has no normalizer.
FOLDING_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables and settings for encoding and decoding text. Size depends only on the file (a few MB)."""

    merges: Merges
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    spellings: Ragged
    special_ids: dict[bytes, int]
    keeps_spaces: bool
    normalizer: Normalizer | None
    character_kinds: np.ndarray

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a local tokenizer file. Raise ``ValueError`` if its token ids cannot be reproduced exactly."""
        tokenizer = Tokenizer.from_file(path)
        config = json.loads(tokenizer.to_str())
        _validate_tokenizer_config(config, path)
        model = config["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        alphabet = _byte_alphabet()
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        char_to_byte = {ord(character): byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in vocab.items()
        }
        id_to_bytes.update((token_id, token) for token, token_id in special_ids.items())
        return cls(
            merges=Merges.of(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in model["merges"]
                ]
            ),
            byte_ids=np.array([vocab[character] for character in alphabet], TOKEN_ID),
            last_byte_ids=np.array(
                [vocab[character + suffix] for character in alphabet], TOKEN_ID
            ),
            spellings=Ragged.of_bytes(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 2)
                ]
            ),
            special_ids=special_ids,
            keeps_spaces=config["pre_tokenizer"] == SPACE_PREFIXED_PRETOKENIZER,
            normalizer=tokenizer.normalizer,
            character_kinds=character_kinds(),
        )

    def pretokenize(self, texts: Ragged) -> DictionaryEncodedWords:
        """Split texts into pre-tokens. Special tokens are indexed after all others; see ``with_specials``."""
        segments, piece_indices = self._around_specials(texts)
        if self.keeps_spaces:
            pretokens = pretokenize_space_prefixed(
                segments, classify_bytes(segments, self.character_kinds)
            )
        else:
            pretokens = self._normalized_pretokens(segments)
        special_indices = [
            [len(pretokens.spellings) + index] for index in range(len(self.special_ids))
        ]
        pieces = Ragged.concatenate(
            [
                Ragged.of_rows(special_indices, pretokens.texts.values.dtype),
                pretokens.texts,
            ]
        )
        return DictionaryEncodedWords(pretokens.spellings, piece_indices.expand(pieces))

    def merged(self, pretokens: Ragged) -> Ragged:
        """Apply BPE merges to the bytes of each pre-token and return its token ids."""
        symbols = self.byte_ids[pretokens.values]
        last_positions = pretokens.offsets[1:] - 1
        symbols[last_positions] = self.last_byte_ids[pretokens.values[last_positions]]
        return self.merges.apply(Ragged(symbols, pretokens.offsets))

    def with_specials(self, pretoken_ids: Ragged) -> Ragged:
        """Append one row per special token, so that every index from ``pretokenize`` maps to token ids."""
        special_rows = Ragged.of_rows(
            [[token_id] for token_id in self.special_ids.values()], TOKEN_ID
        )
        return Ragged.concatenate([pretoken_ids, special_rows])

    def spelled(self, ids: Ragged) -> Ragged:
        """Decode each row of token ids to bytes. Unknown ids map to the last ``spellings`` entry, which is empty."""
        return Ragged(
            np.minimum(ids.values, len(self.spellings) - 1), ids.offsets
        ).expand(self.spellings)

    def _around_specials(self, texts: Ragged) -> tuple[Ragged, Ragged]:
        """Split on special tokens. Return the segments and each text as indices (special tokens, then segments)."""
        special_indices = {token: index for index, token in enumerate(self.special_ids)}
        longest_first = b"|".join(
            map(re.escape, sorted(special_indices, key=len, reverse=True))
        )
        pattern = re.compile(b"(%s)" % (longest_first or b"(?!)"))
        segments, piece_indices = [], []
        for text in texts.to_bytes():
            piece_indices.append([])
            for piece in pattern.split(text):
                if piece in special_indices:
                    piece_indices[-1].append(special_indices[piece])
                else:
                    piece_indices[-1].append(len(special_indices) + len(segments))
                    segments.append(piece)
        return Ragged.of_bytes(segments), Ragged.of_rows(piece_indices, np.int64)

    def _normalized_pretokens(self, texts: Ragged) -> DictionaryEncodedWords:
        """Split on whitespace, which is dropped anyway, then normalize and pre-tokenize each distinct word once."""
        words = extract_byte_runs(
            texts, classify_bytes(texts, self.character_kinds) != SPACE
        )
        normalize = self.normalizer.normalize_str
        normalized = Ragged.of_bytes(
            [
                word.lower() if word.isascii() else normalize(word.decode()).encode()
                for word in words.spellings.to_bytes()
            ]
        )
        pretokens = pretokenize_spaceless(
            normalized, classify_bytes(normalized, self.character_kinds)
        )
        return DictionaryEncodedWords(
            pretokens.spellings, words.texts.expand(pretokens.texts)
        )


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    placeholders = map(chr, range(0x100, 0x200))
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else next(placeholders)
        )
        for byte in range(256)
    ]


def _validate_tokenizer_config(config: dict, path: str) -> None:
    model = config["model"]
    pretokenizer = config["pre_tokenizer"]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = {
        "model": model["type"] != "BPE"
        or any(model[option] for option in model_options),
        "pre-tokenizer": pretokenizer
        not in (SPACE_PREFIXED_PRETOKENIZER, SPACELESS_PRETOKENIZER),
        "normalizer": config["normalizer"]
        != (FOLDING_NORMALIZER if pretokenizer == SPACELESS_PRETOKENIZER else None),
        "added token": any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        ),
    }
    if any(unsupported.values()):
        raise ValueError(
            f"{path} has an unsupported {' and '.join(part for part in unsupported if unsupported[part])}"
        )
