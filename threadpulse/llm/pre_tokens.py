"""Pre-tokenisation as defined by a ``tokenizer.json``, processing each distinct chunk only once.

Texts are first split into chunks at boundaries that no pre-token spans. A chunk that is a single
Latin word takes a fast path. All others go through the file's own normaliser and pre-tokeniser, so
their Unicode tables are authoritative.
"""

from __future__ import annotations

import json
import re
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadpulse.llm.batches import (
    RaggedArray,
    from_binary,
    lengths_to_offsets,
    take_rows,
    to_binary,
)
from threadpulse.llm.hashing import is_space

# Byte-level vocabularies map these bytes to themselves, and all others to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)

# The two supported (normaliser, pre-tokeniser) configurations: verbatim text, and lower-case
# words with whitespace removed.
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_VERBATIM_CONFIG = (None, {**_BYTE_LEVEL_CONFIG, "use_regex": True})
_LOWER_CASE_WORDS_CONFIG = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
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
    },
)

# Matches a run of Latin-1 letters encoded as UTF-8.
_LATIN_WORD_PATTERN = r"(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+"

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def token_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def marked_special(number: int) -> bytes:
    """Return a special token's sentinel. UTF-8 never contains 0xFF, so no text collides with it."""
    return b"\xff%d" % number


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens: ``places`` holds each text's indices into ``distinct``."""

    distinct: pa.Array
    places: RaggedArray


class PreTokenizer:
    """Pre-tokeniser for a parsed ``tokenizer.json``. Unsupported configs raise a ValueError."""

    def __init__(self, config: dict):
        pipeline_config = (config["normalizer"], config["pre_tokenizer"])
        if pipeline_config not in (_VERBATIM_CONFIG, _LOWER_CASE_WORDS_CONFIG):
            raise ValueError("this normaliser and pre-tokeniser are not supported")
        for token in config["added_tokens"]:
            options = ("single_word", "lstrip", "rstrip", "normalized")
            if re.search(r"[\s.,]", token["content"]) or any(
                token[name] for name in options
            ):
                raise ValueError(
                    f"the added token {token['content']!r} is not supported"
                )
            if token["content"].isalpha():
                raise ValueError(
                    f"the added token {token['content']!r} could lie inside a word"
                )
        self._is_verbatim = pipeline_config == _VERBATIM_CONFIG
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._rules = json.dumps({**config, "added_tokens": [], "model": empty_model})

    def __call__(self, texts: pa.Array) -> PreTokens:
        data, offsets = from_binary(texts)
        chunk_offsets = _find_chunk_offsets(data, offsets)
        chunks = to_binary(RaggedArray(data, chunk_offsets)).dictionary_encode()

        prefix_pattern = " ?" if self._is_verbatim else r"[ \t\n\r]*"
        is_word = pc.match_substring_regex(
            chunks.dictionary, f"^{prefix_pattern}{_LATIN_WORD_PATTERN}$"
        )
        words = chunks.dictionary.filter(is_word)
        if not self._is_verbatim:
            words = pc.utf8_lower(pc.ascii_ltrim_whitespace(words.cast(pa.string())))
        other_chunks = chunks.dictionary.filter(pc.invert(is_word)).to_numpy(
            zero_copy_only=False
        )
        other_chunks = [
            self._cut(chunk.decode(errors="replace")) for chunk in other_chunks
        ]

        pre_tokens = pa.array(
            [pre_token for chunk in other_chunks for pre_token in chunk], pa.binary()
        )
        pre_tokens = pa.concat_arrays(
            [words.cast(pa.binary()), pre_tokens]
        ).dictionary_encode()
        n_pre_tokens = np.concatenate(
            [np.ones(len(words), int), np.fromiter(map(len, other_chunks), int)]
        )
        indices_by_chunk = RaggedArray(
            pre_tokens.indices.to_numpy(), lengths_to_offsets(n_pre_tokens)
        )
        is_word = is_word.to_numpy(zero_copy_only=False)
        chunk_to_row = (
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )
        indices, starts = take_rows(
            indices_by_chunk, chunk_to_row[chunks.indices.to_numpy()]
        )
        return PreTokens(
            pre_tokens.dictionary,
            RaggedArray(indices, starts[np.searchsorted(chunk_offsets, offsets)]),
        )

    @cached_property
    def _steps(self) -> tuple:
        """The functions that split on special tokens, normalise and pre-tokenise."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self._rules)
        longest_first = sorted(self._specials, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        return (
            special_pattern.split,
            normalize,
            tokenizer.pre_tokenizer.pre_tokenize_str,
        )

    def _cut(self, chunk: str) -> list[bytes]:
        split_special_tokens, normalize, pre_tokenize = self._steps
        pre_tokens = []
        for segment in split_special_tokens(chunk):
            if segment in self._specials:
                pre_tokens.append(marked_special(self._specials[segment]))
            else:
                pre_tokens += [
                    token_bytes(pre_token)
                    for pre_token, _ in pre_tokenize(normalize(segment))
                ]
        return pre_tokens


def _find_chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find chunk boundaries: before whitespace runs, and between a letter and a period or comma."""
    is_whitespace = is_space(data)
    may_end_whitespace = is_whitespace.copy()
    may_end_whitespace[1:] |= (data[1:] >= 0x80) & np.isin(
        data[:-1], _UNICODE_SPACE_BYTES, kind="sort"
    )
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (is_whitespace[1:] & ~may_end_whitespace[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
