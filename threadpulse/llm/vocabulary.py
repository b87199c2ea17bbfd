"""A byte-level BPE vocabulary with lookup tables for vectorised encoding of pre-tokens."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from threadpulse.llm.batches import (
    RaggedArray,
    from_binary,
    offsets_to_row_indices,
    find_run_offsets,
)
from threadpulse.llm.pre_tokens import PreTokenizer, marked_special, token_bytes

_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")


class Vocabulary:
    """Tokens and merge rules from a ``tokenizer.json``, with an optional end-of-word suffix.

    Relative paths are resolved against ``TOKENIZER_DIR``. The file is read once, on construction;
    tasks receive the lookup tables. Truncation, padding and post-processing are not applied.
    """

    def __init__(self, path: str):
        config = json.loads(
            Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()
        )
        model = config["model"]
        decoder = config["decoder"]
        if model["type"] != "BPE" or any(
            model.get(option) for option in _UNSUPPORTED_OPTIONS
        ):
            raise ValueError(f"{path} is not a plain BPE model")
        if decoder is not None and decoder["type"] != "ByteLevel":
            raise ValueError(f"the decoder of {path} is not supported")
        self.pre_tokenize = PreTokenizer(config)
        self.decodes_to_bytes = decoder is not None

        token_to_id = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.special_ids = np.array(list(special_tokens.values()), np.int32)
        self.specials = pa.array(
            map(marked_special, special_tokens.values()), pa.binary()
        )
        self.size = max([*token_to_id.values(), *special_tokens.values()]) + 1

        decoded_tokens = [b""] * self.size
        for token, token_id in token_to_id.items():
            decoded_tokens[token_id] = (
                token_bytes(token) if self.decodes_to_bytes else token.encode()
            )
        for token, token_id in special_tokens.items():
            decoded_tokens[token_id] = token.encode()
        self.written = pa.array(decoded_tokens, pa.binary())

        tokens = [token for token in token_to_id if token not in special_tokens]
        byte_sequences = [token_bytes(token.removesuffix(suffix)) for token in tokens]
        self.spellings = pa.array(byte_sequences, pa.binary())
        self.can_end_word = np.array([token.endswith(suffix) for token in tokens])
        self._read_alphabet(token_to_id, suffix)
        self._read_merges(token_to_id, model["merges"])

        # Mark the byte pairs that are adjacent in some token. No merge can span any other pair.
        data, offsets = from_binary(self.spellings)
        in_same_token = np.diff(offsets_to_row_indices(offsets)) == 0
        self.can_join = np.zeros((256, 256), bool)
        self.can_join[data[:-1][in_same_token], data[1:][in_same_token]] = True

    def _read_alphabet(self, token_to_id: dict[str, int], suffix: str) -> None:
        alphabet = sorted(
            (token for token in token_to_id if len(token) == 1), key=token_bytes
        )
        if len(alphabet) != 256 or any(
            char + suffix not in token_to_id for char in alphabet
        ):
            raise ValueError("the vocabulary lacks a token for some byte")
        self._byte_ids = np.array([token_to_id[char] for char in alphabet], np.int32)
        self._last_byte_ids = np.array(
            [token_to_id[char + suffix] for char in alphabet], np.int32
        )

    def _read_merges(self, token_to_id: dict[str, int], merges: list) -> None:
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        table = np.array(
            [(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in pairs],
            np.int64,
        )
        left, right, self._merged = table.reshape(-1, 3).T
        self._pairs = pd.Index(left * self.size + right)
        ranks = np.arange(len(left))
        producer_ranks = np.full(self.size, -1)
        np.maximum.at(producer_ranks, self._merged, ranks)
        if (np.maximum(producer_ranks[left], producer_ranks[right]) >= ranks).any():
            raise ValueError("a merge uses a token that a later merge makes")

    def fragments(self, pre_tokens: RaggedArray) -> np.ndarray:
        """Return fragment offsets, splitting pre-tokens between bytes that no merge can span."""
        data, offsets = pre_tokens
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.can_join[data[:-1], data[1:]]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, pre_tokens: pa.Array) -> RaggedArray:
        """Return the token IDs of each pre-token, encoding its fragments independently."""
        data, offsets = pre_token_bytes = from_binary(pre_tokens)
        symbols = self._byte_ids[data]
        symbols[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        symbols = self._merge(RaggedArray(symbols, self.fragments(pre_token_bytes)))

        special_idx = pc.index_in(pre_tokens, self.specials).fill_null(-1).to_numpy()
        symbols[np.repeat(special_idx >= 0, np.diff(offsets))] = -1
        symbols[offsets[:-1][special_idx >= 0]] = self.special_ids[
            special_idx[special_idx >= 0]
        ]
        starts = np.flatnonzero(symbols >= 0)
        return RaggedArray(
            symbols[starts].astype("<u4"), np.searchsorted(starts, offsets)
        )

    def _merge(self, fragments: RaggedArray) -> np.ndarray:
        """Apply BPE merges and return the ID of the token starting at each byte, or -1 if none.

        Each pass merges all occurrences of the highest-priority pair in every unfinished fragment.
        """
        no_merge_rank = len(self._pairs)
        result = fragments.values.copy()
        positions = np.arange(len(result))
        fragment_ids = offsets_to_row_indices(fragments.offsets)
        while len(positions):
            symbols = result[positions].astype(np.int64)
            offsets = find_run_offsets(fragment_ids)
            ranks = np.append(
                self._pairs.get_indexer(symbols[:-1] * self.size + symbols[1:]), -1
            )
            ranks[ranks < 0] = ranks[offsets[1:] - 1] = no_merge_rank
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks < no_merge_rank
            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            result[positions[pair_starts]] = self._merged[ranks[pair_starts]]
            result[positions[pair_starts + 1]] = -1
            is_active[pair_starts + 1] = False
            positions = positions[is_active]
            fragment_ids = fragment_ids[is_active]
        return result


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in "aaaa"), starting at the first."""
    indices = np.arange(len(pair_starts))
    run_offsets = find_run_offsets(pair_starts - indices)
    return pair_starts[
        (indices - np.repeat(run_offsets[:-1], np.diff(run_offsets))) % 2 == 0
    ]
