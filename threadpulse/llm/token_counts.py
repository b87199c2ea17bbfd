"""Exact token counts, with a fast path for pre-tokens that encode to a single token.

A vocabulary entry does not always encode to itself, since earlier merges may split it differently.
Each entry is therefore encoded once before the job. Pre-tokens that match a verified single-token
entry count as one token. Only the rest are encoded, and per-document token ids are never built.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from threadpulse.llm.batches import add_columns, lengths_to_offsets
from threadpulse.llm.frames import text_or_empty
from threadpulse.llm.vocabulary import Vocabulary


def find_single_token_pre_tokens(vocabulary: Vocabulary) -> pa.Array:
    """Return the pre-tokens verified to encode to exactly one token."""
    candidates = vocabulary.spellings.filter(vocabulary.can_end_word)
    candidates = pa.concat_arrays([candidates, vocabulary.specials])
    return candidates.filter(np.diff(vocabulary.encode(candidates).offsets) == 1)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text, without a shuffle.

    Special tokens in the text count as one token each, and none are added. Null and empty texts
    have 0 tokens. Rows are counted independently, so duplicate rows get the same count. Other
    columns pass through.
    """
    single_tokens = find_single_token_pre_tokens(vocabulary)

    def count_batch_tokens(texts: pa.Array) -> list[np.ndarray]:
        pre_tokens, indices = vocabulary.pre_tokenize(texts)
        needs_merging = ~pc.is_in(pre_tokens, single_tokens).to_numpy(
            zero_copy_only=False
        )
        counts = np.ones(len(pre_tokens), np.int64)
        counts[needs_merging] = np.diff(
            vocabulary.encode(pre_tokens.filter(needs_merging)).offsets
        )
        return [np.diff(lengths_to_offsets(counts[indices.values])[indices.offsets])]

    return add_columns(docs, "n_tokens long", count_batch_tokens, text_or_empty())
