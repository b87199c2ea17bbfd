"""BPE encoding with forced-boundary splitting, and decoding.

Two bytes that are not adjacent in any vocabulary token can never be merged, so a pre-token can be
split between them. The fragments are merged independently and their ids are concatenated. The
output matches the ``tokenizers`` library without added special tokens.

Token ids are stored as ``binary`` of little-endian unsigned 32-bit integers, the format training
data loaders read. Neither encoding nor decoding shuffles, and rows are processed independently, so
duplicate rows get the same result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.batches import (
    RaggedArray,
    add_columns,
    from_binary,
    take_rows,
    to_binary,
    to_lists,
)
from threadpulse.llm.frames import text_or_empty
from threadpulse.llm.vocabulary import Vocabulary


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> RaggedArray:
    """Encode a batch of texts to token ids. Each distinct pre-token is encoded only once."""
    distinct_pre_tokens, pre_token_indices = vocabulary.pre_tokenize(texts)
    ids, offsets = take_rows(
        vocabulary.encode(distinct_pre_tokens), pre_token_indices.values
    )
    return RaggedArray(ids, offsets[pre_token_indices.offsets])


def decode_ids(ids: RaggedArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode each row of token ids to text."""
    unknown_indices = np.flatnonzero(ids.values >= vocabulary.size)
    tokens = vocabulary.written.take(np.delete(ids.values, unknown_indices))
    tokens = to_lists(
        tokens, ids.offsets - np.searchsorted(unknown_indices, ids.offsets)
    )
    if not vocabulary.decodes_to_bytes:
        return pc.binary_join(tokens, b" ").cast(pa.string())
    texts = pc.binary_join(tokens, b"").to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text``, adding ``ids`` and ``n_tokens``. Special tokens map to their own ids.

    Null or empty text produces no ids, and long text is not truncated. Other columns pass through.
    """

    def encode_batch(texts: pa.Array) -> list:
        ids = encode_texts(texts, vocabulary)
        return [to_binary(ids), np.diff(ids.offsets)]

    return add_columns(docs, "ids binary, n_tokens long", encode_batch, text_or_empty())


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, including special tokens.

    If the vocabulary has no decoder, tokens are joined with spaces. Null ids decode to an empty
    string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batch(ids: pa.Array) -> list[pa.Array]:
        return [decode_ids(from_binary(ids, "<u4"), vocabulary)]

    return add_columns(
        df, "decoded string", decode_batch, F.coalesce("ids", F.lit(b""))
    )
