"""Subword tokenization with a pretrained byte-pair encoding (BPE) vocabulary."""

import base64
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from riskloom.llm.words import iter_blocks, lengths_to_bounds

_DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Each distinct word is encoded once per block, so larger blocks reduce repeated encoding.
_BLOCK_BYTES = 1 << 23


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Load BPE ranks from a `.tiktoken` file, defaulting to the multilingual vocabulary in `TOKENIZER_DIR`."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the path of a vocabulary, or set TOKENIZER_DIR")
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def get_eos_id(ranks: dict[bytes, int]) -> int:
    """Return the end-of-sequence (EOS) token id, one past the highest rank in the vocabulary."""
    return max(ranks.values()) + 1


def encode_texts(
    batches: Iterable[pa.RecordBatch], ranks: dict[bytes, int]
) -> Iterator[pa.RecordBatch]:
    """Yield `doc_id` and packed token `ids` ending in EOS. Words are ASCII-lowercased and space-prefixed first."""
    eos_id = get_eos_id(ranks)
    # With no special tokens, tiktoken's special-token search matches at every byte. Register one that no word contains.
    encoding = tiktoken.Encoding(
        "words", pat_str=" [^ ]+", mergeable_ranks=ranks, special_tokens={"\n": eos_id}
    )
    is_word_start = np.zeros(eos_id, bool)
    is_word_start[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = (
        True
    )
    for block in iter_blocks(batches, size=_BLOCK_BYTES):
        words = pc.ascii_split_whitespace(
            pc.ascii_lower(block["text"].cast(pa.string()))
        )
        dict_encoded = words.flatten().dictionary_encode()
        (distinct_words,) = pc.binary_join(
            pa.ListArray.from_arrays(
                [0, len(dict_encoded.dictionary)], dict_encoded.dictionary
            ),
            " ",
        )
        subword_ids = encoding.encode_to_numpy(
            f" {distinct_words.as_py()}", disallowed_special=()
        ).astype(np.min_scalar_type(eos_id))
        # Leading or trailing whitespace produces an empty word, which has no subwords.
        lengths = np.zeros(len(dict_encoded.dictionary), np.int32)
        is_word = pc.binary_length(dict_encoded.dictionary).to_numpy() > 0
        lengths[is_word] = np.diff(
            np.flatnonzero(is_word_start[subword_ids]), append=len(subword_ids)
        )
        ids_per_word = pa.LargeListArray.from_arrays(
            lengths_to_bounds(lengths), subword_ids
        ).take(dict_encoded.indices)
        bounds = ids_per_word.offsets.to_numpy()[
            lengths_to_bounds(words.value_lengths().to_numpy())
        ]
        ids, eos_bytes = (
            ids_per_word.values.to_numpy(),
            subword_ids.dtype.type(eos_id).tobytes(),
        )
        packed = [
            ids[start:stop].tobytes() + eos_bytes
            for start, stop in zip(bounds[:-1], bounds[1:])
        ]
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "ids": pa.array(packed, pa.binary())}
        )
