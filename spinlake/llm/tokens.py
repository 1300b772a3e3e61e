"""Tokenize documents and split them into chunks of token ids.

A tokenizer that lowercases and encodes each word independently gives a word the same ids in any context. For such
tokenizers, each distinct word in a batch is encoded only once, which is many times faster. Others encode full texts.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from spinlake.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    rechunk_batches,
    chunks,
    concat_ranges,
)
from spinlake.llm.corpus import text_or_empty

TOKEN_ID_DTYPE = np.dtype("<u4")

# Bytes of text per word deduplication batch, and per smaller slice used to build the output chunks.
_VOCABULARY_BYTES = 48 << 20
_PIECES_BYTES = 1 << 20

# Lowercase Latin letters unchanged by normalisation, and words of them in any case with optional trailing punctuation.
_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN_WORD_PATTERN = f'^([A-ZÀ-ÖØ-Þ{_LETTERS}]+)([!"#$%&()*,.:;?]*)$'
_WORD_BATCH_SIZE = 4096

_PROBE_TEXT = (
    f'It\'s  two\nlines,\t1.5 (Words)?! . CamelCase#$%&* "ÜNÏ": 字 {_LETTERS};'
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result every ``max_length`` tokens.

    Returns ``doc_id``, the zero-based chunk index ``piece``, its ``start`` token offset, its ``length``, and the
    ``ids`` as little-endian uint32. Null or empty text yields only the end id, and duplicate rows each get their own
    chunks. ``tokenizer_path`` is a ``tokenizers`` file; it is broadcast, so it need not exist on the executors.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    return docs.select(col("doc_id").cast("long"), text_or_empty()).mapInArrow(
        partial(_tokenize_batches, definition, max_length, end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _tokenize_batches(
    definition: Broadcast,
    max_length: int,
    end_id: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = (
        _encode_by_words if _supports_word_encoding(tokenizer) else _encode_full_texts
    )
    for batch in rechunk_batches(batches, _VOCABULARY_BYTES):
        row_slices = list(chunks(batch["text"], _PIECES_BYTES))
        for rows, ids in zip(
            row_slices, encode(tokenizer, [batch["text"][rows] for rows in row_slices])
        ):
            ids_with_eos = np.insert(ids.values, ids.bounds[1:], end_id)
            doc_lengths = ids.sizes() + 1
            num_chunks = -(-doc_lengths // max_length)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), num_chunks)
            chunk_indices = concat_ranges(np.zeros_like(num_chunks), num_chunks)
            lengths = np.minimum(
                doc_lengths[doc_indices] - chunk_indices * max_length, max_length
            )
            offsets = pa.py_buffer(
                (sizes_to_bounds(lengths) * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * max_length,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.binary(),
                        len(lengths),
                        [None, offsets, pa.py_buffer(ids_with_eos)],
                    ),
                }
            )


def _supports_word_encoding(tokenizer: Tokenizer) -> bool:
    if not tokenizer.pre_tokenizer:
        return False
    probe = [
        pa.array(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
    ]
    return all(
        map(
            np.array_equal,
            *_encode_by_words(tokenizer, probe),
            *_encode_full_texts(tokenizer, probe),
        )
    )


def _to_ragged_array(ids: list[list[int]]) -> RaggedArray:
    return RaggedArray(
        np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE),
        sizes_to_bounds(np.fromiter(map(len, ids), np.int64)),
    )


def _encode_full_texts(
    tokenizer: Tokenizer, parts: list[pa.Array]
) -> Iterator[RaggedArray]:
    for texts in parts:
        yield _to_ragged_array(
            [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts.to_pylist(), add_special_tokens=False
                )
            ]
        )


def _encode_by_words(
    tokenizer: Tokenizer, parts: list[pa.Array]
) -> Iterator[RaggedArray]:
    def encode_words(words: pa.Array) -> RaggedArray:
        # Lowercase and split off trailing punctuation, so that "Word", "word," and "word" share one stem.
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words), _PLAIN_WORD_PATTERN, r"\1 \2"
        )
        stems = pc.if_else(
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN), normalized, words
        )
        return next(_encode_distinct_words([stems], partial(_encode_stems, tokenizer)))

    return _encode_distinct_words(parts, encode_words)


def _encode_distinct_words(
    parts: list[pa.Array], encode: Callable[[pa.Array], RaggedArray]
) -> Iterator[RaggedArray]:
    """Yield the token ids of each part's texts, calling ``encode`` once on the distinct words of all parts."""
    words = pa.chunked_array([pc.ascii_split_whitespace(texts) for texts in parts])
    word_bounds = [part.offsets.to_numpy() for part in words.chunks]
    words = pc.list_flatten(words).dictionary_encode()
    vocab_ids = encode(words.chunk(0).dictionary)
    tokens_per_word = vocab_ids.sizes()
    for part, bounds in zip(words.chunks, word_bounds, strict=True):
        vocab_indices = part.indices.to_numpy()
        sizes = tokens_per_word[vocab_indices]
        yield RaggedArray(
            vocab_ids.values[concat_ranges(vocab_ids.bounds[vocab_indices], sizes)],
            sizes_to_bounds(sizes)[bounds],
        )


def _encode_stems(tokenizer: Tokenizer, stems: pa.Array) -> RaggedArray:
    """Encode stems, skipping normalisation and pre-tokenization for those made only of lowercase Latin letters."""
    model = tokenizer.model
    translation_table = {
        ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
        for letter in _LETTERS
    }

    def encode_stem(stem: str) -> list[int]:
        if stem.strip(_LETTERS):
            return tokenizer.encode(stem, add_special_tokens=False).ids
        return [
            token.id
            for token in model.tokenize(
                stem if stem.isascii() else stem.translate(translation_table)
            )
        ]

    encoded_batches = [
        _to_ragged_array(
            list(
                map(
                    encode_stem,
                    stems[start : start + _WORD_BATCH_SIZE].to_numpy(
                        zero_copy_only=False
                    ),
                )
            )
        )
        for start in range(0, len(stems), _WORD_BATCH_SIZE)
    ]
    sizes = np.concatenate([batch.sizes() for batch in encoded_batches])
    return RaggedArray(
        np.concatenate([batch.values for batch in encoded_batches]),
        sizes_to_bounds(sizes),
    )
