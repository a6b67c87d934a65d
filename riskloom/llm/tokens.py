"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Encoding, Tokenizer

from riskloom.llm import arrays
from riskloom.llm.arrays import RaggedArray
from riskloom.llm.documents import DOC_ID, TEXT, valid_utf8_text, select_texts
from riskloom.llm.shared import BroadcastObject

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

BATCH_BYTES = 2**21
# Uncached words are batched into strings of about this many characters, as each tokenizer call has high overhead.
CHARS_PER_CALL = 2**12
# Each worker caches token ids for the first words it sees, which include the common ones, up to this size.
MAX_CACHE_BYTES = 2**25
# Maximum number of cached chunks. They are kept separate because concatenating them would double memory usage.
MAX_CACHE_PARTS = 256

EMPTY_TOKEN_IDS = RaggedArray(np.zeros(0, np.uint32), np.zeros(1, np.int64))

PIECE_SCHEMA = f"{DOC_ID} bigint, piece int, start bigint, length bigint, ids binary"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the tokenizer's path in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise RuntimeError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, name)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = MAX_SEQUENCE_TOKENS,
    eos_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each full document, append ``eos_id``, and split sequences over ``max_tokens`` into pieces of that size.

    Returns one row per piece: ``doc_id``, zero-based ``piece``, ``start`` within the document, ``length``, and ``ids``
    as unsigned 32-bit little-endian integers. Null or empty text yields one piece containing only ``eos_id``. See
    ``documents`` for other edge cases. The tokenizer's JSON file is read on the driver and broadcast to the executors.
    """
    broadcast_encoder = BroadcastObject(
        docs.sparkSession, CachingEncoder(Path(tokenizer_path).read_text("utf-8"))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.split_by_weight(
                arrays.byte_lengths(batch[TEXT]), BATCH_BYTES
            ):
                encoded = broadcast_encoder.value.encode(batch[TEXT][chunk])
                token_ids = np.insert(
                    encoded.values, encoded.offsets[1:], eos_id
                ).astype("<u4")
                piece_counts = encoded.lengths // max_tokens + 1
                piece_ids = arrays.ranges(np.zeros_like(piece_counts), piece_counts)
                lengths = np.minimum(
                    np.repeat(encoded.lengths + 1, piece_counts)
                    - piece_ids * max_tokens,
                    max_tokens,
                )
                yield pa.record_batch(
                    {
                        DOC_ID: np.repeat(
                            batch[DOC_ID][chunk].to_numpy(), piece_counts
                        ),
                        "piece": piece_ids.astype(np.int32),
                        "start": piece_ids * max_tokens,
                        "length": lengths,
                        "ids": RaggedArray(
                            token_ids, arrays.lengths_to_offsets(lengths)
                        ).to_binary(),
                    }
                )
                arrays.release_memory()

    return (
        select_texts(docs)
        .withColumn(TEXT, valid_utf8_text())
        .mapInArrow(tokenize_batches, PIECE_SCHEMA)
    )


class CachingEncoder:
    """Tokenizer wrapper that returns the same ids, caching them per word if words are encoded independently."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: list[pa.Array] = []
        self.ids: list[RaggedArray] = []
        self.room = MAX_CACHE_BYTES
        probe = "It's one  test, of\ttwo.\n\n Três... 3.5, (or) so. "
        self.by_word = (
            self._encode_words(pa.array([probe])).values.tolist()
            == self._encode(probe).ids
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        if self.by_word:
            return self._encode_words(texts)
        rows = [
            np.array(self._encode(text).ids, np.uint32) for text in texts.to_pylist()
        ]
        return RaggedArray(
            np.concatenate(rows),
            arrays.lengths_to_offsets(np.array([len(row) for row in rows])),
        )

    def _encode(self, text: str) -> Encoding:
        return self.tokenizer.encode(text, add_special_tokens=False)

    def _encode_words(self, texts: pa.Array) -> RaggedArray:
        """Encode word by word, splitting at spaces, newlines, and periods or commas that follow an ASCII letter."""
        text = RaggedArray.from_arrow(texts)
        data = text.values
        is_boundary = np.zeros(len(text.values) + 1, bool)
        is_boundary[:-1] = (data == ord(" ")) | (data == ord("\n"))
        is_boundary[1:-1] |= ((data[1:] == ord(".")) | (data[1:] == ord(","))) & (
            (data[:-1] | 32) - ord("a") < 26
        )
        is_boundary[text.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        words = pc.ascii_ltrim(
            RaggedArray(data, offsets).to_binary().view(pa.string()), " \n"
        ).dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices.to_numpy())
        return RaggedArray(
            encoded.values, encoded.offsets[np.searchsorted(offsets, text.offsets)]
        )

    def _look_up(self, words: pa.Array) -> RaggedArray:
        """Return token ids for the given distinct words, encoding any cache misses."""
        matches = pc.index_in(pa.chunked_array(self.words, pa.string()), words)
        chunk_offsets = arrays.lengths_to_offsets(
            np.array([len(chunk) for chunk in self.words], np.int64)
        )
        hit_masks = np.split(matches.is_valid().to_numpy(), chunk_offsets[1:])
        cached_ids = [
            token_ids.take(np.flatnonzero(mask))
            for token_ids, mask in zip(self.ids, hit_masks)
        ]
        hit_positions = matches.drop_null().to_numpy()
        indices = np.full(len(words), -1)
        indices[hit_positions] = np.arange(len(hit_positions))
        is_miss = indices < 0
        indices[is_miss] = np.arange(len(hit_positions), len(words))
        return RaggedArray.stacked(
            [*cached_ids, self._learn(words.filter(is_miss))]
        ).take(indices)

    def _learn(self, words: pa.Array) -> RaggedArray:
        """Encode uncached words and cache their token ids if capacity allows."""
        lengths = pc.utf8_length(words).to_numpy() + 1
        encoded_chunks = [EMPTY_TOKEN_IDS]
        for chunk in arrays.split_by_weight(lengths, CHARS_PER_CALL):
            encoding = self._encode(" ".join(words[chunk].to_pylist()))
            offsets = np.searchsorted(
                [start for start, _ in encoding.offsets],
                arrays.lengths_to_offsets(lengths[chunk]),
            )
            encoded_chunks.append(
                RaggedArray(np.array(encoding.ids, np.uint32), offsets)
            )
        token_ids = RaggedArray.stacked(encoded_chunks)
        size_bytes = words.nbytes + token_ids.values.nbytes + token_ids.offsets.nbytes
        if len(words) and size_bytes <= self.room and len(self.words) < MAX_CACHE_PARTS:
            self.words.append(words)
            self.ids.append(token_ids)
            self.room -= size_bytes
        return token_ids
