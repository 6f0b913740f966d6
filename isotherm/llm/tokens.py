"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from isotherm.llm import arrays
from isotherm.llm.frames import set_default_arrow_batch_size

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")
_TEXT_BATCH_BYTES = 1 << 19
_BYTES_PER_FLUSH = 32 << 20
_BYTES_PER_CALL = 1 << 10


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``max_length`` ids.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (packed little-endian uint32). Only a document's first piece can be shorter than
    ``max_length``. A null or empty text yields one piece containing only ``end_id``. Every row is
    encoded, including duplicates and rows with a null id. Other columns are ignored.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive.")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    split_pieces = partial(_cut, max_length, end_id)
    set_default_arrow_batch_size(docs.sparkSession)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, doc_ids = None, []
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            for row_slice in arrays.text_batch_slices(batch["text"], _TEXT_BATCH_BYTES):
                encoder.add(batch["text"][row_slice])
                doc_ids.append(pa.concat_arrays([batch["doc_id"][row_slice]]))
            if encoder.pending_bytes >= _BYTES_PER_FLUSH:
                yield from map(split_pieces, doc_ids, encoder.flush())
                doc_ids = []
        if doc_ids:
            yield from map(split_pieces, doc_ids, encoder.flush())
        arrays.release_memory()

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(
        encode_partition, _PIECES_SCHEMA
    )


def _cut(
    max_length: int,
    end_id: int,
    doc_ids: pa.Array,
    encoded: tuple[np.ndarray, np.ndarray],
) -> pa.RecordBatch:
    ids, offsets = encoded
    ids = np.insert(ids, offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // max_length)
    doc_idx = np.arange(len(doc_lengths)).repeat(piece_counts)
    piece_idx = arrays.concat_ranges(0, piece_counts)
    ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * max_length
    starts = np.maximum(ends - max_length, 0)
    packed_ids = arrays.binary_array(
        ids, arrays.lengths_to_offsets(ends - starts) * _TOKEN_ID_DTYPE.itemsize
    )
    columns = [doc_ids.take(doc_idx), piece_idx.astype(np.int32), starts, ends - starts]
    names = ["doc_id", "piece", "start", "length", "ids"]
    return pa.record_batch([*columns, packed_ids.cast(pa.binary())], names=names)


class _TextBatch(NamedTuple):
    words: pa.ListArray
    is_whole: pa.Array
    whole_ids: pa.Array


class Encoder:
    """Buffered tokenizer that encodes each distinct word only once per flush where possible.

    This gives identical ids for plain byte-level BPE, whose tokens never cross word boundaries.
    Other tokenizers, and texts that contain an added token, fall back to whole-text encoding.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._splits_at_words = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._pending: list[_TextBatch] = []
        self.pending_bytes = 0

    def add(self, texts: pa.Array) -> None:
        """Buffer a batch of non-null texts as dictionary-encoded words rather than raw text."""
        is_whole = self._needs_whole_text(texts)
        whole_ids = [
            self._ids(text).tobytes() for text in texts.filter(is_whole).to_pylist()
        ]
        words = _pre_tokenize(pc.if_else(is_whole, "", texts))
        self._pending.append(
            _TextBatch(words, is_whole, pa.array(whole_ids, pa.large_binary()))
        )
        self.pending_bytes += texts.nbytes

    def flush(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text offsets of each buffered batch."""
        batches, self._pending, self.pending_bytes = self._pending, [], 0
        # Append an empty word to guarantee that a dictionary exists.
        dictionaries = [*(batch.words.values.dictionary for batch in batches), [b""]]
        merged_words = pa.chunked_array(
            dictionaries, pa.large_binary()
        ).dictionary_encode()
        merged_words = merged_words.combine_chunks()
        arrays.release_memory()
        ids_by_word = self._encode_words(merged_words.dictionary)
        word_indices = merged_words.indices
        for words, is_whole, whole_ids in batches:
            ids, word_offsets = arrays.flat_bytes(
                ids_by_word.take(word_indices.take(words.values.indices))
            )
            ids = arrays.binary_array(ids, word_offsets[words.offsets.to_numpy()])
            ids, offsets = arrays.flat_bytes(
                pc.replace_with_mask(ids, is_whole, whole_ids)
            )
            yield ids.view(_TOKEN_ID_DTYPE), offsets // _TOKEN_ID_DTYPE.itemsize
            word_indices = word_indices[len(words.values.dictionary) :]

    def _needs_whole_text(self, texts: pa.Array) -> pa.Array:
        mask = pa.repeat(not self._splits_at_words, len(texts))
        for token in self._added_tokens:
            mask = pc.or_(mask, pc.match_substring_regex(texts, rf"\Q{token}\E"))
        return mask

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's packed token ids, recovering boundaries from token byte lengths."""
        # These words start at a boundary in any context, so they can be encoded as a single text.
        is_joinable = pc.match_substring_regex(words, r"^[ \n][!-~\xC3-\xE0\xE4-\xF4]")
        order = pc.array_sort_indices(is_joinable, order="descending")
        words = words.take(order)
        num_joinable = is_joinable.true_count
        data, offsets = arrays.flat_bytes(words)
        ids = [np.empty(0, _TOKEN_ID_DTYPE)]
        for start, stop in arrays.batch_ranges(
            offsets[: num_joinable + 1], _BYTES_PER_CALL
        ):
            ids.append(
                self._ids(data[offsets[start] : offsets[stop]].tobytes().decode())
            )
        for start, stop in arrays.batch_ranges(offsets[num_joinable:], _BYTES_PER_CALL):
            ids.append(
                self._ids(
                    words[num_joinable:][start:stop].cast(pa.large_string()).to_pylist()
                )
            )
        ids = np.concatenate(ids)
        id_offsets = np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return arrays.binary_array(ids, id_offsets * _TOKEN_ID_DTYPE.itemsize).take(
            np.argsort(order, kind="stable")
        )

    def _ids(self, text: str | list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, _TOKEN_ID_DTYPE)


def _pre_tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text where the byte-level regex always splits, regardless of wider context.

    Splits occur before a space or newline that precedes a visible character, and before a comma or
    period that follows a lowercase ASCII letter. The UTF-8 lead bytes C2 and E1 to E3 can start
    whitespace, so they don't count as visible; neither does the first byte of the next text.
    """
    data, offsets = arrays.flat_bytes(texts)
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_visible = (data > ord(" ")) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
    is_visible[offsets[offsets < len(data)]] = False
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_whitespace[:-1] & is_visible[1:]
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = arrays.binary_array(data, boundaries).dictionary_encode()
    return arrays.list_array(words, np.searchsorted(boundaries, offsets))
