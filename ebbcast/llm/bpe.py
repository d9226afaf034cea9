"""Byte-pair encoding and decoding of whole corpora with a given vocabulary.

If two bytes are never adjacent in any vocabulary token, no merge can join them. Each pre-token is
split at all such boundaries, and the fragments are encoded independently and concatenated. Because
the fragments are short and independent, merging is vectorised across thousands of them at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbcast.llm.batches import Columns, map_slices
from ebbcast.llm.bpe_merges import REMOVED_TOKEN, MergeRules
from ebbcast.llm.bpe_ranks import spec_from_ranks
from ebbcast.llm.pretokenizer import BYTE_LEVEL_SPLIT, PreTokenizer, token_bytes

# Maximum number of encoded pre-tokens cached per task.
_CACHE_SIZE = 400_000
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "byte_fallback")
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


class BpeCodec:
    """A byte-level BPE tokenizer whose ids and decoded text match the ``tokenizers`` library.

    Added tokens in the input map to their ids. No special tokens are inserted, and there is no
    truncation or padding.
    """

    def __init__(self, spec: Mapping[str, Any]) -> None:
        _check_supported(spec)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeRules(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        )

        alphabet = sorted(
            (token for token in vocabulary if len(token) == 1), key=token_bytes
        )
        if len(alphabet) != 256:
            raise ValueError("The vocabulary must hold a token for every byte.")
        self._byte_id = np.array([vocabulary[token] for token in alphabet])
        self._last_byte_id = np.array(
            [vocabulary[token + word_suffix] for token in alphabet]
        )
        self._joinable = np.zeros((256, 256), bool)
        merged_tokens = (
            token_bytes((a + b).removesuffix(word_suffix)) for a, b in merges
        )
        for pair in {pair for token in merged_tokens for pair in pairwise(token)}:
            self._joinable[pair] = True

        self._pre_tokenizer = PreTokenizer(spec)
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # Without a decoder, ``tokenizers`` joins the raw token strings with spaces.
        to_bytes, self._separator = (
            (token_bytes, b"") if spec["decoder"] else (str.encode, b" ")
        )
        bytes_by_id = {
            token_id: to_bytes(token) for token, token_id in vocabulary.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._token_text = pa.array(
            [bytes_by_id.get(i) for i in range(max(bytes_by_id) + 1)]
        )

        # Pre-tokens that map directly to a single id, bypassing merges.
        self._whole: dict[str | int, int] = {
            token_id: token_id for token_id in self._added.values()
        }
        if model.get("ignore_merges"):
            for token in filter(None, vocabulary):
                self._whole[token_bytes(token).decode(errors="surrogateescape")] = (
                    vocabulary[token]
                )
        self._known: dict[str | int, bytes] = {}

    @classmethod
    def from_file(cls, path: str, pattern: str = BYTE_LEVEL_SPLIT) -> BpeCodec:
        """Load a ``tokenizer.json``, or a ``.tiktoken`` rank file with ``pattern`` as its split regex.

        The file is only needed on the driver.
        """
        content = Path(path).read_text(encoding="utf-8")
        is_tiktoken = Path(path).suffix == ".tiktoken"
        return cls(
            spec_from_ranks(content, pattern) if is_tiktoken else json.loads(content)
        )

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask marking the last byte and every byte that can never merge with the next."""
        return np.append(~self._joinable[data[:-1], data[1:]], True)

    def _encode_pieces(self, pretokens: Sequence[str]) -> list[bytes]:
        """Encode each non-empty pre-token into token ids, packed as int32 bytes."""
        encoded = list(map(str.encode, pretokens))
        data = np.frombuffer(b"".join(encoded), np.uint8)
        last_indices = np.cumsum(list(map(len, encoded))) - 1
        symbols = self._byte_id[data]
        splits = self.forced_cuts(data)
        symbols[last_indices], splits[last_indices] = (
            self._last_byte_id[data[last_indices]],
            True,
        )
        tokens = self._merges.apply(symbols, np.flatnonzero(splits) + 1)
        packed = tokens[tokens != REMOVED_TOKEN].astype(np.int32).tobytes()
        end_offsets = 4 * np.cumsum(tokens != REMOVED_TOKEN)[last_indices]
        return [
            packed[start:end] for start, end in pairwise([0, *end_offsets.tolist()])
        ]

    def _pieces(self, text: str) -> list[str | int]:
        """Split text into pre-tokens, replacing added tokens with their ids."""
        pretokens = []
        for i, part in enumerate(self._added_pattern.split(text)):
            pretokens += (
                [self._added[part]] if i % 2 else self._pre_tokenizer.split(part)
            )
        return pretokens

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text into token ids, treating null as empty."""
        if not 0 < len(self._known) <= len(self._whole) + _CACHE_SIZE:
            base_cache = {
                key: np.int32(token_id).tobytes()
                for key, token_id in self._whole.items()
            }
            self._known = {"": b"", **base_cache}
        pretokens = [self._pieces(text or "") for text in texts.to_pylist()]
        if cache_misses := list(set().union(*pretokens).difference(self._known)):
            self._known.update(zip(cache_misses, self._encode_pieces(cache_misses)))
        packed = [b"".join(map(self._known.__getitem__, row)) for row in pretokens]
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(REMOVED_TOKEN).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._token_text))
        tokens = self._token_text.take(pa.array(flat_ids, mask=is_unknown))
        valid_cumsum = np.append(
            0, np.cumsum(tokens.is_valid().to_numpy(zero_copy_only=False))
        )
        offsets = valid_cumsum[
            np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
        ]
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        joined = pc.binary_join(token_lists, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def _check_supported(spec: Mapping[str, Any]) -> None:
    model, added = spec["model"], spec["added_tokens"]
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
        if any(token[option] for token in added)
    ]
    if spec["normalizer"] and any(token["normalized"] for token in added):
        unsupported.append("normalized added tokens")
    if model.get("type") != "BPE":
        unsupported.append(f"the model {model.get('type')}")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {spec['decoder']['type']}")
    if unsupported:
        raise ValueError(
            f"This tokenizer needs what is not supported: {', '.join(unsupported)}."
        )


def _round_trip_batch(batch: pa.RecordBatch, codec: BpeCodec) -> Columns:
    ids = codec.encode(batch["text"])
    return {"ids": ids, "text": codec.decode(ids)}


def encode(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Encode (doc_id, text) rows into (doc_id, ids), without a shuffle.

    Text is never truncated, and null or empty text yields an empty id list. Rows map one to one, so
    null and duplicate doc_ids pass through, and empty input yields an empty result.
    """
    return map_slices(
        docs.select("doc_id", "text"),
        lambda batch: {"ids": codec.encode(batch["text"])},
        "doc_id bigint, ids array<int>",
    )


def decode(encoded: DataFrame, codec: BpeCodec) -> DataFrame:
    """Decode (doc_id, ids) rows into (doc_id, text). A null or empty list yields an empty string."""
    return map_slices(
        encoded.select("doc_id", "ids"),
        lambda batch: {"text": codec.decode(batch["ids"])},
        "doc_id bigint, text string",
        sized_by="ids",
    )


def round_trip(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Encode and decode in one Python worker, returning doc_id, ids and the decoded ``text``."""
    schema = "doc_id bigint, ids array<int>, text string"
    return map_slices(
        docs.select("doc_id", "text"), partial(_round_trip_batch, codec=codec), schema
    )


def with_digests(df: DataFrame) -> DataFrame:
    """Add n_tokens, ids_sha256 and decoded_sha256 to ``round_trip`` output, for comparing runs."""
    return df.withColumns(
        {
            "n_tokens": F.size("ids").cast("bigint"),
            "ids_sha256": F.sha2(
                F.array_join(F.col("ids").cast("array<string>"), " "), 256
            ),
            "decoded_sha256": F.sha2("text", 256),
        }
    )
