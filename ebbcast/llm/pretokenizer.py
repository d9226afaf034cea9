"""Split text into pre-tokens for BPE encoding, as configured by a ``tokenizer.json``."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

import regex
from tokenizers import Tokenizer

# Byte-level vocabularies map printable Latin-1 bytes to themselves and all other bytes to code
# points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NON_PRINTABLE_BYTES = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + i): byte for i, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_BYTE_TO_CHAR = {byte: char for char, byte in _CHAR_TO_BYTE.items()}

# Split pattern used by the ByteLevel pre-tokenizer.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Latin letters, common punctuation and the euro sign are already in NFC, and have the same case and
# category in every Unicode version that Python or the tokenizers library may be built against.
_NON_LATIN = re.compile(r"[^\x00-\u024F\u2010-\u2027\u20AC]")
_IRREGULAR_WHITESPACE = re.compile(r"[\t-\r \x85\xA0](?:[\t-\r \x85\xA0]+|(?<! ))")


def token_bytes(token: str) -> bytes:
    """Decode a byte-level token to raw bytes."""
    return bytes(map(_CHAR_TO_BYTE.__getitem__, token))


def bytes_to_token(data: bytes) -> str:
    """Encode raw bytes as a byte-level token."""
    return "".join(map(_BYTE_TO_CHAR.__getitem__, data))


def _get_steps(
    component: Mapping[str, Any] | None, steps_key: str
) -> list[Mapping[str, Any]]:
    return [] if component is None else component.get(steps_key, [component])


def _latin_steps(spec: Mapping[str, Any]) -> list[Callable] | None:
    """Return the fast-path steps for pre-tokenizing Latin text, or None if any is unsupported."""
    steps: list[Callable] = []
    for normalizer in _get_steps(spec["normalizer"], "normalizers"):
        match normalizer:
            case {"type": "NFC"}:
                continue
            case {"type": "Lowercase"}:
                steps.append(str.lower)
            case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
                steps.append(partial(_IRREGULAR_WHITESPACE.sub, " "))
            case _:
                return None
    match _get_steps(spec["pre_tokenizer"], "pretokenizers"):
        case [{"add_prefix_space": False, "use_regex": True}]:
            return [*steps, regex.compile(BYTE_LEVEL_SPLIT).findall]
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return [*steps, regex.compile(pattern).findall]
    return None


class PreTokenizer:
    """Normalises and splits text exactly as the tokenizers library does.

    The library tracks offsets for every character, which makes it ten times slower than a regular
    expression. It is only used as a fallback for texts where the two could disagree.
    """

    def __init__(self, spec: Mapping[str, Any]) -> None:
        pre_tokenizers = _get_steps(spec["pre_tokenizer"], "pretokenizers")
        if not pre_tokenizers or pre_tokenizers[-1]["type"] != "ByteLevel":
            raise ValueError(
                "Only tokenizers that end on a ByteLevel pre-tokenizer are supported."
            )
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._library = Tokenizer.from_str(json.dumps({**spec, **empty_model}))
        self._latin_steps = _latin_steps(spec)

    def split(self, text: str) -> list[str]:
        """Split text into pre-tokens. The text must not contain added tokens."""
        if self._latin_steps and not _NON_LATIN.search(text):
            *normalizers, pre_tokenize = self._latin_steps
            for normalize in normalizers:
                text = normalize(text)
            return pre_tokenize(text)
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        pre_tokens = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [token_bytes(pre_token).decode() for pre_token, _ in pre_tokens]
