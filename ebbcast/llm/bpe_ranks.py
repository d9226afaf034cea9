"""Load BPE vocabularies from rank files, which hold a base64-encoded token and its id per line."""

from __future__ import annotations

import base64
from typing import Any

from ebbcast.llm.pretokenizer import bytes_to_token

_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": False,
    "use_regex": False,
}


def spec_from_ranks(content: str, pattern: str) -> dict[str, Any]:
    """Convert a rank file to a ``tokenizer.json`` spec that pre-tokenizes with ``pattern``.

    Rank files have no merge list, so any two tokens that concatenate to a third form a merge with
    that token's rank. A pre-token that is already in the vocabulary is encoded as a single token.
    """
    lines = filter(None, map(str.split, content.splitlines()))
    vocabulary = {
        bytes_to_token(base64.b64decode(token)): int(rank) for token, rank in lines
    }
    merges = [
        (token[:i], token[i:])
        for token in sorted(vocabulary, key=vocabulary.get)
        for i in range(1, len(token))
        if token[:i] in vocabulary and token[i:] in vocabulary
    ]
    split = {
        "type": "Split",
        "pattern": {"Regex": pattern},
        "behavior": "Removed",
        "invert": True,
    }
    return {
        "added_tokens": [],
        "normalizer": None,
        "pre_tokenizer": {"type": "Sequence", "pretokenizers": [split, _BYTE_LEVEL]},
        "model": {
            "type": "BPE",
            "vocab": vocabulary,
            "merges": merges,
            "ignore_merges": True,
        },
        "decoder": _BYTE_LEVEL,
    }
