"""Default settings shared by the corpus jobs and the pipeline."""

from __future__ import annotations

import os

from ebbcast.llm.bpe import BpeCodec
from ebbcast.llm.mixing import MixConfig

DEFAULT_MIX_CONFIG = MixConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)

TOXICITY_THRESHOLD = 0.3

URL_RULES = (
    {"host": "net", "path": "/", "verdict": "block"},
    {"host": "example.net", "path": "/en/", "verdict": "allow"},
    {"host": "example.com", "path": "/de/", "verdict": "block"},
    {"host": "org", "path": "/fr/", "verdict": "allow"},
)

TOKENIZER_FILE = "word_bpe_49k.json"


def load_tokenizer(path: str | None = None) -> BpeCodec:
    """Load the tokenizer from ``path``, defaulting to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    return BpeCodec.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
