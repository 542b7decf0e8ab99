"""A byte-level BPE tokenizer loaded from a public rank file. The file is only needed on the submitting machine."""

import base64
import itertools
import os
import re
from pathlib import Path

import tiktoken

# Pre-tokenization pattern that splits text before byte-level BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_DEFAULT_FILE = "byte_bpe_50k.tiktoken"
_MAX_RUN_CHARS = 2048
_RUN_PATTERN = re.compile(r"\S++|\s++")


def load_tokenizer(path: str | None = None) -> tiktoken.Encoding:
    """Load a ``.tiktoken`` file, defaulting to the 50k vocabulary in ``TOKENIZER_DIR``.

    The end-of-text token gets the next id after the highest rank.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, file.read_bytes().splitlines())
    }
    special_tokens = {"<|endoftext|>": max(ranks.values()) + 1}
    return tiktoken.Encoding(
        file.stem,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def encode_document(tokenizer: tiktoken.Encoding, text: str | None) -> list[int]:
    """Tokenize a document and append an end-of-text token. Null is treated as an empty string.

    Runs of thousands of whitespace or non-whitespace characters are encoded in chunks to avoid quadratic runtime
    or a regex stack overflow. The tokens still decode to the same text.
    """
    text = text or ""
    splits = [
        i
        for i in range(_MAX_RUN_CHARS, len(text), _MAX_RUN_CHARS)
        if _RUN_PATTERN.fullmatch(text, i - _MAX_RUN_CHARS, i)
    ]
    tokens = []
    for start, stop in itertools.pairwise([0, *splits, len(text)]):
        tokens += tokenizer.encode_ordinary(text[start:stop])
    tokens.append(tokenizer.eot_token)
    return tokens
