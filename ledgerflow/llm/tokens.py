"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

# Pre-tokenization pattern that byte-level BPE applies before merging.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_LONG_RUN_LENGTH = 1000


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """Read a vocabulary file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class Encoder:
    """Produces the same token ids as ``tokenizers`` with ``add_special_tokens=False``.

    Plain byte-level BPE is delegated to ``tiktoken``, which returns the same ids five times as fast. Texts with a very
    long run of letters or whitespace fall back to ``tokenizers``, because ``tiktoken`` is quadratic in the run length.
    """

    def __init__(self, vocabulary: str):
        self._vocabulary = vocabulary
        self._fast = _as_tiktoken(json.loads(vocabulary))

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        if self._fast and not _has_long_run(text):
            return self._fast.encode_to_numpy(text, allowed_special="all").astype(
                ID_TYPE, copy=False
            )
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, ID_TYPE
        )


def _has_long_run(text: str) -> bool:
    window_ends = range(_LONG_RUN_LENGTH, len(text), _LONG_RUN_LENGTH)
    return any(
        len(text[end - _LONG_RUN_LENGTH : end].split(maxsplit=1)) < 2
        for end in window_ends
    )


def _is_plain_byte_level(spec: dict) -> bool:
    """Return whether ``spec`` applies only standard byte-level pre-tokenization and merges in token id order."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        spec["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or "merges" not in model
    ):
        return False
    options = [
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    options += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    merged_ids = [
        model["vocab"].get("".join(merge).replace(" ", ""), -1)
        for merge in model["merges"]
    ]
    return not any(options) and merged_ids == sorted(set(merged_ids))


def _as_tiktoken(spec: dict) -> tiktoken.Encoding | None:
    if not _is_plain_byte_level(spec):
        return None
    # Byte-level vocabularies store visible Latin-1 bytes as is and remap the rest to code points starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    to_latin_1 = dict(enumerate(remapped_bytes, start=0x100))
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {
        token.translate(to_latin_1).encode("latin-1"): rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in added_tokens
    }
    return tiktoken.Encoding(
        "vocabulary",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )
