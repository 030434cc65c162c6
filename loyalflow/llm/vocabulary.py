"""Vocabulary files of byte-level and word-end tokenizers, read where a task runs."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from typing import Any

import tiktoken

#: How byte-level BPE cuts a text before merging; possessive, so that long runs need no backtracking.
BYTE_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|(?:\s(?=\s))++|\s"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names in this process."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> dict[str, Any]:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else the next from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a vocabulary file; its ids rank the merges."""
    content = read_vocabulary(path)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=BYTE_SPLIT, mergeable_ranks=ranks, special_tokens=special)
