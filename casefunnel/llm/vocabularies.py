"""Tokenizer files, read once and shared with the tasks."""

from __future__ import annotations

import json
import os
from base64 import b64decode
from collections.abc import Callable

REMEMBERED = 1 << 19
#: Longer arguments, such as encoded files, hardly come again and would fill the memory.
LONGEST_REMEMBERED = 64


class Remembered(dict):
    """Results by short argument; starts afresh when full, so memory stays bounded."""

    def __init__(self, find: Callable):
        super().__init__()
        self.find = find

    def __missing__(self, key):
        if len(key) > LONGEST_REMEMBERED:
            return self.find(key)
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = value = self.find(key)
        return value


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def token_ranks(content: bytes) -> dict[bytes, int]:
    """Tokens and ranks from lines of base64 text and a number."""
    return {b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def byte_characters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable
    Latin-1 stands for itself, the other bytes follow from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


#: The end of a word, as one more symbol after the 256 bytes.
WORD_END = 256


def vocabulary_pieces(content: bytes, word_end: str = "</w>") -> list[tuple[int, ...]]:
    """The entries of a byte-level vocabulary as bytes; WORD_END closes those that may only end a word."""
    known = byte_characters()
    model = json.loads(content)
    special = {token["content"] for token in model["added_tokens"]}
    pieces = []
    for name in model["model"]["vocab"].keys() - special:
        stem = name.removesuffix(word_end)
        pieces.append((*(known[c] for c in stem), *[WORD_END] * (stem != name)))
    return sorted(filter(None, pieces))
