"""Token ids of public vocabularies, whose files lie in one folder on every machine."""

from __future__ import annotations

import base64
import functools
import os

import numpy as np

# The split pattern that belongs to the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
REMEMBERED_WORDS = 100_000


class ByteBpe:
    """A byte-level BPE vocabulary read from its rank file.

    A text that holds the end-of-text marker goes to the JSON form of the
    vocabulary, where there is one: that form reads the marker as a token of its own.
    """

    def __init__(self, folder: str, name: str):
        import tiktoken

        self.json = os.path.join(folder, f"{name}.json")
        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    @functools.cached_property
    def with_marker(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.json) if os.path.exists(self.json) else None

    def ids(self, text: str | None) -> np.ndarray:
        """Ids of the whole text as unsigned 32-bit numbers; NULL has none."""
        if not text:
            return np.empty(0, np.uint32)
        if END_OF_TEXT in text and self.with_marker:
            return np.array(self.with_marker.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return self.encoding.encode_to_numpy(text, disallowed_special=())


class WordPieces(dict):
    """16-bit ids of single words (UTF-8) under a sentence-piece vocabulary with byte fallback.

    Each word is encoded on first use and remembered until the table is full.
    """

    def __init__(self, folder: str, name: str):
        super().__init__()
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, f"{name}.model"))
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = np.array(self.model.encode(word.decode("utf-8", "replace")), dtype="<u2").tobytes()
        return ids


def tokenizer_folder(folder: str | None = None) -> str:
    """``folder``, or where the environment variable TOKENIZER_DIR points on this machine."""
    return folder or os.environ["TOKENIZER_DIR"]


@functools.lru_cache(maxsize=4)
def byte_bpe(folder: str | None, name: str) -> ByteBpe:
    """The vocabulary, loaded once per Python process."""
    return ByteBpe(tokenizer_folder(folder), name)


@functools.lru_cache(maxsize=1)
def word_pieces(folder: str | None, name: str) -> WordPieces:
    """The vocabulary with its word table, kept once per Python process."""
    return WordPieces(tokenizer_folder(folder), name)
