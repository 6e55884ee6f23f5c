"""Token ids of Arrow text columns, for use inside tasks."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

#: How the byte-level vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Texts whose blanks don't split cleanly at single spaces.
ODD_BLANKS = r"[\t-\r\x{85}\p{Z}] [\t-\r\x{85}\p{Z}]|  | $"


def read_tokenizer(path: str | None = None) -> str:
    """The definition of a byte-level tokenizer; by default the one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _token_bytes(definition: str) -> dict[bytes, int]:
    """Bytes and id of every token; the definition writes unprintable bytes as letters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    tokens = json.loads(definition)["model"]["vocab"]
    return {bytes(byte[c] for c in token): i for token, i in tokens.items() if token != END_OF_TEXT}


class Encoder:
    """Encodes many texts at once; a word that occurs often is encoded once.

    A token never spans a space that follows other text, so a text's tokens
    are those of its words, each with the space before it.
    """

    def __init__(self, definition: str):
        vocabulary = _token_bytes(definition)
        self.definition = definition
        self.special = len(vocabulary)
        self.encoding = tiktoken.Encoding(
            "bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={END_OF_TEXT: self.special})
        self.token_bytes = np.zeros(len(vocabulary) + 1, np.int64)
        for token, rank in vocabulary.items():
            self.token_bytes[rank] = len(token)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [self._one(t) for t in texts]

    def _one(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # millions of blanks in a row
            slow = Tokenizer.from_str(self.definition)
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of every word with a space before it, end to end, and their bounds."""
        spaced = pc.binary_join_element_wise("", words, " ")
        lengths = pc.binary_length(spaced).to_numpy().astype(np.int64)
        tokens = self._one(spaced.buffers()[2].to_pybytes()[: lengths.sum()].decode())
        ends = np.cumsum(self.token_bytes[tokens])
        return tokens, np.concatenate([[0], np.searchsorted(ends, np.cumsum(lengths)) + 1]).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and each text's bounds; null is empty."""
        texts = pc.fill_null(texts, "")
        odd = pc.or_(pc.match_substring_regex(texts, ODD_BLANKS), pc.match_substring(texts, END_OF_TEXT))
        split = pc.split_pattern(pc.if_else(odd, "", texts), " ")
        counts = pc.list_value_length(split).to_numpy().astype(np.int64)
        firsts = np.cumsum(counts) - counts
        words = split.flatten().dictionary_encode()
        blank = pc.match_substring_regex(words.dictionary, r"^[\t-\r\x{85}\p{Z}]|^$").to_numpy(zero_copy_only=False)
        plain = np.flatnonzero(~blank)
        parts, bounds = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]

        def add(tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
            """Numbers under which the pieces of ``tokens`` that end at ``ends`` are kept."""
            known = sum(map(len, bounds)) - 1
            bounds.append(ends + sum(map(len, parts)))
            parts.append(tokens)
            return np.arange(known, known + len(ends))

        def add_all(each: list[np.ndarray]) -> np.ndarray:
            return add(np.concatenate([np.zeros(0, np.uint32), *each]), np.cumsum([len(x) for x in each], dtype=np.int64))

        piece = np.zeros(len(words.dictionary), np.int64)
        if len(plain):
            tokens, ends = self._words(words.dictionary.take(pa.array(plain)))
            piece[plain] = add(tokens, ends[1:])
        piece[blank] = add_all(self._whole([f" {w}" for w in words.dictionary.filter(pa.array(blank)).to_pylist()]))
        order = piece[words.indices.to_numpy()]
        # A text's first word has no space before it; an odd text is one piece in its place.
        starts = pc.if_else(odd, texts, pc.list_element(split, 0))
        order[firsts] = add_all(self._whole(starts.to_pylist()))
        tokens, ends = np.concatenate(parts), np.concatenate(bounds)
        lengths = np.diff(ends)[order]
        after = np.cumsum(lengths)
        at = np.repeat(ends[order] - (after - lengths), lengths) + np.arange(after[-1] if len(after) else 0)
        return tokens[at], np.concatenate([[0], after[firsts + counts - 1] if len(counts) else []]).astype(np.int64)
