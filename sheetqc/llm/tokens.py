"""Token ids of whole texts under a word-level BPE vocabulary, encoding each distinct word once.

The vocabulary drops white space and never joins two words, so the ids of a text are those of its
words in a row. A text column of millions of words holds far fewer distinct ones; only these are
encoded, and the ids are then laid out for every occurrence with numpy.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from sheetqc.llm.words import Words, hash_words, spans, text_buffers

CACHED_WORDS = 1_000_000
END = "</w>"
# Strings which the vocabulary's own normalizer or special tokens may treat in ways that the rank
# encoder does not: control and format characters, rare white space, dotted and final letters.
UNUSUAL = regex.compile(r"[\p{C}\p{Z}\u0130\u03A3]|<\|")


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable bytes stand for
    themselves, the others for the code points from 256."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordEncoder:
    """Ids of words under a ``tokenizers`` file of the word-end kind.

    Words go through ``tiktoken``, which merges by rank many times faster: a word end is one more
    byte, zero, that joins the last byte first. Unusual words go through ``tokenizers`` itself.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.plain = Tokenizer.from_str(definition)
        self.letters = byte_letters()
        vocabulary = spec["model"]["vocab"]
        special = {t["content"] for t in spec["added_tokens"]}
        order = sorted((self._priority(t), i, t) for t, i in vocabulary.items() if t not in special)
        self.ids = np.array([i for _, i, _ in order], np.uint32)
        ranks = {self._bytes(t): rank for rank, (_, _, t) in enumerate(order)}
        self.gap = ranks[b"\n"]
        self.ranked = tiktoken.Encoding("words", pat_str=r"[^\x00\n]+\x00|\n", mergeable_ranks=ranks, special_tokens={})

    def _bytes(self, token: str) -> bytes:
        ends = token.endswith(END) and token != END
        return bytes(self.letters[c] for c in (token[: -len(END)] if ends else token)) + b"\0" * ends

    def _priority(self, token: str) -> int:
        return 0 if token.endswith(END) and len(token) == len(END) + 1 else 1 if len(token) == 1 else 2

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in a row, and the bounds of each word's ids."""
        odd = np.array([bool(UNUSUAL.search(w)) for w in words], bool)
        text = unicodedata.normalize("NFC", "\n".join("" if o else w for w, o in zip(words, odd))).lower()
        ranks = np.array(self.ranked.encode_ordinary(self.pieces.sub("\\g<0>\0", text)), np.int64)
        gaps = np.flatnonzero(ranks == self.gap)
        ids = self.ids[np.delete(ranks, gaps)]
        bounds = np.concatenate([[0], gaps - np.arange(len(gaps)), [len(ids)]])
        if not odd.any():
            return ids, bounds
        parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        for i in np.flatnonzero(odd):
            parts[i] = np.array(self.plain.encode(words[i], add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


class TextEncoder:
    """Ids of text columns; keeps the ids of up to ``CACHED_WORDS`` distinct words."""

    def __init__(self, definition: str):
        self.encoder = WordEncoder(definition)
        self._forget()

    def _forget(self) -> None:
        self.known, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, words: Words, hashes: np.ndarray, where: np.ndarray) -> None:
        data = words.data.tobytes()
        new = [data[a:b].decode("utf-8", "replace") for a, b in zip(words.starts[where], words.ends[where])]
        ids, bounds = self.encoder.encode(new)
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known)
        self.starts = np.concatenate([self.starts, bounds[:-1] + len(self.ids)])[order]
        self.sizes = np.concatenate([self.sizes, np.diff(bounds)])[order]
        self.known, self.ids = known[order], np.concatenate([self.ids, ids])

    def encode(self, column):
        """Yields (first row, ids in a row, bounds of each row's ids) for runs of rows."""
        for row, _, data, offsets in text_buffers(column):
            words = hash_words(data, offsets)
            hashes, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            if len(self.known) + len(hashes) > CACHED_WORDS:
                self._forget()
            new = ~np.isin(hashes, self.known, assume_unique=True)
            if new.any():
                self._learn(words, hashes[new], first[new])
            at = np.searchsorted(self.known, hashes)[which]
            sizes = self.sizes[at]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            yield row, self.ids[spans(self.starts[at], sizes)], ends[words.bounds]
