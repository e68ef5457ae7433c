"""Whole texts to token ids with the tokenizers library, each distinct word encoded once.

For tokenizers that split at white space and drop it, a text's ids are the ids
of its words in a row. Texts are therefore cut into words, equal words are
found with an Arrow dictionary, and only words not met before in this worker
go through the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from recordlake.llm.shingles import text_blocks

BLOCK_BYTES = 2 << 20
# Distinct words remembered in a worker (about 200 bytes each) before it starts afresh.
WORDS_KEPT = 600_000
WORDS_AT_ONCE = 20_000

# A cut before one of these after an ASCII letter never parts what a word pattern or a special token spans.
_CLOSING = np.zeros(256, bool)
_CLOSING[list(b'.,;:!?)"')] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = True
_BLANK = np.zeros(256, bool)
_BLANK[list(b" \n")] = True


def default_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """The file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Encodes string arrays block by block with a tokenizer file that drops white space."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        encode = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        if encode("one, two\nthree") != encode("one") + encode(",") + encode("two") + encode("three"):
            raise ValueError("this tokenizer keeps white space, so texts can't be encoded word by word")
        self.folds_case = encode("Word ALL") == encode("word all")
        ends = [i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.ends_word[ends] = True
        self.forget()

    def forget(self) -> None:
        """Let go of all words met so far, which take the most memory."""
        self.known: dict[str, int] = {}
        self.start = np.zeros(1 << 16, np.int64)
        self.length = np.zeros(1 << 16, np.int64)
        self.pool = np.zeros(1 << 18, np.uint32)
        self.used = 0

    def _key(self, word: str) -> str:
        """What decides a word's ids: without the blank before it, and in one case where case doesn't matter."""
        word = word.strip(" \n")
        return word.lower() if self.folds_case and word.isascii() and word.isalpha() else word

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words in a row, ids per word)."""
        if all(map(str.isalpha, words)):
            # A run of letters is one unit to the tokenizer, and a unit's last token is marked as a word's end.
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(words):
                return ids, np.diff(ends, prepend=0)
        got = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(got.ids, np.uint32)
        return ids, np.bincount(np.array(got.word_ids, np.int64), minlength=len(words))

    def _learn(self, words: list[str]) -> None:
        letters, others = [w for w in words if w.isalpha()], [w for w in words if not w.isalpha()]
        for part in (x[at : at + WORDS_AT_ONCE] for x in (letters, others) for at in range(0, len(x), WORDS_AT_ONCE)):
            ids, counts = self._encode_words(part)
            n, m = len(self.known), len(self.known) + len(part)
            while m > len(self.start):
                self.start, self.length = (np.concatenate([x, np.zeros_like(x)]) for x in (self.start, self.length))
            while self.used + len(ids) > len(self.pool):
                self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
            self.start[n:m] = self.used + np.cumsum(counts) - counts
            self.length[n:m] = counts
            self.pool[self.used : self.used + len(ids)] = ids
            self.used += len(ids)
            self.known.update(zip(part, range(n, m)))

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yields (first row, end row, ids of these rows, row offsets into the ids); nulls have no ids."""
        for first, end, data, offsets in text_blocks(texts, BLOCK_BYTES):
            if not len(data):
                yield first, end, np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
                continue
            cut = _BLANK[data]
            cut[1:] |= _CLOSING[data[1:]] & _LETTER[data[:-1]]
            cut[offsets[offsets < len(data)]] = True
            at = np.flatnonzero(cut)
            ends = np.append(at, len(data)).astype(np.int64)
            words = pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(data)]).dictionary_encode()
            distinct = list(map(self._key, words.dictionary.to_pylist()))
            if len(self.known) > WORDS_KEPT:
                self.forget()
            self._learn([w for w in dict.fromkeys(distinct) if w not in self.known])
            entry = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
            length = self.length[entry]
            total = np.concatenate([[0], np.cumsum(length)])
            ids = self.pool[np.arange(total[-1]) + np.repeat(self.start[entry] - total[:-1], length)]
            yield first, end, ids, total[np.searchsorted(at, offsets)]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """This worker's tokenizer for ``path``; it keeps its words from task to task."""
    return WordTokenizer(path)
