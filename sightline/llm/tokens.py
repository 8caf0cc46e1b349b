"""Token ids of whole Arrow columns, encoding each distinct word once.

Valid for tokenizers that never join text across ASCII white space, such as
vocabularies with word ends, where white space is dropped.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_FILE = "word_bpe_49k.json"
END_ID = 1
_REMEMBERED_WORDS = 900_000
#: Letters that normalising only lower-cases, then marks that splitting keeps together.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch


def _byte_letters() -> dict[int, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next free one from 256."""
    hidden = [*range(33), *range(127, 161), 173]
    return {byte: 256 + n for n, byte in enumerate(hidden)}


_LETTERS = _byte_letters()


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file's content; by default the word vocabulary in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts word by word and remembers the words' ids."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        # The short cut for plain words holds for vocabularies that lower-case and split as this one does.
        self.plain = all(self._whole_ids(w + ",.") == self._plain_ids(w) + self._whole_ids(",.") for w in ("Was", "Éßÿ", "ofthstre"))
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.cores: dict[str, list[int]] = {}
        self.tails: dict[str, list[int]] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _plain_ids(self, word: str) -> list[int]:
        word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_LETTERS)
        return [t.id for t in self.tokenizer.model.tokenize(word)]

    def _whole_ids(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _word_ids(self, word: str) -> list[int]:
        """Closing marks are tokens of their own, so a plain word is coded once for all its endings."""
        parts = self.plain and _PLAIN(word)
        if not parts:
            return self._whole_ids(word)
        core, tail = parts.groups()
        own = self.cores.get(core)
        if own is None:
            own = self.cores[core] = self._plain_ids(core)
        if not tail:
            return own
        if tail not in self.tails:
            self.tails[tail] = self._whole_ids(tail)
        return own + self.tails[tail]

    def _learn(self, words: list[str]) -> None:
        coded = [*map(self._word_ids, words)]
        self.cores = {}
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        start = len(self.known)
        self.known.update(zip(words, range(start, start + len(words))))
        used, ends = self.ends[-1], self.ends[-1] + np.cumsum(sizes)
        while len(self.ids) < ends[-1]:
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[used:ends[-1]] = [i for own in coded for i in own]
        self.ends = np.concatenate([self.ends, ends])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, each text closed by the end id, and the first id of each text (and the total)."""
        if texts.null_count:
            texts = texts.fill_null("")
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > _REMEMBERED_WORDS:
            self._forget()
        new = [w for w in distinct if w not in self.known]
        if new:
            self._learn(new)
        place = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        size = self.ends[place + 1] - self.ends[place]
        words = np.asarray(split.offsets.to_numpy(), np.int64)
        words = words - words[0]
        before = np.concatenate([[0], np.cumsum(size)])
        first = before[words] + np.arange(len(words))
        out = np.full(first[-1], END_ID, np.uint32)
        inner = np.ones(len(out), bool)
        inner[first[1:] - 1] = False
        out[inner] = self.ids[np.repeat(self.ends[place] - before[:-1], size) + np.arange(before[-1])]
        return out, first
