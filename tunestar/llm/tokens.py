"""Token ids of many texts with a vocabulary file of the tokenizers library.

A vocabulary cuts texts at blanks before it merges characters, so a word has the
same ids wherever it stands. Each distinct word is encoded once and looked up
afterwards; texts in which a blank meets other white space are encoded whole.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, islice

import numpy as np

#: Distinct words in each of the two generations that a worker remembers.
GENERATION_WORDS = 400_000
PUNCTUATION = ".,;:!?%&*#$)"
GROUP_CHARS = 1 << 20


def vocabulary(name: str, folder: str | None = None) -> str:
    """Content of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts word by word, with the ids that the library gives for the whole text.

    Words in use move on when a generation of them is full, and the others are forgotten with the
    next one; so frequent words stay, however many rare ones a corpus has. The names of special tokens
    give their ids, as the library has it, or are ordinary text with ``plain_names``.
    """

    def __init__(self, vocabulary_json: str, plain_names: bool = False):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary_json)
        self.tokenizer.encode_special_tokens = plain_names
        names = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: What every special name begins with; texts that hold it are encoded whole.
        self.sign = None if plain_names or not names else os.path.commonprefix(names)
        # In some vocabularies a blank belongs to the next word, in others it is dropped.
        self.blank = " " if self._library(["a b"]) != self._library(["a  b"]) else ""
        # Whether a token starts a word (with a blank) or ends one.
        mark = "\u0120" if self.blank else "</w>"
        tokens = self.tokenizer.get_vocab(with_added_tokens=True)
        self.edge = np.zeros(max(tokens.values()) + 1, dtype=bool)
        self.edge[[i for t, i in tokens.items() if (t.startswith(mark) if self.blank else t.endswith(mark))]] = True
        self.words: dict[str, bytes | None] = {}
        self.older: dict[str, bytes | None] = {}
        self.tails: dict[str, bytes] = {}

    def _library(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _plain(self, words: list[str]) -> Iterator[bytes]:
        """The ids of words of letters only, encoded many at once and cut where words start or end."""
        for at in range(0, len(words), 128):
            some = words[at : at + 128]
            ids = self._library([self.blank + " ".join(some)])[0]
            edges = np.flatnonzero(self.edge[np.frombuffer(ids, np.uint32)]) * 4
            edges = [*edges.tolist(), len(ids)] if self.blank else [0, *(edges + 4).tolist()]
            if len(edges) != len(some) + 1:
                yield from self._library([self.blank + w for w in some])
            else:
                yield from (ids[a:b] for a, b in zip(edges, edges[1:], strict=False))

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words; None for those that can't be encoded on their own."""
        plain = [w for w in words if w.isalpha()]
        words = words.difference(plain)
        if self.blank:
            odd = {w for w in words if not w or w[0].isspace() or w[-1].isspace()}
            self.words.update(dict.fromkeys(odd))
            words -= odd
        # Letters and the punctuation after them are never merged, so "word" also serves "word," and "word."
        stems = {w: s for w in words if (s := w.rstrip(PUNCTUATION)) != w and s and s[-1].isalpha()}
        self.words.update(zip(plain, self._plain(plain), strict=True))
        whole = (words - stems.keys()) | set(stems.values()).difference(self.words)
        plain = [w for w in whole if w.isalpha()]
        rest = list(whole.difference(plain))
        self.words.update(zip(plain, self._plain(plain), strict=True))
        self.words.update(zip(rest, self._library([self.blank + w for w in rest]), strict=True))
        for word, stem in stems.items():
            tail = word[len(stem) :]
            if tail not in self.tails:
                self.tails[tail] = self._library([tail])[0]
            self.words[word] = self.words[stem] + self.tails[tail]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text as 32-bit integers; null is an empty text."""
        rows = iter(texts)
        while group := list(_take(rows, GROUP_CHARS)):
            split = [text.split(" ") for text in group]
            if len(self.words) > GENERATION_WORDS:
                self.older, self.words = self.words, {}
            known = self.words
            new = set(chain.from_iterable(islice(w, 1, None) for w in split)).difference(known)
            again = {w: self.older[w] for w in new if w in self.older}
            known.update(again)
            self._learn(new.difference(again))
            firsts = self._library([w[0] for w in split])
            for text, own, first in zip(group, split, firsts, strict=True):
                try:
                    ids = first + b"".join(map(known.__getitem__, islice(own, 1, None)))
                    if (self.blank and len(own) > 1 and own[0][-1:].isspace()) or (self.sign is not None and self.sign in text):
                        raise TypeError
                except TypeError:  # a word that can't stand alone, or a special name
                    ids = self._library([text])[0]
                yield np.frombuffer(ids, dtype=np.uint32)


def _take(texts: Iterator[str | None], chars: int) -> Iterator[str]:
    """The next texts, up to about so many characters."""
    for text in texts:
        yield text or ""
        chars -= len(text or "")
        if chars <= 0:
            return


@cache
def encoder(vocabulary_json: str, plain_names: bool = False) -> WordEncoder:
    """The worker's encoder for a vocabulary."""
    return WordEncoder(vocabulary_json, plain_names)
