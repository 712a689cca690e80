"""Encode text word by word with a sentencepiece BPE model, each distinct word once.

In the model's view a text starts with a space and every space is the character ``▁``. If
no token has ``▁`` behind another character, merges never cross the start of a word, so a
text's tokens are those of its words, one after the other.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain

import sentencepiece

SPACE = "▁"
#: A word with the spaces before it, or the spaces at the end of a text.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Words are forgotten when they take more than about this many bytes.
MOST_KEPT = 1 << 24


def load_model(path: str) -> sentencepiece.SentencePieceProcessor:
    """The model of a file; one whose tokens could span two words is refused."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    across = re.compile(f"[^{SPACE}]{SPACE}")
    if any(across.search(model.id_to_piece(i)) for i in range(model.get_piece_size())):
        raise ValueError(f"{path} has tokens that span two words")
    return model


def words(text: str) -> list[str]:
    """The words of a text as the model sees them; together they are the whole text."""
    return WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []


def encode_words(model: sentencepiece.SentencePieceProcessor, some: list[str]) -> list[list[int]]:
    """Token ids of words that each start with a space, encoded alone."""
    # The model puts a space before every text, so each word follows a letter that is a token of its own.
    return [ids[1:] for ids in model.encode(["a" + word for word in some], num_threads=1)]


class WordTable(dict):
    """What is known of each word: ``value`` of its token ids, or an entry of ``known``."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor, value: Callable = list, known: dict | None = None):
        super().__init__(known or {})
        self.model, self.value, self.known, self.size = model, value, known or {}, 0

    def of_texts(self, texts: list[str]) -> list[list]:
        """The entries of each text's words, in order; new words are encoded together."""
        split = [words(text) for text in texts]
        if self.size > MOST_KEPT:
            self.clear()
            self.update(self.known)
            self.size = 0
        new = [word for word in set(chain.from_iterable(split)) if word not in self]
        self.update(zip(new, map(self.value, encode_words(self.model, new))))
        self.size += sum(map(len, new)) + 100 * len(new)
        return [list(map(self.__getitem__, found)) for found in split]
