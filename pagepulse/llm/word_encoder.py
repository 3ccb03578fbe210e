"""Batch encoding with the tokenizers library, each distinct piece of text once."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

MAX_CACHED = 600_000  # pieces of text whose ids are remembered
PARTS_PER_TEXT = 500  # parts encoded as one text, which is faster than one by one
os.environ.setdefault("RAYON_NUM_THREADS", "2")  # the library's threads; each Spark task has its own process


# Letters of one or two bytes that keep their number of characters in lower case and are never composed with others.
LETTERS = "".join(letter for letter in map(chr, range(0x41, 0x100)) if letter.isalpha() and letter not in "ªµº")
ONLY_LETTERS = re.compile(f"[{LETTERS}]+")
# Byte-level vocabularies write these bytes of them as other letters, and the rest as themselves.
BYTE_LETTERS = {"\x9f": "Ł", "\xa0": "ł", "\xad": "Ń"}


class LetterWords:
    """Encodes words of plain letters with the tokenizer's model alone.

    Most different words of a text are of this kind. Their lower case spelled
    in byte letters is all that the tokenizer's other steps make of them, and
    it is quicker to get for many words at once.
    """

    END = " ! "  # between words

    def __init__(self, tokenizer: Tokenizer):
        added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.fits = self._only_lower_case(tokenizer) and not any(map(ONLY_LETTERS.fullmatch, added))
        if self.fits:
            spec = json.loads(tokenizer.to_str())
            spec |= {"normalizer": None, "pre_tokenizer": None, "post_processor": None, "added_tokens": [], "truncation": None, "padding": None}
            self.model = Tokenizer.from_str(json.dumps(spec))
            self.model.pre_tokenizer = WhitespaceSplit()
            mark = self.model.encode(self.END, add_special_tokens=False).ids
            self.fits, self.mark = len(mark) == 1, mark[:1]

    @staticmethod
    def _spelled(text: str) -> str:
        text = text.lower()
        if not text.isascii():
            text = text.encode().decode("latin-1")
            for byte, letter in BYTE_LETTERS.items():
                text = text.replace(byte, letter)
        return text

    def _only_lower_case(self, tokenizer: Tokenizer) -> bool:
        if not tokenizer.normalizer or not tokenizer.pre_tokenizer:
            return False
        small = tokenizer.normalizer.normalize_str(LETTERS)
        return small == LETTERS.lower() and [w for w, _ in tokenizer.pre_tokenizer.pre_tokenize_str(small)] == [self._spelled(small)]

    def encode(self, words: list[str]) -> dict[str, bytes]:
        groups = [words[i : i + PARTS_PER_TEXT] for i in range(0, len(words), PARTS_PER_TEXT)]
        texts = [self._spelled(self.END.join([*group, ""])) for group in groups]
        return _ids_by_part(groups, self.model.encode_batch_fast(texts, add_special_tokens=False), self.mark[0])


def _ids_by_part(groups: list[list[str]], encodings: list, mark: int) -> dict[str, bytes]:
    """Ids of each part of some texts, in which the id ``mark`` follows every part."""
    found = {}
    for group, encoding in zip(groups, encodings):
        ids = np.array(encoding.ids, np.uint32)
        ends = np.flatnonzero(ids == mark) * 4
        data, start = ids.tobytes(), 0
        for part, end in zip(group, ends.tolist(), strict=True):
            found[part] = data[start:end]
            start = end + 4
    return found


class CachedEncoder:
    """Encodes texts cut into parts that the tokenizer treats independently.

    ``cut`` returns a text's parts in order; the ids of a text must be the ids
    of its parts, one after the other. If ``ends`` is given, these characters
    at the end of a part, after a letter or digit, are encoded apart as well;
    letters that the tokenizer turns into a letter and a mark do not count,
    because the mark joins the characters after it.
    Parts joined by ``between`` must encode like the parts alone, with the one
    id of ``between`` in between. Ids come as little-endian unsigned 32-bit
    integers.
    """

    def __init__(self, tokenizer: Tokenizer, cut: Callable[[str], list[str]], ends: str = "", between: str = ""):
        self.tokenizer = tokenizer
        self.cut = cut
        self.ends = ends
        self.between = between
        self.letters = LetterWords(tokenizer)
        self.known: dict[str, bytes] = {}
        self.closing: dict[str, bool] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        parts = [self.cut(text or "") for text in texts]
        if len(self.known) > MAX_CACHED:
            self.known = {}
        self._learn(set().union(*parts).difference(self.known))
        return [b"".join(map(self.known.__getitem__, some)) for some in parts]

    def _closes(self, letter: str) -> bool:
        """Whether a character is still a letter or digit at its end once the tokenizer has normalised it."""
        if letter not in self.closing:
            rules = self.tokenizer.normalizer
            self.closing[letter] = (rules.normalize_str(letter) if rules else letter)[-1:].isalnum()
        return self.closing[letter]

    def _learn(self, new: set[str]) -> None:
        stems = {part: part.rstrip(self.ends) for part in new if part[-1:] in self.ends} if self.ends else {}
        stems = {part: stem for part, stem in stems.items() if stem and self._closes(stem[-1])}
        tails = {part[len(stem) :] for part, stem in stems.items()}
        whole = list(new.difference(stems).union(stems.values(), tails).difference(self.known))
        if self.letters.fits and self.between:
            self.known |= self.letters.encode([part for part in whole if ONLY_LETTERS.fullmatch(part)])
            whole = [part for part in whole if part not in self.known]
        if self.between:
            joined = [part for part in whole if self.between.strip(" ") not in part]
            self._learn_joined(joined)
            whole = [part for part in whole if part not in self.known]
        for part, encoding in zip(whole, self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)):
            self.known[part] = array("I", encoding.ids).tobytes()
        for part, stem in stems.items():
            self.known[part] = self.known[stem] + self.known[part[len(stem) :]]

    def _learn_joined(self, parts: list[str]) -> None:
        (mark,) = self.tokenizer.encode(self.between, add_special_tokens=False).ids
        groups = [parts[i : i + PARTS_PER_TEXT] for i in range(0, len(parts), PARTS_PER_TEXT)]
        texts = [self.between.join([*group, ""]) for group in groups]
        self.known |= _ids_by_part(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), mark)


ASCII_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
PROBE = " One  two's\tthree,\n\n4 five. 6,7., end., "


OTHER_SPACE = re.compile(r"[\x1c-\x1f\x85\xa0  -     　]")


def _cut_words(text: str) -> list[str]:
    """Words between ASCII white space; str.split is faster, but also splits at other characters."""
    return ASCII_WORDS.findall(text) if OTHER_SPACE.search(text) else text.split()


@cache
def word_encoder(tokenizer_json: str) -> CachedEncoder:
    """Encodes word by word where the tokenizer drops white space, and whole texts elsewhere.

    Tasks in one worker process share an encoder and what it remembers.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    marks = tokenizer.encode(" \x00 ", add_special_tokens=False).ids
    by_word = CachedEncoder(tokenizer, _cut_words, ends=".,", between=" \x00 ")
    whole = array("I", tokenizer.encode(PROBE, add_special_tokens=False).ids).tobytes()
    return by_word if len(marks) == 1 and by_word.encode([PROBE]) == [whole] else CachedEncoder(tokenizer, lambda text: [text])
