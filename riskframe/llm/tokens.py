"""Token ids of whole texts, with each distinct word tokenized once per worker."""

from __future__ import annotations

import functools
import os
import unicodedata
from array import array

from tokenizers import Tokenizer, normalizers, pre_tokenizers

END_ID = 2
#: Words remembered per worker process; the memory is emptied when it is full.
REMEMBERED_WORDS = 1_500_000


def default_vocabulary() -> str:
    """The word-end vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordIds(dict):
    """Word (UTF-8) to its ids (little-endian unsigned 32-bit).

    Works for lower-casing vocabularies that drop white space and never join
    tokens across it, so a text's ids are those of its words in a row.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.lower = normalizers.Lowercase()
        # The vocabulary spells bytes as characters: visible ones as themselves, the rest by further characters in order.
        letters = sorted(map(ord, pre_tokenizers.ByteLevel.alphabet()))
        further = iter(letters[sum(c < 256 for c in letters) :])
        self.spelling = {b: b if b in letters else next(further) for b in range(256)}
        apart = self._whole("the") + self._whole("end")
        if self._whole("The\n end") != apart or self._letters("the") + self._letters("end") != apart:
            raise ValueError(f"{path} doesn't tokenize word by word in lower case")

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, word: str) -> bytes:
        """Ids of a word of small letters, which the vocabulary doesn't split any further before merging."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.spelling)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(word)]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        low = word.lower()
        if low != word and b"<" not in word:
            ids = self[low]
        elif word[-1:] in b".," and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            text = word.decode()
            # A letter's small form may have marks that aren't letters, such as that of "İ".
            small = text if text.isascii() or text.islower() else self.lower.normalize_str(text)
            plain = small.isalpha() and unicodedata.is_normalized("NFC", text)
            ids = self._letters(small) if plain else self._whole(text)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; none for null."""
        if not text:
            return b""
        raw = text.encode()
        # In one case there are fewer distinct words; special tokens are written with "<" and keep theirs.
        return b"".join(map(self.__getitem__, (raw if b"<" in raw else raw.lower()).split()))


@functools.lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The vocabulary at ``path``, loaded once per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(path)
