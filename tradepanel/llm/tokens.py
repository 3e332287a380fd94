"""Token ids of whole texts, by a tokenizer file, inside Spark tasks."""

from __future__ import annotations

import os
from functools import lru_cache
from struct import pack, unpack
from unicodedata import normalize

REMEMBERED = 400_000  # words whose ids a worker keeps
TOGETHER = 100  # new words encoded as one text


def _is_letters(word: str) -> bool:
    """Whether a tokenizer sees only letters, also after it has normalised the word."""
    return word.isascii() and word.isalpha() or normalize("NFC", word).lower().isalpha()


class TokenIds:
    """Encode texts, remembering the ids of frequent words.

    Tokenizers with a word pattern never join characters across a single
    space or line end (the space goes with the word behind it), nor a letter
    with a stop or comma behind it.  So a text is cut there and each part
    encoded once.  A text with any other white space is encoded whole.
    New words of letters alone go to the tokenizer many at a time, with a stop
    behind each, since every call has a cost of its own.
    Strings that look like special tokens are ordinary text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        self.stop = self._encode(["."])[0]

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [pack(f"<{len(x)}I", *x.ids) for x in found]

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of every word; those of letters alone are encoded together and parted at the stops."""
        plain = [word for word in words if _is_letters(word.removeprefix(" "))]
        found: dict[str, bytes] = {}
        groups = [plain[at : at + TOGETHER] for at in range(0, len(plain), TOGETHER)] if len(self.stop) == 4 else []
        (stop,) = unpack("<I", self.stop[:4])
        texts = [".".join(group) + "." for group in groups]
        for group, encoded in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids, start = encoded.ids, 0
            if ids.count(stop) != len(group):
                continue
            for word in group:
                end = ids.index(stop, start)
                found[word] = pack(f"<{end - start}I", *ids[start:end])
                start = end + 1
        others = [word for word in words if word not in found]
        return found | dict(zip(others, self._encode(others)))

    def _learn(self, parts: list[str]) -> dict[str, bytes]:
        """Ids of parts not remembered; a stop or comma behind a letter is encoded apart."""
        known = self.known
        stems = {part: part[:-1] if part[-1] in ".," and _is_letters(part[-2:-1]) else part for part in parts}
        new = [stem for stem in {*stems.values(), ".", ","} if stem not in known]
        found = self._encode_words(new)
        ids = lambda part: found[part] if part in found else known[part]
        found |= {part: ids(stem) + ids(part[-1]) for part, stem in stems.items() if stem != part}
        if len(known) < REMEMBERED:
            known.update(found)
        return found

    def __call__(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        words, gaps = text.split(), text.count(" ") + text.count("\n")
        only_single_gaps = len(words) == gaps + 1 and sum(map(len, words)) + gaps == len(text)
        if "\0" in text or not only_single_gaps:
            return self._encode([text])[0]
        parts = text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")
        ids = list(map(self.known.get, parts))
        if None in ids:
            found = self._learn([part for part, known in zip(parts, ids) if known is None])
            ids = [found[part] if known is None else known for part, known in zip(parts, ids)]
        return b"".join(ids)


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """One encoder per worker and tokenizer file, so its memory serves many batches."""
    return TokenIds(path)
