"""Token ids of whole texts for a byte-pair vocabulary with word ends.

The vocabulary drops white space and never merges across it, so the ids of a
text are those of its words in turn. Each task therefore encodes a distinct
word once and keeps its ids as bytes; a text is then a join over its words.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# Words of these characters lower-case letter by letter and are already
# composed, so they need no normaliser: printable ASCII and Latin letters.
PLAIN = regex.compile(r"[!-~À-įı-ňŊ-ž]+")
# Ends a word part inside the merge table; plain words never hold it.
END = "\x00"
# Separators to str.split() that the vocabulary takes for ordinary characters.
ODD_SPACE = regex.compile("[\x1c-\x1f]")


def _byte_of() -> dict[str, int]:
    """The byte each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others follow from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordIds(dict):
    """Word -> its ids as little-endian unsigned 32-bit bytes, filled on demand.

    Plain words go through the vocabulary's merges as a rank table; all others
    through the tokenizer itself. At ``limit`` words the cache starts afresh.
    """

    def __init__(self, path: str, limit: int = 400_000):
        super().__init__()
        self.limit = limit
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte_of, special = _byte_of(), self.tokenizer.get_added_tokens_decoder()
        ends, inner = [], []
        for token, i in sorted(spec["model"]["vocab"].items(), key=lambda x: x[1]):
            if i in special:
                continue
            last = token.endswith("</w>") and token != "</w>"
            raw = bytes(byte_of[c] for c in (token[:-4] if last else token)) + END.encode() * last
            (ends if last and len(raw) == 2 else inner).append((raw, i))
        ranked = ends + inner  # joining the last byte with the word's end comes first
        self.id_of = np.array([i for _, i in ranked], "<u4")
        self.parts = regex.compile(next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if "pattern" in p))
        self.merges = tiktoken.Encoding("words", pat_str=f"[^{END}]+{END}", mergeable_ranks={raw: r for r, (raw, _) in enumerate(ranked)}, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if PLAIN.fullmatch(word) and "<|" not in word:
            parts = self.parts.findall(word.lower())
            ids = self.id_of[self.merges.encode_ordinary("".join(p + END for p in parts))].tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= self.limit:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit bytes."""
        if ODD_SPACE.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One cache for each Python worker."""
    return WordIds(path)
