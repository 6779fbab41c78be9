"""Token ids of whole texts from remembered ids of their words.

The split patterns of byte-level BPE end a piece before every single space
between two words, so the ids of a text are those of its first word and of each
" word" after it, one after another.  They also end one between a letter or
digit and a comma or full stop, so "word," has the ids of "word" and of ",".  A
corpus repeats its words; each Python worker encodes a word once while it
remembers it.  Texts with wider white space next to a space, or with very long
words, are encoded as a whole.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa

ID_TYPES = {False: "array<int>", True: "binary"}
TAILS = (b",", b".")
LONG_WORD = 100
ENTRY_BYTES = 200  # a remembered word and its ids, as Python objects


class WordIds:
    """``encode_words``: packed ids (32-bit integers) of " word" for each word;
    ``encode_texts``: those of whole texts.  Remembers words in about ``most``
    bytes, and as many that were used before them."""

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]],
                 encode_texts: Callable[[list[str]], list[bytes]], most: int = 40 << 20):
        self.encode_words, self.encode_texts, self.most = encode_words, encode_texts, most
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        after = encode_texts(["a" + t.decode() for t in TAILS])
        alone, = encode_texts(["a"])
        self.tails = {t: ids[len(alone):] for t, ids in zip(TAILS, after, strict=True)}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Packed ids of each text (UTF-8)."""
        split = [t.split(b" ") for t in texts]
        if len(self.known) * ENTRY_BYTES > self.most:
            self.known, self.older = {}, self.known
        self._learn(set().union(*(islice(words, 1, None) for words in split)).difference(self.known))
        first = list({words[0] for words in split})
        first = dict(zip(first, self.encode_texts([w.decode() for w in first]), strict=True))
        out, find = [], self.known.__getitem__
        for text, words in zip(texts, split, strict=True):
            try:
                out.append(first[words[0]] + b"".join(map(find, islice(words, 1, None))))
            except KeyError:
                out += self.encode_texts([text.decode()])
        return out

    def _learn(self, new: set[bytes]) -> None:
        """Remember the words that have ids of their own: no white space at an
        end, which would belong together with the space, and not very long."""
        known, older = self.known, self.older
        for word in new & older.keys():
            known[word] = older[word]
        new = {w for w in new.difference(older) if 0 < len(w) <= LONG_WORD}
        tailed = [w for w in new if w[-1:] in self.tails and w[-2:-1].isalnum()]
        rest = new.difference(tailed)
        rest.update(w[:-1] for w in tailed if w[:-1] not in known)
        words = [w for w in b" ".join(rest).decode().split(" ") if w and not w[0].isspace() and not w[-1].isspace()]
        known.update(zip(" ".join(words).encode().split(b" "), self.encode_words(words), strict=True) if words else ())
        known.update((w, known[w[:-1]] + self.tails[w[-1:]]) for w in tailed if w[:-1] in known)


def id_column(packed: list[bytes], as_bytes: bool) -> pa.Array:
    """Packed 32-bit ids as they are, or as lists of integers."""
    if as_bytes:
        return pa.array(packed, pa.binary())
    ends = np.cumsum([0] + [len(p) // 4 for p in packed])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def packed_ids(ids: pa.Array) -> list[bytes]:
    """The ids of each row of such a column, packed."""
    if pa.types.is_binary(ids.type):
        return ids.to_pylist()
    values, ends = memoryview(ids.values.to_numpy()).cast("B"), (ids.offsets.to_numpy() * 4).tolist()
    return [bytes(values[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
