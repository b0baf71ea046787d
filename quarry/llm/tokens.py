"""Token ids of whole texts, encoded piece by piece.

Words repeat far more often than texts do.  Both public tokenizer kinds used
here start a new word at a space that follows one non-space character and
precedes another, so a text may be cut there, each distinct piece encoded once
by a Python worker, and the ids joined.  The result equals encoding the text as
a whole.
"""

from __future__ import annotations

import functools
import os
from array import array
from itertools import chain, filterfalse, islice

import numpy as np

from quarry.llm.words import lower_ascii

#: About 150 bytes each.
_CACHE_PIECES = 1_100_000
#: Between pieces: white space where the tokenizer keeps it, else a number
#: character, which such a tokenizer takes as a word of its own.
_MARKS = "\x0b½"


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizers file; later tasks find its pieces still there."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceEncoder(path)


class PieceEncoder:
    """Encodes texts with a tokenizers file; ``dtype`` is the narrowest that holds its ids.

    The string of a special token inside a text becomes that token, as the
    tokenizers library has it by default; with ``plain_specials`` it is ordinary text.
    """

    def __init__(self, path: str, *, plain_specials: bool = False, cache_pieces: int = _CACHE_PIECES):
        from tokenizers import Tokenizer

        self._tok = Tokenizer.from_file(path)
        self._tok.encode_special_tokens = plain_specials
        added = self._tok.get_added_tokens_decoder().values()
        self._specials = [] if plain_specials else [t.content for t in added]
        self._start(self._tok.get_vocab_size(), cache_pieces)

        # Words that differ in case are one piece to a tokenizer that ignores it.
        self._folds = self._tok.encode("A Z").ids == self._tok.encode("a z").ids
        marks = {m: self._tok.encode(m, add_special_tokens=False).ids for m in _MARKS}
        self._mark, (self._mark_id,) = next((m, ids) for m, ids in marks.items() if len(ids) == 1)

    def _start(self, vocabulary: int, cache_pieces: int) -> None:
        self._code = "H" if vocabulary <= 1 << 16 else "I"
        self.dtype = np.dtype(self._code)
        self._cache_pieces = cache_pieces
        self._cache: dict[str, bytes] = {}

    def vocabulary(self) -> dict[str, int]:
        """Every token, special ones included, and its id."""
        return self._tok.get_vocab()

    def _piece_ids(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces that follow a space, several in one text with a mark between them."""
        out, size = [], self.dtype.itemsize
        groups = [pieces[i : i + 64] for i in range(0, len(pieces), 64)]
        joined = [" " + f"{self._mark} ".join(g) for g in groups]
        for group, text, found in zip(groups, joined, self._tok.encode_batch_fast(joined, add_special_tokens=False)):
            if text.count(self._mark) == len(group) - 1:
                ids = np.array(found.ids, self.dtype)
                marks = np.flatnonzero(ids == self._mark_id).tolist()
                octets = ids.tobytes()
                out += [octets[a * size : b * size] for a, b in zip([0, *(m + 1 for m in marks)], [*marks, len(ids)])]
            else:  # a piece holds the mark itself
                out += self._ids([" " + p for p in group])
        return out

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array(self._code, e.ids).tobytes() for e in self._tok.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str | None], end_id: int) -> list[np.ndarray]:
        """The ids of each text, ``end_id`` appended; a null text is an empty one."""
        given = [t or "" for t in texts]
        texts = [lower_ascii(t) for t in given] if self._folds else given
        cut = [t.split(" ") for t in texts]
        # A special token in a text is found as it is spelled, so such texts stay whole.
        whole = [i for i, t in enumerate(texts) if any(s in t for s in self._specials)]
        for i in whole:
            cut[i] = []
        new = set(filterfalse(self._cache.__contains__, chain.from_iterable(cut)))
        odd = {p for p in new if not p or p[0].isspace() or p[-1].isspace()}
        if odd:  # a space beside other white space is no cut: such texts stay whole
            cut = [[text] if odd.intersection(parts) else parts for text, parts in zip(texts, cut)]
            new -= odd
        for i in whole:
            cut[i] = [given[i]]
        new = list(new)
        heads = [parts.pop(0) for parts in cut]
        for i in range(0, len(new), 4096):
            part = new[i : i + 4096]
            self._cache.update(zip(part, self._piece_ids(part)))
        end = array(self._code, [end_id]).tobytes()
        of = self._cache.__getitem__
        out = [np.frombuffer(b"".join([head, *map(of, rest), end]), self.dtype) for head, rest in zip(self._ids(heads), cut)]
        if len(self._cache) > self._cache_pieces:  # common pieces came early
            self._cache = dict(islice(self._cache.items(), self._cache_pieces // 2))
        return out
