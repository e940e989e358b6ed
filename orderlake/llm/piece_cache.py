"""A bounded memory of encoded text pieces, one per Python worker.

Natural text repeats its words, so a tokenizer needs to see each distinct
piece only about once per worker; everything else is a dictionary look-up.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable


class PieceCache:
    """Maps pieces to their encoded bytes, encoding unknown ones in bulk.

    At most ``max_entries`` pieces are kept.  A full cache stops growing, which
    keeps the frequent words that came first, and starts anew once the pieces
    it had to encode again outnumber it four to one, as they do when the kind
    of text changes.  Results never depend on what the cache holds.
    """

    def __init__(self, encode: Callable[[list], list[bytes]], max_entries: int = 500_000):
        self._encode = encode
        self._max = max_entries
        self._known: dict[Hashable, bytes] = {}
        self._overflow = 0

    def encode_many(self, texts: list[list]) -> list[bytes]:
        """The joined encoding of every list of pieces."""
        table = self._table(set().union(*texts))
        return [b"".join(map(table.__getitem__, pieces)) for pieces in texts]

    def encode_each(self, pieces: list) -> list[bytes]:
        """The encoding of every piece."""
        return list(map(self._table(set(pieces)).__getitem__, pieces))

    def _table(self, pieces: set) -> dict[Hashable, bytes]:
        """Encodings of these pieces, and maybe of others."""
        missing = list(pieces.difference(self._known))
        table = self._known
        if missing:
            fresh = dict(zip(missing, self._encode(missing)))
            if len(table) + len(fresh) <= self._max:
                table.update(fresh)
            else:
                self._overflow += len(fresh)
                if self._overflow > 4 * self._max:
                    self._known, self._overflow = {}, 0
                table = _Layered(table, fresh)
        return table


class _Layered(dict):
    """``fresh`` pieces first, then the long-lived table."""

    def __init__(self, base: dict[Hashable, bytes], fresh: dict[Hashable, bytes]):
        super().__init__(fresh)
        self._base = base

    def __missing__(self, piece: Hashable) -> bytes:
        return self._base[piece]
