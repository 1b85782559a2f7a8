"""Tokenizer files applied to whole texts, piece by piece.

Both supported tokenizer kinds encode the stretches between spaces
independently of each other, so a text can be cut before any run of spaces
without changing its ids.  That bounds the size of a single library call for
very long texts, and lets an encoder remember the ids of recurring pieces.
The tokenizers library also starts afresh at a mark after a letter, so a word
is remembered once for all marks that may follow it.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of remembered pieces and ids at which an encoder starts afresh.
REMEMBERED_BYTES = 64 << 20
#: Longer pieces hardly recur and are not remembered; in some scripts a whole text is one piece.
LONG_PIECE = 64
#: What a dictionary keeps for a remembered piece besides the piece and its ids.
_ENTRY_BYTES = 80
#: Characters handed to the tokenizer library in one call.
CALL_CHARS = 1 << 18
#: UTF-8 bytes of whole texts encoded together.
BATCH_BYTES = 4 << 20

_PIECE = re.compile(r" *[^ ]+(?: +\Z)?| +")
# Other letters may end in a combining sign once normalised, which would join the marks.
_WORD_END = re.compile(r"[ \n]|(?<=[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF])(?=[.,:;!?#$%&*()])")


def balanced(sized: Iterable[tuple[object, int]], limit: int) -> Iterator[list]:
    """Group items, in order, into lists whose sizes add up to about ``limit``."""
    group, total = [], 0
    for item, size in sized:
        if group and total + size > limit:
            yield group
            group, total = [], 0
        group.append(item)
        total += size
    if group:
        yield group


class Encoder:
    """Token ids of texts, as the library for the tokenizer file gives them.

    ``path`` ends in ``.model`` (sentencepiece) or ``.json`` (tokenizers).
    No begin, end or other special token is added.
    """

    def __init__(self, path: str):
        self.sentencepiece = path.endswith(".model")
        self._known: dict[str, bytes] = {}
        self._held = 0
        if self.sentencepiece:
            import sentencepiece

            self._model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.dtype = np.dtype("<u2" if self._model.vocab_size() <= 1 << 16 else "<u4")
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
            from tokenizers import Tokenizer

            self._model = Tokenizer.from_file(path)
            self.dtype = np.dtype("<u2" if self._model.get_vocab_size() <= 1 << 16 else "<u4")

    def _pack(self, ids: list[int]) -> bytes:
        """A few ids as little-endian numbers, without the cost of a numpy array."""
        return struct.pack(f"<{len(ids)}{self.dtype.char}", *ids)

    def pieces(self, text: str) -> list[str]:
        """``text`` cut at its safe boundaries, each piece in the form the library expects."""
        if not self.sentencepiece:
            return _WORD_END.split(text)
        text = text.replace("▁", " ")  # the library's own sign for a space
        if "  " not in text and text[:1] != " " and text[-1:] != " ":
            return text.split(" ")
        first, *rest = _PIECE.findall(text)
        # The library puts a space before whatever it is given.
        return [first, *[piece[1:] for piece in rest]]

    def byte_pieces(self) -> np.ndarray:
        """Per id of a sentencepiece vocabulary: whether it stands for a single byte."""
        return np.array([self._model.is_byte(i) for i in range(self._model.vocab_size())])

    def _learn(self, pieces: Iterable[str]) -> None:
        for group in balanced(((p, len(p) + 8) for p in pieces), CALL_CHARS):
            if self.sentencepiece:
                ids = self._model.encode(group, num_threads=1)
            else:
                ids = [e.ids for e in self._model.encode_batch_fast(group, add_special_tokens=False)]
            for piece, found in zip(group, ids, strict=True):
                self._known[piece] = self._pack(found)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, packed little-endian in ``self.dtype``; a null text has none."""
        cut = [self.pieces(t) if t else [] for t in texts]
        if self._held > REMEMBERED_BYTES:
            self._known.clear()
            self._held = 0
        new = set().union(*cut).difference(self._known)
        self._learn(new)
        known = self._known.__getitem__
        found = [b"".join(map(known, pieces)) for pieces in cut]
        for piece in new:
            if len(piece) > LONG_PIECE:
                del self._known[piece]
            else:
                self._held += sys.getsizeof(piece) + sys.getsizeof(known(piece)) + _ENTRY_BYTES
        return found

    def encode_column(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text of an Arrow column, encoded in batches of about equal bytes."""
        sizes = (len(t.as_buffer()) if t.is_valid else 0 for t in texts)
        for group in balanced(enumerate(sizes), BATCH_BYTES):
            part = texts.slice(group[0], len(group))
            yield from self.encode(part.to_pylist()) if self.sentencepiece else self._encode_words(part)

    def _encode_words(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, put together from those of the distinct words of all texts."""
        words = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        found = self.encode(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // self.dtype.itemsize
        starts, which = np.cumsum(sizes) - sizes, coded.indices.to_numpy()
        counts = sizes.take(which)
        ends = np.append(0, np.cumsum(counts))
        places = np.repeat(starts.take(which) - ends[:-1], counts)
        places += np.arange(ends[-1])
        ids = np.frombuffer(b"".join(found), self.dtype).take(places)
        cuts = ends[words.offsets.to_numpy()]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield ids[start:end].tobytes()


@functools.cache
def encoder(path: str) -> Encoder:
    """The encoder for a tokenizer file, kept with its remembered pieces between tasks of a worker."""
    return Encoder(path)
