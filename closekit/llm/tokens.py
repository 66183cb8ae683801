"""Token ids of whole texts.

Encoding is the costly part of every job on tokens, and most words of a corpus
repeat. Neither tokenizer family used here merges across the end of a word, so
texts are cut there, many at a time, each distinct word is looked up once, a new
one is encoded once per worker, and the ids are joined. They equal those of the whole text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import chain, islice
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Ids as they are stored and checksummed.
ID_TYPE = np.dtype("<u4")
#: Bytes of pieces and their ids that a worker remembers; it forgets those it has not met lately.
REMEMBERED = 80_000_000
#: What Python needs for a piece besides its characters and ids, in bytes. Longer pieces than LONGEST are not remembered.
OVERHEAD, LONGEST = 180, 200
#: Characters of text whose distinct words are looked up together.
CHUNK = 4_000_000
#: Marks the places where such a text is cut into words; a text that holds this character is encoded whole.
CUT = "\0"
#: The character that byte-level tokenizers write for each byte: itself if it is visible, else one beyond the bytes.
_VISIBLE = {char for char in ByteLevel.alphabet() if ord(char) < 256}
_BEYOND = iter(sorted(set(ByteLevel.alphabet()) - _VISIBLE))
BYTES = {byte: chr(byte) if chr(byte) in _VISIBLE else next(_BEYOND) for byte in range(256)}
# Spark keeps every core busy with a task of its own
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


class TextEncoder:
    """Encodes whole texts to the serialized ids that the tokenizer gives for them."""

    _LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
    #: ASCII marks but apostrophes, with which some endings are tokens.
    _MARKS = r"!-&(-/:-@\[-`{-~"
    #: Words of Latin letters, marks, a line break before a word, and else all up to the
    #: next white space. Python counts four control characters as white space that tokenizers don't.
    _PIECE = re.compile(
        r" ?[{L}]++(?=[ \n{M}]|\Z)|\n(?=[{L}])| ?[{M}]++(?=[ \n{L}]|\Z)|{S}*+[\S\x1c-\x1f]++|{S}++".replace("{L}", _LETTERS)
        .replace("{M}", _MARKS)
        .replace("{S}", r"[^\S\x1c-\x1f]")
    )
    _WORD = re.compile(f" ?[{_LETTERS}]+")
    #: The end of a word before a mark.
    _END = f"([{_LETTERS}])([{_MARKS}])"
    #: A blank within a run of white space, before which a text can't be cut.
    _RUN = r"{S} (?:{S}|\z)".replace("{S}", r"[\p{Z}\t-\r\x1c-\x1f\x{85}]")

    def __init__(self, definition: str, remembered: int | None = None):
        self._remembered = remembered or REMEMBERED
        parts = json.loads(definition)
        steps = (parts["normalizer"] or {}).get("normalizers", [])
        # normalizing here, a whole text at a time, is faster; blanks don't matter to such a tokenizer
        self._lowers = [step["type"] for step in steps] == ["NFC", "Replace", "Lowercase"]
        if self._lowers:
            parts["normalizer"] = None
        self._tokenizer = Tokenizer.from_str(json.dumps(parts))
        self._tokenizer.encode_special_tokens = True
        # a text that holds a special token is encoded whole, as the token counts as one there
        self._definition = definition
        self._whole = [CUT, *(token["content"] for token in parts.get("added_tokens") or [] if token["special"])]
        self._known: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}
        self._size = 0

    @cached_property
    def _plain(self) -> Tokenizer:
        """Encodes texts that can't be cut; few workers ever meet one."""
        return Tokenizer.from_str(self._definition)

    def _learn(self, words: list[str], others: list[str]) -> None:
        # a word of letters needs no splitting and no offsets, which take longer than the merges
        merge = self._tokenizer.model.tokenize
        written = "\n".join(words).encode().decode("latin-1").translate(BYTES).split(BYTES[ord("\n")]) if words else []
        for word, letters in zip(words, written, strict=True):
            self._known[word] = array("I", [token.id for token in merge(letters)]).tobytes()
        encodings = self._tokenizer.encode_batch_fast(others, add_special_tokens=False)
        for piece, encoding in zip(others, encodings, strict=True):
            self._known[piece] = array("I", encoding.ids).tobytes()

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, null counting as empty."""
        for column in self.encode_columns(texts):
            yield from (ids.as_py() for ids in column)

    def encode_columns(self, texts: Iterable[str | None]) -> Iterator[pa.LargeBinaryArray]:
        """The ids of each text in order, null counting as empty, as columns for about CHUNK characters each."""
        waiting: list[str] = []
        size = 0
        for text in texts:
            waiting.append(text or "")
            size += len(waiting[-1])
            if size > CHUNK:
                yield self._encode(waiting)
                waiting, size = [], 0
                # Arrow would keep what it took for these texts, several times their size, as long as the worker lives
                pa.default_memory_pool().release_unused()
        if waiting:
            yield self._encode(waiting)
            pa.default_memory_pool().release_unused()

    def _encode(self, texts: list[str]) -> pa.LargeBinaryArray:
        """Cut the texts into words, look each distinct one up once, and put the ids together again."""
        whole = {
            place: np.array(self._plain.encode(text, add_special_tokens=False).ids, ID_TYPE).tobytes()
            for place, text in enumerate(texts)
            if any(map(text.__contains__, self._whole))
        }
        if self._lowers:
            # character by character, so that a capital sigma never becomes a final one
            texts = [normalize("NFC", text).replace("\u03a3", "\u03c3").lower() for text in texts]
        column = pa.array(("" if place in whole else text for place, text in enumerate(texts)), pa.large_string())
        marked = pc.replace_substring(column, " ", CUT if self._lowers else f"{CUT} ")
        marked = pc.replace_substring_regex(marked, self._END, rf"\1{CUT}\2")
        if not self._lowers:
            marked = pc.if_else(pc.match_substring_regex(column, self._RUN), column, marked)
        words = pc.split_pattern(marked, CUT)
        distinct = words.flatten().dictionary_encode()
        ids = self._join(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids = pa.array(ids, pa.large_binary()).take(distinct.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), pa.scalar(b"", ids.type))
        if whole:
            joined = pa.array((whole.get(place, text_ids.as_py()) for place, text_ids in enumerate(joined)), ids.type)
        return joined

    def _join(self, words: list[str]) -> list[bytes]:
        """The ids of each word, with the marks and line breaks that it may hold."""
        if self._size > self._remembered // 2:
            self._before, self._known, self._size = self._known, {}, 0
        known, before, count = self._known, self._before, len(self._known)
        ids = list(map(known.get, words))
        missing = [place for place, found in enumerate(ids) if found is None]
        letters: list[str] = []
        cut: dict[int, list[str]] = {}
        for place in missing:
            word = words[place]
            if word in before:
                known[word] = before[word]
            elif self._WORD.fullmatch(word):
                letters.append(word)
            else:
                cut[place] = self._PIECE.findall(word)
        pieces = set(chain.from_iterable(cut.values())).difference(known, letters)
        again = {piece: before[piece] for piece in pieces if piece in before}
        known.update(again)
        pieces.difference_update(again)
        of_letters = set(filter(self._WORD.fullmatch, pieces))
        self._learn([*letters, *of_letters], list(pieces - of_letters))
        for place in missing:
            ids[place] = b"".join(map(known.__getitem__, cut[place])) if place in cut else known[words[place]]
        new = list(islice(known.items(), count, None))
        for piece, _ in new:
            if len(piece) > LONGEST:
                del known[piece]
        self._size += sum(OVERHEAD + len(piece) + len(found) for piece, found in new if len(piece) <= LONGEST)
        if self._size > self._remembered:
            # one call brought more than both generations may hold
            self._known = dict(islice(known.items(), len(known) * self._remembered // self._size // 2))
            self._size = self._remembered
        return ids


@lru_cache(maxsize=2)
def text_encoder(definition: str, remembered: int | None = None) -> TextEncoder:
    """The worker's encoder for a tokenizer definition, which remembers `remembered` bytes (default: REMEMBERED)."""
    return TextEncoder(definition, remembered)


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON definition of tokenizer file `name` in `folder` (default: the folder in TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def id_count(ids: Column) -> Column:
    """How many ids a serialized column holds."""
    return (F.octet_length(ids) / ID_TYPE.itemsize).cast("long")
