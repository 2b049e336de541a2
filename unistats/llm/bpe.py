"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

In a byte-pair encoding, every prefix of a word has exactly one last token. A
token that ends there is it if, put after the last token of the text before it,
the pair survives the merges unchanged. An automaton over the vocabulary finds
the tokens that end at each position, longest first; the pair test picks the one;
following the stored tokens backwards gives the ids of the whole word.
"""

from __future__ import annotations

import array
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from unistats.llm.rows import map_columns

#: Entries that a worker keeps of each of its tables of known answers; beyond it, it starts afresh.
REMEMBERED = 600_000
#: Longer runs of text are encoded anew each time, so that the tables stay small.
LONGEST_KEPT = 100
#: Symbols that end a word are kept this far from those that don't.
WORD_END = 0x1000


class PrefixEncoder:
    """Encodes texts as a tokenizer file with byte-level symbols and word ends states."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        library = Tokenizer.from_file(path)
        self._normal, self._split = library.normalizer, library.pre_tokenizer
        self._suffix = stated["model"]["end_of_word_suffix"] or ""
        special = {token["content"]: token["id"] for token in stated["added_tokens"]}
        self._special = {text: array.array("I", [number]).tobytes() for text, number in special.items()}
        self._cut = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        vocabulary = stated["model"]["vocab"]
        self._ids = {self._symbols(t): n for t, n in vocabulary.items() if t not in special}
        merges = (m if isinstance(m, list) else m.split(" ") for m in stated["model"]["merges"])
        self._rank = {(self._symbols(a), self._symbols(b)): n for n, (a, b) in enumerate(merges)}
        self._tokens = ahocorasick.Automaton()
        for token in self._ids:
            self._tokens.add_word(token, token)
        self._tokens.make_automaton()
        self._texts = {n: t for t, n in (vocabulary | special).items()}
        self._pairs: dict[tuple[str, str], bool] = {}
        self._words: dict[str, bytes] = {}
        self._known: dict[str, bytes] = {}

    def _symbols(self, token: str) -> str:
        """A token with one character per symbol; a symbol that ends a word is one of its own."""
        if self._suffix and token.endswith(self._suffix):
            token = token.removesuffix(self._suffix)
            return token[:-1] + chr(ord(token[-1]) + WORD_END)
        return token

    def merged(self, symbols: str) -> list[str]:
        """``symbols`` after all merges, lowest rank first and leftmost first."""
        parts = list(symbols)
        while len(parts) > 1:
            ranks = [self._rank.get(pair, len(self._rank)) for pair in zip(parts, parts[1:], strict=False)]
            least = min(ranks)
            if least == len(self._rank):
                break
            at = ranks.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, before: str, token: str) -> bool:
        """Whether the merges leave ``before`` and ``token`` side by side as they are."""
        pair = before, token
        if (known := self._pairs.get(pair)) is None:
            if len(self._pairs) >= REMEMBERED:
                self._pairs.clear()
            known = self._pairs[pair] = self.merged(before + token) == [x for x in pair if x]
        return known

    def word_tokens(self, symbols: str) -> list[str]:
        """The tokens of one word."""
        last = [""] * len(symbols)
        for end, token in self._tokens.iter(symbols):
            start = end + 1 - len(token)
            if not last[end] and self._fits(last[start - 1] if start else "", token):
                last[end] = token
        found, at = [], len(symbols)
        while at:
            found.append(last[at - 1])
            at -= len(found[-1])
        return found[::-1]

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a text without known answers."""
        ids = []
        for part in self._cut.split(chunk) if self._cut else [chunk]:
            if part in self._special:
                ids.append(self._special[part])
            elif part:
                if part.isascii() and part.isalpha():
                    ids.append(self._word(part.lower()))
                else:
                    words = self._split.pre_tokenize_str(self._normal.normalize_str(part))
                    ids.extend(self._word(word) for word, _ in words)
        return b"".join(ids)

    def _word(self, word: str) -> bytes:
        """Ids of one word, kept for chunks that differ only in the signs around it."""
        if (ids := self._words.get(word)) is None:
            if len(self._words) >= REMEMBERED:
                self._words.clear()
            tokens = self.word_tokens(self._symbols(word + self._suffix))
            ids = array.array("I", [self._ids[token] for token in tokens]).tobytes()
            if len(word) <= LONGEST_KEPT:
                self._words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as unsigned 32-bit integers; no token spans a space."""
        known, chunks = self._known, text.split(" ")
        found = [known.get(chunk) for chunk in chunks]
        if None in found:
            if len(known) > REMEMBERED:
                known.clear()
            for at, chunk in enumerate(chunks):
                if found[at] is None:
                    if (ids := known.get(chunk)) is None:
                        ids = self._chunk(chunk)
                        if len(chunk) <= LONGEST_KEPT:
                            known[chunk] = ids
                    found[at] = ids
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids``, special ones included, with a space between any two."""
        return " ".join(map(self._texts.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def encoder(path: str) -> PrefixEncoder:
    """The encoder of a tokenizer file, kept by each worker."""
    return PrefixEncoder(path)


def encode_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``docs``.

    ``ids`` holds little-endian unsigned 32-bit integers, ``decoded`` the text
    that they decode to. A null text is encoded as an empty one: no ids, and an
    empty text back. ``tokenizer_file`` must be readable by every executor.
    """

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        own = encoder(tokenizer_file)
        for doc_id, text in rows:
            ids = own.encode(text or "")
            yield doc_id, ids, own.decode(ids)

    return map_columns(docs.select("doc_id", "text"), run, "doc_id long, ids binary, decoded string")
