"""Compressed files of token ids in document order.

Documents are sorted by doc_id and cut into segments of a few million ids. A
segment is one row of a Parquet table. It has one frequency table, shared by all
of its blocks, and its ids are coded by a range asymmetric numeral system:
each block interleaves ``LANES`` coders whose states advance side by side. A
block's end states and its place in the stream are its checkpoint, so that any
block can be decoded alone, and a CRC-32 guards its ids.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from unistats.llm.rows import map_columns
from unistats.session import work_dir

LANES, BLOCK_STEPS = 256, 256
SEGMENT_IDS = 4_000_000
#: Frequencies of a table sum to 2 ** SCALE; states stay between 2 ** LOW and 2 ** (LOW + 32).
SCALE, LOW = 20, 31
REMEMBERED = 1_200_000
#: Longer runs of text are encoded anew each time, so that the tables of known answers stay small.
LONGEST_KEPT = 100
#: Stands for the ids of a chunk with white space at an end, whose text must be cut with more care.
_CUT_ELSEWHERE = b"white space"
SEGMENT = (
    "file_no int, segment_no int, n_ids long, doc_ids array<long>, doc_sizes array<int>, frequencies binary, "
    "n_steps int, states binary, block_ends array<int>, block_crcs array<long>, stream binary"
)
#: Byte-level symbols: visible Latin-1 characters stand for themselves, other bytes for 256 and up in turn.
_VISIBLE = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
_BYTE_SYMBOLS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in set(_VISIBLE))}


class ChunkEncoder:
    """The ids that a byte-level tokenizer gives a text, with each run of text between spaces encoded once.

    A token never spans a space that follows a visible character, so a text can
    be cut before such spaces and its parts encoded on their own.
    """

    def __init__(self, path: str):
        self._library = Tokenizer.from_file(path)
        self._library.no_padding()
        self._library.no_truncation()
        self._model = self._library.model
        self._after_space: dict[str, bytes] = {}
        self._alone: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._library.encode(text, add_special_tokens=False).ids, np.uint32)

    def _word(self, word: str) -> bytes:
        """Ids of a word of letters with a space in front, straight from the library's model."""
        symbols = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
        return array("I", [token.id for token in self._model.tokenize("Ġ" + symbols)]).tobytes()

    def _after(self, chunk: str) -> bytes:
        """Ids of a new chunk with a space in front. Signs after a word never share a token with it."""
        word = chunk.rstrip(punctuation)
        if word.isalpha():
            if (ids := self._after_space.get(word)) is None:
                ids = self._word(word)
                if len(word) <= LONGEST_KEPT:
                    self._after_space[word] = ids
            if len(word) < len(chunk):
                ids += self._piece(chunk[len(word) :])
        elif not chunk or chunk[0].isspace() or chunk[-1].isspace():
            ids = _CUT_ELSEWHERE
        else:
            ids = self._ids(" " + chunk).tobytes()
        if len(chunk) <= LONGEST_KEPT:
            self._after_space[chunk] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        if (ids := self._alone.get(piece)) is None:
            ids = self._ids(piece).tobytes()
            if len(piece) <= LONGEST_KEPT:
                self._alone[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as unsigned 32-bit integers."""
        if len(self._after_space) + len(self._alone) > REMEMBERED:
            self._after_space.clear()
            self._alone.clear()
        head, *chunks = text.split(" ")
        found = list(map(self._after_space.get, chunks))
        if None in found:
            found = [self._after(c) if ids is None else ids for c, ids in zip(chunks, found, strict=True)]
        if _CUT_ELSEWHERE in found or (chunks and (not head or head[-1].isspace())):
            return b"".join(map(self._piece, re.split(r"(?<=\S)(?= )", text)))
        return self._piece(head) + b"".join(found)


@lru_cache(maxsize=2)
def chunk_encoder(path: str) -> ChunkEncoder:
    """The encoder of a tokenizer file, kept by each worker."""
    return ChunkEncoder(path)


def shared_frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and a frequency of at least 1 for each, 2 ** SCALE in all."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    scaled = 1 + counts * ((1 << SCALE) - len(symbols)) // len(ids)
    scaled[np.argmax(scaled)] += (1 << SCALE) - scaled.sum()
    return symbols.astype(np.uint32), scaled.astype(np.uint32)


def encode_ids(ids: np.ndarray) -> dict:
    """Frequencies, checkpoints, checksums and stream of one segment's ids; ``ids`` must not be empty."""
    symbols, frequency = shared_frequencies(ids)
    steps = min(BLOCK_STEPS, -(-len(ids) // LANES))
    per_block = steps * LANES
    blocks = -(-len(ids) // per_block)
    filled = np.full(blocks * per_block, symbols[np.argmax(frequency)], np.uint32)
    filled[: len(ids)] = ids
    place = np.zeros(symbols[-1] + 1, np.int32)
    place[symbols] = np.arange(len(symbols))
    at = place[filled].reshape(blocks, steps, LANES)
    frequency = frequency.astype(np.uint64)
    starts = np.cumsum(frequency) - frequency
    state = np.full((blocks, LANES), 1 << LOW, np.uint64)
    words, owners = [], []
    block_of = np.repeat(np.arange(blocks), LANES).reshape(blocks, LANES)
    for step in range(steps - 1, -1, -1):
        now = at[:, step]
        f = frequency[now]
        full = state >= f << np.uint64(LOW + 32 - SCALE)
        # Lanes leave their words in falling order, as the decoder reads the stream from its end.
        words.append((state[full] & np.uint64(0xFFFFFFFF)).astype(np.uint32)[::-1])
        owners.append(block_of[full][::-1])
        state = np.where(full, state >> np.uint64(32), state)
        whole = state // f
        state = (whole << np.uint64(SCALE)) + (state - whole * f) + starts[now]
    words, owners = np.concatenate(words), np.concatenate(owners)
    stream = words[np.argsort(owners, kind="stable")]
    return {
        "frequencies": zlib.compress(np.concatenate([symbols, frequency.astype(np.uint32)]).tobytes(), 1),
        "n_steps": steps,
        "states": state.tobytes(),
        "block_ends": np.cumsum(np.bincount(owners, minlength=blocks)).tolist(),
        "block_crcs": [zlib.crc32(block.tobytes()) for block in filled.reshape(blocks, -1)],
        "stream": stream.tobytes(),
    }


def decode_ids(coded: dict, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """Ids of the chosen blocks, padding included; raises ``ValueError`` if a checksum differs."""
    table = np.frombuffer(zlib.decompress(coded["frequencies"]), np.uint32).reshape(2, -1)
    symbols, frequency = table[0], table[1].astype(np.uint64)
    starts = np.cumsum(frequency) - frequency
    owner = np.repeat(np.arange(len(symbols), dtype=np.int32), table[1])
    chosen = slice(first_block, last_block)
    state = np.frombuffer(coded["states"], np.uint64).reshape(-1, LANES)[chosen].copy()
    stream = np.frombuffer(coded["stream"], np.uint32)
    left = np.array(coded["block_ends"], np.int64)[chosen]
    out = np.empty((len(state), coded["n_steps"], LANES), np.int32)
    for step in range(coded["n_steps"]):
        slot = state & np.uint64((1 << SCALE) - 1)
        now = owner[slot]
        out[:, step] = now
        state = frequency[now] * (state >> np.uint64(SCALE)) + slot - starts[now]
        block, lane = np.nonzero(state < 1 << LOW)
        if len(block):
            taken = np.bincount(block, minlength=len(state))
            rank = np.arange(len(block)) - (np.cumsum(taken) - taken)[block]
            state[block, lane] = (state[block, lane] << np.uint64(32)) | stream[left[block] - 1 - rank]
            left -= taken
    ids = symbols[out.reshape(len(state), -1)]
    if [zlib.crc32(block.tobytes()) for block in ids] != coded["block_crcs"][chosen]:
        raise ValueError("a block of token ids does not match its checksum")
    return ids.ravel()


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Write the ids of all documents below ``folder`` in ascending doc_id order, nulls first.

    Every document ends with ``end_id``; a null text has no other id.
    Repeated doc_ids keep all their documents.
    """
    end = np.array([end_id], np.uint32).tobytes()

    def segments(rows: Iterator[tuple]) -> Iterable[tuple]:
        own, file_no = chunk_encoder(tokenizer_file), TaskContext.get().partitionId()
        doc_ids, parts, held, segment_no = [], [], 0, 0

        def packed() -> tuple:
            ids = np.frombuffer(b"".join(parts), np.uint32)
            coded = encode_ids(ids)
            return file_no, segment_no, len(ids), doc_ids, [len(p) // 4 for p in parts], *coded.values()

        for doc_id, text in rows:
            doc_ids.append(doc_id)
            parts.append(own.encode(text or "") + end)
            held += len(parts[-1]) // 4
            if held >= SEGMENT_IDS:
                yield packed()
                doc_ids, parts, held, segment_no = [], [], 0, segment_no + 1
        if parts:
            yield packed()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_columns(ordered, segments, SEGMENT).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) of every document in the files; ``start`` counts the ids of all documents before it."""
    files = spark.read.parquet(folder)
    names = files.columns

    def documents(rows: Iterator[tuple]) -> Iterable[tuple]:
        for *row, at in rows:
            coded = dict(zip(names, row, strict=True))
            ids, first = decode_ids(coded), 0
            for doc_id, n in zip(coded["doc_ids"], coded["doc_sizes"], strict=True):
                yield doc_id, at + first, ids[first : first + n].tobytes()
                first += n

    # One row per segment, saved so that Spark knows its size when it chooses how to join it.
    order = Window.orderBy("file_no", "segment_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = work_dir(spark, "segment_starts")
    files.select("file_no", "segment_no", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("segment_start")).write.parquet(starts)
    placed = files.join(spark.read.parquet(starts), ["file_no", "segment_no"]).select(*names, "segment_start")
    return map_columns(placed, documents, "doc_id long, start long, ids binary")
