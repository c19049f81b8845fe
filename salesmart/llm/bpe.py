"""BPE encoding and decoding with content-defined chunks that are encoded once.

A text is cut where a rolling hash of the last bytes says so, and only before white
space. The same passage is cut at the same places wherever it stands, so copies and
shared passages meet as equal chunks, which a worker encodes once. Inside a new
chunk, words that were met before are taken from memory in the same way.

Two neighbouring chunks were encoded apart, so their join is checked: the last word
of the one and the first of the other are encoded together and must give the tokens
they gave apart. If they don't, the two chunks are encoded as one, and the new joins
are checked in turn, until all agree.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: A chunk ends at one white space in this many, on average.
WORDS_A_CHUNK = 64
WINDOW = 8
#: What a Python worker remembers: pieces (about 200 bytes each, twice as many at most) and bytes of chunks.
REMEMBERED_PIECES = 400_000
REMEMBERED_CHUNKS = 24 << 20
#: Signs that no tokenizer joins to a letter or digit before them; a word is encoded once with or without them.
ENDINGS = b".,!*#$%&;:?|"
WHITE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


def cut_points(data: bytes, words_a_chunk: int = WORDS_A_CHUNK) -> list[int]:
    """Where chunks end: before white space that follows a byte window with a fitting hash."""
    if len(data) <= WINDOW + 1:
        return [len(data)] if data else []
    octets = np.frombuffer(data, np.uint8)
    white = WHITE[octets]
    starts = np.flatnonzero(white[1:] & ~white[:-1]) + 1
    starts = starts[starts >= WINDOW]
    windows = np.lib.stride_tricks.sliding_window_view(octets, WINDOW)[starts - WINDOW]
    hashes = np.ascontiguousarray(windows).view("<u8")[:, 0] * np.uint64(0x9E3779B97F4A7C15)
    return [*starts[(hashes >> np.uint64(32)) % np.uint64(words_a_chunk) == 0].tolist(), len(data)]


class Codec:
    """Encodes whole texts exactly as the tokenizer does, and decodes the ids again.

    Ids are little-endian unsigned 32-bit integers. Pieces are words with the white
    space before them: no tokenizer split rule reaches across the start of white space.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.drops_white_space = not self._ids(" \n\t ")
        self.joins_with_spaces = self.tokenizer.decoder is None
        self.names = {}
        self.pieces: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.chunks: dict[bytes, bytes] = {}
        self.chunk_bytes = 0

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _split(self, chunk: bytes) -> list[bytes]:
        if self.drops_white_space:
            return chunk.split()
        white = WHITE[np.frombuffer(chunk, np.uint8)]
        starts = [0, *(np.flatnonzero(white[1:] & ~white[:-1]) + 1).tolist(), len(chunk)]
        return [chunk[a:b] for a, b in zip(starts, starts[1:])]

    def _encode_pieces(self, pieces: list[bytes]) -> bytes:
        new = list(set(pieces).difference(self.pieces))
        if new:
            if len(self.pieces) > REMEMBERED_PIECES:  # what was used since the last time is taken over below
                self.older, self.pieces, new = self.pieces, {}, list(set(pieces))
            ended = {}
            for piece in new:
                word = piece.rstrip(ENDINGS)
                if len(word) < len(piece) and word[-1:].isalnum():
                    ended[piece] = word, piece[len(word) :]
            parts = {part for both in ended.values() for part in both}.union(piece for piece in new if piece not in ended)
            parts = {part for part in parts if part not in self.pieces}
            known = {part: ids for part in parts if (ids := self.older.get(part)) is not None}
            self.pieces |= known
            if unknown := [part for part in parts if part not in known]:
                self._learn(unknown)
            self.pieces |= {piece: self.pieces[word] + self.pieces[signs] for piece, (word, signs) in ended.items()}
        return b"".join(map(self.pieces.__getitem__, pieces))

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode pieces in one call, each for itself."""
        encoding = self.tokenizer.encode([piece.decode("utf-8", "replace") for piece in pieces], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoding.ids, "<u4").tobytes()
        ends = 4 * np.searchsorted(np.array(encoding.word_ids, np.int64), np.arange(len(pieces)), "right")
        start = 0
        for piece, end in zip(pieces, ends.tolist()):
            self.pieces[piece] = ids[start:end]
            start = end

    def _encode_chunk(self, chunk: bytes) -> bytes:
        ids = self.chunks.get(chunk)
        if ids is None:
            if self.chunk_bytes > REMEMBERED_CHUNKS:
                self.chunks.clear()
                self.chunk_bytes = 0
            ids = self.chunks[chunk] = self._encode_pieces(self._split(chunk))
            self.chunk_bytes += len(chunk) + len(ids) + 150
        return ids

    def _joins_well(self, left: bytes, right: bytes) -> bool:
        last, first = self._split(left)[-1:], self._split(right)[:1]
        if not last or not first:
            return True
        between = b" " if self.drops_white_space else b""
        return self._encode_pieces([last[0] + between + first[0]]) == self._encode_pieces(last + first)

    def encode(self, text: bytes | None) -> bytes:
        data, start, chunks = text or b"", 0, []
        for end in cut_points(data):
            chunk = data[start:end]
            start = end
            ids = self._encode_chunk(chunk)
            while chunks and not self._joins_well(chunks[-1][0], chunk):
                chunk = chunks.pop()[0] + chunk
                ids = self._ids(chunk.decode("utf-8", "replace"))
            chunks.append((chunk, ids))
        return b"".join(ids for _, ids in chunks)

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4").tolist()
        if not self.joins_with_spaces:
            return self.tokenizer.decode(numbers, skip_special_tokens=False)
        if not self.names:
            self.names = {i: token for token, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        return " ".join(map(self.names.__getitem__, numbers))


_CODECS: dict[str, Codec] = {}


def _codec(definition: str) -> Codec:
    """The worker's codec for a tokenizer definition; it lives on between tasks, with what it remembers."""
    if definition not in _CODECS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _CODECS.clear()
        _CODECS[definition] = Codec(definition)
    return _CODECS[definition]


def _decoded_sha256(codec: Codec, ids: bytes) -> str:
    return sha256(codec.decode(ids).encode("utf-8", "surrogatepass")).hexdigest()


def encode(documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``doc_id``, ``ids`` array<int>, ``decoded_sha256``) per row; a null or empty text has no ids.

    The digest is that of the text which the ids decode to, so it shows whether they give the text back.
    ``tokenizer`` is the path of a tokenizer definition (JSON) that every worker can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer)
        for batch in batches:
            encoded = [codec.encode(text.as_py()) for text in batch.column(1)]
            ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
            decoded = pa.array([_decoded_sha256(codec, of_text) for of_text in encoded], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, decoded], ["doc_id", "ids", "decoded_sha256"])

    return _texts(documents, id_col, text_col).mapInArrow(run, "doc_id long, ids array<int>, decoded_sha256 string")


def round_trip(documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Digests of each text's ids and of the text decoded from them, to compare corpora without storing either.

    Returns (``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``); see ``encode``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer)
        for batch in batches:
            counts, of_ids, of_texts = [], [], []
            for text in batch.column(1):
                ids = codec.encode(text.as_py())
                counts.append(len(ids) // 4)
                of_ids.append(sha256(ids).hexdigest())
                of_texts.append(_decoded_sha256(codec, ids))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _texts(documents, id_col, text_col).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def _texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text: Column = F.col(text_col).cast("binary")
    return documents.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
