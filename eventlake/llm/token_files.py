"""Token ids of a corpus in compressed binary files that can be read document by document.

A file holds one zstandard frame per document, each compressed on its own, and
ends with a seek table in zstandard's seekable format: every frame's compressed
and plain size and a checksum of its contents.  A reader that wants one document
looks up its frame there and decompresses nothing else; any zstandard program
can unpack the whole file.  A frame that such programs skip comes first and
names the documents.

    skippable frame    file's place in order, then each document's id (int64)
    frame per document ids as little-endian unsigned 32-bit integers
    seek table         12 bytes per frame and a footer of 9

Documents are dealt to files by ranges of doc_id.  Files are written by Spark's
own text sink, which writes the bytes it is given and commits files only when
their task has succeeded: the last four bytes of the footer serve as its line
end, and each line is a file.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlake.llm.text import staged, text_blocks
from eventlake.sources.storage import read_table, scratch_dir

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0  # closes every document
FILE_BYTES = 16 << 20  # of token ids, before compression
PART_BYTES = 64 << 20  # text that one task encodes
BATCH_BYTES = 4 << 20
PIECES_AT_ONCE = 4096
REMEMBERED_PIECES = 1_000_000

# Magic numbers of the seekable format: skippable frames, the seek table's own, and the end of the file.
SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
FOOTER = struct.Struct("<IBI")
NO_ID = -(2**63)


def _skippable(magic: int, payload: bytes) -> bytes:
    return struct.pack("<II", magic, len(payload)) + payload


def pack_file(order: tuple[int, int], doc_ids: list[int], documents: Iterable[bytes]) -> bytes:
    """The bytes of a file: the documents' frames between their ids and the seek table."""
    compressor = zstandard.ZstdCompressor()
    ids = _skippable(SKIPPABLE, np.array([*order, *doc_ids], dtype="<i8").tobytes())
    frames, entries = [ids], [(len(ids), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)]
    for plain in documents:
        frames.append(compressor.compress(plain))
        entries.append((len(frames[-1]), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
    table = np.array(entries, dtype="<u4").tobytes() + FOOTER.pack(len(entries), HAS_CHECKSUMS, SEEKABLE)
    return b"".join([*frames, _skippable(SEEK_TABLE, table)])


@dataclass
class TokenFile:
    """A file's documents, read from its seek table; ids are decompressed only when asked for."""

    content: memoryview
    order: tuple[int, int]
    doc_ids: np.ndarray
    starts: np.ndarray  # of each document's frame
    entries: np.ndarray  # compressed size, plain size and checksum of each document's frame

    @classmethod
    def open(cls, content: bytes) -> TokenFile:
        view = memoryview(content)
        count, flags, magic = FOOTER.unpack(view[-FOOTER.size :])
        if magic != SEEKABLE or flags != HAS_CHECKSUMS:
            raise ValueError("not a file of token ids: it has no seek table at its end")
        entries = np.frombuffer(view[-FOOTER.size - 12 * count : -FOOTER.size], dtype="<u4").reshape(count, 3).astype(np.int64)
        head = np.frombuffer(view[8 : entries[0, 0]], dtype="<i8")
        return cls(view, (int(head[0]), int(head[1])), head[2:], np.cumsum(entries[:-1, 0]), entries[1:])

    def token_counts(self) -> np.ndarray:
        return self.entries[:, 1] // 4

    def ids(self, document: int) -> bytes:
        """The ids of one document, by its place in the file, as they were written."""
        size, plain_size, checksum = self.entries[document]
        frame = self.content[self.starts[document] : self.starts[document] + size]
        plain = zstandard.ZstdDecompressor().decompress(frame, max_output_size=int(plain_size))
        if len(plain) != plain_size or xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != checksum:
            raise ValueError(f"document {self.doc_ids[document]} is damaged: its checksum differs")
        return plain


def _goes_on(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether there is a single space at each place, between two characters that are not white space.

    Byte-level splitting always cuts a text there.  Places lie at least three bytes from either end.
    """
    one, two, three, after = data[at - 1], data[at - 2], data[at - 3], data[at + 1]
    # Printable ASCII, and the first bytes of characters among which there is no white space.
    ends_word = ((one > 0x20) & (one < 0x7F)) | ((two >= 0xC3) & (two < 0xE0)) | ((three >= 0xE4) & (three < 0xF0))
    begins_word = ((after > 0x20) & (after < 0x7F)) | ((after >= 0xC3) & (after < 0xE0)) | (after >= 0xE4)
    return (data[at] == 0x20) & ends_word & begins_word


def _ragged(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of values one after the other, and where each ends (with a 0 in front)."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])], ends


class Encoder:
    """The library's tokens of many texts.

    Texts repeat their words, so each different piece is encoded once and
    remembered, until there are too many.
    """

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # A token's text has one character for each byte that it stands for.
        known = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(known.values()) + 1, dtype=np.int64)
        self.token_bytes[list(known.values())] = [len(t) for t in known]
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, "<u4"), np.zeros(1, dtype=np.int64)

    def _remembered(self, pieces: pa.Array) -> np.ndarray:
        """Place of each different piece among all pieces encoded so far; new ones are encoded."""
        if len(self.places) > REMEMBERED_PIECES:
            self._forget()
        texts = pieces.to_pylist()
        places = np.fromiter((self.places.get(t, -1) for t in texts), np.int64, len(texts))
        new = np.flatnonzero(places < 0)
        if len(new):
            places[new] = np.arange(len(new)) + len(self.places)
            self.places.update(zip((texts[i] for i in new), places[new].tolist(), strict=True))
            ids, ends = self._encode_pieces(pieces.take(pa.array(new)))
            self.ends = np.concatenate([self.ends, ends[1:] + len(self.ids)])
            self.ids = np.concatenate([self.ids, ids])
        return places

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All pieces' ids in a row, and where each piece's end (with a 0 in front).

        Pieces are encoded many at a time, as texts in which they follow each
        other; how many ids each has follows from the bytes the ids stand for.
        """
        _, offsets, letters = pieces.buffers()
        ends = np.frombuffer(offsets, np.int64)[pieces.offset : pieces.offset + len(pieces) + 1]
        data = np.frombuffer(letters, np.uint8)
        inside = np.flatnonzero((ends[:-1] >= 3) & (ends[:-1] < len(data) - 3))
        alone = np.ones(len(pieces), dtype=bool)
        alone[inside] = ~_goes_on(data, ends[inside])
        # A new text begins where a piece can't follow the one before it, and after enough pieces.
        alone[::PIECES_AT_ONCE] = True
        first = np.append(np.flatnonzero(alone), len(pieces))
        cuts = ends[first]
        texts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), letters).to_pylist()
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), np.dtype("<u4"))
        return ids, np.searchsorted(np.concatenate([[0], np.cumsum(self.token_bytes[ids])]), ends - ends[0])

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Each text's ids and the end id, as bytes; a null text is an empty one."""
        closing = np.array([END_ID], "<u4").tobytes()
        for block in text_blocks(texts, BATCH_BYTES):
            data = block.data
            cut = np.zeros(len(data) + 1, dtype=bool)
            spaces = np.flatnonzero(data[3:-3] == 0x20) + 3
            cut[spaces[_goes_on(data, spaces)]] = True
            cut[block.offsets] = True
            cuts = np.flatnonzero(cut)
            if len(cuts) < 2:
                yield from [closing] * len(block)
                continue
            coded = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
            place = self._remembered(coded.dictionary)[coded.indices.to_numpy()]
            ids, ends = _ragged(self.ids, self.ends[place], self.ends[place + 1] - self.ends[place])
            edges = ends[np.searchsorted(cuts, block.offsets)]
            for lo, hi in zip(edges, edges[1:]):
                yield ids[lo:hi].tobytes() + closing


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> Encoder:
    """A worker's encoder, kept from task to task."""
    return Encoder(vocabulary)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None, file_bytes: int = FILE_BYTES) -> None:
    """Encode every text of docs (doc_id, text) and write the ids to ``folder``, in ascending order of doc_id.

    doc_id is an integer; rows without one come first, and rows that share one
    are ordered by their text.  A null text has no ids but the end id.  vocabulary
    is a file of the ``tokenizers`` library that every worker can read; without
    one, it is taken from the folder that TOKENIZER_DIR names there.  An empty
    table gives a folder without files.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the task's core is all it should use
        encoder = _encoder(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        part, number, size = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int] = []
        documents: list[bytes] = []

        def file() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([pack_file((part, number), doc_ids, documents)[:-4]], pa.binary())], names=["content"])

        for batch in batches:
            for doc_id, plain in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text")), strict=True):
                doc_ids.append(doc_id)
                documents.append(plain)
                size += len(plain)
                if size >= file_bytes:
                    yield file()
                    doc_ids, documents, number, size = [], [], number + 1, 0
        if documents:
            yield file()

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), "text")
    in_order = rows.repartitionByRange(size // PART_BYTES + 1, "doc_id").sortWithinPartitions("doc_id", "text")
    files = in_order.mapInArrow(pack, "content binary").select(F.col("content").cast("string").alias("value"))
    last_bytes = struct.pack("<I", SEEKABLE).decode("latin-1")
    files.write.option("encoding", "ISO-8859-1").option("lineSep", last_bytes).option("maxRecordsPerFile", 1).text(folder)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder)


DOCUMENT = "doc_id bigint, part bigint, file bigint, place bigint, n_tokens bigint, start_in_file bigint"


def _documents(found: TokenFile, chosen: np.ndarray) -> dict[str, pa.Array]:
    counts = found.token_counts()
    starts = np.cumsum(counts) - counts
    return {
        "doc_id": pa.array(found.doc_ids[chosen], pa.int64(), mask=found.doc_ids[chosen] == NO_ID),
        "part": pa.array(np.full(len(chosen), found.order[0])), "file": pa.array(np.full(len(chosen), found.order[1])),
        "place": pa.array(chosen), "n_tokens": pa.array(counts[chosen]), "start_in_file": pa.array(starts[chosen]),
    }


def read_tokens(spark: SparkSession, folder: str, wanted: list[int] | None = None) -> DataFrame:
    """doc_id and ids (array of bigint) of the wanted documents, or of all; no others are decompressed."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                found = TokenFile.open(content.as_py())
                chosen = np.arange(len(found.doc_ids)) if wanted is None else np.flatnonzero(np.isin(found.doc_ids, wanted))
                for at in chosen:
                    ids = pa.array([np.frombuffer(found.ids(at), dtype="<u4").astype(np.int64)], pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([_documents(found, np.array([at]))["doc_id"], ids], names=["doc_id", "ids"])

    return _files(spark, folder).select("content").mapInArrow(unpack, "doc_id bigint, ids array<bigint>")


def check_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every document of a folder back: doc_id, start, n_tokens and ids_crc32.

    start counts the ids of all documents before it.  Damaged documents raise an error.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                found = TokenFile.open(content.as_py())
                columns = _documents(found, np.arange(len(found.doc_ids)))
                columns["ids_crc32"] = pa.array([zlib.crc32(found.ids(at)) for at in range(len(found.doc_ids))], pa.int64())
                yield pa.RecordBatch.from_pydict(columns)

    rows = staged(spark, _files(spark, folder).select("content").mapInArrow(check, f"{DOCUMENT}, ids_crc32 bigint"), "token-documents")
    # One row per file, in the order the files were written in.
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("part", "file").agg(F.sum("n_tokens").alias("n")).select(
        "part", "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    return rows.join(files, ["part", "file"]).select(
        "doc_id", (F.col("start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32")


def store_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of every document of a table folder to files, and read the files back."""
    folder = scratch_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), folder)
    return check_token_files(spark, folder)
