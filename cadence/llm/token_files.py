"""Token ids in Arrow files of equal-length sequences.

All documents' ids, in order, fill sequences of one length. A file is in the
Arrow file format: batches of fixed-size lists, so a reader that maps the file
into memory gets any sequence and its mask without copying. The mask says
which places hold a token: only a file's last sequence may end in padding. An
index file beside it names the documents.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadence.llm.common import as_bytes, read_table, small_batches
from cadence.session import job_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 64

# Input bytes for one file, about.
FILE_BYTES = 32 << 20

CACHED_WORDS = 800_000

# New words encoded in one call, and what stands between them; words that hold it are encoded alone.
JOINED_WORDS = 20_000
SEPARATOR = b"~"


class WordEncoder:
    """Encodes texts with a tokenizer that ignores white space and letter case, so that each word's ids can be cached."""

    def __init__(self, definition: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks side by side
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.encode_special_tokens = True
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.end = np.array(END_OF_DOCUMENT, self.kind).tobytes()
        (self.separator,) = self._ids(SEPARATOR)
        self.cache: dict[bytes, bytes] = {}

    def _ids(self, text: bytes) -> np.ndarray:
        (found,) = self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)
        return np.array(found.ids, self.kind)

    def encode(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """The ids of each text and the end of the document.

        New words are encoded side by side, which takes half as long as one by one.
        """
        split = [text.lower().split() for text in texts]
        words = set().union(*split)
        missing = list(words.difference(self.cache))
        if len(self.cache) + len(missing) > CACHED_WORDS:
            self.cache.clear()
            missing = list(words)
        alone = [word for word in missing if SEPARATOR in word]
        joined = [word for word in missing if SEPARATOR not in word]
        for word in alone:
            self.cache[word] = self._ids(word).tobytes()
        for i in range(0, len(joined), JOINED_WORDS):
            part = joined[i : i + JOINED_WORDS]
            ids = self._ids((b" " + SEPARATOR + b" ").join(part))
            ends = np.append(np.flatnonzero(ids == self.separator), len(ids)) * ids.itemsize
            begins, data = np.append(0, ends[:-1] + ids.itemsize), ids.tobytes()
            self.cache.update((word, data[a:b]) for word, a, b in zip(part, begins.tolist(), ends.tolist(), strict=True))
        for text in split:
            yield np.frombuffer(b"".join(map(self.cache.__getitem__, text)) + self.end, self.kind)


@lru_cache(1)
def encoder(definition: bytes) -> WordEncoder:
    return WordEncoder(definition)


class SequenceWriter:
    """Fills sequences with ids and writes them in batches."""

    def __init__(self, sink, kind: np.dtype, length: int):
        self.length, self.kind = length, kind
        self.parts: list[np.ndarray] = []
        self.waiting = 0
        self.schema = pa.schema(
            [("tokens", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.uint8(), -(-length // 8)))]
        )
        self.file = pa.ipc.new_file(sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.parts.append(ids)
        self.waiting += len(ids)
        if self.waiting >= SEQUENCES_PER_BATCH * self.length:
            ids = np.concatenate(self.parts)
            whole = SEQUENCES_PER_BATCH * self.length
            for i in range(0, len(ids) - whole + 1, whole):
                self._write(ids[i : i + whole], np.ones(whole, bool))
            self.parts = [ids[len(ids) // whole * whole :]]
            self.waiting = len(self.parts[0])

    def close(self) -> None:
        if self.waiting:
            padding = -self.waiting % self.length
            ids = np.concatenate([*self.parts, np.zeros(padding, self.kind)])
            self._write(ids, np.arange(len(ids)) < self.waiting)
        self.file.close()

    def _write(self, ids: np.ndarray, mask: np.ndarray) -> None:
        bits = np.packbits(mask.reshape(-1, self.length), axis=1)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.reshape(-1)), n) for x, n in ((ids, self.length), (bits, bits.shape[1]))]
        self.file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))


class TokenFile:
    """Random access to one token file; local files are mapped into memory."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        local = isinstance(store, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(name) if local else store.open_input_file(name))
        self.length = self.file.schema.field("tokens").type.list_size

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of sequence `i`, as views of the file; numpy.unpackbits gives a place of the mask each."""
        batch = self.file.get_batch(i // SEQUENCES_PER_BATCH)
        row = i % SEQUENCES_PER_BATCH
        return tuple(batch.column(c)[row].values.to_numpy() for c in ("tokens", "mask"))

    def tokens(self, start: int, stop: int) -> Iterator[np.ndarray]:
        """The ids from place `start` to `stop` of the file, in views of one batch each."""
        size = SEQUENCES_PER_BATCH * self.length
        while start < stop:
            first = start // size * size
            ids = self.file.get_batch(start // size).column("tokens").values.to_numpy()
            yield ids[start - first : min(stop - first, size)]
            start = first + size


def _publish(folder: str, name: str, write) -> str:
    """Writes a file under a name of its own and renames it, so that a repeated task replaces it as a whole."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    own = f"{root}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(own) as sink:
        write(sink)
    store.move(own, f"{root}/{name}")
    return f"{folder}/{name}"


def write_token_files(
    documents: DataFrame,
    tokenizer: bytes,
    folder: str,
    files: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Encodes all texts and writes them in ascending order of their ids.

    `tokenizer` is the JSON definition of a tokenizer that drops white space
    and turns letters to lower case. Returns one row per file, in order: its path, that of its index,
    and `start`, the number of ids in the files before it. A null text is an
    empty one, which has only the end token. Rows of equal ids stand in order
    of their text's hash, null ids first. An empty table gives no files.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    ordered = (
        documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
        .repartitionByRange(files, *order)
        .sortWithinPartitions(*order)
    )

    def per_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, name = encoder(shared.value), f"part-{TaskContext.get().partitionId():05d}"
        ids: list[int] = []
        sizes: list[int] = []

        def write(sink) -> None:
            writer = SequenceWriter(sink, words.kind, sequence_length)
            for batch in small_batches(batches):
                ids.extend(batch.column(0).to_pylist())
                for found in words.encode(list(as_bytes(batch.column(1)))):
                    sizes.append(len(found))
                    writer.add(found)
            writer.close()

        def write_index(sink) -> None:
            starts = np.cumsum([0, *sizes])[:-1]
            table = pa.table({"id": pa.array(ids, pa.int64()), "start": starts, "n_tokens": np.array(sizes, np.int64)})
            with pa.ipc.new_file(sink, table.schema) as file:
                file.write_table(table)

        path = _publish(folder, f"{name}.arrow", write)
        index = _publish(folder, f"{name}.index.arrow", write_index)
        if ids:
            yield pa.RecordBatch.from_pydict({"path": [path], "index": [index], "n_tokens": [sum(sizes)]})

    rows = sorted(ordered.mapInArrow(per_file, "path string, index string, n_tokens long").collect())
    starts = np.cumsum([0, *(r["n_tokens"] for r in rows)]).tolist()
    return documents.sparkSession.createDataFrame(
        [(r["path"], r["index"], s) for r, s in zip(rows, starts)], "path string, index string, start long"
    )


def read_token_files(files: DataFrame) -> DataFrame:
    """Reads every document back: its id, its start among all ids, their number and the crc32 of its ids.

    The ids enter the checksum as little-endian unsigned 32-bit integers.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, index, start in zip(*(c.to_pylist() for c in batch.columns)):
                tokens = TokenFile(path)
                store, name = fs.FileSystem.from_uri(index)
                rows = pa.ipc.open_file(store.open_input_file(name)).read_all().combine_chunks()
                checksums = []
                for first, size in zip(rows["start"].to_pylist(), rows["n_tokens"].to_pylist()):
                    checksum = 0
                    for part in tokens.tokens(first, first + size):
                        checksum = zlib.crc32(part.astype("<u4").tobytes(), checksum)
                    checksums.append(checksum)
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": rows["id"].combine_chunks(),
                        "start": pa.array(rows["start"].to_numpy() + start),
                        "n_tokens": rows["n_tokens"].combine_chunks(),
                        "ids_crc32": pa.array(checksums, pa.int64()),
                    }
                )

    spread = files.repartition(max(1, files.count()), "path")
    return spread.mapInArrow(per_batch, "id long, start long, n_tokens long, ids_crc32 long")


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> bytes:
    """A tokenizer definition of a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents to token files in the shared folder and returns what is read back from them."""
    documents = read_table(spark, data_dir, "documents", "doc_id", "text")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    folder = f"{job_dir(spark, 'token_files', data_dir)}/{uuid.uuid4().hex}"
    files = write_token_files(documents, read_tokenizer(), folder, files=1 + size // FILE_BYTES)
    return read_token_files(files).withColumnRenamed("id", "doc_id")
