"""Store token ids as Arrow IPC stream files of fixed-length sequences for training data loaders.

Documents are tokenized in id order, terminated with an EOS token and packed contiguously. Each row
is one sequence: ``input_ids`` and ``attention_mask`` are fixed-size lists, and ``doc_ids`` and
``doc_ends`` hold the ids and end offsets of the documents that end in it. Only the last sequence
of a file is padded. Token ids are stored as uint16 if the vocabulary fits, otherwise as uint32.

The manifest lists each file with the byte offsets of its record batches. Every batch except the
last in a file has the same row count, so any sequence can be located by index and read zero-copy.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmweave.llm import arrays
from firmweave.llm.frames import total_text_bytes, sanitize_text
from firmweave.llm.parcels import partition_count
from firmweave.llm.storage import (
    commit_manifest,
    load_manifest,
    new_task_file,
    open_file,
    read_manifest,
    create_dataset_folder,
)
from firmweave.llm.tokenizer_file import TokenizerFile
from firmweave.llm.word_cache import BATCH_BYTES
from firmweave.operators.skew import task_count

_MANIFEST_SCHEMA = "file string, n_tokens long, n_sequences long, batch_rows long, batch_offsets array<long>"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


@dataclass(frozen=True)
class TokenLayout:
    """Sequence packing and file size settings.

    Attributes:
        end_id: EOS token appended to every document. Also used for padding, which is masked out.
        sequence_length: Tokens per row.
        batch_rows: Rows per record batch.
        file_text_bytes: Approximate bytes of input text per output file.
    """

    end_id: int
    sequence_length: int = 2048
    batch_rows: int = 256
    file_text_bytes: int = 128 << 20

    def __post_init__(self) -> None:
        if (
            self.end_id < 0
            or min(self.sequence_length, self.batch_rows, self.file_text_bytes) < 1
        ):
            raise ValueError("end_id must not be negative, and sizes must be positive")


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, layout: TokenLayout
) -> DataFrame:
    """Tokenize (``doc_id``, ``text``) into a new dataset at ``folder`` and return its manifest.

    Null or empty text produces only the EOS token. Null ids sort first, and rows with duplicate
    ids are all written in a deterministic order. Long texts span multiple sequences without
    truncation. Empty input produces a dataset with no token files.
    """
    spark = docs.sparkSession
    tokenizer = TokenizerFile.load(tokenizer_path)
    folder = create_dataset_folder(spark, folder)
    id_dtype = (
        np.uint16 if max(tokenizer.size - 1, layout.end_id) < 1 << 16 else np.uint32
    )

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[_TokenChunk]:
        encoder = tokenizer.encoder()
        for batch in arrays.split_text_batches(batches, BATCH_BYTES):
            ids, offsets = encoder.ids(batch["text"])
            ids_with_eos = np.insert(ids.astype(id_dtype), offsets[1:], layout.end_id)
            yield _TokenChunk(
                ids_with_eos, batch["doc_id"], offsets[1:] + np.arange(1, len(offsets))
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            yield _write_file(
                folder,
                _pack_sequences(tokenize(chain([first_batch], batches)), layout),
                layout,
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text("text"))
    num_files = partition_count(spark, total_text_bytes(docs), layout.file_text_bytes)
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(num_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return commit_manifest(
        sorted_texts.mapInArrow(write_partition, _MANIFEST_SCHEMA), folder
    )


def read_token_documents(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Reconstruct a dataset's documents from its packed sequences.

    Each row has ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids_crc32`` (checksum
    of the token ids as little-endian uint32) and, if ``with_ids`` is set, ``ids``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_documents(
                file_entry["path"], file_entry["start"], with_ids
            )

    # The unpartitioned window is safe because the manifest has one small row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    files = read_manifest(spark, folder).select("path", start_offset.alias("start"))
    schema = f"{_DOCUMENTS_SCHEMA}, ids array<long>" if with_ids else _DOCUMENTS_SCHEMA
    return files.repartition(task_count(spark)).mapInArrow(read_partition, schema)


class TokenSequences:
    """Random-access reader over a dataset's sequences, for data loaders outside Spark."""

    def __init__(self, folder: str) -> None:
        self._folder = folder
        self._files = load_manifest(folder)
        self._offsets = arrays.lengths_to_offsets(self._files["n_sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask, zero-copy on a mounted filesystem."""
        index = range(len(self))[index]
        file_idx = np.searchsorted(self._offsets, index, side="right") - 1
        file_entry = self._files.slice(file_idx, 1).to_pylist()[0]
        batch_idx, row_idx = divmod(
            index - self._offsets[file_idx], file_entry["batch_rows"]
        )
        with open_file(f"{self._folder}/{file_entry['file']}") as source:
            schema = pa.ipc.read_schema(source)
            source.seek(file_entry["batch_offsets"][batch_idx])
            batch = pa.ipc.read_record_batch(pa.ipc.read_message(source), schema)
        return (
            batch["input_ids"][row_idx].values.to_numpy(),
            batch["attention_mask"][row_idx].values,
        )


@dataclass(frozen=True)
class _TokenChunk:
    """A contiguous token span, with the ids and exclusive end offsets of documents ending in it."""

    ids: np.ndarray
    doc_ids: pa.Array
    ends: np.ndarray

    def followed_by(self, other: _TokenChunk) -> _TokenChunk:
        return _TokenChunk(
            np.concatenate([self.ids, other.ids]),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
            np.concatenate([self.ends, other.ends + len(self.ids)]),
        )

    def split(self, length: int) -> tuple[_TokenChunk, _TokenChunk]:
        num_docs = np.searchsorted(self.ends, length, side="right")
        return (
            _TokenChunk(
                self.ids[:length], self.doc_ids[:num_docs], self.ends[:num_docs]
            ),
            _TokenChunk(
                self.ids[length:],
                self.doc_ids[num_docs:],
                self.ends[num_docs:] - length,
            ),
        )

    def sequences(self, layout: TokenLayout) -> pa.RecordBatch:
        seq_len = layout.sequence_length
        padded = np.pad(
            self.ids, (0, -len(self.ids) % seq_len), constant_values=layout.end_id
        )
        mask = np.zeros(len(padded), bool)
        mask[: len(self.ids)] = True
        row_offsets = np.searchsorted(
            self.ends, np.arange(0, len(padded) + 1, seq_len), side="right"
        )
        doc_ends = ((self.ends - 1) % seq_len + 1).astype(np.int32)
        return pa.record_batch(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(
                    pa.array(padded), seq_len
                ),
                "attention_mask": pa.FixedSizeListArray.from_arrays(
                    pa.array(mask), seq_len
                ),
                "doc_ids": arrays.to_list_array(self.doc_ids, row_offsets),
                "doc_ends": arrays.to_list_array(doc_ends, row_offsets),
            }
        )


def _pack_sequences(
    chunks: Iterable[_TokenChunk], layout: TokenLayout
) -> Iterator[pa.RecordBatch]:
    tokens_per_batch = layout.batch_rows * layout.sequence_length
    buffer = None
    for chunk in chunks:
        buffer = buffer.followed_by(chunk) if buffer else chunk
        while len(buffer.ids) > tokens_per_batch:
            full_chunk, buffer = buffer.split(tokens_per_batch)
            yield full_chunk.sequences(layout)
    yield buffer.sequences(layout)


def _write_file(
    folder: str, batches: Iterator[pa.RecordBatch], layout: TokenLayout
) -> pa.RecordBatch:
    """Write one Arrow stream file and return its manifest row."""
    first_batch = next(batches)
    offsets = [first_batch.schema.serialize().size]
    num_tokens = 0
    num_sequences = 0
    with new_task_file(folder, 0, ".arrows") as (name, stream):
        with pa.ipc.new_stream(stream, first_batch.schema) as writer:
            for batch in chain([first_batch], batches):
                writer.write_batch(batch)
                offsets.append(stream.tell())
                num_tokens += batch["attention_mask"].flatten().true_count
                num_sequences += batch.num_rows
    manifest_row = {"file": name, "n_tokens": num_tokens, "n_sequences": num_sequences}
    return pa.RecordBatch.from_pylist(
        [
            {
                **manifest_row,
                "batch_rows": layout.batch_rows,
                "batch_offsets": offsets[:-1],
            }
        ]
    )


def _read_documents(
    path: str, start_offset: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the documents in one file, whose first token is at global offset ``start_offset``."""
    remainder = np.empty(0, "<u4")
    with open_file(path) as source:
        for batch in pa.ipc.open_stream(source):
            unpadded_ids = (
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
            )
            doc_ends, row_offsets = arrays.to_ragged(batch["doc_ends"])
            doc_ends = (
                doc_ends
                + arrays.parent_indices(row_offsets) * batch["input_ids"].type.list_size
            )
            offsets = np.concatenate([[0], doc_ends + len(remainder)])
            ids = np.concatenate([remainder, unpadded_ids.to_numpy()], dtype="<u4")
            *documents, remainder = np.split(ids, offsets[1:])
            columns = {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": pa.array(map(zlib.crc32, documents), pa.int64()),
            }
            if with_ids:
                columns["ids"] = arrays.to_list_array(ids.astype(np.int64), offsets)
            start_offset += offsets[-1]
            yield pa.record_batch(columns)
