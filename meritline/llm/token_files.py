"""Read and write token ids as Arrow IPC stream files that can be memory-mapped for training.

Each file is a stream of record batches with one row per sequence:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids for a larger vocabulary;
- ``attention_mask``: a fixed-size list of booleans, false for padding;
- ``doc_ids``, ``doc_starts``: the ids and offsets of the documents that start in the sequence.

Documents can span sequences but never files, so only the last sequence of a file is padded. Each
task attempt writes to unique file names, and a file is only valid if it is listed in the folder's
``manifest``, which Spark commits. Partial output from a lost executor is therefore never listed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritline.llm import arrays
from meritline.llm.blocks import Columns, map_partitions, split_text_blocks
from meritline.llm.tokenizing import ENCODE_BLOCK_BYTES, Encoder
from meritline.operators.relational import repartition_for_fanout
from meritline.session import limit_arrow_batch_bytes
from meritline.sources.files import Location, escape_glob

_MANIFEST_SCHEMA = "file string, n_sequences long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    eos_id: int,
    sequence_length: int = 2048,
    tokens_per_file: int = 2**27,
) -> None:
    """Tokenize each text, append ``eos_id``, and write the tokens in ascending ``doc_id`` order.

    ``folder`` must be accessible to both Spark and PyArrow from every executor, and must not
    already contain a manifest. A file is closed once it reaches ``tokens_per_file`` tokens.

    Null or empty text produces only the EOS token. Every row is written: null ids sort first, and
    rows with the same id are ordered by a hash of their text. Other columns are ignored. Empty input
    produces an empty manifest. Long texts are not truncated and span multiple sequences.
    """
    spark = docs.sparkSession
    target = Location(spark, folder)
    target.make_folder()
    uri = target.uri()
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        blocks = split_text_blocks(batches, ENCODE_BLOCK_BYTES)
        for file_idx, first_block in enumerate(blocks):
            file_name = f"{first_block['part'][0].as_py():07}-{file_idx:05}-{uuid.uuid4().hex}.arrows"
            file_system, path = fs.FileSystem.from_uri(f"{uri}/{file_name}")
            with file_system.open_output_stream(path) as sink:
                writer = _SequenceWriter(
                    sink, broadcast_encoder.value.dtype, sequence_length
                )
                for block in chain([first_block], blocks):
                    token_ids, offsets = broadcast_encoder.value.encode(block["text"])
                    starts = offsets[:-1] + np.arange(len(block))
                    writer.append(
                        np.insert(token_ids, offsets[1:], eos_id),
                        block["doc_id"],
                        starts,
                    )
                    if writer.n_tokens >= tokens_per_file:
                        break
                writer.close()
            yield {
                "file": [file_name],
                "n_sequences": [-(-writer.n_tokens // sequence_length)],
                "n_tokens": [writer.n_tokens],
            }

    sort_keys = ["doc_id", F.xxhash64("text")]
    rows = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    manifest = map_partitions(
        rows.withColumn("part", F.spark_partition_id()),
        write_partition,
        _MANIFEST_SCHEMA,
    )
    with limit_arrow_batch_bytes(spark):
        manifest.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``file`` with its counts and ``start``, its global token offset."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        escape_glob(f"{folder}/manifest")
    )
    return manifest.selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY file) - n_tokens AS start"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of tokens in all preceding documents, excluding padding. ``ids`` holds
    the token ids as little-endian unsigned 32-bit integers, including the EOS token.
    """
    manifest = repartition_for_fanout(read_manifest(spark, folder), "file")
    return map_partitions(
        manifest, partial(_read_files, Location(spark, folder).uri()), _DOCUMENTS_SCHEMA
    )


class TokenFile:
    """Random access to the sequences of a memory-mapped local file, using zero-copy views."""

    def __init__(self, path: str):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(str(path))))
        self._offsets = arrays.lengths_to_offsets(
            np.array([len(batch) for batch in self._batches])
        )

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of one sequence."""
        index = range(len(self))[index]
        batch_idx = arrays.find_segment_ids(self._offsets, index)
        batch = self._batches[batch_idx]
        row = index - self._offsets[batch_idx]
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


class _SequenceWriter:
    """Packs documents into fixed-length sequences, buffering tokens until a sequence is full."""

    def __init__(self, sink: pa.NativeFile, dtype: np.dtype, length: int):
        self.n_tokens = 0
        self._length = length
        self._ids = np.zeros(0, dtype)
        self._doc_ids = pa.array([], pa.int64())
        self._starts = np.zeros(0, np.int64)
        self._stream = pa.ipc.new_stream(sink, self._take_sequences(0).schema)

    def append(
        self, token_ids: np.ndarray, doc_ids: pa.Array, starts: np.ndarray
    ) -> None:
        self.n_tokens += len(token_ids)
        self._starts = np.concatenate([self._starts, starts + len(self._ids)])
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ids = np.concatenate([self._ids, token_ids])
        if n_full_sequences := len(self._ids) // self._length:
            self._stream.write_batch(self._take_sequences(n_full_sequences))

    def close(self) -> None:
        if len(self._ids):
            self._stream.write_batch(self._take_sequences(1))
        self._stream.close()

    def _take_sequences(self, n_sequences: int) -> pa.RecordBatch:
        size = n_sequences * self._length
        token_ids = self._ids[:size]
        padding = (0, size - len(token_ids))
        bounds = np.searchsorted(
            self._starts, np.arange(n_sequences + 1) * self._length
        )
        n_docs = bounds[-1]
        to_sequences = partial(
            pa.FixedSizeListArray.from_arrays, list_size=self._length
        )
        columns = {
            "input_ids": to_sequences(np.pad(token_ids, padding)),
            "attention_mask": to_sequences(
                np.pad(np.ones(len(token_ids), bool), padding)
            ),
            "doc_ids": arrays.to_list_array(self._doc_ids[:n_docs], bounds),
            "doc_starts": arrays.to_list_array(
                np.int32(self._starts[:n_docs] % self._length), bounds
            ),
        }
        self._ids = self._ids[size:]
        self._doc_ids, self._starts = (
            self._doc_ids[n_docs:],
            self._starts[n_docs:] - size,
        )
        return pa.record_batch(columns)


def _read_files(folder: str, manifest: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        file_system, path = fs.FileSystem.from_uri(f"{folder}/{entry['file']}")
        start = entry["start"]
        with file_system.open_input_stream(path) as source:
            for doc_ids, token_ids, offsets in _iter_complete_documents(
                pa.ipc.open_stream(source)
            ):
                yield {
                    "doc_id": doc_ids,
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": arrays.to_binary_array(
                        token_ids.astype("<u4").view(np.uint8), 4 * offsets
                    ),
                }
                start += offsets[-1]
        if start != entry["start"] + entry["n_tokens"]:
            raise OSError(f"{path} does not hold the ids that the manifest lists")


def _iter_complete_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield document ids, token ids and offsets, buffering the last document until it is complete."""
    doc_ids = pa.array([], pa.int64())
    token_ids = np.zeros(0, np.uint16)
    starts = np.zeros(0, np.int64)
    for batch in batches:
        sequences = batch["input_ids"]
        doc_starts = batch["doc_starts"]
        new_starts = (
            doc_starts.flatten().to_numpy()
            + sequences.type.list_size * arrays.owners(doc_starts.offsets.to_numpy())
        )
        starts = np.concatenate([starts, new_starts + len(token_ids)])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
        unpadded = sequences.flatten().filter(batch["attention_mask"].flatten())
        token_ids = np.concatenate([token_ids, unpadded.to_numpy()])
        yield doc_ids[:-1], token_ids[: starts[-1]], starts
        doc_ids = doc_ids[-1:]
        token_ids = token_ids[starts[-1] :]
        starts = np.zeros(1, np.int64)
    yield doc_ids, token_ids, np.append(starts, len(token_ids))
