"""Read and write a tokenised corpus as Arrow stream files that a trainer can memory-map.

Documents are concatenated in id order and packed into fixed-length sequences. Each row of a file is one sequence:

| Column | Type | Meaning |
| --- | --- | --- |
| `input_ids` | fixed-size list of uint16, or of uint32 for a large vocabulary | Token ids |
| `attention_mask` | fixed-size list of bool | False for the padding at the end of a file's last sequence |
| `doc_ids` | list of int64 | Ids of the documents that end in this sequence |
| `doc_stops` | list of int32 | Exclusive end offset of each of those documents within the sequence |

A document never spans two files. Tasks write uniquely named files, and the Parquet table `manifest`, which Spark
commits last, lists the valid ones. A failed or retried task therefore only leaves orphan files that are not listed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.llm.documents import sanitise_text
from rooftree.llm.ragged import RaggedArray, lengths_to_offsets
from rooftree.llm.tasks import Columns, iter_chunks, map_batches, resolve_filesystem
from rooftree.llm.tokenizing import TEXT_CHUNK_SIZE, DocumentTokenizer
from rooftree.runtime import create_local_df, get_task_count, written
from rooftree.schemas import BIGINT, build_schema
from rooftree.sources.files import HadoopFolder

TOKENS_PER_FILE = 1 << 27

_FILE_STATS_SCHEMA = "file string, part long, tokens_before long, n_documents long, n_tokens long, n_sequences long"


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer: DocumentTokenizer,
    sequence_length: int = 2048,
    tokens_per_file: int = TOKENS_PER_FILE,
    doc_id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise all documents, write them to `folder` and return the manifest.

    The manifest lists each `file` with `first_token` (the total token count of all preceding files), `n_documents`,
    `n_tokens` and `n_sequences`. The folder must not already contain a manifest. Executors access it through pyarrow,
    so it can be on a shared mount, HDFS, S3 or GCS.

    Rows are not deduplicated. A null or empty text is encoded as just the end-of-document token. Null ids sort
    first, and rows with the same id are ordered by a hash of their text. Empty input produces an empty manifest.
    """
    spark = docs_df.sparkSession
    output_folder = HadoopFolder(spark, folder)
    if "manifest" in output_folder:
        raise FileExistsError(f"{folder} already holds token files")
    sort_keys = ["doc_id", F.xxhash64("text")]
    texts_df = docs_df.select(
        sanitise_text(text_col).alias("text"),
        F.col(doc_id_col).cast("long").alias("doc_id"),
    )
    write_fn = partial(
        _write_partition, output_folder.uri, tokenizer, sequence_length, tokens_per_file
    )
    stats_df = written(
        map_batches(
            texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
            write_fn,
            _FILE_STATS_SCHEMA,
        )
    )

    # Safe to collect: there is only one row per partition.
    token_counts = dict(
        sorted(stats_df.groupBy("part").agg(F.sum("n_tokens")).collect())
    )
    offsets_df = create_local_df(
        spark,
        zip(token_counts, accumulate(token_counts.values(), initial=0)),
        build_schema(part=BIGINT, start=BIGINT),
    )
    manifest_df = stats_df.join(F.broadcast(offsets_df), "part").selectExpr(
        "file",
        "start + tokens_before as first_token",
        "n_documents",
        "n_tokens",
        "n_sequences",
    )
    manifest_df.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of the token files in `folder`."""
    return spark.read.parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (corpus offset), `n_tokens` and `ids` (little-endian uint32)."""
    manifest_df = read_manifest(spark, folder).select("file", "first_token")
    files_df = manifest_df.repartition(
        max(manifest_df.count(), get_task_count(spark)), "file"
    )
    read_fn = partial(_read_files, HadoopFolder(spark, folder).uri)
    return map_batches(
        files_df, read_fn, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for the sequences in a local file. Tokens and masks are memory-mapped (zero-copy)."""

    def __init__(self, path: str) -> None:
        with pa.memory_map(path) as source:
            self._batches = list(pa.ipc.open_stream(source))
        self._offsets = lengths_to_offsets([len(batch) for batch in self._batches])

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of the sequence at `index`."""
        index = range(len(self))[index]
        batch_index = self._offsets.searchsorted(index, "right") - 1
        batch = self._batches[batch_index]
        row_index = index - self._offsets[batch_index]
        return (
            batch["input_ids"][row_index].values.to_numpy(zero_copy_only=True),
            batch["attention_mask"][row_index].values,
        )


class _SequenceWriter:
    """Packs a stream of documents into fixed-length sequences and flushes complete ones as record batches."""

    def __init__(
        self, sink: pa.NativeFile, length: int, dtype: type[np.unsignedinteger]
    ) -> None:
        self._length = length
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(dtype), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_stops": pa.list_(pa.int32()),
            }
        )
        self._stream = pa.ipc.new_stream(sink, self._schema)
        self._tokens = np.empty(0, dtype)
        self._stops = np.empty(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        self.n_documents = self.n_tokens = self.n_sequences = 0

    def add(self, doc_ids: pa.Array, token_ids: RaggedArray) -> None:
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._stops = np.append(self._stops, len(self._tokens) + token_ids.offsets[1:])
        self._tokens = np.append(
            self._tokens, token_ids.values.astype(self._tokens.dtype)
        )
        self.n_documents += len(token_ids)
        self.n_tokens += len(token_ids.values)
        self._write(len(self._tokens) // self._length)

    def close(self) -> None:
        self._write(min(len(self._tokens), 1))
        self._stream.close()

    def _write(self, n_sequences: int) -> None:
        if not n_sequences:
            return
        padded_size = n_sequences * self._length
        tokens = self._tokens[:padded_size]
        doc_offsets = self._stops.searchsorted(
            np.arange(n_sequences + 1) * self._length, "right"
        )
        n_completed_docs = doc_offsets[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(
                np.pad(tokens, (0, padded_size - len(tokens))), self._length
            ),
            pa.FixedSizeListArray.from_arrays(
                np.arange(padded_size) < len(tokens), self._length
            ),
            pa.ListArray.from_arrays(doc_offsets, self._doc_ids[:n_completed_docs]),
            pa.ListArray.from_arrays(
                doc_offsets,
                pa.array(
                    (self._stops[:n_completed_docs] - 1) % self._length + 1, pa.int32()
                ),
            ),
        ]
        self._stream.write_batch(pa.record_batch(columns, schema=self._schema))
        self._tokens, self._stops = (
            self._tokens[padded_size:],
            self._stops[n_completed_docs:] - padded_size,
        )
        self._doc_ids = self._doc_ids[n_completed_docs:]
        self.n_sequences += n_sequences


def _write_partition(
    uri: str,
    tokenizer: DocumentTokenizer,
    length: int,
    tokens_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    fs, folder = resolve_filesystem(uri)
    partition_id = TaskContext.get().partitionId()
    tokens_before = 0
    chunks = iter_chunks(batches, min(TEXT_CHUNK_SIZE, tokens_per_file))
    for file_index, first_chunk in enumerate(chunks):
        file_name = (
            f"tokens-{partition_id:06}-{file_index:04}-{uuid.uuid4().hex}.arrows"
        )
        fs.create_dir(folder)
        with fs.open_output_stream(f"{folder}/{file_name}") as sink:
            writer = _SequenceWriter(
                sink, length, np.uint16 if tokenizer.max_id < 1 << 16 else np.uint32
            )
            for chunk in chain([first_chunk], chunks):
                writer.add(chunk["doc_id"], tokenizer.encode(chunk["text"]))
                if writer.n_tokens >= tokens_per_file:
                    break
            writer.close()
        yield {
            "file": [file_name],
            "part": [partition_id],
            "tokens_before": [tokens_before],
            "n_documents": [writer.n_documents],
            "n_tokens": [writer.n_tokens],
            "n_sequences": [writer.n_sequences],
        }
        tokens_before += writer.n_tokens


def _read_files(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    fs, folder = resolve_filesystem(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_stream(f"{folder}/{entry['file']}") as source:
            yield from _split_documents(
                pa.ipc.open_stream(source), entry["first_token"]
            )


def _split_documents(
    batches: Iterator[pa.RecordBatch], corpus_offset: int
) -> Iterator[Columns]:
    leftover_tokens = np.empty(0, "<u4")
    for batch in batches:
        sequences = batch["input_ids"]
        doc_stops = RaggedArray.from_list(batch["doc_stops"])
        offsets = np.append(
            0,
            len(leftover_tokens)
            + doc_stops.owners * sequences.type.list_size
            + doc_stops.values,
        )
        tokens = np.append(
            leftover_tokens,
            sequences.flatten().filter(batch["attention_mask"].flatten()).to_numpy(),
        )
        token_ids = RaggedArray(tokens[: offsets[-1]], offsets)
        leftover_tokens = tokens[offsets[-1] :]
        yield {
            "doc_id": batch["doc_ids"].flatten(),
            "start": corpus_offset + offsets[:-1],
            "n_tokens": token_ids.lengths,
            "ids": token_ids.to_binary(),
        }
        corpus_offset += offsets[-1]
