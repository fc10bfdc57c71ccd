"""Read and write a corpus as flat files of token IDs that a trainer can memory-map.

The corpus is range-partitioned into shards by ``doc_id``. Each shard has three files:

- ``<name>.tokens``: token IDs as little-endian unsigned integers, 16-bit if the vocabulary fits, otherwise 32-bit;
- ``<name>.offsets``: unsigned 64-bit token offsets into that file, one per document start plus a final end offset;
- ``<name>.doc_ids``: document IDs as an Arrow IPC stream.

The ``manifest`` Parquet table lists each shard with its ``base``, the number of tokens in all preceding shards.
It is written last and is valid only once its success marker exists. Each task attempt writes its own files, and
only attempts that Spark commits are listed, so a lost executor or an aborted job cannot corrupt what readers see.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from hearthmap.llm.arrays import (
    to_arrow_binary,
    release_memory,
    slices,
    iter_text_chunks,
)
from hearthmap.llm.tokenizer import BATCH_BYTES, Encoder, make_encoder_getter
from hearthmap.operators.joins import repartition_across_cores
from hearthmap.scratch import hadoop_path

SHARDS_SCHEMA = (
    "shard bigint, name string, id_bytes bigint, documents bigint, tokens bigint"
)
DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
DOC_IDS_SCHEMA = pa.schema([("doc_id", pa.int64())])

TOKENS_PER_READ = 2**21

SUCCESS_MARKER = "manifest/_FINISHED"


class Shard:
    """Reader for a shard's ``tokens``, ``offsets`` and ``doc_ids``. Memory-maps local files, otherwise uses range reads."""

    def __init__(self, folder: str, name: str, id_bytes: int):
        file_system, root = fs.FileSystem.from_uri(folder)
        open_file = (
            pa.memory_map
            if isinstance(file_system, fs.LocalFileSystem)
            else file_system.open_input_file
        )
        self.id_bytes = id_bytes
        self.offsets = np.frombuffer(
            open_file(f"{root}/{name}.offsets").read_buffer(), "<u8"
        )
        self.doc_ids = (
            pa.ipc.open_stream(open_file(f"{root}/{name}.doc_ids"))
            .read_all()["doc_id"]
            .combine_chunks()
        )
        self._tokens = open_file(f"{root}/{name}.tokens")

    def tokens(self, start_doc: int, end_doc: int) -> np.ndarray:
        """Return the token IDs for document indices ``[start_doc, end_doc)``, as a zero-copy view if memory-mapped."""
        start_byte, end_byte = (
            int(self.offsets[doc_index]) * self.id_bytes
            for doc_index in (start_doc, end_doc)
        )
        self._tokens.seek(start_byte)
        return np.frombuffer(
            self._tokens.read_buffer(end_byte - start_byte), f"<u{self.id_bytes}"
        )


def write_token_files(
    docs: DataFrame, folder: str, end_id: int, tokenizer_path: str | None = None
) -> None:
    """Tokenize each document, append ``end_id`` and write the token IDs to ``folder`` in ascending ``doc_id`` order.

    The texts are shuffled once and encoded once. Shard base offsets are prefix sums of the shards' token counts.
    ``folder`` must be accessible to all executors and must not already contain a completed corpus.

    Null or empty text produces only ``end_id``, and long texts are not truncated. Null document IDs sort first.
    Rows with a duplicate ``doc_id`` are all written, ordered by a hash of their text. Other columns are
    ignored, and empty input produces a manifest with no shards.
    """
    spark = docs.sparkSession
    file_system, marker_path = hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    if file_system.exists(marker_path):
        raise FileExistsError(f"{folder} already holds token files")
    manifest_path = marker_path.getParent()
    if file_system.exists(manifest_path):
        file_system.rename(
            manifest_path, manifest_path.suffix(f".unfinished-{uuid.uuid4().hex[:12]}")
        )
    typed_docs = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    sort_keys = "doc_id", xxhash64("text")
    write_partition = partial(
        _write_shard,
        _qualify_uri(spark, folder),
        make_encoder_getter(spark, end_id, tokenizer_path),
    )
    shards = (
        typed_docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, SHARDS_SCHEMA)
    )
    # An unpartitioned window is safe here because there is only one row per task.
    base_offset = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    shards.withColumn("base", base_offset).write.parquet(f"{folder}/manifest")
    file_system.create(marker_path).close()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with its ``start`` offset in the corpus and its 32-bit little-endian ``token_ids``."""
    file_system, marker_path = hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    if not file_system.exists(marker_path):
        raise FileNotFoundError(f"{folder} holds no finished token files")
    manifest = spark.read.schema(f"{SHARDS_SCHEMA}, base bigint").parquet(
        f"{folder}/manifest"
    )
    return repartition_across_cores(manifest, "shard").mapInArrow(
        partial(_read_shards, _qualify_uri(spark, folder)), DOCUMENTS_SCHEMA
    )


def _qualify_uri(spark: SparkSession, folder: str) -> str:
    file_system, path = hadoop_path(spark, folder)
    return file_system.makeQualified(path).toUri().toASCIIString()


def _write_shard(
    folder: str, get_encoder: Callable[[], Encoder], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encoder = get_encoder()
    shard_id = TaskContext.get().partitionId()
    name = f"{shard_id:07d}-{uuid.uuid4().hex[:12]}"
    file_system, root = fs.FileSystem.from_uri(folder)
    file_system.create_dir(root)
    num_docs = num_tokens = 0
    with (
        file_system.open_output_stream(f"{root}/{name}.tokens") as tokens_file,
        file_system.open_output_stream(f"{root}/{name}.offsets") as offsets_file,
        file_system.open_output_stream(f"{root}/{name}.doc_ids") as doc_ids_file,
        pa.ipc.new_stream(doc_ids_file, DOC_IDS_SCHEMA) as doc_ids_writer,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            doc_ids_writer.write_batch(
                pa.record_batch([batch["doc_id"]], schema=DOC_IDS_SCHEMA)
            )
            num_docs += len(batch)
            for texts in iter_text_chunks(batch["text"], BATCH_BYTES):
                token_ids, offsets = encoder.encode(texts)
                tokens_file.write(token_ids)
                offsets_file.write((num_tokens + offsets[1:]).astype("<u8"))
                num_tokens += len(token_ids)
    release_memory()
    manifest_entry = {
        "shard": shard_id,
        "name": name,
        "id_bytes": encoder.id_type.itemsize,
        "documents": num_docs,
    }
    yield pa.RecordBatch.from_pylist([{**manifest_entry, "tokens": num_tokens}])


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for manifest_entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = Shard(folder, manifest_entry["name"], manifest_entry["id_bytes"])
        offsets = shard.offsets.astype(np.int64)
        for start_doc, end_doc in slices(offsets, TOKENS_PER_READ):
            batch_offsets = offsets[start_doc : end_doc + 1]
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids[start_doc:end_doc],
                    "start": manifest_entry["base"] + batch_offsets[:-1],
                    "n_tokens": np.diff(batch_offsets),
                    "token_ids": to_arrow_binary(
                        shard.tokens(start_doc, end_doc).astype("<u4"),
                        batch_offsets - batch_offsets[0],
                    ),
                }
            )
