"""Read and write a corpus as flat token id files that can be memory-mapped for training.

Each shard has three files: `NAME.bin` holds little-endian unsigned token ids (two bytes each if the vocabulary fits,
otherwise four), `NAME.idx` holds the unsigned 64-bit offset of every document plus the end offset, and `NAME.ids` holds
the document ids in Arrow format. The `manifest` Parquet table lists each shard with its `base`, the total token count
of all earlier shards. Only listed shards are read, so orphan files from failed or duplicate task attempts are harmless.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import feather, fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from shoptrail.llm.arrays import to_binary_array, lengths_to_offsets
from shoptrail.llm.tasks import Batches, map_batches, resolve_filesystem, slices
from shoptrail.llm.tokens import (
    Encoder,
    sanitized_text,
    encoder_for,
    broadcast_tokenizer,
)
from shoptrail.operators.prefix_sums import with_exclusive_prefix_sum
from shoptrail.operators.skew import get_shuffle_partitions
from shoptrail.reuse import materialize, write_and_read

_SHARD_SCHEMA = (
    "part int, part_no int, name string, id_bytes int, n_documents long, n_tokens long"
)
_IDS_PER_READ = 1 << 20


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_tokens: int = 1 << 28,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, write the ids in ascending `doc_id` order, and return the manifest.

    A shard is closed once it has at least `shard_tokens` tokens; documents never span shards. A null or empty text is
    written as just `end_id`. Duplicate rows are preserved, rows with the same id are ordered by text hash, and null
    ids sort first. Other columns are ignored, empty input produces an empty manifest, and an existing manifest is not
    overwritten.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)

    def write_partition(batches: Batches) -> Iterator[list]:
        batch_iter = slices(batches, "text")
        partition_id = TaskContext.get().partitionId()
        for shard_index, first_batch in enumerate(batch_iter):
            encoder, name = (
                encoder_for(tokenizer_broadcast.value),
                f"tokens-{partition_id:05}-{shard_index:03}-{uuid.uuid4().hex}",
            )
            counts = _write_shard(
                f"{output_dir}/{name}",
                chain([first_batch], batch_iter),
                encoder,
                end_id,
                shard_tokens,
            )
            yield [
                [value]
                for value in (
                    partition_id,
                    shard_index,
                    name,
                    encoder.id_type.itemsize,
                    *counts,
                )
            ]

    sort_keys = ["doc_id", "text_hash"]
    texts_df = docs_df.select(col("doc_id").cast("long"), sanitized_text()).withColumn(
        "text_hash", xxhash64("text")
    )
    # Salt with the source partition id so that duplicate rows can spread across range partitions.
    partitioned_df = texts_df.withColumn(
        "origin", spark_partition_id()
    ).repartitionByRange(*sort_keys, "origin")
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).select("doc_id", "text")
    shards_df = materialize(
        map_batches(sorted_df, write_partition, _SHARD_SCHEMA), "shards"
    )
    manifest_df = with_exclusive_prefix_sum(
        shards_df, ["part", "part_no"], col("n_tokens"), "base"
    )
    return write_and_read(manifest_df, f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per stored document with `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers, regardless of their width on disk.
    """

    def read_shards(batches: Batches) -> Iterator[list]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            token_ids, offsets, doc_ids = open_shard(
                f"{input_dir}/{shard['name']}", shard["id_bytes"]
            )
            batch_starts = np.unique(offsets[:-1] // _IDS_PER_READ, return_index=True)[
                1
            ]
            for start, end in zip(batch_starts, [*batch_starts[1:], len(doc_ids)]):
                bounds = offsets[start : end + 1].astype(np.int64)
                uint32_ids = to_binary_array(
                    token_ids[bounds[0] : bounds[-1]].astype("<u4"), bounds - bounds[0]
                )
                yield [
                    doc_ids[start:end],
                    shard["base"] + bounds[:-1],
                    np.diff(bounds),
                    uint32_ids,
                ]

    manifest_df = spark.read.schema(f"{_SHARD_SCHEMA}, base long").parquet(
        f"{input_dir}/manifest"
    )
    partitioned_df = manifest_df.repartitionByRange(
        get_shuffle_partitions(manifest_df), "base"
    )
    return map_batches(
        partitioned_df,
        read_shards,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def open_shard(
    path_prefix: str, id_bytes: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Load a shard's token ids, offsets and document ids. Local files are memory-mapped; remote ones are fetched."""
    filesystem, path = resolve_filesystem(path_prefix)
    open_file = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    with open_file(f"{path}.bin") as bin_file, open_file(
        f"{path}.idx"
    ) as idx_file, open_file(f"{path}.ids") as ids_file:
        return (
            np.frombuffer(bin_file.read_buffer(), f"<u{id_bytes}"),
            np.frombuffer(idx_file.read_buffer(), "<u8"),
            feather.read_table(ids_file)["doc_id"].combine_chunks(),
        )


def _write_shard(
    path_prefix: str, batches: Batches, encoder: Encoder, end_id: int, shard_tokens: int
) -> tuple[int, int]:
    """Write batches until the shard is full, and return its document and token counts."""
    filesystem, path = resolve_filesystem(path_prefix)
    filesystem.create_dir(path.rpartition("/")[0])
    doc_ids, lengths, tokens_written = [], [], 0
    with filesystem.open_output_stream(f"{path}.bin") as file:
        for batch in batches:
            token_ids, offsets = encoder.encode(batch["text"], end_id)
            file.write(token_ids)
            doc_ids += batch["doc_id"].to_pylist()
            lengths.append(np.diff(offsets))
            tokens_written += len(token_ids)
            if tokens_written >= shard_tokens:
                break
    with filesystem.open_output_stream(f"{path}.idx") as file:
        file.write(lengths_to_offsets(np.concatenate(lengths)).astype("<u8"))
    with filesystem.open_output_stream(f"{path}.ids") as file:
        feather.write_feather(
            pa.table({"doc_id": pa.array(doc_ids, pa.int64())}),
            file,
            compression="uncompressed",
        )
    return len(doc_ids), tokens_written
