"""Store a corpus as binary token files, encoding the most frequent tokens in one byte.

Token ids are replaced by their frequency rank in the corpus and encoded with `stream_vbyte`. Folder layout:

- ``vocabulary``: the token id for each rank, as little-endian uint32 values.
- ``shard-N.control`` and ``shard-N.data``: the two encoded streams. Each document starts on a new control byte.
- ``shard-N.index``: one `INDEX_ENTRY` per document, used to derive its offsets in both streams.
- ``manifest``: one JSON line per shard, including its global token offset. Written last.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearbook.llm import stream_vbyte
from yearbook.llm.shards import plan_balanced_shards
from yearbook.llm.tasks import (
    resolve_empty_folder,
    open_input,
    open_output,
    configure_arrow_batch_size,
    broadcast_model,
    split_by_size,
    iter_text_slices,
)
from yearbook.llm.text_encoder import TextEncoder
from yearbook.llm.words import lengths_to_offsets
from yearbook.plans.scratch import workspace
from yearbook.plans.tasks import ColumnBatch, map_batches
from yearbook.sources import files

INDEX_ENTRY = np.dtype(
    [("doc_id", "<i8"), ("tokens", "<i8"), ("data_bytes", "<i8"), ("has_id", "?")]
)

_MANIFEST_SCHEMA = "shard BIGINT, documents BIGINT, tokens BIGINT, start BIGINT"
_STAGING_SCHEMA = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.uint32())})
_TOKENS_PER_BATCH = 2**20


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    shard_documents: int = 16_384,
    shard_bytes: int = 64 * 2**20,
) -> None:
    """Tokenize ``documents`` (doc_id, text), append ``end_id`` to each, and write them to a new folder in doc_id order.

    `plan_balanced_shards` range-partitions the texts into shards of about ``shard_documents`` short texts or
    ``shard_bytes`` of long ones. Each shard is tokenized once into a staging file. Token ids are then ranked by
    global frequency, with ties going to the lower id, and each staging file is streamed into its shard files.
    The output is independent of input row order and partitioning.

    Null text is treated as empty and encodes to just the end id. Texts are never truncated. Null doc_ids sort
    first, and rows with duplicate doc_ids are all written, ordered by text hash. Other columns are ignored.
    Empty input produces a folder with no shards.
    """
    spark = documents.sparkSession
    configure_arrow_batch_size(spark)
    folder = resolve_empty_folder(spark, folder)
    encoder = broadcast_model(spark, TextEncoder(tokenizer_file))
    keyed_df = documents.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text"
    )
    sort_keys = ["doc_id", "version"]
    weight = F.greatest(
        F.octet_length("text").cast("long"),
        F.lit(max(shard_bytes // shard_documents, 1)),
    )

    with workspace(spark, "tokens") as checkpoint, files.temporary_folder(
        spark, folder, "drafts"
    ) as staging_dir:
        weights_df = checkpoint(
            keyed_df.select(*sort_keys, weight.alias("load")), "loads"
        )
        ranges = plan_balanced_shards(
            weights_df,
            sort_keys,
            shard_bytes,
            at_least=spark.sparkContext.defaultParallelism,
        )
        sorted_df = ranges.deal(keyed_df, sort_keys, F.lit(0)).sortWithinPartitions(
            *sort_keys
        )
        n_shards = len(ranges.cuts) + 1

        schema = "shard BIGINT, id BIGINT, uses BIGINT"
        counts_df = checkpoint(
            map_batches(
                sorted_df, _write_staging_file, schema, staging_dir, encoder, end_id
            ),
            "uses",
        )
        # Safe to collect: at most one row per entry in the tokenizer's vocabulary.
        totals = counts_df.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
        vocabulary = (
            totals.sort_by([("uses", "descending"), ("id", "ascending")])["id"]
            .to_numpy()
            .astype("<u4")
        )
        with open_output(f"{folder}/vocabulary") as file:
            file.write(vocabulary.tobytes())

        schema = "shard BIGINT, documents BIGINT, tokens BIGINT"
        staged_df = _repartition_by_shard(
            counts_df.filter(F.col("id") == end_id).select("shard"), n_shards
        )
        shards_df = map_batches(
            staged_df, _write_shards, schema, staging_dir, folder, end_id, vocabulary
        )
        token_offset = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
        shards_df.withColumn("start", token_offset).write.json(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files into one row per document: doc_id, start (global token offset), n_tokens and ids.

    ``ids`` holds the original token ids, including the end id, as little-endian uint32 values.
    """
    folder = files.qualify_path(spark, str(folder))
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).json(f"{folder}/manifest")
    shards_df = _repartition_by_shard(manifest_df, manifest_df.count())
    return map_batches(
        shards_df,
        _read_shards,
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
        folder,
    )


def _repartition_by_shard(shards_df: DataFrame, n_shards: int) -> DataFrame:
    return shards_df.repartitionById(max(n_shards, 1), F.col("shard").cast("int"))


def _write_staging_file(
    batches: Iterator[pa.RecordBatch], drafts: str, encoder: Broadcast, end_id: int
) -> Iterator[ColumnBatch]:
    """Tokenize a partition into a compressed Arrow staging file under ``drafts`` and yield its token counts."""
    shard_id = TaskContext.get().partitionId()
    token_counts = np.zeros(end_id + 1, np.int64)
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with open_output(f"{drafts}/{shard_id}") as file, pa.ipc.new_stream(
        file, _STAGING_SCHEMA, options=options
    ) as writer:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_text_slices(batch["text"]):
                ids, lengths = encoder.value.encode(texts)
                id_lists = pa.ListArray.from_arrays(
                    lengths_to_offsets(lengths).astype(np.int32), ids
                )
                writer.write(
                    pa.record_batch([doc_ids[: len(texts)], id_lists], _STAGING_SCHEMA)
                )
                doc_ids = doc_ids[len(texts) :]
                slice_counts = np.bincount(ids, minlength=len(token_counts))
                token_counts = slice_counts + np.pad(
                    token_counts, (0, len(slice_counts) - len(token_counts))
                )
            token_counts[end_id] += batch.num_rows
    used_ids = np.flatnonzero(token_counts)
    yield {
        "shard": np.full(len(used_ids), shard_id),
        "id": used_ids,
        "uses": token_counts[used_ids],
    }


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    drafts: str,
    folder: str,
    end_id: int,
    vocabulary: np.ndarray,
) -> Iterator[ColumnBatch]:
    ranks = np.zeros(vocabulary.max(initial=0) + 1, np.uint32)
    ranks[vocabulary] = np.arange(len(vocabulary))
    for shard_id in chain.from_iterable(
        batch["shard"].to_pylist() for batch in batches
    ):
        n_documents = n_tokens = 0
        with open_input(f"{drafts}/{shard_id}") as staging_file, ExitStack() as stack:
            outputs = [
                stack.enter_context(open_output(path))
                for path in _shard_paths(folder, shard_id)
            ]
            for staged_batch in pa.ipc.open_stream(staging_file):
                ids, lengths = (
                    staged_batch["ids"].flatten().to_numpy(),
                    staged_batch["ids"].value_lengths().to_numpy(),
                )
                for file, content in zip(
                    outputs,
                    _pack_documents(
                        staged_batch["doc_id"], ranks[ids], lengths, ranks[end_id]
                    ),
                ):
                    file.write(content.tobytes())
                n_documents, n_tokens = n_documents + len(lengths), n_tokens + len(
                    ids
                ) + len(lengths)
        yield {"shard": [shard_id], "documents": [n_documents], "tokens": [n_tokens]}


def _pack_documents(
    doc_ids: pa.Array, ranks: np.ndarray, lengths: np.ndarray, end_rank: int
) -> tuple[np.ndarray, ...]:
    """Return index entries, control bytes and data bytes, padding each document's last group with the end token."""
    group_counts = _count_vbyte_groups(lengths + 1)
    end_positions = np.repeat(
        np.cumsum(lengths), stream_vbyte.GROUP * group_counts - lengths
    )
    control, data = stream_vbyte.encode(np.insert(ranks, end_positions, end_rank))
    data_bytes = np.add.reduceat(
        stream_vbyte.data_sizes(control), lengths_to_offsets(group_counts)[:-1]
    )
    fields = (
        doc_ids.fill_null(0).to_numpy(),
        lengths + 1,
        data_bytes,
        doc_ids.is_valid().to_numpy(zero_copy_only=False),
    )
    return np.rec.fromarrays(fields, dtype=INDEX_ENTRY), control, data


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[ColumnBatch]:
    with open_input(f"{folder}/vocabulary") as file:
        vocabulary = np.frombuffer(file.read(), "<u4")
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        index_path, control_path, data_path = _shard_paths(folder, shard["shard"])
        with open_input(index_path) as index_file, open_input(
            control_path
        ) as control_file, open_input(data_path) as data_file:
            entries = np.frombuffer(index_file.read(), INDEX_ENTRY)
            token_offsets = shard["start"] + lengths_to_offsets(entries["tokens"])
            for batch_slice in split_by_size(entries["tokens"], _TOKENS_PER_BATCH):
                batch_entries = entries[batch_slice]
                group_counts = _count_vbyte_groups(batch_entries["tokens"])
                streams = control_file.read(group_counts.sum()), data_file.read(
                    batch_entries["data_bytes"].sum()
                )
                ids = vocabulary[
                    stream_vbyte.decode(
                        *(np.frombuffer(stream, np.uint8) for stream in streams)
                    )
                ]
                doc_spans = zip(
                    (stream_vbyte.GROUP * lengths_to_offsets(group_counts)).tolist(),
                    batch_entries["tokens"].tolist(),
                )
                yield {
                    "doc_id": pa.array(
                        batch_entries["doc_id"].copy(), mask=~batch_entries["has_id"]
                    ),
                    "start": token_offsets[batch_slice],
                    "n_tokens": batch_entries["tokens"].copy(),
                    "ids": [
                        ids[offset : offset + length].tobytes()
                        for offset, length in doc_spans
                    ],
                }


def _count_vbyte_groups(token_counts: np.ndarray) -> np.ndarray:
    return -(-token_counts // stream_vbyte.GROUP)


def _shard_paths(folder: str, shard_id: int) -> list[str]:
    return [
        f"{folder}/shard-{shard_id:06}.{extension}"
        for extension in ("index", "control", "data")
    ]
