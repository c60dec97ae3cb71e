"""Extract the main text of web pages by detecting boilerplate repeated across a host's pages.

The token streams of a host's pages are concatenated, and a suffix array finds long substrings that occur on
multiple pages. These repeats are removed, and `articles` selects the article from the remaining unique text. A token
is a sentence, or an entire shorter block, identified by a hash of its text, its slot in the markup and its host.

Tokens are therefore host-specific, so no shuffle by host is needed. Hosts of any size go through the same steps:

1. Pages are parsed once, in batches within their existing partitions, and each batch builds its own suffix array.
2. The suffix arrays are merged by partitioning their intervals by prefix and sorting them by tokens. A menu that
   appears on a million pages contributes only one row per batch.
3. Each batch marks its repeats and computes partial sums of each slot's uniqueness, which are merged the same way.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from yearbook.llm.articles import REPEATED_WEIGHT, article_blocks
from yearbook.llm.html_blocks import Block, Container, read_blocks
from yearbook.llm.suffix_array import Intervals
from yearbook.llm.tasks import configure_arrow_batch_size, iter_text_slices
from yearbook.llm.url_filter import extract_host
from yearbook.llm.words import lengths_to_offsets
from yearbook.plans.joins import union_all
from yearbook.plans.scratch import materialize, workspace
from yearbook.plans.tasks import ColumnBatch, flatten_struct_lists, map_batches

_ARROW_TYPES = {str: pa.string(), int: pa.int64(), bool: pa.bool_()}
_PAGE_LAYOUT_TYPE = pa.struct(
    (
        name,
        pa.list_(
            pa.struct(
                (field, _ARROW_TYPES[field_type])
                for field, field_type in record_type.__annotations__.items()
            )
        ),
    )
    for name, record_type in (("blocks", Block), ("containers", Container))
)
_SENTENCE = re.compile(r"[^.!?|·。！？]*[.!?|·。！？]+ ?|.+")
_SLOT_SUM_COLUMNS = ["size", "unique_size", "template_size", "pages"]
_RESULT_SCHEMA = "page_id BIGINT, url STRING, text STRING, repeated_blocks BIGINT, other_blocks BIGINT"


class BoilerplateConfig(NamedTuple):
    """Boilerplate detection thresholds and the maximum number of pages per batch.

    A block is covered if ``covered_share`` of it lies in repeats of at least ``min_chars``. It is part of the
    host's template if those repeats occur on ``template_share`` of the pages and on at least ``template_pages``.
    ``slot_chars`` is added to each block's size, since the same text in the same slot is less likely to be a
    coincidence.
    """

    min_chars: int = 48
    slot_chars: int = 16
    covered_share: float = 0.8
    template_share: float = 0.8
    template_pages: int = 8
    batch_pages: int = 2048


class _TokenStream(NamedTuple):
    """A batch's tokens, each with its size, block index and page index. Each page starts with a host token."""

    tokens: np.ndarray
    sizes: np.ndarray
    blocks: np.ndarray
    pages: np.ndarray

    @classmethod
    def of(cls, pages: pa.Table, repeats: BoilerplateConfig) -> Self:
        block_pages, fields = flatten_struct_lists(pages["blocks"].combine_chunks())
        hosts = pages["host"].to_numpy().view(np.uint64)
        seeds = hosts[block_pages] ^ fields["slot"].view(np.uint64)
        sentences = [_SENTENCE.findall(text) for text in fields["text"]]
        tokens = [
            xxh3_64_intdigest(sentence.encode(), seed)
            for block, seed in zip(sentences, seeds.tolist())
            for sentence in block
        ]
        counts = np.fromiter(map(len, sentences), np.int64)
        sizes = np.fromiter(
            (len(sentence) for block in sentences for sentence in block), np.int64
        )
        block_indices = np.arange(len(counts))
        sizes[lengths_to_offsets(counts)[:-1]] += repeats.slot_chars
        block_indices = np.repeat(block_indices, counts)
        page_indices = np.arange(len(hosts))
        columns = (
            np.array(tokens, np.uint64),
            sizes,
            block_indices,
            block_pages[block_indices],
        )
        page_starts = np.searchsorted(columns[-1], page_indices)
        return cls(
            *map(
                np.insert,
                columns,
                [page_starts] * 4,
                (hosts, repeats.min_chars, -1, page_indices),
            )
        )

    def intervals(self, repeats: BoilerplateConfig) -> Intervals:
        """Build the suffix array intervals. A host token is its own segment, so its count is the host's page count."""
        return Intervals.of(
            self.tokens,
            self.sizes,
            2 * self.pages + (self.blocks >= 0),
            repeats.min_chars,
        )


def extract_main_text(
    pages: DataFrame, repeats: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Return page_id, url, main text and removed block counts for each row of ``pages`` (page_id, url, html).

    The text is the article's blocks in page order, one per line. ``repeated_blocks`` counts the removed blocks
    covered by repeats, and ``other_blocks`` counts the rest. All counts and ratios are computed over the whole
    host, so results do not depend on partitioning or batching.

    Null, empty or text-free HTML produces an empty string. Pages are never truncated, and ties between articles
    on a page go to the first. Pages without a host are treated as one group. Duplicate rows and rows with a null
    page_id each produce an output row. Other columns are ignored, and empty input returns no rows.
    """
    configure_arrow_batch_size(pages.sparkSession)
    host_hash = F.xxhash64(F.coalesce(extract_host("url"), F.lit(""))).alias("host")
    pages_with_host = pages.select(
        F.col("page_id").cast("long"), "url", host_hash, "html"
    )
    parsed = map_batches(pages_with_host, _parse_pages, "pages BINARY", repeats)
    batches = materialize(
        parsed.withColumn("batch", F.monotonically_increasing_id()), "batches"
    )
    with workspace(pages.sparkSession, "repeats") as checkpoint:
        intervals = _map_page_batches(
            batches,
            _list_intervals,
            "batch BIGINT, place INT, tokens BINARY, count BIGINT",
            repeats,
        )
        buckets = [
            intervals.filter(F.pmod(F.xxhash64("tokens"), F.lit(2)) == bucket_id)
            for bucket_id in range(2)
        ]
        # Only one hash bucket is on disk at a time, and few of its intervals pass the repeat filter.
        repeated = [
            checkpoint(
                _with_global_sums(bucket, "tokens", ["count"]).filter("count > 1"),
                "repeated",
            )
            for bucket in buckets
        ]
        counts = _group_by_batch(union_all(*repeated), "counts")
        schema = f"batch BIGINT, marks BINARY, slots ARRAY<STRUCT<slot BIGINT, {' BIGINT, '.join(_SLOT_SUM_COLUMNS)} BIGINT>>"
        marked = checkpoint(
            _map_page_batches(
                batches.join(counts, "batch", "left"), _mark_repeats, schema, repeats
            ),
            "marked",
        )
        slot_sums = marked.selectExpr(
            "batch", "posexplode(slots) AS (place, sums)"
        ).select("batch", "place", "sums.*")
        slot_totals = _group_by_batch(
            _with_global_sums(slot_sums, "slot", _SLOT_SUM_COLUMNS), "slots"
        )
        batch_stats = materialize(
            marked.drop("slots").join(slot_totals, "batch", "left"), "marks"
        )
    return _map_page_batches(
        batches.join(batch_stats, "batch"), _assemble_articles, _RESULT_SCHEMA
    )


def _with_global_sums(df: DataFrame, key: str, sum_columns: list[str]) -> DataFrame:
    """Replace each row's per-batch values in ``sum_columns`` with the totals for its ``key`` across all batches."""
    return df.select(
        "batch",
        "place",
        *[
            F.sum(name).over(Window.partitionBy(key)).alias(name)
            for name in sum_columns
        ],
    )


def _group_by_batch(df: DataFrame, output_column: str) -> DataFrame:
    return df.groupBy("batch").agg(
        F.sort_array(F.collect_list(F.struct(*df.columns[1:]))).alias(output_column)
    )


def _map_page_batches(
    batches: DataFrame, func: Callable[..., ColumnBatch], schema: str, *args
) -> DataFrame:
    """Call ``func(row, pages, *args)`` on each batch's row and its deserialized pages."""

    def process_batches(parts: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for row in (
            record_batch[index : index + 1]
            for record_batch in parts
            for index in range(len(record_batch))
        ):
            yield func(row, _deserialize_table(row["pages"]), *args)

    return map_batches(batches, process_batches, schema)


def _parse_pages(
    parts: Iterator[pa.RecordBatch], repeats: BoilerplateConfig
) -> Iterator[ColumnBatch]:
    for record_batch in parts:
        for html_slice in iter_text_slices(record_batch["html"]):
            pages = pa.Table.from_struct_array(
                pa.array(map(read_blocks, html_slice.to_pylist()), _PAGE_LAYOUT_TYPE)
            )
            for name in ("page_id", "url", "host"):
                pages = pages.append_column(name, record_batch[name][: len(html_slice)])
            record_batch = record_batch[len(html_slice) :]
            yield {
                "pages": [
                    _serialize_table(batch)
                    for batch in pages.to_batches(repeats.batch_pages)
                ]
            }


def _list_intervals(
    row: pa.RecordBatch, pages: pa.Table, repeats: BoilerplateConfig
) -> ColumnBatch:
    tokens, counts, *_ = _TokenStream.of(pages, repeats).intervals(repeats)
    positions = np.arange(len(counts), dtype=np.int32)
    return {
        "batch": pa.repeat(row["batch"][0], len(counts)),
        "place": positions,
        "tokens": tokens,
        "count": counts,
    }


def _mark_repeats(
    row: pa.RecordBatch, pages: pa.Table, repeats: BoilerplateConfig
) -> ColumnBatch:
    """Compute each block's size and repeat coverage flags, plus per-slot sums in ascending slot order."""
    stream = _TokenStream.of(pages, repeats)
    intervals = stream.intervals(repeats)
    repeated = flatten_struct_lists(row["counts"].drop_null())[1]
    intervals.pages[repeated["place"]] = repeated["count"]
    page_counts = intervals.spread(intervals.pages, len(stream.tokens))
    is_text = stream.blocks >= 0
    host_page_counts = page_counts[~is_text][stream.pages]

    def get_covered_size(min_pages: np.ndarray | int) -> np.ndarray:
        return np.bincount(
            stream.blocks[is_text], (stream.sizes * (page_counts >= min_pages))[is_text]
        )

    size = get_covered_size(1)
    template_pages = np.maximum(
        repeats.template_pages, repeats.template_share * host_page_counts
    )
    covered, in_template = (
        get_covered_size(count) >= repeats.covered_share * size
        for count in (2, template_pages)
    )
    block_stats = pa.record_batch(
        {
            "size": size - repeats.slot_chars,
            "covered": covered,
            "in_template": in_template,
        }
    )

    blocks = pages["blocks"].combine_chunks()
    slots, slot_indices = np.unique(
        blocks.flatten().field("slot").to_numpy(), return_inverse=True
    )
    sums = [
        np.bincount(slot_indices, block_stats["size"].to_numpy() * mask)
        for mask in (True, ~covered, in_template)
    ]
    sums.append(
        np.bincount(
            np.unique(slot_indices << 32 | blocks.value_parent_indices().to_numpy())
            >> 32
        )
    )
    sums = pa.StructArray.from_arrays(
        [slots, *np.array(sums, np.int64)], ["slot", *_SLOT_SUM_COLUMNS]
    )
    return {
        "batch": row["batch"],
        "marks": [_serialize_table(block_stats)],
        "slots": pa.ListArray.from_arrays([0, len(sums)], sums),
    }


def _assemble_articles(row: pa.RecordBatch, pages: pa.Table) -> ColumnBatch:
    """Select and concatenate each page's article blocks.

    The total weight of a page's blocks in a slot is that slot's average amount of unique text per page of the
    host, so a long comment thread doesn't outweigh a short article.
    """
    block_pages, blocks = flatten_struct_lists(pages["blocks"].combine_chunks())
    block_stats = _deserialize_table(row["marks"])
    texts = blocks.pop("text")
    blocks |= {name: block_stats[name].to_numpy() for name in block_stats.column_names}
    slot_indices = np.unique(blocks["slot"], return_inverse=True)[1]
    slot_totals = {
        name: sums[slot_indices]
        for name, sums in flatten_struct_lists(row["slots"].drop_null())[1].items()
    }
    blocks |= {
        f"{kind}_share": slot_totals[f"{kind}_size"] / slot_totals["size"]
        for kind in ("unique", "template")
    }
    slot_page_groups = np.unique(slot_indices << 32 | block_pages, return_inverse=True)[
        1
    ]
    raw_weights = blocks["size"] * np.where(blocks["covered"], REPEATED_WEIGHT, 1)
    slot_weights = (
        slot_totals["size"]
        / slot_totals["pages"]
        * (blocks["unique_share"] + REPEATED_WEIGHT)
    )
    blocks["weight"] = (
        slot_weights
        * raw_weights
        / np.bincount(slot_page_groups, raw_weights)[slot_page_groups]
    )

    def split_by_page(
        page_indices: np.ndarray, columns: dict[str, np.ndarray]
    ) -> list[np.ndarray]:
        records = np.rec.fromarrays(list(columns.values()), names=list(columns)).view(
            np.ndarray
        )
        return np.split(
            records, np.searchsorted(page_indices, np.arange(1, len(pages)))
        )

    def count_per_page(mask: np.ndarray) -> np.ndarray:
        return np.bincount(block_pages[mask], minlength=len(pages))

    containers = split_by_page(
        *flatten_struct_lists(pages["containers"].combine_chunks())
    )
    in_article = np.concatenate(
        [*map(article_blocks, split_by_page(block_pages, blocks), containers)]
    )
    return {
        "page_id": pages["page_id"].combine_chunks(),
        "url": pages["url"].combine_chunks(),
        "text": [
            "\n".join(article)
            for article in np.split(
                texts[in_article], np.cumsum(count_per_page(in_article))[:-1]
            )
        ],
        "repeated_blocks": count_per_page(~in_article & blocks["covered"]),
        "other_blocks": count_per_page(~in_article & ~blocks["covered"]),
    }


def _serialize_table(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 7), use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_table(serialized: pa.Array) -> pa.Table:
    return pa.ipc.open_stream(
        serialized[0].as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
