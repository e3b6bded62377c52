"""Join a corpus's words or n-grams to a table too large to broadcast, without exploding to one row per occurrence.

Documents are grouped into blocks of adjacent rows. Each block emits one lookup request per distinct key, the caller
resolves the requests with regular joins, and the results are co-partitioned with the block's texts. Texts and lookup
results are compressed, so the corpus is shuffled once, at about a third of its size. Blocks are assigned by storage
position rather than content, so frequent words, large sources and duplicates cannot cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.llm import arrays
from skyledger.scratch import materialize

BLOCK_ROWS = 16_384

# Bytes of lookup results that a task buffers before serializing them. Texts are serialized in smaller chunks.
_BUFFER_BYTES = 12 << 20
_PACK_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_PACK_SCHEMA = "block long, is_text boolean, pack binary"

# Maps an array of keys to their values.
Lookup = Callable[[pa.Array], pa.Array]


def assign_blocks(
    docs_df: DataFrame, passthrough_cols: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Assign a block ID to each row, returning `block`, `text` and a `carried` struct of `passthrough_cols`.

    A block is a row range within one Parquet file, so assignment is deterministic across scans and task retries.
    Input that is not backed by Parquet files is materialized first. Invalid UTF-8 bytes are replaced with U+FFFD.

    Also sets a small Arrow batch size unless the session already configures one. A task holds several off-heap copies
    of each batch, which can exceed the container memory limit at Spark's default of 64 MB.
    """
    conf = docs_df.sparkSession.conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, None) or _BATCH_BYTES)

    def add_block_id(df: DataFrame) -> DataFrame:
        metadata = df.metadataColumn("_metadata")
        block_id = F.xxhash64(
            metadata["file_path"], F.floor(metadata["row_index"] / block_rows)
        )
        text = F.make_valid_utf8("text").alias("text")
        return df.select(
            block_id.alias("block"), text, F.struct(*passthrough_cols).alias("carried")
        )

    try:
        return add_block_id(docs_df)
    except AnalysisException:
        return add_block_id(
            materialize(
                docs_df.select(*dict.fromkeys([*passthrough_cols, "text"])), "texts"
            )
        )


def requests(
    blocks_df: DataFrame, extract_keys: Callable[[pa.Array], pa.Array], key_ddl: str
) -> DataFrame:
    """Return a (block, key) row for each key that `extract_keys` finds in a block. A few duplicates may remain.

    `key_ddl` gives the name and type of the key column.
    """
    key_col = key_ddl.split()[0]

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (
            run
            for batch in _iter_with_memory_release(batches)
            for run in _split_by_block(pa.table(batch))
        )
        for block, block_runs in groupby(runs, key=itemgetter(0)):
            key_chunks = []
            for _, table in block_runs:
                texts = table["text"].combine_chunks().fill_null("")
                key_chunks += [
                    pc.unique(extract_keys(chunk)) for chunk in arrays.chunks(texts)
                ]
                if sum(map(len, key_chunks)) > 3 * len(key_chunks[0]):
                    key_chunks = [pc.unique(pa.chunked_array(key_chunks))]
            keys = pc.unique(pa.chunked_array(key_chunks))
            yield pa.record_batch({"block": pa.repeat(block, len(keys)), key_col: keys})

    return blocks_df.select("block", "text").mapInArrow(
        emit_requests, f"block long, {key_ddl}"
    )


def map_blocks_with_lookup(
    blocks_df: DataFrame,
    lookup_df: DataFrame,
    func: Callable[[pa.Array, Lookup], pa.Array],
    result_ddl: str,
) -> DataFrame:
    """Apply `func` to each chunk of texts and its block's lookup, returning the passthrough columns and the result.

    `result_ddl` gives the name and type of the result column. `lookup_df` must have `block`, a key column and a value
    column, with the key before the value.
    """
    result_field = StructType.fromDDL(result_ddl)[0]
    empty_lookup_table = lookup_df.drop("block").limit(0).toArrow()

    def serialize_lookups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for coalesced in _iter_with_memory_release(_coalesce_batches(batches)):
            for block, table in _split_by_block(coalesced.sort_by("block")):
                yield _serialize_pack(block, False, table)

    def serialize_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_with_memory_release(batches):
            for block, table in _split_by_block(pa.table(batch)):
                sizes = pc.binary_length(table["text"]).fill_null(0).to_numpy()
                for start, end in arrays.chunk_bounds(sizes, _PACK_BYTES):
                    yield _serialize_pack(block, True, table[start:end])

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block = None
        lookup_tables = []
        lookup = None
        for batch in _iter_with_memory_release(batches):
            for block, is_text, pack in zip(
                batch["block"].to_pylist(), batch["is_text"].to_pylist(), batch["pack"]
            ):
                table = pa.ipc.open_stream(pack.as_buffer()).read_all()
                if block != current_block:
                    current_block = block
                    lookup_tables = []
                    lookup = None
                if not is_text:
                    lookup_tables.append(table)
                    continue
                if not lookup:
                    lookup_tables, lookup = [], _build_lookup(
                        pa.concat_tables(lookup_tables or [empty_lookup_table])
                    )
                result = func(table["text"].combine_chunks(), lookup)
                yield pa.record_batch(
                    {"carried": table["carried"].combine_chunks(), "result": result}
                )

    packs_df = lookup_df.mapInArrow(serialize_lookups, _PACK_SCHEMA).unionByName(
        blocks_df.mapInArrow(serialize_texts, _PACK_SCHEMA)
    )
    schema = StructType([blocks_df.schema["carried"]]).add(
        "result", result_field.dataType
    )
    result_df = (
        packs_df.repartition("block")
        .sortWithinPartitions("block", "is_text")
        .mapInArrow(process_blocks, schema)
    )
    return result_df.select("carried.*", F.col("result").alias(result_field.name))


def _build_lookup(lookup_table: pa.Table) -> Lookup:
    """Index a block's key-value pairs once and return a lookup function shared by all of its text chunks."""
    keys = (
        key
        for chunk in lookup_table[0].chunks
        for key in chunk.to_numpy(zero_copy_only=False).tolist()
    )
    key_index = dict(zip(keys, count()))
    values = lookup_table[1].combine_chunks()

    def lookup(query_keys: pa.Array) -> pa.Array:
        encoded = query_keys.dictionary_encode()
        indices = pa.array(
            map(
                key_index.get,
                encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
            ),
            pa.int32(),
        )
        if indices.null_count:
            raise ValueError(
                "the documents changed between two scans; store them first"
            )
        return values.take(indices).take(encoded.indices)

    return lookup


def _iter_with_memory_release(batches: Iterable) -> Iterator:
    """Yield batches, releasing unused memory after each. Arrow would retain it, and workers are reused across tasks."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _split_by_block(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    """Yield (block ID, rows) for each run of consecutive rows in the same block, dropping the `block` column."""
    block_ids = table["block"].to_numpy()
    starts = arrays.find_run_starts(block_ids).tolist()
    for start, end in zip(starts, [*starts[1:], len(block_ids)]):
        yield int(block_ids[start]), table[start:end].drop_columns("block")


def _serialize_pack(block: int, is_text: bool, table: pa.Table) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6), use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return pa.record_batch(
        {"block": [block], "is_text": [is_text], "pack": [sink.getvalue().to_pybytes()]}
    )
