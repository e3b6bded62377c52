"""SentencePiece encoding and decoding, with the encoding lattice built from DataFrame joins.

Each distinct word in the corpus is encoded once. Its substrings are joined to the piece table, the matches are
grouped into the word's lattice, and the Viterbi algorithm finds the minimum-cost path.

For a unigram model, the cost of a path is the sum of its piece costs. Summing the scores of a BPE model would not
produce the expected IDs. BPE greedily applies the best available merge, so its result is the path whose sorted
list of merges is lexicographically smallest. Extending two paths with the same piece preserves that ordering,
so the same algorithm reproduces BPE when merge lists are used as costs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import arrays
from skyledger.llm.blocks import Lookup, assign_blocks, requests, map_blocks_with_lookup
from skyledger.llm.piece_model import ID_BITS, PieceModel

# A path is a flat array, which Spark compares quickly: the cost, then this flag plus the position and ID of each
# piece. Pieces sort after all merges, so when two paths share a prefix, the one with more merges sorts first.
_PIECE_FLAG = 1 << 62


def encode(
    docs: DataFrame, model: PieceModel, passthrough_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return `passthrough_cols` and the `piece_ids` of the full `text` for each input row, including duplicates.

    Null text encodes to null and empty text to an empty array. Empty input produces empty output, and other columns
    are ignored. Ties between equal-cost paths are broken by lowest IDs. The IDs match the SentencePiece library, with
    two exceptions: a literal space marker in the text is encoded as bytes so that it round-trips, and a run of over
    512 bytes with no safe split point, such as one repeated letter, is encoded in chunks of that length.
    """
    return _encode_documents(
        docs, model, passthrough_cols, lambda texts, ids: ids, "piece_ids array<int>"
    )


def encode_with_round_trip_check(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return each row's `doc_id`, `piece_ids`, `n_pieces` and `round_trip` (whether the IDs decode to its text)."""
    detokenizer = model.speller

    def check_round_trip(texts: pa.Array, ids: pa.Array) -> pa.Array:
        n_pieces = ids.value_lengths().fill_null(0).cast(pa.int64())
        round_trip = pc.equal(detokenizer(ids), texts).fill_null(True)
        return arrays.to_struct_array(
            piece_ids=ids, n_pieces=n_pieces, round_trip=round_trip
        )

    result_schema = (
        "checked struct<piece_ids: array<int>, n_pieces: long, round_trip: boolean>"
    )
    return _encode_documents(
        docs, model, ["doc_id"], check_round_trip, result_schema
    ).select("doc_id", "checked.*")


def encode_words(words_df: DataFrame, model: PieceModel) -> DataFrame:
    """Return the `ids` of each distinct, non-empty `word`. Only the vocabulary-sized piece table is broadcast."""
    pieces_df = words_df.sparkSession.createDataFrame(model.pieces)
    max_piece_length = pc.max(pc.utf8_length(model.pieces["piece"])).as_py()
    word = F.col("word")
    start = F.col("start")
    end = F.col("end")
    cost = F.coalesce("cost", F.lit(model.unknown_cost).cast("array<long>"))
    steps = F.array_append(
        cost, F.coalesce("id", F.lit(model.unknown_id)) + _PIECE_FLAG
    )
    lattices_df = (
        words_df.sortWithinPartitions("word")
        .select(word, F.explode(F.sequence(F.lit(1), F.length(word))).alias("end"))
        .select(
            "*",
            F.explode(
                F.sequence(F.greatest(end - max_piece_length, F.lit(0)), end - 1)
            ).alias("start"),
        )
        .join(
            F.broadcast(pieces_df),
            word.substr(start + 1, end - start) == F.col("piece"),
            "left",
        )
        .filter(F.isnotnull("id") | (end == start + 1))
        .select(word, F.struct(end, start, steps.alias("steps")).alias("edge"))
        .groupBy("word")
        .agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    )
    return lattices_df.select(
        word,
        _path_to_ids(_min_cost_path(F.col("edges"), model), word, model).alias("ids"),
    )


def decode(piece_ids: Column, model: PieceModel) -> Column:
    """Decode piece IDs to text, returning null for null input.

    Null, control and out-of-vocabulary IDs are skipped. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    detokenizer = model.speller

    def decode_batch(ids: pa.Array) -> pa.Array:
        return detokenizer(ids)

    return F.arrow_udf(decode_batch, "string")(piece_ids)


def _encode_documents(
    docs: DataFrame,
    model: PieceModel,
    passthrough_cols: Sequence[str],
    postprocess: Callable[..., pa.Array],
    result_schema: str,
) -> DataFrame:
    """Return `passthrough_cols` and the column defined by `result_schema`, computed by `postprocess(texts, ids)`."""
    pre_tokenizer = model.cutter

    def encode_batch(texts: pa.Array, lookup_ids: Lookup) -> pa.Array:
        words, offsets = pre_tokenizer(texts.fill_null(""))
        ids = lookup_ids(words)
        return postprocess(
            texts,
            pa.ListArray.from_arrays(
                ids.offsets.take(offsets), ids.values, mask=texts.is_null()
            ),
        )

    blocks_df = assign_blocks(docs, passthrough_cols)
    # A lattice is about 100x the size of its word, so use more partitions. An explicit count prevents coalescing.
    num_partitions = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    requests_df = requests(
        blocks_df, lambda texts: pre_tokenizer(texts)[0], "word string"
    )
    requests_df = requests_df.filter(F.isnotnull("word")).repartition(
        num_partitions, "word"
    )
    # Referencing `block` lets this aggregation reuse the same scan and shuffle as the join.
    words_df = (
        requests_df.groupBy("word")
        .agg(F.count("block").alias("blocks"))
        .filter("blocks > 0")
    )
    return map_blocks_with_lookup(
        blocks_df,
        requests_df.join(encode_words(words_df, model).hint("merge"), "word"),
        encode_batch,
        result_schema,
    )


def _min_cost_path(edges: Column, model: PieceModel) -> Column:
    """Return the minimum-cost path through the lattice by relaxing edges in order of end position."""

    def relax_edge(best_paths: Column, edge: Column) -> Column:
        prefix = best_paths[edge["start"]]
        steps = edge["steps"]
        position_bits = F.shiftleft(edge["start"].cast("long"), ID_BITS)
        if model.is_bpe:
            merged = F.sort_array(
                F.concat(prefix, F.transform(steps, lambda step: step + position_bits))
            )
            path = F.when(F.size(steps) > 1, merged).otherwise(
                F.array_append(prefix, steps[0] + position_bits)
            )
        else:
            cost = F.array(prefix[0] + steps[0])
            prefix_pieces = F.slice(prefix, 2, F.size(prefix))
            path = F.concat(cost, prefix_pieces, F.array(steps[1] + position_bits))
        return F.array_append(
            F.slice(best_paths, 1, edge["end"]),
            F.least(F.get(best_paths, edge["end"]), path),
        )

    return F.element_at(
        F.aggregate(edges, F.lit([[0]]).cast("array<array<long>>"), relax_edge), -1
    )


def _path_to_ids(path: Column, word: Column, model: PieceModel) -> Column:
    def step_to_ids(step: Column) -> Column:
        piece_id = step.bitwiseAND((1 << ID_BITS) - 1).cast("int")
        if not model.byte_ids:
            return F.array(piece_id)
        character = word.substr(
            F.shiftright(step - _PIECE_FLAG, ID_BITS).cast("int") + 1, F.lit(1)
        )
        hex_bytes = F.regexp_extract_all(F.hex(character), F.lit(".."), 0)
        fallback_ids = F.transform(
            hex_bytes,
            lambda byte: F.lit(model.byte_ids)[F.conv(byte, 16, 10).cast("int")],
        )
        return F.when(piece_id == model.unknown_id, fallback_ids).otherwise(
            F.array(piece_id)
        )

    return F.flatten(
        F.transform(F.filter(path, lambda step: step >= _PIECE_FLAG), step_to_ids)
    )
