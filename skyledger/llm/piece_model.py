"""Load a SentencePiece model file as a piece table and rules for pre-tokenizing text into independent words."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from skyledger.llm import arrays

# A word's lattice is processed in a single row, so a run with no safe split point is split after this many bytes.
MAX_WORD_LENGTH = 512

# A merge is packed into one integer. From high to low bits: rank, position in the word, and bits reserved for an ID.
ID_BITS = 22
_POSITION_BITS = 10

_UNITS_PER_NAT = 1 << 30

# Model files encode a space as this character. An unknown character costs this much more than the rarest piece.
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class PreTokenizer:
    """Splits texts between bytes that are never adjacent in any piece, so that splitting cannot change the encoding."""

    free_cut: np.ndarray
    prefix: str

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of the words in all texts, and each text's offset into it."""
        prefix = pa.scalar(self.prefix, texts.type)
        separator = pa.scalar("", texts.type)
        prefixed = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_join_element_wise(prefix, texts, separator),
        )
        data, offsets = arrays.to_utf8_buffer(prefixed)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.free_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        for long_run in np.flatnonzero(np.diff(bounds) > MAX_WORD_LENGTH):
            start, end = bounds[long_run : long_run + 2]
            char_starts = np.flatnonzero(data[start:end] & 0xC0 != 0x80)
            is_boundary[
                start
                + char_starts[arrays.find_run_starts(char_starts // MAX_WORD_LENGTH)]
            ] = True
        bounds = np.flatnonzero(is_boundary)
        return arrays.from_utf8_buffer(data, bounds).cast(pa.string()), np.searchsorted(
            bounds, offsets
        )


@dataclass(frozen=True)
class Detokenizer:
    """Decodes lists of IDs to text, given the bytes for each ID (`spells`) and the `prefix` added during encoding."""

    spells: pa.Array
    prefix: str

    def __call__(self, rows: pa.Array) -> pa.Array:
        ids = rows.flatten()
        ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.spells))), ids, None
        )
        offsets = arrays.lengths_to_offsets(
            rows.value_lengths().fill_null(0).to_numpy()
        )
        joined = pc.binary_join(
            arrays.to_list_array(offsets, self.spells.take(ids).fill_null(b"")), b""
        )
        texts = [
            raw.decode(errors="replace").removeprefix(self.prefix)
            for raw in joined.to_pylist()
        ]
        return pc.if_else(rows.is_valid(), pa.array(texts, pa.string()), None)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model. `pieces` holds the `piece`, `id` and `cost` of every piece the encoder can choose.

    A cost is a list: the merges that build the piece (BPE), or just its negative log-probability (unigram). An
    out-of-vocabulary character has `unknown_cost` and is encoded with `byte_ids`, or as `unknown_id` if the model
    has no byte fallback.
    """

    pieces: pa.Table
    speller: Detokenizer
    cutter: PreTokenizer
    byte_ids: list[int]
    unknown_id: int
    unknown_cost: list[int]
    is_bpe: bool


def load(path: str | Path) -> PieceModel:
    """Load a unigram or BPE model. Raises ValueError if the model normalizes text or has user-defined symbols."""
    proto = ModelProto.FromString(Path(path).read_bytes())
    piece_types = ModelProto.SentencePiece
    normalizer = proto.normalizer_spec
    trainer = proto.trainer_spec
    normalizes_text = (
        normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
    )
    has_unsupported_options = trainer.treat_whitespace_as_suffix or any(
        entry.type == piece_types.USER_DEFINED for entry in proto.pieces
    )
    if (
        trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or normalizes_text
        or has_unsupported_options
    ):
        raise ValueError(
            f"{path} is not a plain unigram or BPE model with identity normalisation"
        )

    piece_bytes, ids, costs, byte_ids = [], {}, {}, {}
    for piece_id, entry in enumerate(proto.pieces):
        if entry.type == piece_types.NORMAL:
            piece = entry.piece.replace(_SPACE_MARK, " ")
            ids[piece], costs[piece] = piece_id, -entry.score
            piece_bytes.append(piece.encode())
        elif entry.type == piece_types.BYTE:
            piece_bytes.append(bytes.fromhex(entry.piece[3:5]))
            byte_ids[piece_bytes[-1]] = piece_id
        else:
            piece_bytes.append(
                trainer.unk_surface.encode()
                if entry.type == piece_types.UNKNOWN
                else b""
            )

    is_bpe = trainer.model_type == TrainerSpec.BPE
    if is_bpe:
        rank_by_cost = {
            cost: rank for rank, cost in enumerate(sorted(set(costs.values())))
        }
        ranks = {piece: rank_by_cost[cost] for piece, cost in costs.items()}
        costs = {
            piece: merges
            for piece in ranks
            if len(merges := _compute_bpe_merges(piece, ranks)) == len(piece) - 1
        }
        unknown_cost = []
    else:
        unknown_cost = [
            round((max(costs.values()) + _UNKNOWN_PENALTY) * _UNITS_PER_NAT)
        ]
        costs = {piece: [round(cost * _UNITS_PER_NAT)] for piece, cost in costs.items()}

    prefix = " " if normalizer.add_dummy_prefix else ""
    piece_ids = pa.array([ids[piece] for piece in costs], pa.int32())
    return PieceModel(
        pieces=pa.table(
            {
                "piece": list(costs),
                "id": piece_ids,
                "cost": pa.array(costs.values(), pa.list_(pa.int64())),
            }
        ),
        speller=Detokenizer(pa.array(piece_bytes), prefix),
        cutter=PreTokenizer(_build_safe_split_table(pa.array(list(costs))), prefix),
        byte_ids=[byte_ids[byte] for byte in sorted(byte_ids)],
        unknown_id=trainer.unk_id,
        unknown_cost=unknown_cost,
        is_bpe=is_bpe,
    )


def _compute_bpe_merges(piece: str, ranks: Mapping[str, int]) -> list[int]:
    """Return the merges BPE applies to a piece's characters. An unreachable piece has fewer than `len(piece) - 1`."""
    bounds, merges = list(range(len(piece) + 1)), []
    while candidates := [
        ((ranks[piece[start:end]] << _POSITION_BITS | start) << ID_BITS, middle)
        for start, middle, end in zip(bounds, bounds[1:], bounds[2:])
        if piece[start:end] in ranks
    ]:
        merge, middle = min(candidates)
        merges.append(merge)
        bounds.remove(middle)
    return merges


def _build_safe_split_table(pieces: pa.Array) -> np.ndarray:
    """Flag the byte pairs where the second byte starts a character and never follows the first within a piece."""
    data, offsets = arrays.to_utf8_buffer(pieces)
    inner_indices = np.setdiff1d(np.arange(len(data)), offsets)
    can_split = np.ones((256, 256), bool)
    can_split[data[inner_indices - 1], data[inner_indices]] = False
    can_split[:, 0x80:0xC0] = False
    return can_split
