"""A SentencePiece model represented as a table of pieces and their edge costs in the segmentation lattice."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from wickline.llm.arrays import to_bytes_and_offsets

MAX_PIECES = 1 << 20

# SentencePiece's space marker, and the unknown piece's surface text and penalty relative to the lowest piece score.
_SPACE = "▁"
UNKNOWN_SURFACE = " ⁇ "
_UNKNOWN_PENALTY = 10.0

# Each merge is packed into one integer that sorts by rank, then start position, then length.
_RANK_STEP = 1 << 42
START_STEP = 1 << 10


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and segmentation costs of a SentencePiece model.

    ``surfaces`` maps each id to its bytes, and ``table`` lists each normal ``piece`` with its ``cost`` and ``ids``.
    In a unigram model the cost is the negated score. In a BPE model it is the list of merges that build the piece.
    ``unknown_cost`` is the cost of an out-of-vocabulary character, or None in a BPE model, where it has no cost.
    """

    surfaces: pa.BinaryArray
    table: pa.Table
    byte_ids: np.ndarray
    prefix: str
    unknown_cost: float | None

    @staticmethod
    def load(path: str) -> PieceModel:
        """Load a lossless model: one with byte fallback, whose normaliser at most prepends a space.

        User-defined symbols are treated like any other piece.
        """
        model = SentencePieceProcessor(model_file=path)
        probe = " A  ﬁ\té "
        id_dtype = np.dtype("<u2" if len(model) <= 1 << 16 else "<u4")
        prefix, probe_match, _ = (
            model.normalize(probe).replace(_SPACE, " ").rpartition(probe)
        )
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)], id_dtype
        )
        if (
            not probe_match
            or not all(map(model.is_byte, byte_ids.tolist()))
            or len(model) > MAX_PIECES
        ):
            raise ValueError(
                f"need byte fallback, a normaliser that changes nothing, and at most {MAX_PIECES} pieces"
            )

        surfaces, piece_ids = [b""] * len(model), {}
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id).replace(_SPACE, " ")
            if model.is_byte(piece_id):
                surfaces[piece_id] = bytes.fromhex(piece[3:5])
            elif model.is_unknown(piece_id):
                surfaces[piece_id] = UNKNOWN_SURFACE.encode()
            elif not model.is_control(piece_id):
                surfaces[piece_id] = piece.encode()
                piece_ids |= {} if model.is_unused(piece_id) else {piece: piece_id}

        costs = {
            piece: -model.get_score(piece_id) for piece, piece_id in piece_ids.items()
        }
        unknown_cost = (
            max(costs.values()) + _UNKNOWN_PENALTY if _is_unigram(model) else None
        )
        costs = _build_merge_lists(costs) if unknown_cost is None else costs
        encoded_ids = [
            piece_ids[piece].to_bytes(id_dtype.itemsize, "little") for piece in costs
        ]
        table = pa.table(
            {"piece": list(costs), "cost": list(costs.values()), "ids": encoded_ids}
        )
        return PieceModel(pa.array(surfaces), table, byte_ids, prefix, unknown_cost)

    def bonds(self) -> np.ndarray:
        """Return a flat mask over all byte pairs, marking those that can be adjacent within a piece or character."""
        is_adjacent = np.zeros((256, 256), bool)
        is_adjacent[:, 0x80:0xC0] = True
        data, offsets = to_bytes_and_offsets(self.table["piece"].combine_chunks())
        inner_positions = np.setdiff1d(np.arange(len(data)), offsets)
        is_adjacent[data[inner_positions - 1], data[inner_positions]] = True
        return is_adjacent.ravel()


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Check for n-best encoding, which only unigram models support. The library does not expose the model type."""
    try:
        return bool(model.nbest_encode_as_ids("a", 1))
    except RuntimeError:
        return False


def _build_merge_lists(costs: dict[str, float]) -> dict[str, list[int]]:
    """Return the BPE merges that build each piece from its characters, omitting pieces that BPE can never produce."""
    ranks = {cost: rank for rank, cost in enumerate(sorted(set(costs.values())))}
    merge_keys = {
        piece: ranks[cost] * _RANK_STEP + len(piece) for piece, cost in costs.items()
    }

    def find_merges(piece: str) -> list[int] | None:
        boundaries = list(range(len(piece) + 1))
        merges = []
        while len(boundaries) > 2:
            spans = zip(boundaries, boundaries[1:], boundaries[2:], strict=False)
            candidates = [
                (merge_keys[piece[a:b]] + a * START_STEP, boundary)
                for a, boundary, b in spans
                if piece[a:b] in merge_keys
            ]
            if not candidates:
                return None
            merge, boundary = min(candidates)
            merges.append(merge)
            boundaries.remove(boundary)
        return merges

    return {
        piece: merges for piece in costs if (merges := find_merges(piece)) is not None
    }
