"""SentencePiece text normalisation, applied before tokenization and vectorised over Arrow arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelwright.llm.batches import lengths_to_offsets
from panelwright.llm.piece_model import SPACE_MARK, PieceModel


class Normaliser:
    """Applies a model's character map and whitespace rules. ``SPACE_MARK`` becomes a plain space in the output."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._character_map = (
            CharacterMap(model.character_map) if model.character_map else None
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        was_empty = pc.equal(texts, "")
        if self._character_map:
            texts = self._character_map.rewrite(texts)
        if self._model.squeezes_spaces:
            texts = pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self._model.adds_leading_space:
            texts = pc.if_else(
                was_empty, texts, pc.binary_join_element_wise(" ", texts, "")
            )
        return pc.utf8_rtrim(texts, " ") if self._model.squeezes_spaces else texts


class CharacterMap:
    """Normalisation rules such as NFKC, stored as a double-array trie (Aoe 1989) followed by the replacements."""

    def __init__(self, compiled_map: bytes) -> None:
        trie_size = int.from_bytes(compiled_map[:4], "little")
        units = np.frombuffer(compiled_map, "<u4", trie_size // 4, 4)
        self._labels = units & 0x800000FF
        self._ends_rule = units & 0x100 > 0
        self._values = units & 0x7FFFFFFF
        self._children = np.arange(len(units), dtype=np.uint32) ^ (
            units >> 10 << ((units & 0x200) >> 6)
        )
        replacements = compiled_map[4 + trie_size :].split(b"\0")
        self._replacements = pa.array(replacements, pa.binary())
        self._addresses = lengths_to_offsets(len(text) + 1 for text in replacements)

    def rewrite(self, texts: pa.Array) -> pa.Array:
        """Apply the longest matching rule at each position, from left to right."""
        data, offsets = get_bytes_and_offsets(texts)
        starts, ends, replacement_offsets = self._longest_matches(data, offsets)
        is_selected = _select_leftmost_matches(starts, ends)
        split_offsets = np.unique(
            np.concatenate([offsets, starts[is_selected], ends[is_selected]])
        ).astype(np.int32)
        segments = pa.Array.from_buffers(
            pa.binary(),
            len(split_offsets) - 1,
            [None, pa.py_buffer(split_offsets), pa.py_buffer(data)],
        )
        take_indices = len(self._replacements) + np.arange(len(segments))
        take_indices[np.searchsorted(split_offsets, starts[is_selected])] = (
            np.searchsorted(self._addresses, replacement_offsets[is_selected])
        )
        parts = pa.concat_arrays([self._replacements, segments]).take(take_indices)
        rows = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(split_offsets, offsets), pa.int32()), parts
        )
        return pc.binary_join(rows, pa.scalar(b"")).cast(pa.string())

    def _longest_matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Traverse the trie from every character at once, one byte per step, without crossing text boundaries."""
        is_inside = np.ones(len(data) + 1, bool)
        is_inside[offsets] = False
        lengths, replacement_offsets = np.zeros((2, len(data)), np.int32)
        starts = np.flatnonzero(data & 0xC0 != 0x80).astype(np.int32)
        nodes = np.full(len(starts), self._children[0])
        depth = 0
        while len(starts):
            next_bytes = data[starts + depth]
            has_transition = self._labels[nodes ^ next_bytes] == next_bytes
            starts = starts[has_transition]
            matched_nodes = (nodes ^ next_bytes)[has_transition]
            depth = depth + 1
            nodes = self._children[matched_nodes]
            is_terminal = self._ends_rule[matched_nodes]
            lengths[starts[is_terminal]], replacement_offsets[starts[is_terminal]] = (
                depth,
                self._values[nodes[is_terminal]],
            )
            has_next_byte = is_inside[starts + depth]
            starts = starts[has_next_byte]
            nodes = nodes[has_next_byte]
        starts = np.flatnonzero(lengths)
        return starts, starts + lengths[starts], replacement_offsets[starts]


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = (
        np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
        if len(texts)
        else np.zeros(1, int)
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _select_leftmost_matches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the matches a left-to-right scan would select, looping only over the rare overlaps."""
    is_selected = np.ones(len(starts), bool)
    next_non_overlapping = np.searchsorted(starts, ends)
    for match_index in np.flatnonzero(ends[:-1] > starts[1:]):
        if is_selected[match_index]:
            is_selected[match_index + 1 : next_non_overlapping[match_index]] = False
    return is_selected
