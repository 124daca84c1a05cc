"""Exact chunked segmentation of long texts using max-plus transfer matrices.

The state at a chunk boundary is the piece that covers the next character. A chunk's transfer matrix
holds the best path score from each entry state to each exit state. These matrices multiply
associatively in the max-plus semiring, and the best entry of their product corresponds to the
encoding of the whole text.

A unigram model scores a path by summing the log-probabilities of its pieces. BPE has no additive
score: a path scores 0 if encoding the text from the entry piece to the exit piece leaves both
intact, and negative infinity otherwise. Exactly one state sequence has no invalid transition, and
it matches the BPE encoding, because the first merge to break one of its pieces in the whole text
would also break that piece within its chunk.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from lotpulse.llm.encoders import SentencePieceEncoder

# The [start, end) offsets of a piece. A boundary no piece can span needs only one empty state.
State = tuple[int, int]


@dataclass(frozen=True)
class Chunk:
    """The slice `text[left:right]` of normalized text, with enough context for whole pieces."""

    text: str
    left: int
    right: int


def split_chunks(
    model: SentencePieceEncoder, text: str, chunk_chars: int
) -> Iterator[Chunk]:
    """Split normalized text into chunks of `chunk_chars`, enlarged if states could overlap."""
    margin = model.longest_piece
    step = max(chunk_chars, 2 * margin)
    for start in range(0, len(text) or 1, step):
        context_start = max(0, start - margin)
        end = min(start + step, len(text))
        yield Chunk(
            text[context_start : end + margin],
            start - context_start,
            end - context_start,
        )


def boundary_states(model: SentencePieceEncoder, text: str, pos: int) -> list[State]:
    """Return a state for every piece that could cover the character at boundary `pos`."""
    if _is_safe_boundary(model, text, pos):
        return [(pos, pos)]
    return [
        (start, end)
        for start in range(max(0, pos + 1 - model.longest_piece), pos + 1)
        for end in range(pos + 1, min(start + model.longest_piece, len(text)) + 1)
        if end - start == 1 or text[start:end] in model.pieces
    ]


def transfer_matrix(
    model: SentencePieceEncoder,
    text: str,
    entry_states: Sequence[State],
    exit_states: Sequence[State],
) -> np.ndarray:
    """Return the best path score from each entry to each exit state, up to an additive constant.

    All paths coincide between the first and last safe boundaries (positions no piece can span).
    That segment adds the same amount to every score, so only the prefix and suffix are scored.
    """
    inner_positions = range(
        max(end for _, end in entry_states), min(start for start, _ in exit_states) + 1
    )
    first_safe = next(
        (pos for pos in inner_positions if _is_safe_boundary(model, text, pos)), None
    )
    if first_safe is None:
        return _compute_path_scores(model, text, entry_states, exit_states)
    last_safe = next(
        pos for pos in reversed(inner_positions) if _is_safe_boundary(model, text, pos)
    )
    prefix_scores = _compute_path_scores(
        model, text, entry_states, [(first_safe, first_safe)]
    )
    return prefix_scores + _compute_path_scores(
        model, text, [(last_safe, last_safe)], exit_states
    )


def product(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the max-plus product and the best intermediate state (argmax) for each entry."""
    path_scores = left[:, :, None] + right[None, :, :]
    return path_scores.max(axis=1), path_scores.argmax(axis=1)


def find_best_state_path(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state at each boundary along the best path that starts and ends in state 0.

    Multiplies adjacent matrices in a balanced tree reduction, then backtracks from the root to
    recover the intermediate states.
    """
    levels = []
    while len(matrices) > 1:
        products, backpointer_tables = zip(*map(product, matrices[::2], matrices[1::2]))
        levels.append(backpointer_tables)
        matrices = [*products, *matrices[2 * len(products) :]]
    states = [0, 0]
    for backpointer_tables in reversed(levels):
        expanded_states = []
        for backpointers, entry_state, exit_state in zip(
            backpointer_tables, states, states[1:]
        ):
            expanded_states += [entry_state, int(backpointers[entry_state, exit_state])]
        states = expanded_states + states[len(backpointer_tables) :]
    return states


def _is_safe_boundary(model: SentencePieceEncoder, text: str, pos: int) -> bool:
    return pos in (0, len(text)) or text[pos - 1 : pos + 1] not in model.joined_pairs


def _compute_path_scores(
    model: SentencePieceEncoder,
    text: str,
    entry_states: Sequence[State],
    exit_states: Sequence[State],
) -> np.ndarray:
    @cache
    def encode_span(start: int, end: int) -> tuple[list[int], list[int], float]:
        """Return the span's leading ids, reversed trailing ids and total score.

        Four ids at each end are enough to encode one character.
        """
        ids = model.encode_normalized(text[start:end])
        return ids[:4], ids[:-5:-1], model.scores[ids].sum()

    def score_path(entry_state: State, exit_state: State) -> float:
        entry_ids, exit_ids = (
            model.spelled(text[start:end]) for start, end in (entry_state, exit_state)
        )
        if not model.is_bpe:
            return (
                encode_span(entry_state[1], exit_state[0])[2]
                + model.scores[exit_ids].sum()
            )
        prefix, reversed_suffix, _ = encode_span(entry_state[0], exit_state[1])
        is_intact = (
            prefix[: len(entry_ids)] == entry_ids
            and reversed_suffix[: len(exit_ids)] == exit_ids[::-1]
        )
        return 0.0 if is_intact else -np.inf

    return np.array(
        [
            [score_path(entry_state, exit_state) for exit_state in exit_states]
            for entry_state in entry_states
        ]
    )
