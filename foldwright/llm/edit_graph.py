"""Find the minimum-cost edits that make roles alternate, vectorized over many conversation segments.

A node is a position between turns paired with a state that determines the expected role. Dynamic
programming computes each node's cost-to-go, which yields a graph of optimal edges. Prefix doubling then
ranks the nodes by the first 1, 2, 4, ... characters of their audit strings, as in suffix array construction.
The ranks break ties between equal-cost initial states, and the jump pointers recover all steps of a path at once.
"""

from typing import NamedTuple

import numpy as np

from foldwright.llm.arrays import Ragged, lengths_to_offsets, concat_ranges

# Edit codes in alphabetical order, which is also the tie-breaking order.
EDITS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(4)
ROLES = ("system", "user", "assistant")
SYSTEM, USER, ASSISTANT = range(3)

# A repaired conversation is empty, or it is an optional system turn and one or more exchanges.
STATES = (
    STAYS_EMPTY,
    AWAITS_SYSTEM,
    AWAITS_FIRST_USER,
    AWAITS_ASSISTANT,
    AWAITS_USER,
) = range(5)
# Sentinel for the entry state of a conversation's first segment or the exit state of its last.
OPEN_END = -1

_EDIT_COSTS = np.array([3.0, 2.0, 0.0, 2.0])
_INITIAL_STATES = np.array([STAYS_EMPTY, AWAITS_SYSTEM, AWAITS_FIRST_USER])
_ACCEPTING_STATES = [STAYS_EMPTY, AWAITS_USER]
_EXPECTED_ROLE = np.array([len(ROLES), SYSTEM, USER, ASSISTANT, USER])
_NEXT_STATE = np.array(
    [STAYS_EMPTY, AWAITS_FIRST_USER, AWAITS_ASSISTANT, AWAITS_USER, AWAITS_ASSISTANT]
)
_CAN_INSERT = np.isin(_EXPECTED_ROLE, [USER, ASSISTANT])
_MAX_CONSECUTIVE_INSERTS = 2


class EditSteps(NamedTuple):
    """The concatenated steps of several paths. An insert has no source turn, so it uses the next turn's index."""

    edits: np.ndarray
    turns: np.ndarray
    awaited_roles: np.ndarray
    costs: np.ndarray
    offsets: np.ndarray


class EditGraph:
    """Graph of optimal edits for a batch of segments. ``roles`` has one row per segment, with -1 for unknown roles.

    ``penalties`` is the extra cost of retaining each turn, and is infinite for turns that must be deleted.
    Each segment must end in its state from ``exit_states``. Only a final segment may end with inserts,
    so the audit strings of any other segment are prefix-free and can be compared segment by segment.
    """

    def __init__(
        self, roles: Ragged, penalties: np.ndarray, exit_states: np.ndarray
    ) -> None:
        padded_roles = roles.ended_with(-1)
        self._first_places = padded_roles.offsets[:-1]
        end_positions = padded_roles.offsets[1:] - 1
        edit_costs = _compute_edit_costs(
            padded_roles.values,
            np.insert(penalties, roles.offsets[1:], np.inf),
            end_positions,
            exit_states,
        )
        is_final = np.zeros(edit_costs.shape[:2], bool)
        is_final[end_positions] = exit_states[:, None] == STATES
        is_final[end_positions[exit_states == OPEN_END, None], _ACCEPTING_STATES] = True
        edge_targets = _compute_edge_targets(len(edit_costs))
        self.costs = _compute_costs_to_go(
            edit_costs, edge_targets, is_final, end_positions, roles.lengths
        )

        # A node has one edge per edit, so the smallest audit string starts with the first optimal edge.
        self._edits = (edit_costs + self.costs[edge_targets]).argmin(axis=2).ravel()
        nodes = np.arange(len(self.costs))
        has_next = np.isfinite(self.costs) & ~is_final.ravel()
        self._pointers = [
            np.where(
                has_next,
                edge_targets.reshape(-1, len(EDITS))[nodes, self._edits],
                nodes,
            )
        ]
        self.ranks = (self._edits + 1) * has_next
        self._lengths = has_next.astype(np.int64)
        while has_next[jump_targets := self._pointers[-1]].any():
            self.ranks = np.unique(
                self.ranks * len(nodes) + self.ranks[jump_targets], return_inverse=True
            )[1]
            self._lengths = self._lengths + self._lengths[jump_targets]
            self._pointers.append(jump_targets[jump_targets])

    def starts(
        self, segment_indices: np.ndarray, entry_states: np.ndarray
    ) -> np.ndarray:
        """Return each segment's start node. For ``OPEN_END``, pick the initial state by cost, then audit rank."""
        first_nodes = self._first_places[segment_indices] * len(STATES)
        candidates = first_nodes[:, None] + _INITIAL_STATES
        best = np.lexsort((self.ranks[candidates], self.costs[candidates]))[:, 0]
        return first_nodes + np.where(
            entry_states == OPEN_END, _INITIAL_STATES[best], entry_states
        )

    def follow(self, start_nodes: np.ndarray) -> EditSteps:
        """Return the minimum-cost path from each start node, breaking ties by audit string.

        Uses binary lifting: step ``n`` is reached by following one jump pointer per set bit of ``n``.
        """
        lengths = self._lengths[start_nodes]
        nodes = np.repeat(start_nodes, lengths)
        step_indices = concat_ranges(np.zeros_like(lengths), lengths)
        for bit, jump_targets in enumerate(self._pointers):
            nodes = np.where(step_indices >> bit & 1, jump_targets[nodes], nodes)
        positions = nodes // len(STATES)
        turns = positions - (
            np.searchsorted(self._first_places, positions, side="right") - 1
        )
        costs = (self.costs[nodes] - self.costs[self._pointers[0][nodes]]).astype(
            np.int64
        )
        return EditSteps(
            self._edits[nodes],
            turns,
            _EXPECTED_ROLE[nodes % len(STATES)],
            costs,
            lengths_to_offsets(lengths),
        )


def _compute_edit_costs(
    roles: np.ndarray,
    penalties: np.ndarray,
    end_positions: np.ndarray,
    exit_states: np.ndarray,
) -> np.ndarray:
    """Return the cost of each edit by position and state. Disallowed edits have infinite cost."""
    edit_costs = np.tile(_EDIT_COSTS, (len(roles), len(STATES), 1))
    edit_costs[:, :, [KEEP, REROLE]] += penalties[:, None, None]
    edit_costs[roles[:, None] != _EXPECTED_ROLE, KEEP] = np.inf
    edit_costs[:, ~_CAN_INSERT, INSERT] = edit_costs[:, ~_CAN_INSERT, REROLE] = np.inf
    edit_costs[end_positions, :, DELETE] = edit_costs[
        end_positions[exit_states != OPEN_END], :, INSERT
    ] = np.inf
    return edit_costs


def _compute_edge_targets(num_positions: int) -> np.ndarray:
    """Return the target node of each edit by position and state."""
    stride = len(STATES)
    target_offsets = np.column_stack(
        [
            stride + np.array(STATES),
            _NEXT_STATE,
            stride + _NEXT_STATE,
            stride + _NEXT_STATE,
        ]
    )
    return (stride * np.arange(num_positions)[:, None, None] + target_offsets) % (
        stride * num_positions
    )


def _compute_costs_to_go(
    edit_costs: np.ndarray,
    edge_targets: np.ndarray,
    is_final: np.ndarray,
    end_positions: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    costs = np.where(is_final, 0, np.inf)
    for distance in range(lengths.max() + 1):
        positions = end_positions[lengths >= distance] - distance
        step_costs = edit_costs[positions]
        targets = edge_targets[positions]
        for _ in range(1 + _MAX_CONSECUTIVE_INSERTS):
            costs[positions] = np.minimum(
                costs[positions], (step_costs + costs.take(targets)).min(axis=2)
            )
    return costs.ravel()
