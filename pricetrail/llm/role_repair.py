"""Minimum-cost repair of chat role sequences, using dynamic programming over a finite state machine.

The state is the role of the previous message. A turn can start a new message or be *merged* into the previous one,
in either case optionally with a different role (*relabel*). Empty messages can be *inserted* before it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

START = "start"
ROLES = ("system", "user", "assistant", "tool")
STATES = (START, *ROLES)
# An optional system message, then alternating user and assistant messages; the assistant may call tools in between.
VALID_TRANSITIONS = {
    START: ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}
FINAL_STATE = "assistant"


class Edit(NamedTuple):
    """The repair for one turn: its role, whether it merges into the previous message, and roles inserted before it."""

    role: str
    merged: bool
    inserted: tuple[str, ...]


def get_filler_roles(state: str, role: str) -> tuple[str, ...]:
    """Return the shortest sequence of roles to insert between ``state`` and a new message with ``role``."""
    paths = [(state,)]
    for path in paths:
        if role in VALID_TRANSITIONS[path[-1]]:
            return path[1:]
        paths += [
            (*path, next_role)
            for next_role in VALID_TRANSITIONS[path[-1]]
            if next_role not in path
        ]
    raise LookupError(f"{role} cannot come after {state}")


def get_closing_roles(state: str) -> tuple[str, ...]:
    """Return the roles of the empty messages needed to complete a conversation from ``state``."""
    return (
        ()
        if state == FINAL_STATE
        else (*get_filler_roles(state, FINAL_STATE), FINAL_STATE)
    )


# Maps each state to its outgoing transitions, as (next state, cost, action).
Moves = Mapping[str, Sequence[tuple[str, int, object]]]


def find_min_cost_paths(
    start_state: str, steps: Sequence[Moves]
) -> dict[str, tuple[int, list]]:
    """Return the minimum cost and its actions for each reachable end state. Ties keep the first path found."""
    best_paths = {start_state: (0, None)}
    for transitions in steps:
        next_paths = {}
        for state, (path_cost, backpointer) in best_paths.items():
            for next_state, cost, action in transitions[state]:
                if (
                    next_state not in next_paths
                    or path_cost + cost < next_paths[next_state][0]
                ):
                    next_paths[next_state] = path_cost + cost, (backpointer, action)
        best_paths = next_paths

    def backtrack(backpointer: tuple | None) -> list:
        actions = []
        while backpointer:
            backpointer, action = backpointer
            actions.append(action)
        return actions[::-1]

    return {
        state: (cost, backtrack(backpointer))
        for state, (cost, backpointer) in best_paths.items()
    }


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each edit type. Relabelling costs the most by default, as it attributes text to another speaker."""

    merge: int = 1
    insert: int = 2
    relabel: int = 3

    @cached_property
    def _moves(self) -> dict[str | None, Moves]:
        def build_transitions(
            state: str, input_role: str | None
        ) -> list[tuple[str, int, Edit]]:
            roles = [
                role
                for role in ("user", "assistant", "tool", "system")
                if role != "system" or state == START
            ]
            edits = [Edit(role, False, get_filler_roles(state, role)) for role in roles]
            edits += [Edit(state, True, ())] * (state != START)
            return [
                (
                    edit.role,
                    self.of(edit.merged, len(edit.inserted), edit.role != input_role),
                    edit,
                )
                for edit in edits
            ]

        return {
            input_role: {
                state: build_transitions(state, input_role) for state in STATES
            }
            for input_role in (*ROLES, None)
        }

    def of(self, merges: int, insertions: int, relabels: int) -> int:
        return self.merge * merges + self.insert * insertions + self.relabel * relabels

    def repairs(
        self, roles: Sequence[str | None], start_state: str = START
    ) -> dict[str, tuple[int, list[Edit]]]:
        """Return the minimum cost and its edits for each reachable end state. A role of None is always relabelled."""
        return find_min_cost_paths(start_state, [self._moves[role] for role in roles])

    def best_exit(self, paths: Mapping[str, tuple[int, list]]) -> str:
        """Return the end state with the lowest total cost, including the insertions that complete the conversation."""
        return min(
            paths,
            key=lambda state: paths[state][0]
            + self.insert * len(get_closing_roles(state)),
        )
