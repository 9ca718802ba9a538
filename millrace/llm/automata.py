"""Infer the format of a set of strings as a probabilistic automaton.

Uses ALERGIA (Carrasco and Oncina, 1994): build a prefix tree from the strings, then merge states whose suffix
distributions are indistinguishable under the Hoeffding bound. Transitions consume character classes, so random
sections collapse into loops. Each transition also tracks per-character counts, which preserves fixed prefixes.
"""

import math
import string
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

_CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase,
)
_CLASS_BY_CHAR = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}

# Additive smoothing: the pseudocount added to every character in a class, observed or not.
_SMOOTHING = 0.5


@dataclass(eq=False)
class _State:
    """A state with counts per character class (`choices`, where None is end of string) and per character (`chars`)."""

    choices: Counter = field(default_factory=Counter)
    chars: Counter = field(default_factory=Counter)
    successors: dict = field(default_factory=lambda: defaultdict(_State))


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton with initial state 0.

    For each state, `moves` maps a character to (next state, log probability), and `endings` holds the log
    probability of terminating there.
    """

    moves: list[dict[str, tuple[int, float]]]
    endings: list[float]

    def log_likelihood(self, value: str) -> float:
        """Return the natural log of the probability of `value`, or negative infinity if the automaton rejects it."""
        state, total = 0, 0.0
        for char in value:
            if char not in self.moves[state]:
                return -math.inf
            state, log_prob = self.moves[state][char]
            total += log_prob
        return total + self.endings[state]


def infer_automaton(examples: Sequence[str], significance: float = 0.001) -> Automaton:
    """Infer an automaton from one or more examples. A lower `significance` merges more states."""
    states = [_build_prefix_tree(examples)]
    while frontier := [
        (state, key)
        for state in states
        for key, successor in state.successors.items()
        if successor not in states
    ]:
        parent, key = max(frontier, key=lambda edge: edge[0].choices[edge[1]])
        state = parent.successors[key]
        by_frequency = sorted(states, key=lambda other: -other.choices.total())
        if merge_target := next(
            (
                other
                for other in by_frequency
                if _are_compatible(other, state, significance)
            ),
            None,
        ):
            parent.successors[key] = merge_target
            _merge_subtree(state, merge_target)
        else:
            states.append(state)
    return Automaton(
        [_build_transitions(state, states) for state in states],
        [_end_log_probability(state) for state in states],
    )


def _build_prefix_tree(examples: Sequence[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for char in example:
            key = _CLASS_BY_CHAR.get(char, char)
            state.choices[key] += 1
            state.chars[char] += 1
            state = state.successors[key]
        state.choices[None] += 1
    return root


def _are_compatible(merge_target: _State, subtree: _State, significance: float) -> bool:
    """Check whether the transition frequencies of two states and their descendants agree within the Hoeffding bound."""
    pairs = [(merge_target, subtree)]
    bound_factor = math.sqrt(math.log(2 / significance) / 2)
    while pairs:
        left, right = pairs.pop()
        left_total = left.choices.total()
        right_total = right.choices.total()
        bound = bound_factor * (left_total**-0.5 + right_total**-0.5)
        for key in left.choices | right.choices:
            if (
                abs(left.choices[key] / left_total - right.choices[key] / right_total)
                > bound
            ):
                return False
        if right_total > bound_factor**2:
            common_keys = left.successors.keys() & right.successors.keys()
            pairs += [
                (left.successors[key], right.successors[key]) for key in common_keys
            ]
    return True


def _merge_subtree(subtree: _State, merge_target: _State) -> None:
    """Add the counts in `subtree` to the corresponding states reachable from `merge_target`."""
    pairs = [(subtree, merge_target)]
    while pairs:
        source, target = pairs.pop()
        target.choices.update(source.choices)
        target.chars.update(source.chars)
        for key, successor in source.successors.items():
            if key in target.successors:
                pairs.append((successor, target.successors[key]))
            else:
                target.successors[key] = successor


def _build_transitions(
    state: _State, states: list[_State]
) -> dict[str, tuple[int, float]]:
    transitions = {}
    for char_class, successor in state.successors.items():
        class_count = state.choices[char_class]
        for char in char_class:
            char_prob = (state.chars[char] + _SMOOTHING) / (
                class_count + _SMOOTHING * len(char_class)
            )
            transitions[char] = (
                states.index(successor),
                math.log(class_count / state.choices.total() * char_prob),
            )
    return transitions


def _end_log_probability(state: _State) -> float:
    return (
        math.log(state.choices[None] / state.choices.total())
        if state.choices[None]
        else -math.inf
    )
