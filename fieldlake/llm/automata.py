"""Find word pairs at edit distance 1 by composing a minimal acceptor, a transducer and itself."""

from collections.abc import Iterator, Sequence
from os.path import commonprefix

# Transducer states. Right after a deletion, the state is the deleted letter, which must not come
# next. Only the last of a run of repeated letters can be deleted, so each word pair has one path.
_UNEDITED, _EDITED = "unedited", "edited"

# Composed state: (upper acceptor state, transducer state, lower acceptor state).
State = tuple[int, str, int]
# Composed arc: (target state, upper word's rank offset, lower word's rank offset).
Arc = tuple[State, int, int]


class Acceptor:
    """Minimal acceptor for sorted, distinct words, built in one pass (Daciuk et al., 2000).

    ``arcs[state][letter]`` holds the next state and a rank offset: the number of words skipped by
    taking that arc. The offsets along a word's path sum to its rank. Arcs always lead to
    lower-numbered states.
    """

    def __init__(self, words: Sequence[str]):
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.is_final: list[bool] = []
        self._words_from: list[int] = []
        self._register: dict[tuple, int] = {}

        # Unminimized states along the previous word, each stored as [is_final, *arcs].
        path, previous = [[False]], ""

        def minimize_suffix(depth: int) -> None:
            for letter in reversed(previous[depth:]):
                state = self._state_like(tuple(path.pop()))
                path[-1].append((letter, state))

        for word in words:
            prefix_length = len(commonprefix([previous, word]))
            minimize_suffix(prefix_length)
            path.extend([False] for _ in word[prefix_length:])
            path[-1][0], previous = True, word
        minimize_suffix(0)
        self.start = self._state_like(tuple(path.pop()))

    def _state_like(self, signature: tuple) -> int:
        """Return the state with this ``(is_final, *arcs)`` signature, creating it if needed."""
        if signature not in self._register:
            self._register[signature] = len(self.arcs)
            arcs, word_count = {}, int(signature[0])
            for letter, target in signature[1:]:
                arcs[letter] = target, word_count
                word_count += self._words_from[target]
            self.arcs.append(arcs)
            self.is_final.append(signature[0])
            self._words_from.append(word_count)
        return self._register[signature]


def _composed_arcs(acceptor: Acceptor, state: State) -> Iterator[Arc]:
    """Yield the outgoing arcs of a composed state.

    Edit distance is symmetric, so the transducer only deletes a letter or substitutes a larger one.
    """
    upper, edit, lower = state
    lower_arcs = acceptor.arcs[lower]
    for letter, (next_upper, upper_offset) in acceptor.arcs[upper].items():
        if edit == _UNEDITED:
            yield (next_upper, letter, lower), upper_offset, 0
            for output_letter, (next_lower, lower_offset) in lower_arcs.items():
                if output_letter >= letter:
                    next_edit = _UNEDITED if output_letter == letter else _EDITED
                    yield (
                        next_upper,
                        next_edit,
                        next_lower,
                    ), upper_offset, lower_offset
        elif letter != edit and letter in lower_arcs:
            next_lower, lower_offset = lower_arcs[letter]
            yield (next_upper, _EDITED, next_lower), upper_offset, lower_offset


def _is_accepting(acceptor: Acceptor, state: State) -> bool:
    upper, edit, lower = state
    return edit != _UNEDITED and acceptor.is_final[upper] and acceptor.is_final[lower]


def _compose(acceptor: Acceptor, start: State) -> dict[State, list[Arc]]:
    """Build the composition, keeping only states on a path from ``start`` to an accepting state."""
    reachable, stack = {}, [start]
    while stack:
        if (state := stack.pop()) not in reachable:
            reachable[state] = list(_composed_arcs(acceptor, state))
            stack.extend(arc[0] for arc in reachable[state])
    trimmed = {}
    for state in sorted(reachable):
        arcs = [arc for arc in reachable[state] if arc[0] in trimmed]
        if arcs or _is_accepting(acceptor, state):
            trimmed[state] = arcs
    return trimmed


def one_edit_pairs(acceptor: Acceptor) -> Iterator[tuple[int, int]]:
    """Yield the ranks of each word pair that differs by one insertion, deletion or substitution."""
    start = acceptor.start, _UNEDITED, acceptor.start
    composition = _compose(acceptor, start)
    stack = [(start, 0, 0)] if composition else []
    while stack:
        state, upper, lower = stack.pop()
        if _is_accepting(acceptor, state):
            yield upper, lower
        stack.extend(
            (target, upper + d_upper, lower + d_lower)
            for target, d_upper, d_lower in composition[state]
        )
