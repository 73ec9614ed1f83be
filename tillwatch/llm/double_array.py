"""A double-array trie (Aoe, 1989) over byte strings, with matching vectorized across start positions."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np

_ALPHABET_SIZE = 256

# The free-slot search starts this far before the highest occupied slot. Earlier gaps stay unused.
_LOOK_BACK = 2 * _ALPHABET_SIZE


@dataclass(frozen=True)
class DoubleArray:
    """State s transitions on byte b to t = `base[s] + b` if `check[t] == s`. `value` is -1 for non-terminal states."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[bytes, int]) -> "DoubleArray":
        base, check, value = {}, {}, {}
        occupied, max_slot = bytearray(b"\x01"), 0
        stack = [(0, 0, sorted(entries))]
        while stack:
            state, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[state] = entries[keys.pop(0)]
            children = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, itemgetter(depth))
            }
            if not children:
                continue
            occupied += bytes(max_slot + 3 * _ALPHABET_SIZE - len(occupied))
            min_byte = min(children)
            slot = occupied.find(0, max(min_byte, max_slot - _LOOK_BACK))
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.find(0, slot + 1)
            base[state] = slot - min_byte
            for byte, child_keys in children.items():
                child = base[state] + byte
                occupied[child], check[child], max_slot = 1, state, max(max_slot, child)
                stack.append((child, depth + 1, child_keys))

        def to_dense_array(slots: dict[int, int], default: int) -> np.ndarray:
            dense = np.full(max_slot + _ALPHABET_SIZE + 1, default, np.int32)
            dense[list(slots)] = list(slots.values())
            return dense

        return cls(
            to_dense_array(base, 0),
            to_dense_array(check, -1),
            to_dense_array(value, -1),
        )

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each length with the start positions in `data` and the values of the matching keys of that length.

        A match can start at any position p below `len(limits)`, and ends no later than `limits[p]`.
        """
        starts = np.arange(len(limits), dtype=np.int32)
        states = np.zeros(len(limits), np.int32)
        length = 0
        while len(starts):
            next_states = self.base[states] + data[starts + length]
            has_transition = self.check[next_states] == states
            starts = starts[has_transition]
            states = next_states[has_transition]
            length = length + 1
            values = self.value[states]
            yield length, starts[values >= 0], values[values >= 0]
            in_bounds = starts + length < limits[starts]
            starts = starts[in_bounds]
            states = states[in_bounds]
