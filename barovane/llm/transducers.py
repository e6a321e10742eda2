"""Deterministic weighted finite-state transducers. Weights are summed along a path."""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition on one input symbol: the next state, the output symbol and the weight."""

    state: Hashable
    output: int
    weight: float = 0.0


@dataclass(frozen=True)
class Transducer:
    """A transition table ``arcs[state][symbol]`` and per-state final weights. Starts in state 0."""

    arcs: list[list[Arc]]
    final_weights: list[float]

    @classmethod
    def of(
        cls,
        symbol_count: int,
        start_state: Hashable,
        transition: Callable[[Hashable, int], Arc],
        final_weight: Callable[[Hashable], float] = lambda state: 0.0,
    ) -> "Transducer":
        """Build a transducer from the states reachable from ``start_state`` via ``transition``."""
        states = [start_state]
        state_ids = {start_state: 0}
        arcs = []
        for state in states:
            outgoing_arcs = [
                transition(state, symbol) for symbol in range(symbol_count)
            ]
            for arc in outgoing_arcs:
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
            arcs.append(
                [
                    Arc(state_ids[arc.state], int(arc.output), arc.weight)
                    for arc in outgoing_arcs
                ]
            )
        return cls(arcs, [final_weight(state) for state in states])

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a single transducer equivalent to applying this one and then ``other``."""

        def transition(states: tuple[int, int], symbol: int) -> Arc:
            first = self.arcs[states[0]][symbol]
            second = other.arcs[states[1]][first.output]
            return Arc(
                (first.state, second.state), second.output, first.weight + second.weight
            )

        def final_weight(states: tuple[int, int]) -> float:
            return self.final_weights[states[0]] + other.final_weights[states[1]]

        return Transducer.of(len(self.arcs[0]), (0, 0), transition, final_weight)

    def apply(self, symbols: Iterable[int]) -> tuple[list[int], float]:
        """Return the output symbols and the total path weight for the input ``symbols``."""
        state, outputs, total_weight = 0, [], 0.0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            outputs.append(output)
            total_weight += weight
        return outputs, total_weight + self.final_weights[state]
