"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path, and the maximum-weight path is selected.
"""

from collections import defaultdict
from collections.abc import Collection, Hashable, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self


class Rule(NamedTuple):
    """A transition on any of `symbols`. None matches any symbol not listed by another rule for `source`.

    Emits `output`, or the input symbol if `output` is None.
    """

    source: str
    symbols: Collection[str] | None
    target: str
    output: str | None = None
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """`arcs` maps (state, symbol) to (target, output, weight) tuples; `finals` maps accepting states to weights."""

    start: Hashable
    arcs: Mapping[tuple[Hashable, str], list[tuple[Hashable, str, float]]]
    finals: Mapping[Hashable, float]

    @classmethod
    def of(
        cls, alphabet: Collection[str], rules: list[Rule], finals: Mapping[str, float]
    ) -> Self:
        """Build a transducer from `rules`, using the first rule's source as the start state."""
        arcs = defaultdict(list)
        for rule in rules:
            explicit_symbols = {
                symbol
                for other in rules
                if other.source == rule.source
                for symbol in other.symbols or ()
            }
            for symbol in rule.symbols or set(alphabet) - explicit_symbols:
                arcs[rule.source, symbol].append(
                    (rule.target, rule.output or symbol, rule.weight)
                )
        return cls(rules[0].source, dict(arcs), finals)

    def compose(self, other: Self) -> Self:
        """Return the composition that feeds this transducer's output to `other`, keeping only reachable states."""
        symbols = sorted({symbol for _, symbol in self.arcs})
        state_pairs = [(self.start, other.start)]
        arcs = defaultdict(list)
        state_ids = {state_pairs[0]: 0}
        for state_id, (left, right) in enumerate(state_pairs):
            for symbol in symbols:
                for next_left, left_output, left_weight in self.arcs.get(
                    (left, symbol), ()
                ):
                    for next_right, output, right_weight in other.arcs.get(
                        (right, left_output), ()
                    ):
                        if (next_left, next_right) not in state_ids:
                            state_ids[next_left, next_right] = len(state_pairs)
                            state_pairs.append((next_left, next_right))
                        arcs[state_id, symbol].append(
                            (
                                state_ids[next_left, next_right],
                                output,
                                left_weight * right_weight,
                            )
                        )
        finals = {
            state_id: self.finals[left] * other.finals[right]
            for state_id, (left, right) in enumerate(state_pairs)
            if left in self.finals and right in other.finals
        }
        return type(self)(0, dict(arcs), finals)

    def best_match(
        self, tokens: Iterable[tuple[str, float]], markers: Collection[str]
    ) -> tuple[float, str]:
        """Return the weight and marker of the maximum-weight accepting path over (symbol, weight) tokens.

        Emitting one of `markers` also multiplies by that token's weight. The weight is zero if no path accepts.
        """
        best_paths = {self.start: (1.0, "")}
        for symbol, token_weight in tokens:
            next_paths = {}
            for state, (weight, marker) in best_paths.items():
                for target, output, arc_weight in self.arcs.get((state, symbol), ()):
                    path = (
                        (weight * arc_weight * token_weight, output)
                        if output in markers
                        else (weight * arc_weight, marker)
                    )
                    next_paths[target] = max(path, next_paths.get(target, path))
            best_paths = next_paths
        final_paths = [
            (weight * self.finals.get(state, 0.0), marker)
            for state, (weight, marker) in best_paths.items()
        ]
        return max(final_paths, default=(0.0, ""))
