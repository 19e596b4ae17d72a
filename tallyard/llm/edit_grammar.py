"""Minimum-cost edits that make a role sequence valid, computed once per grammar rule.

Each row is encoded as one symbol for its role and defect. The effect of a sequence of rows on the automaton of valid
conversations is a min-plus transition matrix. Re-Pair (Larsson and Moffat, "Off-Line Dictionary-Based
Compression", 2000) assigns nonterminals to sequences that repeat within and across conversations. The matrix of each
nonterminal is the product of the matrices of its two children.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

from tallyard.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Symbols for system, user, assistant and other rows, keyed by defect.
ROLES = "suao"
SYMBOLS = {"blank": "0123", "duplicate": "4567", "truncated": "SUAO", None: ROLES}
BLOCK_SEPARATOR = "|"

KEEP, REROLE, DELETE, INSERT = "KRDI"

# Automaton for (s?(ua)+)?. Each state maps a role to the next state.
_START, _INSTRUCTED, _ASKED, _ANSWERED = _STATES = range(4)
_TRANSITIONS = (
    {"s": _INSTRUCTED, "u": _ASKED},
    {"u": _ASKED},
    {"a": _ANSWERED},
    {"u": _ASKED},
)
_ACCEPTING_STATES = (_START, _ANSWERED)

# Approximate limit on input symbols per grammar, since every new rule requires a pass over them.
_SYMBOLS_PER_GRAMMAR = 1 << 15
_FIRST_NONTERMINAL = 256

# An edit sequence: a string of edit codes or a pair of ropes. Concatenation is zero-copy.
Rope = str | tuple


class EditCosts(NamedTuple):
    """The cost of each edit operation, and the penalty for keeping a truncated row."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class EditPath(NamedTuple):
    """The optimal edits between two states. ``rank`` orders paths from the same state lexicographically."""

    cost: int
    rank: int
    edits: Rope


# For each start state, the optimal path to every reachable state.
TransitionMatrix = list[dict[int, EditPath]]


def find_min_cost_edits(
    sequences: Sequence[str], costs: EditCosts
) -> list[tuple[int, str]]:
    """Return the minimum cost and corresponding edits for each sequence, breaking ties lexicographically.

    Each sequence contains one conversation's symbols, in blocks delimited by ``BLOCK_SEPARATOR``.
    """
    blocks = list(
        dict.fromkeys(
            block for seq in sequences for block in seq.split(BLOCK_SEPARATOR)
        )
    )
    terminal_matrices = {
        symbol: build_transition_matrix(symbol, costs)
        for symbol in "".join(SYMBOLS.values())
    }
    block_matrices: dict[str, TransitionMatrix] = {}
    for batch in _batch_parts(blocks, _SYMBOLS_PER_GRAMMAR):
        rules, compressed = re_pair_compress(batch)
        matrices = dict(terminal_matrices)
        for symbol, (left, right) in rules.items():
            matrices[symbol] = product(matrices[left], matrices[right])
        for block, symbols in zip(batch, compressed, strict=True):
            block_matrices[block] = reduce(product, map(matrices.get, symbols))
    return [
        _finalize_edits(
            reduce(product, map(block_matrices.get, seq.split(BLOCK_SEPARATOR))), costs
        )
        for seq in sequences
    ]


def re_pair_compress(sequences: Sequence[str]) -> tuple[dict[str, str], list[str]]:
    """Replace the most frequent adjacent pair with a new symbol until no pair occurs twice.

    Returns the rules mapping each new symbol to its pair, in creation order, and the compressed sequences.
    """
    text = BLOCK_SEPARATOR.join(["", *sequences, ""])
    rules = {}
    heap = []

    def push_pairs(pairs: Iterable[str]) -> None:
        for pair, count in Counter(pairs).items():
            if BLOCK_SEPARATOR not in pair:
                heapq.heappush(heap, (-count, pair))

    push_pairs(map("".join, pairwise(text)))
    while heap and heap[0][0] < -1:
        negated_count, pair = heapq.heappop(heap)
        segments = text.split(pair)
        # Replacements can only lower the counts of existing pairs, so stale counts are updated lazily when popped.
        if len(segments) - 1 < -negated_count:
            heapq.heappush(heap, (1 - len(segments), pair))
            continue
        symbol = chr(_FIRST_NONTERMINAL + len(rules))
        rules[symbol], text = pair, symbol.join(segments)
        push_pairs((before[-1:] or symbol) + symbol for before in segments[:-1])
        push_pairs(symbol + after[0] for after in segments[1:] if after)
    return rules, text.split(BLOCK_SEPARATOR)[1:-1]


def build_transition_matrix(symbol: str, costs: EditCosts) -> TransitionMatrix:
    """Build the transition matrix for one row: optional insertions followed by the edit of the row itself."""
    defect, symbols = next(item for item in SYMBOLS.items() if symbol in item[1])
    role = ROLES[symbols.index(symbol)]
    keep_penalty = costs.truncated * (defect == "truncated")

    def iter_candidates(start: int) -> Iterator[tuple[int, int, str]]:
        for state, cost, edits in _iter_insertions(start, costs):
            yield state, cost + costs.delete, edits + DELETE
            if defect in (None, "truncated"):
                yield _state_after_expected_turn(
                    state
                ), cost + costs.rerole + keep_penalty, edits + REROLE
                if role in _TRANSITIONS[state]:
                    yield _TRANSITIONS[state][role], cost + keep_penalty, edits + KEEP

    return [
        _select_best_paths(
            (end, cost, edits, edits) for end, cost, edits in iter_candidates(start)
        )
        for start in _STATES
    ]


def product(first: TransitionMatrix, second: TransitionMatrix) -> TransitionMatrix:
    """Return the min-plus product of the transition matrices of two consecutive sequences.

    Every path through a sequence ends with the edit of its last row, so none is a prefix of another. Concatenated
    paths can therefore be compared by the ranks of their halves, without traversing the ropes.
    """
    return [
        _select_best_paths(
            (
                end,
                head.cost + tail.cost,
                (head.rank, tail.rank),
                (head.edits, tail.edits),
            )
            for middle, head in paths.items()
            for end, tail in second[middle].items()
        )
        for paths in first
    ]


def _select_best_paths(
    options: Iterable[tuple[int, int, str | tuple[int, int], Rope]],
) -> dict[int, EditPath]:
    """Select the lowest-cost ``(end, cost, sort_key, edits)`` option per end state, breaking ties by sort key."""
    best_paths: dict[int, EditPath] = {}
    for rank, (end, cost, _, edits) in enumerate(
        sorted(options, key=lambda option: option[2])
    ):
        if end not in best_paths or cost < best_paths[end].cost:
            best_paths[end] = EditPath(cost, rank, edits)
    return best_paths


def _state_after_expected_turn(state: int) -> int:
    return _ANSWERED if state == _ASKED else _ASKED


def _iter_insertions(state: int, costs: EditCosts) -> Iterator[tuple[int, int, str]]:
    """Yield ``(state, cost, edits)`` for 0, 1 and 2 inserted turns. A third would reach the same state as the first."""
    for count in range(3):
        yield state, count * costs.insert, count * INSERT
        state = _state_after_expected_turn(state)


def _finalize_edits(matrix: TransitionMatrix, costs: EditCosts) -> tuple[int, str]:
    cost, _, trailing_inserts, rope = min(
        (path.cost + cost, path.rank, edits, path.edits)
        for end, path in matrix[_START].items()
        for state, cost, edits in _iter_insertions(end, costs)
        if state in _ACCEPTING_STATES
    )
    edit_codes, stack = [], [trailing_inserts, rope]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            edit_codes.append(node)
        else:
            stack.extend(reversed(node))
    return cost, "".join(edit_codes)


def _batch_parts(blocks: Sequence[str], symbols: int) -> Iterator[list[str]]:
    blocks_with_offsets = zip(accumulate(map(len, blocks)), blocks, strict=True)
    return (
        [block for _, block in batch]
        for _, batch in groupby(blocks_with_offsets, lambda item: item[0] // symbols)
    )
