"""Tests for conversation repair. All turns are synthetic and deliberately malformed."""

import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm import edit_grammar
from tallyard.llm.edit_grammar import EditCosts, find_min_cost_edits, re_pair_compress
from tallyard.llm.queries import conversation_faults
from tallyard.llm.repair import repair_conversations, transcript_digests
from tallyard.llm.tables import SCHEMAS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    sha256,
    read_table_rows,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows
from tests.test_skew import largest_partition_share

VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")
DIALOGUE_ROLES = ("user", "assistant")


def find_violations(rows: list[tuple[str, str]]) -> list[str | None]:
    violations, seen = [], set()
    for role, text in rows:
        stripped = "".join(split_words(text))
        truncation = None if stripped[-1:] in ".!?" else "truncated"
        violations.append(
            "blank"
            if not stripped
            else "duplicate" if (role, text) in seen else truncation
        )
        seen.add((role, text))
    return violations


def reference_repair(
    rows: list[tuple[str, str]], costs: EditCosts
) -> tuple[int, str, tuple]:
    """Return the cheapest (cost, audit, transcript), keeping the best candidate per last role after each row."""

    def extend_candidates(candidates: list[tuple], options: list[tuple]) -> list[tuple]:
        extended = [
            tuple(a + b for a, b in zip(candidate, option, strict=True))
            for candidate in candidates
            for option in options
        ]
        return [
            candidate
            for candidate in extended
            if VALID_ROLE_PREFIX.fullmatch(candidate[3])
        ]

    def with_insertions(candidates: list[tuple]) -> list[tuple]:
        options = [
            (0, "", (), ""),
            *[(costs.insert, "I", ((role, ""),), role[0]) for role in DIALOGUE_ROLES],
        ]
        return extend_candidates(extend_candidates(candidates, options), options)

    candidates = [(0, "", (), "")]
    for (role, text), violation in zip(rows, find_violations(rows), strict=True):
        penalty, options = costs.truncated * (violation == "truncated"), [
            (costs.delete, "D", (), "")
        ]
        if violation in (None, "truncated"):
            options += [(penalty, "K", ((role, text),), role[:1] or "?")]
            options += [
                (costs.rerole + penalty, "R", ((new_role, text),), new_role[0])
                for new_role in DIALOGUE_ROLES
            ]
        ranked = sorted(
            extend_candidates(with_insertions(candidates), options), reverse=True
        )
        candidates = list(
            {candidate[3][-1:]: candidate for candidate in ranked}.values()
        )
    return min(
        candidate
        for candidate in with_insertions(candidates)
        if VALID_ROLE_SEQUENCE.fullmatch(candidate[3])
    )[:3]


def expected_reports(
    turns: list[tuple], costs: EditCosts = EditCosts(), extra_conv_ids: tuple = ()
) -> list[dict]:
    conversations = defaultdict(list, {conv_id: [] for conv_id in extra_conv_ids})
    reports = []
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, unsorted_rows in conversations.items():
        rows, turn_numbers = [row[2:] for row in sorted(unsorted_rows)], {
            row[1] for row in unsorted_rows if row[0]
        }
        violation_counts, (cost, audit, repaired) = Counter(
            find_violations(rows)
        ), reference_repair(rows, costs)
        reports.append(
            {
                "conv_id": conv_id,
                "gaps": (
                    max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                    if turn_numbers
                    else 0
                ),
                **{
                    violation: violation_counts[violation]
                    for violation in ("blank", "duplicate", "truncated")
                },
                "illegal": sum(
                    a[:1] + b[:1] not in ("su", "ua", "au")
                    for (a, _), (b, _) in pairwise(rows)
                ),
                "cost": cost,
                "audit": audit,
                "repaired_sha256": sha256(
                    "\n".join(f"{role}:{text}" for role, text in repaired)
                ),
            }
        )
    return reports


def collect_reports(repair) -> list[dict]:
    digests = dict(transcript_digests(repair.turns).collect())
    return [
        row.asDict() | {"repaired_sha256": digests.get(row.conv_id, sha256(""))}
        for row in repair.report.collect()
    ]


def generate_malformed_turns(
    seed: int, conversations: int, longest: int
) -> list[tuple]:
    rng = random.Random(seed)
    roles = [*DIALOGUE_ROLES * 4, "system", "tool", "admin", "", None]
    texts = [
        *EDGE_CASE_TEXTS,
        "Why? \n",
        "So! ",
        *[f"Line {i}." for i in range(2 * longest)],
    ]
    return [
        (
            conv_id,
            rng.choice([turn, turn, turn, turn + 1, -turn, None]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(conversations)]
        for turn in range(rng.randint(1, longest))
    ]


def enumerate_repairs(shape: str):
    """Yield (cost, audit) for every valid repair of clean (lowercase), truncated (uppercase) and blank (0) rows."""
    insertions = [
        (2 * len(roles), "I" * len(roles), roles) for roles in ("", "u", "a", "ua")
    ]
    options_by_position = [insertions]
    for symbol in shape:
        retain_options = [(0, "K", symbol.lower()), (2, "R", "u"), (2, "R", "a")] * (
            symbol != "0"
        )
        options_by_position += [
            [
                (3, "D", ""),
                *[(cost + symbol.isupper(), *rest) for cost, *rest in retain_options],
            ],
            insertions,
        ]
    for choice in product(*options_by_position):
        costs, edits, roles = zip(*choice, strict=True)
        if VALID_ROLE_SEQUENCE.fullmatch("".join(roles)):
            yield sum(costs), "".join(edits)


def test_short_shapes_match_exhaustive_search():
    shapes = [
        "".join(symbols)
        for length in (1, 2)
        for symbols in product("suaoSUAO0", repeat=length)
    ]
    shapes += ["".join(symbols) for symbols in product("suaU0", repeat=3)]
    assert find_min_cost_edits(shapes, EditCosts()) == [
        min(enumerate_repairs(shape)) for shape in shapes
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("uaU", min_size=1, max_size=60), max_size=8))
def test_re_pair_compression_round_trips_and_leaves_no_repeated_pairs(sequences):
    rules, compressed = re_pair_compress(sequences)
    pairs = {a + b for sequence in compressed for a, b in pairwise(sequence)}
    assert all(
        sum(sequence.count(pair) for sequence in compressed) == 1 for pair in pairs
    )
    for symbol, pair in reversed(rules.items()):
        compressed = [sequence.replace(symbol, pair) for sequence in compressed]
    assert compressed == sequences


def test_matrix_products_are_reused_within_and_across_conversations(monkeypatch):
    calls, original_product = [], edit_grammar.product
    monkeypatch.setattr(
        edit_grammar,
        "product",
        lambda *pair: calls.append(pair) or original_product(*pair),
    )
    shapes = ["ua" * 500 + suffix for suffix in ("", "u", "0", "Ua", "aa")]
    expected = [(0, ""), (2, "KI"), (3, "D"), (1, "KK"), (2, "RK")]
    assert find_min_cost_edits(shapes, EditCosts()) == [
        (cost, "K" * 1000 + edits) for cost, edits in expected
    ]
    assert len(calls) < 30


@pytest.mark.parametrize(
    ("costs", "block_turns"),
    [(EditCosts(), 1024), (EditCosts(), 2), (EditCosts(1, 1, 3, 2), 5)],
)
def test_malformed_conversations_match_reference_repair(
    large_spark, costs, block_turns
):
    turns = generate_malformed_turns(seed=block_turns, conversations=150, longest=25)
    turns += [
        *turns[:20],
        (900, 0, "user", generate_text(1, 200_000)),
        (901, None, None, None),
        (902, 3, "system", "Be kind."),
    ]
    turns_df = frame(large_spark, turns, SCHEMAS["conversations"])
    actual = collect_reports(
        repair_conversations(turns_df, costs, block_turns=block_turns)
    )
    assert_same_rows(actual, expected_reports(turns, costs))


def test_repaired_turns_record_edit_and_source_turn(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("user", "Hello!"),
        ("user", " "),
        ("user", "Why"),
    ]
    rows = [("c", 10 * n, *row) for n, row in enumerate(messages)]
    turns_df = frame(spark, rows, "id string, n int, who string, body string")
    turns_df = add_conflicting_columns(
        turns_df, "conv_id", "turn", "role", "text", "block", "rows", "copies"
    )
    repair = repair_conversations(turns_df, key="id", turn="n", role="who", text="body")
    assert repair.report.collect() == [("c", 36, 1, 0, 1, 3, 8, "KKIKDR")]
    assert sorted(repair.turns.collect()) == [
        ("c", 0, "system", "Be brief.", "K", 0),
        ("c", 1, "user", "Hi.", "K", 10),
        ("c", 2, "assistant", "", "I", None),
        ("c", 3, "user", "Hello!", "K", 20),
        ("c", 4, "assistant", "Why", "R", 40),
    ]


def test_large_conversation_avoids_partition_skew(large_spark):
    num_turns = 60_000
    messages = [
        (DIALOGUE_ROLES[turn % 2], f"Line {turn}.") for turn in range(num_turns)
    ]
    rows = [(1, turn, *row) for turn, row in enumerate(messages) if turn % 1000 != 23]
    repair = repair_conversations(frame(large_spark, rows, SCHEMAS["conversations"]))
    (report,) = collect_reports(repair)
    assert report["audit"] == "".join(
        "I" if turn % 1000 == 23 else "K" for turn in range(num_turns)
    )
    lines = [
        f"{role}:{'' if turn % 1000 == 23 else text}"
        for turn, (role, text) in enumerate(messages)
    ]
    assert report["repaired_sha256"] == sha256("\n".join(lines))
    assert largest_partition_share(repair.turns) < 0.5


def test_duplicate_turn_numbers_avoid_partition_skew(large_spark):
    turns = [
        (1, None, DIALOGUE_ROLES[i % 2], f"Line {i % 200}.") for i in range(300)
    ] + [(1, 0, "user", "Again.")] * 300
    repair = repair_conversations(
        frame(large_spark, turns, SCHEMAS["conversations"]), block_turns=4
    )
    assert_same_rows(collect_reports(repair), expected_reports(turns))
    assert largest_partition_share(repair.turns) < 0.5


def test_empty_table(spark):
    repair = repair_conversations(frame(spark, [], SCHEMAS["conversations"]))
    assert collect_reports(repair) == [] and repair.turns.isEmpty()


def test_sample_conversations_match_reference_repair(spark, sample_dir):
    expected = expected_reports(
        [tuple(row.values()) for row in read_table_rows(sample_dir, "conversations")]
    )
    assert_same_rows(
        conversation_faults(spark, sample_dir),
        [dict(list(row.items())[:-1]) for row in expected],
    )
