"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import random
import re
from collections import defaultdict

import pytest

from tallyard.llm.queries import document_secrets
from tallyard.llm.secrets import redact_secrets, scan_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    sha256,
    read_table_rows,
    add_conflicting_columns,
    write_documents,
)
from tests.support import index_by_key

FILES_SCHEMA = "doc_id bigint, text string, repo string, org string"
ORIGIN_COLUMNS = {"repository": "repo", "owner": "org"}
BASE_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
)


def reference_base_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def assert_base_spans(spark, data_dir: str) -> None:
    actual = index_by_key(document_secrets(spark, data_dir), "doc_id")
    docs = read_table_rows(data_dir, "documents")
    assert len(actual) == len(docs)
    for doc in docs:
        row, spans = actual[doc["doc_id"]], reference_base_spans(doc["text"])
        assert (row["spans"], row["base_sha256"]) == (
            ",".join(spans),
            sha256(",".join(spans)),
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind, *_ in BASE_RULES
        )


def test_spans_match_reference_on_edge_cases(large_spark, tmp_path):
    rng = random.Random(3)
    parts = ["token", "PassWord", "api_key", "apikey", "ſecret", "=", ": ", '"']
    parts += ["AKIA", "A1B2C3D", "0123abcd", "😀", " "]
    texts = [*EDGE_CASE_TEXTS, *["".join(rng.choices(parts, k=60)) for _ in range(300)]]
    texts += [
        "token=token=abc",
        "token=secret: 0123456789ab",
        "0123456789abcdef",
        "AKIA" + "A" * 13,
        "AKIA" + "A" * 14,
    ]
    texts += [
        generate_text(0, 200_000) + " secret=abcdefghijkl",
        "é ".join(f"{i:016x}" for i in range(20_000)),
    ]
    assert_base_spans(large_spark, write_documents(large_spark, tmp_path, texts))


def test_spans_match_reference_on_sample_corpus(spark, sample_dir):
    assert_base_spans(spark, sample_dir)


@pytest.fixture(scope="module")
def files(large_spark):
    rows = [(i, "token=copiedFromManual", f"repo{i}", f"org{i % 6}") for i in range(12)]
    rows += [
        (100 + i, "token=oneCompanysOwnKey", f"repo{i}", "org0") for i in range(40)
    ]
    rows += [(200 + i, "token=ofUnknownOrigins", f"repo{i}", None) for i in range(12)]
    rows += [(300, "token=repeatedInOneFile", None, "org1")] * 12
    rows += [(400, "password: changeme-please", "repo0", "org2")]
    rows += [(None, None, None, None), (401, "token=short", "", "")]
    return add_conflicting_columns(
        frame(large_spark, rows, FILES_SCHEMA),
        "owner",
        "found",
        "suspect",
        "kind",
        "secrets",
        "roles",
    )


def test_example_verdict_depends_on_distinct_owners_not_occurrences(files):
    scanned_df = scan_secrets(files, **ORIGIN_COLUMNS)
    assert (scanned_df.columns, scanned_df.count()) == (files.columns, files.count())
    actual = {
        row.doc_id: [(s.repositories, s.owners, s.verdict) for s in row.secrets]
        for row in scanned_df.collect()
    }
    assert actual[0] == [(12, 6, "example")]
    assert actual[100] == [(40, 1, "live")]
    assert actual[200] == [(12, 1, "live")]
    assert actual[300] == [(1, 1, "live")]
    assert actual[400] == [(1, 1, "placeholder")]
    assert actual[None] == actual[401] == []


def test_only_live_secrets_are_redacted(files):
    redacted_df = redact_secrets(files, **ORIGIN_COLUMNS)
    assert (redacted_df.dtypes, redacted_df.filter("secrets = 'theirs'").count()) == (
        files.dtypes,
        files.count(),
    )
    texts = {row.doc_id: row.text for row in redacted_df.collect()}
    assert (texts[0], texts[100], texts[None]) == (
        "token=copiedFromManual",
        "token=[SECRET]",
        None,
    )


def test_detects_service_credentials_and_merges_overlapping_spans(spark):
    cases = {
        "github": ("use ghp_" + "Zq7" * 12 + ".", "use [SECRET]."),
        "stripe": ("sk_live_" + "Zq7" * 8, "[SECRET]"),
        "slack": ("😀 xoxb-12-" + "Zq7" * 4 + " 😀", "😀 [SECRET] 😀"),
        "google": ("AIza" + "Zq7-_" * 7, "[SECRET]"),
        "jwt": ("eyJZq7Zq7Zq7.eyJZq7Zq7Zq7.Zq7Zq7Zq7 ", "[SECRET] "),
        "bearer": ("Bearer " + "Zq7" * 8, "Bearer [SECRET]"),
        "url": ("db://admin:Zq7Zq7Zq@host.invalid", "db://admin:[SECRET]@host.invalid"),
        "private_key": (
            "PRIVATE KEY-----\n" + "Zq7Zq7Zq7\n" * 9 + "-----END",
            "PRIVATE KEY-----\n[SECRET]-----END",
        ),
        "hex": (
            f"é token='Z{'0a' * 8}Z' key {'0a' * 8}AKIA{'Z7' * 8}!",
            "é token='[SECRET]' key [SECRET]!",
        ),
    }
    docs_df = frame(
        spark,
        [(0, text, kind, "org") for kind, (text, _) in cases.items()],
        FILES_SCHEMA,
    )
    assert all(
        row.repo in {secret.kind for secret in row.secrets}
        for row in scan_secrets(docs_df, **ORIGIN_COLUMNS).collect()
    )
    redacted = {
        row.repo: row.text
        for row in redact_secrets(docs_df, **ORIGIN_COLUMNS).collect()
    }
    assert redacted == {kind: expected for kind, (_, expected) in cases.items()}


def test_repository_and_owner_counts_match_reference(large_spark):
    rng = random.Random(4)
    rows = []
    origins_by_value = defaultdict(set)
    for doc_id in range(400):
        values = [
            f"Zq7Zq7Zq7Zq7{int(rng.paretovariate(0.6))}"
            for _ in range(rng.randrange(3))
        ]
        origin = rng.choice([None, *"pqrs"]), rng.choice([None, *"tuvwxyz"])
        rows.append((doc_id, " ".join(f"token={value}" for value in values), *origin))
        for value in values:
            origins_by_value[value].add(origin)
    for row in scan_secrets(
        frame(large_spark, rows, FILES_SCHEMA), **ORIGIN_COLUMNS
    ).collect():
        origin_sets = [
            origins_by_value[value] for value in re.findall(r"Z\w+", row.text)
        ]
        counts = [
            (len(origins), len({org for _, org in origins})) for origins in origin_sets
        ]
        expected = [
            (repos, orgs, "example" if repos >= 10 and orgs >= 5 else "live")
            for repos, orgs in counts
        ]
        assert [
            (secret.repositories, secret.owners, secret.verdict)
            for secret in row.secrets
        ] == expected


def test_redacts_credentials_and_preserves_numbers_hashes_and_code(spark):
    digest = "9fceb02d0ae598e95dc970b74767f19372d61af8"
    non_secrets = [
        "pi=3.14159265358979323846",
        f"Fixed in commit {digest}.",
        "token = tokenizer.next_token()",
    ]
    non_secrets += [
        "secret = request.headers['x']",
        "api_key=settings.api_key,",
        "token: YOUR_TOKEN_HERE",
    ]
    non_secrets += [
        "the key is\n" + digest[::-1],
        "primary key 1234567890123456789",
        f"keyboard {digest[1:]}",
    ]
    cases = {text: text for text in non_secrets} | {
        "password=Example2024Zq7Zq7x": "password=[SECRET]",
        "password=changeme_Zq7Zq7 (old)": "password=[SECRET] (old)",
        "password=correct.horse.battery": "password=[SECRET]",
        "token='settings.api_token'": "token='[SECRET]'",
        f"The signing key is {digest[2:]}.": "The signing key is [SECRET].",
    }
    docs_df = frame(spark, [(0, text, text, "org") for text in cases], FILES_SCHEMA)
    assert {
        row.repo: row.text
        for row in redact_secrets(docs_df, **ORIGIN_COLUMNS).collect()
    } == cases


def test_only_live_secrets_are_redacted_in_long_text(spark):
    text = "".join(
        f"{generate_text(i, 100)} é password=Zq7Zq7Zq7Zq7{i}\n" for i in range(2000)
    )
    (row,) = redact_secrets(
        frame(spark, [(0, text, "repo", "org")], FILES_SCHEMA), **ORIGIN_COLUMNS
    ).collect()
    assert row.text == re.sub(r"Zq7\w+", "[SECRET]", text)


def test_widely_copied_service_token_is_classified_as_example(spark, tmp_path):
    texts = ["ghp_" + "Zq7" * 12] * 20 + ["ghp_" + "Yp6" * 12]
    actual = index_by_key(
        document_secrets(spark, write_documents(spark, tmp_path, texts)), "doc_id"
    )
    assert (actual[0]["spans"], actual[0]["example_spans"], actual[20]["spans"]) == (
        "",
        "github:0:40",
        "github:0:40",
    )


def test_empty_table(spark):
    assert redact_secrets(frame(spark, [], FILES_SCHEMA), **ORIGIN_COLUMNS).isEmpty()
