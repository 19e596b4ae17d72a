"""The repositories and copyright holders in this file are made up for the test."""

import re
import textwrap
from collections import Counter
from functools import cache
from pathlib import PurePosixPath

import numpy as np
import pytest

from tallyard.llm.license_templates import RIGHTS_RESERVED, TEMPLATES, LICENSE_TEXTS
from tallyard.llm.licenses import scan_licenses
from tallyard.llm.notices import UNKNOWN, TemplateIndex
from tallyard.llm.queries import document_notices
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

FILES_SCHEMA = "doc_id bigint, repository string, path string, text string"

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "Creative Commons Legal Code\n\nCC0 1.0 Universal": "CC0-1.0",
    "Subject to the Mozilla Public License Version 1.1": "MPL-1.1",
    "All rights reserved.": RIGHTS_RESERVED,
    "// SPDX-License-Identifier: LGPL-2.1": "LGPL-2.1",
    "Photos by our readers. Text is available under the CC BY-SA 4.0 licence. Write to us!": "CC-BY-SA-4.0",
    "GNU AFFERO GENERAL PUBLIC LICENSE\n  Version 3, 19 November 2007": "AGPL-3.0",
    "Copyright 2020 Example Widgets Ltd. All rights reserved.": RIGHTS_RESERVED,
    "Bring your driving license and ask for permission.": None,
    "Released under the Frobnicate Community License.": UNKNOWN,
    "This file is not licensed under the MIT License.": UNKNOWN,
    "This file is not licensed\nunder the MIT License.": UNKNOWN,
    "This is no longer under the MIT License. Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "SPDX-License-Identifier: BSD-4-Clause": "BSD-4-Clause",
    "SPDX-License-Identifier: BSD-3-Clause-Clear": UNKNOWN,
    "SPDX-License-Identifier: EPL-1.0": "EPL-1.0",
    "/* SPDX-License-Identifier: GPL-2.0-or-later */": "GPL-2.0",
    "Licensed under CC BY-NC 3.0": "CC-BY-NC-3.0",
    "Licensed under CC BY-NC 2.5": UNKNOWN,
    "Licensed under the Apache License, Version 1.1": UNKNOWN,
    "Licensed under the MIT-0 License": UNKNOWN,
    "## License": None,
}


@pytest.fixture(scope="module")
def index():
    return TemplateIndex(TEMPLATES, min_similarity=0.6)


@pytest.mark.parametrize("notice", NOTICES)
def test_identifies_notice_embedded_in_text(index, notice):
    assert (
        index.identify(
            f"{generate_text(1, 500)}\n\n{notice}\n\n{generate_text(2, 500)}"
        )[0]
        == NOTICES[notice]
    )


@pytest.mark.parametrize("name", LICENSE_TEXTS)
def test_identifies_rewrapped_comment_header(index, name):
    comment = textwrap.fill(
        LICENSE_TEXTS[name], 70, initial_indent=" * ", subsequent_indent=" * "
    )
    source = f"/* Copyright (c) 2021 Example Widgets. All rights reserved.\n *\n{comment}\n */\n{generate_text(3, 200)}"
    assert index.identify(source)[0] == name


@pytest.mark.parametrize(
    ("opening", "name"),
    [
        (
            "Apache License\nVersion 2.0, January 2004\n\nTERMS AND CONDITIONS",
            "Apache-2.0",
        ),
        (LICENSE_TEXTS["GPL-3.0"], "GPL-3.0"),
        ("Licensed under the Frobnicate Community License.", UNKNOWN),
    ],
)
def test_first_notice_takes_precedence_over_bundled_code_notice(index, opening, name):
    clauses = "\n\n".join(
        f"{i}. This License {generate_text(i, 30)}." for i in range(10)
    )
    assert (
        index.identify(
            f"{opening}\n\n{clauses}\n\nThis product bundles a parser:\n\nMIT License\n"
        )[0]
        == name
    )


def test_match_includes_late_clauses_of_multi_paragraph_license(index):
    clauses = re.split(r"(?<=[.:])\s", LICENSE_TEXTS["BSD-3-Clause"])
    assert (
        index.identify("\n\n".join(textwrap.fill(clause, 45) for clause in clauses))[0]
        == "BSD-3-Clause"
    )


def reference_term_counts(text: str) -> Counter:
    words = [
        re.sub(r"\.0$", "", word)
        for word in re.findall(r"[^\W\d_]+|[0-9]+(?:\.[0-9]+)*", text.lower())
    ]
    words = [
        {"licence": "license", "licenced": "licensed", "v": "version"}.get(word, word)
        for word in words
    ]
    return Counter(
        tuple(words[i : i + n]) for n in (1, 2) for i in range(len(words) - n + 1)
    )


@cache
def dense_cosines(passage: str) -> np.ndarray:
    term_counts = [
        *[reference_term_counts(text) for _, text in TEMPLATES],
        reference_term_counts(passage),
    ]
    names = [n for n, _ in TEMPLATES]
    terms = list(set().union(*term_counts))
    counts = np.array([[counter[term] for term in terms] for counter in term_counts])
    doc_freq = sum(
        counts[:-1][np.array(names) == name].any(axis=0) for name in set(names)
    )
    idf = np.log(1 + len(set(names)) / np.maximum(doc_freq, 1)) / np.where(
        doc_freq, 1, 2
    )
    vectors = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors[:-1] @ vectors[-1]


def reference_license_scan(files: list[tuple]) -> list[dict]:
    """Return the expected scan rows, assuming single-line notices and license files that are all named LICENSE."""

    def find_best_match(passage: str) -> tuple[str, float]:
        return TEMPLATES[dense_cosines(passage).argmax()][0], round(
            float(dense_cosines(passage).max()), 6
        )

    license_files = {
        (repository, path): find_best_match(text)
        for _, repository, path, text in files
        if path.endswith("LICENSE")
    }
    results = []
    for doc_id, repository, path, text in files:
        notices = [
            find_best_match(line)
            for line in text.split("\n")
            if re.search("(?i)licensed? |license\\.|rights res", line)
        ]
        ancestor_paths = [
            str(folder / "LICENSE") for folder in PurePosixPath(path).parents
        ]
        candidates = (
            [(*license_files[repository, path], "license_file", path)]
            if (repository, path) in license_files
            else []
        )
        candidates += [
            (*notice, "notice", path)
            for notice in sorted(
                notices, key=lambda notice: notice[0] == RIGHTS_RESERVED
            )
        ]
        candidates += [
            (*license_files[repository, ancestor], "inherited", ancestor)
            for ancestor in ancestor_paths
            if (repository, ancestor) in license_files
        ]
        row = doc_id, repository, path, *[*candidates, (None, None, "none", None)][0]
        results.append(
            dict(
                zip(
                    "doc_id repository path license similarity basis stated_in".split(),
                    row,
                    strict=True,
                )
            )
        )
    return results


def test_sparse_cosine_similarity_matches_dense(index):
    passage = (
        LICENSE_TEXTS["BSD-2-Clause"]
        + " Or the MIT License, version 3, of Example Widgets."
    )
    assert index.cosines(passage) == pytest.approx(dense_cosines(passage))


def test_files_inherit_from_nearest_license_file(large_spark):
    files = {
        ("a", "LICENSE", LICENSE_TEXTS["MIT"]): ("MIT", "license_file", "LICENSE"),
        ("a", "src/deep/er/main.c", "int x;"): ("MIT", "inherited", "LICENSE"),
        ("a", "src/license.py", None): ("MIT", "inherited", "LICENSE"),
        ("a", None, ""): ("MIT", "inherited", "LICENSE"),
        ("a", "lib/COPYING", LICENSE_TEXTS["GPL-2.0"]): (
            "GPL-2.0",
            "license_file",
            "lib/COPYING",
        ),
        ("a", "/lib//x/y.c", ""): ("GPL-2.0", "inherited", "lib/COPYING"),
        ("a", "library/y.c", ""): ("MIT", "inherited", "LICENSE"),
        ("a", "lib/own.c", f"{generate_text(4, 200_000)}\n{LICENSE_TEXTS['ISC']}"): (
            "ISC",
            "notice",
            "lib/own.c",
        ),
        ("a", "lib/odd/LICENSE.txt", "Ask us first."): (
            UNKNOWN,
            "license_file",
            "lib/odd/LICENSE.txt",
        ),
        ("a", "lib/odd/z.c", ""): (UNKNOWN, "inherited", "lib/odd/LICENSE.txt"),
        ("a", "art/logo.txt", "Licensed under CC BY-NC 2.5"): (
            UNKNOWN,
            "notice",
            "art/logo.txt",
        ),
        ("b", "lib/y.c", ""): (None, "none", None),
        (None, "LICENSE-B", LICENSE_TEXTS["ISC"]): ("ISC", "license_file", "LICENSE-B"),
        (None, "LICENSE-A", LICENSE_TEXTS["MPL-2.0"]): (
            "MPL-2.0",
            "license_file",
            "LICENSE-A",
        ),
        **{
            (None, "odd.txt", text): ("MPL-2.0", "inherited", "LICENSE-A")
            for text in EDGE_CASE_TEXTS
        },
    }
    rows = [(i, *file) for i, file in enumerate(files)] + [
        (None, "a", "lib/hot.c", "")
    ] * 3000
    actual = scan_licenses(
        add_conflicting_columns(
            frame(large_spark, rows, FILES_SCHEMA), "license", "directory", "basis"
        )
    ).collect()
    assert len(actual) == len(rows)
    expected = dict(enumerate(files.values())) | {
        None: ("GPL-2.0", "inherited", "lib/COPYING")
    }
    assert {
        (row.doc_id, (row.license, row.basis, row.stated_in)) for row in actual
    } == set(expected.items())


def test_empty_table(spark):
    assert scan_licenses(frame(spark, [], FILES_SCHEMA)).isEmpty()


def test_sample_corpus_matches_reference_scan(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    files = [
        (doc["doc_id"], doc["source"], "/".join(f"{doc['doc_id']:03}"), doc["text"])
        for doc in docs
    ]
    folders = sorted(
        {
            (source, str(folder))
            for _, source, path, _ in files
            for folder in PurePosixPath(path).parents
        }
    )
    license_texts = list(LICENSE_TEXTS.values())
    for i, (source, folder) in enumerate(folders[::4]):
        files.append(
            (
                None,
                source,
                str(PurePosixPath(folder, "LICENSE")),
                license_texts[i % len(license_texts)],
            )
        )
    expected = reference_license_scan(files)
    assert {row["basis"] for row in expected} == {
        "license_file",
        "notice",
        "inherited",
        "none",
    }
    assert_same_rows(scan_licenses(frame(spark, files, FILES_SCHEMA)), expected)
    expected_notices = {
        row["doc_id"]: row["license"] for row in expected if row["basis"] == "notice"
    }
    assert (
        dict(document_notices(spark, sample_dir).drop("similarity").dropna().collect())
        == expected_notices
    )
