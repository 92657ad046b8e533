"""Tests for license matching and inheritance. The files, authors and nonstandard terms are synthetic."""

import random
import textwrap
from collections import Counter
from pathlib import Path, PurePosixPath

import numpy as np
import pytest
from pyspark.sql import functions as F

from brimwatch.llm import jobs, jobs_sql
from brimwatch.llm.corpus import read_table
from brimwatch.llm.license_matching import UNRECOGNISED, TemplateIndex
from brimwatch.llm.license_templates import (
    FULL_TEXT_LENGTHS,
    RIGHTS_RESERVED,
    TEMPLATES,
)
from brimwatch.llm.license_wording import WordingIndex
from brimwatch.llm.licenses import scan_licenses
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    prose,
    run_sql,
    read_stored_texts,
    collect_tuples,
)
from tests.support import assert_same_rows, collect_by_key, collect_dicts, make_df

FILES_SCHEMA = "doc_id bigint, path string, text string"
INDEX = TemplateIndex(TEMPLATES, FULL_TEXT_LENGTHS)
SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def identify_license_names(text):
    return ", ".join(sorted(INDEX.of_other_file(text))) or None


def with_joined_licenses(files):
    return scan_licenses(files).withColumn("license", F.array_join("licenses", ", "))


def scan_by_path(spark, files):
    rows = [(doc_id, *file) for doc_id, file in enumerate(files.items())]
    results = collect_tuples(
        with_joined_licenses(make_df(spark, FILES_SCHEMA, rows)),
        "path",
        "license",
        "origin",
        "inherited_from",
    )
    return {path: tuple(rest) for path, *rest in results}


def test_sparse_cosine_similarity_matches_dense():
    index = TemplateIndex({"A": ["red green"], "B": ["red blue"]})
    rare_idf = 1 + np.log(2)
    # The terms are: red, green, "red green", "green red", grey and "red grey".
    template = np.array([1, rare_idf, rare_idf, 0, 0, 0])
    passage = np.array(
        [1 + np.log(2), rare_idf, rare_idf, rare_idf, rare_idf, rare_idf]
    )
    match = index.nearest(("red", "green", "red", "grey"))
    assert match.license == "A"
    assert match.similarity == pytest.approx(
        template @ passage / np.linalg.norm(template) / np.linalg.norm(passage)
    )


@pytest.mark.parametrize("name", TEMPLATES)
def test_every_template_is_detected_in_a_wrapped_comment(name):
    for notice in (*TEMPLATES[name], f"SPDX-License-Identifier: {name}"):
        comment = textwrap.fill(
            " ".join(notice.split()), 70, initial_indent=" * ", subsequent_indent=" * "
        )
        header = f"/*\n * Copyright 2021 Example Works. All rights reserved.\n *\n{comment}\n */"
        assert (
            identify_license_names(f"{header}\nint main(void) {{ return answer; }}")
            == name
        )


@pytest.mark.parametrize(
    ("text", "name"),
    [
        ("This project is released under the MIT licence", "MIT"),
        (
            TEMPLATES["BSD-3-Clause"][0].replace(
                "the copyright holder", "Example Works"
            ),
            "BSD-3-Clause",
        ),
        (
            f"{prose(1, 500)}\nThis work is licensed under the GNU General Public License, version 2.",
            "GPL-2.0",
        ),
        (f"{prose(2, 30)} Licensed under CC BY-SA 4.0. {prose(3, 30)}", "CC-BY-SA-4.0"),
        (
            "A fishing license is needed on the river, and permission of the owner.",
            None,
        ),
        ("The license is in another file.", None),
        ("Mozilla Public License Version 1.1", None),
        ("# SPDX-License-Identifier:\nMIT = 1", None),
        ("// SPDX-License-Identifier: BUSL-1.1", UNRECOGNISED),
        ("// SPDX-License-Identifier: EPL-2.0", UNRECOGNISED),
        ("/* spdx-license-identifier: (mit OR Apache-2.0) */", "Apache-2.0, MIT"),
        (
            "// SPDX-License-Identifier: GPL-2.0-or-later WITH Linux-syscall-note",
            f"GPL-2.0, {UNRECOGNISED}",
        ),
        ("Licensed under the GPLv3.", UNRECOGNISED),
        ("All rights reserved.\n# Licensed\n# under CC BY-NC 3.0.", UNRECOGNISED),
        (
            f"MIT License\n{prose(4)}\nThe data is licensed under other terms.",
            f"MIT, {UNRECOGNISED}",
        ),
    ],
)
def test_matches_reworded_notices_but_not_incidental_mentions(text, name):
    assert identify_license_names(text) == name


def test_corpus_notices_are_detected_at_any_position(spark, corpus_dir):
    license_by_notice = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": RIGHTS_RESERVED,
    }
    texts = read_stored_texts(corpus_dir)
    expected = {
        doc_id: next(
            (name for notice, name in license_by_notice.items() if notice in text), None
        )
        for doc_id, text in texts.items()
    }
    files = read_table(spark, corpus_dir, "documents").withColumn(
        "path", F.concat_ws("/", "source", "doc_id")
    )
    assert (
        dict(collect_tuples(with_joined_licenses(files), "doc_id", "license"))
        == expected
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(),
    reason="needs the licence texts that Debian-based systems have",
)
@pytest.mark.parametrize(
    ("file", "name"),
    [
        *((name, name) for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.1", "MPL-2.0")),
        *((name, f"{name}.0") for name in ("GPL-2", "GPL-3", "LGPL-3")),
        *(
            (name, UNRECOGNISED)
            for name in ("Artistic", "GFDL-1.3", "GPL-1", "LGPL-2", "MPL-1.1")
        ),
    ],
)
def test_real_license_text_maps_to_its_id_or_unrecognised(file, name):
    assert list(INDEX.of_license_file((SYSTEM_LICENSES / file).read_text())) == [name]


def test_license_file_is_matched_on_its_full_text():
    standard_mit = (
        f"MIT License\n\nCopyright (c) 2020 A. Author\n\n{TEMPLATES['MIT'][0]}"
    )
    assert list(INDEX.of_license_file(standard_mit)) == ["MIT"]
    for text in (
        f"{prose(1, 900)}\n\n{TEMPLATES['ISC'][0]}",
        f"{TEMPLATES['MIT'][0]}\n\n{TEMPLATES['BSD-2-Clause'][0]}",
        f"{TEMPLATES['GPL-3.0'][0]}\n\n{prose(2, 300)}",
    ):
        assert list(INDEX.of_license_file(text)) == [UNRECOGNISED]


def test_wording_match_requires_80_percent_of_shingles_and_breaks_ties_by_lowest_id():
    wordings = {
        name: ("a b c d e f g", f"See {name}, please") for name in ("b-1", "B", "a")
    }
    index = WordingIndex(wordings | {"wordless": ("", "")})
    assert index.of_license_file("A, *B*\r\nC d e f") == {"B": 0.8}
    assert (
        index.of_license_file("a b c d e f x")
        == index.of_license_file("")
        == {UNRECOGNISED: None}
    )
    assert index.of_other_file("Licensed under: see\n# B 1 please") == {"b-1": 1}
    assert index.of_other_file("Licensed under: see a pleased") == {UNRECOGNISED: None}
    assert index.of_other_file("unlicensed under") == index.of_other_file("") == {}


def test_wording_and_cosine_scans_agree_with_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, jobs_sql.LICENSES_BY_WORDING)
    assert_same_rows(
        collect_dicts(jobs.licenses_of_documents(spark, corpus_dir)), expected
    )
    cosine_rows = collect_by_key(jobs.file_licenses(spark, corpus_dir), "doc_id")
    agreement_counts = Counter()
    for row in expected:
        exact_ids = set((row["licenses"] or "").replace(",", "").split())
        cosine_row = cosine_rows.pop(row["doc_id"])
        # Cosine matching also detects a full license text in a file that is not named like a license file.
        if UNRECOGNISED not in exact_ids and (
            cosine_row.origin != "notice"
            or (exact_ids and row["inherited_from"] is None)
        ):
            cosine_ids = set(cosine_row.licenses or [])
            assert cosine_ids == exact_ids or (
                UNRECOGNISED in cosine_ids and cosine_ids - {UNRECOGNISED} <= exact_ids
            )
            agreement_counts[cosine_ids == exact_ids] += 1
    assert not cosine_rows and agreement_counts[True] > 9 * agreement_counts[False]


def test_file_uses_own_notice_or_inherits_from_nearest_license_file(spark):
    assert scan_by_path(
        spark,
        {
            "app/LICENSE": TEMPLATES["MIT"][0],
            "app/src/deep/main.c": "int main;",
            "/app//license.py": "",
            "app/src/own.c": "// SPDX-License-Identifier: MPL-2.0",
            "app/vendor/COPYING.txt": TEMPLATES["GPL-3.0"][0],
            "app/src/closed.c": "// SPDX-License-Identifier: BUSL-1.1",
            "app/vendor/COPYING.LESSER": TEMPLATES["LGPL-3.0"][0],
            "app/vendor/LICENSE-NOTES.md": "Nothing to see.",
            "app/vendor/lib/util.c": None,
            "app/secret/Licence": "Ask first.",
            "app/secret/plan.txt": "",
            "application/main.c": "",
        },
    ) == {
        "app/LICENSE": ("MIT", "license_file", None),
        "app/src/deep/main.c": ("MIT", "inherited", "app"),
        "/app//license.py": ("MIT", "inherited", "app"),
        "app/src/own.c": ("MPL-2.0", "notice", None),
        "app/src/closed.c": (UNRECOGNISED, "notice", None),
        "app/vendor/COPYING.txt": ("GPL-3.0", "license_file", None),
        "app/vendor/COPYING.LESSER": ("LGPL-3.0", "license_file", None),
        "app/vendor/LICENSE-NOTES.md": (UNRECOGNISED, "license_file", None),
        "app/vendor/lib/util.c": (
            f"GPL-3.0, LGPL-3.0, {UNRECOGNISED}",
            "inherited",
            "app/vendor",
        ),
        "app/secret/Licence": (UNRECOGNISED, "license_file", None),
        "app/secret/plan.txt": (UNRECOGNISED, "inherited", "app/secret"),
        "application/main.c": (None, "none", None),
    }


@pytest.mark.usefixtures("as_if_huge")
def test_inheritance_in_skewed_tree_matches_naive_ancestor_lookup(spark):
    rng = random.Random(7)

    def generate_directory():
        return "".join(f"{name}/" for name in rng.choices("aaabc", k=rng.randrange(6)))

    license_by_path = {
        "LICENSE": "ISC",
        **{
            f"{generate_directory()}LICENSE": rng.choice(list(TEMPLATES))
            for _ in range(15)
        },
    }
    files = {f"{generate_directory()}{i}.txt": "" for i in range(400)}
    actual = scan_by_path(
        spark,
        files | {path: TEMPLATES[name][0] for path, name in license_by_path.items()},
    )
    for path in files:
        nearest = next(
            filter(
                license_by_path.get,
                (str(parent / "LICENSE") for parent in PurePosixPath(path).parents),
            )
        )
        assert actual[path] == (
            license_by_path[nearest],
            "inherited",
            nearest.rpartition("/")[0],
        )


def test_edge_case_rows_and_empty_input(spark):
    rows = [*EDGE_CASE_ROWS, (8, f"{LONG_TEXT}\nMIT License"), (9, TEMPLATES["ISC"][0])]
    path = F.when(F.col("doc_id") == 9, "LICENSE").otherwise(
        F.col("doc_id").cast("string")
    )
    result = with_joined_licenses(
        documents(spark, rows, clashing=True).withColumn("path", path)
    )
    expected = [
        (doc_id, {None: None, 8: "MIT"}.get(doc_id, "ISC")) for doc_id, _ in rows
    ]
    assert Counter(collect_tuples(result, "doc_id", "license")) == Counter(expected)
    assert scan_by_path(spark, {}) == {}
