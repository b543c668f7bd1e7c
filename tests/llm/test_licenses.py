"""All files here are made up for the tests."""

import textwrap

from pyspark.sql.functions import col, lit

from lotwatch.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from lotwatch.llm.licenses import UNRECOGNISED, scan_licenses
from lotwatch.llm.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, uses_python_worker
from tests.support import values

MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."
NOTICES = {
    "Widget is released under the MIT licence.": "MIT",
    "This project is licensed under the terms of the MIT license.": "MIT",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "All files here are licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "The texts of this collection are licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Photos licensed under CC BY 4.0": "CC-BY-4.0",
    "Available under the GNU General Public License v2.": "GPL-2.0",
    "It is covered by the GNU Lesser General Public License, version 3.": "LGPL-3.0",
    "Copyright 2020 Example Ltd. All rights reserved.": ALL_RIGHTS_RESERVED,
    f"All rights reserved.\n{MIT}": "MIT",
    f"{'Some words. ' * 10_000}{APACHE} {'More words. ' * 10_000}": "Apache-2.0",
    "She lost her driving license under the sofa.": None,
    "Human rights are reserved for nobody in particular, and need no permission.": None,
    "Released under the Gadget Evaluation License.": None,
}


def run_license_scan(spark, rows: list[tuple]):
    files = spark.createDataFrame(rows, "doc_id bigint, path string, text string")
    return scan_licenses(
        files.withColumns({"license": lit("x"), "directory": lit("y")})
    )


def test_detects_license_notices_and_comment_headers(spark):
    expected = dict(NOTICES)
    for license_id, text in TEMPLATES:
        header = "\n".join(
            f" * {line}" for line in textwrap.wrap(" ".join(text.split()), 100)
        )
        expected[f"/*\n * Copyright A. Author\n *\n{header}\n */\nint main() {{}}"] = (
            license_id
        )
    results = collect_by_id(
        run_license_scan(
            spark, [(n, f"{n}.c", text) for n, text in enumerate(expected)]
        )
    )
    assert {
        text: results[n]["own_license"] for n, text in enumerate(expected)
    } == expected


def test_files_inherit_from_nearest_license_file(spark):
    cases = {
        "LICENSE": (MIT, "MIT", None),
        "readme": ("hello", "MIT", ""),
        "a/b/c/deep.py": (None, "MIT", ""),
        "lib/License.txt": (APACHE, "Apache-2.0", None),
        "./lib//x/y.py": ("", "Apache-2.0", "lib"),
        "lib/own.py": (f"# {MIT}", "MIT", None),
        "library/z.py": ("", "MIT", ""),
        "lib/closed/COPYING": ("Ask us first.", UNRECOGNISED, "lib/closed"),
        "lib/closed/w.py": ("", UNRECOGNISED, "lib/closed"),
        "tools/license.py": ("print()", "MIT", ""),
    }
    results = collect_by_id(
        run_license_scan(
            spark, [(n, path, case[0]) for n, (path, case) in enumerate(cases.items())]
        )
    )
    licenses_by_path = {
        row["path"]: (row["license"], row["inherited_from"]) for row in results.values()
    }
    assert licenses_by_path == {path: case[1:] for path, case in cases.items()}


def test_handles_edge_case_texts_null_paths_and_duplicate_rows(spark):
    rows = [(n, "a/file", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (20, None, MIT),
        (20, None, MIT),
        (21, None, ""),
        (22, "", ""),
        (None, "a/b", MIT),
    ]
    results = values(run_license_scan(spark, rows), "doc_id", "license")
    expected_edge_cases = [(n, None) for n in range(len(EDGE_CASE_TEXTS))]
    assert results == [*expected_edge_cases, (20, "MIT"), (21, None), (22, None)]
    assert run_license_scan(spark, []).count() == 0


def test_detects_sample_licenses_without_python_workers(spark, sample_dir, monkeypatch):
    notices = {
        MIT: "MIT",
        APACHE: "Apache-2.0",
        "GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    files = read_table(spark, sample_dir, "documents").withColumn("path", col("source"))
    results = collect_by_id(scan_licenses(files))
    for row in files.collect():
        declared_licenses = [
            license_id for notice, license_id in notices.items() if notice in row.text
        ]
        if declared_licenses or "icense" not in row.text:
            assert results[row.doc_id]["license"] in (declared_licenses or [None])
    assert not uses_python_worker(spark, monkeypatch, lambda: scan_licenses(files))
