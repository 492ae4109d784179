"""Tests for license text normalization and matching. The copyright holders are fictional."""

import textwrap
from importlib import resources
from pathlib import Path

import pytest

from forgelens import llm
from forgelens.llm import license_scan
from tests.compare import collect_sorted_rows
from tests.llm.samples import corpus, generate_text, load_sample_texts

MIT, BSD = (
    (resources.files(llm) / f"license_texts/{name}.txt").read_text()
    for name in ("MIT", "BSD-3-Clause")
)
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def test_full_text_match_ignores_formatting_spelling_and_copyright_lines(spark):
    body = MIT.split("\n", 3)[3].replace("sublicense", "sub-licence")
    body = body.replace(" and ", " & ").replace("HOLDERS", "OWNERS")
    texts = {
        1: "# © 2031 Ann Example\r\n"
        + textwrap.indent(textwrap.fill(body.upper(), 31), " # "),
        2: BSD.replace(
            "<year> <copyright holders>", "1999 Bo Example.\nAll rights reserved."
        ).replace("\n1.", "\n *"),
        3: MIT.replace("free of charge", "for a fee"),
        4: MIT + "And one more condition.",
    }
    assert collect_sorted_rows(
        license_scan.scan_licenses(corpus(spark, texts)),
        "doc_id",
        "whole_text_license",
        "licenses",
    ) == [
        (1, "MIT", ["MIT"]),
        (2, "BSD-3-Clause", ["BSD-3-Clause"]),
        (3, None, []),
        (4, None, []),
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="needs the licence texts that Debian installs",
)
def test_long_licenses_match_with_appendix_completed_or_omitted(spark):
    names = ["CC0-1.0", "Apache-2.0", "MPL-1.1", "MPL-2.0", "LGPL-2.1", "GFDL-1.3"]
    files = {name: name for name in names} | {
        f"{name}.0": name for name in ("LGPL-3", "GPL-2", "GPL-3")
    }
    texts = {
        name: (SYSTEM_LICENSES_DIR / file).read_text() for name, file in files.items()
    }
    cases = [
        *texts.items(),
        *(
            (name, "".join(text.partition("END OF TERMS AND CONDITIONS")[:2]))
            for name, text in texts.items()
        ),
        (
            "Apache-2.0",
            texts["Apache-2.0"].replace(
                "[yyyy] [name of copyright owner]", "2031 Ann Example"
            ),
        ),
        (
            "GPL-3.0",
            texts["GPL-3.0"]
            .replace("https:", "http:")
            .replace("License", "Licence")
            .replace("\n", "\r\n"),
        ),
        (None, texts["Apache-2.0"].replace("irrevocable", "revocable")),
    ]
    result_df = license_scan.scan_licenses(
        corpus(spark, {doc_id: text for doc_id, (_, text) in enumerate(cases)})
    )
    assert collect_sorted_rows(result_df, "doc_id", "whole_text_license") == list(
        enumerate(name for name, _ in cases)
    )


def test_detects_notices_and_handles_edge_cases(spark):
    header = (
        '// Licensed under the Apache License, Version 2.0 (the "License");\n// you may not use this file except in '
        "compliance with the License.\n// You may obtain a copy of the License at\n//\n// ...\ncode"
    )
    rows = [
        (
            1,
            f"{generate_text(1, 100_000)}\nRELEASED under the M.I.T. licence\nSPDX-License-Identifier: GPL-3.0-only",
        ),
        (2, f"package\n\n{header}"),
        (2, f"package\n\n{header}"),
        (3, "It is not released under the MIT License."),
        (4, None),
        (5, ""),
        (None, MIT),
    ]
    assert collect_sorted_rows(
        license_scan.scan_licenses(corpus(spark, rows)), "doc_id", "licenses", "terms"
    ) == [
        (1, ["GPL-3.0", "MIT"], "copyleft"),
        (2, ["Apache-2.0"], "permissive"),
        *((doc_id, [], None) for doc_id in (3, 4, 5)),
    ]
    assert license_scan.scan_licenses(corpus(spark, [])).isEmpty()


def test_custom_license_texts_match_with_and_without_broadcast(spark, monkeypatch):
    license_texts = [
        ("A", "restricted", "Keep out!"),
        ("B", "permissive", "keep out"),
        ("C", "reserved", "..."),
        ("D", None, None),
    ]
    license_texts = spark.createDataFrame(
        license_texts, "license string, terms string, text string"
    )
    for broadcast_bytes in (0, 2**20):
        monkeypatch.setattr("forgelens.llm.corpus.MAX_BROADCAST_BYTES", broadcast_bytes)
        result_df = license_scan.scan_licenses(
            corpus(spark, {1: "KEEP\nOUT", 2: ""}), license_texts
        )
        assert collect_sorted_rows(result_df, "doc_id", "licenses", "terms") == [
            (1, ["A", "B"], "restricted"),
            (2, [], None),
        ]


def test_known_license_digests_are_unique(spark):
    assert (
        license_scan.known_digests(spark)
        .groupBy("digest")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def test_query_reports_licenses_matching_notice_lines(spark, sample_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "all-rights-reserved",
    }
    expected = {
        doc_id: ",".join(
            name for line, name in notices.items() if line in text.split("\n")
        )
        for doc_id, text in load_sample_texts(sample_dir).items()
    }
    assert (
        dict(
            collect_sorted_rows(
                license_scan.query_license_scan(spark, sample_dir), "doc_id", "licenses"
            )
        )
        == expected
    )
