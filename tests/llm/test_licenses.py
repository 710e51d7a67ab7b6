import textwrap
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest

from panelwright.llm import queries
from panelwright.llm.known_licenses import FULL_TEXTS
from panelwright.llm.licenses import read_license_texts, scan_licenses
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_row_counts,
    read_table_rows,
)

MIT = FULL_TEXTS["MIT"][0]
BSD = FULL_TEXTS["BSD-3-Clause"][0]
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
# License files installed on Debian-based systems, mapped to their SPDX identifiers.
SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSE_FILES = {
    **{name: name for name in ("Apache-2.0", "CC0-1.0", "MPL-1.1", "MPL-2.0")},
    **{name: f"{name}-only" for name in ("GFDL-1.2", "GFDL-1.3", "LGPL-2.1")},
    **{
        name: f"{name}.0-only"
        for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    },
    "Artistic": "Artistic-1.0-Perl",
    "BSD": "BSD-3-Clause",
}


def test_full_text_match_tolerates_only_non_substantive_changes(make_table):
    numbered_bsd = BSD.replace("Redistributions of", "\n1. Redistributions of").replace(
        "Neither", "\n (c) Neither"
    )
    cases = [
        (f"The MIT Licence\n\nCopyright (c) 2031 Nobody Ltd\n\n{MIT}", "MIT"),
        (
            f"© Nobody\r\n{MIT.upper().replace(' AND ', ' & ').replace('SUBLICENSE', 'sub-licence')}",
            "MIT",
        ),
        (
            f"Copyright The Nobody Authors\nAll rights reserved.\n{numbered_bsd.replace('holder', 'owner')}",
            "BSD-3-Clause",
        ),
        *(
            (textwrap.indent(textwrap.fill(BSD, width), " * "), "BSD-3-Clause")
            for width in range(30, 90)
        ),
        (
            " ".join(
                f"MIT License Copyright (c) 2031 J. Nobody and others {MIT}".split()
            ),
            "MIT",
        ),
        (BSD.replace("the copyright holder", "Nobody & Son"), "BSD-3-Clause"),
        (f"Copyright 2031 Nobody\nNot for sale.\n{MIT} Ask first.", None),
        (MIT.replace("free of charge", "for a fee"), None),
        (f"{MIT} The Software shall be used for good.", None),
    ]
    result_df = scan_licenses(make_table(enumerate(text for text, _ in cases)))
    expected = Counter(
        (doc_id, license_id, (license_id,) if license_id else ())
        for doc_id, (_, license_id) in enumerate(cases)
    )
    assert (
        collect_row_counts(result_df, "doc_id", "whole_text_license", "licenses")
        == expected
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSE_DIR.is_dir(),
    reason="This system has no folder of licence texts.",
)
def test_system_license_files_match_in_full_regardless_of_line_wrapping(make_table):
    cases = []
    for filename, license_id in SYSTEM_LICENSE_FILES.items():
        text = (SYSTEM_LICENSE_DIR / filename).read_text()
        single_line = " ".join(text.split())
        wrapped_texts = (
            textwrap.fill(
                single_line, width, break_long_words=False, break_on_hyphens=False
            )
            for width in (1, 37, 64)
        )
        cases += [
            (variant, license_id)
            for variant in (
                text,
                single_line.upper(),
                *(textwrap.indent(wrapped, "# ") for wrapped in wrapped_texts),
            )
        ]
        cases.append((text.replace(" and ", " or "), None))
    rows = (
        scan_licenses(make_table(enumerate(text for text, _ in cases)))
        .sort("doc_id")
        .collect()
    )
    mismatches = {
        row.doc_id: expected
        for row, (_, expected) in zip(rows, cases, strict=True)
        if row.whole_text_license != expected
    }
    assert not mismatches, mismatches
    assert all(
        row.licenses == [row.whole_text_license]
        for row in rows
        if row.whole_text_license
    )


def test_detects_notice_after_copyright_sentence(make_table):
    cases = {
        "Copyright 2020 Nobody. Released under the MIT License.": ("MIT",),
        "x = 1\n// © Nobody Inc., licensed under the GNU General Public License, version 2. \ny": (
            "GPL-2.0-only",
        ),
        "Copyright 2020 Nobody. Not released under the MIT License.": (),
    }
    assert collect_row_counts(
        scan_licenses(make_table(enumerate(cases))), "doc_id", "licenses"
    ) == Counter(enumerate(cases.values()))


def test_detects_licenses_in_long_text_and_none_in_edge_case_rows(
    make_table, no_documents
):
    licensed_row = (
        20,
        f"{LONG_TEXT}\n\n{MIT}\n\nmore\n// SPDX-License-Identifier: GPL-2.0-or-later\nend",
    )
    result_df = scan_licenses(make_table([*EDGE_CASE_ROWS, licensed_row]))
    expected = [
        *((doc_id, (), None) for doc_id, _ in set(EDGE_CASE_ROWS)),
        (20, ("GPL-2.0-or-later", "MIT"), None),
    ]
    assert collect_row_counts(
        result_df, "doc_id", "licenses", "whole_text_license"
    ) == Counter(expected)
    assert collect_row_counts(
        result_df.filter("doc_id IN (1, 2, 3)"), "canonical_sha256"
    ) == {(sha256().hexdigest(),): 3}
    assert scan_licenses(no_documents).count() == 0


def test_custom_license_directory_replaces_default_catalogue(
    spark, make_table, tmp_path
):
    (tmp_path / "Own-1.0.txt").write_text(
        "Copyright <year> <owner>\n\nShare it, whilst you can."
    )
    (tmp_path / "Blank.txt").write_text("...")
    documents_df = make_table([(1, "SHARE IT WHILE YOU CAN"), (2, MIT), (3, "")])
    result_df = scan_licenses(documents_df, read_license_texts(spark, str(tmp_path)))
    assert dict(result_df.select("doc_id", "whole_text_license").collect()) == {
        1: "Own-1.0",
        2: None,
        3: None,
    }


def test_query_detects_every_notice_on_its_own_line(spark, data_dir):
    notices = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
    }

    def normalise_line(line):
        return "".join(filter(str.isalnum, line.lower()))

    license_by_notice = {
        normalise_line(notice): license_id for notice, license_id in notices.items()
    }
    expected = Counter(
        (
            doc_id,
            tuple(
                sorted(
                    {
                        license_by_notice[line]
                        for line in map(normalise_line, text.split("\n"))
                        if line in license_by_notice
                    }
                )
            ),
        )
        for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text")
    )
    assert any(license_ids for _, license_ids in expected)
    assert (
        collect_row_counts(
            queries.document_licenses(spark, data_dir), "doc_id", "licenses"
        )
        == expected
    )


def test_detects_multi_paragraph_licenses_in_longer_texts(make_table):
    def make_header(license_id):
        return "# " + FULL_TEXTS[license_id][0].replace("\n", "\n# ").replace(
            ". ", ".\n#\n# "
        )

    cases = {
        f"#!/bin/sh\n# Copyright 2020 Nobody\n{make_header('MIT')}\necho done": "MIT",
        f"Notices\n\n{make_header('BSD-2-Clause')}\n{make_header('BSD-3-Clause')}\nThe end": "BSD-2-Clause BSD-3-Clause",
        f"{make_header('Apache-2.0')}\nimport os": "Apache-2.0",
        f"{make_header('MIT').replace('free of charge', 'for a charge')}\nimport os": "",
    }
    rows = scan_licenses(make_table([*enumerate(cases)] * 2)).sort("doc_id").collect()
    assert [" ".join(row.licenses) for row in rows] == list(cases.values())
    assert not any(row.whole_text_license for row in rows)
