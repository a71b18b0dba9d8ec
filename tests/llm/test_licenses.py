import textwrap

import pyarrow.parquet as pq

from tests.llm import corpus
from tests.llm.corpus import create_documents_df, text_of, to_sorted_tuples
from visitprep.llm import queries
from visitprep.llm.license_texts import known_licenses
from visitprep.llm.licenses import canonicalize_lines, scan_licenses

LONGEST_LICENSE_TEXTS = {
    spdx_id: text
    for spdx_id, _, text in sorted(known_licenses(), key=lambda entry: len(entry[2]))
}


def test_sample_documents_match_brute_force_search(spark, medium_dir):
    spdx_by_text = {
        b"".join(canonicalize_lines(text)): spdx_id
        for spdx_id, _, text in known_licenses()
    }
    expected = []
    for doc in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist():
        lines = canonicalize_lines(doc["text"])
        spans = (
            b"".join(lines[start:stop])
            for stop in range(len(lines) + 1)
            for start in range(stop)
        )
        expected.append(
            (
                doc["doc_id"],
                sorted({spdx_by_text[span] for span in spans if span in spdx_by_text}),
            )
        )
    assert to_sorted_tuples(
        queries.document_licenses(spark, medium_dir).select("doc_id", "licenses")
    ) == to_sorted_tuples(expected)
    assert sum(bool(spdx_ids) for _, spdx_ids in expected) > 10


def test_matching_ignores_formatting_spelling_and_copyright_lines_but_not_wording(
    spark,
):
    # The copyright holders are fictional.
    british_mit = (
        LONGEST_LICENSE_TEXTS["MIT"]
        .replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "”")
    )
    commented_mit = textwrap.indent(textwrap.fill(british_mit.upper(), 50), " * ")
    bulleted_bsd = (
        LONGEST_LICENSE_TEXTS["BSD-3-Clause"]
        .replace("1.", "*")
        .replace("2.", "(b)")
        .replace("HOLDER OR", "OWNER OR")
    )
    cases = [
        (
            f"/* Copyright (c) 2020 Some One\n{commented_mit}\n */",
            [(2, commented_mit.count("\n") + 2, "MIT", True)],
        ),
        (
            f"© 1999 Any Body\nAll rights reserved.\n\n{bulleted_bsd}",
            [(4, bulleted_bsd.count("\n") + 4, "BSD-3-Clause", True)],
        ),
        (
            f"{text_of(1, 250_000)}\n# SPDX-License-Identifier: Apache-2.0",
            [(2, 2, "Apache-2.0", False)],
        ),
        (
            LONGEST_LICENSE_TEXTS["MIT"].replace(
                "without restriction", "with restriction"
            ),
            [],
        ),
        ("This is not released under the MIT License.", []),
        ("Released under the MIT License, except for profit.", []),
        *((text, []) for text in corpus.EDGE_CASE_TEXTS),
    ]
    results = (
        scan_licenses(create_documents_df(spark, enumerate(text for text, _ in cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.matches)) for row in results] == [
        matches for _, matches in cases
    ]


def test_reports_strictest_usage_with_duplicate_rows_and_conflicting_columns(spark):
    dual_license_text = "Released under the MIT licence\nLicensed under CC BY-NC 4.0."
    docs = corpus.with_conflicting_columns(
        create_documents_df(
            spark,
            [
                (1, dual_license_text),
                (1, dual_license_text),
                (None, "All rights reserved"),
                (2, "x"),
            ],
        )
    )
    assert to_sorted_tuples(scan_licenses(docs).drop("matches")) == [
        (1, ["CC-BY-NC-4.0", "MIT"], "noncommercial"),
        (2, [], "unknown"),
        (None, ["LicenseRef-All-Rights-Reserved"], "reserved"),
    ]


def test_handles_custom_catalogues_and_empty_tables(strained_spark):
    docs = create_documents_df(strained_spark, [(1, "Do as\nyou like!")])
    custom_licenses = [
        ("A", "permissive", "Do as you like."),
        ("B", "copyleft", "do as you like"),
    ]
    assert to_sorted_tuples(
        scan_licenses(docs, known=custom_licenses).drop("matches")
    ) == [(1, ["A", "B"], "copyleft")]
    assert to_sorted_tuples(scan_licenses(docs, known=[])) == [(1, [], "unknown", [])]
    assert scan_licenses(docs.limit(0), known=custom_licenses).collect() == []
