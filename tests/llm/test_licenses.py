"""Tests for license detection. The notices are synthetic test data and grant no rights."""

import textwrap

import pytest

from riskloom.errors import InputError
from riskloom.llm.license_templates import TEMPLATES, LicenseTemplate
from riskloom.llm.licenses import TemplateMatcher, find_notices, scan_licenses
from riskloom.llm.queries import license_notices
from riskloom.sources.tables import read_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

MATCHERS = [TemplateMatcher(template) for template in TEMPLATES]
LICENSE_STATEMENTS = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}


def confirmed(text: str) -> list[str]:
    return [
        notice.license
        for notice in find_notices(text.encode(), MATCHERS)
        if notice.confirmed
    ]


def test_each_template_in_a_comment_matches_only_its_own_license():
    for template in TEMPLATES:
        comment = textwrap.indent(textwrap.fill(template.wording.upper(), 50), " * ")
        assert confirmed(f"{generate_text(1)}\n{comment}\n{generate_text(2)}") == [
            template.license
        ]


@pytest.mark.parametrize(
    "text, licenses",
    [
        ("Distributed under the terms of the MIT licence", ["MIT"]),
        ("Available under the GNU General Public License v3.0", ["GPL-3.0"]),
        ("Sold? No. Licensed under CC BY 4.0", ["CC-BY-4.0"]),
        ("Sold or not\nAll rights reserved", ["All-Rights-Reserved"]),
        ("\n".join(LICENSE_STATEMENTS), list(LICENSE_STATEMENTS.values())),
        ("All rights reserved. " * 3, ["All-Rights-Reserved"] * 3),
        ("Released under the MIT License. " * 3, ["MIT"] * 3),
        ("This is not licensed under the MIT License.", []),
        ("Licensed under the Apache License, Version 1.1", []),
        ("Licensed under CC BY-NC 3.0", []),
        (
            "You need a license to drive, and permission to park in the reserved domain.",
            [],
        ),
    ],
)
def test_confirms_licenses_based_on_wording(text, licenses):
    assert confirmed(text) == licenses


def test_altered_notice_reports_missing_and_added_words():
    altered = (
        TEMPLATES[1]
        .wording.replace("any person", "any noncommercial person")
        .replace("merge, ", "")
    )
    [notice] = find_notices(altered.encode(), MATCHERS)
    assert (notice.license, notice.missing, notice.added) == (
        "MIT",
        ["merge"],
        ["noncommercial"],
    )
    assert not notice.confirmed and notice.saved_bytes > 100


def test_handles_edge_case_rows_and_notices_at_end_of_long_texts(spark):
    long_text = (
        "😀 " + generate_text(3, 50_000) + " under the MIT License. All rights reserved"
    )
    texts = [*EDGE_CASE_TEXTS, long_text, *["Not under the MIT License"] * 2]
    ids = [*range(len(EDGE_CASE_TEXTS) + 1), None, None]
    scanned_df = scan_licenses(
        with_conflicting_columns(
            make_documents_df(spark, texts, ids), "notices", "terms"
        )
    )
    assert (
        "Exchange" not in get_physical_plan(scanned_df)
        and get_physical_plan(scanned_df).count("scan(") == 1
    )
    *unmatched_rows, matched_row, negated_row, duplicate_row = scanned_df.collect()
    assert [tuple(row)[1:] for row in unmatched_rows] == [([], None, False, [])] * len(
        EDGE_CASE_TEXTS
    )
    assert (matched_row.licenses, matched_row.terms) == (
        ["All-Rights-Reserved", "MIT"],
        "proprietary",
    )
    assert [long_text[n.start : n.end] for n in matched_row.notices] == [
        "under the MIT License",
        "All rights reserved",
    ]
    assert (
        negated_row == duplicate_row
        and negated_row.needs_review
        and not negated_row.licenses
    )
    assert scan_licenses(make_documents_df(spark, [])).count() == 0


def test_supports_custom_templates(spark):
    docs_df = make_documents_df(spark, ["Shared under the Garden Club License."])
    custom_template = LicenseTemplate(
        "Garden", "permissive", "under the Garden Club License"
    )
    assert scan_licenses(
        docs_df, [custom_template, custom_template._replace(license="Twin")]
    ).first().licenses == ["Garden"]
    with pytest.raises(InputError):
        scan_licenses(docs_df, [custom_template._replace(wording="Do as you like")])


def test_license_notices_query_returns_only_stated_licenses(spark, large_data_dir):
    docs = to_sorted_tuples(
        read_table(spark, large_data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            sorted(
                name
                for statement, name in LICENSE_STATEMENTS.items()
                if statement in text
            ),
        )
        for doc_id, text in docs
    ]
    assert (
        to_sorted_tuples(license_notices(spark, large_data_dir), "doc_id", "licenses")
        == expected
    )
