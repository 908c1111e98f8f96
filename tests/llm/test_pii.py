"""All addresses, numbers and credentials in these tests are synthetic."""

import random
import re
from hashlib import sha256

from riskloom.llm.pii import (
    BootstrapConfig,
    collect_mentions,
    find_personal_data,
    bootstrap_identifiers,
    mask_personal_data,
)
from riskloom.llm.queries import personal_data_spans
from riskloom.sources.tables import read_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import table, to_sorted_tuples


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_pii_values(spark, texts, **options) -> list[list[tuple[str, str]]]:
    spans_by_doc = dict(
        find_personal_data(make_documents_df(spark, texts), **options).collect()
    )
    return [
        [(span.kind, text[span.start : span.end]) for span in spans_by_doc[i]]
        for i, text in enumerate(texts)
    ]


# Seeds bootstrap the "ring me on" pattern; its three new matches bootstrap "pager", which finds a fourth number.
CHAINED_PHONE_TEXTS = [
    *(f"Please ring me on +44 20 7946 000{n}." for n in range(7)),
    *(f"Please ring me on 555-010{n}." for n in range(3)),
    *(f"Pager: 555-010{n}" for n in range(3)),
    *(f"Pager: +44 20 7946 000{n}" for n in range(2)),
    "Pager: 555-0199",
    "A slip said 555 0100, nothing else.",
    "Invoice 2024-0001 is due, version 2.0.",
]


def test_rule_spans_match_reference_on_random_and_edge_case_texts(spark):
    rng = random.Random(3)
    fragments = [
        *"0123456789.-+@ ()a_😀é\n",
        "255",
        "256",
        ".1.2.",
        "4111 1111 1111 1111",
        "x@y.z",
        "+1 555 010 9999",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(600)]
    texts += [
        "a@b.c_d@e.f",
        "000000001.2.3.4",
        "4111111111111111@x.org",
        "a@b.cd " * 700,
    ]
    result_df = find_personal_data(
        with_conflicting_columns(
            make_documents_df(spark, texts), "spans", "known", "kind"
        )
    )
    assert_no_python_udfs(result_df)
    for doc_id, spans in result_df.collect():
        assert [
            (span.kind, span.start, span.end) for span in spans if not span.learned
        ] == reference_spans(texts[doc_id])


def test_edge_case_texts_have_no_spans_and_long_repeats_do_not_overflow_or_hang(spark):
    long_texts = [
        fragment * 150_000 + " me@example.org"
        for fragment in ("a", "7", "7 ", "a.", "+", "a-7")
    ]
    assert detect_pii_values(spark, EDGE_CASE_TEXTS + long_texts) == [[]] * len(
        EDGE_CASE_TEXTS
    ) + [[("email", "me@example.org")]] * len(long_texts)


def test_bootstrapping_discovers_new_formats_iteratively(spark, as_if_huge):
    detected = detect_pii_values(spark, CHAINED_PHONE_TEXTS)
    assert detected[0] == [("phone", "+44 20 7946 0000")]
    assert detected[7] == [("phone", "555-0100")]
    assert detected[-3:] == [[("phone", "555-0199")], [("phone", "555 0100")], []]


def test_single_iteration_learns_only_seed_supported_patterns(spark):
    patterns_df = bootstrap_identifiers(
        collect_mentions(make_documents_df(spark, CHAINED_PHONE_TEXTS)),
        settings=BootstrapConfig(iterations=1),
    ).patterns
    assert to_sorted_tuples(patterns_df) == [
        (pattern, "phone", round(7 / 11, 9))
        for pattern in ("me on {number}", "on {number}")
    ]


def test_duplicates_and_low_precision_contexts_yield_no_patterns(spark):
    duplicate_texts = ["Dial +44 20 7946 0001"] * 50 + ["Dial 555-0142"]
    low_precision_texts = [f"See +44 20 7946 001{n}" for n in range(3)] + [
        f"See 1999-200{n}" for n in range(5)
    ]
    detected = detect_pii_values(spark, duplicate_texts + low_precision_texts)
    assert detected[50] == [] and detected[-5:] == [[]] * 5


def test_custom_seeds_bootstrap_new_pii_kind(spark):
    seeds_df = table(
        spark,
        [("patient", f"px-10000{n}") for n in range(4)] + [(None, None)],
        "kind string, value string",
    )
    texts = [f"Admitted as PX-10000{n} today" for n in range(5)]
    assert detect_pii_values(spark, texts, seeds=seeds_df)[-1] == [
        ("patient", "PX-100004")
    ]


def test_values_assigned_to_credential_keywords_are_detected_as_secrets(spark):
    cases = {
        'password = "abc123"': ["abc123"],
        "😀 PASSWD: swordfish, API key=x.": ["swordfish", "x"],
        "oauth2_token=abc": ["abc"],
        "secret = 'horse1234 battery staple!'": ["horse1234 battery staple!"],
        r'{"secret": {"password": "a\"b", "token": ""}}': [r"a\"b"],
        "token=pa$$w0rd! next": ["pa$$w0rd!"],
        "if token == other, a swordfish has no password:": [],
    }
    assert detect_pii_values(spark, list(cases)) == [
        [("secret", value) for value in values] for values in cases.values()
    ]


def test_custom_seeds_match_regardless_of_format(spark):
    seed_rows = [
        ("patient", "PX-123"),
        ("name", "Zoë"),
        ("name", "Ann O'Nym"),
        ("name", ""),
    ]
    cases = {
        "😀 PX-123, or px123": [("patient", "PX-123"), ("patient", "px123")],
        "ZOË met Ann O'Nym": [("name", "ZOË"), ("name", "Ann O'Nym")],
        "PX-1234, PX-12, Zoës and Ann": [],
        "": [],
    }
    seeds_df = table(spark, seed_rows, "kind string, value string")
    assert detect_pii_values(spark, list(cases), seeds=seeds_df) == list(cases.values())


def test_masking_preserves_rows_schema_and_non_pii_text(spark):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    cases = {
        f"{bom}😀 a@b.cd{bom}, 10.0.0.1!": f"{bom}😀 [EMAIL]{bom}, [IP]!",
        "4111111111111111@x.org": "[EMAIL]",
        'token = "0f1e2d3c4b5a" and AKIA'
        + "MADEUPFORATESTXY": 'token = "[SECRET]" and [SECRET]',
        "a@b.cd " * 20_000: "[EMAIL] " * 20_000,
    }
    texts = [*cases, *EDGE_CASE_TEXTS, "a@b.cd", "a@b.cd", "plain"]
    ids = [*range(len(cases) + len(EDGE_CASE_TEXTS)), None, None, 0]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, ids), "known", "spans"
    )
    masked_df = mask_personal_data(docs_df)
    assert masked_df.dtypes == docs_df.dtypes
    expected_df = make_documents_df(
        spark, [*cases.values(), *EDGE_CASE_TEXTS, "[EMAIL]", "[EMAIL]", "plain"], ids
    )
    assert to_sorted_tuples(masked_df, "doc_id", "text") == to_sorted_tuples(
        expected_df
    )


def test_empty_input_returns_no_rows(spark):
    assert mask_personal_data(make_documents_df(spark, [])).count() == 0


def test_personal_data_spans_matches_reference_digests_and_counts(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    rows = personal_data_spans(spark, data_dir).collect()
    assert len(rows) == len(texts) and sum(row.n_learned for row in rows) > 0
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            [s[0] for s in spans].count(k) for k in REFERENCE_RULES
        ]
