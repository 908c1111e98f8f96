"""Tests for reply linking and chat formatting. All messages are synthetic."""

import pytest

from riskloom.llm.chats import format_chats, link_replies
from riskloom.sources.scratch import materialize
from tests.llm.samples import (
    assert_no_python_udfs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table, to_sorted_tuples

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CODE_BLOCK_MESSAGE = "Try this:\n```\n>>> 1 + 1\n2\n```\n\n\n\nKim wrote:\n"
LONG_MESSAGE = "\n".join(generate_text(line, 8) + "." for line in range(3000))
THREADS = {
    1: [
        "Which glue holds on wet wood? It has to dry by Friday.",
        "On Monday, Ana wrote:\n> Which glue holds on wet wood?\n\nUse polyurethane.",
        "> it has to DRY\n> by friday\n\nEpoxy is faster.",
        "Bo wrote:\r\n\r\n> Ana wrote:\r\n> > Which glue holds on wet wood?\r\n"
        "> Use polyurethane.\r\n\r\nIt foams.\r\n",
        "Only a little.",
    ],
    2: [
        "First thought.",
        "Second thought.",
        "> Never posted here.\n>> First thought.\nLate answer.",
    ],
    3: ["> Yet to come.\nToo early.", "Yet to come.", "> From a book.\nNice line."],
    4: [
        "Short.",
        "A much longer remark.",
        "Noise.",
        "> Short.\nYes.\n> A much longer remark.\nNo.",
    ],
    5: [CODE_BLOCK_MESSAGE, "", None, ">"],
    6: [
        LONG_MESSAGE,
        "Unrelated.",
        "> " + LONG_MESSAGE.replace("\n", "\n> ") + "\nAgreed.",
    ],
}
EDGE_CASE_ROWS = [
    (None, None, "user", "> No thread.\nNo turn."),
    (None, 0, None, "No thread."),
    (None, 0, None, "No thread."),
    (None, 1, "user", "Tied."),
    (None, 1, "user", "Also tied."),
]


@pytest.fixture(scope="module")
def linked(spark):
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in THREADS.items()
        for turn, text in enumerate(texts)
    ]
    messages_df = with_conflicting_columns(
        table(spark, rows + EDGE_CASE_ROWS, MESSAGE_SCHEMA),
        "tree",
        "lines",
        "position",
        "node",
    )
    linked_df = link_replies(messages_df)
    assert_no_python_udfs(format_chats(linked_df))
    return materialize(linked_df)


def collect_thread(linked_df, conv_id, *columns):
    return [
        row[1:]
        for row in to_sorted_tuples(
            linked_df.filter(linked_df.conv_id.eqNullSafe(conv_id)),
            "position",
            *columns,
        )
    ]


def test_links_replies_to_quoted_messages_and_strips_quotes(linked):
    assert collect_thread(
        linked, 1, "turn", "reply_to", "depth", "quote_level", "text"
    ) == [
        (0, None, 0, None, THREADS[1][0]),
        (1, 0, 1, 1, "Use polyurethane."),
        (3, 1, 2, 1, "It foams."),
        (4, 3, 3, None, "Only a little."),
        (2, 0, 1, 1, "Epoxy is faster."),
    ]


def test_falls_back_to_nested_quote_when_direct_quote_is_unmatched(linked):
    assert collect_thread(linked, 2, "reply_to", "quote_level") == [
        (None, None),
        (0, None),
        (0, 2),
    ]


def test_quotes_of_later_or_external_text_are_not_linked(linked):
    assert collect_thread(linked, 3, "reply_to", "quote_level", "text") == [
        (None, None, "Too early."),
        (0, None, "Yet to come."),
        (1, None, "Nice line."),
    ]


def test_links_reply_to_most_quoted_message(linked):
    assert collect_thread(linked, 4, "turn", "reply_to", "text")[-1] == (
        3,
        1,
        "Yes.\nNo.",
    )


def test_handles_code_blocks_and_empty_null_or_long_texts(linked):
    assert collect_thread(linked, 5, "text") == [
        (CODE_BLOCK_MESSAGE,),
        ("",),
        ("",),
        ("",),
    ]
    assert collect_thread(linked, 6, "reply_to", "text") == [
        (None, LONG_MESSAGE),
        (0, "Unrelated."),
        (0, "Agreed."),
    ]


def test_handles_nulls_ties_and_duplicate_rows(linked):
    assert collect_thread(linked, None, "turn", "reply_to") == [
        (0, None),
        (1, 0),
        (1, 1),
        (None, 0),
    ]


def test_splits_long_transcripts_into_parts(linked):
    chats_df = format_chats(linked, "%s: %s\n", part_messages=3)
    assert to_sorted_tuples(
        chats_df.filter("conv_id = 1"),
        "part",
        "n_messages",
        "n_quote_links",
        "transcript",
    ) == [
        (0, 3, 2, f"user: {THREADS[1][0]}\nuser: Use polyurethane.\nuser: It foams.\n"),
        (1, 2, 1, "user: Only a little.\nuser: Epoxy is faster.\n"),
    ]
    assert (
        chats_df.filter("conv_id IS NULL AND part = 0")
        .first()
        .transcript.startswith("unknown: No thread.")
    )


def test_quotes_of_repeated_text_link_to_first_occurrence(spark, as_if_huge):
    rows = [
        (1, turn, "user", "Thanks." if turn < 30 else f"> Thanks.\nReply {turn}.")
        for turn in range(120)
    ]
    actual = collect_thread(
        link_replies(table(spark, rows, MESSAGE_SCHEMA)), 1, "turn", "reply_to"
    )
    assert actual == [
        (0, None),
        *((turn, turn - 1 if turn < 30 else 0) for turn in range(1, 120)),
    ]


def test_deduplicates_heavily_repeated_messages(spark, as_if_huge):
    rows = [(4, turn, "user", text) for turn, text in enumerate(THREADS[4])]
    actual = collect_thread(
        link_replies(
            table(spark, rows + rows[:1] * 50 + rows[3:] * 200, MESSAGE_SCHEMA)
        ),
        4,
        "turn",
        "reply_to",
    )
    assert actual == [(0, None), (1, 0), (2, 1), (3, 1)]


def test_empty_input_returns_no_chats(spark):
    assert format_chats(link_replies(table(spark, [], MESSAGE_SCHEMA))).count() == 0
