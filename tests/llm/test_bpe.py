import os
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.errors import ModelError
from riskloom.llm import queries
from riskloom.llm.bpe import (
    Encoder,
    decode_documents,
    encode_documents,
    load_vocabulary,
)
from riskloom.sources.tables import read_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import table, to_sorted_tuples


@pytest.fixture(scope="module")
def vocabulary():
    return queries.vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


EDGE_CASE_FRAGMENTS = [
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "aaa",
    "the",
    "123",
    "<|endoftext|>",
    "<|",
    "é",
    "😀",
    "...",
]


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map("".join)
)
def test_encoding_matches_tokenizers_library(vocabulary, library, text):
    assert (
        Encoder(vocabulary).encode(text).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_unicode_pre_tokenization_matches_tokenizers_library(vocabulary, library):
    encoder = Encoder(vocabulary)
    for block_start in [
        *range(0, 0xD800, 0x800),
        *range(0xE000, 0x40000, 0x800),
        0xE0000,
    ]:
        text = "".join(
            f"a{chr(code_point)}1{chr(code_point)}!"
            for code_point in range(block_start, block_start + 0x800)
        )
        expected = [
            text[start:end]
            for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert encoder.pieces_of(text) == expected


def test_edge_case_rows_round_trip_exactly(spark, vocabulary, library):
    texts = [*EDGE_CASE_TEXTS, "a<|endoftext|>b", "same", "same"]
    ids = [*range(len(EDGE_CASE_TEXTS) + 1), None, None]
    encoded_df = encode_documents(
        with_conflicting_columns(make_documents_df(spark, texts, ids), "token_ids"),
        vocabulary,
    )
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert [row.token_ids for row in encoded_df.collect()] == [
        library.encode(text or "").ids for text in texts
    ]
    assert to_sorted_tuples(
        decode_documents(encoded_df, vocabulary)
    ) == to_sorted_tuples(make_documents_df(spark, [t or "" for t in texts], ids))
    assert encode_documents(make_documents_df(spark, []), vocabulary).count() == 0


def test_decoding_invalid_token_ids_matches_tokenizers_library(
    spark, vocabulary, library
):
    id_lists = [
        None,
        [],
        [64, None, 99_999, -1, 65],
        library.encode("😀").ids[:1] + [64],
        list(range(256)),
    ]
    decoded_df = decode_documents(
        table(spark, list(enumerate(id_lists)), "doc_id int, token_ids array<int>"),
        vocabulary,
    )
    filtered_id_lists = [
        [token for token in ids or [] if token is not None and token >= 0]
        for ids in id_lists
    ]
    assert [text for _, text in to_sorted_tuples(decoded_df)] == library.decode_batch(
        filtered_id_lists, skip_special_tokens=False
    )


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ModelError):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_digests_query_matches_tokenizers_library(spark, data_dir, library):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode(text, add_special_tokens=False).ids
        return (
            doc_id,
            len(ids),
            *(
                sha256(part.encode()).hexdigest()
                for part in (",".join(map(str, ids)), text)
            ),
        )

    docs = to_sorted_tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")
    assert to_sorted_tuples(queries.token_digests(spark, data_dir)) == [
        build_expected_row(*doc) for doc in docs
    ]
