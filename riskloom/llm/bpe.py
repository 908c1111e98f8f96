"""Byte-level BPE encoding and decoding with a pretrained vocabulary in the ``tokenizer.json`` format.

Text is pre-tokenized into word-like pieces, and each piece starts as a doubly linked list of bytes.
Candidate merges are held in a priority queue ordered by rank. A merge only relinks its neighbours,
and stale entries are skipped when popped, so n bytes take O(n log n) time even for a single very
long word. Decoding concatenates the tokens' bytes.

Documents are processed per partition, without a shuffle. Each task keeps a bounded cache of pieces.
"""

import json
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.errors import ModelError
from riskloom.llm.documents import prepare_udf_text

# Pre-tokenization pattern used by byte-level BPE vocabularies.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits added since Unicode 16.0, which these vocabularies still pre-tokenize as symbols.
NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16ED3 16FF2-16FF6
    187F8-187FF 18CD6-18CDA 18D09-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DFFF 1E6C0-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-3FFFF"""
MAX_VOCABULARY_BYTES = 64 * 1024 * 1024

_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_LENGTH = 40
_TOMBSTONE = -1


class Vocabulary(NamedTuple):
    """BPE lookup tables: token ID to bytes, byte to token ID, merge rules and special tokens.

    ``ranks[left][right]`` is a pair's merge rank, and ``merged_ids[rank]`` is the resulting token ID.
    """

    tokens: list[bytes]
    byte_ids: list[int]
    ranks: list[dict[int, int]]
    merged_ids: list[int]
    special_ids: dict[str, int]


def load_vocabulary(path: str) -> Vocabulary:
    """Load a ``tokenizer.json`` file, raising ModelError if it is too large or not plain byte-level BPE."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ModelError(f"{path} is too large to copy to every executor")
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ModelError(f"{path} is not a plain byte-level BPE vocabulary")

    # The file stores printable bytes as themselves and maps the rest, in order, to U+0100 and up.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }

    token_to_id = model["vocab"]
    special_ids = {token["content"]: token["id"] for token in added_tokens}
    id_to_bytes = {
        i: bytes(map(char_to_byte.get, token))
        for token, i in token_to_id.items()
        if token not in special_ids
    }
    id_to_bytes |= {i: token.encode() for token, i in special_ids.items()}
    tokens = [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]

    # Allocate one extra entry so that indexing with _TOMBSTONE (-1) returns an empty dict.
    ranks = [{} for _ in range(len(tokens) + 1)]
    merged_ids = []
    for rank, merge in enumerate(model["merges"]):
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        ranks[token_to_id[left]][token_to_id[right]] = rank
        merged_ids.append(token_to_id[left + right])
    byte_ids = [
        token_to_id[char] for char in sorted(char_to_byte, key=char_to_byte.get)
    ]
    return Vocabulary(tokens, byte_ids, ranks, merged_ids, special_ids)


def merge_piece(piece: bytes, vocabulary: Vocabulary) -> list[int]:
    """Apply BPE merges to one piece, lowest rank first, breaking ties by leftmost position."""
    _, byte_ids, ranks, merged_ids, _ = vocabulary
    # The trailing sentinel never merges and makes the list circular, which avoids bounds checks.
    symbols = [*map(byte_ids.__getitem__, piece), _TOMBSTONE]
    size = len(symbols)
    prev_pos = list(range(-1, size - 1))
    next_pos = list(range(1, size + 1))
    # Pack heap entries as rank * size + pos, since integers compare much faster than tuples.
    heap = [
        rank * size + pos
        for pos in range(size - 2)
        if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
    ]
    heapify(heap)
    while heap:
        rank, pos = divmod(heappop(heap), size)
        right = next_pos[pos]
        if ranks[symbols[pos]].get(symbols[right]) != rank:
            continue
        merged_id = merged_ids[rank]
        symbols[pos], symbols[right] = merged_id, _TOMBSTONE
        left, right = prev_pos[pos], next_pos[right]
        next_pos[pos], prev_pos[right] = right, pos
        if (rank := ranks[symbols[left]].get(merged_id)) is not None:
            heappush(heap, rank * size + left)
        if (rank := ranks[merged_id].get(symbols[right])) is not None:
            heappush(heap, rank * size + pos)
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class Encoder(dict):
    """BPE encoder that caches the packed token IDs of short pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        newer_chars = regex.sub(
            r"\s*(\w+)", lambda match: chr(int(match[1], 16)), NEWER_UNICODE_RANGES
        )
        self.is_older = regex.compile(f"[^{newer_chars[0]}-\U0010ffff]*").fullmatch
        self.quick_split = regex.compile(PRETOKENIZE_PATTERN)
        self.exact_split = regex.compile(
            regex.sub(r"\\p\{.\}", rf"[\g<0>--[{newer_chars}]]", PRETOKENIZE_PATTERN),
            regex.V1,
        )
        longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
        self.cut_at_specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        ).split

    def __missing__(self, piece: str) -> bytes:
        packed_ids = array("i", merge_piece(piece.encode(), self.vocabulary)).tobytes()
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed_ids
        return packed_ids

    def pieces_of(self, text: str) -> list[str]:
        """Pre-tokenize text, using a fast path when it cannot contain newer Unicode characters."""
        return (
            self.quick_split
            if text.isascii() or self.is_older(text)
            else self.exact_split
        ).findall(text)

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token IDs, mapping special token strings directly to their IDs."""
        token_ids = array("i")
        for i, segment in enumerate(self.cut_at_specials(text)):
            if i % 2:
                token_ids.append(self.vocabulary.special_ids[segment])
            else:
                token_ids.frombytes(
                    b"".join(map(self.__getitem__, self.pieces_of(segment)))
                )
        return np.frombuffer(token_ids, np.int32)


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, decode_again: bool = False
) -> DataFrame:
    """Tokenize ``docs`` into (``doc_id``, ``token_ids``) rows, preserving row order.

    If ``decode_again`` is set, the same pass adds the round-tripped text as ``decoded``. No tokens are
    added or truncated. Null and empty texts produce no tokens, and invalid UTF-8 is read as U+FFFD. Null
    IDs, duplicate IDs and duplicate rows are preserved, other columns are ignored, and empty input
    produces empty output.
    """
    output_fields = StructType.fromDDL(
        "token_ids array<int>" + ", decoded string" * decode_again
    )
    schema = StructType([docs.schema["doc_id"], *output_fields])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        tokens = pa.array(vocabulary.tokens, pa.binary())
        for batch in batches:
            encoded = [
                encoder.encode(text.as_py().decode(errors="replace"))
                for text in batch["text"]
            ]
            token_ids = pa.array(encoded, pa.list_(pa.int32()))
            decoded = [_decode(token_ids, tokens)] if decode_again else []
            yield pa.record_batch([batch["doc_id"], token_ids, *decoded], schema.names)

    return docs.select(
        "doc_id", prepare_udf_text(docs.sparkSession).alias("text")
    ).mapInArrow(encode_batches, schema)


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode (``doc_id``, ``token_ids``) rows into (``doc_id``, ``text``) rows.

    Special tokens are included. Null and unknown token IDs are skipped, a null array decodes to an
    empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    tokens = pa.array(vocabulary.tokens, pa.binary())

    @F.arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return _decode(token_ids, tokens)

    valid_ids = F.filter(
        "token_ids", lambda token_id: token_id.between(0, len(vocabulary.tokens) - 1)
    )
    return encoded_df.select(
        "doc_id", decode(F.coalesce(valid_ids, F.array())).alias("text")
    )


def _decode(token_ids: pa.ListArray, tokens: pa.BinaryArray) -> pa.StringArray:
    byte_strings = pc.binary_join(
        pa.ListArray.from_arrays(token_ids.offsets, tokens.take(token_ids.values)), b""
    )
    return pa.array(
        [text.as_py().decode(errors="replace") for text in byte_strings], pa.string()
    )
