"""Convert email and forum threads to chat transcripts by linking quotes to their source messages.

Each line's quote level is its number of leading ``>`` markers. Every sentence and line is normalised
and hashed, so quotes still match after truncation, rewrapping or case changes. Hashes of quoted
passages are joined to hashes of the thread's unquoted text to find each message's parent.

Implemented entirely in Spark SQL. Messages are read and parsed once into a materialized table, from
which later steps read only the columns they need. Group sizes are bounded regardless of thread length.
"""

from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import bind, prefix_scan
from riskloom.llm.documents import text_or_empty
from riskloom.llm.graphs import depth_first_order
from riskloom.operators.joins import join_lookup
from riskloom.operators.ordering import group_size, row_number, with_ordered_columns
from riskloom.sources.scratch import materialize

# Match the prefix of a quoted line and the end of an attribution line such as "On Monday, Kim wrote:".
QUOTE_MARKS = r"^[ \t>]*> ?"
ATTRIBUTION = r"(?i)(wrote|writes|said|schrieb|a écrit|escribió) ?:\s*+$"
CODE_FENCE = "```"
# Match a sentence boundary (end punctuation before whitespace, or a blank line) and a run of blank lines.
# Both patterns check a single character first, which halves the search time.
SENTENCE_BREAK = r"[.!?\n](?:(?<!\n)\s|[ \t\r]*+\n)"
BLANK_LINES = r"(?=[\r\n])(?:\r?\n){3,}+"

MESSAGE_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"

_MESSAGE_KEY = ["tree", "message"]
_SENTENCE_END = "\x1e"


def link_replies(messages_df: DataFrame) -> DataFrame:
    """Build reply trees from messages (``conv_id``, ``turn``, ``role``, ``text``) and strip quoted text.

    Return one row per message, with those four columns plus:

    - ``message_no``: the 0-based index within the thread, ordered by ``turn``.
    - ``reply_to``: the parent's ``message_no``, or null for the root. The parent is the earlier message
      that originated most of the shallowest matched quote, falling back to the previous message.
    - ``quote_level``: the nesting level of the quote that identified the parent, or null if none did.
    - ``position`` and ``depth``: the 0-based index in a depth-first preorder traversal (oldest reply
      first) and the distance from the root.

    Exact duplicates are dropped. Null ``conv_id`` values form one thread, null turns sort last, ties
    are broken by message hash, and null text is treated as empty. Text without quotes and fenced code
    blocks are unchanged. Other columns are ignored, and empty input produces empty output.
    """
    parsed_df = materialize(_parse_messages(messages_df))
    keys_df = materialize(
        parsed_df.select(
            *_MESSAGE_KEY, F.isnull("turn").alias("undated"), "turn"
        ).distinct()
    )
    window_cols = {"node": row_number(), "tree_size": group_size()}
    numbered_df = materialize(
        with_ordered_columns(
            keys_df, ["undated", "turn", "message"], window_cols, ["tree"]
        ).drop("undated", "turn")
    )
    parent = F.coalesce("source", F.nullif(F.col("node") - 1, F.lit(0)))
    replies_df = materialize(
        numbered_df.join(
            _resolve_quote_sources(parsed_df, numbered_df), _MESSAGE_KEY, "left"
        ).select(*numbered_df.columns, "quote_level", parent.alias("parent"))
    )
    positions_df = replies_df.join(
        depth_first_order(replies_df.drop("message", "quote_level")), ["tree", "node"]
    )
    return (
        parsed_df.drop("written", "quoted")
        .dropDuplicates(_MESSAGE_KEY)
        .join(positions_df, _MESSAGE_KEY)
        .selectExpr(
            "conv_id",
            "position",
            "depth",
            "node - 1 AS message_no",
            "parent - 1 AS reply_to",
            "quote_level",
            "turn",
            "role",
            "text",
        )
    )


def format_chats(
    linked_df: DataFrame, template: str = MESSAGE_TEMPLATE, part_messages: int = 256
) -> DataFrame:
    """Format the output of ``link_replies`` as transcripts. ``template`` takes a role and a text.

    Return one row per ``conv_id`` and ``part``. Threads longer than ``part_messages`` are split into
    parts to bound row size without dropping messages. ``messages`` holds per-message metadata in
    ``transcript`` order. Null roles are rendered as ``UNKNOWN_ROLE``.
    """
    metadata = F.struct(
        "position", "depth", "message_no", "reply_to", "quote_level", "turn", "role"
    )
    formatted_text = F.format_string(
        template, F.coalesce("role", F.lit(UNKNOWN_ROLE)), "text"
    )
    entry = F.struct(metadata.alias("facts"), formatted_text.alias("written"))
    return (
        linked_df.groupBy(
            "conv_id", F.expr(f"position DIV {part_messages}").alias("part")
        )
        .agg(
            F.sort_array(F.collect_list(entry)).alias("entries"),
            F.count("quote_level").alias("links"),
        )
        .selectExpr(
            "conv_id",
            "part",
            "bigint(size(entries)) AS n_messages",
            "links AS n_quote_links",
            "entries.facts AS messages",
            "array_join(entries.written, '') AS transcript",
        )
    )


def _parse_messages(messages_df: DataFrame) -> DataFrame:
    """Parse each message into its key, unquoted ``text``, and ``written`` and ``quoted`` passage hashes."""
    message_hash = F.xxhash64(
        F.isnull("turn"), "turn", F.isnull("role"), "role", text_or_empty()
    )
    return (
        messages_df.select(
            "conv_id",
            "turn",
            "role",
            message_hash.alias("message"),
            _split_lines(text_or_empty()).alias("lines"),
        )
        .withColumn("tree", F.xxhash64("conv_id"))
        .withColumn("passages", _hash_passages(F.col("lines"), F.col("tree")))
        .select(
            *_MESSAGE_KEY,
            "conv_id",
            "turn",
            "role",
            _extract_unquoted_text(F.col("lines")).alias("text"),
            F.filter("passages", lambda passage: passage.level == 0).passage.alias(
                "written"
            ),
            F.filter("passages", lambda passage: passage.level > 0).alias("quoted"),
        )
    )


def _split_lines(text: Column) -> Column:
    """Split text into one (``level``, ``content``) struct per line, dropping attribution lines.

    Text without quote markers needs no parsing and is returned as a single element.
    """

    def parse_line(line: Column, in_code_block: Column) -> Column:
        return bind(
            F.when(in_code_block, "").otherwise(F.regexp_extract(line, QUOTE_MARKS, 0)),
            lambda prefix: F.struct(
                F.length(F.translate(prefix, " \t", "")).alias("level"),
                F.substr(line, F.length(prefix) + 1).alias("content"),
            ),
        )

    def parse_lines(raw_lines: Column) -> Column:
        is_fence = F.transform(
            raw_lines, lambda line: line.startswith(CODE_FENCE).cast("int")
        )
        fence_counts = F.when(text.contains(CODE_FENCE), prefix_scan(is_fence, add))
        return bind(
            fence_counts,
            lambda counts: F.transform(
                raw_lines, lambda line, i: parse_line(line, counts[i] % 2 == 1)
            ),
        )

    def drop_attributions(lines: Column) -> Column:
        def is_attribution(line: Column, i: Column) -> Column:
            next_is_blank = ~F.get(lines, i + 1).content.rlike(r"\S")
            next_level = F.greatest(
                F.get(lines, i + 1).level,
                F.when(next_is_blank, F.get(lines, i + 2).level),
            )
            return (F.coalesce(next_level, F.lit(0)) > line.level) & line.content.rlike(
                ATTRIBUTION
            )

        return F.filter(lines, lambda line, i: ~is_attribution(line, i))

    unsplit_text = F.array(F.struct(F.lit(0).alias("level"), text.alias("content")))
    parsed_lines = bind(bind(F.split(text, "\n"), parse_lines), drop_attributions)
    return F.when(text.contains(">"), parsed_lines).otherwise(unsplit_text)


def _extract_unquoted_text(lines: Column) -> Column:
    """Concatenate the unquoted lines, collapsing the blank lines left by removed quotes."""
    unquoted_text = F.array_join(
        F.filter(lines, lambda line: line.level == 0).content, "\n"
    )
    cleaned_text = F.btrim(
        F.regexp_replace(unquoted_text, BLANK_LINES, "\n\n"), F.lit("\r\n")
    )
    return F.when(F.array_max(lines.level) > 0, cleaned_text).otherwise(unquoted_text)


def _hash_passages(lines: Column, thread_hash: Column) -> Column:
    """Return the hash and length of each sentence and line per quote level, using only alphanumerics.

    The hash includes the thread, so phrases common across threads do not create hot keys.
    """

    def hash_level(level: Column) -> Column:
        def split_and_hash(normalised_text: Column) -> Column:
            sentences = F.split(F.replace(normalised_text, F.lit("\n")), _SENTENCE_END)
            whole_lines = F.split(
                F.replace(normalised_text, F.lit(_SENTENCE_END)), "\n"
            )
            return F.transform(
                F.array_remove(F.array_union(sentences, whole_lines), ""),
                lambda passage: F.struct(
                    level.alias("level"),
                    F.xxhash64(thread_hash, passage).alias("passage"),
                    F.length(passage).alias("size"),
                ),
            )

        # Blank out lines at other quote levels so they end a sentence, like a paragraph break.
        level_lines = F.transform(
            lines, lambda line: F.when(line.level == level, line.content).otherwise("")
        )
        return bind(_normalise_text(F.array_join(level_lines, "\n")), split_and_hash)

    return F.flatten(F.transform(F.array_distinct(lines.level), hash_level))


def _normalise_text(text: Column) -> Column:
    """Lowercase text, keep only letters, digits and newlines, and add a delimiter after each sentence."""
    delimited_text = F.regexp_replace(text, SENTENCE_BREAK, f"$0{_SENTENCE_END}")
    # Most removed characters are spaces, so strip those first without a regex.
    return F.lower(
        F.regexp_replace(
            F.replace(delimited_text, F.lit(" ")),
            rf"[^\p{{L}}\p{{N}}\n{_SENTENCE_END}]++",
            "",
        )
    )


def _resolve_quote_sources(parsed_df: DataFrame, numbered_df: DataFrame) -> DataFrame:
    """Return the ``source`` and ``quote_level`` of each message with a quote matching an earlier message.

    Each passage is attributed to the first message that wrote it, so common phrases cause no join fan-out.
    Duplicate rows scale all candidate sources' sizes equally, so the best match is unaffected.
    """
    nodes_df = numbered_df.select(*_MESSAGE_KEY, "node")
    unquoted_df = parsed_df.join(nodes_df, _MESSAGE_KEY).select(
        "node", F.explode("written").alias("passage")
    )
    sources_df = materialize(
        unquoted_df.groupBy("passage").agg(F.min("node").alias("source"))
    )
    return (
        join_lookup(
            parsed_df.select(*_MESSAGE_KEY, F.inline("quoted")),
            sources_df,
            ["passage"],
            "message",
        )
        .groupBy(*_MESSAGE_KEY, "level", "source")
        .agg(F.sum("size").alias("size"))
        .join(nodes_df, _MESSAGE_KEY)
        .filter("source < node")
        .groupBy(*_MESSAGE_KEY)
        .agg(F.max(F.struct(-F.col("level"), "size", "source", "level")).alias("best"))
        .selectExpr(*_MESSAGE_KEY, "best.source", "best.level AS quote_level")
    )
