"""Per-document PII detection: rules for well-formed identifiers, and extraction of candidate mentions.

The regexes use possessive quantifiers and only start at the beginning of a run of their characters. They
match what their backtracking equivalents would, but in linear time and without recursion, for any run length.
"""

from collections.abc import Callable, Sequence
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    from_code_points,
    bind,
    to_code_points,
    slice_code_points,
    prefix_scan,
)


class PiiRule(NamedTuple):
    """Detection rule for one kind of identifier: a regex, and a validator that each match must pass."""

    kind: str
    pattern: str
    passes: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]++", "")


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        return F.when(
            position % 2 == 1, F.translate(digit, "0123456789", "0246813579")
        ).otherwise(digit)

    def passes_luhn_check(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        checksum = F.aggregate(
            terms, F.lit(0), lambda acc, term: acc + term.cast("int")
        )
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return bind(_extract_digits(value), passes_luhn_check)


RULES = (
    PiiRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    PiiRule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets),
    PiiRule("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    PiiRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
)

# Credentials: the published prefixes of access keys, and the keywords that precede a secret value.
SECRET = "secret"
ACCESS_KEY = r"AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}"
SECRET_PREFIX = (
    r"""(?i:password|passwd|secret|token|api(?:\s++|[_-])?key)["']?\s*+[=:]\s*+["']?+"""
)
# A quoted value extends to its closing quote. An unquoted value ends at whitespace, excludes trailing
# punctuation, and cannot be the rest of an operator such as "==" or the next secret prefix.
_QUOTED_VALUE = "|".join(
    rf"(?<={quote})(?:[^{quote}\\\n]++|\\.)++(?={quote})" for quote in "\"'"
)
_BARE_VALUE = rf"""(?!["']|[=>]++\s|[^\s=:]*{SECRET_PREFIX})\S*[^\s"',;.)\]}}]"""
PREFIXED_SECRET = f"{SECRET_PREFIX}(?:{_QUOTED_VALUE}|{_BARE_VALUE})"

# A candidate identifier, based on format alone: an access key, grouped digits, or a token with a digit or an "@".
CANDIDATE = (
    r"(?<![\p{L}\p{N}._%+/-])(?:"
    + ACCESS_KEY
    + r"|[+(]?[0-9]{1,6}+(?:[ ().-]{1,2}[0-9]{1,8}+(?![0-9]))++(?![\p{L}@])"
    + r"|(?=[\p{L}._%+/-]*+[0-9@])\+?[\p{L}\p{N}]++(?:[._%+@/-][\p{L}\p{N}]++)*+)"
)
MIN_CANDIDATE_CHARS = 7
CONTEXT_CHARS = 48

_WORD, _BETWEEN_WORDS = r"\p{L}++", r"\P{L}*+"
# Any value is a sequence of these tokens, separated only by whitespace, parentheses and hyphens.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]++|[^\s()-]"


def find_rule_spans(text: Column) -> Column:
    """Return (``start``, ``end``, ``kind``) for each rule's leftmost non-overlapping matches that pass validation."""

    def apply_rule(rule: PiiRule) -> Column:
        valid_matches = F.filter(
            _find_matches(text, rule.pattern), lambda match: rule.passes(match.value)
        )
        return F.transform(
            valid_matches,
            lambda match: F.struct(
                match.start.alias("start"),
                match.end.alias("end"),
                F.lit(rule.kind).alias("kind"),
            ),
        )

    return F.when(text.rlike("[0-9@]"), F.concat(*map(apply_rule, RULES))).otherwise(
        F.array()
    )


def extract_mentions(text: Column) -> Column:
    """Return a ``mention`` for each candidate identifier and each value that follows a secret prefix."""
    candidates = F.filter(
        _find_matches(text, CANDIDATE),
        lambda match: match.end - match.start >= MIN_CANDIDATE_CHARS,
    )
    format_matches = F.when(text.rlike("[0-9@_]") | text.contains("AKIA"), candidates)
    secret_matches = F.when(
        text.contains("=") | text.contains(":"),
        F.transform(_find_matches(text, PREFIXED_SECRET), _strip_secret_prefix),
    )
    return F.array_distinct(
        F.transform(
            F.flatten(F.array_compact(F.array(format_matches, secret_matches))), mention
        )
    )


def mention(match: Column) -> Column:
    """Build the mention struct for a candidate identifier.

    It holds the ``start`` and ``end`` offsets, the identifier hash (``instance``), the lexical ``patterns``
    it appears in, such as ``me at {number}``, and a ``seed_kind`` if it passes a rule.
    """
    before, after = (
        F.regexp_replace(F.lower(context), r"\s++", " ")
        for context in _extract_context(match)
    )
    return F.struct(
        match.start.alias("start"),
        match.end.alias("end"),
        hash_identifier(match.value).alias("instance"),
        bind(
            before,
            lambda left: _build_context_patterns(
                left, _value_shape(match.value), after
            ),
        ).alias("patterns"),
        _infer_seed_kind(match.value, before).alias("seed_kind"),
    )


def count_tokens(value: Column) -> Column:
    """Count the tokens (words, numbers and symbols) in the value."""
    return F.regexp_count(value, F.lit(_TOKEN_PATTERN))


def extract_ngrams(text: Column, ngram_sizes: Sequence[int]) -> Column:
    """Return a match for every token n-gram of the given sizes, in any format, for looking up known values."""

    def build_ngrams(tokens: Column, code_points: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return from_code_points(slice_code_points(code_points, start, end - start))

        def build_match(start: Column, end: Column) -> Column:
            return F.struct(
                slice_text(start, end).alias("value"),
                start.alias("start"),
                end.alias("end"),
                slice_text(F.greatest(start - CONTEXT_CHARS, F.lit(0)), start).alias(
                    "before"
                ),
                slice_text(end, end + CONTEXT_CHARS).alias("after"),
            )

        def build_ngrams_at(token: Column, i: Column) -> Column:
            valid_sizes = F.filter(
                F.lit(list(ngram_sizes)), lambda n: i + n <= F.size(tokens)
            )
            return F.transform(
                valid_sizes, lambda n: build_match(token.start, tokens[i + n - 1].end)
            )

        return F.flatten(F.transform(tokens, build_ngrams_at))

    return bind(
        _find_matches(text, _TOKEN_PATTERN),
        lambda tokens: bind(
            to_code_points(text), lambda code_points: build_ngrams(tokens, code_points)
        ),
    )


def trim_context(match: Column) -> Column:
    """Truncate a match's context at the nearest candidate on each side, consistent with candidate contexts."""
    before, after = (F.split(context, CANDIDATE) for context in _extract_context(match))
    return match.withField("before", F.element_at(before, -1)).withField(
        "after", after[0]
    )


def hash_identifier(value: Column) -> Column:
    """Hash an identifier, ignoring case, spaces, parentheses and hyphens."""
    return F.unhex(F.md5(F.translate(F.lower(value), " ()-", "")))


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value``, ``start`` and ``end`` character offsets, and the unmatched text on each side."""

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return bind(
            prefix_scan(segment_lengths, add),
            lambda ends: F.transform(
                values,
                lambda value, i: F.struct(
                    value.alias("value"),
                    (ends[i + 1] - F.length(value)).alias("start"),
                    ends[i + 1].alias("end"),
                    gaps[i].alias("before"),
                    gaps[i + 1].alias("after"),
                ),
            ),
        )

    def attach_context(values: Column) -> Column:
        return bind(
            F.when(F.size(values) > 0, F.split(text, pattern)),
            lambda gaps: build_matches(values, gaps),
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), attach_context)


def _strip_secret_prefix(with_cue: Column) -> Column:
    """Move the prefix of a ``PREFIXED_SECRET`` match from its value to its left context."""

    def strip_prefix(match: Column) -> Column:
        prefix = F.regexp_extract(match.value, SECRET_PREFIX, 0)
        return F.struct(
            F.substr(match.value, F.length(prefix) + 1).alias("value"),
            (match.start + F.length(prefix)).alias("start"),
            match.end.alias("end"),
            F.concat(match.before, F.regexp_replace(prefix, r"\s++", " ")).alias(
                "before"
            ),
            match.after.alias("after"),
        )

    return bind(trim_context(with_cue), strip_prefix)


def _extract_context(match: Column) -> tuple[Column, Column]:
    return F.right(match.before, F.lit(CONTEXT_CHARS)), F.left(
        match.after, F.lit(CONTEXT_CHARS)
    )


def _value_shape(value: Column) -> Column:
    """Return a placeholder for the value's shape, kept coarse so that patterns generalise beyond seed formats."""
    return (
        F.when(value.contains("@"), "{address}")
        .when(value.rlike(r"\p{L}"), "{code}")
        .otherwise("{number}")
    )


def _build_context_patterns(
    before: Column, placeholder: Column, after: Column
) -> Column:
    """Build patterns pairing the placeholder with the previous word, the previous two words, and the next two."""
    one_before, two_before = (
        F.regexp_substr(
            before, F.lit(rf"(?<!\p{{L}})(?:{_WORD}{_BETWEEN_WORDS}){{{count}}}$")
        )
        for count in (1, 2)
    )
    two_after = F.regexp_substr(after, F.lit(f"^(?:{_BETWEEN_WORDS}{_WORD}){{2}}"))
    return F.array_compact(
        F.array(
            F.concat(one_before, placeholder),
            F.concat(two_before, placeholder),
            F.concat(placeholder, two_after),
        )
    )


def _infer_seed_kind(value: Column, before: Column) -> Column:
    rule_kinds = [
        F.when(value.rlike(f"^{rule.pattern}$") & rule.passes(value), rule.kind)
        for rule in RULES
    ]
    return F.coalesce(
        *rule_kinds,
        F.when(
            value.rlike(f"^(?:{ACCESS_KEY})$") | before.rlike(f"{SECRET_PREFIX}$"),
            SECRET,
        ),
    )
