"""PII detection using only built-in Spark functions, with no shuffle.

For each PII kind, a regex finds candidate spans, a validator checks them, and nearby context words
raise or lower their score. The patterns use possessive quantifiers and match only from the start
of a character run, so they take linear time and cannot overflow the stack on long texts.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    concat,
    concat_ws,
    conv,
    exists,
    forall,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    split,
    struct,
    transform,
    when,
)

from coursewatch.llm.documents import text, texts
from coursewatch.llm.spans import SPANS_TYPE, evaluate_once, redact, prefix_scan

CONTEXT_CHARACTERS = 40
CONTEXT_BOOST_POINTS = 35
CONTEXT_PENALTY_POINTS = 20


@dataclass(frozen=True)
class Recogniser:
    """Detection rules for one kind of PII.

    Attributes:
        pattern: Regex whose leftmost, non-overlapping matches are the candidate spans.
        validator: Checks a candidate. Invalid ones are dropped without retrying their substrings.
        points: Base score of a valid span, out of 100, before context adjustments.
        supporting: Regex of context words that add ``CONTEXT_BOOST_POINTS`` when nearby.
        doubting: Regex of context words that subtract ``CONTEXT_PENALTY_POINTS`` when nearby.
    """

    kind: str
    pattern: str
    validator: Callable[[Column], Column]
    points: int
    supporting: str
    doubting: str = "example|sample|dummy|test"


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    """Sum ``term_fn(digit, position)`` over the digits, with position 0 at the right."""
    terms = transform(
        split(reverse(digits), ""), lambda d, i: term_fn(d.cast("int"), i)
    )
    return aggregate(terms, lit(0), lambda acc, x: acc + x)


def is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, position: Column) -> Column:
        return when((position % 2 == 0) | (digit == 9), digit).otherwise(digit * 2 % 9)

    digits = extract_digits(value)
    return length(digits).between(13, 19) & (_digit_sum(digits, luhn_term) % 10 == 0)


def is_iban(value: Column) -> Column:
    """Validate an IBAN with the ISO 13616 mod-97 check, which maps letters to 10 through 35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        char_value = conv(character, 36, 10).cast("int")
        return (remainder * when(char_value < 10, 10).otherwise(100) + char_value) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
    return length(rotated).between(15, 34) & (remainder == 1)


def is_routing_number(value: Column) -> Column:
    """Validate the checksum of a nine-digit US bank routing number."""
    weights = lit([1, 7, 3])
    return (
        _digit_sum(value, lambda digit, position: digit * weights[position % 3]) % 10
        == 0
    )


def is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_valid_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


def _has_phone_length(value: Column) -> Column:
    return length(extract_digits(value)).between(9, 15)


_PHONE_CONTEXT_WORDS = (
    "phone|tel|telephone|telefon|téléphone|teléfono|call|mobile|cell|fax"
)

# These score at least 50 in any context, so they always meet the default threshold.
BASE_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        80,
        "e-?mail|contact|mailto|courriel|correo",
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        is_ip_address,
        70,
        "ip|host|server|client|address|login",
        "version|release|build|section",
    ),
    Recogniser(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        is_card_number,
        75,
        "card|visa|mastercard|amex|credit|debit|kreditkarte|carte|tarjeta",
        "isbn|imei|order|tracking|serial",
    ),
    Recogniser(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _has_phone_length, 70, _PHONE_CONTEXT_WORDS
    ),
)

# The last three are prone to false positives, so they are reported only near a supporting word.
RECOGNISERS = (
    *BASE_RECOGNISERS,
    Recogniser(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        is_iban,
        85,
        "iban|account|bank|konto|compte|cuenta",
    ),
    Recogniser(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_valid_ssn,
        30,
        "ssn|social security",
    ),
    Recogniser(
        "routing", r"(?<![\w-])[0-9]{9}(?![\w-])", is_routing_number, 30, "routing|aba"
    ),
    Recogniser(
        "local_phone",
        r"(?<![\w+(-])(?<![0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        _has_phone_length,
        30,
        _PHONE_CONTEXT_WORDS,
    ),
)


def detect_pii_spans(text_col: Column, min_score: float = 0.5) -> Column:
    """Return the PII spans in a non-null text that score at least ``min_score``.

    Spans are ordered by kind, as listed in ``RECOGNISERS``, then by start offset.
    """
    all_spans = concat(*(_spans(text_col, recogniser) for recogniser in RECOGNISERS))
    filtered_spans = F.filter(all_spans, lambda span: span.score >= min_score)
    # Every pattern requires a digit or "@", and one prefilter scan is cheaper than all eight patterns.
    return (
        when(text_col.rlike("[0-9@]"), filtered_spans)
        .otherwise(array())
        .cast(SPANS_TYPE)
    )


def find_pii(docs_df: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, including duplicate rows and null ids.

    A null or empty text has no spans. Spans of different kinds may overlap.
    """
    return texts(docs_df).select(
        "doc_id", detect_pii_spans(col("text"), min_score).alias("spans")
    )


def redact_pii(docs_df: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Replace each PII span in the documents with a placeholder such as ``[EMAIL]``."""
    return redact(docs_df, detect_pii_spans(text(), min_score))


def get_base_pii_kinds() -> Sequence[str]:
    return [recogniser.kind for recogniser in BASE_RECOGNISERS]


def _spans(text_col: Column, recogniser: Recogniser) -> Column:
    """Return the validated, scored spans for one recogniser.

    Spark does not expose match offsets, so they are computed as a prefix sum of the lengths of the
    matches and the gaps between them.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(match: Column, i: Column, end_offsets: Column) -> Column:
            return struct(
                lit(recogniser.kind).alias("kind"),
                (end_offsets[i] - length(match)).alias("start"),
                end_offsets[i].alias("end"),
                _score(recogniser, gaps[i], gaps[i + 1]).alias("score"),
            )

        def build_valid_spans(end_offsets: Column) -> Column:
            return transform(
                matches,
                lambda match, i: when(
                    recogniser.validator(match), build_span(match, i, end_offsets)
                ),
            )

        segment_lengths = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return array_compact(
            evaluate_once(prefix_scan(segment_lengths, operator.add), build_valid_spans)
        )

    def locate_if_any_valid(matches: Column) -> Column:
        spans = evaluate_once(
            split(text_col, recogniser.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return when(exists(matches, recogniser.validator), spans).otherwise(array())

    return evaluate_once(
        regexp_extract_all(text_col, lit(recogniser.pattern), 0), locate_if_any_valid
    )


def _score(recogniser: Recogniser, text_before: Column, text_after: Column) -> Column:
    context_length = lit(CONTEXT_CHARACTERS)
    context = concat_ws(
        " ", right(text_before, context_length), left(text_after, context_length)
    )

    def has_context_word(words_pattern: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{words_pattern})\b").cast("int")

    boost = CONTEXT_BOOST_POINTS * has_context_word(recogniser.supporting)
    penalty = CONTEXT_PENALTY_POINTS * has_context_word(recogniser.doubting)
    return least(recogniser.points + boost - penalty, lit(100)) / 100
