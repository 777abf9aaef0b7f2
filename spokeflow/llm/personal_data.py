"""Personal data (PII) detection using built-in Spark functions, in a single pass with no shuffle.

A regex finds candidate spans, a checksum or range check validates them, and context words on either side adjust
their score. Patterns are possessive and only match from the start of a character run, which keeps runtime linear
and stack depth constant on texts of any length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    flatten,
    forall,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from spokeflow.llm.columns import evaluate_once, text_or_empty

_CONTEXT_CHARS = 40
_SUPPORT, _DOUBT = 0.35, 0.2
# Context words that suggest a number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)
_SUMS_PER_BLOCK = 128


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    A match of `pattern` that passes `confirm` gets the base `score`, which is boosted if a `context` word appears
    nearby. Texts that do not contain the literal `marker` are skipped.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: tuple[str, ...]
    marker: str = ""


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("double") <= 255)


def _is_phone_number(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


def _is_card_number(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and a valid Luhn checksum."""

    def compute_luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    checksum = _array_sum(
        transform(split(reverse(_extract_digits(match)), ""), compute_luhn_term)
    )
    return when(
        length(_extract_digits(match)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_iban(match: Column) -> Column:
    """Check IBAN length and checksum: 1 mod 97 with the first four characters moved to the end and letters as 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return length(rotated).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


# The first five recognizers score high enough to be reported in any context. The last two require a context word.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        0.9,
        ("contact", "correo", "courriel", "email", "mail", "mailto"),
        marker="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
        0.7,
        ("address", "client", "host", "ip", "ipv4", "server"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        _is_card_number,
        0.8,
        (
            "amex",
            "card",
            "carte",
            "credit",
            "debit",
            "kreditkarte",
            "mastercard",
            "tarjeta",
            "visa",
        ),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone_number,
        0.75,
        ("call", "fax", "mobile", "phone", "tel", "telefon", "teléfono", "téléphone"),
        marker="+",
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9])?)\b",
        _is_iban,
        0.9,
        ("account", "bank", "compte", "cuenta", "iban", "konto", "transfer"),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
        0.3,
        ("social security", "ssn", "taxpayer"),
        marker="-",
    ),
    Recognizer(
        "local_phone",
        r"[(0](?<![\w+.-].)(?<![0-9] .)[0-9]{1,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}(?!\w)",
        _is_phone_number,
        0.3,
        ("call", "fax", "mobile", "phone", "tel", "telefon", "teléfono", "téléphone"),
    ),
)


def with_personal_data(
    documents: DataFrame,
    *,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add `personal_data`, an array of (kind, start, end, score) spans. Offsets are in code points, end exclusive.

    Within a kind, matches are leftmost and non-overlapping, and substrings of an invalid match are not retried.
    Spans of different kinds may overlap. Spans are sorted by start, with ties broken by the order of `recognizers`.

    Texts are searched in full, and null or empty texts have no spans. Rows are processed independently, so
    duplicates are preserved and empty input produces empty output. An existing `personal_data` column is
    overwritten. All other columns pass through unchanged, including nulls.
    """
    kinds = lit([recognizer.kind for recognizer in recognizers])

    def find_spans(full_text: Column) -> Column:
        return concat(
            *(
                _find_validated_spans(full_text, recognizer, rank)
                for rank, recognizer in enumerate(recognizers)
            )
        )

    def label_span(span: Column) -> Column:
        return struct(
            kinds[span.rank].alias("kind"),
            *(span[name].alias(name) for name in ("start", "end", "score")),
        )

    confident_spans = F.filter(
        evaluate_once(text_or_empty(text), find_spans),
        lambda span: span.score >= min_score,
    )
    return documents.withColumn(
        "personal_data", transform(sort_array(confident_spans), label_span)
    )


def _find_validated_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Find and score spans. Spark does not expose match offsets, so they are derived from match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            match = matches[index]
            score = when(
                recognizer.confirm(match),
                _score_match(recognizer, gaps[index], gaps[index + 1]),
            )
            start = end - length(match)
            return struct(
                start.alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                score.alias("score"),
            )

        offset_deltas = transform(
            matches, lambda match, index: length(gaps[index]) + length(match)
        )
        return transform(evaluate_once(offset_deltas, _prefix_sums), build_span)

    def matches_to_spans(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            evaluate_once(
                split(text, recognizer.pattern),
                lambda gaps: locate_matches(matches, gaps),
            ),
        )

    spans = evaluate_once(
        regexp_extract_all(text, lit(recognizer.pattern), 0), matches_to_spans
    )
    return coalesce(when(text.contains(recognizer.marker), spans), array())


def _score_match(
    recognizer: Recognizer, text_before: Column, text_after: Column
) -> Column:
    context = concat_ws(
        " ",
        right(text_before, lit(_CONTEXT_CHARS)),
        left(text_after, lit(_CONTEXT_CHARS)),
    )

    def contains_any(words: Sequence[str]) -> Column:
        alternation = "|".join(rf"\Q{word}\E" for word in words)
        return (
            context.rlike(rf"(?iU)\b(?:{alternation})\b").cast("int")
            if words
            else lit(0)
        )

    score = (
        recognizer.score
        + _SUPPORT * contains_any(recognizer.context)
        - _DOUBT * contains_any(_NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(least(score, lit(1.0)), 6)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0), lambda acc, x: acc + x)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums block by block, because each append copies the whole array."""

    def accumulate(initial: Column, terms: Column) -> Column:
        return aggregate(
            terms, array(initial), lambda acc, x: concat(acc, array(_last(acc) + x))
        )

    def accumulate_blocks(blocks: Column) -> Column:
        block_offsets = F.slice(
            accumulate(lit(0), transform(blocks, _array_sum)), 1, size(blocks)
        )
        sums = zip_with(block_offsets, blocks, accumulate)
        return flatten(
            transform(sums, lambda block: F.slice(block, 2, _SUMS_PER_BLOCK))
        )

    block_starts = sequence(lit(1), size(values), lit(_SUMS_PER_BLOCK))
    return evaluate_once(
        transform(block_starts, lambda start: F.slice(values, start, _SUMS_PER_BLOCK)),
        accumulate_blocks,
    )


def _last(values: Column) -> Column:
    return element_at(values, -1)
