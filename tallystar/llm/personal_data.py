"""PII detection and masking using only built-in Spark SQL functions, with no shuffle.

A regular expression finds candidate spans, a checksum or format check validates them, and nearby context keywords
raise or lower each span's score.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.numeric import ColumnOrName, column
from tallystar.llm.words import sanitize_text

MIN_SCORE = 50
_CONTEXT_SCORE_BOOST = 20
_CONTEXT_CHARACTERS = 32
_PREFIX_SUM_CHUNK_SIZE = 128

# Supported countries from the IBAN registry, keyed by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "AD CZ ES PK RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    29: "BR EG UA",
    31: "MT",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type.

    A match of `pattern` that passes the `confirm` validator gets a base score of `points` out of 100. A nearby keyword
    from `cues` adds 20, and one from `counter_cues` subtracts 20. Every match must contain a character from the regex
    character class `marks`, which serves as a prefilter to skip most texts.
    """

    kind: str
    pattern: str
    points: int
    confirm: Callable[[Column], Column] | None = None
    cues: Sequence[str] = ()
    counter_cues: Sequence[str] = ()
    marks: str = "0-9"


def passes_luhn(match: Column) -> Column:
    """Return whether the match contains 12 to 19 digits with a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    reversed_digits = F.split(F.reverse(_extract_digits(match)), "")
    return F.when(
        _has_digit_count(match, 12, 19),
        _total(F.transform(reversed_digits, weight_digit)) % 10 == 0,
    ).otherwise(False)


def passes_mod97(match: Column) -> Column:
    """Return whether an uppercase alphanumeric match passes the ISO 7064 mod-97 check.

    The first four characters are moved to the end, and the resulting number must equal 1 modulo 97.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _has_digit_count(match: Column, min_digits: int, max_digits: int) -> Column:
    return F.length(_extract_digits(match)).between(min_digits, max_digits)


def _iban_pattern() -> str:
    alternatives = (
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    )
    return rf"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{'|'.join(alternatives)})(?![A-Za-z0-9])"


_CARD_CONTEXT_WORDS = (
    "card",
    "visa",
    "mastercard",
    "amex",
    "cvv",
    "expires",
    "kreditkarte",
    "carte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_NUMBER_NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "tracking",
    "isbn",
    "sku",
)

# PII types distinctive enough to reach the default minimum score in any context. The possessive quantifiers and
# lookbehinds do not change the matches; they keep matching linear-time and avoid stack overflows on long runs of
# letters or digits.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        80,
        cues=("email", "e-mail", "mail", "contact", "kontakt", "courriel", "correo"),
        marks="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        70,
        _is_ipv4_address,
        cues=("ip", "address", "host", "server", "login"),
        counter_cues=("version", "release", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        80,
        passes_luhn,
        _CARD_CONTEXT_WORDS,
        _NUMBER_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        70,
        lambda match: _has_digit_count(match, 9, 15),
        _PHONE_CONTEXT_WORDS,
    ),
)

_SIXTEEN_DIGIT_CARD_PATTERN = r"[3-6][0-9]{3}(?:[ -]?[0-9]{4}){3}(?![0-9])"

RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        _iban_pattern(),
        80,
        passes_mod97,
        cues=("iban", "account", "konto", "compte", "cuenta"),
    ),
    # Catch card numbers adjacent to other digits, such as an expiry date, where the combined match fails validation.
    Recognizer(
        "adjoined_card",
        rf"(?=[3-6])(?:(?<=[0-9][ -]){_SIXTEEN_DIGIT_CARD_PATTERN}|(?<![0-9]){_SIXTEEN_DIGIT_CARD_PATTERN}(?=[ -][0-9]))",
        50,
        passes_luhn,
        _CARD_CONTEXT_WORDS,
        _NUMBER_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w+.-])(?<![0-9] )"
        r"(?:\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|0[0-9](?:[ ./-]?[0-9]){7,11}+)(?![0-9])",
        35,
        cues=_PHONE_CONTEXT_WORDS,
        counter_cues=_NUMBER_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        40,
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000$"),
        cues=("ssn", "social security"),
        counter_cues=_NUMBER_NEGATIVE_CONTEXT_WORDS,
    ),
)


def detect_pii_spans(
    text: ColumnOrName,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> Column:
    """Return the PII spans in the full text that score at least `min_score`, as an array of (kind, start, end, score).

    Offsets are zero-based code point positions, with an exclusive end. Matches of the same kind are leftmost and
    non-overlapping, and substrings of a match that fails validation are not retried. Spans of different kinds may
    overlap. Spans are sorted by start, then by recognizer order. Null or empty text yields an empty array.
    """

    def find_spans(sanitized_text: Column) -> Column:
        candidates = F.concat(
            *[
                _score_matches(sanitized_text, recognizer, rank)
                for rank, recognizer in enumerate(recognizers)
            ]
        )
        sorted_spans = F.sort_array(
            F.filter(candidates, lambda span: span["score"] >= min_score)
        )
        fields = ("kind", "start", "end", "score")
        spans = F.transform(
            sorted_spans,
            lambda span: F.struct(*[span[name].alias(name) for name in fields]),
        )
        prefilter_chars = "".join(
            sorted({recognizer.marks for recognizer in recognizers})
        )
        return F.when(sanitized_text.rlike(f"[{prefilter_chars}]"), spans).otherwise(
            F.array()
        )

    return _bind_once(sanitize_text(text), find_spans)


def mask_spans(text: ColumnOrName, spans: Column) -> Column:
    """Replace each span with a placeholder such as ``<EMAIL>``. Overlapping spans merge and use the first's kind."""

    def apply_mask(bound_spans: Column) -> Column:
        # Seeking to an offset in UTF-32 bytes takes constant time, whereas slicing a string rescans it from the start.
        ends = F.sort_array(F.array_prepend(bound_spans["end"], 0))
        state = F.struct(
            F.encode(sanitize_text(text), "UTF-32").alias("points"), ends.alias("ends")
        )
        return F.when(
            F.size(bound_spans) > 0,
            _bind_once(
                state, lambda bound_state: _replace_spans(bound_spans, bound_state)
            ),
        ).otherwise(column(text))

    return _bind_once(spans, apply_mask)


def find_pii(docs: DataFrame, *, text_column: str = "text", **options) -> DataFrame:
    """Add a ``spans`` column with the result of `detect_pii_spans`, replacing any existing column of that name.

    Rows are processed independently, so duplicates are preserved and empty input yields an empty result.
    """
    return docs.withColumn("spans", detect_pii_spans(text_column, **options))


def mask_pii(docs: DataFrame, *, text_column: str = "text", **options) -> DataFrame:
    """Mask PII in the text column of every row. Null text, text without PII and all other columns are unchanged."""
    return docs.withColumn(
        text_column, mask_spans(text_column, detect_pii_spans(text_column, **options))
    )


def _score_matches(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return all matches of one recognizer as scored spans. Matches that fail validation get a null score.

    Spark does not expose match offsets, so they are computed as prefix sums of the match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            match = F.get(matches, index)
            context_size = F.lit(_CONTEXT_CHARACTERS)
            context = F.concat_ws(
                " ",
                F.right(F.get(gaps, index), context_size),
                F.left(F.get(gaps, index + 1), context_size),
            )
            boost_sign = _contains_keyword(
                context, recognizer.cues
            ) - _contains_keyword(context, recognizer.counter_cues)
            is_valid = recognizer.confirm(match) if recognizer.confirm else F.lit(True)
            return F.struct(
                (end - F.length(match)).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                F.when(
                    is_valid, recognizer.points + _CONTEXT_SCORE_BOOST * boost_sign
                ).alias("score"),
            )

        offset_deltas = F.transform(
            matches, lambda match, index: F.length(F.get(gaps, index)) + F.length(match)
        )
        return F.transform(_prefix_sums(offset_deltas), build_span)

    def build_spans_or_empty(matches: Column) -> Column:
        spans = _bind_once(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return _bind_once(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_or_empty
    )


def _replace_spans(spans: Column, state: Column) -> Column:
    """Rebuild the text with placeholders in place of the spans.

    Starts and ends are sorted independently. The text from an end to the next start is left unmasked, unless that
    start precedes the end, which means the spans overlap.
    """
    utf32_bytes, ends = state["points"], state["ends"]

    def slice_text(start: Column, stop: Column) -> Column:
        # The decoder strips one leading byte order mark (BOM), so prepend one to preserve any BOM in the text itself.
        segment = F.substring(utf32_bytes, 4 * start + 1, 4 * (stop - start))
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

    def render_span(span: Column, index: Column) -> Column:
        prev_end = F.get(ends, index)
        placeholder = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        return F.when(
            span["start"] >= prev_end,
            F.concat(slice_text(prev_end, span["start"]), placeholder),
        )

    tail = slice_text(F.element_at(ends, -1), (F.length(utf32_bytes) / 4).cast("int"))
    return F.concat(F.array_join(F.transform(spans, render_span), ""), tail)


def _contains_keyword(context: Column, keywords: Sequence[str]) -> Column:
    literals = "|".join(rf"\Q{keyword}\E" for keyword in keywords)
    return (
        context.rlike(rf"(?iU)\b(?:{literals})\b").cast("int") if keywords else F.lit(0)
    )


def _prefix_sums(numbers: Column) -> Column:
    """Return the prefix sums of a non-empty array. Each append copies the array, so long inputs are chunked."""

    def scan(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def split_into_chunks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(_PREFIX_SUM_CHUNK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(values, start, _PREFIX_SUM_CHUNK_SIZE)
        )

    def scan_with_offsets(chunks: Column, offsets: Column) -> Column:
        sums = F.transform(
            chunks, lambda chunk, index: scan(chunk, F.get(offsets, index))
        )
        return F.flatten(
            F.transform(sums, lambda chunk: F.slice(chunk, 2, _PREFIX_SUM_CHUNK_SIZE))
        )

    def scan_chunks(chunks: Column) -> Column:
        return _bind_once(
            scan(F.transform(chunks, _total), F.lit(0)),
            lambda offsets: scan_with_offsets(chunks, offsets),
        )

    return _bind_once(_bind_once(numbers, split_into_chunks), scan_chunks)


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Spark re-evaluates expressions inside a lambda for every element."""
    return F.get(F.transform(F.array(value), func), 0)
