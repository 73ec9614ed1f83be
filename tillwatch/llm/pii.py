"""Detect and mask PII using only column expressions, with no shuffle and no Python UDFs.

A regex finds candidate spans, a validator such as a checksum confirms them, and context words raise or
lower each span's score. The patterns avoid backtracking and recursion, and offsets are computed with
prefix sums, so the cost stays linear in the text length even for pathological input.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    forall,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from tillwatch.llm.arrays import bind_once, prefix_scan

MIN_SCORE = 0.5

# Context window size in characters before and after a span, and the score adjustment for a context word.
_BEFORE, _AFTER = 40, 20
_CONTEXT_WEIGHT = 0.35

# Words suggesting that a nearby number identifies a thing rather than a person.
_NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "release",
    "order",
    "invoice",
    "serial",
    "tracking",
    "isbn",
    "sku",
)

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"


def _extract_digits(found: Column) -> Column:
    return regexp_replace(found, "[^0-9]", "")


def is_card_number(found: Column) -> Column:
    """Check that the match has 13 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = aggregate(
        transform(split(reverse(_extract_digits(found)), ""), luhn_term),
        lit(0),
        lambda acc, x: acc + x,
    )
    return when(
        length(_extract_digits(found)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


def is_iban(found: Column) -> Column:
    """Check that the match has 15 to 34 characters and passes the IBAN mod-97 check.

    With the first four characters moved to the end and A to Z mapped to 10 to 35, the remainder must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    compact = replace(found, lit(" "))
    rearranged = concat(substr(compact, lit(5)), left(compact, lit(4)))
    return length(compact).between(15, 34) & (
        aggregate(split(rearranged, ""), lit(0), update_remainder) == 1
    )


def is_ipv4(found: Column) -> Column:
    return forall(
        split(found, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def is_ipv6(found: Column) -> Column:
    """Check for eight groups, or three to seven with one `::`. Shorter matches are usually source code identifiers."""
    n_groups = regexp_count(found, lit("[^:]+"))
    n_double_colons = regexp_count(found, lit("::"))
    return ((n_groups == 8) & (n_double_colons == 0)) | (
        n_groups.between(3, 7) & (n_double_colons == 1)
    )


def is_phone_number(found: Column) -> Column:
    return length(_extract_digits(found)).between(9, 15)


def is_social_security_number(found: Column) -> Column:
    return ~found.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one `kind` of PII.

    Candidates are the leftmost non-overlapping matches of `pattern`; those that fail `validator` are dropped.
    The rest get the base `score`, which is boosted if any of `context_words` appears nearby. If `conclusive`
    is set, spans are reported regardless of score. `sign` is a cheap prefilter regex: every candidate must
    contain a match, so texts without one can be skipped.
    """

    kind: str
    pattern: str
    score: float
    sign: str = ""
    validator: Callable[[Column], Column] | None = None
    context_words: tuple[str, ...] = ()
    conclusive: bool = False


_CARD_CONTEXT_WORDS = (
    "card",
    "visa",
    "mastercard",
    "amex",
    "carte",
    "karte",
    "kreditkarte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "fax",
    "téléphone",
    "telefon",
    "teléfono",
)
_IP_CONTEXT_WORDS = ("ip", "ipv4", "ipv6", "address", "host", "client", "login")
_DIGIT_PATTERN = "[0-9]"
_EMAIL_LOCAL_CHAR_PATTERN = "[A-Za-z0-9._%+-]"
_CARD_NUMBER_PATTERN = (
    "(?:[0-9]{13,19}|[0-9]{4}(?: [0-9]{4}){3}|[0-9]{4}(?:-[0-9]{4}){3})"
)

RECOGNISERS = (
    Recogniser(
        kind="email",
        pattern=rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR_PATTERN})){_EMAIL_LOCAL_CHAR_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        sign="@",
        score=0.8,
        context_words=("email", "mail", "contact", "courriel", "correo"),
        conclusive=True,
    ),
    Recogniser(
        kind="ip",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        sign=_DIGIT_PATTERN,
        validator=is_ipv4,
        score=0.6,
        context_words=_IP_CONTEXT_WORDS,
        conclusive=True,
    ),
    Recogniser(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        sign=_DIGIT_PATTERN,
        validator=is_card_number,
        score=0.7,
        context_words=_CARD_CONTEXT_WORDS,
        conclusive=True,
    ),
    Recogniser(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        sign=_DIGIT_PATTERN,
        validator=is_phone_number,
        score=0.65,
        context_words=_PHONE_CONTEXT_WORDS,
        conclusive=True,
    ),
    Recogniser(
        kind="iban",
        pattern=r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)(?!\w)",
        sign=_DIGIT_PATTERN,
        validator=is_iban,
        score=0.9,
        context_words=("iban", "account", "bank", "compte", "konto", "cuenta"),
    ),
    # A card number next to other digits, such as an expiry date, where the full digit sequence fails validation.
    Recogniser(
        kind="adjoining_card",
        pattern=rf"(?=[0-9])(?:(?<=[0-9][ -]){_CARD_NUMBER_PATTERN}(?![0-9])|(?<![0-9]){_CARD_NUMBER_PATTERN}(?=[ -][0-9]))",
        sign=_DIGIT_PATTERN,
        validator=is_card_number,
        score=0.55,
        context_words=_CARD_CONTEXT_WORDS,
    ),
    Recogniser(
        kind="national_phone",
        pattern=r"(?=[(0-9])(?<![\w+(]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        sign=_DIGIT_PATTERN,
        score=0.4,
        context_words=_PHONE_CONTEXT_WORDS,
    ),
    Recogniser(
        kind="ssn",
        pattern=r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        sign=_DIGIT_PATTERN,
        validator=is_social_security_number,
        score=0.4,
        context_words=("ssn", "social security"),
    ),
    Recogniser(
        kind="ipv6",
        pattern=r"\p{XDigit}(?<![\w:].)\p{XDigit}{0,3}+(?:::?\p{XDigit}{1,4}){2,7}+(?![\w:])",
        sign=":",
        validator=is_ipv6,
        score=0.6,
        context_words=_IP_CONTEXT_WORDS,
    ),
)


def _contains_any_word(context: Column, words: Sequence[str]) -> Column:
    return context.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words) or '(?!)'})(?!\p{{L}})"
    ).cast("int")


def _find_recogniser_spans(
    text: Column, recogniser: Recogniser, min_score: float
) -> Column:
    """Return one recogniser's scored spans, deriving offsets and context from the matches and the gaps around them."""

    def build_spans(found: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            context = concat_ws(
                " ",
                right(gaps[index], lit(_BEFORE)),
                left(gaps[index + 1], lit(_AFTER)),
            )
            context_score = _contains_any_word(
                context, recogniser.context_words
            ) - _contains_any_word(context, _NEGATIVE_CONTEXT_WORDS)
            span_struct = struct(
                lit(recogniser.kind).alias("kind"),
                (end - length(found[index])).alias("start"),
                end.alias("end"),
                F.round(
                    least(recogniser.score + _CONTEXT_WEIGHT * context_score, lit(1.0)),
                    2,
                ).alias("score"),
            )
            return (
                when(recogniser.validator(found[index]), span_struct)
                if recogniser.validator
                else span_struct
            )

        offset_deltas = transform(
            found, lambda candidate, index: length(gaps[index]) + length(candidate)
        )
        end_offsets = bind_once(
            offset_deltas, lambda values: prefix_scan(values, lambda acc, x: acc + x)
        )
        return F.filter(
            transform(end_offsets, build_span),
            lambda span: (
                span.isNotNull() if recogniser.conclusive else span.score >= min_score
            ),
        )

    def build_spans_if_matched(found: Column) -> Column:
        spans = bind_once(
            split(text, recogniser.pattern), lambda gaps: build_spans(found, gaps)
        )
        return when(size(found) > 0, spans).otherwise(array().cast(_SPANS_TYPE))

    return bind_once(
        regexp_extract_all(text, lit(recogniser.pattern), 0), build_spans_if_matched
    )


def find_pii_spans(
    text: Column,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of (`kind`, `start`, `end`, `score`) structs, in `recognisers` order and then by start.

    Offsets are zero-based code point positions with exclusive ends. Spans of different kinds may overlap.
    """
    prefilters = sorted({recogniser.sign for recogniser in recognisers})

    def find_spans(recogniser: Recogniser, flags: Column) -> Column:
        passes_prefilter = flags[prefilters.index(recogniser.sign)]
        return when(
            passes_prefilter, _find_recogniser_spans(text, recogniser, min_score)
        ).otherwise(array().cast(_SPANS_TYPE))

    prefilter_flags = array(*map(text.rlike, prefilters))
    return bind_once(
        prefilter_flags,
        lambda flags: concat(
            *(find_spans(recogniser, flags) for recogniser in recognisers)
        ),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with a tag such as `<email>`. Overlapping spans merge under the first span's tag."""

    def build_masked_text(
        utf32_bytes: Column, sorted_spans: Column, running_max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so slicing needs no scan. Prepend a BOM so a U+FEFF in the text isn't read as one.
            return decode(
                concat(
                    lit(BOM_UTF32_BE),
                    utf32_bytes.substr(4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(running_max_ends, index - 1), lit(0))
            return when(
                span.start >= prev_end,
                concat(slice_text(prev_end, span.start), lit("<"), span.kind, lit(">")),
            )

        return concat(
            array_join(transform(sorted_spans, build_segment), ""),
            slice_text(array_max(running_max_ends), length(text)),
        )

    def mask_sorted_spans(sorted_spans: Column) -> Column:
        inputs = struct(
            encode(text, "UTF-32").alias("wide"),
            prefix_scan(sorted_spans.end, greatest).alias("covered"),
        )
        return bind_once(
            inputs,
            lambda bound: build_masked_text(bound.wide, sorted_spans, bound.covered),
        )

    sortable_spans = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    return when(
        size(spans) > 0, bind_once(sort_array(sortable_spans), mask_sorted_spans)
    ).otherwise(text)


def detect_pii(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add `spans`, the result of `find_pii_spans` on `text`, and `masked_text`, the text with those spans masked.

    - Null and empty texts have no spans and are returned unchanged. Long texts are never truncated.
    - Rows are processed independently, so ids and duplicate rows have no effect. Empty input gives empty output.
    - Other columns pass through, except that existing columns with the output names are overwritten.
    """
    spans_df = docs.withColumn(
        "spans", find_pii_spans(col("text"), recognisers, min_score)
    )
    return spans_df.withColumn("masked_text", mask_spans(col("text"), col("spans")))
