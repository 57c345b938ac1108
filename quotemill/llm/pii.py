"""Detect and mask personally identifiable information (PII).

Each :class:`Recogniser` works in three steps: a regular expression finds candidate spans, a
validator such as a checksum confirms them, and context words raise or lower the score. All patterns
run in linear time. Rows are processed independently, so no shuffle is needed.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.tasks import ship_package

MIN_SCORE = 0.5
# Context window size on each side of a span, and the score adjustments for context words.
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.2
# Context words indicating that a number is not PII.
HARMLESS_WORDS = frozenset(
    "build invoice isbn order serial sku tracking version".split()
)

_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_NON_DIGIT_PATTERN = re.compile("[^0-9]")


def passes_luhn(number: str) -> bool:
    """Validate the Luhn checksum of a payment card number (ISO/IEC 7812)."""
    digits = [int(digit) for digit in reversed(_NON_DIGIT_PATTERN.sub("", number))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return (sum(digits[::2]) + sum(doubled)) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Validate the mod-97 checksum of an IBAN (ISO 13616)."""
    iban = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _has_digit_count(number: str, min_digits: int, max_digits: int) -> bool:
    return min_digits <= len(_NON_DIGIT_PATTERN.sub("", number)) <= max_digits


def _is_ipv4(address: str) -> bool:
    octets = [octet.lstrip("0") for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def _is_ipv6(address: str) -> bool:
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return False
    return sum(map(bool, address.split(":"))) >= 3


def _is_valid_ssn(number: str) -> bool:
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_random(secret: str) -> bool:
    return len(set(secret)) >= 10 and _has_digit_count(secret, 2, len(secret) - 2)


@dataclass(frozen=True)
class Recogniser:
    """Detector for one kind of PII.

    ``trigger`` is a cheap prefilter regex, valid in both Python and Java, that must match every
    text containing this kind of PII. ``score`` is the base score of a validated span before context
    adjustments. If ``shortens`` is set, a span that fails validation is retried without its last
    space-separated part.
    """

    kind: str
    pattern: str
    trigger: str
    confirms: Callable[[str], bool]
    score: float
    context: str
    shortens: bool = False

    def spans(self, text: str) -> Iterator[tuple[str, int, int, float]]:
        """Yield the leftmost non-overlapping matches that pass validation, trimmed if allowed."""
        if not re.search(self.trigger, text):
            return
        for match in re.finditer(self.pattern, text):
            candidate = match[0]
            while candidate and not self.confirms(candidate):
                candidate = candidate.rpartition(" ")[0] if self.shortens else ""
            if candidate:
                start = match.start()
                end = match.start() + len(candidate)
                yield self.kind, start, end, self._score_at(text, start, end)

    def _score_at(self, text: str, start: int, end: int) -> float:
        context_text = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
        words = set(_WORD_PATTERN.findall(context_text.lower()))
        bonus = CONTEXT_BONUS * (not words.isdisjoint(self.context.split()))
        penalty = CONTEXT_PENALTY * (not words.isdisjoint(HARMLESS_WORDS))
        return round(min(1.0, max(0.0, self.score + bonus - penalty)), 2)


_CARD_WORDS = "amex card carte credit debit karte mastercard tarjeta visa"
_PHONE_WORDS = "call fax mobile phone tel telefon telephone teléfono téléphone"
_IP_ADDRESS_WORDS = "address client host ip ipv login server"

# These base scores are high enough that the context penalty never drops a span below MIN_SCORE.
BASE_RECOGNISERS = (
    Recogniser(
        "email",
        # The domain is optional so that a long word is scanned once rather than once per character.
        pattern=r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?",
        trigger="@",
        confirms=lambda candidate: "@" in candidate,
        score=0.9,
        context="contact correo courriel email kontakt mail mailto",
    ),
    Recogniser(
        "ip",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        trigger="[0-9]",
        confirms=_is_ipv4,
        score=0.7,
        context=_IP_ADDRESS_WORDS,
    ),
    Recogniser(
        "card",
        pattern=r"[0-9](?:[ -]?[0-9])+",
        trigger="[0-9]",
        confirms=lambda candidate: _has_digit_count(candidate, 16, 19)
        and passes_luhn(candidate),
        score=0.8,
        context=_CARD_WORDS,
    ),
    Recogniser(
        "phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        trigger="[0-9]",
        confirms=lambda candidate: _has_digit_count(candidate, 8, 15),
        score=0.7,
        context=_PHONE_WORDS,
    ),
)

# These recognisers only report spans that are not already fully covered by earlier matches.
EXTENDED_RECOGNISERS = (
    Recogniser(
        "iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        trigger="[0-9]",
        confirms=lambda candidate: len(candidate.replace(" ", "")) >= 15
        and passes_mod97(candidate),
        score=0.8,
        context="account bank compte cuenta iban konto transfer",
        shortens=True,
    ),
    Recogniser(
        "ipv6",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        trigger=":",
        confirms=_is_ipv6,
        score=0.7,
        context=_IP_ADDRESS_WORDS,
    ),
    # Card and phone numbers adjacent to other digits.
    Recogniser(
        "adjoined_card",
        pattern=r"(?<![0-9])[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        trigger="[0-9]",
        confirms=passes_luhn,
        score=0.6,
        context=_CARD_WORDS,
    ),
    Recogniser(
        "adjoined_phone",
        pattern=r"\+[0-9]{1,3}[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        trigger="[0-9]",
        confirms=lambda candidate: candidate[1] != "0",
        score=0.6,
        context=_PHONE_WORDS,
    ),
    # The remaining patterns are ambiguous, so they need a context word to reach MIN_SCORE.
    Recogniser(
        "short_card",
        pattern=r"(?<![0-9])[34][0-9]{3}([ -]?)[0-9]{6}\1[0-9]{3,5}(?![0-9])",
        trigger="[0-9]",
        confirms=passes_luhn,
        score=0.4,
        context=_CARD_WORDS,
    ),
    Recogniser(
        "national_phone",
        pattern=r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        trigger="[0-9]",
        confirms=lambda candidate: len(set(_NON_DIGIT_PATTERN.sub("", candidate))) > 1,
        score=0.3,
        context=_PHONE_WORDS,
    ),
    Recogniser(
        "ssn",
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        trigger="[0-9]",
        confirms=_is_valid_ssn,
        score=0.4,
        context="security social ssn taxpayer",
    ),
    Recogniser(
        "secret",
        pattern=r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{24,}",
        trigger="[0-9]",
        confirms=_looks_random,
        score=0.3,
        context="apikey bearer key password secret token",
    ),
)

RECOGNISERS = BASE_RECOGNISERS + EXTENDED_RECOGNISERS
BASE_KINDS = tuple(recogniser.kind for recogniser in BASE_RECOGNISERS)


def with_pii_spans(
    documents: DataFrame,
    min_score: float = MIN_SCORE,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end`` and ``score`` of each PII match.

    Offsets are in code points and the end is exclusive. Spans are ordered by recogniser, then by
    start; spans of different kinds may overlap. Null or empty text has no spans. All rows and
    columns are preserved, except that an existing ``spans`` column is overwritten.
    """
    ship_package(documents.sparkSession)

    @F.arrow_udf(
        "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
    )
    def find_spans(texts: pa.Array) -> pa.Array:
        spans = (_spans(text.as_py(), recognisers, min_score) for text in texts)
        return pa.array(spans, pa.list_(_SPAN_TYPE))

    return documents.withColumn("spans", find_spans(_prefilter_text(recognisers)))


def mask_pii(
    documents: DataFrame,
    min_score: float = MIN_SCORE,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null text, text without PII
    and all other columns are unchanged.
    """
    ship_package(documents.sparkSession)

    @F.arrow_udf("string")
    def mask_spans(texts: pa.Array) -> pa.Array:
        raw_texts = (text.as_py() for text in texts)
        masked = (
            text and _mask_spans(text, _spans(text, recognisers, min_score))
            for text in raw_texts
        )
        return pa.array(masked, pa.string())

    return documents.withColumn(
        "text", F.coalesce(mask_spans(_prefilter_text(recognisers)), "text")
    )


def _prefilter_text(recognisers: Sequence[Recogniser]) -> Column:
    """Null out text that matches no trigger to avoid sending it from the JVM to Python."""
    triggers = "|".join(sorted({recogniser.trigger for recogniser in recognisers}))
    return F.when(F.col("text").rlike(triggers), F.col("text"))


def _spans(
    text: str | None, recognisers: Sequence[Recogniser], min_score: float
) -> list[tuple]:
    if not text:
        return []
    spans, covered = [], bytearray(len(text))
    for recogniser in recognisers:
        for kind, start, end, score in recogniser.spans(text):
            if score >= min_score and (kind in BASE_KINDS or 0 in covered[start:end]):
                spans.append((kind, start, end, score))
                covered[start:end] = b"\1" * (end - start)
    return spans


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
