"""PII detection: regexes find candidate spans, validators confirm them, and context words adjust their score."""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.columns import quoted_col

_CONTEXT_CHARS = 40
_CONTEXT_BOOST = 0.3
_CONTEXT_PENALTY = 0.2
# Words suggesting that a nearby number identifies a thing rather than a person.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "version release build order invoice serial isbn sku tracking".split()
)
_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("score", pa.float64()),
    ]
)


@dataclass(frozen=True)
class Detector:
    """A detector for one kind of personal data.

    Matches of ``pattern`` that pass the ``confirm`` validator get the base ``score``, which is boosted if one of the
    space-separated ``context`` words is nearby. ``needs`` is a prefilter: a character class that occurs in every
    valid match. Texts without it are skipped.
    """

    kind: str
    pattern: str
    needs: str
    confirm: Callable[[str], bool]
    score: float
    context: str

    def spans(self, text: str) -> Iterator[tuple[str, int, int, float]]:
        """Yield ``(kind, start, end, score)`` for each leftmost non-overlapping match that passes validation."""
        for match in (
            re.finditer(self.pattern, text) if re.search(self.needs, text) else ()
        ):
            if self.confirm(match[0]):
                start, end = match.span()
                nearby_text = f"{text[max(start - _CONTEXT_CHARS, 0) : start]} {text[end : end + _CONTEXT_CHARS]}"
                nearby_words = set(re.findall(r"\w+", nearby_text.lower()))
                boost = (
                    _CONTEXT_BOOST
                    if nearby_words.intersection(self.context.split())
                    else 0
                )
                penalty = (
                    _CONTEXT_PENALTY if nearby_words & _NEGATIVE_CONTEXT_WORDS else 0
                )
                yield self.kind, start, end, round(
                    min(self.score + boost, 1.0) - penalty, 2
                )


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN has valid check digits (ISO 7064)."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_email(value: str) -> bool:
    return "@" in value


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    return 14 <= len(digits := _extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 10 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    return 15 <= len(iban := value.replace(" ", "")) <= 34 and passes_mod_97(iban)


def _is_ipv6(value: str) -> bool:
    try:
        return ipaddress.IPv6Address(value) in ipaddress.IPv6Network("2000::/3")
    except ValueError:
        return False


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


_PHONE_CONTEXT_WORDS = (
    "phone tel telephone mobile cell call fax telefon téléphone teléfono"
)
_CARD_CONTEXT_WORDS = "card credit debit visa mastercard karte carte tarjeta"
_IP_CONTEXT_WORDS = "ip address host client server login"

# The first four kinds always meet the default threshold; the last two require a context word.
DETECTORS = (
    # The domain is optional so that the regex consumes a long word once instead of retrying at each character.
    Detector(
        "email",
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        "@",
        _is_email,
        0.9,
        "mail email contact",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}",
        "[0-9]",
        _is_ip,
        0.7,
        _IP_CONTEXT_WORDS,
    ),
    Detector(
        "card", r"[0-9](?:[ -]?[0-9])+", "[0-9]", _is_card, 0.7, _CARD_CONTEXT_WORDS
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "[0-9]",
        _is_phone,
        0.7,
        _PHONE_CONTEXT_WORDS,
    ),
    Detector(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        "[0-9]",
        _is_iban,
        0.8,
        "iban account bank konto compte cuenta",
    ),
    Detector(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?!\w)",
        "[0-9]",
        _is_ipv6,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
    Detector(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "[0-9]",
        _is_social_security_number,
        0.4,
        "ssn social security taxpayer",
    ),
    Detector(
        "local_phone",
        r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![\w-])",
        "[0-9]",
        _is_phone,
        0.4,
        _PHONE_CONTEXT_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    *,
    text_col: str = "text",
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``score`` of each finding scoring at least ``min_score``.

    Spans are sorted by start offset, then by detector order; spans of different kinds may overlap. Null and
    empty texts have no spans. Rows are scanned independently, without a shuffle. Use
    :func:`filmlake.llm.spans.redact_spans` to redact the findings.
    """

    def detect_spans(text: str) -> list[tuple[str, int, int, float]]:
        spans = (span for detector in detectors for span in detector.spans(text))
        return sorted(
            (span for span in spans if span[3] >= min_score), key=lambda span: span[1]
        )

    def detect_spans_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [detect_spans(text.as_py()) if text.is_valid else [] for text in texts],
            pa.list_(_SPAN_TYPE),
        )

    detect_udf = F.arrow_udf(
        detect_spans_batch,
        "array<struct<kind: string, start: int, end: int, score: double>>",
    )
    # Prefilter in the JVM so that texts no detector can match are never sent to Python.
    can_match = quoted_col(text_col).rlike(
        "|".join(sorted({detector.needs for detector in detectors}))
    )
    return docs.withColumn("spans", detect_udf(F.when(can_match, quoted_col(text_col))))
