"""Rule-based PII detection, candidate span generation and feature extraction for the span classifier.

Every pattern runs in time linear in the text length, even on a megabyte of digits or letters.
"""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import regex

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")
BASE_PII_KINDS = PII_KINDS[:4]
CONTEXT_CHARACTERS = 40
CONTEXT_WORDS = 3

# A text that does not match this prefilter cannot match any PII pattern in this module.
PREFILTER_PATTERN = r"[0-9@:=]|[(\[ ][Dd][Oo][Tt][)\] ]|[(\[][Aa][Tt][)\]]"

_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_LOCAL_PART_REVERSED = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r"(?: ?@ ?| ?[(\[]at[)\]] ?| at (?=[\w-]{1,63} dot ))"
_DOT = r"(?:\.| ?[(\[]dot[)\]] ?| dot )"
_LOOSE_EMAIL = rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,5}}"
_DIGIT_GROUPS = r"[0-9+(](?<![\w+].)[0-9]{0,4}[ .-]?\(?[0-9]{1,4}\)?(?:[ ./-][0-9]{2,8}(?![.-]?[0-9]{9})){1,4}(?!\w)"
_ASSIGNED_VALUE = r"""[:=] {0,3}["']?([^\s"':=]{8,200}={0,2})"""
# Each entry is (kind, cheap prefilter, full pattern). If the pattern has capture groups, the last one defines
# the span.
_CANDIDATE_PATTERNS = tuple(
    (kind, re.compile(prefilter), re.compile(pattern))
    for kind, prefilter, pattern in (
        ("email", r"(?i)@|at[)\]]| dot ", _LOOSE_EMAIL),
        (
            "ip",
            r"\.[0-9\]]",
            r"[0-9](?<![0-9.]{2})[0-9]{0,2}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])",
        ),
        (
            "ip",
            r":[0-9A-Fa-f]{0,4}:",
            r"(?i)(?<![\w:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}(?![\w:])",
        ),
        ("card", r"[0-9]{12}", r"(?<!\w)[0-9]{12,19}(?!\w)"),
        (
            "card",
            r"[0-9][ .-][0-9]{4}[0-9 .-]{6}",
            r"(?<!\w)(?=([0-9]{4}(?:[ .-][0-9]{4,6}){2,3})(?!\w))",
        ),
        ("phone", r"[0-9]", _DIGIT_GROUPS),
        (
            "phone",
            r"[0-9]{4}",
            r"(?:\+?1[ .-])?\(?(?<!\w)[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?!\w)",
        ),
        (
            "national_id",
            r"[0-9]{4}",
            r"[0-9](?<![\w-].)[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])",
        ),
        (
            "iban",
            r"[A-Z]{2}[0-9]{2}",
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        ),
        (
            "secret",
            r"[0-9]",
            r"(?a)(?<![\w+/-])(?=[\w+/-]{20})(?=[A-Za-z_+/-]*+[0-9])[\w+/-]++={0,2}",
        ),
        ("secret", r"[:=]", _ASSIGNED_VALUE),
        ("secret", r"[:=]", rf"{_ASSIGNED_VALUE}(?<![.,;!?)])"),
    )
)

_WORD = re.compile(r"[^\W\d_]+")
_OTHER_VALUE = re.compile(r"[0-9][^\s:=]*+\s(?!=)")
_ALPHANUMERIC_RUN = re.compile(r"[^\W_]+")
_YEAR = r"\b(?:19|20)[0-9]{2}\b"
_COUNT_FEATURE_PATTERNS = tuple(
    map(
        re.compile,
        (
            "[0-9]",
            "[a-z]",
            "[A-Z]",
            "[g-zG-Z]",
            *" -/:@",
            "[.]",
            "[()]",
            "[_+=]",
            _YEAR,
        ),
    )
)
_ADJACENT_CHAR_CLASSES = (" \n", "0123456789", ".,", "\"'", "=:", "-/", "#$")


class Span(NamedTuple):
    """A text span from ``start`` to ``end`` (exclusive), measured in code points."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an ASCII alphanumeric IBAN. A valid IBAN yields 1."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _has_valid_octets(text: str) -> bool:
    return all(
        len(octet := digits.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for digits in re.findall("[0-9]+", text)
    )


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield spans identified as PII by format alone, using the leftmost non-overlapping matches of each kind.

    Matches email addresses, IPv4 addresses with octets up to 255, runs of 13 to 19 digits that pass the Luhn check, and
    9 to 15 digits after a plus sign. A match that fails validation is dropped, and its substrings are not retried.
    """
    prev_end = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        if local_part := _EMAIL_LOCAL_PART_REVERSED.match(
            text, prev_end, domain.start()
        ):
            prev_end = domain.end()
            yield Span("email", local_part.start(), prev_end)
    yield from (
        Span("ip", *match.span())
        for match in _IP.finditer(text)
        if _has_valid_octets(match[0])
    )
    for match in _CARD.finditer(text):
        if 13 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    yield from (
        Span("phone", *match.span())
        for match in _PHONE.finditer(text)
        if 9 <= len(_extract_digits(match[0])) <= 15
    )


def find_candidate_spans(text: str) -> list[Span]:
    """Return all spans that loosely match a PII format. The spans may overlap."""
    candidates = {
        Span(kind, *match.span(pattern.groups))
        for kind, prefilter, pattern in _CANDIDATE_PATTERNS
        if prefilter.search(text)
        for match in pattern.finditer(text)
    }
    return sorted(candidates)


def get_context_words(text: str, span: Span) -> list[str]:
    """Return the last few words before a span, lowercased. Words preceding another value describe it and are excluded."""
    left_context = _OTHER_VALUE.split(
        text[max(span.start - CONTEXT_CHARACTERS, 0) : span.start]
    )[-1]
    return _WORD.findall(left_context.lower())[-CONTEXT_WORDS:]


def extract_span_features(
    text: str, span: Span, cues: Mapping[str, str | None]
) -> list[int]:
    """Return small counts and flags describing a span's format, adjacent characters and context cues.

    ``cues`` maps a word to the PII kind it predicts, or to None if it predicts a non-PII value.
    """
    value = text[span.start : span.end]
    groups = _ALPHANUMERIC_RUN.findall(value) or [""]
    normalized = "".join(groups)
    can_checksum = (
        len(normalized) <= 34 and normalized.isascii() and normalized.isalnum()
    )
    adjacent_chars = [
        text[max(position, 0) : position + 1]
        for position in (span.start - 1, span.end, span.end + 1)
    ]
    cue_kinds = {cues[word] for word in get_context_words(text, span) if word in cues}
    return [
        *(span.kind == kind for kind in PII_KINDS),
        *(len(pattern.findall(value)) for pattern in _COUNT_FEATURE_PATTERNS),
        *(
            len(value),
            len(set(value)),
            len(groups),
            len(groups[0]),
            len(groups[-1]),
            max(map(len, groups)),
        ),
        *(value.startswith(prefix) for prefix in "+0("),
        can_checksum and normalized.isdigit() and passes_luhn(normalized),
        can_checksum and iban_remainder(normalized) == 1,
        _has_valid_octets(value),
        *(
            character in char_class and character != ""
            for character in adjacent_chars
            for char_class in _ADJACENT_CHAR_CLASSES
        ),
        *(kind in cue_kinds for kind in (span.kind, None, *PII_KINDS)),
    ]
