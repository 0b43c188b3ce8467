"""Find PII spans in text: base spans that are always reported, and candidates for the labelers.

Every search runs in linear time, even on long runs of letters or digits.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


BASE_KINDS = ("email", "ip", "card", "phone")

_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_PART_REVERSE_PATTERN = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_CAPITAL = "[A-ZÀ-ÖØ-Þ]"
_SMALL = "[a-zß-öø-ÿ]"
_NAME_PATTERN = re.compile(
    rf"{_CAPITAL}(?<!\w.){_SMALL}++(?=((?: {_CAPITAL}\.)? {_CAPITAL}{_SMALL}++)(?!\w))"
)
# Every candidate other than a name is within _SEARCH_RADIUS characters of a trigger: a digit, one
# of @=:([ or a run of 20 uppercase letters.
_TRIGGER_PATTERN = re.compile(r"[0-9@=:(\[A-Z](?:(?<![A-Z])|(?=[A-Z]{19}))")
_SEARCH_RADIUS = 128
_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern, re.ASCII))
    for kind, pattern in (
        (
            "email",
            r"\b([\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]+)+)",
        ),
        ("ip", r"\b((?:[0-9a-fA-F]{1,4}::?){3,7}[0-9a-fA-F]{1,4})\b"),
        ("card", r"\b(\d{13,19}|\d{4}(?:[ -]\d{4}){3})\b"),
        (
            "phone",
            r"(?<![\w+])((?:\+\d{1,3} )?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})\b",
        ),
        ("phone", r"\b(0\d{1,4}(?:[ /.-]\d{2,8}){1,4})\b"),
        ("national_id", r"\b(\d{3}-\d{2}-\d{4})\b"),
        ("iban", r"\b([A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)\b"),
        ("secret", r"""[=:] ?["']?([\w+][\w+/-]{7,})"""),
        ("secret", r"(?<![\w-])((?=[\w-]*\d|[A-Z]{20})[A-Za-z][\w-]{19,})"),
        ("birth_date", r"\b(\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})\b"),
        ("address", r"\b(\d{1,5}(?: [A-Z][a-z]+){2,4})\b"),
    )
]


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_card(value: str) -> bool:
    """Return whether ``value`` has 13 to 19 digits and passes the Luhn check."""
    digits = extract_digits(value)[::-1]
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (
        13 <= len(digits) <= 19
        and (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0
    )


def is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


def find_base_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that are valid, in ``BASE_KINDS`` order."""
    if not _TRIGGER_PATTERN.search(text):
        return []
    spans = list(_find_emails(text))
    detectors = (
        ("ip", _IP_PATTERN, is_ip),
        ("card", _CARD_PATTERN, is_card),
        ("phone", _PHONE_PATTERN, is_phone),
    )
    for kind, pattern, is_valid in detectors:
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def find_candidate_spans(text: str) -> list[Span]:
    """Return all spans that loosely match a PII pattern, sorted by kind and position."""
    spans = {
        Span("name", match.start(), match.end(1))
        for match in _NAME_PATTERN.finditer(text)
    }
    for start, end in _find_search_windows(text):
        for kind, pattern in _CANDIDATE_PATTERNS:
            spans.update(
                Span(kind, *match.span(1))
                for match in pattern.finditer(text, start, end)
            )
    return sorted(spans)


def _find_emails(text: str) -> Iterator[Span]:
    """Match emails outwards from each ``@``; a left-to-right search would rescan long words."""
    previous_end = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        if local_part := _LOCAL_PART_REVERSE_PATTERN.match(
            text, previous_end, domain.start()
        ):
            previous_end = domain.end()
            yield Span("email", local_part.start(), previous_end)


def _find_search_windows(text: str) -> Iterator[tuple[int, int]]:
    trigger = _TRIGGER_PATTERN.search(text)
    while trigger:
        start = last = trigger.start()
        while (
            trigger := _TRIGGER_PATTERN.search(text, last + 1)
        ) and trigger.start() - last <= 2 * _SEARCH_RADIUS:
            last = trigger.start()
        yield max(start - _SEARCH_RADIUS, 0), last + _SEARCH_RADIUS
