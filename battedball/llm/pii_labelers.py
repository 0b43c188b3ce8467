"""Labeling functions that vote on a span: 1 for PII, -1 for not PII, 0 to abstain.

Individual labelers may be noisy. Pattern labelers check the span's format, gazetteer labelers
check its words, and context labelers check the surrounding words.
"""

import re
from collections.abc import Callable
from typing import NamedTuple

from battedball.llm.pii_spans import Span, extract_digits, is_card, is_ip, is_phone

_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 4


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = _words("""
    alice ana andreas andrew anna anthony antonio barbara camille carlos carmen catherine charles
    christopher claire daniel david elizabeth emily emma francisco george hans helen isabel
    isabelle jacques james jane javier jean jennifer jessica john josé joseph juan julia jürgen
    karen klaus laura linda lisa lucía luis manuel margaret maria marie mary maría matthew michael
    michel monika nathalie nicolas olivia patricia paul pedro peter petra philippe pierre richard
    robert sabine sandra sarah sophie stefan steven susan thomas ursula william wolfgang
""")
SURNAMES = _words("""
    anderson becker bernard brown clark davis dubois durand fernández fischer garcia garcía gómez
    gonzález harris hoffmann jackson johnson jones laurent leroy lewis lópez martin martínez meyer
    miller moore moreau müller pérez robinson rodríguez sánchez schmidt schneider schulz smith
    taylor thompson wagner weber williams wilson
""")
STREET_WORDS = _words(
    "ave avenue blvd boulevard court drive lane place rd road square street way"
)
# Words that mark a value as a placeholder, a place or an institution.
NON_PII_WORDS = _words("""
    airport bank center changeme city college company dummy foundation general hospital institute
    license museum national new park placeholder public redacted sample school the university your
""")
# Known prefixes and suffixes: email TLDs, card issuers, calling codes, countries and key formats.
KNOWN_AFFIXES = {
    "email": re.compile(r".*\b(com|de|edu|es|fr|gov|io|net|org|uk)$"),
    "card": re.compile(r"2[2-7]|3[457]|4|5[1-5]|6011|62|65"),
    "phone": re.compile(r"\+(1|3[1-49]|4[1-9]|5[25]|61|8[16]|91)"),
    "iban": re.compile(r"AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT"),
    "secret": re.compile(
        r"AIza|AKIA|ASIA|gh[opsu]_|github_pat_|glpat-|sk[-_]|xox[abp]-"
    ),
}
STRICT_PATTERNS = {
    "email": re.compile(r"\w.*(@|[\[(]at[\])]).*[A-Za-z]{2}"),
    "ip": re.compile(r"(\d{1,3}\.){3}\d{1,3}|(\w{1,4}:){7}\w{1,4}|[23]\w{3}:.*::.*"),
    "card": re.compile(r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}"),
    "phone": re.compile(r"\+.*|\([2-9]\d\d\) ?\d{3}[ -]\d{4}|[2-9]\d\d-\d{3}-\d{4}"),
    "national_id": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
}
# Keywords that precede each kind of PII, then keywords that precede or follow a false positive.
CONTEXT_KEYWORDS = {
    "email": _words("contact correo courriel email mail mailto write"),
    "ip": _words("address client host ip login server"),
    "card": _words("amex card carte credit karte kreditkarte mastercard tarjeta visa"),
    "phone": _words(
        "call cell fax handy mobile phone tel telefon telephone teléfono téléphone"
    ),
    "national_id": _words("security social ssn taxpayer"),
    "iban": _words("account compte cuenta iban konto transfer"),
    "secret": _words(
        "apikey bearer contraseña key passwd password passwort pwd secret token"
    ),
    "birth_date": _words("birth birthday born dob geboren nacido nacimiento naissance"),
    "address": _words("address adresse dirección lives resides ship wohnt"),
    "name": _words(
        "dear dr frau herr madame monsieur mr mrs ms name prof señor señora signed"
    ),
}
NEGATIVE_KEYWORDS_BEFORE = _words("""
    build checksum commit doi etag hash invoice isbn md order page part published revision serial
    sha sku tracking updated uuid version
""")
NEGATIVE_KEYWORDS_AFTER = _words(
    "ag bytes corp eur gmbh inc kg km license llc ltd university usd"
)


class Mention(NamedTuple):
    """A span's kind and text, with its lowercased words and context words on either side."""

    kind: str
    value: str
    words: list[str]
    before: list[str]
    after: list[str]

    @classmethod
    def of(cls, text: str, span: Span) -> "Mention":
        value = text[span.start : span.end]
        before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
        after = text[span.end : span.end + _CONTEXT_CHARS]
        words, before, after = (
            _WORD_PATTERN.findall(part.lower()) for part in (value, before, after)
        )
        return cls(
            span.kind, value, words, before[-_CONTEXT_WORDS:], after[:_CONTEXT_WORDS]
        )


def strict_form(mention: Mention) -> int:
    pattern = STRICT_PATTERNS.get(mention.kind)
    return int(bool(pattern and pattern.fullmatch(mention.value)))


def check_digits(mention: Mention) -> int:
    value = mention.value
    if mention.kind == "card":
        return 1 if is_card(value) else -1
    if mention.kind == "iban":
        rotated = (value[4:] + value[:4]).replace(" ", "")
        return (
            1 if int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1 else -1
        )
    if mention.kind == "ip" and "." in value:
        return 1 if is_ip(value) else -1
    return -int(mention.kind == "phone" and not is_phone(value))


def variety(mention: Mention) -> int:
    """Vote for random-looking secrets and against dummy values that repeat a character or word."""
    value, words = mention.value, mention.words
    if (
        len(set(filter(str.isalnum, value))) <= 2
        or mention.kind == "name"
        and len(set(words)) == 1
    ):
        return -1
    return int(
        mention.kind == "secret"
        and len(words) >= 4
        and len(extract_digits(value)) >= len(words)
    )


def known_affix(mention: Mention) -> int:
    pattern = KNOWN_AFFIXES.get(mention.kind)
    if pattern and pattern.match(mention.value):
        return 1
    return -int(mention.kind == "card")


def known_first_word(mention: Mention) -> int:
    return int(mention.kind == "name" and mention.words[0] in GIVEN_NAMES)


def known_last_word(mention: Mention) -> int:
    gazetteer = {"name": SURNAMES, "address": STREET_WORDS}.get(mention.kind)
    return int(bool(gazetteer) and mention.words[-1] in gazetteer)


def impersonal_word(mention: Mention) -> int:
    return -int(not NON_PII_WORDS.isdisjoint(mention.words))


def cue_before(mention: Mention) -> int:
    context_words = mention.before[-2:] if mention.kind == "secret" else mention.before
    return int(not CONTEXT_KEYWORDS[mention.kind].isdisjoint(context_words))


def decoy_nearby(mention: Mention) -> int:
    has_negative_before = not NEGATIVE_KEYWORDS_BEFORE.isdisjoint(mention.before[-2:])
    return -int(
        has_negative_before or not NEGATIVE_KEYWORDS_AFTER.isdisjoint(mention.after[:1])
    )


PATTERN_LABELERS = (strict_form, check_digits, variety)
GAZETTEER_LABELERS = (known_affix, known_first_word, known_last_word, impersonal_word)
CONTEXT_LABELERS = (cue_before, decoy_nearby)
LABELERS: tuple[Callable[[Mention], int], ...] = (
    *PATTERN_LABELERS,
    *GAZETTEER_LABELERS,
    *CONTEXT_LABELERS,
)
