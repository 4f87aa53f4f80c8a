"""Candidate spans of personal data, and the weak labelers that vote on them: 1 for, -1 against, 0 to abstain."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "name", "address")


class Candidate(NamedTuple):
    """A candidate PII span. `certain` means that it matched a strict format and passed that format's validation."""

    start: int
    kind: str
    value: str
    before: list[str]
    certain: bool


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# Gazetteers: common given names and surnames, words in non-person entity names, email domains, role-based
# mailboxes, card issuer prefixes, and street suffixes.
GIVEN_NAMES = _word_set(
    "ahmed alice ana andrea anna antonio barbara carlos carmen charles claire daniel david elena elizabeth emily emma "
    "fatima hans james jane jean jennifer john jose joseph juan julia karen laura linda lisa luis maria marie mary "
    "michael mohammed olivia patricia paul peter pierre priya richard robert sarah sofia susan thomas wei william"
)
SURNAMES = _word_set(
    "ali anderson bernard brown chen davis doe dubois fernandez fischer garcia gonzalez hernandez ivanov jackson "
    "johnson jones khan kim kumar lee li lopez martin martinez meyer miller moore müller nguyen patel perez rodriguez "
    "rossi sanchez schmidt schneider silva singh smith taylor thompson wang weber williams wilson zhang"
)
NON_PERSON_WORDS = _word_set(
    "airport avenue bank city college commons company foundation general hospital hotel institute license limited "
    "museum new park public road school software states street the united university version"
)
MAIL_DOMAINS = _word_set(
    "aol com de edu es fr gmail gmx gov hotmail icloud net org outlook proton uk yahoo"
)
ROLE_MAILBOXES = _word_set(
    "admin contact help info noreply postmaster sales support webmaster"
)
CARD_ISSUER_PREFIXES = (
    "34",
    "35",
    "36",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
STREET_SUFFIXES = _word_set(
    "ave avenue blvd boulevard court drive lane place rd road square st street terrace way"
)

# Context keywords that indicate each kind of PII, and keywords that indicate non-PII numbers and names.
CUES = {
    "email": _word_set("contact courriel correo email mail reach write"),
    "ip": _word_set("address client from host ip login"),
    "card": _word_set("amex card carte credit debit karte mastercard tarjeta visa"),
    "phone": _word_set(
        "call cell fax mobile phone tel telefon teléfono téléphone telephone"
    ),
    "national_id": _word_set("security social ssn taxpayer"),
    "iban": _word_set("account bank compte cuenta iban konto transfer"),
    "name": _word_set(
        "contact dear dr frau herr madame monsieur mr mrs ms name patient señor señora signed"
    ),
    "address": _word_set("address adresse deliver dirección home lives resides ship"),
}
COUNTER_CUES = _word_set(
    "build chapter figure invoice isbn model order page part release serial sku ticket version"
)
_CONTEXT_WORDS, _CONTEXT_CHARACTERS = 4, 48

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile("[0-9]")
_NOT_DIGIT = re.compile("[^0-9]")
_LETTERS = re.compile(r"[^\W\d_]+")
# Lookbehinds come after a pattern's first character, so the regex engine can still skip ahead to that character.
_STRICT_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_LOOSE_NUMBER_PATTERNS = {
    "iban": re.compile(
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    "phone": re.compile(
        r"[(0-9](?<![\w.+-].)[0-9]{2,4}(?:\) ?|[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![\w-])"
    ),
    "national_id": re.compile(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "address": re.compile(r"[0-9](?<![\w.-].)[0-9]{0,4}(?: [A-Z][a-z]{1,20}\b){2,3}"),
}
_OBFUSCATED_EMAIL = re.compile(
    r"\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,63}){1,5}"
)
# Consume only the first letter, so that three capitalised words match as two overlapping pairs.
_NAME = re.compile(r"[A-Z](?=[a-zà-ÿ]{1,20}+ ([A-Z][a-zà-ÿ]{1,20}+)\b)(?<!\w.)")


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _passes_check(kind: str, value: str) -> bool | None:
    """Return whether a value has a valid length, ranges and check digits, or None if its kind has no such rules."""
    digits = _NOT_DIGIT.sub("", value)
    match kind:
        case "ip":
            return all(
                int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split(".")
            )
        case "card":
            return 14 <= len(digits) <= 19 and _passes_luhn(digits)
        case "phone":
            return 10 <= len(digits) <= 15
        case "national_id":
            return (
                "000" < digits[:3] < "900"
                and digits[:3] != "666"
                and digits[3:5] != "00"
                and digits[5:] != "0000"
            )
        case "iban":
            iban = value.replace(" ", "")
            return (
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1
            )
    return None


def _iter_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the leftmost non-overlapping email spans, matching from the @ to avoid backtracking on long words."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.end() if start < domain.start() else domain.start()
        if start < domain.start():
            yield start, domain.end()


def _iter_spans(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """Yield (kind, start, end, certain) for each match, starting with the `certain` spans."""
    has_digit = _DIGIT.search(text)
    yield from (("email", *span, True) for span in _iter_email_spans(text))
    for kind, pattern in _STRICT_PATTERNS.items() if has_digit else ():
        yield from (
            (kind, *match.span(), True)
            for match in pattern.finditer(text)
            if _passes_check(kind, match[0])
        )
    for kind, pattern in _LOOSE_NUMBER_PATTERNS.items() if has_digit else ():
        yield from ((kind, *match.span(), False) for match in pattern.finditer(text))
    if "[at]" in text or "(at)" in text:
        yield from (
            ("email", *match.span(), False)
            for match in _OBFUSCATED_EMAIL.finditer(text)
        )
    yield from (
        ("name", match.start(), match.end(1), False) for match in _NAME.finditer(text)
    )


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield all `certain` spans, plus any other candidate that overlaps no earlier `certain` or validated span."""
    covered_mask = bytearray(len(text))
    for kind, start, end, certain in _iter_spans(text):
        if certain or not any(covered_mask[start:end]):
            if certain or _passes_check(kind, text[start:end]):
                covered_mask[start:end] = b"\1" * (end - start)
            preceding_words = _LETTERS.findall(
                text[max(0, start - _CONTEXT_CHARACTERS) : start].lower()
            )
            yield Candidate(
                start, kind, text[start:end], preceding_words[-_CONTEXT_WORDS:], certain
            )


def by_format(span: Candidate) -> int:
    """Vote positive if the span has a format that is rarely used for anything but PII."""
    standard_phone_match = span.kind == "phone" and re.fullmatch(
        r"(\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}", span.value
    )
    return int(span.certain or span.kind == "email" or bool(standard_phone_match))


def by_check(span: Candidate) -> int:
    """Vote on whether the digits pass length, range and checksum validation."""
    return {True: 1, False: -1, None: 0}[_passes_check(span.kind, span.value)]


def by_opening(span: Candidate) -> int:
    """Vote by looking up the span's first word or card prefix in the gazetteers."""
    first_word = "".join(_LETTERS.findall(span.value.lower())[:1])
    match span.kind:
        case "name":
            return (
                1
                if first_word in GIVEN_NAMES
                else -(first_word in NON_PERSON_WORDS or first_word in CUES["name"])
            )
        case "email":
            return -(first_word in ROLE_MAILBOXES)
        case "card":
            return 1 if span.value.startswith(CARD_ISSUER_PREFIXES) else -1
    return 0


def by_ending(span: Candidate) -> int:
    """Vote by looking up all but the span's first word in the gazetteers."""
    remaining_words = set(_LETTERS.findall(span.value.lower())[1:])
    match span.kind:
        case "name":
            return (
                1
                if remaining_words & SURNAMES
                else -bool(remaining_words & NON_PERSON_WORDS)
            )
        case "email":
            return int(bool(remaining_words & MAIL_DOMAINS))
        case "address":
            return 1 if remaining_words & STREET_SUFFIXES else -1
    return 0


def by_cue(span: Candidate) -> int:
    """Vote positive if the preceding words include a context keyword for this kind of PII."""
    return int(not CUES[span.kind].isdisjoint(span.before))


def by_counter_cue(span: Candidate) -> int:
    """Vote negative if either of the two preceding words is a non-PII context keyword."""
    return -(not COUNTER_CUES.isdisjoint(span.before[-2:]))


LABELERS = (by_format, by_check, by_opening, by_ending, by_cue, by_counter_cue)
