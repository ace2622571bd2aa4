"""PII recognizers, each defined by a regex pattern, a validator and context words.

The patterns avoid catastrophic backtracking, so malicious input cannot stall a task.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable
from dataclasses import dataclass

import regex

_DIGIT_PATTERN = regex.compile("[0-9]")


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    ``score`` is the base score of a valid match, before context adjustment. ``hint`` is a
    prefilter: texts that do not match it are skipped. A span of kind ``yields_to`` takes precedence
    over a match that ends with it. With ``may_overrun``, a match that fails validation is retried
    with trailing words removed.
    """

    kind: str
    pattern: regex.Pattern
    is_valid: Callable[[str], bool]
    score: float
    words_for: frozenset[str] = frozenset()
    words_against: frozenset[str] = frozenset()
    hint: regex.Pattern = _DIGIT_PATTERN
    yields_to: str | None = None
    may_overrun: bool = False

    def confirm(self, candidate: str) -> int:
        """Return the validated length of a match in characters, or 0 if it is rejected."""
        while candidate and not self.is_valid(candidate):
            candidate = candidate.rpartition(" ")[0] if self.may_overrun else ""
        return len(candidate)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used for card numbers."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether the IBAN passes the mod-97 checksum."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _extract_digits(candidate: str) -> str:
    return "".join(filter(str.isdigit, candidate))


def _is_ip(candidate: str) -> bool:
    octets = (octet.lstrip("0") for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(candidate: str) -> bool:
    digits = _extract_digits(candidate)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_iban(candidate: str) -> bool:
    iban = candidate.replace(" ", "")
    return 15 <= len(iban) <= 34 and passes_mod_97(iban)


def _is_ipv6(candidate: str) -> bool:
    """Check for a valid IPv6 address with at least three groups; shorter ones resemble code."""
    try:
        ipaddress.IPv6Address(candidate)
    except ValueError:
        return False
    return sum(map(bool, candidate.split(":"))) >= 3


def _is_social_security_number(candidate: str) -> bool:
    area, group, serial = map(int, candidate.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _to_word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


_CARD_CONTEXT_WORDS = _to_word_set(
    "card credit debit visa mastercard amex karte kreditkarte carte tarjeta"
)
_PHONE_CONTEXT_WORDS = _to_word_set(
    "phone telephone tel call mobile fax telefon téléphone teléfono"
)
_NETWORK_CONTEXT_WORDS = _to_word_set("ip address host server client adresse dirección")
_NEGATIVE_CONTEXT_WORDS = _to_word_set(
    "order invoice serial tracking isbn sku version release build section"
)

# The first four recognizers meet the default score threshold regardless of context. The last two
# only meet it with a supporting context word.
RECOGNIZERS = (
    Recognizer(
        "email",
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
        is_valid=bool,
        score=0.9,
        words_for=_to_word_set("email mail mailto contact courriel correo"),
        hint=regex.compile("@"),
    ),
    Recognizer(
        "ip",
        regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        is_valid=_is_ip,
        score=0.7,
        words_for=_NETWORK_CONTEXT_WORDS,
        words_against=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"),
        is_valid=_is_card,
        score=0.8,
        words_for=_CARD_CONTEXT_WORDS,
        words_against=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        is_valid=lambda candidate: 8 <= len(_extract_digits(candidate)) <= 15,
        score=0.7,
        words_for=_PHONE_CONTEXT_WORDS,
        words_against=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        regex.compile(
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
        is_valid=_is_iban,
        score=0.8,
        words_for=_to_word_set("iban account bank transfer konto compte cuenta"),
        may_overrun=True,
    ),
    # Match by issuer prefix to catch shorter card numbers and those adjacent to other numbers.
    Recognizer(
        "bankcard",
        regex.compile(
            r"\b(?:[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}"
            r"|3[04678][0-9]{2}([ -]?)[0-9]{6}\2[0-9]{4,5})\b"
        ),
        is_valid=lambda candidate: passes_luhn(_extract_digits(candidate)),
        score=0.6,
        words_for=_CARD_CONTEXT_WORDS,
        words_against=_NEGATIVE_CONTEXT_WORDS,
        yields_to="card",
    ),
    Recognizer(
        "ipv6",
        regex.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
        is_valid=_is_ipv6,
        score=0.6,
        words_for=_NETWORK_CONTEXT_WORDS,
        hint=regex.compile(":"),
    ),
    Recognizer(
        "ssn",
        regex.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        is_valid=_is_social_security_number,
        score=0.3,
        words_for=_to_word_set("ssn social security taxpayer"),
    ),
    # Phone numbers in national format, without a country code.
    Recognizer(
        "localphone",
        regex.compile(
            r"(?<![\w.-])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
            r"|0[1-9](?:[ ./-]?[0-9]){7,10})\b"
        ),
        is_valid=bool,
        score=0.3,
        words_for=_PHONE_CONTEXT_WORDS,
        yields_to="phone",
    ),
)
