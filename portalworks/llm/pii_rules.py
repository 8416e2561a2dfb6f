"""PII detection rules: a candidate finder, a validator and context keywords for each PII type."""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

type Finder = Callable[[str], Iterator[tuple[int, int]]]


class PiiRule(NamedTuple):
    """A rule for one PII type. Candidates that fail ``confirm`` are dropped; the rest get ``score`` as a base score."""

    kind: str
    propose: Finder
    confirm: Callable[[str], bool]
    score: float
    context: frozenset[str]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Validate the ISO 7064 checksum of an IBAN without spaces."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def matches(pattern: str) -> Finder:
    """Return a finder that yields the spans of the leftmost non-overlapping matches of ``pattern``."""
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


_DOMAIN_REGEX = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_IBAN_REGEX = re.compile(
    r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
)


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by extending left from the domain, since searching for the local part is quadratic on long words."""
    cursor = 0
    for domain in _DOMAIN_REGEX.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        cursor = domain.start()
        if start < domain.start():
            yield start, domain.end()
            cursor = domain.end()


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Yield IBAN spans. A short trailing uppercase word can match as the last group, so shorter spans are also tried."""
    for match in _IBAN_REGEX.finditer(text):
        ends = [
            match.end(),
            *(
                end
                for end in range(match.end() - 1, match.start(), -1)
                if text[end] == " "
            ),
        ]
        yield match.start(), next(
            (end for end in ends if _is_iban(text[match.start() : end])), match.end()
        )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    return (
        len(value) >= 13
        and 13 <= len(digits := _extract_digits(value)) <= 19
        and passes_luhn(digits)
    )


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    return 15 <= len(iban := value.replace(" ", "")) <= 34 and passes_mod_97(iban)


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_insurance_number(value: str) -> bool:
    return passes_luhn(_extract_digits(value))


def _is_routing_number(value: str) -> bool:
    return (
        sum(weight * int(digit) for weight, digit in zip((3, 7, 1) * 3, value)) % 10
        == 0
    )


def _make_number_finder(suffix_pattern: str) -> Finder:
    """Return a finder for numbers that aren't part of a longer one. The first digit precedes the lookbehind for speed."""
    return matches(
        rf"[0-9](?<![\w+-].)(?<![0-9][ .].){suffix_pattern}(?!\w|[ .-][0-9])"
    )


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Context keywords for each PII type, in English, French, German and Spanish.
_EMAIL_KEYWORDS = _words("email mail contact write courriel kontakt correo")
_IP_KEYWORDS = _words("ip address host client login adresse dirección")
_CARD_KEYWORDS = _words(
    "card credit debit visa mastercard amex carte kreditkarte tarjeta"
)
_PHONE_KEYWORDS = _words(
    "phone telephone tel call mobile cell fax téléphone telefon teléfono"
)
_BANK_KEYWORDS = _words("iban account bank transfer compte konto cuenta")
# Keywords suggesting that a nearby number is not PII.
NON_PII_KEYWORDS = _words(
    "example sample dummy version isbn sku order invoice serial tracking"
)

RULES = (
    PiiRule("email", _find_emails, bool, 0.85, _EMAIL_KEYWORDS),
    PiiRule(
        "ip",
        matches(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}"),
        _is_ip,
        0.75,
        _IP_KEYWORDS,
    ),
    PiiRule("card", matches(r"[0-9](?:[ -]?[0-9])++"), _is_card, 0.8, _CARD_KEYWORDS),
    PiiRule(
        "phone", matches(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone, 0.75, _PHONE_KEYWORDS
    ),
    PiiRule("iban", _find_ibans, _is_iban, 0.85, _BANK_KEYWORDS),
    PiiRule(
        "local_phone",
        _make_number_finder(r"[0-9]{2}[ .-][0-9]{3}[ .-][0-9]{4}"),
        _is_phone,
        0.3,
        _PHONE_KEYWORDS,
    ),
    PiiRule(
        "routing",
        _make_number_finder("[0-9]{8}"),
        _is_routing_number,
        0.25,
        _words("routing aba transit"),
    ),
    PiiRule(
        "sin",
        _make_number_finder(r"[0-9]{2}(?:[ -]?[0-9]{3}){2}"),
        _is_insurance_number,
        0.3,
        _words("sin insurance nas"),
    ),
    PiiRule(
        "ssn",
        _make_number_finder("[0-9]{2}-[0-9]{2}-[0-9]{4}"),
        _is_social_security_number,
        0.55,
        _words("ssn social security"),
    ),
)
