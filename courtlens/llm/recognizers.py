"""PII recognizers, each combining a regex for candidate spans, an optional validator and context words.

The patterns use possessive quantifiers and lookbehinds so that long runs of letters or digits
do not cause quadratic backtracking or a stack overflow in Java's regex engine.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    forall,
    left,
    lit,
    reverse,
    size,
    split,
    substr,
    transform,
    when,
)

from courtlens.llm.expressions import evaluate_once, matches

# Base confidence scores: CERTAIN matches are accepted on their own; DOUBTFUL ones need a supporting context word.
CERTAIN, DOUBTFUL = 0.8, 0.3


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    Matches of ``pattern`` that fail the ``confirm`` validator are dropped without retrying a shorter match.
    The rest get a base ``score``, raised by ``supporting`` context words and lowered by ``opposing`` ones.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] | None = None
    supporting: tuple[str, ...] = ()
    opposing: tuple[str, ...] = ()


def is_ip_address(match: Column) -> Column:
    """Check that every octet is at most 255."""
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def is_card_number(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        )

    def is_valid(digits: Column) -> Column:
        checksum = aggregate(
            transform(reverse(digits), luhn_term), lit(0), lambda acc, x: acc + x
        )
        return size(digits).between(12, 19) & (checksum % 10 == 0)

    return evaluate_once(matches(match, "[0-9]").cast("array<int>"), is_valid)


def is_phone_number(match: Column) -> Column:
    """Check that the match has 9 to 15 digits."""
    return size(matches(match, "[0-9]")).between(9, 15)


def is_iban(match: Column) -> Column:
    """Check that the IBAN is 1 modulo 97 after moving its first four characters to the end and mapping A-Z to 10-35."""
    rotated = matches(concat(substr(match, lit(5)), left(match, lit(4))), "[0-9A-Z]")
    values = transform(rotated, lambda character: conv(character, 36, 10).cast("int"))

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    return aggregate(values, lit(0), update_remainder) == 1


def is_resident_number(match: Column) -> Column:
    """Check the ISO 7064 MOD 11-2 checksum of a Chinese resident identity number, where X represents 10."""
    values = transform(
        matches(match, "."),
        lambda character: coalesce(character.try_cast("int"), lit(10)),
    )
    return aggregate(values, lit(0), lambda acc, x: (2 * acc + x) % 11) == 1


def is_social_security_number(match: Column) -> Column:
    """Check that the area, group and serial numbers are valid for a US SSN."""
    return ~match.rlike("^(?:000|666|9)|-00-|-0000")


# Country codes by IBAN length. Matching an exact length prevents the pattern from consuming the next word.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[0-9A-Z]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "cell",
    "call",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_SERIAL_CONTEXT_WORDS = ("order", "invoice", "serial", "tracking", "isbn", "sku")

EMAIL = Recognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    CERTAIN,
    supporting=("email", "mail", "mailto", "contact", "courriel", "correo"),
    opposing=("git", "ssh", "scp"),
)
IP_ADDRESS = Recognizer(
    "ip",
    r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    CERTAIN,
    is_ip_address,
    supporting=("ip", "address", "client", "host", "login"),
    opposing=("version", "release", "build", "section", "chapter"),
)
CARD = Recognizer(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    CERTAIN,
    is_card_number,
    supporting=(
        "card",
        "credit",
        "debit",
        "visa",
        "mastercard",
        "amex",
        "kreditkarte",
        "carte",
        "tarjeta",
    ),
    opposing=_SERIAL_CONTEXT_WORDS,
)
PHONE = Recognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    CERTAIN,
    is_phone_number,
    _PHONE_CONTEXT_WORDS,
    _SERIAL_CONTEXT_WORDS,
)
IBAN = Recognizer(
    "iban",
    rf"(?=[A-Z]{{2}}[0-9])(?<![0-9A-Za-z])(?:{_IBAN_PATTERN})(?![0-9A-Za-z])",
    CERTAIN,
    is_iban,
    supporting=("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
)
RESIDENT_NUMBER = Recognizer(
    "resident",
    r"[1-9](?<![0-9A-Za-z].)[0-9]{5}(?:19|20)[0-9]{2}[01][0-9][0-3][0-9]{4}[0-9Xx](?![0-9A-Za-z])",
    CERTAIN,
    is_resident_number,
    supporting=("id", "identity", "resident", "身份证"),
    opposing=_SERIAL_CONTEXT_WORDS,
)
SOCIAL_SECURITY = Recognizer(
    "ssn",
    r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
    DOUBTFUL,
    is_social_security_number,
    supporting=("ssn", "social security", "taxpayer"),
    opposing=_SERIAL_CONTEXT_WORDS,
)
LOCAL_PHONE = Recognizer(
    "localphone",
    r"[(0-9](?<![+0-9A-Za-z].)(?<![0-9][ ().-]{1,2}.)[ ().0-9-]{7,18}[0-9](?![ ().-]{0,2}[0-9])",
    DOUBTFUL,
    is_phone_number,
    supporting=(*_PHONE_CONTEXT_WORDS, "电话", "手机"),
    opposing=_SERIAL_CONTEXT_WORDS,
)

RECOGNIZERS = (
    EMAIL,
    IP_ADDRESS,
    CARD,
    PHONE,
    IBAN,
    RESIDENT_NUMBER,
    SOCIAL_SECURITY,
    LOCAL_PHONE,
)
