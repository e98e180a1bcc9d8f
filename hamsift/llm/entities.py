"""Spark SQL expressions for detecting personally identifiable information (PII)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hamsift.llm.names import NAME_WORD

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: ("NO",),
    16: ("BE",),
    18: ("DK", "FI", "NL"),
    19: ("SI",),
    20: ("AT", "EE", "LT", "LU"),
    21: ("CH", "HR", "LI", "LV"),
    22: ("BG", "DE", "GB", "IE", "RS"),
    23: ("AE", "IL"),
    24: ("CZ", "ES", "RO", "SA", "SE", "SK"),
    25: ("PT",),
    26: ("IS", "TR"),
    27: ("FR", "GR", "IT", "MC"),
    28: ("CY", "HU", "PL"),
    29: ("BR", "UA"),
    31: ("MT",),
}

_ALNUM = r"[\p{L}\p{N}]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_EMAIL = (
    r"(?<![\p{L}\p{N}_%+-])[\p{L}\p{N}_%+-][\p{L}\p{N}._%+-]{0,63}+"
    r"@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
)
_NUMBER_PATTERNS = {
    "ip_address": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "social_security": r"\d{3}-\d\d-\d{4}",
    "card": (
        rf"(?<!{_ALNUM}|\d\.)(?=[2-6])"
        rf"(?:\d{{13,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}})(?!{_ALNUM})"
    ),
    "phone": (
        r"(?:\+1[\s.-]{0,2})?(?:\(\d{3}\)\s{0,2}|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+(?=(?:[ .()-]{0,2}\d){8})[1-9]\d{0,2}[ .-]?(?:\(\d{1,4}\) ?)?"
        r"\d{1,4}(?:[ .-]?\d{2,4}){1,4}"
        r"|(?<!\d )0(?:2\d \d{4} \d{4}|[138]\d\d \d{3} \d{4}|[17]\d{3} \d{6})(?! \d)"
    ),
}
_IPV6_GROUP = r"\p{XDigit}{1,4}+"
# Alphanumeric identifiers. Only global and local IPv6 addresses match; others resemble source code.
_CODE_PATTERNS = {
    "ip_address": (
        r"(?<!\p{XDigit}{4}:)(?i:[23][\da-f]{3}|f[cd][\da-f]{2}|fe80)"
        rf"(?:(?::{_IPV6_GROUP}){{7}}|(?!(?::{{1,2}}{_IPV6_GROUP}){{7}})(?::{_IPV6_GROUP})*+:(?::{_IPV6_GROUP})++)"
        r"(?!:{1,2}\p{XDigit}|\.\d)"
    ),
    "iban": "|".join(
        rf"(?:{'|'.join(countries)})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    ),
}


def mention_pattern(has_full_name: Column) -> Column:
    """Return the regular expression that matches all PII mentions in a text.

    If the text contains a full name, capitalised words also match, as they may refer to that person.
    """
    codes = "|".join(_CODE_PATTERNS.values())
    numbers = "|".join(_NUMBER_PATTERNS.values())
    structured_pattern = (
        rf"{_EMAIL}|(?=[A-Z23f]\w{{3}}[ :A-Z\d])(?<!{_ALNUM})(?:{codes})(?!{_ALNUM})"
        rf"|(?=[\d(+])(?<!\d)(?:{numbers})(?!\d)"
    )
    return F.when(has_full_name, f"{structured_pattern}|{NAME_WORD}").otherwise(
        structured_pattern
    )


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum modulo 10, which is 0 when the check digit is valid."""

    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.ascii(F.when(position % 2 == 1, doubled).otherwise(digit)) - ord("0")

    values = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10


def iban_remainder(iban: Column) -> Column:
    """Return the IBAN checksum modulo 97, which is 1 when the check digits are valid."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(iban, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)


def classify_mention(mention: Column) -> Column:
    """Return a mention's entity type, or null for a card number or IBAN that fails its checksum."""
    checks = {
        "card": luhn_remainder(extract_digits(mention)) == 0,
        "iban": iban_remainder(mention) == 1,
    }
    entity_type = F.when(mention.contains("@"), "email")
    for name, pattern in (*_NUMBER_PATTERNS.items(), *_CODE_PATTERNS.items()):
        is_valid = checks.get(name, F.lit(True))
        entity_type = entity_type.when(
            mention.rlike(f"^(?:{pattern})$"), F.when(is_valid, name)
        )
    return entity_type.when(mention.rlike(r"^\p{L}"), "name")


def _expand_ipv6(address: Column) -> Column:
    """Expand an IPv6 address to seven colons and strip leading zeros, leaving zero groups empty."""
    colons = F.repeat(F.lit(":"), 9 - F.regexp_count(address, F.lit(":")))
    return F.regexp_replace(
        F.replace(F.lower(address), F.lit("::"), colons), ":0+", ":"
    )


def normalize_entity(mention: Column, entity_type: Column) -> Column:
    """Return the canonical form of a mention, normalizing separators, padding and case."""
    digits = extract_digits(mention)
    return (
        F.when(
            (entity_type == "phone") & ~mention.rlike(r"^\+|^0\d+ "),
            F.concat(F.lit("1"), digits),
        )
        .when(entity_type.isin("phone", "card", "social_security"), digits)
        .when(entity_type == "iban", F.lower(F.replace(mention, F.lit(" "))))
        .when(mention.contains(":"), _expand_ipv6(mention))
        .otherwise(F.lower(mention))
    )
