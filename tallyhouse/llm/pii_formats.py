"""PII formats: detection patterns, validation, and encoding as mixed-radix numbers.

The digits and radices cover exactly the valid values of a format, so a permuted value is always
valid. Check digits are excluded from the encoding and recomputed afterwards.
"""

import json
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import starmap

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.feistel import bind

# Dates are permuted within two centuries. Each era is (start date, cycle count, days per cycle),
# and cycles start on 1 January. 1900 was not a leap year, so 1900-1903 is a separate era.
ERAS = ((date(1900, 1, 1), 4, 365), (date(1904, 1, 1), 49, 1461))
FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
# North American area codes start at 200. SSN area numbers go up to 899, excluding 666.
FIRST_AREA_CODE = 200
LAST_SSN_AREA = 899
UNUSED_SSN_AREA = 666
# Inclusive character ranges for digits and for Latin, Greek and Cyrillic letters.
ALPHABETS = (
    "09",
    "AZ",
    "az",
    "ÀÖ",
    "ØÞ",
    "ßö",
    "øÿ",
    "Āɏ",
    "ΑΡ",
    "ΣΫ",
    "άώ",
    "ЀЯ",
    "аџ",
    "Ḁỿ",
)
LETTERS_AND_DIGITS = "".join(map("-".join, ALPHABETS))
CHARACTER = f"[{LETTERS_AND_DIGITS}]"
# Country codes from the IBAN registry, keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# Upper bound on the number of characters any pattern matches, including lookahead.
MAX_MATCH_LENGTH = 700


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one ``kind`` of PII.

    ``pattern`` is a Java regular expression. ``read(text)`` returns the digits and their radices,
    and ``write(text, digits)`` formats new digits using the layout of ``text``. ``end`` must match
    immediately after the value.
    """

    kind: str
    pattern: str
    read: Callable[[Column], tuple[Column, Column]]
    write: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = lambda _: F.lit(True)
    end: str = r"(?!\w)"

    @property
    def delimited(self) -> str:
        return f"(?:{self.pattern})(?:{self.end})"


def _typed_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _extract_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _extract_numbers(text: Column, pattern: str = "[0-9]+") -> Column:
    return _extract_all(text, pattern).cast("array<bigint>")


def _array_sum(values: Column) -> Column:
    return F.aggregate(
        values, F.lit(0).cast("bigint"), lambda total, value: total + value
    )


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` with the n-th element of ``replacements``."""
    parts = F.zip_with(
        F.split(text, pattern), replacements, lambda a, b: F.concat_ws("", a, b)
    )
    return F.array_join(parts, "")


def _replace_digits(text: Column, digits: Column) -> Column:
    """Replace the digits in ``text``, in order, with those in the ``digits`` string."""
    return _replace_matches(text, "[0-9]", _extract_all(digits, "[0-9]"))


def _alphabet_range(character: Column) -> Column:
    """Return the first code point and size of the alphabet containing ``character``."""
    ranges = [(ord(first), ord(last) - ord(first) + 1) for first, last in ALPHABETS]
    candidates = F.filter(
        _typed_literal(ranges, "array<array<int>>"),
        lambda a: a[0] <= F.ascii(character),
    )
    return F.element_at(candidates, -1)


def _read_characters(text: Column) -> tuple[Column, Column]:
    """Encode each letter or digit as its offset in its alphabet, whose size is the radix."""
    characters = _extract_all(text, CHARACTER)
    digits = F.transform(characters, lambda c: F.ascii(c) - _alphabet_range(c)[0])
    return digits, F.transform(characters, lambda c: _alphabet_range(c)[1])


def _write_characters(text: Column, digits: Column) -> Column:
    def to_character(original: Column, digit: Column) -> Column:
        return F.decode(
            F.unhex(F.lpad(F.hex(_alphabet_range(original)[0] + digit), 4, "0")),
            "UTF-16BE",
        )

    return _replace_matches(
        text, CHARACTER, F.zip_with(_extract_all(text, CHARACTER), digits, to_character)
    )


def _alphanumeric_format(kind: str, pattern: str, sensitive_pattern: str) -> PiiFormat:
    """Build a format that permutes the alphanumerics in the first ``sensitive_pattern`` match."""

    def read(text: Column) -> tuple[Column, Column]:
        return _read_characters(F.regexp_extract(text, sensitive_pattern, 0))

    def write(text: Column, digits: Column) -> Column:
        replacement = _write_characters(
            F.regexp_extract(text, sensitive_pattern, 0), digits
        )
        surrounding = F.split(text, sensitive_pattern, 2)
        return F.concat(surrounding[0], replacement, surrounding[1])

    return PiiFormat(kind, pattern, read, write)


def _luhn_remainder(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return F.when((index % 2 == 0) | (digit == 9), digit).otherwise(digit * 2 % 9)

    return _array_sum(F.transform(F.reverse(digits), apply_weight)) % 10


def _card_network_prefix(text: Column) -> Column:
    """Return the network prefix to preserve: one digit, or two if the number starts with 2."""
    return _extract_numbers(F.regexp_extract(text, r"2?\d", 0), "[0-9]")


def _read_card(text: Column) -> tuple[Column, Column]:
    digits = _extract_numbers(text, "[0-9]")
    prefix_length = F.size(_card_network_prefix(text))
    count = F.size(digits) - prefix_length - 1
    return F.slice(digits, prefix_length + 1, count), F.array_repeat(F.lit(10), count)


def _write_card(text: Column, digits: Column) -> Column:
    payload = F.concat(_card_network_prefix(text), digits)
    target_remainder = _luhn_remainder(_extract_numbers(text, "[0-9]"))
    check_digit = F.pmod(
        target_remainder - _luhn_remainder(F.array_append(payload, 0)), 10
    )
    return _replace_digits(text, F.array_append(payload, check_digit).cast("string"))


def _iban_pattern(length: int, countries: str) -> str:
    groups, remainder = divmod(length - 4, 4)
    spaced = f"(?: [0-9A-Z]{{4}}){{{groups}}}" + (
        f" [0-9A-Z]{{{remainder}}}" if remainder else ""
    )
    return (
        rf"(?:{countries.replace(' ', '|')})\d\d(?:[0-9A-Z]{{{length - 4}}}|{spaced})"
    )


def _iban_remainder(text: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.concat(F.substr(text, F.lit(5)), F.substring(text, 1, 4))
    return F.aggregate(_extract_all(rotated, "[0-9A-Z]"), F.lit(0), update_remainder)


def _write_iban(text: Column, digits: Column) -> Column:
    def build_iban(account: Column) -> Column:
        country = F.substring(text, 1, 2)
        check_digits = 98 - _iban_remainder(F.concat(country, F.lit("00"), account))
        return F.format_string("%s%02d%s", country, check_digits, account)

    return bind(_write_characters(F.substr(text, F.lit(5)), digits), build_iban)


def _parse_phone(text: Column) -> tuple[Column, Column, Column]:
    """Return the ten-digit number, and the start and size of its area code range.

    Area codes in use (200-999) and unused ones (000-199) are separate ranges.
    """
    number = F.regexp_replace(text, "[^0-9]", "").cast("bigint") % 10**10
    range_start = F.when(
        number >= FIRST_AREA_CODE * 10**7, FIRST_AREA_CODE
    ).otherwise(0)
    return (
        number,
        range_start,
        F.when(range_start > 0, 1000 - range_start).otherwise(FIRST_AREA_CODE),
    )


def _read_phone(text: Column) -> tuple[Column, Column]:
    number, range_start, range_size = _parse_phone(text)
    return F.array(F.floor(number / 10**7) - range_start, number % 10**7), F.array(
        range_size, F.lit(10**7)
    )


def _write_phone(text: Column, digits: Column) -> Column:
    _, range_start, _ = _parse_phone(text)
    country_code = F.when(F.size(_extract_all(text, "[0-9]")) > 10, "1").otherwise("")
    return _replace_digits(
        text,
        F.format_string("%s%03d%07d", country_code, digits[0] + range_start, digits[1]),
    )


def _read_ssn(text: Column) -> tuple[Column, Column]:
    area, group, serial = (_extract_numbers(text)[i] for i in range(3))
    rank = area - (area > UNUSED_SSN_AREA).cast("int")
    return F.array(rank - 1, group - 1, serial - 1), F.lit(
        [LAST_SSN_AREA - 1, 99, 9999]
    )


def _write_ssn(_: Column, digits: Column) -> Column:
    rank, group, serial = (digits[i] + 1 for i in range(3))
    area = rank + (rank >= UNUSED_SSN_AREA).cast("int")
    return F.format_string("%03d-%02d-%04d", area, group, serial)


def _build_day_classes() -> list[dict]:
    """Group the days of each era's cycle into classes that are formatted the same way.

    Dates in a class share the digit counts of month and day, and whether the day could be read as
    a month. A pseudonym from the same class fits the same layout and parses in the same order.
    """
    classes = defaultdict(list)
    for era_start, cycles, length in ERAS:
        for offset in range(length):
            day = era_start + timedelta(offset)
            layout_key = day.month < 10, day.day < 10, day.day <= 12
            classes[str(era_start), cycles, length, layout_key].append(offset)
    return [
        {"first": era_start, "cycles": cycles, "length": length, "offsets": offsets}
        for (era_start, cycles, length, _), offsets in classes.items()
    ]


def _find_day_class(day: Column) -> Column:
    def contains_day(day_class: Column) -> Column:
        elapsed = F.datediff(day, day_class["first"])
        in_era = elapsed.between(0, day_class["cycles"] * day_class["length"] - 1)
        return in_era & F.array_contains(
            day_class["offsets"], elapsed % day_class["length"]
        )

    schema = "array<struct<first: date, cycles: int, length: int, offsets: array<int>>>"
    return F.filter(_typed_literal(_build_day_classes(), schema), contains_day)[0]


def _date_order(text: Column) -> Column:
    """Infer the order of year, month and day. Ambiguous dates with slashes are month-first."""
    order = F.when(text.rlike(r"^\d{4}"), "ymd").when(
        text.rlike(r"^(0?\d|1[0-2])/"), "mdy"
    )
    return F.split(order.otherwise("dmy"), "")


def _parse_date(text: Column) -> Column:
    parts = F.map_from_arrays(_date_order(text), _extract_all(text, "[0-9]+"))
    return bind(
        parts, lambda p: F.concat_ws("-", p["y"], p["m"], p["d"]).try_cast("date")
    )


def _read_date(text: Column) -> tuple[Column, Column]:
    """Encode a date as its cycle and its rank within its day class, regardless of layout."""

    def to_digits(day_class: Column) -> Column:
        elapsed = F.datediff(day, day_class["first"])
        rank = F.array_position(day_class["offsets"], elapsed % day_class["length"]) - 1
        return F.array(F.floor(elapsed / day_class["length"]), rank)

    day = _parse_date(text)
    day_class = bind(day, _find_day_class)
    return bind(day_class, to_digits), bind(
        day_class, lambda d: F.array(d["cycles"], F.size(d["offsets"]))
    )


def _write_date(text: Column, digits: Column) -> Column:
    def decode_date(day_class: Column) -> Column:
        cycle, rank = (digits[i].cast("int") for i in (0, 1))
        return F.date_add(
            day_class["first"], cycle * day_class["length"] + day_class["offsets"][rank]
        )

    def format_parts(day: Column) -> Column:
        def format_part(part: Column, original: Column) -> Column:
            value = F.when(part == "y", F.year(day)).when(part == "m", F.month(day))
            return F.lpad(
                value.otherwise(F.day(day)).cast("string"), F.length(original), "0"
            )

        return F.zip_with(_date_order(text), _extract_all(text, "[0-9]+"), format_part)

    return _replace_matches(
        text,
        "[0-9]+",
        bind(bind(bind(_parse_date(text), _find_day_class), decode_date), format_parts),
    )


OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# In priority order: if several formats are valid at the same position, the first is used.
FORMATS = (
    _alphanumeric_format(
        "email",
        rf"[_{LETTERS_AND_DIGITS}][_.%+{LETTERS_AND_DIGITS}-]{{0,63}}+"
        rf"@(?:[{LETTERS_AND_DIGITS}-]{{1,63}}\.){{1,8}}(?:(?!\d){CHARACTER}){{2,63}}",
        "[^@]+",
    ),
    _alphanumeric_format("access_key", r"A[KS]IA[0-9A-Z]{16}", "(?<=^....).+"),
    _alphanumeric_format(
        "secret",
        r"""(?i:password|passwd|secret|token|api_key) ?[=:] ?["']?"""
        r"(?=[A-Za-z_-]{0,127}\d)[\w-]{8,256}",
        r"[\w-]+$",
    ),
    PiiFormat(
        "iban",
        r"(?=[A-Z]{2}\d\d)(?:"
        + "|".join(starmap(_iban_pattern, IBAN_COUNTRIES.items()))
        + ")",
        lambda text: _read_characters(F.substr(text, F.lit(5))),
        _write_iban,
        lambda text: (_iban_remainder(text) == 1)
        & F.substring(text, 3, 2).between("02", "98"),
    ),
    PiiFormat(
        "card",
        r"(?:2[2-7]|[3-6]\d)\d\d(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _read_card,
        _write_card,
        lambda text: _luhn_remainder(_extract_numbers(text, "[0-9]")) == 0,
    ),
    PiiFormat(
        "ssn", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _read_ssn, _write_ssn
    ),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?|(?=\(?[2-9]))(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}",
        _read_phone,
        _write_phone,
    ),
    _alphanumeric_format("phone", r"\+[2-9]\d(?:[ -]?\d){6,13}", r"(?<=^\+..).+"),
    PiiFormat(
        "ip_address",
        rf"(?<!\d\.){OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}(?!\.\d)",
        lambda text: (_extract_numbers(text), F.lit([256] * 4)),
        lambda _, digits: F.array_join(digits.cast("array<string>"), "."),
    ),
    PiiFormat(
        "date",
        r"\d{4}(?:-\d\d?-|/\d\d?/)\d\d?|\d\d?(?:/\d\d?/|\.\d\d?\.)\d{4}",
        _read_date,
        _write_date,
        lambda text: F.coalesce(
            _parse_date(text).between(FIRST_DAY, LAST_DAY), F.lit(False)
        ),
        end=r"(?!\w)|(?=T\d)",
    ),
)
# A 16-digit number that is not a valid card may be a mistyped one, which still leaks the real
# number. Its pseudonym keeps the same Luhn remainder, so it never collides with a valid card's.
MISTYPED_CARD = PiiFormat(
    "mistyped_card", r"\d{16}|\d{4}(?:[ -]\d{4}){3}", _read_card, _write_card
)
