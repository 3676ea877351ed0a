"""Format-preserving pseudonymisation of personally identifiable information (PII).

A value that passes its format's validation is replaced by another valid value of that format,
chosen by a keyed permutation. The mapping is deterministic and one-to-one across all documents,
and needs neither a shuffle nor a lookup table.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from rosterlake.llm.corpus import unwrap_rows, with_text_fields, wrap_rows
from rosterlake.llm.feistel import Permuter, cycle_walk

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
_MONTHS = (
    "January February March April May June July August September October November December"
).split()
# Country codes by IBAN length.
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
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}
# Valid IPv4 octet values by digit count.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
_OUTPUT_FIELDS = pa.struct(
    [("rewritten", pa.string()), ("replaced", pa.list_(_SPAN_TYPE))]
)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(value: str, digits: str) -> str:
    """Replace the digits in `value` with `digits`, preserving separators."""
    digit_iter = iter(digits)
    return re.sub("[0-9]", lambda _: next(digit_iter), value)


def luhn_check_digit(digits: str) -> str:
    """Return the Luhn check digit that makes `digits` a valid card number."""
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(digits))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(char, 36)) for char in f"{account}{country}00".replace(" ", "")
    )
    return f"{98 - int(number) % 97:02d}"


def _rewrite_card(match: re.Match, permuter: Permuter) -> str | None:
    digits = _extract_digits(match[0])
    if luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + permuter.digits(f"card/{digits[0]}", digits[1:-1])
    return _replace_digits(match[0], payload + luhn_check_digit(payload))


def _rewrite_iban(match: re.Match, permuter: Permuter) -> str | None:
    country = match[0][:2]
    check_digits = match[0][2:4]
    account = match[0][4:]
    if iban_check_digits(country, account) != check_digits or not _extract_digits(
        account
    ):
        return None
    new_account = _replace_digits(
        account, permuter.digits(f"iban/{country}", _extract_digits(account))
    )
    return country + iban_check_digits(country, new_account) + new_account


def _is_valid_ssn(digits: str) -> bool:
    area = int(digits[:3])
    group = int(digits[3:5])
    serial = int(digits[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _rewrite_ssn(match: re.Match, permuter: Permuter) -> str | None:
    digits = _extract_digits(match[0])
    if not _is_valid_ssn(digits):
        return None
    return _replace_digits(
        match[0],
        cycle_walk(lambda ssn: permuter.digits("ssn", ssn), digits, _is_valid_ssn),
    )


def _rewrite_phone(match: re.Match, permuter: Permuter) -> str | None:
    """Permute at most the last nine digits, so a number maps consistently with or without a prefix."""
    digits = _extract_digits(match[0])
    if not 8 <= len(digits) <= 15:
        return None
    prefix_len = max(1, len(digits) - 9)
    return _replace_digits(
        match[0], digits[:prefix_len] + permuter.digits("phone", digits[prefix_len:])
    )


def _rewrite_ip_address(match: re.Match, permuter: Permuter) -> str | None:
    parts = match[0].split(".")
    octets = [int(part) for part in parts]
    alphabets = [_OCTETS[len(part)] for part in parts]
    if not all(octet in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(map(str, permuter.symbols("ip_address", octets, alphabets)))


def _rewrite_date(match: re.Match, permuter: Permuter) -> str | None:
    has_month_name = match["month"] in _MONTHS
    month = _MONTHS.index(match["month"]) + 1 if has_month_name else int(match["month"])
    try:
        parsed_date = date(int(match["year"]), month, int(match["day"]))
    except ValueError:
        return None
    is_padded = (
        match["day"][0] == "0"
        if has_month_name
        else len(match["day"] + match["month"]) == 4
    )

    def format_date(new_date: date) -> str:
        fields = {"year": new_date.year, "month": new_date.month, "day": new_date.day}
        text = match[0]
        for name in sorted(fields, key=match.start, reverse=True):
            start, end = (offset - match.start() for offset in match.span(name))
            use_month_name = has_month_name and name == "month"
            value = (
                _MONTHS[new_date.month - 1]
                if use_month_name
                else str(fields[name]).zfill(1 + is_padded)
            )
            text = text[:start] + value + text[end:]
        return text

    def permute_date(old_date: date) -> date:
        day_offset = permuter.number(
            "date", (old_date - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1
        )
        return FIRST_DAY + timedelta(day_offset)

    return format_date(
        cycle_walk(
            permute_date,
            parsed_date,
            lambda new_date: bool(match.re.fullmatch(format_date(new_date))),
        )
    )


def _get_alphabet(char: str) -> str:
    """Return the characters in the same Unicode category and 128-code-point block as `char`.

    A non-alphanumeric character is its own alphabet, so it is never changed.
    """
    if not char.isalnum():
        return char
    block_start = ord(char) // 128 * 128
    category = unicodedata.category(char)
    block = map(chr, range(block_start, block_start + 128))
    return "".join(
        candidate for candidate in block if unicodedata.category(candidate) == category
    )


def _rewrite_email(match: re.Match, permuter: Permuter) -> str | None:
    local_part, domain = match[0].split("@")
    chars = [char.lower() if char.isascii() else char for char in local_part]
    if not any(char.isalnum() for char in chars):
        return None
    permuted = permuter.symbols(
        f"email/{domain.lower()}", chars, list(map(_get_alphabet, chars))
    )
    cased = (
        new.upper() if "A" <= old <= "Z" else new
        for old, new in zip(local_part, permuted)
    )
    return f"{''.join(cased)}@{domain}"


@dataclass(frozen=True)
class PiiFormat:
    """A PII format. `rewrite` returns the pseudonym for a `pattern` match, or None if invalid."""

    kind: str
    pattern: re.Pattern
    rewrite: Callable[[re.Match, Permuter], str | None]


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    """Compile `pattern` so that it does not match inside a longer word or number."""
    return re.compile(rf"(?<![^\W_])(?<!\d\.)(?:{pattern})(?![^\W_]|\.\d)", re.ASCII)


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_DAY = r"(?P<day>\d\d?)"
_MONTH = r"(?P<month>\d\d?)"
_MONTH_NAME = rf"(?P<month>{'|'.join(_MONTHS)})"
_IBAN_PATTERN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

# If several formats match at the same position, the first valid one takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[\w-]+\.)+[^\W\d_]{2,}"),
        _rewrite_email,
    ),
    PiiFormat("iban", _compile_with_boundaries(_IBAN_PATTERN), _rewrite_iban),
    PiiFormat(
        "card", _compile_with_boundaries(r"\d{16}|[2-6]\d{12,18}"), _rewrite_card
    ),
    PiiFormat(
        "card",
        _compile_with_boundaries(r"\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})"),
        _rewrite_card,
    ),
    PiiFormat("ssn", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"), _rewrite_ssn),
    PiiFormat(
        "ip_address",
        _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _rewrite_ip_address,
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}"
        ),
        _rewrite_phone,
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(r"\+[1-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14}(?![/-]\d)"),
        _rewrite_phone,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_YEAR}([/-]){_MONTH}\2{_DAY}(?:T\d\d)?"),
        _rewrite_date,
    ),
    PiiFormat(
        "date", _compile_with_boundaries(rf"{_DAY}\.{_MONTH}\.{_YEAR}"), _rewrite_date
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_MONTH}([/-]){_DAY}\2{_YEAR}"),
        _rewrite_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"(?P<day>1[3-9]|[23]\d)([/-]){_MONTH}\2{_YEAR}"),
        _rewrite_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_MONTH_NAME} {_DAY}, {_YEAR}"),
        _rewrite_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_DAY} {_MONTH_NAME} {_YEAR}"),
        _rewrite_date,
    ),
)

# Every PII value contains a digit or an @. `_CANDIDATE_START_PATTERN` limits matching to the few
# positions where a value can start.
_PREFILTER_PATTERN = "[0-9@]"
_CANDIDATE_START_PATTERN = re.compile(
    r"(?<![A-Za-z0-9])(?:[0-9+(]|[A-Z](?:[A-Z]|[a-z]{2,8} )[0-9]|(?<![\w.%+-])[\w.%+-]{1,64}@)"
)


def _rewrite_text(text: str, permuter: Permuter) -> dict:
    """Return the rewritten text (None if nothing was replaced) and the spans of its pseudonyms."""
    parts = []
    spans = []
    last_end = 0
    output_len = 0
    search_pos = 0
    while candidate := _CANDIDATE_START_PATTERN.search(text, search_pos):
        search_pos = candidate.start() + 1
        for pii_format in PII_FORMATS:
            match = pii_format.pattern.match(text, candidate.start())
            if match and (pseudonym := pii_format.rewrite(match, permuter)):
                parts += [text[last_end : match.start()], pseudonym]
                output_len += match.start() - last_end + len(pseudonym)
                spans.append((pii_format.kind, output_len - len(pseudonym), output_len))
                last_end = search_pos = match.end()
                break
    return {
        "rewritten": "".join([*parts, text[last_end:]]) if spans else None,
        "replaced": spans,
    }


def _permute_values(docs: DataFrame, permuter: Permuter) -> DataFrame:
    if not permuter.key:
        raise ValueError("the key cannot be empty")

    def rewrite_batch(texts: pa.Array) -> pa.StructArray:
        prefiltered = pc.if_else(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, ""
        )
        return pa.array(
            [_rewrite_text(text, permuter) for text in prefiltered.to_pylist()],
            _OUTPUT_FIELDS,
        )

    rows = with_text_fields(wrap_rows(docs, col("text")), rewrite_batch, _OUTPUT_FIELDS)
    return unwrap_rows(
        rows.withColumn("text", coalesce("rewritten", "text")), "text", "replaced"
    )


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymise PII in `text` and add `replaced`, listing each pseudonym's kind, start and end.

    Replaces card numbers (Luhn; first digit preserved), IBANs (mod 97; country code preserved), US
    social security numbers, phone numbers, IPv4 addresses, calendar dates from 1900 to 2099 and
    the local part of email addresses. Separators are preserved and do not affect the pseudonym.
    Names, street addresses and values that fail validation are left unchanged. Offsets are in code
    points and refer to the rewritten text.

    Null and empty texts are returned unchanged, with an empty list. Rows are processed
    independently, regardless of id or length. An existing `replaced` column is overwritten, and
    empty input gives empty output. Anyone with `key` can reverse the pseudonyms, so keep it secret.
    """
    return _permute_values(docs, Permuter(key))


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse `pseudonymise`. All values are restored, but dates may gain or lose leading zeros."""
    return _permute_values(docs, Permuter(key, step=-1))
