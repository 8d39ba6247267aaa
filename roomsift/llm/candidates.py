"""Find candidate PII spans in text.

All searches run in linear time, even on very long runs of letters or digits.
"""

import ipaddress
import re
import string
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from roomsift.llm.arrays import sizes_to_offsets

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban")

# Prefilter in RE2 syntax: a text must match this to contain any candidate.
PROMISING = r"(?i)[\p{Nd}@]|[\[({](?:at|dot)[\])}]| dot | at [^ .]+\.[^ ]|[a-f:]:[a-f:]"

# Character classes, ordered from a text boundary to the strongest signal that a value continues.
EDGE, SPACE, OTHER, LETTER, STOP, JOINER, DIGIT = range(7)

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_QUAD = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PLUS_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_OBFUSCATED_DOMAIN = re.compile(
    r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)[\w-]{1,63}(?:(?: ?[\[({]dot[\])}] ?| dot |\.)[\w-]{1,63}){1,8}",
    re.I,
)
_NAME = re.compile(r"[\w.%+-]+")
_LOOSE_QUAD = re.compile(
    r"[0-9](?<![0-9]{2})(?=([0-9]{0,2}(?:(?:\.|\[\.\])[0-9]{1,3}){3})(?![0-9]))"
)
_IPV6_CANDIDATE = re.compile(
    r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
)
_IBAN = re.compile(
    r"[A-Z](?<!\w\w)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
)
_TLD = re.compile(r"(?i)\b(?:com|org|net|edu|gov|info|[a-z]{2})$")

GROUP_SEPARATORS = " -./\xa0"
MAX_DIGIT_GROUPS = 6
DIGIT_COUNTS_BY_KIND = {
    "card": range(13, 20),
    "phone": range(7, 16),
    "national_id": (9, 13),
}

# Padding placed before and after each text when a batch is concatenated for searching.
_TEXT_PADDING = "\n\n"


class Span(NamedTuple):
    """A text span, with offsets in code points."""

    kind: str
    start: int
    end: int


def find_well_formed_spans(text: str) -> Iterator[Span]:
    """Yield well-formed email, IP, card and international phone spans, leftmost and non-overlapping per kind."""
    min_start = 0
    for match in _AT_DOMAIN.finditer(text):
        start = min_start + len(text[min_start : match.start()].rstrip(_LOCAL_PART))
        min_start = match.start()
        if start < match.start():
            min_start = match.end()
            yield Span("email", start, match.end())
    for match in _DOTTED_QUAD.finditer(text):
        if _has_valid_octets(match[0]):
            yield Span("ip", *match.span())
    for match in _DIGIT_RUN.finditer(text):
        if (
            16 <= len(digits := extract_digits(match[0])) <= 19
            and luhn_remainder(digits) == 0
        ):
            yield Span("card", *match.span())
    for match in _PLUS_NUMBER.finditer(text):
        if 8 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


class TextBatch:
    """Concatenated texts with their offsets (``starts``), code points (``codes``) and character ``classes``."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.whole = _TEXT_PADDING.join(["", *texts, ""])
        self.starts = sizes_to_offsets(
            [len(text) + len(_TEXT_PADDING) for text in texts]
        ) + len(_TEXT_PADDING)
        self.codes = np.frombuffer(self.whole.encode("utf-32-le"), "<u4")
        self._present = np.flatnonzero(np.bincount(self.codes))
        self.classes = self.table(_character_class, np.uint8).take(self.codes)
        self.classes[np.concatenate([self.starts - 1, self.starts - 2])] = EDGE

    def table(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Build a lookup table, indexed by code point, of ``func`` applied to each character in the batch."""
        values = np.zeros(self._present[-1] + 1, dtype)
        values[self._present] = np.array(
            [func(chr(code)) for code in self._present], dtype
        )
        return values


class Candidates(NamedTuple):
    """``PII_KINDS`` indices and ``TextBatch`` offsets. Only emails, IPs and IBANs can be ``well_formed``."""

    kind: np.ndarray
    start: np.ndarray
    end: np.ndarray
    well_formed: np.ndarray


def generate_candidates(texts: TextBatch) -> Candidates:
    """Return every span that loosely resembles PII. Spans overlap, and most are false positives."""
    matches = [
        (PII_KINDS.index(kind), *rest)
        for kind, *rest in _find_address_and_account_candidates(texts.whole)
    ]
    return Candidates(
        *np.hstack(
            [
                np.array(matches, np.int64).reshape(-1, 4).T,
                *_find_numeric_candidates(texts),
            ]
        )
    )


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of True values. The mask must start and end with False."""
    boundaries = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    return boundaries[::2], boundaries[1::2]


def _find_address_and_account_candidates(
    text: str,
) -> Iterator[tuple[str, int, int, bool]]:
    for match in _OBFUSCATED_DOMAIN.finditer(text):
        if local_part := _NAME.match(
            text[max(match.start() - 64, 0) : match.start()][::-1]
        ):
            yield "email", match.start() - local_part.end(), match.end(), bool(
                _TLD.search(match[0])
            )
    for match in _LOOSE_QUAD.finditer(text):
        yield "ip", match.start(), match.end(1), _has_valid_octets(
            match[0] + match[1].replace("[.]", ".")
        )
    for match in _IPV6_CANDIDATE.finditer(text):
        yield "ip", *match.span(), _is_ipv6(match[0])
    for match in _IBAN.finditer(text):
        yield "iban", *match.span(), iban_remainder(match[0]) == 1


def _find_numeric_candidates(texts: TextBatch) -> Iterator[np.ndarray]:
    """Yield sequences of adjacent digit groups whose total digit count fits a PII kind."""
    starts, ends = find_runs(texts.classes == DIGIT)
    digit_offsets = sizes_to_offsets(ends - starts)
    prev_codes = texts.codes[starts - 1]
    in_parens = (
        (prev_codes == ord("("))
        & (texts.codes[ends] == ord(")"))
        & (ends - starts <= 4)
    )
    starts = starts - (in_parens | (prev_codes == ord("+")))
    ends = ends + in_parens
    gaps = starts - np.roll(ends, 1)
    is_separated = (gaps == 1) & np.isin(
        texts.codes[starts - 1], list(map(ord, GROUP_SEPARATORS))
    )
    sequence_ids = np.cumsum(~((gaps == 0) | is_separated) | (prev_codes == ord("+")))
    for shift in range(min(MAX_DIGIT_GROUPS, len(sequence_ids))):
        first_groups = np.flatnonzero(
            sequence_ids[: len(sequence_ids) - shift] == sequence_ids[shift:]
        )
        digit_counts = (
            digit_offsets[first_groups + shift + 1] - digit_offsets[first_groups]
        )
        for kind, valid_counts in DIGIT_COUNTS_BY_KIND.items():
            matched = first_groups[np.isin(digit_counts, valid_counts)]
            yield np.stack(
                [
                    np.full(len(matched), PII_KINDS.index(kind)),
                    starts[matched],
                    ends[matched + shift],
                    0 * matched,
                ]
            )


def extract_digits(value: str) -> list[int]:
    """Return the decimal digits in a value, from any Unicode script."""
    return [int(character) for character in value if character.isdecimal()]


def luhn_remainder(digits: list[int]) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10


def thai_id_check_digit(digits: list[int]) -> int:
    """Compute the check digit of a Thai national ID from its first twelve digits."""
    return (11 - sum(digit * (13 - i) for i, digit in enumerate(digits[:12])) % 11) % 10


def iban_remainder(value: str) -> int:
    """Return the IBAN mod-97 checksum, which is 1 if the check digits are valid."""
    rotated = (value[4:] + value[:4]).replace(" ", "")
    return int("".join(str(int(character, 36)) for character in rotated)) % 97


def _has_valid_octets(address: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in address.split(".")
    )


def _is_ipv6(value: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(value))
    except ValueError:
        return False


def _character_class(character: str) -> int:
    checks = {
        SPACE: character.isspace(),
        LETTER: unicodedata.category(character)[0] in "LM",
        STOP: character in "./",
        JOINER: character in "+()-",
        DIGIT: character.isdecimal(),
    }
    return next(filter(checks.get, checks), OTHER)
