"""Extract identifiers and their context patterns from a text in linear time."""

import re
from collections.abc import Iterator

import pyarrow as pa

KINDS = ["email", "ip", "card", "phone"]

MENTION_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("value", pa.string()),
        ("patterns", pa.list_(pa.string())),
    ]
)

# Fixed PII formats. The lookbehinds don't affect matches; they skip start positions that must fail.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_AT_RUN_START = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Candidate identifiers: grouped digits, or a token containing a digit or an at sign.
_CANDIDATE = re.compile(
    r"(?<![\w@.%+-])(?:[+(]{0,2}[0-9](?:[ ().-]{0,2}[0-9]){5,}(?![\w@])"
    r"|(?=[\w.%+-]*?[0-9@])[\w@.%+-]{5,}\w)"
)
_CONTEXT_WORD = re.compile(r"\W*\w+")
_CONTEXT_CHARS = 48
_DIGITS_AS_ZERO = str.maketrans("123456789", "0" * 9)


def find_mentions(text: str) -> list[tuple]:
    """Return the fixed-format matches, followed by the remaining candidates with a null kind."""
    spans = list(find_formatted_spans(text))
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    for match in _CANDIDATE.finditer(text):
        if covered.find(1, *match.span()) < 0:
            spans.append((None, *match.span()))
    return [
        (kind, a, b, text[a:b], _context_patterns(text, a, b)) for kind, a, b in spans
    ]


def find_formatted_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind, skipping any that fail validation."""
    end = 0
    while match := _EMAIL.match(text, end) or _EMAIL_AT_RUN_START.search(text, end):
        end = match.end()
        yield "email", match.start(), end
    for match in _IP.finditer(text):
        if all(map(_is_octet, match[0].split("."))):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        if 12 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def _is_octet(part: str) -> bool:
    significant_digits = part.lstrip("0") or "0"
    return len(significant_digits) <= 3 and int(significant_digits) <= 255


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + doubled_sum) % 10 == 0


def _context_patterns(text: str, start: int, end: int) -> list[str]:
    """Build placeholder patterns with one or two words before, one on each side, or two after."""
    placeholder = f"<{_classify_identifier(text[start:end])}>"
    words_before = [
        word[::-1]
        for word in _context_words(text[max(start - _CONTEXT_CHARS, 0) : start][::-1])
    ]
    words_after = _context_words(text[end : end + _CONTEXT_CHARS])
    return [
        "".join(
            [*words_before[:num_before][::-1], placeholder, *words_after[:num_after]]
        )
        for num_before, num_after in ((1, 0), (2, 0), (1, 1), (0, 2))
        if num_before <= len(words_before) and num_after <= len(words_after)
    ]


def _context_words(context: str) -> list[str]:
    """Return the normalised words up to the first newline, each with its leading punctuation."""
    line = context.partition("\n")[0]
    return _CONTEXT_WORD.findall(line.lower().translate(_DIGITS_AS_ZERO))


def _classify_identifier(value: str) -> str:
    if "@" in value:
        return "address"
    return "code" if any(map(str.isalpha, value)) else "number"
