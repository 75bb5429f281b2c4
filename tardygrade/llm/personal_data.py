"""Pattern-based detection of personal data (PII). Each pattern runs in linear time.

Matches of the same kind are leftmost and non-overlapping. A match that fails validation is
discarded without retrying its substrings.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence

from tardygrade.llm.words import merge_spans

Span = tuple[str, int, int]

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "protected")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def find_entities(text: str, protected: Sequence[str] = ()) -> list[Span]:
    """Return (kind, start, end) spans for all PII and ``protected`` phrases, ignoring case."""
    spans = [("email", *span) for span in _find_emails(text)]
    if any(digit in text for digit in string.digits):
        detectors = (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        )
        for kind, pattern, is_valid in detectors:
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    if protected:
        phrases = "|".join(map(re.escape, sorted(protected, key=len, reverse=True)))
        matches = re.finditer(rf"(?<!\w)(?:{phrases})(?!\w)", text, re.IGNORECASE)
        spans += [("protected", *match.span()) for match in matches]
    return spans


def normalize_entity(kind: str, mention: str) -> str:
    """Return a canonical key for an entity, independent of case or number formatting."""
    return f"{kind}:{_extract_digits(mention) if kind in ('card', 'phone') else mention.lower()}"


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Mask ``spans`` with newlines, which cannot be part of any pattern match or term."""
    parts, cursor = [], 0
    for start, end in merge_spans(span[1:] for span in spans):
        parts += [text[cursor:start], "\n" * (end - start)]
        cursor = end
    return "".join(parts) + text[cursor:]


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching each domain and scanning backwards for the local part.

    Matching the local part first would take quadratic time on long words.
    """
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        at_pos = domain.start()
        start = min_start + len(text[min_start:at_pos].rstrip(_MAILBOX_CHARACTERS))
        if start < at_pos:
            yield start, domain.end()
        min_start = domain.end() if start < at_pos else at_pos + 1


def _extract_digits(mention: str) -> str:
    return _NOT_DIGITS.sub("", mention)


def _is_ip(mention: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in mention.split("."))


def _is_card(mention: str) -> bool:
    digits = _extract_digits(mention)
    luhn_terms = (
        int(digit) * (1 + idx % 2) for idx, digit in enumerate(reversed(digits))
    )
    return (
        12 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0
    )


def _is_phone(mention: str) -> bool:
    return 9 <= len(_extract_digits(mention)) <= 15
