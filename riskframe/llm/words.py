"""Splitting texts into words, fast, inside Python tasks."""

from __future__ import annotations

#: Bytes of A-Z in lower case; signs and control characters as spaces; digits and everything beyond ASCII unchanged.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case (A-Z) words of letters, digits and non-ASCII characters; none for null."""
    return text.encode().translate(PLAIN).split() if text else []


def raw_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, unchanged; none for null."""
    return text.encode().split() if text else []
