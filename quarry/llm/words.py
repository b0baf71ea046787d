"""Words of whole texts: runs of characters that are no ASCII white space."""

from __future__ import annotations

import re

_WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lower_ascii(text: str) -> str:
    """A-Z in lower case; every other character stays as it is."""
    return text.encode().lower().decode()


def words(text: str | None) -> list[str]:
    return _WORDS.findall(text) if text else []
