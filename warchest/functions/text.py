"""SQL expressions for repairing and cleaning raw lines and normalizing names."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase


def strip_invalid_utf8(raw: str) -> str:
    """Convert bytes or text to valid UTF-8, dropping undecodable bytes and replacement characters (U+FFFD)."""
    return f"replace(make_valid_utf8(CAST({raw} AS STRING)), '\N{REPLACEMENT CHARACTER}', '')"


def line_text(raw: str) -> str:
    """Decode a raw line as valid UTF-8 and strip the single trailing carriage return left by a CRLF line ending."""
    text = strip_invalid_utf8(raw)
    return rf"if(endswith({text}, '\r'), substr({text}, 1, length({text}) - 1), {text})"


def clean_line(raw: str) -> str:
    """Apply ``line_text``, remove one comma directly before each pipe, then remove all ASCII quotes."""
    return rf"""replace(replace(replace({line_text(raw)}, ',|', '|'), '"', ''), '\'', '')"""


def is_nonblank_line(raw: str) -> str:
    """Check that a line is not empty or all spaces after cleaning. Short-circuits for lines containing a pipe."""
    return f"(contains(CAST({raw} AS STRING), '|') OR trim({clean_line(raw)}) != '')"


def ascii_upper(text: str, without: str = "") -> str:
    """Uppercase the ASCII letters in ``text`` and remove the characters in ``without``. Accents are preserved."""
    return f"translate({text}, '{ascii_lowercase}{without}', '{ascii_uppercase}')"


def zip5(zip_code: str) -> str:
    """Return the five-character ZIP code without its optional four-digit extension."""
    return f"substr({zip_code}, 1, 5)"
