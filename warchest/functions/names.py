"""Parse personal names filed as ``SURNAME, GIVEN MIDDLE`` or ``GIVEN MIDDLE SURNAME``, with optional titles."""

from __future__ import annotations

import unicodedata

# Honorifics and degrees do not help identify a person, but generational suffixes do.
TITLES = (
    "MR",
    "MRS",
    "MS",
    "MISS",
    "MX",
    "DR",
    "PROF",
    "REV",
    "HON",
    "CAPT",
    "COL",
    "MD",
    "PHD",
    "DDS",
    "ESQ",
    "CPA",
)
GENERATIONAL_SUFFIXES = ("JR", "SR", "II", "III", "IV")

_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xC0, 0x180))
    if letter.isupper() and (base := unicodedata.normalize("NFD", letter)[0]) != letter
}


def normalize_name(text: str) -> str:
    """Uppercase ``text`` and strip accents and all punctuation except commas. An empty result becomes null."""
    unaccented = f"translate(upper({text}), '{''.join(_BASE_LETTERS)}.\\'’', '{''.join(_BASE_LETTERS.values())}')"
    return (
        rf"nullif(trim(regexp_replace({unaccented}, r'[^\p{{L}}\p{{N}},]+', ' ')), '')"
    )


def extract_generational_suffix(normalized_name: str) -> str:
    """Extract the generational suffix, if any, from the output of ``normalize_name``."""
    return rf"nullif(regexp_extract({normalized_name}, r'[ ,]({'|'.join(GENERATIONAL_SUFFIXES)})(?![^ ,])'), '')"


def parse_name_parts(normalized_name: str) -> str:
    """Split the output of ``normalize_name`` into an array of surname, given name and other names.

    Titles, generational suffixes and trustee designations are removed.
    """
    affix_pattern = "|".join(TITLES + GENERATIONAL_SUFFIXES)
    noise_pattern = rf"\A(?:{'|'.join(TITLES)}) |(?<=[ ,])(?:{affix_pattern})(?![^ ,])|[ ,](?:AS )?(?:TRUSTEE|TTEE)\b.*"
    stripped = f"btrim(regexp_replace({normalized_name}, r'{noise_pattern}', ''), ' ,')"
    surname_first = rf"regexp_replace({stripped}, r'\A([^,]+) ([^ ,]+)\z', '$2,$1')"
    # Spaces before the first comma belong to the surname, as in DE LA CRUZ.
    return rf"split(regexp_replace({surname_first}, r'\G([^ ,]*+) ', '$1'), '[ ,]+')"
