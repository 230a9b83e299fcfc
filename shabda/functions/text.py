"""Text cleaning as native Spark column expressions.

Every function takes a column (or column name) and returns a column, so a whole table is
cleaned inside one projection that stays in the JVM. The regular expressions spell their
character classes out instead of using ``\\w`` or ``\\s``: Java's shorthand classes are
ASCII-only, while the cleaning rules are defined on Unicode categories.

Three cleaning profiles are offered because the three production jobs clean differently:

* ``clean_basic``      for the logistic models: social tokens and punctuation removed,
                       vowel signs removed too (they are not word characters), lower-cased.
* ``clean_normalized`` for the normalising logistic variant: Marathi spellings unified,
                       social tokens removed, punctuation, emoji and vowel signs kept.
* ``clean_devanagari`` for the Naive Bayes model: links, tags and emoji removed, only
                       Devanagari and basic punctuation kept, white space squeezed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as a character-class body: TAB to CR, U+001C-001F, NEL and the Unicode
# separators Zs, Zl and Zp (NBSP and U+3000 included; U+200B and U+FEFF are not spaces).
WS = r"\t-\r\x{1C}-\x{1F}\x{85}\p{Z}"

# Word characters: letters, numbers and underscore. Combining marks such as Devanagari
# vowel signs, virama and nukta are not word characters.
WORD = r"\p{L}\p{N}_"

# http links, @mentions and ASCII #hashtags, deleted in one left-to-right pass.
SOCIAL = rf"http[^{WS}]+|@[{WORD}]+|#[A-Za-z0-9_]+"
# Links starting with http or www, up to the next white space (case-sensitive).
URL = rf"(?:http|www)[^{WS}]+"
# Mentions and hashtags in any script; a tag ends at its first non-word character.
TAG = rf"[@#][{WORD}]+"
# Emoji and symbol code-point ranges that are deleted.
EMOJI = r"[\x{24C2}-\x{1F251}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}]+"
# Anything that is neither a word character nor white space.
NONWORD = rf"[^{WORD}{WS}]"
# Anything outside the Devanagari block, white space and the marks . , ! ?
NON_DEVANAGARI = rf"[^\x{{900}}-\x{{97F}}{WS}.,!?]"
# Runs of white space.
SPACES = rf"[{WS}]+"
# White space at either end of the text.
TRIM = rf"\A[{WS}]+|[{WS}]+\z"
# The chat page's trim: TAB to CR, U+FEFF and the Unicode separators.
PAGE_TRIM = r"\A[\t-\r\x{FEFF}\p{Z}]+|[\t-\r\x{FEFF}\p{Z}]+\z"

# Marathi normalisation, applied in this order.
# Rule 1: invisible characters that are deleted (BOM, U+FFFE, word joiner, soft hyphen,
# ZWNJ, ZWJ), and characters that become a space (zero-width space, NBSP).
NORM_DELETED = "\ufeff\ufffe\u2060\u00ad\u200c\u200d"
NORM_TO_SPACE = "\u200b\u00a0"
# Rule 2: punctuation. Curly double quotes become '"', the en dash '-', acute accent and
# curly single quotes an apostrophe; then two apostrophes become '"', the em dash ' - '
# and the ellipsis '...'.
NORM_DOUBLE_QUOTES = "\u201c\u201d\u201e"
NORM_EN_DASH = "\u2013"
NORM_SINGLE_QUOTES = "\u00b4\u2018\u2019\u201a"
NORM_EM_DASH = ("\u2014", " - ")
NORM_ELLIPSIS = ("\u2026", "...")
NORM_TWO_APOSTROPHES = ("''", '"')
# Rule 3: the Marathi letter candra E (U+0972) is written as the letter E (U+090F).
NORM_CANDRA_E = ("\u0972", "\u090f")
# Rule 4: precomposed nukta letters and their base letters; each becomes base + nukta.
NUKTA = "\u093c"
NUKTA_LETTERS = {
    "\u0929": "\u0928",
    "\u0931": "\u0930",
    "\u0934": "\u0933",
    "\u0958": "\u0915",
    "\u0959": "\u0916",
    "\u095a": "\u0917",
    "\u095b": "\u091c",
    "\u095c": "\u0921",
    "\u095d": "\u0922",
    "\u095e": "\u092b",
    "\u095f": "\u092f",
}
# Rule 5: a colon right after a Devanagari character becomes the visarga (U+0903); a
# vertical bar becomes the danda (U+0964).
NORM_VISARGA_COLON = (r"(?<=[\x{900}-\x{97F}]):", "\u0903")
NORM_DANDA = ("|", "\u0964")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit_replace(c: Column, search: str, replacement: str) -> Column:
    return F.replace(c, F.lit(search), F.lit(replacement))


def coerce_text(c: Column | str) -> Column:
    """Cast to string; a missing value becomes the word 'nan'."""
    return F.coalesce(_col(c).cast("string"), F.lit("nan"))


def strip_social(c: Column | str) -> Column:
    """Delete http links, @mentions and ASCII #hashtags; www links stay."""
    return F.regexp_replace(_col(c), SOCIAL, "")


def strip_urls(c: Column | str) -> Column:
    """Delete links that start with http or www, up to the next white space."""
    return F.regexp_replace(_col(c), URL, "")


def strip_tags(c: Column | str) -> Column:
    """Delete @mentions and #hashtags in any script."""
    return F.regexp_replace(_col(c), TAG, "")


def strip_emoji(c: Column | str) -> Column:
    """Delete characters in the fixed emoji and symbol ranges."""
    return F.regexp_replace(_col(c), EMOJI, "")


def strip_nonword(c: Column | str) -> Column:
    """Delete everything but word characters and white space (vowel signs go too)."""
    return F.regexp_replace(_col(c), NONWORD, "")


def keep_devanagari(c: Column | str) -> Column:
    """Keep only Devanagari, white space and the marks . , ! ?"""
    return F.regexp_replace(_col(c), NON_DEVANAGARI, "")


def squeeze_whitespace(c: Column | str) -> Column:
    """Collapse white-space runs to one space and trim both ends."""
    return F.trim(F.regexp_replace(_col(c), SPACES, " "))


def trim_whitespace(c: Column | str) -> Column:
    """Trim Unicode white space at both ends; inner runs stay."""
    return F.regexp_replace(_col(c), TRIM, "")


def trim_lower(c: Column | str) -> Column:
    """Trim Unicode white space at both ends, then lower-case."""
    return F.lower(trim_whitespace(c))


def page_trim(c: Column | str) -> Column:
    """Trim as the chat page's input box does (TAB to CR, U+FEFF, separators)."""
    return F.regexp_replace(_col(c), PAGE_TRIM, "")


def _translate_table() -> tuple[str, str]:
    """Single-character rules of normalisation steps 1 to 3 as a translate() table.

    Characters listed after the end of the replacement string are deleted.
    """
    mapping: dict[str, str] = {}
    for ch in NORM_TO_SPACE:
        mapping[ch] = " "
    for ch in NORM_DOUBLE_QUOTES:
        mapping[ch] = '"'
    mapping[NORM_EN_DASH] = "-"
    for ch in NORM_SINGLE_QUOTES:
        mapping[ch] = "'"
    mapping[NORM_CANDRA_E[0]] = NORM_CANDRA_E[1]
    matching = "".join(mapping) + NORM_DELETED
    replacement = "".join(mapping.values())
    return matching, replacement


def normalize_marathi(c: Column | str) -> Column:
    """Unify Marathi spellings and invisible characters with the ordered rule set.

    Rules 1-3 (deletions, space-like characters, quotes, dashes, candra E) are
    single-character maps and run as one ``translate``; multi-character replacements
    follow in rule order. The visarga rule looks at the character before the colon in
    the text as it stands before rule 5, so it runs before the bar becomes a danda.
    """
    matching, replacement = _translate_table()
    out = F.translate(_col(c), matching, replacement)
    out = _lit_replace(out, *NORM_TWO_APOSTROPHES)
    out = _lit_replace(out, *NORM_EM_DASH)
    out = _lit_replace(out, *NORM_ELLIPSIS)
    for letter, base in NUKTA_LETTERS.items():
        out = _lit_replace(out, letter, base + NUKTA)
    out = F.regexp_replace(out, NORM_VISARGA_COLON[0], NORM_VISARGA_COLON[1])
    out = _lit_replace(out, *NORM_DANDA)
    return out


def clean_basic(c: Column | str) -> Column:
    """Basic profile: 'nan' for missing, strip social tokens and non-word characters,
    trim and lower-case."""
    return trim_lower(strip_nonword(strip_social(coerce_text(c))))


def clean_normalized(c: Column | str) -> Column:
    """Normalising profile: 'nan' for missing, normalise Marathi, strip social tokens,
    trim and lower-case. Punctuation, emoji and vowel signs survive."""
    return trim_lower(strip_social(normalize_marathi(coerce_text(c))))


def clean_devanagari(c: Column | str) -> Column:
    """Devanagari profile: strip links, tags and emoji, keep Devanagari and . , ! ?,
    squeeze white space. Null stays null; no lower-casing."""
    return squeeze_whitespace(keep_devanagari(strip_emoji(strip_tags(strip_urls(c)))))


PROFILES = {
    "basic": clean_basic,
    "normalized": clean_normalized,
    "devanagari": clean_devanagari,
}


def clean(c: Column | str, profile: str) -> Column:
    """Apply a named cleaning profile."""
    try:
        return PROFILES[profile](c)
    except KeyError:
        raise ValueError(f"unknown cleaning profile {profile!r}; use one of {sorted(PROFILES)}") from None
