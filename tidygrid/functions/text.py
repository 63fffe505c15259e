"""Normalise free-text labels into comparison keys."""

import unicodedata
from collections.abc import Iterable
from functools import cache
from itertools import accumulate, chain, groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidygrid.functions import ColumnOrName

# Every character with the Unicode property White_Space; Spark's own trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Only Unicode planes 0-2 and 14 contain combining marks or decompositions.
_UNICODE_PLANES = (range(0x30000), range(0xE0000, 0xF0000))

# Hangul syllables are ordered by their leading, vowel and optional trailing jamo.
_HANGUL_SYLLABLES = range(0xAC00, 0xD7A4)
_LEADS = range(0x1100, 0x1113)
_VOWELS = range(0x1161, 0x1176)
_TRAILS = range(0x11A8, 0x11C3)

# Offsets are encoded as code points relative to this base, which avoids the surrogate range.
_OFFSET_BASE = 0xF0000


class _FoldingTables(NamedTuple):
    """Lookup tables for applying NFKD and stripping combining marks with Spark functions.

    `singles` translate to `results`; those without a counterpart are deleted. Characters with
    multi-character decompositions match the `growing` regex, and the `pieces` regex splits each
    into its own token. Except for Hangul, they are listed in `ligatures` and translate to
    `offsets` into the newline-delimited `expansions`.
    """

    singles: str
    results: str
    growing: str
    pieces: str
    ligatures: str
    offsets: str
    expansions: bytes
    longest_line: int


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def folded(text: ColumnOrName) -> Column:
    """Trim, lowercase and NFKD-normalise text, then strip combining marks.

    Two names match if they fold to the same key. Spark has no normalisation function, but without
    the marks NFKD can be applied per character in constant time. Multi-character decompositions
    such as ligatures are expanded from a lookup table, then one `translate` maps all characters.
    """
    tables = _build_folding_tables()
    lowered = F.lower(trimmed(text))
    tokens = F.regexp_extract_all(lowered, F.lit(tables.pieces), 0)
    expanded = F.when(
        lowered.rlike(tables.growing),
        F.array_join(F.transform(tokens, _expand_character), ""),
    )
    normalized = F.translate(
        expanded.otherwise(lowered), tables.singles, tables.results
    )
    return F.when(F.octet_length(text) == F.length(text), lowered).otherwise(normalized)


def fold_name(name: str) -> str:
    """Normalise a Python string like `folded`, for comparison with a key column."""
    return _strip_marks(name.strip(WHITE_SPACE).lower())


def header_key(header: ColumnOrName) -> Column:
    """Normalise a header and remove its footnote asterisks."""
    return trimmed(F.replace(folded(header), F.lit("*")))


def _strip_marks(text: str) -> str:
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(char for char in decomposed if not _is_mark(char))


def _is_mark(character: str) -> bool:
    return unicodedata.category(character)[0] == "M"


@cache
def _build_folding_tables() -> _FoldingTables:
    """Build the folding lookup tables from Python's Unicode database."""
    characters = map(chr, chain(*_UNICODE_PLANES))
    replacements = {
        c: _strip_marks(c)
        for c in characters
        if unicodedata.decomposition(c) or _is_mark(c)
    }
    expansions = {
        ord(c): f"{result}\n".encode()
        for c, result in replacements.items()
        if len(result) > 1
    }
    offsets = accumulate(map(len, expansions.values()), initial=_OFFSET_BASE)
    single_chars = [
        c
        for size in (1, 0)
        for c, result in replacements.items()
        if len(result) == size
    ]

    # Java checks character class ranges sequentially, so prefilter with a short class to skip
    # Latin text quickly.
    expansion_class = _character_class([*expansions, *_HANGUL_SYLLABLES])
    prefilter_class = (
        _character_class(cp for cp in expansions if cp < 0x100) + "\u0100-\U0010ffff"
    )
    return _FoldingTables(
        singles="".join(single_chars),
        results="".join(replacements[char] for char in single_chars),
        growing=f"(?=[{prefilter_class}])[{expansion_class}]",
        pieces=f"[^{prefilter_class}]+|(?s:.)",
        ligatures="".join(map(chr, expansions)),
        offsets="".join(map(chr, offsets)),
        expansions=b"".join(expansions.values()),
        longest_line=max(map(len, expansions.values())),
    )


def _character_class(code_points: Iterable[int]) -> str:
    runs = groupby(enumerate(sorted(set(code_points))), lambda pair: pair[1] - pair[0])
    ranges = ([chr(cp) for _, cp in run] for _, run in runs)
    return "".join(f"{run[0]}-{run[-1]}" for run in ranges)


def _expand_character(piece: Column) -> Column:
    """Expand a character to its multi-character decomposition; leave other tokens unchanged."""
    tables = _build_folding_tables()
    first_char = F.left(piece, F.lit(1))
    offset = F.translate(first_char, tables.ligatures, tables.offsets)
    start = F.ascii(offset) - (_OFFSET_BASE - 1)
    lines = F.substring(F.lit(tables.expansions), start, tables.longest_line).cast(
        "string"
    )
    syllable_index = F.ascii(first_char) - _HANGUL_SYLLABLES[0]
    return (
        F.when(offset != first_char, F.substring_index(lines, "\n", 1))
        .when(
            (syllable_index >= 0) & (syllable_index < len(_HANGUL_SYLLABLES)),
            _decompose_hangul(syllable_index),
        )
        .otherwise(piece)
    )


def _decompose_hangul(syllable_index: Column) -> Column:
    def get_jamo(code_points: range, index: Column) -> Column:
        return F.substring(
            F.lit("".join(map(chr, code_points))), index.cast("int") + 1, 1
        )

    trail_count = len(_TRAILS) + 1
    return F.concat(
        get_jamo(_LEADS, syllable_index / (trail_count * len(_VOWELS))),
        get_jamo(_VOWELS, F.floor(syllable_index / trail_count) % len(_VOWELS)),
        get_jamo(_TRAILS, F.pmod(syllable_index - 1, trail_count)),
    )
