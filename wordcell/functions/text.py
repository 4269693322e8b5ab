"""Text normalisation and the token grammar, as Spark column expressions.

Everything here is a JVM-side expression (``translate``, ``regexp_extract_all``,
higher-order array functions), so tokenising stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-width ASCII variants U+FF01..U+FF5E map to ASCII 0x21..0x7E, the ideographic
# space U+3000 maps to a space, and upper-case letters (either width) fold to lower case.
_FULLWIDTH_FIRST, _FULLWIDTH_LAST, _FULLWIDTH_SHIFT = 0xFF01, 0xFF5E, 0xFEE0
_IDEOGRAPHIC_SPACE = "　"


def _fold_table() -> tuple[str, str]:
    src, dst = [], []
    for code in range(_FULLWIDTH_FIRST, _FULLWIDTH_LAST + 1):
        src.append(chr(code))
        dst.append(chr(code - _FULLWIDTH_SHIFT).lower())
    src.append(_IDEOGRAPHIC_SPACE)
    dst.append(" ")
    for code in range(ord("A"), ord("Z") + 1):
        src.append(chr(code))
        dst.append(chr(code).lower())
    return "".join(src), "".join(dst)


FOLD_FROM, FOLD_TO = _fold_table()

# Token grammar: letter runs, numbers with inner ',' or '.', and mixed runs.
ALPHA = "[a-z]+"
NUM = "[0-9](?:[0-9,.]*[0-9])?"
MIXED = "[a-z0-9][a-z0-9#&+.@_-]*"

# Characters that form CJK runs, as inclusive code-point ranges: kana, CJK
# extension A, unified ideographs, Hangul syllables, compatibility ideographs.
CJK_RANGES = [(0x3040, 0x30FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xAC00, 0xD7AF), (0xF900, 0xFAFF)]
CJK_CLASS = "".join(f"{chr(lo)}-{chr(hi)}" for lo, hi in CJK_RANGES)
CJK_RUN = f"[{CJK_CLASS}]+"
CJK_WORD = f"^[{CJK_CLASS}]+$"

# Words that share no character: a number with a comma in it, or else a run of letters, digits and joining
# signs that ends with a letter, digit, '#' or '+'.
WHOLE = "[0-9][0-9.]*,[0-9,.]*[0-9]|[a-z0-9](?:[a-z0-9#&+.@_-]*[a-z0-9#+])?"

# Chinese numerals, plain and as used on documents, and the measure words that can follow a number.
NUMERALS = "一二两三四五六七八九十零壹贰叁肆伍陆柒捌玖拾百千万亿佰仟萬億兆卅廿"
UNITS = ["公里", "公斤", "人次", "个", "只", "条", "张", "本", "次", "年", "月", "日", "天", "人", "元", "米", "里", "斤"]
# Commas and points that are not inside a number.
_LOOSE_MARKS = "(?<![0-9,.])[,.]+|[,.]++(?![0-9])"
QUANTITY = f"([0-9,.{NUMERALS}]+)({'|'.join(UNITS)})?"

_ALPHA_OR_NUM = f"^(?:{ALPHA}|{NUM})$"

# Dictionary entries are trimmed of control characters, spaces and the BOM.
_EDGE_JUNK = r"^[\x00-\x20\x{FEFF}]+|[\x00-\x20\x{FEFF}]+\z"


def normalize_text(col: Column | str) -> Column:
    """Fold full-width forms, the ideographic space and upper case in one ``translate``."""
    return F.translate(F.col(col) if isinstance(col, str) else col, FOLD_FROM, FOLD_TO)


def latin_tokens(norm: Column) -> Column:
    """Array of letter, number and mixed tokens of a normalised string.

    Each pattern is matched on its own, leftmost-longest without overlap; a mixed
    match that is wholly letters or wholly a number is already counted and dropped.
    """
    alpha = F.regexp_extract_all(norm, F.lit(ALPHA), 0)
    num = F.regexp_extract_all(norm, F.lit(NUM), 0)
    mixed = F.filter(F.regexp_extract_all(norm, F.lit(MIXED), 0), lambda t: ~t.rlike(_ALPHA_OR_NUM))
    return F.concat(alpha, num, mixed)


def whole_tokens(norm: Column) -> Column:
    """Array of the words of a normalised string outside its CJK runs, none of which overlap."""
    return F.regexp_extract_all(norm, F.lit(WHOLE), F.lit(0))


def quantity_phrases(norm: Column) -> Column:
    """Array of the numbers of a normalised string, in digits or Chinese numerals, each with the measure word
    directly after it, if any."""
    return F.regexp_extract_all(F.regexp_replace(norm, _LOOSE_MARKS, " "), F.lit(QUANTITY), F.lit(0))


def cjk_runs(norm: Column) -> Column:
    """Array of the maximal CJK runs of a normalised string."""
    return F.regexp_extract_all(norm, F.lit(CJK_RUN), 0)


def clean_dictionary_word(col: Column | str) -> Column:
    """Normalise a dictionary entry like text, then trim edge junk."""
    return F.regexp_replace(normalize_text(col), _EDGE_JUNK, "")


def is_cjk_word(col: Column | str) -> Column:
    """True when every character of the word can appear inside a CJK run."""
    return (F.col(col) if isinstance(col, str) else col).rlike(CJK_WORD)
