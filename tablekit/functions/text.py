"""Text helpers with the semantics the loads and reports need.

Every helper returns a Column built from Spark's own string functions; nothing runs in Python
per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A word is a maximal run of letters and digits; every other run separates words.
_WORD_OR_GAP = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: ColumnOrName) -> Column:
    """Treat the empty string as a missing value; other text (blanks included) is kept."""
    return F.nullif(_col(c), F.lit(""))


def initcap_words(c: ColumnOrName) -> Column:
    """Capitalise each word: first character upper case, the rest lower case.

    Unlike Spark's ``initcap``, any character that is not a letter or digit separates words,
    so ``'mary-ann o'`` becomes ``'Mary-Ann O'``. Separators and blanks are kept as they are.
    """
    pieces = F.regexp_extract_all(_col(c), F.lit(_WORD_OR_GAP), F.lit(0))
    return F.array_join(
        F.transform(pieces, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))),
        "",
    )


def shortest_decimal_text(c: ColumnOrName) -> Column:
    """Write a decimal as its shortest text: no trailing fractional zeros, no bare point,
    no zero before the point (4000.00 -> '4000', 4200.50 -> '4200.5', 0.50 -> '.5')."""
    s = _col(c).cast("string")
    s = F.regexp_replace(s, r"(\.\d*?[1-9])0+$", "$1")
    s = F.regexp_replace(s, r"\.0*$", "")
    return F.regexp_replace(s, r"^(-?)0\.", "$1.")


def money_mask(c: ColumnOrName, width: int = 15, overflow_at: int = 1_000_000_000) -> Column:
    """Format an amount with thousands separators and two decimals, right-aligned.

    Rounds halves away from zero, keeps the minus sign, drops the zero before the point
    (0.5 -> '.50') and pads with blanks on the left to ``width``. An amount whose rounded
    absolute value reaches ``overflow_at`` is shown as ``width`` '#' characters.
    """
    x = _col(c)
    rounded = F.round(x, 2)
    text = F.regexp_replace(F.format_number(rounded, 2), r"^(-?)0\.", "$1.")
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.abs(rounded) >= F.lit(overflow_at), F.lit("#" * width))
        .otherwise(F.lpad(text, width, " "))
    )


def pad_or_cut(c: ColumnOrName, width: int, fill: str = " ", side: str = "right") -> Column:
    """Fill text to ``width`` characters on one side, or cut it to its first ``width``
    characters. Empty or missing text gives NULL."""
    x = blank_to_null(c)
    return F.rpad(x, width, fill) if side == "right" else F.lpad(x, width, fill)


def remove_chars(c: ColumnOrName, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``; an empty result is NULL."""
    x = _col(c)
    for ch in chars:
        x = F.replace(x, F.lit(ch), F.lit(""))
    return F.nullif(x, F.lit(""))
