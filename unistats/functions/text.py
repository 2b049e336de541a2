"""Text column expressions for the delimited record formats.

Both record formats are ``owner TAB item;item;...`` with items split further
on ``,`` or ``:``. Splitting follows one rule everywhere: split on the literal
separator and drop trailing empty pieces, so ``''`` and ``';;'`` give ``[]``,
``'a;;'`` gives ``['a']`` and ``';a'`` gives ``['', 'a']``. All helpers are
built-in Spark expressions, so they stay on the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the absolute end of input; ``$`` would also match before a final
# line terminator and so could eat separators that precede a stray CR.
_END = r"\z"


def drop_trailing_cr(text: Column) -> Column:
    """Remove one trailing carriage return, as left by CRLF files."""
    return F.regexp_replace(text, "\r" + _END, "")


def split_dropping_trailing_empty(text: Column, sep: str) -> Column:
    """Split ``text`` on the one-character ``sep`` and drop trailing empty pieces.

    NULL stays NULL. Text made only of separators (or empty text) gives an
    empty array, never ``['']``.
    """
    quoted = re.escape(sep)
    stripped = F.rtrim(text, F.lit(sep))
    return F.when(stripped.isNull(), F.lit(None).cast("array<string>")).when(
        stripped == "", F.array().cast("array<string>")
    ).otherwise(F.split(stripped, quoted, -1))


def field_before_first(text: Column, sep: str) -> Column:
    """Text before the first ``sep``; the whole text if there is none."""
    return F.substring_index(text, sep, 1)


def field_after_first(text: Column, sep: str) -> Column:
    """Text between the first and second ``sep``; NULL if there is no ``sep``."""
    return F.get(F.split(text, re.escape(sep), 3), 1)


def is_int32_text(text: Column) -> Column:
    """True when ``text`` is an optional sign and ASCII digits within 32-bit range.

    Spaces, decimal points, letters and empty text are rejected; leading zeros
    are accepted (``'08'`` is 8).
    """
    return F.coalesce(
        text.rlike(r"^[+-]?[0-9]+" + _END) & text.try_cast("int").isNotNull(), F.lit(False)
    )


def is_plain_digits(text: Column) -> Column:
    """True when ``text`` is one or more ASCII digits and nothing else."""
    return F.coalesce(text.rlike(r"^[0-9]+" + _END), F.lit(False))
