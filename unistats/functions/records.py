"""Column expressions over parsed records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from unistats.functions.text import is_int32_text


def grade_value(grade_text: Column) -> Column:
    """The integer value of a grade text, NULL unless it is a valid 32-bit integer text."""
    return F.when(is_int32_text(grade_text), grade_text.try_cast("int"))


def subject_term_label(subject: Column, term: Column) -> Column:
    """``subject&term``, a display label for reports (grouping uses the two columns)."""
    return F.concat_ws("&", subject, term)


def coauthor_count(authors: Column) -> Column:
    """Author fields minus one, duplicates counted; NULL authors give NULL, ``[]`` gives -1."""
    return F.when(authors.isNotNull(), F.size(authors) - 1)


def grade_indicator(grade: Column, value: int) -> Column:
    """1 when ``grade`` equals ``value``, else 0."""
    return F.when(grade == value, 1).otherwise(0)
