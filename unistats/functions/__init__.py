"""Column expressions shared by the operators."""

from unistats.functions.records import (
    coauthor_count,
    grade_indicator,
    grade_value,
    subject_term_label,
)
from unistats.functions.text import (
    drop_trailing_cr,
    field_after_first,
    field_before_first,
    is_int32_text,
    is_plain_digits,
    split_dropping_trailing_empty,
)

__all__ = [
    "coauthor_count",
    "grade_indicator",
    "grade_value",
    "subject_term_label",
    "drop_trailing_cr",
    "field_after_first",
    "field_before_first",
    "is_int32_text",
    "is_plain_digits",
    "split_dropping_trailing_empty",
]
