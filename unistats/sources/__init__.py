"""Readers for the input tables and text files, and the text report sink."""

from unistats.sources.tables import (
    EXAM_LINES_SCHEMA,
    EXAM_RESULTS_SCHEMA,
    PUBLICATION_LINES_SCHEMA,
    read_exam_results,
    read_record_lines,
    read_text_lines,
    table_path,
)

__all__ = [
    "EXAM_LINES_SCHEMA",
    "EXAM_RESULTS_SCHEMA",
    "PUBLICATION_LINES_SCHEMA",
    "read_exam_results",
    "read_record_lines",
    "read_text_lines",
    "table_path",
]
