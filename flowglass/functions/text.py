"""Column expressions for parsing and cleaning delimited text.

Whitespace always means ASCII whitespace: non-breaking and other Unicode spaces are treated as ordinary characters.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

COMMA = ","
TAB = "\t"

# Maximum code length, in characters, for each bucket. Anything longer is LONG.
LENGTH_CLASSES = {"EMPTY": 0, "SHORT": 4, "MEDIUM": 10}


def as_text(value: Column) -> Column:
    """Cast to string, representing null as an empty string as delimited files do."""
    return F.coalesce(value.cast("string"), F.lit(""))


def is_blank(text: Column) -> Column:
    """Return true if the string is empty or contains only whitespace."""
    return ~text.rlike(r"\S")


def contains_word(text: Column, word: str) -> Column:
    """Return true if the string contains ``word`` as a case-insensitive substring."""
    return text.rlike(f"(?i){re.escape(word)}")


def lower_case(text: Column) -> Column:
    """Convert to lowercase using Unicode rules, regardless of the executor locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def strip_trailing_cr(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_fields(
    line: Column, delimiter: str = COMMA, max_splits: int | None = None
) -> Column:
    """Split a line into an array of fields, after removing any trailing carriage return.

    Tab-separated lines have no quoting. With any other delimiter a field may be enclosed in double quotes,
    with inner quotes escaped by doubling. Long or malformed lines never cause an error. If ``max_splits`` is
    set, only that many fields are split off and the remainder is returned as the last element.
    """
    line = strip_trailing_cr(line)
    delimiter_pattern = re.escape(delimiter)
    limit = -1 if max_splits is None else max_splits + 1
    simple_split = F.split(line, delimiter_pattern, limit)
    if delimiter == TAB:
        return simple_split
    # A line cannot contain a line feed, so it is a safe sentinel for delimiters outside quotes.
    body = '(?:[^"]++|"")*+'
    field_end = rf"(?={delimiter_pattern}|\z)"

    def tokenize(quoted_field_pattern: str) -> Column:
        field_start = f"{delimiter_pattern}(?:{quoted_field_pattern}{field_end})?"
        marked_line = F.regexp_replace(
            F.concat(F.lit(delimiter), line), field_start, "\n$1"
        )
        return F.split(F.substr(marked_line, F.lit(2)), "\n", limit)

    def unquote(field: Column) -> Column:
        content = _replace(F.substr(field, F.lit(2), F.length(field) - 2), '""', '"')
        return F.when(field.rlike(rf'\A"{body}"\z'), content).otherwise(field)

    # Only lines with doubled quotes need a per-field check for whether they are escapes inside a quoted field.
    parsed = F.when(
        line.contains('""'), F.transform(tokenize(f'("{body}")'), unquote)
    ).otherwise(tokenize(f'"({body})"'))
    return F.when(line.contains('"'), parsed).otherwise(simple_split)


def field_at(fields: Column, position: int) -> Column:
    """Return the field at a 1-based position (from the end if negative), or an empty string if it is missing."""
    return F.coalesce(F.try_element_at(fields, F.lit(position)), F.lit(""))


def count_tab_fields(line: Column) -> Column:
    """Count the fields in a tab-separated line (the number of tabs plus one)."""
    return F.octet_length(line) - F.octet_length(_replace(line, TAB, "")) + 1


def remove_carriage_returns(text: Column) -> Column:
    """Remove all carriage returns from a string."""
    return _replace(text, "\r", "")


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace. Spark's ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(" \t\n\x0b\f\r"))


def normalize_whitespace(field: Column) -> Column:
    """Trim a field and collapse consecutive whitespace to a single space."""
    return F.trim(F.regexp_replace(field, r"\s+", " "))


def tidy_tab_fields(line: Column) -> Column:
    """Remove carriage returns and normalize whitespace in each field of a TSV line, preserving all tabs."""
    single_spaced = F.regexp_replace(
        remove_carriage_returns(line), r"[ \n\x0B\f]+", " "
    )
    return F.trim(_replace(_replace(single_spaced, " \t", TAB), "\t ", TAB))


def collapse_white_space(line: Column) -> Column:
    """Remove carriage returns, replace each run of two or more whitespace characters with a tab, and trim the line.

    This realigns space-padded text, but it also removes empty fields and splits at double spaces.
    """
    collapsed = F.regexp_replace(remove_carriage_returns(line), r"\s{2,}", TAB)
    return F.regexp_extract(collapsed, r"(?s)\S(?:.*\S)?", 0)


def prefix(code: Column, separator: str = "-") -> Column:
    """Return the substring before the first separator, or the whole code if there is no separator."""
    return F.substring_index(code, separator, 1)


def suffix(code: Column, separator: str = "-") -> Column:
    """Return the substring after the last separator, or the whole code if there is no separator."""
    return F.substring_index(code, separator, -1)


def length_bucket(code: Column) -> Column:
    """Bucket a code by character count as EMPTY, SHORT, MEDIUM or LONG. Null is EMPTY."""
    length = F.length(as_text(code))
    bucket_exprs = (
        F.when(length <= max_length, bucket)
        for bucket, max_length in LENGTH_CLASSES.items()
    )
    return F.coalesce(*bucket_exprs, F.lit("LONG"))


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
