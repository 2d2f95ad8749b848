"""CSV reader and writer options for lossless round trips.

Files follow RFC 4180: a header line, and quotes doubled inside quoted fields. Null is an empty
unquoted field and the empty string is ``""``, so the files need no null sentinel.
"""

from uuid import uuid4

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV is not splittable (one task per file), so cap the number of records per file.
_RECORDS_PER_FILE = 500_000


def get_write_options() -> dict[str, str]:
    """Return options for Spark's CSV writer."""
    return {**_CSV_OPTIONS, "maxRecordsPerFile": str(_RECORDS_PER_FILE)}


def get_read_options(
    *, single_line: bool = False, crlf: bool = False
) -> dict[str, str]:
    """Return options for Spark's CSV reader. Reads fail if the header doesn't match the schema.

    Args:
        single_line: Assume no field contains a line break, so files can be split across tasks.
        crlf: Expect CRLF line endings instead of LF.
    """
    return {
        **_CSV_OPTIONS,
        "lineSep": "\r\n" if crlf else "\n",
        "multiLine": "false" if single_line else "true",
        "enforceSchema": "false",
        # Spark replaces empty unquoted fields with nullValue, then reads every field equal to
        # nullValue as null. The default, the empty string, would also turn a quoted "" into null.
        "nullValue": uuid4().hex,
        # If unset, this defaults to the NUL character, which is then dropped next to a quote.
        "charToEscapeQuoteEscaping": '"',
    }
