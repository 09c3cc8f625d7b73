"""Spark CSV options for RFC 4180, shared by the readers and the writer.

Spark's defaults differ: they escape with a backslash, trim whitespace and drop microseconds.
"""

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timeZone": "UTC",
}

# Without charToEscapeQuoteEscaping, the parser treats NUL as an escape character and drops it.
PARSE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **_TIMESTAMP_OPTIONS,
}

# Setting lineSep explicitly preserves carriage returns inside quoted fields.
READ_BACK_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "mode": "FAILFAST",
    **PARSE_OPTIONS,
    **_TIMESTAMP_OPTIONS,
}
