"""Error codes reported when a reader rejects an entire file."""

EMPTY_FILE = "empty_file"
NOT_UTF8 = "not_utf8"
NOT_A_WORKBOOK = "not_a_workbook"
MISSING_COLUMN = "missing_column"

FILE_ERRORS = (EMPTY_FILE, NOT_UTF8, NOT_A_WORKBOOK, MISSING_COLUMN)
