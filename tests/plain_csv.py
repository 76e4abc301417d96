"""A character-by-character reference CSV parser for validating the library's parser."""


def parse_reference_rows(text: str) -> list[list[str]] | None:
    """Parse CSV text into rows, or return None if a quoted field is not properly terminated."""
    text = text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    rows = []
    row = []
    field = ""
    state = "start"
    pos = 0
    while pos <= len(text):
        char = "\r\n" if text.startswith("\r\n", pos) else text[pos : pos + 1]
        pos += len(char) or 1
        if state == "quoted":
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == ",":
            row, field, state = [*row, field], "", "start"
        elif char in ("\n", "\r\n", ""):
            rows += [[*row, field]] if row or state != "start" else []
            row, field, state = [], "", "start"
        elif char == '"' and state != "bare":
            state, field = "quoted", field + '"' * (state == "closed")
        elif state == "closed":
            return None
        else:
            state, field = "bare", field + char
    return None if state == "quoted" else rows


def compute_reference_shape(text: str | None) -> tuple:
    """Return a file's parse status and its counts of columns, data rows and ragged rows."""
    rows = None if text is None else parse_reference_rows(text)
    if rows is None:
        return "missing" if text is None else "malformed", None, None, None
    header, *data_rows = rows or [[]]
    return (
        "readable",
        len(header),
        len(data_rows),
        sum(len(row) != len(header) for row in data_rows),
    )
