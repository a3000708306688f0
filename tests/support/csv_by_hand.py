"""Sequential reference implementation for splitting a CSV file into records."""


def get_quote_state(text: str) -> str:
    """Return 'open' for an unclosed quote, 'bad' if a field continues past its closing quote, else 'whole'."""
    state = "start"
    for character in text:
        if state == "open":
            state = "closed" if character == '"' else "open"
        elif character == ",":
            state = "start"
        elif character == '"' and state != "bare":
            state = "open"
        elif state == "closed":
            return "bad"
        else:
            state = "bare"
    return "open" if state == "open" else "whole"


def reference_records(
    content: str, first_line_number: int = 0
) -> list[tuple[int, str]]:
    """Split CSV content into (starting line number, record) pairs."""
    lines = content.removesuffix("\n").split("\n")
    records = []
    start = 0
    while start < len(lines):
        end = start + 1
        while (
            end < len(lines) and get_quote_state("\n".join(lines[start:end])) == "open"
        ):
            end += 1
        if get_quote_state("\n".join(lines[start:end]).removesuffix("\r")) != "whole":
            end = start + 1
        records.append((first_line_number + start, "\n".join(lines[start:end])))
        start = end
    return records
