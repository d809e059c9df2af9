"""Character-by-character reference CSV parser used to verify the library's reader."""

import math
import re

from stopcast.schema import VISIT_TYPES

NULL_TOKENS = {"", "NA", "N/A", "#N/A", "NaN", "nan", "NULL", "null", "None"}


def decode(data):
    data = data or b""
    if data[:2] in (b"\xff\xfe", b"\xfe\xff"):
        return data.decode("utf-16")
    try:
        return data.decode("utf-8-sig")
    except UnicodeDecodeError:
        return data.decode(
            "cp1255" if re.search(rb"[\xe0-\xfa]{3}", data) else "cp1252"
        )


def split(text):
    """Parse correctly quoted CSV text into a header and a list of records."""
    rows, cells, cell, in_quotes = [], [], "", False
    for character in text + "\n":
        in_quotes ^= character == '"'
        if in_quotes or character not in ",\r\n":
            cell += character
            continue
        if character == "," or cells or cell:
            cells.append(
                cell[1:-1].replace('""', '"') if cell.startswith('"') else cell
            )
        if character != "," and cells:
            rows.append(cells)
            cells = []
        cell = ""
    return (rows[0], rows[1:]) if rows else ([], [])


def parse_text_records(text):
    """Yield each record's number and visit fields, skipping records with extra fields."""
    header, records = split(text)
    for record_no, cells in enumerate(records, 1):
        if len(cells) <= len(header):
            cells_by_column = {
                name: cell
                for name, cell in zip(header, cells, strict=False)
                if cell not in NULL_TOKENS
            }
            yield record_no, *map(cells_by_column.get, VISIT_TYPES)


def typed(cell, kind):
    if cell is None or kind == "string":
        return cell
    cell = cell.strip(" ")
    if kind == "boolean":
        return {"true": True, "false": False}.get(cell.lower())
    if kind == "bigint":
        return int(cell) if re.fullmatch("[+-]?[0-9]+", cell) else None
    is_decimal = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cell
    )
    return float(cell) if is_decimal and math.isfinite(float(cell)) else None


def parse_typed_records(data):
    for record_no, *cells in parse_text_records(decode(data)):
        yield record_no, *map(typed, cells, VISIT_TYPES.values())


def find_records_with_extra_fields(data):
    header, records = split(decode(data))
    return [
        (record_no, cells)
        for record_no, cells in enumerate(records, 1)
        if len(cells) > len(header)
    ]
