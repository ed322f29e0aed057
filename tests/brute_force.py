"""Brute-force Python reference implementations for logic SQL cannot express. They share no code with the library."""

import ast
import csv
import io
import re
import zipfile
from datetime import date
from xml.dom import minidom


def parse_list_items(cell):
    """Parse a string list literal into its non-null items, treating any other text as a single item."""
    if cell is None:
        return []
    try:
        items = ast.literal_eval(cell.strip())
    except (SyntaxError, ValueError):
        return [cell]
    is_list = (
        isinstance(items, list)
        and all(isinstance(item, str | None) for item in items)
        and "' '" not in cell
    )
    return [item for item in items if item is not None] if is_list else [cell]


def match_key(text):
    return " ".join(re.findall("[a-z0-9]+", text.lower()))


def edit_distance(one, other):
    prev_row = list(range(len(other) + 1))
    for i, char in enumerate(one, 1):
        row = [i]
        for j, other_char in enumerate(other, 1):
            row.append(
                min(
                    prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char != other_char)
                )
            )
        prev_row = row
    return prev_row[-1]


def name_score(one, other):
    if not one or not other:
        return 0.0
    words = set(one.split())
    other_words = set(other.split())
    min_score = 95.0 if words <= other_words or other_words <= words else 0.0
    return max(
        min_score, 100 * (1 - edit_distance(one, other) / max(len(one), len(other)))
    )


def _ratio(one, other):
    prev_row = [0] * (len(other) + 1)
    for char in one:
        row = [0]
        for j, other_char in enumerate(other):
            row.append(
                prev_row[j] + 1 if char == other_char else max(row[-1], prev_row[j + 1])
            )
        prev_row = row
    return 200 * prev_row[-1] / (len(one) + len(other)) if one and other else 0.0


def _partial_ratio(one, other):
    short, long = sorted([one, other], key=len)
    return max(
        _ratio(short, long[end - len(short) : end])
        for end in range(len(short), len(long) + 1)
    )


def weighted_score(a, b):
    if not a or not b:
        return 0.0
    a_sorted = " ".join(sorted(a.split()))
    b_sorted = " ".join(sorted(b.split()))
    common = " ".join(sorted(set(a.split()) & set(b.split())))
    a_combined = " ".join([common, *sorted(set(a.split()) - set(b.split()))]).strip()
    b_combined = " ".join([common, *sorted(set(b.split()) - set(a.split()))]).strip()
    length_ratio = max(len(a), len(b)) / min(len(a), len(b))
    if length_ratio < 1.5:
        return max(
            _ratio(a, b),
            0.95
            * max(
                _ratio(a_sorted, b_sorted),
                _ratio(common, a_combined),
                _ratio(common, b_combined),
                _ratio(a_combined, b_combined),
            ),
        )
    scale = 0.9 if length_ratio <= 8 else 0.6
    return max(
        _ratio(a, b),
        scale * _partial_ratio(a, b),
        0.95 * scale * (100 if common else _partial_ratio(a_sorted, b_sorted)),
    )


def merge_overlapping_groups(groups):
    """Merge overlapping groups into disjoint sets (connected components)."""
    component_by_member = {}
    for group in groups:
        merged = frozenset(group).union(
            *{component_by_member.get(member, frozenset()) for member in group}
        )
        component_by_member.update(dict.fromkeys(merged, merged))
    return set(component_by_member.values())


def integer(text):
    return (
        int(text)
        if re.fullmatch(" *-?[0-9]+ *", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def iso_date(text):
    try:
        return (
            date.fromisoformat(text.strip(" "))
            if re.fullmatch(r" *\d{4}-\d\d-\d\d *", text)
            else None
        )
    except ValueError:
        return None


def records(content, columns, separator=","):
    """Yield each CSV record's values for ``columns`` ("" if missing) and whether its field count matches the header."""
    rows = [
        row
        for row in csv.reader(
            io.StringIO(content.decode("utf-8-sig"), newline=""), delimiter=separator
        )
        if row
    ]
    for row in rows[1:]:
        fields = dict(reversed(list(zip(rows[0], row))))
        yield [fields.get(name, "") for name in columns], len(row) == len(rows[0])


def _text(element, tag):
    return "".join(
        node.data
        for match in element.getElementsByTagName(tag)
        for node in match.childNodes
    )


def read_workbook_cells(content, sheet_names):
    """Return (sheet, row number, period, theme, metric, cell text) tuples, or None if the file cannot be opened."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def read_elements(part, tag):
        part = part.lstrip("/") if part.startswith("/") else f"xl/{part}"
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    shared_strings = [
        _text(item, "t") for item in read_elements("sharedStrings.xml", "si")
    ]
    relationships = read_elements("_rels/workbook.xml.rels", "Relationship")
    parts_by_id = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    rows = []
    for sheet in read_elements("workbook.xml", "sheet"):
        cells = {}
        for cell in read_elements(parts_by_id[sheet.getAttribute("r:id")], "c"):
            text = _text(cell, "v") or _text(cell, "t")
            if text := (
                shared_strings[int(text)] if cell.getAttribute("t") == "s" else text
            ):
                cells[cell.getAttribute("r")] = text
        column_by_header = {
            cells[f"{letter}1"]: letter
            for letter in "PONMLKJIHGFEDCBA"
            if f"{letter}1" in cells
        }
        if (
            sheet.getAttribute("name") in sheet_names
            and "THEME" in column_by_header
            and "METRIC" in column_by_header
        ):
            for row_number in {int(address[1:]) for address in cells} - {1}:
                for period in (
                    header for header in column_by_header if header.startswith("PERIOD")
                ):
                    values = (
                        cells.get(f"{column_by_header[header]}{row_number}")
                        for header in ("THEME", "METRIC", period)
                    )
                    rows.append(
                        (sheet.getAttribute("name"), row_number, period, *values)
                    )
    return rows
