"""Generate messy CSV text and parse it with Python's ``csv`` module as an independent reference."""

import csv
import io
import random
from collections.abc import Sequence

from tillhouse.feeds import Feed


def csv_text(
    feed: Feed, records: Sequence[Sequence[str | None]], rng: random.Random
) -> str:
    """Generate CSV text with random line endings, blank lines, redundant and unescaped quotes, and an optional BOM."""

    def format_field(value: str | None) -> str:
        value = value or ""
        needs_quotes = any(
            character in value for character in ",\r\n"
        ) or value.startswith('"')
        needs_quotes = needs_quotes or rng.random() < (0.5 if '"' in value else 0.1)
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    def generate_line_endings(*counts: int) -> str:
        return "".join(rng.choices(["\n", "\r\n"], k=rng.choice(counts)))

    header = [column.replace("ab_group", "group") for column in feed.columns]
    text = (
        rng.choice(["", "\ufeff"])
        + generate_line_endings(0, 0, 2)
        + ",".join(map(format_field, header))
    )
    for record in records:
        text += generate_line_endings(1, 1, 1, 3) + ",".join(map(format_field, record))
    return text + generate_line_endings(0, 1, 2)


def parse_data_records(text: str) -> list[list[str | None]]:
    """Parse the records after the header, converting empty fields to null."""
    records = [
        record
        for record in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if record
    ]
    return [[value or None for value in record] for record in records[1:]]


def count_malformed_records(
    feed: Feed, records: list[list[str | None]]
) -> tuple[int, int]:
    """Count records with the wrong number of fields and, among the rest, those with a field over its width limit."""
    complete_records = [record for record in records if len(record) == len(feed.fields)]
    oversized_count = sum(
        any(len(value or "") > field.width for value, field in zip(record, feed.fields))
        for record in complete_records
    )
    return len(records) - len(complete_records), oversized_count


def expected_staged_rows(feed: Feed, files: list[dict]) -> list[dict]:
    """Return a feed's expected staging rows for the given ``landing_files`` rows, each with its source file name."""
    rows = []
    for file in files:
        records = parse_data_records(file["csv_text"])
        if file["feed"] == feed.name and count_malformed_records(feed, records) == (
            0,
            0,
        ):
            file_metadata = {
                "loaded_at": file["arrived_at"],
                "file_name": file["file_name"],
            }
            rows += [
                dict(zip(feed.columns, record)) | file_metadata for record in records
            ]
    return rows
