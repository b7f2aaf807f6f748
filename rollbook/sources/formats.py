"""Output file formats, with read and write options that round-trip every value losslessly."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and its read and write options."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


_RFC_4180_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

PARQUET = FileFormat("parquet")

JSON = FileFormat("json", write_options={"ignoreNullFields": "false"})

# Null is written as an empty field and an empty string as "". By default Spark reads both as null,
# so the reader's nullValue is a sentinel that matches no real value. File size is capped because
# multiline CSV is not splittable and spreadsheets are limited to about a million rows.
CSV = FileFormat(
    "csv",
    write_options={**_RFC_4180_OPTIONS, "maxRecordsPerFile": "1000000"},
    read_options={
        **_RFC_4180_OPTIONS,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    },
)

FORMATS = {file_format.name: file_format for file_format in (PARQUET, CSV, JSON)}
