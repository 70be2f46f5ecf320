"""Export DataFrames as JSON, CSV or Parquet for consumers outside Spark."""

from pyspark.sql import DataFrame

# The CSV options use spreadsheet-compatible quoting and preserve whitespace, line breaks and empty strings.
_FORMAT_OPTIONS = {
    "json": {},
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

EXPORT_FORMATS = tuple(_FORMAT_OPTIONS)


def export(df: DataFrame, path: str, file_format: str) -> DataFrame:
    """Write ``df`` to a new directory in one of the ``EXPORT_FORMATS`` (case-insensitive) and read it back.

    Fails if the directory exists; nothing is overwritten. The files are read with the schema of
    ``df``, so meter points keep their leading zeros.
    """
    file_format = file_format.lower()
    if file_format not in _FORMAT_OPTIONS:
        raise ValueError(
            f"An export must be one of {EXPORT_FORMATS}, not {file_format!r}"
        )
    df.write.save(
        path, file_format, mode="errorifexists", **_FORMAT_OPTIONS[file_format]
    )
    return df.sparkSession.read.load(
        path, file_format, df.schema, **_FORMAT_OPTIONS[file_format]
    )
