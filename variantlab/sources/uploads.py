"""Uploaded CSV files stored as one row per text line.

``upload_lines(path, line_no, line)``: line 1 of a path is its header; data
rows are the later non-empty lines.  Files are parsed with built-in string
functions, row by row, so a file's lines are spread over many tasks; only
the header (one row per file) is joined back to its data rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantlab.functions.ordering import with_global_position

# Cell texts read as missing values, besides the empty cell.
NA_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]

def suffix_is_csv(path: Column) -> Column:
    """The text after the last dot is 'csv' in any case."""
    return (F.lower(F.substring_index(path, ".", -1)) == "csv") & path.contains(".")


def split_fields(line: Column) -> Column:
    """Split a CSV line at commas outside double quotes; outer quotes are
    removed and a doubled quote inside quotes stands for one quote.

    Cut at its quotes, a line's pieces lie outside and inside quotes in turn.
    Commas outside become line breaks, which no line can hold, and the line is
    split there: linear in its length however many quoted fields it has."""
    pieces = F.transform(F.split(line, '"', -1), lambda p, i: F.when(i % 2 == 0, F.replace(p, F.lit(","), F.lit("\n"))).otherwise(p))

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        return F.when(quoted, F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)

    quoted_fields = F.transform(F.split(F.array_join(pieces, '"'), "\n", -1), unquote)
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ",", -1))


def null_tokens(fields: Column) -> Column:
    """Empty cells and the missing-value tokens become NULL."""
    tokens = F.array(*[F.lit(t) for t in NA_TOKENS])
    return F.transform(fields, lambda f: F.when((f == "") | F.array_contains(tokens, f), F.lit(None)).otherwise(f))


def csv_lines(upload_lines: DataFrame) -> DataFrame:
    """Lines of files whose suffix is .csv (any case)."""
    return upload_lines.where(suffix_is_csv(F.col("path")))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header fields, a leading byte-order mark removed."""
    return lines.where(F.col("line_no") == 1).select(
        "path", split_fields(F.regexp_replace(F.col("line"), "^﻿", "")).alias("header")
    )


def data_rows(lines: DataFrame) -> DataFrame:
    """One row per data line: its raw fields, missing values as NULL."""
    return lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "path", "line_no", null_tokens(split_fields(F.col("line"))).alias("fields")
    )


def align(fields: Column, width: Column) -> Column:
    """Pad a row with NULLs to the header's width; surplus fields are kept."""
    return F.concat(fields, F.array_repeat(F.lit(None).cast("string"), F.greatest(width - F.size(fields), F.lit(0))))


def csv_ingest(upload_lines: DataFrame) -> DataFrame:
    """(path, line_no, header, fields) for every data row of every CSV file.

    Paths whose suffix is not csv are rejected (left out)."""
    lines = csv_lines(upload_lines)
    head = headers(lines)
    rows = data_rows(lines)
    return rows.join(head, "path").select(
        "path", "line_no", "header", align(F.col("fields"), F.size("header")).alias("fields")
    )


def dataset_catalog(upload_lines: DataFrame) -> DataFrame:
    """Sorted catalog of files named *.csv (lower case exactly)."""
    files = (
        upload_lines.where(F.col("path").endswith(".csv"))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    listed = files.select("path", F.substring_index(F.col("path"), "/", -1).alias("file_name"), "n_lines")
    return with_global_position(listed, ["path"]).select("path", "file_name", "n_lines", "position")
