"""Read and write CSV files with a header, using a lossless dialect.

An empty field is null and a quoted empty field is an empty string. Quotes are escaped by doubling,
whitespace is preserved, and quoted fields may span lines. Unless specified, the line separator is
detected from the first header in the input.

From an arbitrary file offset, a line break inside a field is indistinguishable from a record
boundary, so each file is read by a single task. With ``quoted_line_breaks=False``, files are split
across tasks by size and every line is treated as one record.
"""

import uuid

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.times import EXACT_TIME_FORMATS

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Matches zero or more complete fields followed by a field with an unclosed quote.
UNCLOSED_QUOTE_PATTERN = r'\A(?:(?:"(?:[^"]|"")*+"|(?!")[^,]*+),)*+"(?:[^"]|"")*+\z'
MAX_RECORDS_PER_FILE = 100_000


def write_csv(
    df: DataFrame, path: str, max_records: int = MAX_RECORDS_PER_FILE
) -> None:
    """Write ``df`` as CSV files to ``path``, which must not already exist.

    Multiline CSV is not splittable on read, so each file is capped at ``max_records``.
    """
    writer = df.write.options(
        **CSV_OPTIONS, **EXACT_TIME_FORMATS, maxRecordsPerFile=max_records
    )
    writer.csv(path, lineSep="\n")


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    infer_types: bool = False,
    line_end: str | None = None,
    quoted_line_breaks: bool = True,
) -> DataFrame:
    """Read CSV files with all columns as strings, or infer the schema in an extra pass."""
    return _build_csv_reader(spark, path, line_end, quoted_line_breaks).csv(
        path, inferSchema=infer_types
    )


def read_declared_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    line_end: str | None = None,
    quoted_line_breaks: bool = True,
) -> DataFrame:
    """Read CSV files with an explicit ``schema``, retaining malformed records.

    Adds ``parse_error``, which is null for valid records, and ``raw``, a struct of the original
    string fields. The job fails if a file's header does not match the schema. With
    ``quoted_line_breaks=False``, it also fails if a line ends inside quotes, since the remainder of
    that record could be mistaken for a complete one.
    """
    string_schema = ", ".join(
        f"`{name}` string" for name in [*schema.names, "malformed_line"]
    )
    raw_df = _build_csv_reader(spark, path, line_end, quoted_line_breaks).csv(
        path,
        string_schema,
        enforceSchema=False,
        columnNameOfCorruptRecord="malformed_line",
    )
    typed_columns = {
        field.name: F.col(field.name).try_cast(field.dataType) for field in schema
    }
    errors = [
        F.when(
            F.isnotnull("malformed_line"), _malformed_record_error(quoted_line_breaks)
        ),
        *(
            F.when(F.isnotnull(name) & col.isNull(), f"type({name})")
            for name, col in typed_columns.items()
        ),
    ]
    return raw_df.select(
        *(col.alias(name) for name, col in typed_columns.items()),
        F.coalesce(*errors).alias("parse_error"),
        F.struct(*raw_df.columns).alias("raw"),
    )


def get_input_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the input files at ``path`` without opening them."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.agg(F.zeroifnull(F.sum("length"))).first()[0]


def _malformed_record_error(quoted_line_breaks: bool) -> Column:
    if quoted_line_breaks:
        return F.lit("field_count")
    error_message = F.concat(
        F.input_file_name(), F.lit(" has a line break inside quotes")
    )
    has_unclosed_quote = F.col("malformed_line").rlike(UNCLOSED_QUOTE_PATTERN)
    return F.when(has_unclosed_quote, F.raise_error(error_message)).otherwise(
        "field_count"
    )


def _build_csv_reader(
    spark: SparkSession, path: str, line_end: str | None, multiline: bool
) -> DataFrameReader:
    if line_end is None:
        header = spark.read.text(path, lineSep="\n").first()
        line_end = "\r\n" if header and header.value.endswith("\r") else "\n"
    # Spark reads an empty field as ``nullValue``, and any string equal to that as null. A random
    # sentinel that appears in no file keeps empty strings from becoming null.
    return spark.read.options(
        **CSV_OPTIONS,
        multiLine=multiline,
        lineSep=line_end,
        nullValue=uuid.uuid4().hex,
        emptyValue="",
    )
