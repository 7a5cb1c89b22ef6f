"""CSV files: parsed from text held in a table, written to and read from folders.

Delivered catalogue files arrive as rows of a table, one whole file per row.
``parse_csv_bodies`` parses them with two regular-expression passes inside the
JVM, with no Python and no shuffle: the first splits a file into records at
line ends outside double quotes, the second splits a record into fields at
commas outside quotes. The rules are those of RFC 4180 as Python's ``csv``
module applies them: a field that starts with a quote may hold commas, line
breaks and doubled quotes (each pair is one quote); a quote inside an unquoted
field is literal; a leading byte-order mark is dropped; a final line end adds
no record; empty fields, quoted or not, are NULL. Unlike Spark's CSV reader,
the parser keeps each record's position and field count, so malformed records
can be reported instead of silently padded or cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A quoted field: opening quote, runs of non-quotes or doubled quotes, closing
# quote (or end of text), then any stray characters up to the next comma.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+(?:"|\z)[^,\r\n]*+'
# An unquoted field: no leading quote, anything up to a comma or line end.
_UNQUOTED = r'(?!")[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED})"
# A record and the line end (or end of text) that closes it.
RECORD_PATTERN = f"({_FIELD}(?:,{_FIELD})*+)(\\r?\\n|\\z)"
# A field and the comma (or end of record) that follows it.
FIELD_PATTERN = f"({_FIELD})(,|\\z)"
# The parts of a quoted field: its content, and stray text after the closing quote.
_UNQUOTE_PATTERN = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)$'


def _split_records(body):
    """Record texts of a CSV body; the empty match at the very end is not a record."""
    text = F.regexp_replace(body, "^\ufeff", "")
    records = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1)
    return F.slice(records, 1, F.greatest(F.size(records) - 1, F.lit(0)))


def _split_fields(record):
    """Raw field texts of one record, quotes still in place."""
    fields = F.regexp_extract_all(record, F.lit(FIELD_PATTERN), 1)
    ends = F.regexp_extract_all(record, F.lit(FIELD_PATTERN), 2)
    n = F.size(fields)
    # After a field that reached the end of the record, one more empty match
    # follows; it is not a field. After a trailing comma it is a real empty field.
    spurious = (n >= 2) & (F.element_at(ends, F.greatest(n - 1, F.lit(1))) == "")
    return F.when(spurious, F.slice(fields, 1, F.greatest(n - 1, F.lit(1)))).otherwise(fields)


def _unquote(field):
    quoted = F.concat(
        F.regexp_replace(F.regexp_extract(field, _UNQUOTE_PATTERN, 1), '""', '"'),
        F.regexp_extract(field, _UNQUOTE_PATTERN, 2))
    value = F.when(field.startswith('"'), quoted).otherwise(field)
    return F.when(value != "", value)


def parse_csv_bodies(files: DataFrame, body: str = "body", keep: Sequence[str] = ("file_id",),
                     columns: Sequence[str] | None = None) -> DataFrame:
    """One row per record after each file's header line.

    Output: ``keep`` columns, ``record_no`` (1-based after the header), one
    text column per name in ``columns`` (taken by its position in the file's
    own header; by default the header of the first file), ``field_count`` and
    ``malformed`` (field count differs from the header's). Short records get
    NULL for missing fields; fields past the header's are dropped.
    """
    parsed = files.select(*keep, _split_records(F.col(body)).alias("_records"))
    parsed = parsed.select(
        *keep,
        F.transform(_split_fields(F.try_element_at("_records", F.lit(1))), _unquote)
        .alias("_header"),
        F.posexplode(F.slice("_records", 2, F.greatest(F.size("_records"), F.lit(1))))
        .alias("_pos", "_record"))
    if columns is None:
        columns = header_names(files, body)
    fields = F.transform(_split_fields(F.col("_record")), _unquote)
    out = parsed.select(*keep, (F.col("_pos") + 1).cast("int").alias("record_no"),
                        fields.alias("_fields"), "_header")
    named = []
    for c in columns:
        at = F.array_position("_header", c).cast("int")
        named.append(F.when(at > 0, F.try_element_at("_fields", F.greatest(at, F.lit(1))))
                     .alias(c))
    count = F.size("_fields").cast("int")
    return out.select(*keep, "record_no", *named, count.alias("field_count"),
                      (count != F.size("_header")).alias("malformed"))


def header_fields(files: DataFrame, body: str = "body") -> DataFrame:
    """The header line of every file, one row per (file, position, name)."""
    first = F.try_element_at(_split_records(F.col(body)), F.lit(1))
    header = F.transform(_split_fields(first), _unquote)
    return files.select(*[c for c in files.columns if c != body],
                        F.posexplode(header).alias("_pos", "column_name")) \
        .withColumn("position", (F.col("_pos") + 1).cast("int")).drop("_pos")


def header_names(files: DataFrame, body: str = "body") -> list[str]:
    """Column names of the first file's header (a one-row action on one file)."""
    first = files.select(body).limit(1)
    names = header_fields(first, body).orderBy("position").select("column_name").collect()
    return [r.column_name for r in names]


CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
}


# Read as NULL only this text, which the writer never produces and catalogue text
# does not hold: unquoted empty fields then read as NULL, quoted empty ones as ''.
_NO_NULL_TEXT = "\u0000"


def read_csv(spark: SparkSession, path: str, multiline: bool = True, schema=None,
             corrupt_column: str | None = None, keep_empty: bool = False) -> DataFrame:
    """Read a CSV file or folder: header, commas, doubled-quote escapes, all fields text.

    ``path`` may be any Hadoop URI (a local folder, ``hdfs://`` or ``s3a://``);
    object-store credentials come from the session's ``fs.*`` settings.
    Empty fields read as NULL unless ``keep_empty``, which keeps a quoted empty
    field ('""') as empty text, as ``write_csv`` writes it. ``multiline=False``
    lets Spark split large files across tasks when no quoted field holds a line
    break. With ``corrupt_column`` (which ``schema`` must declare as a string),
    records whose field count differs from the header's keep their raw text
    there.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multiline).lower())
    if keep_empty:
        reader = reader.option("nullValue", _NO_NULL_TEXT)
    if schema is not None:
        reader = reader.schema(schema)
    if corrupt_column is not None:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a CSV folder that ``read_csv(..., keep_empty=True)`` reads back unchanged.

    Fields holding commas, quotes or line breaks are quoted with inner quotes
    doubled; NULL is written as nothing and empty text as '""'; white space is
    kept as is.
    """
    (df.write.mode(mode)
     .option("header", "true").option("sep", ",").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def corrupt_records(spark: SparkSession, path: str, columns: Sequence[str],
                    corrupt_column: str = "_corrupt_record") -> DataFrame:
    """Records of the CSV files at ``path`` whose field count differs from ``columns``.

    Spark fills the corrupt-record column only when the schema declares it,
    and only after the parsed rows are cached may a query read that column
    alone; both are done here. Returns the raw text of each such record.
    """
    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType([StructField(c, StringType()) for c in columns]
                        + [StructField(corrupt_column, StringType())])
    parsed = read_csv(spark, path, schema=schema, corrupt_column=corrupt_column).cache()
    return parsed.filter(F.col(corrupt_column).isNotNull()).select(corrupt_column)


def read_lines(spark: SparkSession, path: str, column: str = "text") -> DataFrame:
    """Lines of the text files at ``path`` (any Hadoop URI), one row each."""
    return spark.read.text(path).withColumnRenamed("value", column)
