"""Headed, comma-separated text in and out, with quoted multi-line fields.

Values are read as declared text and cast by column name, so a code such as
``01037`` stays text, and a row whose field count does not match the header
rejects the file instead of being guessed at.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that exports commonly write for a missing value (the pandas CSV reader's default null markers).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


# The parser hands an unquoted empty field over as this marker and a quoted
# empty field ("") as the empty string, so the two stay apart.
_UNQUOTED_EMPTY = "\u0000<unquoted-empty>\u0000"


def _strict_cast(c: Column, name: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return c
    cast = c.try_cast(dtype)
    return F.when(c.isNull() | cast.isNotNull(), cast).otherwise(
        F.raise_error(F.concat(F.lit(f"bad value for {name} ({dtype.simpleString()}): "), c))
    )


def _text_frame(spark: SparkSession, path: str, names: list[str] | None, multi_line: bool, mode: str, encoding: str):
    reader = spark.read
    if names is not None:
        reader = reader.schema(T.StructType([T.StructField(n, T.StringType(), True) for n in names]))
    return (
        reader.option("header", True)
        .option("enforceSchema", False)
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", mode)
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", _UNQUOTED_EMPTY)
        .option("emptyValue", "")
        .csv(path)
    )


def _nulled(c: Column, tokens: tuple[str, ...]) -> Column:
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c) if tokens else c


# Types tried, narrowest first, when a schema is inferred; dates stay text.
INFERRED_TYPES = (T.LongType(), T.DoubleType(), T.BooleanType())


def infer_csv_schema(
    spark: SparkSession, path: str, null_tokens: Iterable[str] = NULL_TOKENS,
    multi_line: bool = True, encoding: str = "UTF-8",
) -> T.StructType:
    """Infer column types of headed CSV after the null markers are removed.

    A column is ``bigint`` if every non-null value casts to one, else
    ``double``, else ``boolean``, else text; timestamps are left as text for
    the timestamp parser.  The test is one aggregate over the data (counts of
    successful casts per column), so it is a single distributed pass with a
    one-row result.
    """
    raw = _text_frame(spark, path, None, multi_line, "FAILFAST", encoding)
    tokens = tuple(null_tokens)
    names = raw.columns
    counts = []
    for i, n in enumerate(names):
        c = _nulled(F.col(f"`{n}`"), tokens)
        counts.append(F.count(c).alias(f"n{i}"))
        counts.extend(F.count(c.try_cast(t)).alias(f"n{i}_{j}") for j, t in enumerate(INFERRED_TYPES))
    row = raw.agg(*counts).collect()[0]
    fields = []
    for i, n in enumerate(names):
        dtype = next(
            (t for j, t in enumerate(INFERRED_TYPES) if row[f"n{i}"] > 0 and row[f"n{i}_{j}"] == row[f"n{i}"]),
            T.StringType(),
        )
        fields.append(T.StructField(n, dtype, True))
    return T.StructType(fields)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multi_line: bool = True,
    null_tokens: Iterable[str] | None = None,
    mode: str = "FAILFAST",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read headed CSV under ``schema``, binding columns by header name.

    Fields are read as text with RFC 4180 quoting (doubled quotes inside
    quotes, commas, CR and LF kept) and a leading byte-order mark dropped.
    An unquoted empty field is null and a quoted one (``""``) the empty
    string.  ``null_tokens`` (default: none beyond that) become null and
    then each column is cast to its declared type; a value that does not
    cast fails the job.  ``mode='FAILFAST'`` rejects malformed rows; pass
    ``'PERMISSIVE'`` to pad short rows with nulls.  ``multi_line=False`` makes
    large files splittable when no field holds a line break.  Without a
    ``schema`` one is inferred by :func:`infer_csv_schema`, with the common
    null markers (``NA``, ``NULL``, ``NaN``...) as nulls unless
    ``null_tokens`` says otherwise.
    """
    if schema is None:
        if null_tokens is None:
            null_tokens = NULL_TOKENS
        schema = infer_csv_schema(spark, path, null_tokens, multi_line, encoding)
    df = _text_frame(spark, path, [f.name for f in schema.fields], multi_line, mode, encoding)
    tokens = tuple(null_tokens) if null_tokens is not None else ()
    cols = [_strict_cast(_nulled(F.col(f"`{f.name}`"), tokens), f.name, f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as headed CSV: fields with a comma, quote, CR or LF are quoted,
    inner quotes doubled, null as an empty field.  ``single_file`` coalesces
    to one part file (for small exports only)."""
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\n")
        .csv(path)
    )
