"""Headed delimited-text import and export.

Exports are written by Spark as a folder of part files (one per partition),
so both directions stay parallel; nothing passes through the driver except
the header line used to detect the delimiter.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Text that means "no value" in an export, whatever the column type.
NULL_TOKENS = ("", "NA", "N/A", "null", "nan", "NaN", "None")

# Delimiters tried when detecting the separator of a header line.
CANDIDATE_DELIMITERS = (",", ";", "\t", "|")

BOM = "﻿"

# Stand-in the reader uses for unquoted empty fields (nulls in an export).
UNQUOTED_EMPTY = "\u0001"


def detect_delimiter(header_line: str, candidates: Sequence[str] = CANDIDATE_DELIMITERS) -> str:
    """The candidate occurring most often outside quotes in the header line."""
    counts = {c: 0 for c in candidates}
    quoted = False
    for ch in header_line.lstrip(BOM):
        if ch == '"':
            quoted = not quoted
        elif not quoted and ch in counts:
            counts[ch] += 1
    best = max(candidates, key=lambda c: counts[c])
    return best if counts[best] > 0 else ","


def read_delimited(spark: SparkSession, path: str, *, sep: str | None = None,
                   null_tokens: Iterable[str] = NULL_TOKENS,
                   keep_tokens: Mapping[str, Iterable[str]] | None = None,
                   multi_line: bool = False) -> DataFrame:
    """Load a headed delimited export with every column as a string.

    The delimiter is detected from the header unless given, the byte-order
    mark is dropped from the first column name, blanks around values are
    kept, and ``null_tokens`` become null except for the values listed per
    column in ``keep_tokens`` (for instance region ``NA``, North America).
    ``multi_line`` allows quoted line breaks; it stops Spark from splitting
    a single file, so keep exports as many part files when it is on.
    A missing path raises an error that names it.
    """
    header = spark.read.text(path).first()
    if header is None:
        raise ValueError(f"{path} is empty; a header line is required")
    if sep is None:
        sep = detect_delimiter(header[0])
    raw = (spark.read
           .option("header", True)
           .option("sep", sep)
           .option("quote", '"')
           .option("escape", '"')
           .option("multiLine", multi_line)
           .option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False)
           .option("encoding", "UTF-8")
           .option("mode", "PERMISSIVE")
           .csv(path))
    renamed = [F.col(f"`{c}`").alias(c.lstrip(BOM)) for c in raw.columns]
    raw = raw.select(*renamed)
    tokens = list(null_tokens)
    keep = {k: set(v) for k, v in (keep_tokens or {}).items()}
    out = []
    for name in raw.columns:
        drop = [t for t in tokens if t not in keep.get(name, set())]
        c = F.col(f"`{name}`")
        out.append(F.when(~c.isin(*drop), c).alias(name))
    return raw.select(*out)


def write_delimited(df: DataFrame, path: str, *, sep: str = ",") -> None:
    """Overwrite ``path`` with a headed delimited export of ``df``.

    Nulls are written as empty fields and empty strings as ``""`` so the two
    stay apart; blanks around values are kept (Spark trims them by default).
    """
    (df.write.mode("overwrite")
     .option("header", True)
     .option("sep", sep)
     .option("quote", '"')
     .option("escape", '"')
     .option("nullValue", "")
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8")
     .csv(path))


def read_delimited_typed(spark: SparkSession, path: str, schema: StructType, *, sep: str = ",",
                         multi_line: bool = True) -> DataFrame:
    """Read an export written by :func:`write_delimited` back with types.

    Only unquoted empty fields are null, so empty strings (written ``""``)
    survive: the reader's null token is a control character, which the CSV
    parser substitutes for unquoted empty fields only.  Values are cast from
    their text form, which is exact for decimals and doubles.
    """
    raw = (spark.read
           .option("header", True)
           .option("sep", sep)
           .option("quote", '"')
           .option("escape", '"')
           .option("multiLine", multi_line)
           .option("nullValue", UNQUOTED_EMPTY)
           .option("emptyValue", "")
           .option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False)
           .option("encoding", "UTF-8")
           .csv(path))
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
