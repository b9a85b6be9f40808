"""Text landing files: quoted UTF-8 CSV and legacy single-byte CSV.

Readers take a declared schema (never inference). Quoted files may carry
free text with line breaks, quotes and edge spaces; ``multiline=True`` keeps
those intact, at the cost of reading each file in one task, so it is meant
for free-text tables (reviews), not for the large facts.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Windows-1252 characters of the bytes 0x80-0x9F, which ISO-8859-1 decodes as
# C1 control characters; 0x81, 0x8D, 0x8F, 0x90 and 0x9D are unassigned and
# stay as they are.
CP1252_C1 = {
    0x80: "€", 0x82: "‚", 0x83: "ƒ", 0x84: "„", 0x85: "…", 0x86: "†", 0x87: "‡",
    0x88: "ˆ", 0x89: "‰", 0x8A: "Š", 0x8B: "‹", 0x8C: "Œ", 0x8E: "Ž",
    0x91: "‘", 0x92: "’", 0x93: "“", 0x94: "”", 0x95: "•", 0x96: "–", 0x97: "—",
    0x98: "˜", 0x99: "™", 0x9A: "š", 0x9B: "›", 0x9C: "œ", 0x9E: "ž", 0x9F: "Ÿ",
}


def _csv_options(**extra) -> dict:
    opts = {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": TIMESTAMP_FORMAT,
        "encoding": "UTF-8",
    }
    opts.update({k: str(v).lower() if isinstance(v, bool) else v for k, v in extra.items()})
    return opts


def write_quoted_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as comma-separated UTF-8 with a header to the new folder ``path``.

    Fields are quoted where needed; a NULL is written as nothing and an empty
    text as ``""``, so a reader can tell them apart.
    """
    df.write.mode("errorifexists").options(**_csv_options(emptyValue='""')).csv(path)


def read_quoted_csv(
    spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False
) -> DataFrame:
    """Read quoted comma-separated UTF-8 text with a header and ``schema``.

    Malformed rows fail the read instead of being dropped. Quoted empty
    fields come back as empty strings, missing fields as NULL.
    """
    # What a quoted empty field is read as, to tell it apart from a missing one; new each time, so no text equals it.
    empty = uuid.uuid4().hex
    opts = _csv_options(multiLine=multiline, mode="FAILFAST", emptyValue=empty)
    raw = spark.read.schema(schema).options(**opts).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == F.lit(empty), F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def _cp1252_fix(c):
    src = "".join(chr(b) for b in CP1252_C1)
    dst = "".join(CP1252_C1.values())
    return F.translate(c, src, dst)


def read_legacy_csv_columns(
    spark: SparkSession, path: str, columns: Mapping[str, str], sep: str = ";"
) -> DataFrame:
    """Read named columns of ``sep``-separated Windows-1252 text with a header.

    ``columns`` maps file header names to output names; other file columns
    are not kept, whatever their number and order. Every field is read as
    text (callers cast), quotes have no special meaning, and every line break
    ends a record.
    """
    opts = {
        "header": "true",
        "sep": sep,
        "encoding": "ISO-8859-1",
        "quote": "\u0000",
        "inferSchema": "false",
        "mode": "FAILFAST",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    raw = spark.read.options(**opts).csv(path)
    missing = [h for h in columns if h not in raw.columns]
    if missing:
        raise ValueError(f"landing file lacks columns {missing}")
    return raw.select(*[_cp1252_fix(F.col(f"`{h}`")).alias(name) for h, name in columns.items()])


def parse_legacy_files(
    files: DataFrame, columns: Mapping[str, str], content: str = "content", sep: str = ";"
) -> DataFrame:
    """Records of ``sep``-separated Windows-1252 text files that a table holds as bytes, one file a row.

    The first line of a file names its columns, in any order. ``columns`` maps
    these names to output names; empty and missing fields are NULL. CRLF and LF
    end a record and quotes have no special meaning. The other columns of
    ``files`` are kept beside each record.
    """
    kept = [c for c in files.columns if c != content]
    lines = F.split(_cp1252_fix(F.decode(F.col(content), "ISO-8859-1")), "\r?\n")
    header = F.split(F.get(F.col("lines"), F.lit(0)), re.escape(sep))
    places = [F.array_position("header", name).cast("int").alias(f"at_{out}") for name, out in columns.items()]
    split = files.select(*kept, lines.alias("lines")).withColumn("header", header)
    records = split.select(*kept, *places, F.explode(F.slice("lines", 2, F.size("lines"))).alias("line"))
    fields = records.filter("line <> ''").withColumn("fields", F.split("line", re.escape(sep)))
    # A column that the header lacks has place 0, and a place outside of the record gives NULL.
    value = lambda out: F.nullif(F.get("fields", F.col(f"at_{out}") - 1), F.lit("")).alias(out)
    return fields.select(*kept, *[value(out) for out in columns.values()])


def read_legacy_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";") -> DataFrame:
    """Read ``sep``-separated Windows-1252 text with a header and ``schema``.

    Columns are taken by position in the order of ``schema`` (the header line
    is skipped). Spark decodes it as ISO-8859-1, which agrees with Windows-1252 except for
    the bytes 0x80-0x9F; those are mapped back with ``translate``, so no
    legacy charset support is needed in the session. Every line break ends a
    record.
    """
    opts = {
        "header": "true",
        "sep": sep,
        "encoding": "ISO-8859-1",
        "mode": "FAILFAST",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    raw = spark.read.schema(schema).options(**opts).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = _cp1252_fix(c)
        cols.append(c.alias(f.name))
    return raw.select(*cols)
