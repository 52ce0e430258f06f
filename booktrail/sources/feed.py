"""Delivered files stored line by line as raw code page 1250 bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktrail.functions.codepage import decode_cp1250, has_unassigned_byte, strip_one_cr


def decode_feed_lines(lines: DataFrame) -> DataFrame:
    """Decode each raw line from code page 1250, dropping one trailing CR.

    Bytes with no character in the code page become U+FFFD and flag the line.
    """
    return lines.select(
        "load_id", "line_no",
        strip_one_cr(decode_cp1250(F.col("raw"))).alias("text"),
        has_unassigned_byte(F.col("raw")).alias("undecodable"))


def parse_feed_lines(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Split each data line on tabs; headers and empty lines are left out.

    No quoting: quotes are data, empty fields are empty strings. ``kind`` comes
    from the load manifest (NULL for a load it does not know).
    """
    decoded = decode_feed_lines(lines).filter((F.col("line_no") != 1) & (F.col("text") != ""))
    kinds = batches.select("load_id", "kind")
    fields = F.split(F.col("text"), "\t", -1)
    return (decoded.join(kinds, "load_id", "left")
            .select("load_id", "line_no", "kind", fields.alias("fields"),
                    F.size(fields).cast("int").alias("n_fields"), "undecodable"))
