"""Raw delimited feed files held as lines: typed parsing with a quarantine, and
schema inference of the narrowest storage type per column.

Lines arrive as ``(file_name, line_no, line)``; line 0 of each file is its
header.  Fields are split on the separator with no quoting; null tokens become
null.  Parsing is strict: whole numbers for integer columns, plain or exponent
decimals for double columns, ``yyyy-MM-dd`` for dates; strings are kept as is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tokens that mean a missing value.
NULL_TOKENS = ("NA", "N/A", "null", "-999", "")
INT_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Declared column types of the bureau feed.
BUREAU_TYPES = {
    "app_id": "bigint", "report_date": "date", "inq_6m": "int", "util_ratio": "double",
    "max_dpd": "double", "bureau_score": "int", "open_lines": "int", "region": "string",
    "ext_flag": "string",
}


def _token(field: Column, tokens: Sequence[str]) -> Column:
    return F.when(field.isin(*tokens), None).otherwise(field)


def split_lines(lines: DataFrame, sep: str = ";") -> tuple[DataFrame, DataFrame]:
    """Data lines with their fields and the header of their file (``header`` array)."""
    pattern = "\\" + sep if sep in ".|*+?^$()[]{}\\" else sep
    headers = lines.filter(F.col("line_no") == 0).select(
        "file_name", F.split(F.col("line"), pattern, -1).alias("header")).dropDuplicates(["file_name"])
    data = lines.filter(F.col("line_no") > 0).select(
        "file_name", "line_no", "line", F.split(F.col("line"), pattern, -1).alias("fields"))
    return data.join(headers, "file_name", "left"), headers


def _parse(raw: Column, dtype: str) -> tuple[Column, Column]:
    """(value, ok) for a non-null raw field of the declared type."""
    if dtype in ("int", "bigint"):
        val = raw.try_cast(dtype)
        return val, raw.rlike(INT_PATTERN) & val.isNotNull()
    if dtype == "double":
        val = raw.try_cast("double")
        return val, raw.rlike(NUMBER_PATTERN) & val.isNotNull()
    if dtype == "date":
        val = F.try_to_timestamp(raw, F.lit("yyyy-MM-dd")).cast("date")
        return val, raw.rlike(DATE_PATTERN) & val.isNotNull()
    return raw, F.lit(True)


def parse_feed(lines: DataFrame, types: dict[str, str], sep: str = ";",
               null_tokens: Sequence[str] = NULL_TOKENS) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantined lines (``file_name, line_no, line, reason``)."""
    data, _ = split_lines(lines, sep)
    names, line = list(types), ["file_name", "line_no", "line"]
    # One step each for fields, values and reasons: in a single one, the code made for it outgrows the JVM's limit.
    def raw(name: str) -> Column:
        at = F.array_position("header", F.lit(name))
        return _token(F.when((at > 0) & (at <= F.size("fields")), F.get("fields", (at - 1).cast("int"))), null_tokens)

    fields = data.select(*line, F.size("fields").alias("_got"), F.when(F.col("header").isNotNull(), F.size("header")).alias("_expected"),
                         *[raw(n).alias(f"_raw_{n}") for n in names])
    parsed = {n: _parse(F.col(f"_raw_{n}"), t) for n, t in types.items()}
    width_ok = F.col("_got") == F.col("_expected")
    checked = fields.select(*line, "_got", "_expected", *[F.when(width_ok, value).alias(n) for n, (value, _) in parsed.items()],
                            *[(F.col(f"_raw_{n}").isNotNull() & ~ok).alias(f"_bad_{n}") for n, (_, ok) in parsed.items()])
    reason = F.when(F.col("_expected").isNull(), F.lit("no header")).when(
        ~width_ok, F.concat(F.lit("expected "), F.col("_expected").cast("string"), F.lit(" fields, got "),
                            F.col("_got").cast("string"))).otherwise(
        F.concat_ws("; ", *[F.when(F.col(f"_bad_{n}"), F.lit(f"bad {n}")) for n in names]))
    tagged = checked.select(*line, *names, F.nullif(reason, F.lit("")).alias("reason"))
    typed = tagged.filter(F.col("reason").isNull()).select("file_name", "line_no", *names)
    quarantine = tagged.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return typed, quarantine


def infer_narrow_types(lines: DataFrame, sep: str = ";", null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Per header column: kind, narrowest storage type, nulls, min and max over all files."""
    data, headers = split_lines(lines, sep)
    good = data.filter(F.col("header").isNotNull() & (F.size("fields") == F.size("header")))
    cells = good.select(F.posexplode(F.arrays_zip(F.col("header").alias("h"), F.col("fields").alias("f")))
                        .alias("pos", "hf"))
    cells = cells.select("pos", F.col("hf.h").alias("column_name"), _token(F.col("hf.f"), null_tokens).alias("v"))
    is_int = F.col("v").rlike(INT_PATTERN)
    is_num = F.col("v").rlike(NUMBER_PATTERN) & F.col("v").try_cast("double").isNotNull()
    num = F.col("v").try_cast("double")
    agg = cells.groupBy("column_name").agg(
        F.min("pos").alias("_pos"), F.count_if(F.col("v").isNull()).cast("long").alias("n_null"),
        F.bool_and(F.when(F.col("v").isNotNull(), is_int)).alias("_all_int"),
        F.bool_and(F.when(F.col("v").isNotNull(), is_num)).alias("_all_num"),
        F.min(F.when(is_num, num)).alias("_min"), F.max(F.when(is_num, num)).alias("_max"))
    kind = (F.when(F.coalesce(F.col("_all_int"), F.lit(True)), "int")
            .when(F.coalesce(F.col("_all_num"), F.lit(True)), "float").otherwise("string"))
    lo, hi = F.col("_min"), F.col("_max")
    int_type = (F.when(lo >= 0, F.when(hi < 255, "uint8").when(hi < 65535, "uint16")
                       .when(hi < 4294967295.0, "uint32").otherwise("uint64"))
                .when((lo > -128) & (hi < 127), "int8").when((lo > -32768) & (hi < 32767), "int16")
                .when((lo > -2147483648.0) & (hi < 2147483647.0), "int32").otherwise("int64"))
    storage = F.when(kind == "int", F.coalesce(int_type, F.lit("int8"))).when(kind == "float", "float32").otherwise("object")
    spark_type = F.create_map(*[F.lit(x) for pair in [
        ("uint8", "smallint"), ("uint16", "int"), ("uint32", "bigint"), ("uint64", "decimal(20,0)"),
        ("int8", "tinyint"), ("int16", "smallint"), ("int32", "int"), ("int64", "bigint"),
        ("float32", "float"), ("object", "string")] for x in pair])
    out = agg.withColumn("kind", kind).withColumn("storage", storage)
    return out.orderBy("_pos").select(
        "column_name", F.col("storage").alias("kind"), spark_type[F.col("storage")].alias("spark_type"),
        "n_null", F.when(F.col("kind") != "string", lo).alias("min_value"),
        F.when(F.col("kind") != "string", hi).alias("max_value"))
