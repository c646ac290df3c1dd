"""Exact deduplication of records across all data columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, sha2, unhex

from popstrata.functions.names import quoted
from popstrata.schemas import DOUBLE, ORIGIN_COLUMNS, data_columns, data_fields


def deduplicate_keep_first(df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Deduplicate records, keeping the smallest ``line_no``. Optionally add the occurrence count as ``count_as``.

    Uses a hash aggregation rather than a window, so each task combines its duplicates before the
    shuffle and heavily duplicated records don't cause skew.
    """
    # Grouping normalises -0.0 to 0.0, so doubles are also taken from the first occurrence, not the grouping key.
    preserved_cols = [
        field.name
        for field in df.schema
        if field.dataType == DOUBLE or field.name in ORIGIN_COLUMNS
    ]
    aliases = {name: f"_first_{i}" for i, name in enumerate(preserved_cols)}
    deduplicated = df.groupBy([quoted(name) for name in data_columns(df.schema)]).agg(
        F.expr("count(*) AS _copies"),
        *(
            F.expr(f"min_by({quoted(name)}, line_no) AS {alias}")
            for name, alias in aliases.items()
        ),
    )
    select_exprs = [
        f"{aliases.get(name, quoted(name))} AS {quoted(name)}" for name in df.columns
    ]
    return deduplicated.selectExpr(
        select_exprs + ([f"_copies AS {count_as}"] if count_as else [])
    )


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add a SHA-256 ``fingerprint`` of the data columns, shared only by exact duplicates."""
    # Adding zero normalises -0.0 to 0.0.
    value_exprs = (
        quoted(field.name) + " + 0D" * (field.dataType == DOUBLE)
        for field in data_fields(df.schema)
    )
    # Length-prefix each value so distinct records never serialize identically, even if they contain delimiters.
    string_exprs = (f"string({expr})" for expr in value_exprs)
    serialized = concat_ws(
        ",",
        *(
            F.expr(f"concat_ws(':', string(octet_length({expr})), {expr})")
            for expr in string_exprs
        ),
    )
    return df.withColumn("fingerprint", unhex(sha2(serialized, 256)))


def fingerprints(df: DataFrame) -> DataFrame:
    """Return only the ``line_no`` and ``fingerprint`` of each record."""
    return with_fingerprint(df).select("line_no", "fingerprint")
