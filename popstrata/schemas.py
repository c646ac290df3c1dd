"""Declared schemas of the source tables."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()

# Ingestion metadata: source line number and load timestamp. All other columns are data columns.
ORIGIN_COLUMNS = ("line_no", "loaded_at")


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _dataset_schema(**data_columns: DataType) -> StructType:
    return _schema(line_no=BIGINT, loaded_at=TIMESTAMP, **data_columns)


_GROUP_COLUMNS = {
    "name": TEXT,
    "short_name": TEXT,
    "native_name": TEXT,
    "debut": TEXT,
    "company": TEXT,
    "members": BIGINT,
    "end_year": BIGINT,
    "parent_group": TEXT,
}

# The catalogue's four manually maintained datasets.
DATASETS = {
    "idols": _dataset_schema(
        stage_name=TEXT,
        full_name=TEXT,
        native_name=TEXT,
        birth_date=TEXT,
        group_name=TEXT,
        other_group=TEXT,
        country=TEXT,
        birthplace=TEXT,
        gender=TEXT,
        height_cm=DOUBLE,
    ),
    "boy_groups": _dataset_schema(**_GROUP_COLUMNS, fanclub_name=TEXT),
    "girl_groups": _dataset_schema(**_GROUP_COLUMNS, orig_members=BIGINT),
    "music_videos": _dataset_schema(
        release_date=TEXT,
        artist=TEXT,
        song_name=TEXT,
        native_name=TEXT,
        director=TEXT,
        video=TEXT,
        release_kind=TEXT,
        duration_s=DOUBLE,
    ),
}

SOURCE_TABLES = {
    **DATASETS,
    "stats_responses": _schema(
        response_id=BIGINT,
        video_key=TEXT,
        fetched_at=TIMESTAMP,
        landed_at=TIMESTAMP,
        http_status=INT,
        body=TEXT,
    ),
    "stored_files": _schema(
        file_id=BIGINT,
        container=TEXT,
        file_name=TEXT,
        modified_at=TIMESTAMP,
        content=BinaryType(),
    ),
}

BOY_GROUP, GIRL_GROUP = "Boy Group", "Girl Group"
GENRES = {"boy_groups": BOY_GROUP, "girl_groups": GIRL_GROUP}


def data_fields(schema: StructType) -> list[StructField]:
    """Return the schema's fields, excluding ingestion metadata."""
    return [field for field in schema if field.name not in ORIGIN_COLUMNS]


def data_columns(schema: StructType) -> list[str]:
    """Return the names of the `data_fields`."""
    return [field.name for field in data_fields(schema)]
