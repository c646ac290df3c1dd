"""Inventory every CSV file in the layer directories, either loading it or reporting why it was rejected.

Other jobs skip hidden files because they may be left over from an interrupted write. The inventory includes them
so that it covers everything in storage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    length,
    lit,
    when,
    zeroifnull,
)

from popstrata.session import stored_meanwhile
from popstrata.sources import files, folders
from popstrata.sources.lake import LAYERS, Lake
from popstrata.sources.storage import Location, MissingInputError

FILES = "inventory_files"
RECORDS = "inventory_records"
_FILE_KEY = ["container", "object_name"]


def _file_outcomes(opened_files: DataFrame, records: DataFrame) -> DataFrame:
    metrics = {
        "n_records": count("*"),
        "n_chars": F.sum(length(array_join("fields", ""))),
    }
    file_metrics = records.groupBy(_FILE_KEY).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    file_statuses = files.one_per_file(opened_files).select(
        *_FILE_KEY, "n_bytes", "problem"
    )
    return file_statuses.join(file_metrics, _FILE_KEY, "left").select(
        *_FILE_KEY,
        "n_bytes",
        coalesce("problem", lit("loaded")).alias("status"),
        *(
            when(col("problem").isNull(), zeroifnull(name)).alias(name)
            for name in metrics
        ),
    )


def take_inventory(spark: SparkSession, lake: Lake) -> DataFrame:
    """Overwrite the audit tables `RECORDS` and `FILES`, and return the latter.

    `RECORDS` holds every record of every readable file, including duplicate and ragged records, with its file,
    record number and header. `FILES` holds each file's size and ``status``: ``bad_encoding``, ``open_quote``,
    ``empty`` or ``loaded``. For loaded files it also counts the stored records and the characters in their fields.
    Missing layer directories are skipped, but at least one must exist.
    """
    layer_dirs = {layer: Location(spark, getattr(lake, layer)) for layer in LAYERS}
    existing_dirs = {
        layer: folder for layer, folder in layer_dirs.items() if folder.exists()
    }
    if not existing_dirs:
        raise MissingInputError(
            "Nothing lies at "
            + " or ".join(folder.uri for folder in layer_dirs.values())
            + "."
        )
    with stored_meanwhile(spark, "inventory") as materialize:
        opened_files = files.open_listed(
            folders.list_files(spark, existing_dirs, files.CSV_SUFFIX, materialize),
            materialize,
        )
        records = files.file_records(opened_files).select(
            *_FILE_KEY, "record_no", "header", "fields"
        )
        return lake.write_table(
            _file_outcomes(opened_files, lake.write_table(records, "audit", RECORDS)),
            "audit",
            FILES,
        )
