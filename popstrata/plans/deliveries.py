"""Process incremental loads through Silver, enrichment, Gold and the exports, with stable surrogate ids.

A load is first merged into *ledgers*: state tables holding each dataset's deduplicated records with their ids, and
the latest call per video key. Each merge is atomic and writes only changed rows. The reporting tables are then
refreshed from the ledgers that have changed since the last successful publish.

Loads are deduplicated by content, so applying one is idempotent: redelivered rows change nothing, and an interrupted
load is completed by applying it again.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, xxhash64
from pyspark.sql.types import StructType

from popstrata import star
from popstrata.functions.missing import with_missing_as_null
from popstrata.functions.numbers import parse_whole_decimal_comma
from popstrata.operators.combine import union_all
from popstrata.operators.dedup import deduplicate_keep_first, with_fingerprint
from popstrata.operators.ids import with_dense_id
from popstrata.operators.ranking import argmax
from popstrata.plans.enrich import publish_enriched
from popstrata.plans.export import export_gold, read_export
from popstrata.plans.incremental import (
    LOAD_CUTOFFS,
    latest_calls_table,
    superseding_calls,
)
from popstrata.plans.medallion import StageError
from popstrata.schemas import DATASETS, GENRES
from popstrata.session import session_settings, run_concurrently, stored_meanwhile
from popstrata.sources.csv import write_csv
from popstrata.sources.extracts import split_by_arrival, read_source, source_location
from popstrata.sources.files import Materializer
from popstrata.sources.lake import Lake, typed_name
from popstrata.sources.live_table import LiveTable
from popstrata.sources.storage import Journal, Location, MissingInputError

RESPONSES = "stats_responses"
# The tables that a load may contain, mapped to their arrival timestamp columns.
ARRIVAL_COLUMNS = {**dict.fromkeys(DATASETS, "loaded_at"), RESPONSES: "landed_at"}
# Every load rewrites the tables that it affects, so stronger compression than Spark's default pays off.
_ZSTD_PARQUET_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}

Load = Mapping[str, DataFrame]


def read_load(spark: SparkSession, folder: str) -> Load:
    """Read a load from a folder containing extracts of one or more source tables."""
    tables = [
        table
        for table in ARRIVAL_COLUMNS
        if source_location(spark, folder, table).exists()
    ]
    if not tables:
        raise MissingInputError(
            f"{folder} holds none of {', '.join(f'{table}.parquet' for table in ARRIVAL_COLUMNS)}."
        )
    return {table: read_source(spark, folder, table) for table in tables}


def _ledger(spark: SparkSession, lake: Lake, table: str) -> LiveTable:
    path = lake.path("silver", f"{table}_ledger")
    if table == RESPONSES:
        return latest_calls_table(spark, path)
    schema = StructType(
        [*DATASETS[table], *StructType.fromDDL("id bigint, fingerprint binary")]
    )
    return LiveTable(spark, path, schema, key=["id"])


def _origin_key() -> Column:
    """Build the key of a record within its load. The hash distinguishes records that share a line number."""
    # Match the nullable fields that the key has once stored, so a join on it needs no cast and can reuse its shuffle.
    return (
        struct("line_no", xxhash64("fingerprint"))
        .cast("struct<line_no: bigint, hash: bigint>")
        .alias("origin")
    )


def _changed_origin_keys(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the `_origin_key` of new records and of earlier duplicates of stored ones, the latter with their ``id``.

    Only fingerprints, ids and line numbers are shuffled or read from the ledger.
    """
    existing = ledger.select("fingerprint", "id", col("line_no").alias("known_line_no"))
    joined = deduplicate_keep_first(records.select("line_no", "fingerprint")).join(
        existing, "fingerprint", "left"
    )
    return joined.filter("id IS NULL OR line_no < known_line_no").select(
        _origin_key(), "id"
    )


def _lookup_records(records: DataFrame, origin_keys: DataFrame) -> DataFrame:
    """Return one full record for each row of ``origin_keys``, with that row's ``id``."""
    return (
        records.select("*", _origin_key())
        .join(origin_keys, "origin")
        .dropDuplicates(["origin"])
    )


def _merge_records(ledger: LiveTable, delivered: DataFrame, keep: Materializer) -> None:
    """Insert new records with the next ids, and update stored ones from an earlier duplicate, preserving their id."""
    records = with_fingerprint(with_missing_as_null(delivered))
    existing = ledger.read()
    changed = keep(_changed_origin_keys(records, existing))
    inserts = changed.filter("id IS NULL")
    updates = changed.filter("id IS NOT NULL")
    if not inserts.isEmpty():
        max_id = coalesce(existing.agg(F.max("id")).scalar(), lit(0))
        numbered = with_dense_id(inserts, "place", position="origin.line_no")
        origin_keys = numbered.select("origin", (max_id + col("place")).alias("id"))
        ledger.append(_lookup_records(records, origin_keys), ledger.last_load() + 1)
    if not updates.isEmpty():
        # Materialize the updates separately so Spark knows their actual size and can broadcast them if small.
        ledger.merge(_lookup_records(records, keep(updates)), ledger.last_load() + 1)


def _merge(
    ledger: LiveTable, table: str, delivered: DataFrame, keep: Materializer
) -> None:
    if table != RESPONSES:
        _merge_records(ledger, delivered.to(DATASETS[table]), keep)
    elif not (calls := keep(superseding_calls(delivered, ledger.read()))).isEmpty():
        ledger.merge(calls, ledger.last_load() + 1)


def _rename_id(rows: DataFrame, name: str) -> DataFrame:
    return rows.withColumn(name, col("id")).drop("id")


def _publish(
    lake: Lake,
    ledgers: Mapping[str, DataFrame],
    changed: Collection[str],
    keep: Materializer,
) -> None:
    """Overwrite the tables downstream of the ``changed`` ledgers, using the same schemas as a full run."""
    spark = ledgers[RESPONSES].sparkSession

    def publish_silver(dataset: str) -> None:
        df = lake.write_table(
            ledgers[dataset].drop("id"), "silver", typed_name(dataset)
        )
        write_csv(df, lake.path("silver", dataset))

    def publish_idols() -> None:
        lake.write_table(
            star.prepare_idol_dimension(_rename_id(ledgers["idols"], "id_idol")),
            "gold",
            star.IDOLS,
        )

    def publish_groups() -> None:
        df = _rename_id(
            star.prepare_group_dimension(star.union_group_datasets(ledgers.get)),
            "id_group",
        )
        lake.write_table(
            df.select("genre", *df.drop("genre").columns), "gold", star.GROUPS
        )

    def publish_videos() -> None:
        enriched = keep(
            star.join_video_stats(ledgers["music_videos"], ledgers[RESPONSES])
        )
        publish_enriched(lake, enriched.drop("id"))
        lake.write_table(
            star.prepare_video_dimension(
                _rename_id(enriched.drop("loaded_at"), "id_video")
            ),
            "gold",
            star.VIDEOS,
        )

    job_inputs = {
        publish_videos: ("music_videos", RESPONSES),
        publish_groups: GENRES,
        publish_idols: ("idols",),
    }
    job_inputs |= {partial(publish_silver, dataset): (dataset,) for dataset in DATASETS}
    run_concurrently(
        spark,
        *(
            job
            for job, tables in job_inputs.items()
            if any(table in changed for table in tables)
        ),
    )
    dimensions = (
        lake.read_table(spark, "gold", name) for name in (star.VIDEOS, star.GROUPS)
    )
    lake.write_table(star.build_fact_table(*dimensions), "gold", star.FACTS)
    export_gold(spark, lake)


def _publication_journal(spark: SparkSession, lake: Lake) -> Journal:
    """Open the journal of published ledger versions, which also marks the lake as incrementally loaded."""
    journal = Journal(Location(spark, lake.path("audit", "deliveries")))
    if not journal.last():
        if any(
            Location(spark, lake.path("silver", typed_name(dataset))).exists()
            for dataset in DATASETS
        ):
            raise StageError(
                f"{lake.silver} wasn't built from loads, and a load would replace its rows. "
                "Deliver its sources to a new lake as the first load, which gives them the same ids."
            )
        journal.append({}, {})
    return journal


def apply_load(spark: SparkSession, lake: Lake, load: Load) -> list[str]:
    """Apply a load to the layers and exports, and return the names of the tables that changed.

    The result matches a full run over all loads so far, except that existing records keep their ids
    and new records get the next ids in source order. The load may omit tables.
    """
    if unknown := set(load) - set(ARRIVAL_COLUMNS):
        raise ValueError(
            f"Unknown tables {sorted(unknown)}; a load may hold {', '.join(ARRIVAL_COLUMNS)}."
        )
    journal = _publication_journal(spark, lake)
    published = journal.last()
    ledgers = {table: _ledger(spark, lake, table) for table in ARRIVAL_COLUMNS}
    with session_settings(spark, _ZSTD_PARQUET_SETTINGS), stored_meanwhile(
        spark, "delivery"
    ) as materialize:
        run_concurrently(
            spark,
            *(
                partial(_merge, ledgers[table], table, df, materialize)
                for table, df in load.items()
            ),
        )
        versions = {table: ledger.last_load() for table, ledger in ledgers.items()}
        if changed := [
            table
            for table, version in versions.items()
            if version != published.get(table)
        ]:
            snapshots = {
                table: ledger.read().drop("fingerprint")
                for table, ledger in ledgers.items()
            }
            _publish(lake, snapshots, changed, materialize)
            journal.append(versions, published)
    return changed


def exported_group_totals(spark: SparkSession, lake: Lake) -> DataFrame:
    """Aggregate the fact export that the dashboard reads by group name. The totals count each video once."""
    export = read_export(lake.read_table(spark, "gold", star.FACTS), lake, star.FACTS)
    numeric_cols = (
        parse_whole_decimal_comma(col(name)).alias(name)
        for name in ("id_video", "vues", "likes")
    )
    facts = export.select("nom_du_groupe", *numeric_cols)
    videos = facts.groupBy(facts.columns).count()
    return videos.groupBy("nom_du_groupe").agg(
        F.sum("count").alias("n_fact_rows"),
        count("*").alias("n_videos"),
        F.sum("vues").alias("total_vues"),
        F.sum("likes").alias("total_likes"),
        argmax("id_video", "vues").alias("top_id_video"),
    )


def _backfill_loads(history: Load, cuts: Sequence[datetime]) -> Iterator[Load]:
    """Split the history into loads by arrival time. The last load overlaps the previous one, like a final catch-up."""
    splits = {
        table: list(split_by_arrival(df, ARRIVAL_COLUMNS[table], cuts))
        for table, df in history.items()
    }
    for index in range(len(cuts)):
        yield {table: loads[index] for table, loads in splits.items()}
    yield {table: union_all(loads[-2:]) for table, loads in splits.items()}


def medallion_incremental_run(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    cuts: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Build all layers incrementally, and report each group's totals in the exported facts after every load."""
    lake, reports = lake or Lake.fresh(spark), []
    history = {table: read_source(spark, data_dir, table) for table in ARRIVAL_COLUMNS}
    for load_no, load in enumerate(_backfill_loads(history, cuts), start=1):
        apply_load(spark, lake, load)
        totals = exported_group_totals(spark, lake).select(
            lit(load_no).alias("load_no"), "*"
        )
        reports.append(
            lake.write_table(totals, "audit", f"exported_totals/load_{load_no}")
        )
    return union_all(reports)
