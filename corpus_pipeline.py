"""Five-stage pipeline that turns raw documents into sharded training blocks.

Each stage takes the session, the previous stage's output and the directory of corpus tables. The first four only
filter rows and preserve the input columns, regardless of their names. Every stage handles null and duplicate ids,
null, empty and very long texts, and empty input; see `popstrata.llm.documents` for the rules.

    spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/corpus corpus_pipeline.py hdfs:///corpus hdfs:///mix
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from popstrata.llm.decontamination import drop_contaminated
from popstrata.llm.exact_dedup import DigestIndex
from popstrata.llm.mixing import Mix
from popstrata.llm.queries import cycling_weights, fit_quality_classifier, read_table
from popstrata.llm.simhash import drop_near_duplicates
from popstrata.llm.stage_log import StageLog
from popstrata.session import build_session, scratch_folder, stored

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def _use_small_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Python workers and the JVM retain the buffers of their largest batch, leaving less memory for later stages. The
    setting must persist after the call, because a stage is evaluated lazily when its output is written.
    """
    spark.conf.set(
        BATCH_BYTES_SETTING, spark.conf.get(BATCH_BYTES_SETTING, BATCH_BYTES)
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. Without labels, keep all rows."""
    _use_small_batches(spark)
    return fit_quality_classifier(docs, sf_dir).accepted(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the row with the smallest id."""
    with scratch_folder(spark, "digests") as index_path:
        return DigestIndex(spark, index_path).deduplicate(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each connected component of SimHash near-duplicates."""
    _use_small_batches(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack words into blocks and assign them to shards so that each source meets its target weight."""
    _use_small_batches(spark)
    return Mix(docs, cycling_weights).blocks()


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", remove_exact_copies),
    ("simhash near-dedup", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with scratch_folder(spark, "stages") as scratch_dir:
        for stage_no, (_, stage) in enumerate(STAGES, 1):
            docs = stored(
                stage(spark, docs, sf_dir),
                f"{scratch_dir}/{stage_no}" if stage_no < len(STAGES) else None,
            )
    return docs


def resume(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like `run`, but checkpoint each stage's output in ``work_dir`` and skip stages already completed there."""
    return StageLog(spark, work_dir, sf_dir).complete(
        STAGES, read_table(spark, sf_dir, "documents")
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and mix a corpus."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out", help="a new folder for the blocks")
    parser.add_argument(
        "--work-dir",
        help="keep each stage's result here, and go on from there after a stop",
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("popstrata").setLevel(logging.INFO)
    spark = build_session()
    blocks = (
        resume(spark, args.tables, args.work_dir)
        if args.work_dir
        else run(spark, args.tables)
    )
    blocks.write.parquet(args.out)


if __name__ == "__main__":
    main()
