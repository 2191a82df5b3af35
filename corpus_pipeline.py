"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR [--work-dir WORK_DIR]

With a work directory, an interrupted run resumes after its last completed stage.

Each stage takes ``(spark, docs, data_dir)`` and processes the previous stage's full output. All
but the last preserve the input columns and keep ``n_chars`` in sync with the text. See each
stage's operator for how it handles nulls, duplicate rows and empty tables.
"""

import logging
from argparse import ArgumentParser
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregauge.llm.mixing import mix_sources
from faregauge.llm.quality import drop_low_quality, fit_quality_model
from faregauge.llm.queries import pack_with_checksums, read_table, source_weights
from faregauge.llm.simhash import drop_near_duplicates
from faregauge.llm.substring_dedup import drop_duplicate_passages
from faregauge.session import create_cluster_session
from faregauge.storage.folders import Folder
from faregauge.storage.scratch import materialize

log = logging.getLogger("faregauge.corpus")

_INPUT_FILE = "input"
_SUCCESS_MARKER = ".done"


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no words."""
    return drop_low_quality(docs, fit_quality_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, then drop documents left with no words."""
    return _recompute_char_counts(drop_duplicate_passages(docs))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Upsampled documents keep their ids."""
    return _recompute_char_counts(mix_sources(docs, source_weights).documents())


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row and return its chunks with their ids and sequence positions."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mixing", mix),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each result as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


def run_with_checkpoints(
    spark: SparkSession, data_dir: str, work_dir: str
) -> DataFrame:
    """Like :func:`run`, but checkpoint results in ``work_dir`` and skip completed stages.

    Each stage attempt writes to its own directory and is committed by a sibling success marker.
    Nothing is overwritten or deleted. A work directory is tied to one input, which must not change.
    """
    work_folder = Folder(spark, work_dir)
    input_path = Folder(spark, data_dir).path
    if not work_folder.has(STAGES[0][0]):
        work_folder.write(_INPUT_FILE, input_path)
    elif (recorded_path := work_folder.read(_INPUT_FILE)) != input_path:
        raise ValueError(
            f"{work_dir} holds the stages of {recorded_path}, not of {input_path}"
        )

    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage_folder = Folder(spark, f"{work_folder.path}/{name}")
        marker = next(
            (
                entry
                for entry in stage_folder.names()
                if entry.endswith(_SUCCESS_MARKER)
            ),
            None,
        )
        attempt_id = marker.removesuffix(_SUCCESS_MARKER) if marker else uuid4().hex
        if not marker:
            stage(spark, docs, data_dir).write.parquet(
                f"{stage_folder.path}/{attempt_id}"
            )
            stage_folder.write(attempt_id + _SUCCESS_MARKER)
        docs = spark.read.parquet(f"{stage_folder.path}/{attempt_id}")
        log.info(
            "%s %s: %d rows",
            name,
            "was finished before" if marker else "ran",
            docs.count(),
        )
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    parser.add_argument(
        "--work-dir", help="keep the stages here, and skip those that are finished"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    spark = create_cluster_session()
    if args.work_dir:
        packed_df = run_with_checkpoints(spark, args.data_dir, args.work_dir)
    else:
        packed_df = run(spark, args.data_dir)
    packed_df.write.parquet(args.output_dir)


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()
