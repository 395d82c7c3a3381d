"""Five-stage pipeline that converts raw documents into training tokens.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR [--resume]

Each stage reads the full output of the previous stage and writes its own output as Parquet.
Every stage except the last preserves its input columns, including any extra ones.
All stages accept empty input.
"""

import argparse
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import bpe
from tablewright.llm.decontamination import drop_contaminated
from tablewright.llm.near_duplicates import drop_near_duplicates
from tablewright.llm.pii import sanitise
from tablewright.llm.quality import drop_low_quality
from tablewright.llm.queries import read_table, load_word_tokenizer
from tablewright.session import build_session
from tablewright.storage.files import Location, SharedPath
from tablewright.storage.scratch import temporary_tables, create_work_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short or repetitive texts, and outliers for their language and source."""
    return drop_low_quality(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts at 80% similarity, including repeated rows and rows without an id."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of words overlap the benchmark; keep texts with no words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and sensitive terms, then recompute ``n_chars``. Null text stays null."""
    return sanitise(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``n_tokens`` and ``decoded`` per row; null text has no tokens."""
    encoded = bpe.encode_and_decode(docs, load_word_tokenizer(spark))
    return encoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "decoded"
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("pii", mask_personal_data),
    ("bpe", tokenise),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: Location | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Outputs go to new, numbered folders in ``output_dir``, by default inside the shared folder.
    A stage's intermediate tables are released as soon as its output is written.

    ``resume`` continues an interrupted run on the same input: committed outputs are reused, while
    a partial output is left in place and recomputed in a sibling folder. Without ``resume``, a
    non-empty ``output_dir`` raises ``FileExistsError``.
    """
    output = (
        SharedPath(spark, output_dir)
        if output_dir
        else create_work_folder(spark, "pipeline")
    )
    if output.names() and not resume:
        raise FileExistsError(
            f"{output} is not empty; resume its run or choose another folder"
        )
    docs = read_table(spark, sf_dir, "documents")
    for stage_no, (name, stage) in enumerate(STAGES, 1):
        folder = _resolve_stage_folder(output, f"{stage_no}_{name}", resume)
        if not folder.exists():
            # Recomputing this stage invalidates any existing downstream outputs.
            resume = False
            with temporary_tables():
                stage(spark, docs, sf_dir).write.parquet(str(folder))
        docs = spark.read.parquet(str(folder))
    return docs


def _resolve_stage_folder(output: SharedPath, name: str, resume: bool) -> SharedPath:
    """Return a new stage folder, or the last attempt's folder if resuming and it was committed."""
    latest = None
    for attempt in count(1):
        folder = output / (name if attempt == 1 else f"{name}_attempt_{attempt}")
        if not folder.exists():
            return (
                latest
                if resume and latest and (latest / "_SUCCESS").exists()
                else folder
            )
        latest = folder


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="gets one folder for each stage's result")
    parser.add_argument(
        "--resume", action="store_true", help="skip the stages that are done"
    )
    given = parser.parse_args()
    run(
        build_session("corpus-pipeline"), given.data_dir, given.output_dir, given.resume
    )
