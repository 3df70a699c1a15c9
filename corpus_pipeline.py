"""Convert raw documents to token IDs: toxicity filtering, deduplication, decontamination, redaction and BPE.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
All but the last preserve the input schema. A null text passes every filter and gets no token IDs,
empty input produces empty output, and duplicate rows are reduced to one.

    spark-submit corpus_pipeline.py --input-dir FOLDER --output-dir FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from jobmill.llm import bpe, decontamination, near_dedup, secret_scan, toxicity
from jobmill.llm.corpus import sanitize_text
from jobmill.llm.queries import BYTE_TOKENIZER, TOXICITY_THRESHOLD, train_toxicity_model
from jobmill.session import build_session
from jobmill.staging import Scratch
from jobmill.warehouse import Warehouse


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return toxicity.drop_toxic(
        docs, train_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster connected by a five-word shingle similarity of at least 80%."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, Warehouse(spark, sf_dir).read("benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials that appear live and are shared by few owners, then recompute ``n_chars`` if present."""
    redacted = secret_scan.redact_secrets(docs)
    return (
        redacted.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ``ids`` and check that they decode back to its text."""
    decoded = bpe.encode_and_decode(docs, BYTE_TOKENIZER)
    n_tokens = size("ids").cast("bigint").alias("n_tokens")
    return decoded.select(
        "doc_id",
        "ids",
        n_tokens,
        (col("decoded") == sanitize_text()).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = Warehouse(spark, sf_dir).read("documents")
    previous_scratch = None
    for _, stage_fn in STAGES:
        scratch = Scratch(spark)
        docs = scratch.stage(stage_fn(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.release()
        previous_scratch = scratch
    return docs


def main() -> None:
    """Run the pipeline and publish its result as the table ``tokens``."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input-dir",
        required=True,
        help="the folder with documents, labels and benchmark",
    )
    parser.add_argument("--output-dir", required=True)
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    Warehouse(spark, args.output_dir).publish("tokens", run(spark, args.input_dir))


if __name__ == "__main__":
    main()
