"""Jobs that run each operator on a directory of tables, with production parameters.

The directory contains the Parquet tables ``documents``, ``pages``, ``benchmark`` and ``labels``. When an operator
returns long texts or arrays, its job reports their sizes and digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    sort_array,
    transform,
)

from jobmill.llm import bpe, filter_audit, toxicity
from jobmill.llm.corpus import total_span_length, text_bytes
from jobmill.llm.decontamination import find_contamination
from jobmill.llm.near_dedup import SimilarityConfig, find_near_duplicates
from jobmill.llm.secret_scan import DETECTORS, find_secrets
from jobmill.llm.sentence_dedup import remove_repeated_sentences
from jobmill.llm.sharding import Shards, assign_shards
from jobmill.llm.site_templates import remove_templates
from jobmill.llm.source_divergence import count_terms, source_divergence
from jobmill.llm.suffix_dedup import remove_repeated_bytes
from jobmill.llm.token_store import read_token_store, write_token_store
from jobmill.staging import Scratch
from jobmill.warehouse import Warehouse

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
TOXICITY_THRESHOLD = 0.3
SHARD_COUNT = 24
# Bytes per record in addition to its text: a 64-bit id.
RECORD_OVERHEAD = 8


def _joined_digest(values: Column) -> Column:
    return sha2(array_join(values.cast("array<string>"), ","), 256)


def store_token_ids(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a compressed token store, then read back each document's offset and checksum."""
    store_dir = output_dir or Scratch(spark).path
    docs = Warehouse(spark, input_dir).read("documents")
    write_token_store(docs, store_dir, WORD_TOKENIZER, END_OF_DOCUMENT, by_word=True)
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    warehouse = Warehouse(spark, input_dir)
    return find_contamination(
        warehouse.read("documents"), warehouse.read("benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _joined_digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(spark: SparkSession, input_dir: str) -> toxicity.ToxicityModel:
    """Train on a bounded sample of the labelled documents, excluding a fixed 25% holdout set."""
    warehouse = Warehouse(spark, input_dir)
    return toxicity.train(
        toxicity.sample_labelled_documents(
            warehouse.read("documents"),
            warehouse.read("labels").filter(~_is_held_out()),
        )
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity score, its toxic spans, and whether it is in the holdout set."""
    docs = Warehouse(spark, input_dir).read("documents")
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, input_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "toxicity.score",
        (col("toxicity.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxicity.spans",
    )


def bpe_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of the token ids and decoded text."""
    return bpe.encode_and_decode(
        Warehouse(spark, input_dir).read("documents"), BYTE_TOKENIZER
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        _joined_digest(col("ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_byte_removal(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus, and summarize the result for each document."""
    removed_bytes = total_span_length(col("removed_spans"))
    return remove_repeated_bytes(Warehouse(spark, input_dir).read("documents")).select(
        "doc_id",
        (length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the secrets in each document, classified by how many documents and sources contain the same value."""
    base_kinds = [detector.kind for detector in DETECTORS if not detector.tentative]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )

    return find_secrets(Warehouse(spark, input_dir).read("documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        _joined_digest(format_findings(filter_by_kind(*base_kinds))).alias(
            "base_sha256"
        ),
        array_join(format_findings(col("findings")), ",").alias("spans"),
        array_join("findings.verdict", ",").alias("verdicts"),
    )


def repeated_sentence_removal(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove sentence windows that occur earlier in the corpus, and return each text with its removed byte count."""
    return remove_repeated_sentences(
        Warehouse(spark, input_dir).read("documents")
    ).select(
        "doc_id",
        "text",
        total_span_length(col("removed_spans")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each page's article text without the site template, and report the template's character count."""
    texts = remove_templates(Warehouse(spark, input_dir).read("pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "template_chars",
    )


def near_duplicate_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using two-word shingles, and flag the one to keep in each cluster."""
    return find_near_duplicates(
        Warehouse(spark, input_dir).read("documents"), SimilarityConfig(shingle_words=2)
    )


def filter_interactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report what each of five quality filters keeps, removes and costs, per language and filter ordering."""
    warehouse = Warehouse(spark, input_dir)
    filters = {
        "A": filter_audit.min_words_filter(100),
        "B": filter_audit.repetition_filter(80),
        "C": filter_audit.uppercase_filter(10),
        "D": filter_audit.regex_filter("[#$%&*|]"),
        "E": filter_audit.exact_duplicate_filter(),
    }
    labels = warehouse.read("labels")
    failing_ids = filter_audit.store_failing_ids(warehouse.read("documents"), filters)
    return failing_ids.audit(
        {"good": labels.filter("quality = 1"), "toxic": labels.filter("toxic = 1")}
    )


def source_divergences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pairwise term divergence between sources in a language, and each source's ten most distinctive terms."""
    return source_divergence(count_terms(Warehouse(spark, input_dir).read("documents")))


def document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's shard and slot across 24 equally weighted shards, and its shard after adding a 25th."""
    shards = Shards.equal(SHARD_COUNT)
    size = length(text_bytes()).cast("bigint") + RECORD_OVERHEAD
    docs = Warehouse(spark, input_dir).read("documents")
    records = docs.select(
        "doc_id", size.alias("size"), crc32(text_bytes()).alias("text_crc32")
    )
    grown_shard = shards.grown().shard_of(col("doc_id")).alias("grown_shard")
    sharded_df = assign_shards(records, shards, ties=["size", "text_crc32"])
    return sharded_df.select(
        *records.columns, lit("key").alias("law"), "shard", "slot", grown_shard
    )
