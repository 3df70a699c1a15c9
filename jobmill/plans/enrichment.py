"""Jobs that enrich and deduplicate the raw postings that collectors submit without their source pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from jobmill.operators import postings
from jobmill.operators.keyed import drop_duplicate_deliveries
from jobmill.schemas import JOB_COLUMNS, RUN_KEY
from jobmill.sources.vocabulary import Vocabulary, load_vocabulary
from jobmill.warehouse import Warehouse, open_source_and_sink


def _read_postings(spark: SparkSession, input_dir: str) -> DataFrame:
    return Warehouse(spark, input_dir).read("raw_postings")


def _read_vocabulary(spark: SparkSession, input_dir: str) -> Vocabulary:
    return load_vocabulary(Warehouse(spark, input_dir).read("vocabulary"))


def _select_per_posting(enriched: DataFrame, *columns: str) -> DataFrame:
    return drop_duplicate_deliveries(
        enriched.select("posting_id", *columns), "posting_id"
    )


def tag_skills(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tag each posting with the skills it mentions from the long vocabulary."""
    terms = _read_vocabulary(spark, input_dir).skills_long
    return _select_per_posting(
        postings.tag_skills(_read_postings(spark, input_dir), terms), "skills"
    )


def tag_experience(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tag each posting with its required years of experience."""
    return _select_per_posting(
        postings.tag_experience(_read_postings(spark, input_dir)), "experience"
    )


def assemble_tags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each posting's final list of up to 20 tags: skills, then experience, then flags."""
    terms = _read_vocabulary(spark, input_dir).skills_long
    return _select_per_posting(
        postings.assemble_tags(_read_postings(spark, input_dir), terms), "tags"
    )


def tag_descriptions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tag each posting with up to 15 terms from the short job-board vocabulary."""
    terms = _read_vocabulary(spark, input_dir).skills_short
    return _select_per_posting(
        postings.tag_descriptions(_read_postings(spark, input_dir), terms), "tags"
    )


def extract_salary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the salary range from each posting's text."""
    return _select_per_posting(
        postings.extract_salary(_read_postings(spark, input_dir)), "salary"
    )


def infer_workmode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer each posting's work mode from its title using source-specific rules."""
    return _select_per_posting(
        postings.infer_workmode(_read_postings(spark, input_dir)),
        "source_rank",
        "workmode",
    )


def dedupe_within_source(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate postings by URL within each run and source, keeping the first."""
    deduped = postings.dedupe_within_source(_read_postings(spark, input_dir))
    return deduped.select(*RUN_KEY, "source_rank", "url", "posting_id", "title")


def dedupe_postings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Keep the highest-priority posting per run and URL, and count the duplicates dropped."""
    return postings.count_duplicates(_read_postings(spark, input_dir))


def to_job_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map postings to the job model using the employer's legal name; quarantine those with an unknown employer."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    raw_postings = source.read("raw_postings")
    companies = source.read("companies")
    unmatched = _select_per_posting(
        postings.get_unknown_employer_postings(raw_postings, companies), *RUN_KEY, "url"
    )
    sink.quarantine("postings", unmatched.withColumn("reason", lit("unknown_employer")))
    jobs = postings.to_job_model(postings.attach_company(raw_postings, companies))
    return _select_per_posting(jobs, *JOB_COLUMNS).drop("vdate", "expirationdate")
