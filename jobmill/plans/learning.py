"""Machine learning jobs. Each trained model is published as ``models/<name>``, and its held-out
evaluation metrics as ``metrics/<name>``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from jobmill.models import families, skill_terms, soft_expiry, tag_rules
from jobmill.models.crossfit import CrossFittedModel
from jobmill.models.expiry_risk import ExpiryRiskModel, build_expiry_examples
from jobmill.models.salary import SalaryModel, build_salary_examples
from jobmill.models.workmode import WorkmodeModel, build_workmode_examples
from jobmill.session import run_concurrently
from jobmill.sources.vocabulary import load_vocabulary
from jobmill.staging import stage
from jobmill.warehouse import Warehouse, open_source_and_sink


def _train_and_publish(
    sink: Warehouse, name: str, kind: type[CrossFittedModel], examples: DataFrame
) -> DataFrame:
    model, predictions = kind.train(examples)
    run_concurrently(
        sink.spark,
        lambda: sink.publish_files(f"models/{name}", model.save),
        lambda: sink.publish(f"metrics/{name}", kind.evaluate(predictions)),
    )
    return predictions


def predict_workmode(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the stated work mode and the one predicted from the text for each posting with a description."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    return _train_and_publish(
        sink,
        "workmode",
        WorkmodeModel,
        build_workmode_examples(source.read("raw_postings")),
    )


def estimate_salary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each stored job's stated salary in RON and an estimate from its title, tags, locations and work mode."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    return _train_and_publish(
        sink, "salary", SalaryModel, build_salary_examples(source.read("jobs"))
    )


def predict_expiry_risk(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each stored job's observed expiry label and the risk predicted from the job's features alone."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    examples = build_expiry_examples(source.read("jobs"), source.read("probes"))
    return _train_and_publish(sink, "expiry_risk", ExpiryRiskModel, examples)


def suggest_tags(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest three tags for each job that has a title, based on the title alone."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    jobs = source.read("jobs")
    rules = sink.publish("models/tag_rules", tag_rules.learn_tag_rules(jobs))
    suggestions = stage(
        tag_rules.suggest_tags(rules, tag_rules.select_titled_jobs(jobs))
    )
    sink.publish("metrics/tag_rules", tag_rules.evaluate_suggestions(suggestions))
    return suggestions.select("url", (size("known") > 0).alias("tagged"), "suggested")


def cluster_job_families(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster postings into occupational families, regardless of their language."""
    return families.cluster_job_families(
        Warehouse(spark, input_dir).read("raw_postings")
    )


def detect_soft_expiry(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find pages that pass the content check even though they say that the posting is closed."""
    source = Warehouse(spark, input_dir)
    return soft_expiry.detect_soft_expiry(source.read("probes"), source.read("jobs"))


def suggest_skill_terms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest skills and tools that appear in posting text but are missing from both tagging vocabularies."""
    source = Warehouse(spark, input_dir)
    vocabulary = load_vocabulary(source.read("vocabulary"))
    known_skills = [*vocabulary.skills_long, *vocabulary.skills_short]
    return skill_terms.suggest_skill_terms(source.read("raw_postings"), known_skills)
