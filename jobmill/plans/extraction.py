"""Jobs that land the crawler's captures and parse individual capture kinds into rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from jobmill.folders import Folder
from jobmill.functions.places import requisition_locations
from jobmill.operators import collectors, landing
from jobmill.operators.keyed import drop_duplicate_deliveries
from jobmill.schemas import RUN_KEY
from jobmill.sources import ats, board, cards, portal, registry
from jobmill.sources.captures import BodyReader, digest
from jobmill.sources.vocabulary import load_vocabulary
from jobmill.staging import stage
from jobmill.warehouse import Warehouse, open_source_and_sink


def stage_parsed_captures(
    source: Warehouse, readers: dict[str, BodyReader]
) -> DataFrame:
    """Parse the bodies of the capture kinds in ``readers`` once and stage the result for reuse within a job."""
    return stage(
        digest(source.read("captures").filter(col("kind").isin(*readers)), readers),
        partition_by=["kind"],
    )


def land_captures(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new captures to the output ``captures`` table and report daily fetch health.

    The table is partitioned by run day and kind, so downstream jobs read only the bodies they need. The
    append is idempotent: each capture is written once, regardless of duplicate deliveries or reruns.
    """
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    if source.folder == sink.folder:
        raise ValueError("Captures cannot be landed in the folder that they arrive in.")
    captures = source.read("captures")
    delivery_counts = stage(landing.count_deliveries(captures))
    health = sink.publish(
        "fetch_health", landing.summarize_fetch_health(delivery_counts)
    )

    path = f"{sink.folder}/captures.parquet"
    existing = delivery_counts.select("capture_id", *landing.PARTITION_COLUMNS).filter(
        lit(False)
    )
    if Folder(spark, path).exists():
        date_range = health.agg(F.min("run_day"), F.max("run_day")).first()
        existing = (
            spark.read.schema(existing.schema)
            .parquet(path)
            .filter(col("run_day").between(*date_range))
        )
    landing.get_captures_to_land(captures, delivery_counts, existing).write.parquet(
        path, "append", landing.PARTITION_COLUMNS
    )
    return health


def parse_requisitions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse ATS search responses into one posting per requisition, and quarantine unparseable responses."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    searches = stage_parsed_captures(source, {"ats_search": ats.read_search})
    sink.quarantine("ats_searches", ats.find_unparseable_searches(searches))
    return ats.parse_requisitions(
        drop_duplicate_deliveries(searches, "capture_id"), source.read("targets")
    )


def parse_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each requisition's location text into a list of locations."""
    source = Warehouse(spark, input_dir)
    requisitions = ats.parse_requisitions(
        source.read("captures"), source.read("targets")
    )
    location_texts = requisitions.select(
        "capture_id", "pos", "location_text"
    ).distinct()
    return location_texts.withColumn(
        "location", requisition_locations(col("location_text"))
    )


def flag_expired_details(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag whether each ATS detail page has expired, based on its latest fetch in each run."""
    details = ats.parse_details(Warehouse(spark, input_dir).read("captures"))
    return details.select(*RUN_KEY, "url", "detail_id", "expired", "has_text")


def extract_listing_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the advert links from the job board's listing pages."""
    links = board.extract_listing_links(Warehouse(spark, input_dir).read("captures"))
    return links.select("capture_id", "pos", *RUN_KEY, "link").distinct()


def extract_detail_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the fields from each job-board detail page."""
    return drop_duplicate_deliveries(
        board.extract_detail_fields(Warehouse(spark, input_dir).read("captures")),
        "capture_id",
    )


def extract_result_cards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the title, company, location and link from each job card on the captured search pages."""
    return cards.extract_result_cards(
        Warehouse(spark, input_dir).read("captures")
    ).distinct()


def stage_result_pages(source: Warehouse) -> DataFrame:
    """Parse and stage the portal's result pages, because flattening reads them twice."""
    return stage(portal.parse_result_pages(source.read("captures")))


def flatten_result_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per job listed on the public portal in each run."""
    return portal.flatten_result_pages(stage_result_pages(Warehouse(spark, input_dir)))


def parse_registry_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the final outcome of each registry lookup after retries."""
    lookups = registry.parse_lookups(Warehouse(spark, input_dir).read("captures"))
    return lookups.select("*", "record.cui", "record.name", "record.inactive").drop(
        "record"
    )


def parse_registry_search(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ordered candidates for each brand search, and quarantine failed or unparseable searches."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    searches = stage(
        drop_duplicate_deliveries(
            registry.parse_searches(source.read("captures")), "capture_id"
        )
    )
    sink.quarantine(
        "registry_searches",
        searches.filter(col("failure").isNotNull()).drop("candidates"),
    )
    return registry.explode_search_candidates(searches)


def collect_ats_postings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the tagged, unexpired ATS postings, and quarantine requisitions without a title."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    targets = source.read("targets")
    vocabulary = load_vocabulary(source.read("vocabulary"))
    captures = stage_parsed_captures(source, ats.readers(vocabulary.skills_long))
    sink.quarantine(
        "requisitions",
        ats.find_untitled_requisitions(ats.parse_requisitions(captures, targets)),
    )
    return collectors.ats_postings(captures, targets, vocabulary)


def collect_board_postings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the job board's postings with their outbound URLs."""
    source = Warehouse(spark, input_dir)
    postings = collectors.board_postings(
        source.read("captures"), load_vocabulary(source.read("vocabulary"))
    )
    return collectors.normalize_employer_names(postings, source.read("targets"))


def collect_card_postings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the postings from search-result cards, with normalized locations and work modes."""
    source = Warehouse(spark, input_dir)
    return collectors.normalize_employer_names(
        collectors.card_postings(source.read("captures")), source.read("targets")
    )


def merge_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge the postings from all three sources, keeping one per run and URL by source priority."""
    source = Warehouse(spark, input_dir)
    vocabulary = load_vocabulary(source.read("vocabulary"))
    captures = stage_parsed_captures(source, collectors.readers(vocabulary))
    return collectors.collect_postings(
        captures, source.read("targets"), vocabulary
    ).drop("copies")
