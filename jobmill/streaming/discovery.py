"""Streams that report new postings and unfetched pages to the crawlers. Late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from jobmill.schemas import RUN_KEY
from jobmill.sources import board
from jobmill.sources.captures import request_succeeded
from jobmill.streaming.runner import MicroBatch, QuerySpec, StreamRunner, StreamOptions
from jobmill.warehouse import open_source_and_sink


def aggregate_advert_sightings(postings: DataFrame) -> DataFrame:
    """Return each URL's earliest posting, first and last seen times, and number of sightings.

    Accepts a batch or streaming DataFrame.
    """
    sighting_columns = ["run_ts", "source_rank", "posting_id", "cif", "title"]
    deduplicated = postings.select("url", *sighting_columns).dropDuplicates(
        ["posting_id"]
    )
    adverts = deduplicated.groupBy("url").agg(
        F.min(struct(*sighting_columns)).alias("first"),
        F.max("run_ts").alias("last_seen"),
        count("*").alias("sightings"),
    )
    first_seen = col("first.run_ts").alias("first_seen")
    return adverts.select(
        "url",
        "first.posting_id",
        "first.cif",
        "first.title",
        first_seen,
        "last_seen",
        "sightings",
    )


def stream_new_postings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain a feed of raw postings that are not yet in the job table, deduplicated by URL."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    runner = StreamRunner("new_postings", sink, options)
    existing_urls = source.read("jobs").select("url")
    sightings = aggregate_advert_sightings(
        source.read_stream("raw_postings", options.files_per_batch)
    )
    feed_table = runner.table("new_postings", sightings.schema, ["url"])

    def publish_batch(batch: MicroBatch) -> None:
        # Semi join with the batch on the right, so Spark can broadcast it when it is small.
        matched_urls = existing_urls.join(batch.rows.select("url"), "url", "left_semi")
        feed_table.upsert(batch, batch.rows.join(matched_urls, "url", "left_anti"))

    runner.run(QuerySpec(sightings, publish_batch))
    return feed_table.read()


def aggregate_link_fetch_states(captures: DataFrame) -> DataFrame:
    """Classify each listed job-board link as ``fetched``, ``failed`` or ``missing``.

    Accepts a batch or streaming DataFrame. Listings and detail pages are combined in one aggregation rather
    than a join, so the state holds one small row per link regardless of arrival order.
    """
    listing_links = board.extract_listing_links(captures).select(
        *RUN_KEY, "link", col("fetched_at").alias("listed_at")
    )
    detail_requests = captures.filter(col("kind") == "board_detail").select(
        *RUN_KEY,
        col("url").alias("link"),
        when(request_succeeded(), col("capture_id")).alias("detail_id"),
        lit(True).alias("requested"),
    )
    link_events = listing_links.unionByName(detail_requests, allowMissingColumns=True)
    links = link_events.groupBy(*RUN_KEY, "link").agg(
        F.min("listed_at").alias("listed_at"),
        F.max("detail_id").alias("detail_id"),
        F.max("requested").alias("requested"),
    )
    fetch_state = (
        when(col("detail_id").isNotNull(), "fetched")
        .when(col("requested"), "failed")
        .otherwise("missing")
    )
    listed_links = links.filter(col("listed_at").isNotNull())
    return listed_links.select(
        *RUN_KEY, "link", "listed_at", fetch_state.alias("state"), "detail_id"
    )


def stream_links_to_details(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Match job-board links to their detail pages as captures arrive, to identify pages that need refetching."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    fetch_states = aggregate_link_fetch_states(
        source.read_stream("captures", options.files_per_batch)
    )
    return StreamRunner("board_links", sink, options).mirror(
        fetch_states, [*RUN_KEY, "link"]
    )
