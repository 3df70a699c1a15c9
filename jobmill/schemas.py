"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TEXTS = ArrayType(StringType())
TIME = TimestampType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()


def table(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A run is one crawl of one employer, identified by the tax ID `cif`.
RUN_KEY = ["cif", "run_ts"]

JOB_TYPES = {
    "url": TEXT,
    "title": TEXT,
    "company": TEXT,
    "cif": TEXT,
    "location": TEXTS,
    "tags": TEXTS,
    "workmode": TEXT,
    "salary": TEXT,
    "scraped_at": TIME,
    "status": TEXT,
    "vdate": TIME,
    "expirationdate": TIME,
    "source": TEXT,
}
JOB_COLUMNS = list(JOB_TYPES)

COMPANY_TYPES = {
    "id": TEXT,
    "company": TEXT,
    "brand": TEXT,
    "group_name": TEXT,
    "status": TEXT,
    "location": TEXTS,
    "website": TEXTS,
    "career": TEXTS,
    "last_scraped": TEXT,
    "scraper_file": TEXT,
}
COMPANY_COLUMNS = list(COMPANY_TYPES)

# Maps column names to JSON field names where the two differ.
JSON_NAMES = {
    "scraped_at": "date",
    "group_name": "group",
    "last_scraped": "lastScraped",
    "scraper_file": "scraperFile",
}

TABLE_SCHEMAS = {
    "jobs": table(**JOB_TYPES),
    "companies": table(**COMPANY_TYPES),
    "targets": table(
        cif=TEXT,
        legal_name=TEXT,
        brand=TEXT,
        website=TEXT,
        career_url=TEXT,
        api_base=TEXT,
        default_location=TEXT,
        scraper_file=TEXT,
    ),
    "captures": table(
        capture_id=LONG,
        run_ts=TIME,
        cif=TEXT,
        kind=TEXT,
        page_no=INT,
        attempt=INT,
        url=TEXT,
        http_status=INT,
        body=TEXT,
        error=TEXT,
        fetched_at=TIME,
    ),
    "crawl_runs": table(cif=TEXT, run_ts=TIME, completed_at=TIME),
    "raw_postings": table(
        posting_id=LONG,
        run_ts=TIME,
        cif=TEXT,
        source_rank=INT,
        source=TEXT,
        url=TEXT,
        title=TEXT,
        company=TEXT,
        location=TEXTS,
        workmode=TEXT,
        tags=TEXTS,
        salary=TEXT,
        description=TEXT,
        status=TEXT,
        uid=TEXT,
        job_id=TEXT,
        posted_date=TEXT,
    ),
    "probes": table(
        probe_id=LONG,
        probed_at=TIME,
        cif=TEXT,
        url=TEXT,
        http_method=TEXT,
        http_status=INT,
        body=TEXT,
        error=TEXT,
    ),
    "job_updates": table(update_id=LONG, sent_at=TIME, op=TEXT, **JOB_TYPES),
    "company_docs": table(submission_id=LONG, sent_at=TIME, doc=TEXT),
    "snapshot_files": table(cif=TEXT, saved_at=TIME, file_text=TEXT),
    "job_files": table(file_path=TEXT, kind=TEXT, saved_at=TIME, file_text=TEXT),
    "vocabulary": table(entry_id=LONG, list_name=TEXT, term=TEXT),
}


def json_name(column: str) -> str:
    """Return the JSON field name for a job or company column."""
    return JSON_NAMES.get(column, column)
