"""Spark pipelines that turn crawled job postings into a validated, up-to-date job table."""
