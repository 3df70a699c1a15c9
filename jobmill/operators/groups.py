"""Group transitively linked records: reposted vacancies and company hierarchies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    sha2,
    struct,
    unhex,
    upper,
    when,
)

from jobmill.functions.text import null_if_empty, trim
from jobmill.operators.employers import count_by_company
from jobmill.operators.graph import connected_components, find_roots
from jobmill.operators.keyed import skew_join
from jobmill.staging import stage

# Shorter descriptions are boilerplate shared by unrelated postings.
MIN_LINKING_DESCRIPTION_LENGTH = 100


def _hash_link_keys() -> Column:
    """Return an array with a fixed-size hash of each key used to link postings; missing keys yield null."""
    long_description = when(
        length("description") >= MIN_LINKING_DESCRIPTION_LENGTH, col("description")
    )
    link_keys = {
        "uid": col("uid"),
        "job_id": col("job_id"),
        "description": long_description,
    }
    return array(
        *(
            unhex(sha2(concat(lit(f"{name}:"), null_if_empty(value)), 256))
            for name, value in link_keys.items()
        )
    )


def cluster_vacancies(postings: DataFrame) -> DataFrame:
    """Cluster each employer's posting URLs that share a ``uid``, a ``job_id`` or a description.

    URLs that share a key are connected to the smallest URL among them rather than pairwise, so the
    edge count stays linear in the number of URLs.
    """
    posting_node = struct("cif", "url").alias("node")
    links = stage(
        postings.select(
            "cif", "url", explode(_hash_link_keys()).alias("link")
        ).distinct()
    )
    non_null_links = links.filter(col("link").isNotNull())
    hubs = non_null_links.groupBy("cif", "link").agg(
        F.min("url").alias("hub"), count("*").alias("urls")
    )
    edges = skew_join(
        non_null_links, hubs.filter("urls > 1"), ["cif", "link"], "inner"
    ).select(posting_node.alias("a"), struct("cif", col("hub").alias("url")).alias("b"))
    nodes = (
        links.select(posting_node)
        .distinct()
        .join(connected_components(edges), "node", "left")
    )
    members = stage(
        nodes.select(
            "node.*", coalesce("component.url", "node.url").alias("vacancy_url")
        )
    )
    cluster_sizes = members.groupBy("cif", "vacancy_url").agg(count("*").alias("urls"))
    return skew_join(members, cluster_sizes, ["cif", "vacancy_url"])


def roll_up_company_groups(companies: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return each company's ultimate parent, with the number of companies and jobs under that parent."""

    def normalize_name(col_name: str) -> Column:
        return null_if_empty(trim(upper(col_name))).alias("name")

    ids_by_name = companies.groupBy(normalize_name("company")).agg(
        F.min("id").alias("parent")
    )
    parents = skew_join(
        companies.select(col("id").alias("node"), normalize_name("group_name")),
        ids_by_name,
        ["name"],
        "inner",
    )
    roots = find_roots(parents.drop("name")).withColumnRenamed("node", "id")
    hierarchy = companies.join(roots, "id", "left").select(
        "id",
        coalesce("root", "id").alias("root_id"),
        coalesce("depth", lit(0)).cast("int").alias("depth"),
    )
    members = count_by_company(hierarchy, jobs, "id", "own_jobs")
    group_totals = members.groupBy("root_id").agg(
        count("*").alias("group_companies"), F.sum("own_jobs").alias("group_jobs")
    )
    return skew_join(members, group_totals, ["root_id"])
