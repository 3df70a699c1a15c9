"""Audit how document filters interact, using one staged table of failing ids per filter.

The texts are scanned once to populate those tables, and everything else is computed with joins on ids. Anti-joins
find the rows that pass a prefix of the filter order. Semi-joins find the rows that the next filter removes, the
rows it would remove redundantly, and the labelled documents it drops. Order within a prefix does not matter, so
all permutations of five filters share just 32 prefixes.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    count,
    count_if,
    explode,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    split,
    unhex,
    when,
)

from jobmill.functions.core import let
from jobmill.llm.corpus import text_bytes, sanitize_text
from jobmill.operators.keyed import skew_join
from jobmill.session import run_concurrently
from jobmill.staging import Scratch, stage

# The report lists every permutation, and eight filters already produce 40,320.
MAX_FILTERS = 8

_WORD = r"[^\x20\x09-\x0D]+"


def _filter_flagged(rows: DataFrame) -> DataFrame:
    return rows.filter("evidence")


class QualityFilter(NamedTuple):
    """A document filter, defined by a per-row ``evidence`` expression and a function that selects failing rows.

    ``failing`` receives the ``id``, ``doc_id`` and ``evidence`` of all rows. By default, a row fails if its
    ``evidence`` is true.
    """

    evidence: Column
    failing: Callable[[DataFrame], DataFrame] = _filter_flagged


def _words() -> Column:
    return regexp_extract_all(sanitize_text(), lit(_WORD), 0)


def min_words_filter(min_words: int) -> QualityFilter:
    """Build a filter that rejects texts with fewer than ``min_words`` words."""
    return QualityFilter(F.size(_words()) < min_words)


def repetition_filter(min_distinct_percent: int) -> QualityFilter:
    """Build a filter that rejects texts whose percentage of distinct words is below ``min_distinct_percent``."""

    def is_repetitive(words: Column) -> Column:
        n_distinct, n_total = (
            F.size(col).cast("bigint") for col in (array_distinct(words), words)
        )
        return 100 * n_distinct < min_distinct_percent * n_total

    return QualityFilter(let(_words(), is_repetitive))


def uppercase_filter(max_uppercase_percent: int) -> QualityFilter:
    """Build a filter that rejects texts whose percentage of A-Z code points exceeds ``max_uppercase_percent``."""
    n_uppercase = regexp_count(sanitize_text(), lit("[A-Z]")).cast("bigint")
    return QualityFilter(
        100 * n_uppercase
        > max_uppercase_percent * length(sanitize_text()).cast("bigint")
    )


def regex_filter(pattern: str) -> QualityFilter:
    """Build a filter that rejects texts containing a match for the regular expression ``pattern``."""
    return QualityFilter(sanitize_text().rlike(pattern))


def exact_duplicate_filter() -> QualityFilter:
    """Build a filter that rejects rows whose text also appears under a smaller ``doc_id``. Null ids sort last."""

    def find_duplicates(rows: DataFrame) -> DataFrame:
        digest_stats = rows.groupBy("evidence").agg(
            F.min("doc_id").alias("first"), count("*").alias("copies")
        )
        duplicates = skew_join(
            rows,
            digest_stats.filter("copies > 1 AND first IS NOT NULL"),
            ["evidence"],
            "inner",
        )
        return duplicates.filter(~F.col("doc_id").eqNullSafe(F.col("first")))

    return QualityFilter(unhex(sha2(text_bytes(), 256)), find_duplicates)


def _sort_letters(letters: Column) -> Column:
    return array_join(sort_array(split(letters, "")), "")


@dataclass(frozen=True)
class FailingIds:
    """The ``id``, ``doc_id`` and ``part`` of every row, plus the failing ids of each filter, keyed by its letter."""

    documents: DataFrame
    failing: Mapping[str, DataFrame]

    def _at_every_prefix(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per subset of filters.

        Rows are repartitioned before the explode so that later joins do not shuffle the replicated rows.
        """
        letters = sorted(self.failing)
        prefixes = [
            "".join(subset)
            for size in range(len(letters) + 1)
            for subset in combinations(letters, size)
        ]
        return rows.repartition("id").withColumn("prefix", explode(lit(prefixes)))

    def survivors(self, rows: DataFrame) -> DataFrame:
        """Return each row once per ``prefix`` (sorted filter letters) whose filters its ``id`` all passes."""
        remaining = self._at_every_prefix(rows)
        for letter, failing_ids in self.failing.items():
            join_condition = (F.col("id") == F.col("failed")) & F.col(
                "prefix"
            ).contains(letter)
            remaining = remaining.join(
                failing_ids.toDF("failed"), join_condition, "left_anti"
            )
        return remaining

    def failures(self) -> DataFrame:
        """Return one row per document and ``filter`` that it fails."""
        failure_dfs = (
            self.documents.join(failing_ids, "id", "left_semi").withColumn(
                "filter", lit(letter)
            )
            for letter, failing_ids in self.failing.items()
        )
        return reduce(DataFrame.unionByName, failure_dfs)

    def _redundancies(self, failures: DataFrame) -> DataFrame:
        """Return each failure once per ``prefix`` of other filters that has already removed its document."""
        pending = self._at_every_prefix(failures).filter(
            ~F.col("prefix").contains(F.col("filter"))
        )
        already_removed = (F.col("id") == F.col("failed")) & F.col("prefix").contains(
            F.col("earlier")
        )
        return pending.join(
            failures.selectExpr("id AS failed", "filter AS earlier"),
            already_removed,
            "left_semi",
        )

    def _steps(self) -> DataFrame:
        """Return one row per part, filter order and step, with its ``filter`` and the filter sets before and after it."""
        orders = split(
            lit(" ".join(map("".join, permutations(sorted(self.failing))))), " "
        )
        part_orders = (
            self.documents.select("part")
            .distinct()
            .withColumn("filter_order", explode(orders))
        )
        order, step = F.col("filter_order"), F.col("step")
        return part_orders.withColumn(
            "step", explode(sequence(lit(1), length(order)))
        ).withColumns(
            {
                "filter": order.substr(step, lit(1)),
                "prefix": _sort_letters(left(order, step - 1)),
                "applied": _sort_letters(left(order, step)),
            }
        )

    def audit(self, labelled: Mapping[str, DataFrame] | None = None) -> DataFrame:
        """Return row counts for every ``part``, ``filter_order`` and ``step``, including zero counts.

        - ``kept``, ``removed``: rows remaining after the step, and rows removed by it;
        - ``redundant``: rows that fail the step's filter but were removed by an earlier step;
        - ``unique_fails``: rows that fail only the step's filter;
        - ``<name>_lost``: rows removed by the step whose ``doc_id`` appears in ``labelled[name]``;
        - ``shapley``: rows removed by the step's filter, summed over all filter orders.
        """
        failures = stage(self.failures())
        losses = {
            f"{name}_lost": self.survivors(
                skew_join(
                    failures, ids.select("doc_id").distinct(), ["doc_id"], "left_semi"
                )
            )
            for name, ids in (labelled or {}).items()
        }
        metric_dfs = {
            "removed": self.survivors(failures),
            "redundant": self._redundancies(failures),
            **losses,
        }
        key_cols = ["part", "prefix", "filter"]
        tagged_dfs = (
            df.select(*key_cols, lit(name).alias("relation"))
            for name, df in metric_dfs.items()
        )
        count_exprs = (
            count_if(F.col("relation") == name).alias(name) for name in metric_dfs
        )
        counts = (
            reduce(DataFrame.unionByName, tagged_dfs)
            .groupBy(*key_cols)
            .agg(*count_exprs)
        )
        kept_counts = (
            self.survivors(self.documents)
            .groupBy("part", "prefix")
            .count()
            .toDF("part", "applied", "kept")
        )

        steps = (
            self._steps()
            .join(counts, key_cols, "left")
            .join(kept_counts, ["part", "applied"], "left")
            .fillna(0)
        )
        filter_window = Window.partitionBy("part", "filter")
        removed_at_last_step = when(
            F.col("step") == len(self.failing), F.col("removed")
        )
        return steps.select(
            *("part", "filter_order", "step", "kept", "removed", "redundant"),
            F.max(removed_at_last_step).over(filter_window).alias("unique_fails"),
            *losses,
            F.sum("removed").over(filter_window).alias("shapley"),
        )


def store_failing_ids(
    docs: DataFrame, filters: Mapping[str, QualityFilter], group_col: str = "lang"
) -> FailingIds:
    """Evaluate ``filters``, each keyed by a single letter, in one scan and stage the failing ids of each.

    Every row gets a surrogate id and is counted, including duplicate rows and rows with a null ``doc_id``. A null
    text or ``group_col`` is treated as ``''``, and null evidence never fails. Empty input yields an empty audit.
    """
    if not 0 < len(filters) <= MAX_FILTERS or not all(
        len(letter) == 1 and letter.isalpha() for letter in filters
    ):
        raise ValueError(
            f"An audit takes 1 to {MAX_FILTERS} filters, each named by one letter."
        )
    spark = docs.sparkSession
    scratch = Scratch(docs.sparkSession)
    # The generated ids are non-deterministic, so materialize them before anything references them.
    id_cols = [
        monotonically_increasing_id().alias("id"),
        "doc_id",
        sanitize_text(group_col).alias("part"),
    ]
    evidence_cols = (
        quality_filter.evidence.alias(f"evidence_{index}")
        for index, quality_filter in enumerate(filters.values())
    )
    evaluated = scratch.stage(docs.select(*id_cols, *evidence_cols))

    def stage_failing_ids(index: int, quality_filter: QualityFilter) -> DataFrame:
        filter_input = evaluated.select(
            "id", "doc_id", F.col(f"evidence_{index}").alias("evidence")
        )
        return scratch.stage(quality_filter.failing(filter_input).select("id"))

    failing_dfs = run_concurrently(
        spark,
        *(partial(stage_failing_ids, *args) for args in enumerate(filters.values())),
    )
    return FailingIds(
        evaluated.select("id", "doc_id", "part"),
        dict(zip(filters, failing_dfs, strict=True)),
    )
