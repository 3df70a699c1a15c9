"""Evaluate the trained models on held-out data. Hand-written postings and pages are synthetic test data."""

import math
import random
import statistics
import time
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from jobmill.models import families, skill_terms, soft_expiry, tag_rules
from jobmill.models.expiry_risk import ExpiryRiskModel
from jobmill.models.salary import SalaryModel, build_salary_examples
from jobmill.models.workmode import WorkmodeModel, build_workmode_examples
from jobmill.plans import learning
from jobmill.warehouse import Warehouse
from tests.bruteforce import links
from tests.bruteforce import values as v
from tests.support import frame, probe


def scores(rows, column):
    return {row.url: row[column] for row in rows}


def test_workmode_model_beats_majority_class_baseline(spark, large_sample, out):
    rows = learning.predict_workmode(spark, large_sample.folder, out.folder).collect()
    examples = v.last_by_key(
        [row for row in large_sample["raw_postings"] if row["description"]],
        "url",
        "posting_id",
    )
    assert scores(rows, "label") == {
        url: v.workmode_from_text(row["workmode"]) for url, row in examples.items()
    }

    labelled = [row for row in rows if row.label]
    accuracy = statistics.mean(row.predicted == row.label for row in labelled)
    baseline = max(Counter(row.label for row in labelled).values()) / len(labelled)
    assert accuracy >= baseline + 0.1
    assert list(out.read("metrics/workmode").first()) == pytest.approx(
        [len(labelled), accuracy, baseline]
    )

    unlabelled_df = build_workmode_examples(
        Warehouse(spark, large_sample.folder).read("raw_postings")
    ).drop("label", "workmode")
    rescored_df = WorkmodeModel.load(out.current_path("models/workmode")).score(
        unlabelled_df
    )
    assert scores(rescored_df.collect(), "predicted") == scores(rows, "predicted")


def test_salary_model_beats_median_baseline(spark, large_sample, out):
    rows = learning.estimate_salary(spark, large_sample.folder, out.folder).collect()
    labelled = [row for row in rows if row.label is not None]
    median = statistics.median(row.label for row in labelled)
    median_error = statistics.median(abs(row.estimate - row.label) for row in labelled)
    assert median_error <= 0.7 * statistics.median(
        abs(median - row.label) for row in labelled
    )
    assert out.read("metrics/salary").first().median_error == pytest.approx(
        median_error, rel=0.01
    )

    jobs_df = Warehouse(spark, large_sample.folder).read("jobs")
    rescored_df = SalaryModel.load(out.current_path("models/salary")).score(jobs_df)
    assert scores(rescored_df.collect(), "estimate") == pytest.approx(
        scores(rows, "estimate")
    )


def test_expiry_risk_ranks_expired_jobs_higher(spark, large_sample, out):
    rows = learning.predict_expiry_risk(
        spark, large_sample.folder, out.folder
    ).collect()
    checks = links.LatestChecks(
        check
        for check in links.classify_by_content(large_sample)
        if check["verdict"] != "error"
    )
    label_by_verdict = {"expired": True, "active": False}
    labels = {
        job["url"]: label_by_verdict.get(checks[job["url"]]["verdict"])
        for job in large_sample["jobs"]
    }
    assert scores(rows, "label") == labels

    active_risks = sorted(row.risk for row in rows if row.label is False)
    doubled_ranks = [
        bisect_left(active_risks, row.risk) + bisect_right(active_risks, row.risk)
        for row in rows
        if row.label
    ]
    auc = statistics.mean(doubled_ranks) / (2 * len(active_risks))
    assert auc >= 0.62
    assert out.read("metrics/expiry_risk").first().area_under_roc == pytest.approx(
        auc, abs=0.005
    )

    model = ExpiryRiskModel.load(out.current_path("models/expiry_risk"))
    assert 0 < model.score(frame(spark, "jobs", {"url": "new"})).first().risk < 1

    shifted_timestamps = {
        name: col(name) + expr("INTERVAL 4368 HOURS")
        for name in ("scraped_at", "expirationdate")
    }
    rescored_df = model.score(
        Warehouse(spark, large_sample.folder)
        .read("jobs")
        .withColumns(shifted_timestamps)
    )
    assert scores(rescored_df.collect(), "risk") == pytest.approx(scores(rows, "risk"))


def test_tag_suggestions_beat_popularity_baseline(spark, large_sample, out):
    rows = learning.suggest_tags(spark, large_sample.folder, out.folder).collect()
    tags_by_url = {
        job["url"]: v.get_job_skills(job)
        for job in large_sample["jobs"]
        if job["title"]
    }
    tag_counts = Counter(tag for tags in tags_by_url.values() for tag in tags)
    assert scores(rows, "tagged") == {
        url: bool(tags) for url, tags in tags_by_url.items()
    }
    assert all(
        len(tag_counts.keys() & row.suggested) == len(row.suggested) == 3
        for row in rows
    )

    hits = sum(len(tags_by_url[row.url].intersection(row.suggested)) for row in rows)
    assert hits >= 1.5 * sum(count for _, count in tag_counts.most_common(3))
    metrics = out.read("metrics/tag_rules").first()
    assert metrics.hit_rate == pytest.approx(hits / (3 * metrics.labelled))

    suggestions_df = tag_rules.suggest_tags(
        out.read("models/tag_rules"), frame(spark, "jobs", {"url": "new", "title": "?"})
    )
    assert len(suggestions_df.first().suggested) == 3


def test_job_label_does_not_leak_into_its_own_prediction(spark, sample):
    def train_and_predict(salary, tag):
        job = {"url": "own", "title": "Zyx Cook", "salary": salary, "tags": [tag]}
        jobs_df = frame(spark, "jobs", *sample["jobs"], job)
        _, scored_df = SalaryModel.train(build_salary_examples(jobs_df))
        suggestions_df = tag_rules.suggest_tags(
            tag_rules.learn_tag_rules(jobs_df), jobs_df
        )
        return (
            scores(scored_df.collect(), "estimate")["own"],
            scores(suggestions_df.collect(), "suggested")["own"],
        )

    (low, first_tags), (high, second_tags) = train_and_predict(
        "100-100 RON", "one"
    ), train_and_predict("99999-99999 RON", "other")
    assert low == pytest.approx(high) and first_tags == second_tags


@pytest.mark.parametrize(
    ("job", "is_sane"),
    [
        (
            learning.predict_workmode,
            lambda row: row.predicted and 0 <= row.confidence <= 1,
        ),
        (learning.estimate_salary, lambda row: 0 < row.estimate < math.inf),
        (learning.predict_expiry_risk, lambda row: 0 <= row.risk <= 1),
        (
            learning.suggest_tags,
            lambda row: len(set(row.suggested)) == len(row.suggested) <= 3,
        ),
        (
            learning.cluster_job_families,
            lambda row: (row.family is None) == (row.family_terms is None),
        ),
        (learning.detect_soft_expiry, lambda row: row.wording and row.evidence),
        (learning.suggest_skill_terms, lambda row: row.term),
    ],
)
def test_models_handle_edge_case_unlabelled_and_empty_tables(
    spark, odd, bare, empty, job, is_sane
):
    for tables in (odd, bare, empty):
        rows = job(spark, tables.folder).collect()
        assert all(map(is_sane, rows)) and len({row[0] for row in rows}) == len(rows)


SKILLS_BY_OCCUPATION = {
    ("Cook", "Bucătar"): "haccp pastry catering grill menus".split(),
    ("Welder", "Sudor"): "cnc mig tig metrology plc".split(),
    ("Developer", "Programator"): "java linux kotlin git docker".split(),
    ("Accountant", "Contabil"): "ifrs vat payroll audit ledger".split(),
}
DESCRIPTION_TEMPLATES = (
    "The team is looking for you to work with {} and the pay is good",
    "Echipa te caută pentru lucru cu {} și salariul este bun de la început",
)


def test_job_families_cluster_by_occupation_not_language(spark):
    rng = random.Random(0)
    postings, occupation_by_url = [], {}
    for posting_id in range(600):
        (titles, skills), language = rng.choice(
            list(SKILLS_BY_OCCUPATION.items())
        ), rng.randrange(2)
        text = (
            DESCRIPTION_TEMPLATES[language].format(", ".join(rng.sample(skills, 3)))
            if posting_id % 10
            else None
        )
        postings.append(
            {
                "posting_id": posting_id,
                "url": str(posting_id),
                "title": titles[language],
                "description": text,
            }
        )
        occupation_by_url[str(posting_id)] = titles

    rows = families.cluster_job_families(
        frame(spark, "raw_postings", *postings)
    ).collect()
    assert len(rows) == len(postings)
    family_occupation_pairs = {(row.family, occupation_by_url[row.url]) for row in rows}
    assert sorted(family for family, _ in family_occupation_pairs) == [1, 2, 3, 4]


def test_common_rare_and_title_only_occupations_each_get_a_family(spark):
    rng = random.Random(0)
    postings = []
    for posting_id, occupation in enumerate([*range(60)] * 400 + [60] * 40 + [61] * 40):
        name, language = "".join(
            chr(ord("a") + int(digit)) for digit in f"{occupation:02}"
        ), rng.randrange(2)
        skills = ", ".join(
            f"{name}{skill}"
            for skill in rng.sample(["ware", "craft", "tool", "lore", "kit"], 3)
        )
        text = (
            DESCRIPTION_TEMPLATES[language].format(skills) if occupation < 61 else None
        )
        title = name + ("ist" if language and text else "er")
        postings.append(
            {
                "posting_id": posting_id,
                "url": f"{occupation}/{posting_id}",
                "title": title,
                "description": text,
            }
        )

    rows = families.cluster_job_families(
        frame(spark, "raw_postings", *postings)
    ).collect()
    family_occupation_pairs = {(row.family, row.url.partition("/")[0]) for row in rows}
    assert sorted(family for family, _ in family_occupation_pairs) == list(range(1, 63))


def test_parent_title_is_most_similar_among_more_frequent_titles(spark):
    rng = random.Random(0)
    ranks = {}
    vectors = {}
    postings = []
    profiles = []
    for node in range(150):
        count = rng.randint(1, 5)
        has_description = node % 7 > 0
        ranks[node], vectors[node] = (count * has_description, count, node), {}
        postings += [(node, has_description)] * count
        for in_title, size in ((True, 2), (False, 4 * has_description)):
            weights = {
                f"{in_title}{term}": rng.uniform(1, 9)
                for term in rng.sample(range(40), size)
            }
            for term, weight in weights.items():
                vectors[node][term, in_title] = value = weight / math.hypot(
                    *weights.values()
                )
                profiles.append((node, term, in_title, weight, value))

    def compute_similarity(node, other):
        field_weights = {True: 1 / 3, False: 2 / 3} if ranks[node][0] else {True: 1}
        return sum(
            field_weights[key[1]] * value * vectors[other].get(key, 0)
            for key, value in vectors[node].items()
        )

    expected = {}
    for node in ranks:
        similarities = {
            other: compute_similarity(node, other)
            for other in ranks
            if ranks[other] > ranks[node]
        }
        if max(similarities.values(), default=0) >= families.MIN_SIMILARITY:
            expected[node] = max(similarities, key=similarities.get)

    parents_df = families._find_parent_titles(
        spark.createDataFrame(postings, "node long, described boolean"),
        spark.createDataFrame(
            profiles,
            "node long, term string, in_title boolean, mass double, value double",
        ),
    )
    assert 100 < len(expected) < 149 and sorted(parents_df.collect()) == sorted(
        expected.items()
    )


@pytest.mark.parametrize(
    ("notice", "was_advert", "evidence"),
    [
        ("Acest anunț a expirat. This advert is closed.", False, "shared_notice"),
        ("Dieses Angebot ist vorbei.", True, "replaced_adverts"),
    ],
)
def test_soft_expiry_detects_notices_absent_from_404_pages(
    spark, notice, was_advert, evidence
):
    pages = [
        *((f"gone-{n}", 404, "Not found") for n in range(20)),
        *((f"open-{n}", 200, f"Apply for job {n}.") for n in range(100)),
        *((f"copy-{n}", 200, "One advert under many addresses.") for n in range(10)),
        *((f"soft-{n}", 200, f"Apply for post {n}.") for n in range(30 * was_advert)),
        *((f"soft-{n}", 200, notice) for n in range(30)),
    ]
    template = (
        "<h1>Careers</h1><p>{}</p><footer>Our office is closed on Sundays.</footer>"
    )
    probes = (
        probe(n, url, status, template.format(text))
        for n, (url, status, text) in enumerate(pages)
    )
    expired_df = soft_expiry.detect_soft_expiry(
        frame(spark, "probes", *probes), frame(spark, "jobs")
    )
    assert set(expired_df.select("url", "evidence").collect()) == {
        (f"soft-{n}", evidence) for n in range(30)
    }


def test_multiword_skills_are_extracted_from_any_posting_version(spark):
    known_skills = ["java", "sql", "excel"]
    new_skill = "six sigma black belt method"
    template = "You have experience with {0} and more. We value knowledge of {0}."
    postings = [
        {
            "posting_id": 2 * index + cif,
            "cif": str(cif),
            "url": str(cif),
            "description": template.format(skill),
        }
        for index, skill in enumerate([new_skill, *known_skills])
        for cif in range(2)
    ]
    terms_df = skill_terms.suggest_skill_terms(
        frame(spark, "raw_postings", *postings), known_skills
    )
    assert [row.term for row in terms_df.collect()] == [new_skill]


def test_expiry_phrases_are_learned_from_404_pages(spark):
    closed_html = "<p>Postul a fost <b>ocupat</b>.</p>"
    pages = [
        *((f"gone-{n}", 404, closed_html) for n in range(6)),
        *((f"open-{n}", 200, f"<p>Apply for job {n}.</p>") for n in range(40)),
        ("soft", 200, closed_html),
        ("respaced", 200, "<p>Job&nbsp;\nexpired</p>"),
        ("caught-already", 200, "<p>Job expired</p>"),
        ("only-in-script", 200, f"<script>'{closed_html}'</script>Apply"),
        ("reopened", 200, closed_html),
        ("reopened", 200, "<p>Apply</p>"),
    ]
    probes = (
        probe(n, url, status, f"<h1>Careers</h1>{body}")
        for n, (url, status, body) in enumerate(pages)
    )
    expired_df = soft_expiry.detect_soft_expiry(
        frame(spark, "probes", *probes), frame(spark, "jobs", {"url": "soft"})
    )
    assert sorted(
        expired_df.select("url", "stored", "wording", "evidence").collect()
    ) == [
        ("respaced", False, "job expired", "respaced_phrase"),
        ("soft", True, "postul a fost ocupat", "gone_pages"),
    ]


def test_soft_expiry_finds_exactly_the_sample_pages_without_an_apply_link(
    spark, large_sample
):
    responses = [
        row
        for row in links.probes(large_sample, "GET")
        if v.ok(row) or row["http_status"] in (404, 410)
    ]
    pages = {
        url: row["body"]
        for url, row in links.LatestChecks(responses).items()
        if v.ok(row) and row["body"]
    }
    closed_urls = {
        url
        for url, page in pages.items()
        if "#apply" not in page and not links.CLOSED_PATTERN.search(page.lower())
    }
    assert (
        closed_urls
        and {
            row.url
            for row in learning.detect_soft_expiry(spark, large_sample.folder).collect()
        }
        == closed_urls
    )


def test_skill_suggestions_recover_held_out_vocabulary_terms(spark, large_sample):
    skills = v.terms(large_sample, "skills_long")
    held_out = set(skills[::4])
    postings_df = Warehouse(spark, large_sample.folder).read("raw_postings")
    suggested = {
        row.term
        for row in skill_terms.suggest_skill_terms(
            postings_df, sorted(set(skills) - held_out)
        ).collect()
    }

    # The extractor never sees the source sites' tags, so they serve as ground truth for other valid skills.
    site_tags = {
        tag
        for posting in large_sample["raw_postings"]
        for tag in v.get_job_skills(posting)
    }
    assert len(suggested & held_out) >= 0.9 * len(held_out)
    assert len(suggested & (held_out | site_tags)) >= 0.9 * len(suggested)


def test_skill_extraction_scales_linearly_on_unpunctuated_text(spark):
    known_skills = ["java", "sql", "excel"]
    filler = " ".join(f"word{index}" for index in range(100_000))
    template = "You have experience with {0} and more. We value knowledge of {0}. {1}"
    postings = [
        {
            "posting_id": 2 * index + cif,
            "cif": str(cif),
            "url": str(cif),
            "description": template.format(*parts),
        }
        for index, parts in enumerate(
            [("welding", filler), *((skill, "") for skill in known_skills)]
        )
        for cif in range(2)
    ]
    # Materializing the rest of the phrase for every word would be quadratic: ten billion tokens.
    start_time = time.monotonic()
    rows = skill_terms.suggest_skill_terms(
        frame(spark, "raw_postings", *postings), known_skills
    ).collect()
    assert [row.term for row in rows] == [
        "welding"
    ] and time.monotonic() - start_time < 60


def test_thousands_of_context_patterns_in_one_phrase_each_match_once(spark):
    known_skills = ["excel", "sql", "java"]
    long_term = " ".join(f"w{index}" for index in range(5000))
    skills = [*known_skills, "zig"] * 500 + [long_term]
    text = " ".join(
        f"{prefix} {skill} and"
        for prefix in ("experience with", "knowledge of")
        for skill in skills
    )
    postings = [
        {"posting_id": index, "url": cif, "cif": cif, "description": text}
        for index, cif in enumerate("ab")
    ]
    terms_df = skill_terms.suggest_skill_terms(
        frame(spark, "raw_postings", *postings), known_skills
    )
    assert dict(terms_df.select("term", "mentions").collect()) == {
        "zig": 2000,
        long_term: 4,
    }
