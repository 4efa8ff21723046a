"""Tests for quality scoring on held-out documents and shrinkage of host and path priors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import queries
from tallyframe.llm.quality import fit_quality, score_quality, url_host, url_section
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    rows_equal_unordered,
    load_sample_rows,
)

LABELS_SCHEMA = "doc_id BIGINT, label INT"


def generate_page(seed, is_good):
    """Generate synthetic prose if `is_good`, otherwise spam-like text."""
    return (
        generate_text(seed, 50)
        if is_good
        else generate_text(seed, 50).upper().replace(" ", "$$$ ")
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = spark.createDataFrame([(n, n % 2) for n in range(200)], LABELS_SCHEMA)
    return fit_quality(
        documents(spark, [generate_page(n, n % 2) for n in range(200)]), labels
    )


def score_generated_sections(spark, model, sections):
    """Generate pages from each section's (good, bad) counts and return scored rows by section URL."""
    pages = [
        (url, n < num_good)
        for url, (num_good, num_bad) in sections.items()
        for n in range(num_good + num_bad)
    ]
    texts = [
        (n, generate_page(n, is_good), f"{url}{n}")
        for n, (url, is_good) in enumerate(pages)
    ]
    docs = documents(spark, texts)
    scored = score_quality(
        docs, model, url_host(F.col("source")), url_section(F.col("source"))
    )
    rows_by_section = {url: [] for url in sections}
    for row in scored.orderBy("doc_id").collect():
        rows_by_section[pages[row.doc_id][0]].append(row)
    return rows_by_section


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(load_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, sample_dir).collect()
    is_correct = [
        r.kept == labels[r.doc_id] for r in rows if r.held_out and r.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.97


def test_shrinks_priors_only_for_sites_with_few_pages(spark, model):
    sections = {
        "https://www.good.example/news/": (58, 2),
        "https://good.example/docs/": (57, 3),
        "https://good.example/forum/": (20, 40),
        "https://good.example/new/": (1, 0),
        "https://farm.example/a/": (3, 57),
        "https://farm.example/b/": (2, 58),
        "https://farm.example/new/": (1, 0),
        "https://tiny.example/a/": (0, 1),
        "https://tiny.example/new/": (1, 0),
        "https://lone.example/new/": (1, 0),
    }
    actual = {
        url[8:]: rows[0]
        for url, rows in score_generated_sections(spark, model, sections).items()
    }
    new_section_rows = [
        actual[f"{host}.example/new/"] for host in ("farm", "tiny", "lone", "good")
    ]
    priors = [row.path_prior for row in new_section_rows]
    assert priors == sorted(priors) and priors[0] < 0.1 and priors[-1] > 0.7
    assert priors == pytest.approx([row.host_prior for row in new_section_rows])
    assert priors[2] == pytest.approx(144 / 305, abs=0.01)
    assert (
        actual["good.example/forum/"].path_prior
        < 0.45
        < actual["good.example/forum/"].host_prior
    )
    for row in actual.values():
        odds = np.exp(row.evidence) * row.path_prior / (1 - row.path_prior)
        assert row.quality == pytest.approx(odds / (1 + odds))


def test_uses_global_prior_when_sites_differ_only_by_sampling_noise(spark, model):
    sections = {f"http://h{n}.example/p/": (6 + n % 3, 4 - n % 3) for n in range(21)}
    priors = [
        row.path_prior
        for rows in score_generated_sections(spark, model, sections).values()
        for row in rows
    ]
    assert priors == pytest.approx([0.7] * 210, abs=0.01)


def test_edge_case_rows(odd_docs, model):
    rows = score_quality(
        odd_docs, model, "source", F.lit(None).cast("string")
    ).collect()
    assert rows_equal_unordered(
        [row[:2] for row in rows],
        [(i, source) for i, _, source in make_edge_case_rows()],
    )
    assert all(0 <= row.quality <= 1 for row in rows)


def test_empty_labels_or_documents(spark, odd_docs, no_docs):
    untrained = fit_quality(odd_docs, spark.createDataFrame([], LABELS_SCHEMA))
    scores = [
        row.quality
        for row in score_quality(odd_docs, untrained, "source", "lang").collect()
    ]
    assert scores == pytest.approx([0.5] * len(make_edge_case_rows()))
    assert score_quality(no_docs, untrained, "source", "lang").collect() == []
