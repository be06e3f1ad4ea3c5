"""Tests for quality metrics against a reference, line rules on handwritten cases, and filter results against labels."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    edge_case_rows,
    random_prose,
    random_sentence,
    with_colliding_columns,
    split_words,
)
from tillworks.llm import queries
from tillworks.llm.quality import (
    METRIC_COLUMNS,
    QualityRules,
    assess_quality,
    filter_by_quality,
)
from tillworks.sources.tables import read_table


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(4)
    fragments = ["a", "b", "é", "#", "<>", " ", " ", " ", "\n", "\r", "\x1c", "\xa0"]
    rows = edge_case_rows() + [
        (i, "".join(rng.choices(fragments, k=rng.randrange(300)))) for i in range(300)
    ]
    results = assess_quality(
        with_colliding_columns(documents(spark, rows), "kept", "n_words")
    ).collect()
    assert len(results) == len(rows)
    assert_colliding_columns_preserved(results)
    for row in results:
        assert tuple(
            row[name] for name in METRIC_COLUMNS[:6]
        ) == reference_quality_metrics(row.text)
        assert not (row.kept and row.base_failed)


def test_each_rule_removes_only_matching_lines(spark):
    # Synthetic web page lines, mapped to their expected rule failures: (punctuation, navigation, boilerplate).
    expected_failures = {
        "A plain sentence.": (0, 0, 0),
        'They asked: "Why?" and it broke off': (0, 0, 0),
        "这是一个句子。": (0, 0, 0),
        "It costs $5 & is 10% off, or 3 > 2.": (0, 0, 0),
        random_sentence(random.Random(5), 40) + " See the privacy policy.": (0, 0, 0),
        " ": (0, 0, 0),
        "cheap shoes cheap hats": (1, 0, 0),
        "BUY!! NOW!! today.": (1, 0, 0),
        "News | Sport | Weather.": (0, 1, 0),
        "» Read more...": (0, 1, 0),
        "This site USES COOKIES.": (0, 0, 1),
        "Home > Legal > Terms of use": (1, 1, 1),
    }
    results = assess_quality(
        documents(spark, list(enumerate(expected_failures)))
    ).collect()
    failures = {
        row.text: (
            row.n_punctuation_lines,
            row.n_navigation_lines,
            row.n_boilerplate_lines,
        )
        for row in results
    }
    assert failures == expected_failures
    assert all(
        row.clean_text == ("" if any(expected_failures[row.text]) else row.text)
        for row in results
    )


def test_thresholds_are_inclusive(spark):
    words = [f"w{i:02d}." for i in range(60)]
    cases = {
        " ".join(words[:50]): True,
        " ".join(words[:49]): False,
        " ".join(words[:45] + words[:15]): True,
        " ".join(words[:44] + words[:15]): False,
        " ".join(words) + "\n" + "x" * 160: True,
        " ".join(words) + "\n" + "x" * 161: False,
    }
    assert (
        dict(
            assess_quality(documents(spark, list(enumerate(cases))))
            .select("text", "kept")
            .collect()
        )
        == cases
    )


@pytest.mark.parametrize(
    ("rules", "notice"),
    [(QualityRules(), ""), (QualityRules(boilerplate_phrases=()), "\n© Us.")],
)
def test_filtering_drops_rejected_documents_and_failing_lines(spark, rules, notice):
    body = random_prose(random.Random(6), 8)
    rows = [
        (1, body),
        (2, f"Home | Shop | Help\n{body}\n© Us."),
        (3, "Too short."),
        (4, None),
    ]
    docs = documents(spark, rows).withColumns(
        {"lang": lit(None).cast("string"), "n_chars": lit(-1).cast("long")}
    )
    filtered_df = filter_by_quality(docs, rules)
    assert filtered_df.dtypes == docs.dtypes
    assert sorted(filtered_df.collect()) == [
        (1, body, None, -1),
        (2, body + notice, None, len(body + notice)),
    ]


def test_filter_results_agree_with_labels(spark, medium_dir):
    labelled_df = queries.document_quality(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.filter("n_words >= 50")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1
