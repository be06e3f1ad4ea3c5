"""Tests for the pipeline stages, empty-input handling in every report, and physical plans."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    assert_valid_packing,
    documents,
    edge_case_rows,
    reference_clusters,
    reference_simhash,
    reference_line_dedup,
    reference_substring_dedup,
    random_prose,
    random_sentence,
    remove_chars_in_spans,
    with_colliding_columns,
    split_words,
)
from tillworks.llm import queries
from tillworks.llm.quality import filter_by_quality
from tillworks.sources.scratch import checkpoint_to_parquet
from tillworks.sources.tables import read_table

REPORT_SCHEMAS = {
    queries.bpe_round_trip: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.document_quality: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean",
    queries.stored_tokens: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.shuffled_shards: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
    "grown_shard int",
    queries.deduplicated_substrings: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
    "kept_sha256 string",
    queries.simhash_classes: "doc_id bigint, fingerprint string, component_id bigint",
    queries.deduplicated_lines: "doc_id bigint, text string, n_lines bigint, n_removed_lines bigint, n_spans bigint",
    queries.embedding_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    queries.unigram_token_counts: "doc_id bigint, n_tokens bigint, n_bytes bigint",
    queries.packed_pieces: "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
    "sequence_id bigint, offset bigint",
    corpus_pipeline.run: "doc_id bigint, piece int",
}


@pytest.fixture(scope="module")
def empty_corpus(spark, small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "embeddings"):
        read_table(spark, small_dir, name).limit(0).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("report", REPORT_SCHEMAS, ids=lambda report: report.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_corpus, report):
    result = report(spark, empty_corpus)
    assert ", ".join(map(" ".join, result.dtypes)).startswith(REPORT_SCHEMAS[report])
    assert result.collect() == []


def test_each_stage_removes_only_its_target_content(spark):
    rng = random.Random(11)
    text_a = random_prose(rng, 9)
    text_b = random_prose(rng, 9)
    text_c = random_prose(rng, 9)
    paragraph = random_sentence(rng, 400)
    quote = " ".join(paragraph.split(" ")[100:160])
    expected_texts = {
        100: text_a,
        101: paragraph,
        102: "Shop | Cart | Help\n" * 30,
        103: text_a,
        104: f"{text_b}\n{'\n'.join(text_a.split('\n')[2:6])}",
        105: paragraph.replace("k", "K"),
        106: f"{text_c}\nQuoted: [{quote}].",
    }
    rows = [*edge_case_rows(), *expected_texts.items()]
    docs = with_colliding_columns(documents(spark, rows)).withColumn(
        "n_chars", length("text").cast("long")
    )
    texts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = checkpoint_to_parquet(stage(spark, docs, ""))
        assert output_df.dtypes == docs.dtypes
        docs, results = output_df, output_df.collect()
        assert_colliding_columns_preserved(results)
        assert all(row.n_chars == len(row.text) for row in results)
        texts_by_stage[name] = {
            row.doc_id: row.text for row in results if row.doc_id in expected_texts
        }

    del expected_texts[102]
    assert texts_by_stage["quality_rules"] == expected_texts
    del expected_texts[103]
    expected_texts[104] = text_b
    assert texts_by_stage["line_dedup"] == expected_texts
    del expected_texts[105]
    assert texts_by_stage["simhash_near_dedup"] == expected_texts
    expected_texts[106] = f"{text_c}\nQuoted: []."
    assert texts_by_stage["suffix_array_dedup"] == expected_texts
    assert len({row.doc_id for row in results}) == len(results)
    assert_valid_packing(
        corpus_pipeline.best_fit_packing(spark, docs, "").collect(),
        [row[:2] for row in results],
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.line_dedup, corpus_pipeline.suffix_array_dedup]
)
def test_line_and_substring_dedup_preserve_null_blank_and_duplicate_rows(spark, stage):
    text = random_prose(random.Random(12), 5)
    rows = [(1, None), (2, ""), (3, " \n"), (None, None), (4, text), (4, text)]
    docs = documents(spark, rows).withColumn("n_chars", lit(None).cast("long"))
    assert Counter(stage(spark, docs, "").collect()) == Counter(
        (*row, None) for row in rows
    )


def test_pipeline_matches_chained_reference_implementations(spark, small_dir):
    rows = [
        row[:2]
        for row in filter_by_quality(
            read_table(spark, small_dir, "documents")
        ).collect()
    ]
    rows = [
        (doc_id, text)
        for (doc_id, _), (text, _) in reference_line_dedup(rows).items()
        if split_words(text)
    ]
    canonical_ids = set(
        reference_clusters(
            [(doc_id, reference_simhash(text)) for doc_id, text in rows]
        ).values()
    )
    dedup_results = reference_substring_dedup(
        [row for row in rows if row[0] in canonical_ids]
    )
    rows = [
        (doc_id, remove_chars_in_spans(text, spans))
        for (doc_id, text), (_, spans) in dedup_results.items()
    ]
    assert_valid_packing(
        corpus_pipeline.run(spark, small_dir).collect(),
        [row for row in rows if split_words(row[1])],
    )


@pytest.mark.parametrize(
    ("report", "absent"),
    [
        (queries.shuffled_shards, "Python|Arrow|Pandas|Cartesian|NestedLoop"),
        (
            queries.deduplicated_lines,
            "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition",
        ),
        (queries.bpe_round_trip, "Exchange|BatchEvalPython"),
        (
            queries.document_quality,
            "Exchange|BatchEvalPython|(?s:ArrowEvalPython.*ArrowEvalPython)",
        ),
        (queries.unigram_token_counts, "Exchange|BatchEvalPython"),
    ],
)
def test_plans_avoid_unnecessary_python_udfs_and_shuffles(
    spark, small_dir, capsys, report, absent
):
    report(spark, small_dir).explain()
    assert not re.search(absent, capsys.readouterr().out)
