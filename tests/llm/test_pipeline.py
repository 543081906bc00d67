"""End-to-end tests with known cases for each of the five pipeline stages. The toxic term and email are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm.corpora import make_df, make_edge_case_documents, random_text
from tests.llm.test_packing import validate_sequence_lengths
from tickwarden.llm.queries import load
from tickwarden.llm.tables import materialize
from tickwarden.sources.dataset import get_table_path


def random_lowercase_text(seed, num_words):
    return random_text(seed, num_words).lower()


def write_dataset(spark, data_dir, documents, labels, benchmark_items):
    docs = make_df(
        spark,
        [(*row, len(row[1] or "")) for row in documents],
        "doc_id long, text string, n_chars long",
    )
    tables = {
        "documents": docs,
        "labels": make_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": make_df(spark, benchmark_items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(get_table_path(data_dir, name))


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


def test_each_stage_affects_only_its_target_documents(spark, folder, ids_of):
    base_text = random_lowercase_text(2000, 200)
    benchmark_text = random_lowercase_text(2001, 30)
    documents = [
        (
            n,
            f"{random_lowercase_text(n, 20)} {'grobnik' * (n % 4 == 0)} {random_lowercase_text(n + 500, 20)}",
        )
        for n in range(121)
    ]
    documents += [
        (200, base_text),
        (201, f"{base_text} reprinted"),
        (202, f"{random_lowercase_text(2002, 100)} {benchmark_text}"),
    ]
    documents += [(203, "mail ann@example.org soon"), *make_edge_case_documents()]
    write_dataset(
        spark,
        folder,
        documents,
        [(n, int(n % 4 == 0)) for n in range(120)],
        [(1, benchmark_text)],
    )

    docs, dropped_ids = load(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        dropped_ids[name] = {
            doc_id
            for (doc_id,) in set(collect_rows(docs, "doc_id"))
            - set(collect_rows(output_df, "doc_id"))
        }
        docs = output_df
    assert dropped_ids == {
        "toxicity": set(range(0, 121, 4)),
        "near_dedup": {201, 2**63 - 1, None},
        "decontamination": {202},
        "pii": set(),
    }
    assert collect_rows(docs.filter("doc_id = 203"), "text", "n_chars") == [
        ("mail [EMAIL] soon", 17)
    ]

    packed_df = materialize(corpus_pipeline.packed(spark, docs, folder))
    token_ids_by_doc = {}
    validate_sequence_lengths(packed_df, 1024)
    for doc_id, _, ids in sorted(collect_rows(packed_df, "doc_id", "piece", "ids")):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(ids, "<u4").tolist()
        )
    assert token_ids_by_doc == {
        doc_id: [*ids_of(text), 2]
        for doc_id, text in collect_rows(docs, "doc_id", "text")
    }


def test_empty_input_returns_no_rows(spark, folder):
    write_dataset(spark, folder, [], [], [])
    assert corpus_pipeline.run_pipeline(spark, folder).count() == 0
