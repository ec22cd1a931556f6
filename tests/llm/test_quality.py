import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.comparing import rows_of
from tests.llm.samples import (
    make_df,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tillhouse.llm.additive_model import AdditiveModel, BoostingParams
from tillhouse.llm.corpus import read_table
from tillhouse.llm.quality import drop_low_quality, fit_quality_model, quality_scores


def make_labelled_documents():
    rng = random.Random(9)
    texts = [generate_text(rng, rng.randint(20, 300)) for _ in range(300)]
    documents = [
        (doc_id, text if doc_id % 3 else text.upper().replace(" ", "!! "))
        for doc_id, text in enumerate(texts)
    ]
    return documents, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(len(texts))]


def test_pairwise_terms_capture_feature_interactions():
    features = np.random.default_rng(0).uniform(-1, 1, (8000, 5))
    labels = ((features[:, 1] * features[:, 3] > 0) | (features[:, 0] > 0.8)).astype(
        int
    )

    def accuracy(model):
        return ((model.probability(features[6000:]) > 0.5) == labels[6000:]).mean()

    model = AdditiveModel.fit(features[:6000], labels[:6000])
    assert model.terms[5].features == (1, 3) and accuracy(model) > 0.95
    assert (
        accuracy(
            AdditiveModel.fit(features[:6000], labels[:6000], BoostingParams(pairs=0))
        )
        < 0.65
    )


def test_recall_is_high_on_held_out_documents(spark, large_dir):
    scored_df = (
        quality_scores(spark, large_dir)
        .where("held_out")
        .join(read_table(spark, large_dir, "labels"), "doc_id")
    )
    recall_expr = avg((col("predicted") == col("quality")).cast("int"))
    recalls = dict(scored_df.groupBy("quality").agg(recall_expr).collect())
    assert recalls[0] > 0.95 and recalls[1] > 0.99


def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, tmp_path_factory):
    documents, labels = make_labelled_documents()
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id, _ in labels
    }
    flipped = [(doc_id, quality ^ held_out[doc_id]) for doc_id, quality in labels]
    leaky_docs = [
        (*row, str(row[0] % 3), str(row[0] % 3)) for row in reversed(documents)
    ]
    baseline_df = quality_scores(
        spark,
        write_tables(
            tmp_path_factory.mktemp("one"), documents=documents, labels=labels
        ),
    )
    modified_df = quality_scores(
        spark,
        write_tables(
            tmp_path_factory.mktemp("other"), documents=leaky_docs, labels=flipped
        ),
    )
    assert rows_of(baseline_df) == rows_of(modified_df)
    assert (
        rows_of(baseline_df, "doc_id", "predicted") == labels
        and dict(rows_of(baseline_df, "doc_id", "held_out")) == held_out
    )


def test_edge_case_rows_are_classified_by_text(spark):
    rows, labels = make_labelled_documents()
    long_text = "\n".join(text for doc_id, text in rows if doc_id % 3)
    rows += [rows[0], rows[1], (None, rows[2][1]), (900, long_text)]
    docs_df = with_conflicting_columns(make_df(spark, "documents", rows))
    labels = make_df(
        spark, "labels", [*labels, labels[1], (None, 0), (2, None), (901, 0)]
    )
    filtered_df = drop_low_quality(
        docs_df, fit_quality_model(docs_df, labels, most_rows=150)
    )
    assert filtered_df.columns == docs_df.columns
    assert rows_of(filtered_df, "doc_id") == [
        (None,),
        (1,),
        *((doc_id,) for doc_id in range(300) if doc_id % 3),
        (900,),
    ]


@pytest.mark.parametrize("texts", [[], [None, "", "text"]])
def test_accepts_all_documents_when_labels_are_empty(spark, tmp_path, texts):
    scored_df = quality_scores(
        spark, write_tables(tmp_path, documents=enumerate(texts), labels=[])
    )
    assert rows_of(scored_df, "score", "predicted") == [(pytest.approx(0.9), 1)] * len(
        texts
    )
