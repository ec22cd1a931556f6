import random

import pytest

import corpus_pipeline
from tests.comparing import rows_of
from tests.llm.samples import generate_text, with_conflicting_columns, write_tables
from tillhouse.llm.corpus import read_table
from tillhouse.storage.scratch import materialize


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(10)
    clean = [generate_text(rng, 150) for _ in range(200)]
    question = generate_text(rng, 30)
    low_quality = [text.upper().replace(" ", "### ") for text in clean[:60]]
    texts = [
        *clean,
        *low_quality,
        clean[0],
        clean[1].replace(" ", "  ", 3),
        f"{generate_text(rng, 120)} {question.lower()}",
    ]
    rows = [
        (doc_id, text, rng.choice(["en", None]), rng.choice(["src1", None]))
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id < 200)) for doc_id in range(260)]
    data_dir = write_tables(
        tmp_path, documents=[*rows, rows[5]], labels=labels, benchmark=[(1, question)]
    )

    docs_df = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    schemas, doc_ids = [], []
    for _, stage in corpus_pipeline.STAGES:
        schemas.append(docs_df.dtypes)
        docs_df = materialize(stage(spark, docs_df, data_dir))
        doc_ids.append([doc_id for (doc_id,) in rows_of(docs_df, "doc_id")])

    assert schemas == [schemas[0]] * 5 and docs_df.dtypes == [
        *schemas[0],
        ("shard", "int"),
        ("slot", "bigint"),
    ]
    assert doc_ids[:3] == [
        sorted([*range(200), 5, 260, 261, 262]),
        [*range(200), 262],
        list(range(200)),
    ]
    assert set(doc_ids[3]) < set(doc_ids[2]) and len(set(doc_ids[3])) == len(
        doc_ids[3]
    ) == pytest.approx(160, abs=4)
    assert doc_ids[4] == doc_ids[3] and docs_df.select(
        "shard", "slot"
    ).distinct().count() == len(doc_ids[4])


@pytest.mark.parametrize(
    ("texts", "kept"), [([], []), ([None, "", "one word " * 100_000], [(2, 0, 0)])]
)
def test_null_and_empty_texts_are_excluded_from_shards(spark, tmp_path, texts, kept):
    data_dir = write_tables(
        tmp_path, documents=enumerate(texts), labels=[], benchmark=[]
    )
    assert (
        rows_of(corpus_pipeline.run(spark, data_dir), "doc_id", "shard", "slot") == kept
    )
