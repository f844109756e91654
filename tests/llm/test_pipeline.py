"""The stages from raw documents to training sequences. All texts are made up for the tests."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, kept string"  # the last one clashes with a column of the stages


def _prose(seed, size=150):
    rng = random.Random(seed)
    return " ".join(f"word{rng.randrange(500)}" for _ in range(size))


def test_one_document_of_each_group_stays(spark, tmp_path):
    text, other = _prose(1), _prose(2)
    rows = [(5, text), (9, text + " end"), (9, text + " end"), (7, other), (7, other), (8, _prose(3)), (None, text)]
    rows += [(None, _prose(6)), (None, _prose(6)), (None, _prose(6) + " end")]
    rows += [(10, None), (11, ""), (12, "")]
    docs = spark.createDataFrame([(*row, "en", "x") for row in rows], COLUMNS)
    out = corpus_pipeline.one_of_each(spark, docs, str(tmp_path))
    assert out.columns == docs.columns
    (kept_without_id,) = [r.text for r in out.where("doc_id is null").collect()]
    assert kept_without_id.startswith(_prose(6))
    assert sorted(((r.doc_id or 0), r.text, r.kept) for r in out.where("text is not null").collect()) == [
        (0, kept_without_id, "x"),
        (5, text, "x"),
        (7, other, "x"),
        (8, _prose(3), "x"),
        (11, "", "x"),
        (12, "", "x"),
    ]
    assert [r.doc_id for r in out.where("text is null").collect()] == [10]


def test_every_stage_takes_an_empty_table_and_unlabelled_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for rows in ([], [(1, _prose(4), "en", "x"), (2, None, None, None), (None, "", "en", "x")]):
        docs = spark.createDataFrame(rows, COLUMNS)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, str(tmp_path))
            assert out.columns == docs.columns and out.count() == len(rows)
        _, packing = corpus_pipeline.STAGES[-1]
        assert packing(spark, docs, str(tmp_path)).select("doc_id").distinct().count() == len(rows)
