"""The corpus pipeline, end to end on a small tables folder."""

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


def test_stages_keep_their_columns_and_texts_survive_encoding(spark, tables_root):
    import corpus_pipeline

    tables = f"{tables_root}/sf0.001"
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, tables).columns == documents.columns
    tokens = corpus_pipeline.run(spark, tables).collect()
    assert 0 < len(tokens) < documents.count()
    assert all(row.is_lossless for row in tokens)
    assert len({row.doc_id for row in tokens}) == len(tokens)


def test_documents_without_an_id_of_their_own_are_judged_by_themselves(spark, scratch):
    import corpus_pipeline

    # All texts are made up for the test.
    passage = "The quick brown fox jumps over the lazy dog while seven wizards quietly box with six jugs of ale."
    stories = ["\n".join(f"{w} story {n} has a line {w}{n} of its {w} own" for n in range(9)) for w in ("red", "blue", "green", "grey")]
    repeated = "one line that stands in two documents\n"
    rows = [(None, stories[0]), (None, stories[1]), (None, stories[1]), (None, passage), (1, repeated), (5, repeated + stories[2]), (5, stories[3])]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, n_chars long")
    spark.createDataFrame([(7, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    def texts(stage, frame):
        return sorted(row.text for row in stage(spark, frame, scratch).collect())

    assert texts(corpus_pipeline.keep_one_of_each_group, docs) == sorted({text for _, text in rows})
    assert texts(corpus_pipeline.keep_uncontaminated, docs) == sorted(text for _, text in rows if text != passage)
    cut = texts(corpus_pipeline.cut_repeated_lines, docs.where("doc_id is not null"))
    assert cut == sorted([repeated, stories[2], stories[3]])
