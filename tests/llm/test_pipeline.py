import corpus_pipeline


def test_stages_keep_columns_and_drop_rows_for_their_own_reasons(spark, small_folder, odd_folder):
    for folder in (small_folder, odd_folder):
        docs = corpus_pipeline.table(spark, folder, "documents")
        columns, rows = docs.columns, docs.count()
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.materialize(stage(spark, docs, folder), "stage")
            assert docs.columns == columns and 0 < docs.count() <= rows
            rows = docs.count()
        chunks = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
        assert sum(len(row.doc_ids) for row in chunks.collect()) == rows
