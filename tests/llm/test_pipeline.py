import corpus_pipeline
from tests.llm.rows import ODD, prose


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def documents(spark, rows):
    """``documents`` rows with extra columns that working columns could be called like."""
    full = [(k, t, "xx", "web", len(t or ""), "own", 7) for k, t in rows]
    return spark.createDataFrame(
        full, "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, component_id int"
    )


def test_one_document_of_each_group_stays(spark):
    text = prose(1, 100)
    rows = [(5, text), (3, text + " end"), (4, text), (8, prose(2, 100)), (8, prose(2, 100)), (9, None), (10, "")]
    docs = documents(spark, rows)
    kept = stage("near_duplicates")(spark, docs, "")
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == [3, 8, 9, 10]
    assert {(r.lang_pred, r.component_id) for r in kept.collect()} == {("own", 7)}


def test_rows_with_one_id_or_none_are_judged_singly(spark):
    text, other = prose(1, 100), prose(2, 100)
    rows = [(1, text), (7, text + " end"), (7, prose(3, 100)), (None, text + " stop"), (None, prose(4, 100))]
    rows += [(8, other), (8, other + " end"), (None, prose(5, 100)), (None, prose(5, 100) + " end")]
    kept = stage("near_duplicates")(spark, documents(spark, rows), "").collect()
    assert sorted(str(r.doc_id) for r in kept) == ["1", "7", "8", "None", "None"]
    assert {text, prose(3, 100), prose(4, 100)} < {r.text for r in kept}


def test_stages_take_odd_rows_and_empty_tables(spark):
    docs = documents(spark, ODD + [(100 + i, prose(i, 80)) for i in range(30)])
    for name, function in corpus_pipeline.STAGES:
        for table in (docs, docs.where("false")):
            result = function(spark, table, "")
            assert result.count() <= table.count() * 20
            if name != "packing":
                assert result.columns == docs.columns


def test_secrets_leave_the_texts_only(spark):
    # An invented token.
    docs = documents(spark, [(1, 'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"'), (2, None)])
    rows = {r.doc_id: r for r in stage("secrets")(spark, docs, "").collect()}
    assert rows[1].text == 'token = "[secret]"' and rows[1].n_chars == len(rows[1].text) and rows[2].text is None


def test_clean_documents_reach_the_end(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    documents = spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert packed.select("doc_id").distinct().count() > 0.5 * documents
