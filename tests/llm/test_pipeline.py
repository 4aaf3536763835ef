import corpus_pipeline
from jobtally.llm.tables import read_table
from jobtally.session import list_names, shared_dir


def test_stages_keep_the_columns_and_pack_what_is_left(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    columns, rows = docs.schema.simpleString(), docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.schema.simpleString() == columns
        assert 0.5 * rows < docs.count() <= rows
        rows = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == rows


def test_short_benchmark_items_drop_no_documents(spark, tmp_path):
    # Made-up items and documents.
    items = [(1, "the"), (2, "one two three four five six seven eight")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "the cat"), (2, f"see {items[1][1]} the end"), (3, "one two")], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()} == {1, 3}


def test_stages_keep_odd_rows_and_other_columns(spark, small_dir):
    # Made-up texts; the other columns have names that the stages use for themselves.
    prose = [r.text for r in read_table(spark, small_dir, "documents").where("length(text) > 400").orderBy("doc_id").limit(6).collect()]
    rows = [(k, text) for k, text in enumerate(prose)] + [(0, prose[0]), (None, prose[1]), (70, None), (71, "")]
    columns = ["n_lines", "_keys", "text", "words", "others", "doc_id", "component_id"]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "7 AS n_lines", "'k' AS _keys", "text", "array(1) AS words", "'o' AS others", "doc_id", "doc_id AS component_id")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        left = stage(spark, docs, small_dir)
        assert left.columns == columns
        got = left.collect()
        assert all((r.n_lines, r._keys, r.words, r.others, r.component_id) == (7, "k", [1], "o", r.doc_id) for r in got)
        assert sum(r.doc_id == 0 for r in got) in (0, 2) and any(r.doc_id is None for r in got)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), small_dir).count() == 0


def test_run_keeps_only_the_last_copy(spark, small_dir):
    folder = lambda: set(list_names(spark, f"{shared_dir(spark)}/jobtally"))
    before = folder()
    assert corpus_pipeline.run(spark, small_dir).count() > 0
    assert sum(name.startswith("corpus-") for name in folder() - before) == 1
