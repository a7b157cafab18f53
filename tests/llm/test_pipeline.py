import corpus_pipeline
from riskloom.llm.queries import read_table
from riskloom.sources import scratch
from riskloom.sources.scratch import Scratch, checkpoint_df
from tests.llm.made_up import (
    index_by_id,
    make_corpus,
    generate_words,
    with_dirty_data,
    table,
)


def test_each_stage_removes_only_its_targeted_content(spark, tmp_path):
    trusted_texts = [
        generate_words(seed, 150, 50 if seed % 2 else 400) for seed in range(120)
    ]
    clean = [generate_words(seed, 200, 50) for seed in range(200, 207)]
    passage = generate_words(300, 55, 50)
    benchmark_item = generate_words(301, 20, 50)
    dirty = [
        generate_words(302, 100),
        None,
        "",
        clean[0],
        clean[0],
        clean[1] + passage,
        passage + clean[2],
        clean[3] + benchmark_item,
    ]
    texts = dirty + clean[4:] + trusted_texts
    spark.range(11, len(texts)).selectExpr(
        "id AS doc_id", "1 AS quality"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    table(
        spark, "item_id long, text string", [(0, " ".join(benchmark_item))]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = make_corpus(
        spark,
        texts,
        sources=[("a", "b", None)[doc_id % 3] for doc_id in range(len(texts))],
    )

    *cleaning_stages, (_, mix_stage) = corpus_pipeline.STAGES
    before, changes = index_by_id(docs), []
    for _, stage in cleaning_stages:
        result = checkpoint_df(stage(spark, with_dirty_data(docs), str(tmp_path)))
        assert result.dtypes == docs.dtypes
        after = index_by_id(result)
        changes.append(
            {
                n: after[n].text if n in after else None
                for n in before
                if after.get(n) != before[n]
            }
        )
        docs, before = result, after
    deduplicated_texts = {5: " ".join(clean[1]), 6: " ".join(clean[2])}
    assert changes == [
        {0: None, 1: None, 2: None},
        {4: None},
        deduplicated_texts,
        {7: None},
    ]
    mixed_rows = mix_stage(spark, with_dirty_data(docs), str(tmp_path)).collect()
    words_by_source = {
        source: sum(row.words for row in mixed_rows if row.source == source)
        for source in ("a", "b", None)
    }
    total_words = sum(len(row.text.split()) for row in before.values())
    assert words_by_source == {
        "a": total_words * 5 // 8,
        "b": total_words * 2 // 8,
        None: total_words // 8,
    }
    assert all(
        before[row.doc_id].text.startswith(row.text) and row.n_chars == len(row.text)
        for row in mixed_rows
    )


def test_quality_stage_does_not_cap_trusted_training_set(spark, tmp_path):
    phrases = [f"a{i} b{i} " * 6 for i in range(9000)]
    docs = make_corpus(spark, [phrase + "and so on" for phrase in phrases] + phrases)
    trusted_df = spark.range(len(phrases)).selectExpr("id AS doc_id", "1 AS quality")
    trusted_df.write.parquet(f"{tmp_path}/labels.parquet")
    retained_docs = index_by_id(
        corpus_pipeline.drop_low_quality(spark, docs, str(tmp_path))
    )
    train_docs = index_by_id(trusted_df.filter("pmod(xxhash64(doc_id, 0), 3) > 0"))
    assert {
        doc_id - len(phrases) for doc_id in retained_docs if doc_id >= len(phrases)
    } == set(train_docs)


def test_quality_stage_scratch_storage_per_trusted_word_is_bounded(
    spark, tmp_path, monkeypatch
):
    docs = make_corpus(spark, [generate_words(seed, 1000, 5000) for seed in range(300)])
    docs.selectExpr("doc_id", "1 AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    scratch_dir = tmp_path / "shared"
    original_store = Scratch.store
    sizes = []

    def store_and_record_size(*args):
        stored = original_store(*args)
        sizes.append(
            sum(file.stat().st_size for file in scratch_dir.rglob("*.parquet"))
        )
        return stored

    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(scratch_dir))
    monkeypatch.setattr(Scratch, "store", store_and_record_size)
    assert corpus_pipeline.drop_low_quality(spark, docs, str(tmp_path)).count() >= 298
    assert max(sizes) / (300 * 1000) < 15


def test_pipeline_handles_empty_corpus(spark, tiny_tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, tiny_tables, name).filter("false").write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
