"""The corpus pipeline on documents made up for this test."""

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    text = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(120))
    rows = [
        (1, text, "en"),
        (2, text, "en"),
        (2, text, "en"),
        (3, text + " more", None),
        (4, "mail a.b@c.org now", "en"),
        (5, None, "en"),
        (6, "12 34", None),
        (None, "no id here", "en"),
    ]
    data = [(i, t, lang, "s", len(t or "")) for i, t, lang in rows]
    spark.createDataFrame(data, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:4]:
        after = stage(spark, docs, str(tmp_path))
        assert after.dtypes == docs.dtypes
        docs = after
        kept.append(sorted((row.doc_id or 0) for row in docs.collect()))
    assert kept == [[0, 1, 2, 2, 3, 4], [0, 1, 3, 4], [0, 1, 4], [0, 1, 4]]
    assert {row.text for row in docs.collect()} == {text, "mail <EMAIL> now", "no id here"}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() == 3 and packed.select("sequence_id").distinct().count() == 1


def documents(spark, rows):
    data = [(i, t, None, "s", len(t or "")) for i, t in rows]
    return spark.createDataFrame(data, "doc_id long, text string, lang string, source string, n_chars long")


def test_documents_without_any_label_stay(spark):
    docs = documents(spark, [(1, "the house"), (2, "дом"), (3, None), (4, "12 34"), (5, ""), (6, "one"), (6, None)])
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    assert kept.dtypes == docs.dtypes
    assert sorted((row.doc_id, row.text) for row in kept.collect()) == [(1, "the house"), (2, "дом"), (6, "one")]


def test_only_the_copies_of_a_repeated_id_go(spark):
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(120)]
    a, b, c = " ".join(words), " ".join(words[::-1]), " ".join(words[::2])
    docs = documents(spark, [(3, a), (5, a), (5, b), (5, b), (None, a), (None, c), (None, c)])
    kept = corpus_pipeline.drop_exact_duplicates(spark, docs, "").collect()
    assert {(row.doc_id, row.text) for row in kept} == {(3, a), (5, b), (None, c)} and len(kept) == 3
    near = [(-2, b + " x"), (3, a), (5, a + " x"), (5, b), (10, c), (None, a + " y"), (None, c + " y"), (None, "alone")]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, near), "").collect()
    assert {(row.doc_id, row.text) for row in kept} == {near[0], near[1], near[4], near[7]} and len(kept) == 4


def test_further_columns_pass_whatever_their_names(spark):
    text = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(120))
    names = ["id", "hash", "text_sha256", "row_id", "row", "kept", "component_id", "spans", "part"]
    data = [(i, t, None, *[f"{name} {i}" for name in names]) for i, t in [(1, text), (2, text), (3, text + " more"), (4, "a.b@c.org")]]
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string, " + ", ".join(f"{name} string" for name in names))
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, "")
    kept = {row.doc_id: row for row in docs.collect()}
    assert docs.columns == ["doc_id", "text", "lang", *names] and set(kept) == {1, 4} and kept[4].text == "<EMAIL>"
    assert all(kept[i][name] == f"{name} {i}" for i in kept for name in names)
