"""The whole pipeline on the smallest tables: every stage removes what it should and leaves the rest."""

from __future__ import annotations

import os

import corpus_pipeline
from rescind.llm.queries import table


def test_pipeline_keeps_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs, kept = table(spark, folder, "documents"), corpus_pipeline.run(spark, folder)
    before, after = {r.doc_id for r in docs.collect()}, kept.select("doc_id", "token_ids").collect()
    assert {r.doc_id for r in after} <= before and len(after) == len({r.doc_id for r in after})
    assert len(after) > 0.7 * len(before)
    assert corpus_pipeline.drop_toxic(spark, docs, folder).columns == docs.columns


def test_documents_left_without_words_go(spark):
    line = " ".join(f"word{i}" for i in range(60))
    texts = [line, f"\n\n{line}", f" \n\t\n{line}", "\n", "", None, f"{line}\nits own end"]
    docs = spark.createDataFrame(
        [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long"
    )
    kept = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert kept == {0: (line, len(line)), 3: ("\n", 1), 4: ("", 0), 5: (None, 0), 6: ("its own end", 11)}
