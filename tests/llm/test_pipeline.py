"""All stages of the corpus pipeline. Texts, benchmark item and credential are made up for the test."""

import random
import tempfile

import corpus_pipeline


def test_stages_drop_and_change_only_what_they_should(spark):
    rng = random.Random(1)
    text = lambda: " ".join(rng.choices([f"word{i}" for i in range(500)], k=60))
    item, copied, key = text(), text(), "ghp_" + "a1B2c3D4e5F6" * 3
    docs = [(1, copied), (2, copied + " more"), (3, text()), (3, text()), (4, f"{text()} {item} {text()}"), (5, f"{text()} {key} end"),
            (None, text()), (None, text()), (6, None), (7, " "), (8, "12 34")]
    docs.append(docs[2])
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame([(*d, "en", "web", len(d[1] or "")) for d in docs],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept, after = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        columns = kept.columns
        kept = stage(spark, kept, folder).checkpoint()
        after.append(sorted((r.doc_id or 0) for r in kept.collect()))
        if name == "secret masking":
            assert kept.columns == columns
            changed = [r for r in kept.collect() if "[secret]" in r.text]
            assert [r.doc_id for r in changed] == [5] and key not in changed[0].text and changed[0].n_chars == len(changed[0].text)
    assert after == [[0, 0, 1, 2, 3, 3, 3, 4, 5], [0, 0, 1, 3, 3, 4, 5], [0, 0, 1, 3, 3, 5], [0, 0, 1, 3, 3, 5], [0, 0, 1, 3, 3, 5]]
    assert all(r.n_tokens == len(r.ids) > 0 for r in kept.collect())
