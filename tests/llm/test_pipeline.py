"""All stages of the corpus pipeline over a made-up folder."""

import random

import corpus_pipeline
from tests.llm.test_operators import prose


def test_pipeline_cleans_and_encodes(spark, tmp_path):
    rng = random.Random(8)
    texts = [prose(rng, 80) for _ in range(200)]
    passage, item = prose(rng, 60), prose(rng, 15)
    texts[1] = texts[0]
    texts[2], texts[3] = texts[2] + " " + passage, passage + " " + texts[3]
    texts[4] += " " + item
    texts[5] = texts[5].replace(" ", "%%% ")
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)] + [(900, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 0 in left and 1 not in left and len(left) >= 195
    compact = {i: t.replace("</w>", "").replace(" ", "") for i, t in left.items()}
    assert all(passage.replace(" ", "") not in compact[i] for i in (2, 3))
    assert item.replace(" ", "") not in compact[4] and texts[4][:200].replace(" ", "") in compact[4]
    assert compact[10] == texts[10].replace(" ", "")
