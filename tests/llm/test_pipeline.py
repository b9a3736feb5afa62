"""The corpus pipeline over a small corpus with one planted case for each stage."""

from __future__ import annotations

import random

import corpus_pipeline
from procura.session import new_run_dir


def test_each_stage_takes_out_its_planted_case_and_leaves_clean_documents(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("aeioubcdfg", k=6)) for _ in range(900)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = {i: prose(60) for i in range(400)}
    toxic = [i for i in texts if i % 4 == 0]
    for i in toxic:
        texts[i] = f"you zorgh! {texts[i]} you vrakk! you zorgh!"  # invented insults
    passage, item = f"{prose(12)}\n{prose(12)}\n{prose(12)}", prose(15)
    texts |= {1001: f"{prose(50)}\n{passage}\n{prose(50)}", 1002: f"{prose(50)}\n{passage}\n{prose(50)}"}
    texts |= {1003: prose(300), 1005: f"{prose(20)} {item} {prose(20)}", 1006: "  }\n\n\n}", 1007: None, 1008: ""}
    texts[1004] = texts[1003] + " end"
    folder = new_run_dir(spark, "tables")
    documents = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    save(documents, "doc_id long, text string, lang string, source string, n_chars long", "documents")
    save([(i, 1, int(i in toxic)) for i in range(400)], "doc_id long, quality int, toxic int", "labels")
    save([(1, item), (2, None)], "item_id long, text string", "benchmark")

    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        out.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        left[name] = {r["doc_id"]: r for r in docs.collect()}
    clean = set(texts) - set(toxic)
    assert set(left["toxicity"]) == clean == set(left["line_dedup"])
    changed = {i for i, r in left["line_dedup"].items() if r["text"] != texts[i]}
    assert changed == {1002} and left["line_dedup"][1002]["text"] == texts[1002].replace(passage + "\n", "")
    assert left["line_dedup"][1002]["n_chars"] == len(left["line_dedup"][1002]["text"])
    assert clean - set(left["near_dedup"]) == {1004, 1008}  # null and empty texts are copies of each other
    assert set(left["near_dedup"]) - set(left["decontamination"]) == {1005}

    tokens = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in tokens.collect()} == set(left["decontamination"])
