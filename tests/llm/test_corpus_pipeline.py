"""The whole preparation of a small invented corpus, stage by stage."""

from __future__ import annotations

import random

import corpus_pipeline
from linkrank.llm.storage import written

RANDOM = random.Random(11)
VOCABULARY = ["".join(RANDOM.choices("aeiourstln", k=RANDOM.randint(2, 7))) for _ in range(900)]


def prose(words: int) -> str:
    return " ".join(RANDOM.choices(VOCABULARY, k=words))


def test_each_stage_drops_what_it_is_for(spark, scratch):
    good = {i: prose(150) for i in range(1, 161)}
    poor = {i: prose(60).upper().replace(" ", "!! ") for i in range(201, 361)}
    question = prose(40)
    exact = {401: good[1].replace(" ", "  "), 402: good[2]}  # the longer text stays, then the smaller id
    near = {403: " ".join([*good[3].split(" ")[:-1], "changed"])}
    leaked = {404: f"{prose(70)} {question} {prose(70)}"}
    texts = good | poor | exact | near | leaked
    tables = {
        "documents": spark.createDataFrame([(i, t, "xx") for i, t in texts.items()], "doc_id long, text string, lang string").repartition(4),
        "labels": spark.createDataFrame([(i, int(i in good)) for i in good | poor], "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([(1, question)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")

    docs, left = tables["documents"], []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = written(stage(spark, docs, scratch), f"test-{name}")
        assert docs.columns == columns
        left.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    fine = set(good) | {401, 402, 403, 404}
    assert left == [fine, fine - {1, 402}, fine - {1, 402, 403}, fine - {1, 402, 403, 404}]

    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in packed} == left[-1]
    sequences: dict[int, int] = {}
    for r in packed:
        sequences[r["sequence_id"]] = sequences.get(r["sequence_id"], 0) + r["length"]
    assert max(sequences.values()) <= 4096
