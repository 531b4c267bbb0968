"""The stages from documents to training sequences, on small made-up texts."""

import random

import corpus_pipeline

WORDS = ("the of and to in that it was for with river stone garden market teacher window letter winter engine harbour "
         "music forest kitchen doctor village bridge paper island summer captain walked found carried opened wrote asked").split()


def test_each_stage_drops_what_it_should_and_keeps_clean_documents(spark, tmp_path):
    made = random.Random(5)

    def story() -> str:
        return "\n".join(" ".join(made.choices(WORDS, k=12)).capitalize() + "." for _ in range(10))

    question = story().split("\n")[0] + " " + " ".join(made.choices(WORDS, k=12))
    texts = {i: story() for i in range(1, 21)}
    texts |= {30: texts[3].replace("river", "stream", 1), 31: texts[4], 32: story() + "\n" + question, 33: "buy now " * 40, 34: None, 35: ""}
    texts |= {i: texts[i] + "\nSubscribe to the weekly letter of this site." for i in range(5, 18)}
    spark.createDataFrame([(i, t, len(t or "")) for i, t in texts.items()], "doc_id long, text string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", question), ("q2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns, docs = docs.columns, corpus_pipeline.stored(stage(spark, docs, str(tmp_path)))
        assert docs.columns == columns or number == 4
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
        if number == 1:
            assert docs.filter("text LIKE '%Subscribe to the weekly%'").count() == 1
    clean = set(range(1, 21))
    assert left == [clean | {30, 31, 32}, clean | {30, 31, 32}, clean | {32}, clean, clean]
    assert docs.groupBy("sequence_id").sum("length").filter("`sum(length)` > 4096").isEmpty()
