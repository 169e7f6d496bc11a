"""All stages of the corpus pipeline on a small corpus. All texts and the credential are made up for the test."""

import hashlib
import random

import corpus_pipeline


def prose(n, seed, words="the sea was calm and people of every town came down to see how boats went out at dawn with nets".split()):
    draw = random.Random(seed)
    return " ".join(draw.choice(words) + draw.choice(["", "", "s", "ed", "ing"]) for _ in range(n))


def test_each_stage_takes_out_what_it_should(spark, scratch):
    key, item = hashlib.sha1(b"made up for a test").hexdigest(), prose(30, 999)
    texts = {i: prose(150, i) for i in range(60)}
    texts[60] = texts[61] = texts[3]
    texts[62] = texts[4] + " again"
    texts[63] = f"{prose(80, 63)} {item} {prose(80, 64)}"
    texts[64] = f'{prose(120, 65)} token = "{key}" {prose(20, 66)}'
    rows = [(i, t, "en", "site", len(t), "kept") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, rate string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int")
    for name, table in (("labels", labels), ("benchmark", spark.createDataFrame([(0, item)], "item_id long, text string"))):
        table.write.parquet(f"{scratch}/{name}.parquet")
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda df: {r["doc_id"] for r in df.select("doc_id").collect()}

    assert ids(stages["quality classifier"](spark, docs, scratch)) <= set(texts)
    assert ids(stages["near duplicates"](spark, docs, scratch)) == set(texts) - {60, 61, 62}
    assert ids(stages["benchmark decontamination"](spark, docs, scratch)) == set(texts) - {63}
    clean = stages["secret scan"](spark, docs, scratch)
    found = {r["doc_id"]: (r["text"], r["n_chars"]) for r in clean.collect()}
    redacted = texts[64].replace(key, "[SECRET]")
    assert clean.columns == docs.columns and found == {i: (t, len(t)) for i, t in (texts | {64: redacted}).items()}

    docs.drop("rate").write.parquet(f"{scratch}/documents.parquet")
    final = corpus_pipeline.run(spark, scratch)
    assert final.columns[-2:] == ["rate", "copies"] and final.where("copies < 1").count() == 0
    assert ids(final) <= set(texts) - {60, 61, 62, 63} and key not in "".join(r["text"] for r in final.collect())
