"""The whole corpus pipeline, stage by stage, on made-up documents."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages(spark, tmp_path):
    """Near copies, a repeated row, personal data, null and empty texts, a null id and null metadata."""
    pick = random.Random(8)
    prose = lambda n: [f"w{pick.randint(0, 5000)}" for _ in range(n)]
    texts = [" ".join(prose(60)) for _ in range(20)]
    words = prose(150)
    for place in (10, 70, 130):
        texts.append(" ".join([*words[:place], "changed", *words[place + 1 :]]))
    texts += [" ".join([*prose(30), "write to ana@example.org today", *prose(30)]), None, ""]
    rows = [(i, t, "en" if i % 2 else None, None, len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[3], (None, " ".join(prose(50)), None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {}
        for row in docs.collect():
            kept[name].setdefault(row.doc_id, []).append(row.text)
    counts = {name: sum(map(len, found.values())) for name, found in kept.items()}
    assert counts == {"quality classifier": 28, "line dedup": 28, "n-gram Jaccard join": 25, "PII": 25}
    assert len(kept["PII"].keys() & {20, 21, 22}) == 1 and len(kept["PII"][3]) == 1
    assert "ana@example.org" in kept["n-gram Jaccard join"][23][0] and "ana@" not in kept["PII"][23][0]

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == kept["PII"].keys()
    sequences = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == sequences.get(piece.sequence_id, 0)
        sequences[piece.sequence_id] = piece.offset + piece.length
    assert max(sequences.values()) <= 1024
