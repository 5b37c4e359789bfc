import numpy as np
import pytest

from tests.llm.rows import odd_documents, sentence
from tillbook.llm import bpe, training_order
from tillbook.llm.training_order import permute, read_sequences, write_in_training_order


def test_permutation_hits_every_slot_once():
    for count in (1, 2, 3, 5, 64, 1000, 4097):
        assert sorted(permute(np.arange(count), count, 7)) == list(range(count))
    assert permute(np.arange(1000), 1000, 7).tolist() != permute(np.arange(1000), 1000, 8).tolist()


@pytest.mark.parametrize("odd", [True, False])
def test_shards_hold_every_text_whole(spark, scratch, odd):
    source = odd_documents(spark) if odd else spark.createDataFrame([(i, sentence(i, i % 60)) for i in range(500)], "doc_id long, text string")
    source.repartition(5).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    folder = f"file://{scratch}/shards"
    index = {r.slot: r for r in write_in_training_order(docs, folder, sequence_bytes=64, shard_sequences=100).collect()}
    stored = list(read_sequences(folder, 0, 64, 100))
    assert sorted(index) == list(range(len(stored)))
    assert list(read_sequences(folder, len(stored) // 2, 64, 100)) == stored[len(stored) // 2 :]
    # Undo the permutation: the stream holds the texts one after the other, padded once per input split.
    order = permute(np.arange(len(stored)), len(stored), 1)
    texts = [t for t in b"".join(stored[s] for s in order).split(b"\xff") if t]
    assert sorted(texts) == sorted((r.text or "").encode() for r in docs.collect() if r.text)
    assert {i for r in index.values() for i in r.doc_ids} == {r.doc_id for r in docs.collect()}
    assert all(r.shard == r.slot // 100 and r.byte_offset == r.slot % 100 * 64 for r in index.values())


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/none")
    assert write_in_training_order(spark.read.parquet(f"{scratch}/none"), f"file://{scratch}/shards").collect() == []


def test_documents_become_vocabulary_ids(spark, scratch, monkeypatch):
    folder = f"{scratch}/shards"
    monkeypatch.setattr(training_order, "job_folder", lambda *_: folder)
    # Made-up texts; one spells out the end token.
    texts = {i: sentence(i, i % 60) for i in range(300)} | {300: "before <|endoftext|> after"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    index = training_order.documents_training_order(spark, scratch).collect()
    stored = list(read_sequences(f"file://{folder}", 0))
    for r in index[:20]:
        with open(r.path.removeprefix("file://"), "rb") as shard:
            shard.seek(r.byte_offset)
            assert shard.read(len(stored[r.slot])) == stored[r.slot]
    order = permute(np.arange(len(stored)), len(stored), 1)
    own = bpe.tokenizer(bpe.read_definition())
    ids = np.frombuffer(b"".join(stored[s] for s in order), "<u2").astype("<u4")
    parts = np.split(ids, np.flatnonzero(ids == own.special["<|endoftext|>"]) + 1)
    got = sorted(part[:-1].tobytes() for part in parts if len(part) > 1)
    assert got == sorted(ids for ids in own.encode(list(texts.values()), special=False) if ids)
