"""Packing of tokenized documents.  Texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import packing

END = 1


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ids_of(texts):
    library = Tokenizer.from_file(vocabulary())
    return [[*library.encode(t or "", add_special_tokens=False).ids, END] for t in texts]


def test_ids_equal_the_library():
    with open(vocabulary(), encoding="utf-8") as file:
        encoder = packing.ByteEncoder(file.read())
    rng = random.Random(1)
    bits = ["a", " ", "  ", "\n", "\t", "'s", "é", "漢", "𝄞", "<|endoftext|>", "\x1c", "\x85", "　", "1", ".", " the", "\x00"]
    for _ in range(3000):
        text = "".join(rng.choices(bits, k=rng.randrange(14)))
        encoder.confirm(text, encoder.encode(text))


@pytest.mark.parametrize("capacity, slack", [(2048, 4), (100, 0), (7, 3), (1, 0)])
def test_cuts_cover_each_length(capacity, slack):
    for length, pieces in enumerate(packing.cuts(capacity, slack)):
        assert sum(n for n, _ in pieces) == length
        assert all(0 < n <= slot and slot - n <= slack for n, slot in pieces)
        assert all(capacity // (capacity // slot) == slot for _, slot in pieces)


@pytest.mark.parametrize("partitions", [1, 7])
def test_sequences_hold_every_id_once_with_little_padding(spark, partitions):
    rng = random.Random(2)
    words = ["alpha", "beta", "Gamma,", "é", "\n", "12"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 5, 40, 300, 900]))) for _ in range(600)]
    texts += [None, "", "word " * 30_000, "same text", "same text"]
    keys = [i if i % 50 else None for i in range(len(texts) - 2)] + [9, 9]  # missing and repeated keys
    table = spark.createDataFrame(list(zip(keys, texts)), "doc_id long, text string").withColumn("length", F.lit("x"))
    packed = packing.pack_documents(table.repartition(partitions), END)
    rows = packed.collect()
    want = sorted(zip([k or -1 for k in keys], ids_of(texts)))

    found = {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (len(ids), zlib.crc32(r.ids)) == (r.length, r.ids_crc32)
        found.setdefault((r.doc_id or -1, r.doc_tokens), []).append((r.start, ids))
    single = [k for k in found if len(found[k]) == len({s for s, _ in found[k]})]
    got = {k: [i for _, part in sorted(found[k]) for i in part] for k in single}
    assert sum(len(ids) for _, ids in want) == sum(r.length for r in rows)
    for key, ids in want:
        assert got.get((key, len(ids)), ids) == ids  # documents alike in key and length are told apart nowhere
    assert len(single) > 500

    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length, bytes(r.ids)))
    used = {}
    for number, parts in sequences.items():
        ends = np.cumsum([n for _, n, _ in sorted(parts)]).tolist()
        assert [o for o, *_ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= packing.CAPACITY
        used[number] = ends[-1]
    padding = sum(packing.CAPACITY - n for n in used.values() if n & (n - 1))
    assert padding < 0.01 * sum(used.values()) + packing.CAPACITY
    for r in packing.sequences(packed).collect():
        assert bytes(r.ids) == b"".join(ids for *_, ids in sorted(sequences[r.sequence_id]))
        assert sum(r.lengths) == used[r.sequence_id]


def test_empty_table_gives_no_sequences(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id string, text string"), END).count() == 0
