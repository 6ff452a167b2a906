"""Packing plans against lower bounds, and pieces against whole encodings."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from bedflow.llm import packing, wordhash
from bedflow.llm.packing import WordIds, pack_runs, plan_sequences, token_pieces

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(counts, capacity):
    used, sequences = Counter(), 0
    for times, pattern in plan_sequences(counts, capacity):
        assert times > 0 and 0 < sum(n * k for n, k in pattern) <= capacity
        sequences += times
        for n, k in pattern:
            used[n] += times * k
    assert used == Counter({n: c for n, c in counts.items() if c})
    return sequences


@pytest.mark.parametrize("seed", range(30))
def test_plans_place_every_run_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 50, 4096])
    counts = {rng.randrange(1, capacity + 1): rng.randrange(0, 40) for _ in range(rng.randrange(1, 60))}
    sequences = check(counts, capacity)
    total = sum(n * c for n, c in counts.items())
    assert -(-total // capacity) <= sequences <= 2 * total // capacity + 1


def test_plans_reach_the_optimum_where_it_is_known():
    assert check({6: 5, 4: 5}, 10) == 5
    assert check({7: 3, 6: 3, 3: 3, 2: 3}, 10) == 6
    assert check({5: 7}, 10) == 4
    assert check({1: 100}, 10) == 10
    rng = random.Random(1)
    lengths = Counter(min(4096, int(rng.lognormvariate(6, 1.1)) + 1) for _ in range(20000))
    assert check(lengths, 4096) <= -(-sum(n * c for n, c in lengths.items()) // 4096) + 1


def invented_texts():
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcXYZ é'ß1234 \n\t,.<&  ", k=rng.randrange(400))) for _ in range(150)]
    long = " ".join(rng.choices(["word", "it's", "Überall", "42", "...", " "], k=9000))
    return [None, "", "  ", "<|endoftext|> a<|startoftext|>b", "é ́x", long, long, *texts]


def test_pieces_hold_the_ids_of_the_whole_text_and_fill_sequences(spark):
    texts = invented_texts()
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    pieces = token_pieces(table, TOKENIZER, end_id=1, capacity=512).selectExpr("*", "cast(length(ids) / 4 as long) as length")
    packed = pack_runs(pieces, ["doc_id", "piece"], capacity=512, slice_rows=7).collect()
    whole = Tokenizer.from_file(TOKENIZER)
    documents, sequences = defaultdict(dict), defaultdict(list)
    for r in packed:
        documents[r.doc_id][r.piece] = r
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        parts = [documents[i][k] for k in range(len(documents[i]))]
        assert [p.start for p in parts] == list(range(0, len(ids), 512))
        assert np.frombuffer(b"".join(p.ids for p in parts), dtype="<u4").tolist() == ids
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512
    assert len(sequences) <= -(-sum(r.length for r in packed) // 512) + 1


def test_empty_table(spark):
    assert pack_runs(spark.createDataFrame([], "id long, length long"), ["id"]).collect() == []


def test_signs_behind_any_letter_are_encoded_as_in_the_whole_text():
    known, whole = WordIds(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    words = [f"{a}{c}{sign}" for c in map(chr, range(0x110000)) if c.isalpha() for a, sign in (("", ","), ("a", "."))]
    # The first letter of a script stands for those written in blocks of thousands alike.
    words = [w for w in words if not "㔀" < w[-2] < "힠" and w[-2] < "\U00020000"]
    for start in range(0, len(words), 10_000):
        some = words[start : start + 10_000]
        for word, ids, encoding in zip(some, known.encode(some), whole.encode_batch(some, add_special_tokens=False)):
            assert ids.tolist() == encoding.ids, ascii(word)


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(packing, "_ROOM", 300)
    monkeypatch.setattr(packing, "_SLOT_BITS", 6)
    monkeypatch.setattr(wordhash, "GROUP_CHARS", 500)
    known, whole = WordIds(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    texts = invented_texts()
    assert [ids.tolist() for ids in known.encode(texts)] == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
