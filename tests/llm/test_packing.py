import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlens.llm import packing
from cohortlens.llm.packing import WordEncoder, pack_documents, plan_sequences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("seed", range(6))
def test_plans_hold_every_piece_and_waste_little(seed):
    rng = random.Random(seed)
    capacity = rng.choice([20, 100, 2048])
    kinds = rng.sample(range(1, capacity + 1), rng.randint(1, min(capacity, 300)))
    counts = {length: rng.choice([1, 2, 7, 10_000]) for length in kinds}
    plan, held = plan_sequences(counts, capacity), defaultdict(int)
    for times, uses in plan:
        assert times > 0 and sum(x * n for x, n in uses.items()) <= capacity
        for x, n in uses.items():
            held[x] += times * n
    assert held == counts
    alone = sum(n for x, n in counts.items() if 2 * x > capacity)
    least = max(-(-sum(x * n for x, n in counts.items()) // capacity), alone)
    assert sum(times for times, _ in plan) <= 1.2 * least + 1


def test_plan_is_the_best_possible_where_best_fit_is_not():
    # Best fit decreasing puts both fours together and needs three sequences.
    assert sum(times for times, _ in plan_sequences({4: 2, 3: 4}, 10)) == 2
    assert plan_sequences({}, 10) == []


def fewest_sequences(pieces, capacity):
    """Exact, over all subsets: sequences used, and how full the last one is."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(pieces)):
        ways = []
        for i, piece in enumerate(pieces):
            if subset >> i & 1:
                used, full = best[subset ^ 1 << i]
                ways.append((used, full + piece) if full + piece <= capacity else (used + 1, piece))
        best.append(min(ways))
    return best[-1][0]


def test_small_plans_are_the_best_possible():
    assert sum(times for times, _ in plan_sequences(Counter([2, 2, 2, 3, 8, 8, 10, 10, 11, 11, 11]), 20)) == 4
    rng = random.Random(9)
    for _ in range(400):
        capacity = rng.choice([10, 20, 37])
        pieces = [rng.randint(1, rng.choice([capacity, capacity // 2])) for _ in range(rng.randint(1, 9))]
        assert sum(times for times, _ in plan_sequences(Counter(pieces), capacity)) == fewest_sequences(pieces, capacity), (capacity, pieces)


def test_an_ended_search_tells_how_good_its_plan_is(caplog):
    plan = plan_sequences({4: 5}, 11, effort=0)
    assert plan and "at most" in caplog.text


def test_words_are_encoded_as_in_the_whole_text():
    texts = ["", " a  b\n\n c", "It's O'Neill's, isn't it?.. (yes),", "é é, x<|endoftext|>y <|ENDOFTEXT|>.", "1,234.5 a.b,   \x1c \t z", "日本語. ４２, ²."]
    whole = Tokenizer.from_file(PATH)
    encoder = WordEncoder(PATH)
    for _ in range(2):
        for text, ids in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_full_cache_starts_anew(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 8)
    texts = ["one two\n\nthree", "four  five, six.\n", "\n\n", "one seven  eight nine\n"]
    whole = Tokenizer.from_file(PATH)
    for text, ids in zip(texts, WordEncoder(PATH).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_pieces_and_places(spark):
    rng = random.Random(4)
    texts = [None, "", "word", "long " * 1000] + [" ".join(rng.choices(["alpha", "beta", "x"], k=rng.randint(0, 90))) for _ in range(300)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(2, "word", 1), (None, "word", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long")
    got = pack_documents(docs, PATH, capacity=64).collect()
    tokenizer, want = Tokenizer.from_file(PATH), []
    for doc_id, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(doc_id, n, at, len(ids[at : at + 64]), zlib.crc32(ids[at : at + 64].tobytes())) for n, at in enumerate(range(0, len(ids), 64))]
    assert sorted(map(str, (tuple(r)[:5] for r in got))) == sorted(map(str, want))
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 64
    assert len(sequences) <= 1.05 * sum(r.length for r in got) / 64 + 1
    assert pack_documents(docs.limit(0), PATH).collect() == []
