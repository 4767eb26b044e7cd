"""Large groups of near copies beside texts that are just too different, all made up for these tests."""

import random

from hitparade.llm import near_duplicates as near


def _edited(words: list[str], edits: int, rng: random.Random) -> list[str]:
    out = list(words)
    for at in rng.sample(range(1, len(words) - 1, 2), edits):
        out[at] = f"w{rng.randrange(10**6)}"
    return out


def _texts() -> list[tuple[int, str]]:
    """Near copies of one text, texts just below the similarity to them, and changed copies of some of those."""
    rng = random.Random(3)
    base = [f"b{i}" for i in range(150)]
    copies = [_edited(base, rng.choice([1, 2, 3]), rng) for _ in range(300)]
    apart = [_edited(base, rng.choice([8, 8, 9]), rng) for _ in range(60)]
    linked = [_edited(rng.choice(apart), 2, rng) for _ in range(20)]
    rows = [" ".join(words) for words in copies + apart + linked]
    rng.shuffle(rows)
    return list(enumerate(rows))


def _components(texts):
    sets = [set(zip(words, words[1:])) for words in (text.split() for _, text in texts)]
    place = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if place[i] != place[j] and 100 * common >= 80 * (len(a) + len(sets[j]) - common):
                low, high = sorted((place[i], place[j]))
                place = [low if p == high else p for p in place]
    return dict(enumerate(place))


def test_crowd_lists_few_pairs_and_loses_no_link(spark, monkeypatch):
    texts = _texts()
    expected = _components(texts)
    listed, confirm = [], near.confirm
    monkeypatch.setattr(near, "confirm", lambda pairs, *rest: listed.append(pairs.count()) or confirm(pairs, *rest))
    found = near.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), 2, 80).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert len(set(expected.values())) > 10
    assert sum(listed) < 5 * len(texts)
