"""Near duplicates, repeated passages, benchmark leaks and line templates against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from haulbox.llm.decontamination import align, benchmark_matches
from haulbox.llm.line_templates import drop_recurring_lines, recurring_lines
from haulbox.llm.near_duplicates import candidate_links, components, near_duplicate_groups
from haulbox.llm.repeats import drop_repeated_passages, passage_copies, repeated_passages

DOCS = "doc_id bigint, text string"


def some_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]


def brute_components(texts: dict, size: int, percent: int) -> dict:
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(max(len(w) - size + 1, min(1, len(w))))}
    root = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                shared, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
                if shared and 100 * shared >= percent * union and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    texts = {0: None, 1: "", 2: "one two", 3: "One  TWO", 4: "one two three"}
    for group in range(6):
        base = some_words(rng, rng.choice([8, 40, 300]))
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = "".join(rng.choices("xyz", k=5))
            texts[len(texts)] = " ".join(copy)
    # Repeated rows and rows without an id do no harm.
    rows = [*texts.items(), (7, texts[7]), (None, "lost")]
    got = near_duplicate_groups(spark.createDataFrame(rows, DOCS), shingle_words=3, min_similarity=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == brute_components(texts, 3, 85)
    assert len(got) == len(texts) and all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)
    assert near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_crowded_buckets_give_one_pair_for_each_member(spark):
    rows = [(bucket, doc_id, 200) for bucket in (1, 2, 3) for doc_id in range(200)]
    rows += [(4, doc_id, 3) for doc_id in (1000, 1001, 1002)]
    pairs = [tuple(r) for r in candidate_links(spark.createDataFrame(rows, "bucket long, doc_id long, n long")).collect()]
    small = [(1000, 1001), (1000, 1002), (1001, 1002)]
    assert sorted(pairs) == [(0, doc_id) for doc_id in range(1, 200)] + small


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, 101)]
    got = {r["doc_id"]: r["component_id"] for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 10 for i in range(10, 41)}, 100: 100, 101: 100}


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(4)
    shared = [some_words(rng, n) for n in (50, 49, 80, 200)]
    texts = {0: None, 1: "", 2: " ".join(some_words(rng, 30))}
    for i in range(40):
        parts = some_words(rng, rng.randint(0, 60))
        for passage in rng.sample(shared, rng.randint(0, 2)):
            parts += passage + some_words(rng, rng.randint(1, 40))
        texts[len(texts)] = " ".join(parts)
    own = {i: (t or "").split() for i, t in texts.items()}
    windows = {i: [tuple(w[k : k + 50]) for k in range(len(w) - 49)] for i, w in own.items()}
    often = Counter(x for w in windows.values() for x in w)
    wanted = {(i, k + j) for i, w in windows.items() for k, x in enumerate(w) if often[x] > 1 for j in range(50)}
    docs = spark.createDataFrame(list(texts.items()), DOCS).repartition(5)
    got = repeated_passages(docs).collect()
    assert {(r["doc_id"], p) for r in got for p in range(r["first_word"], r["last_word"] + 1)} == wanted
    assert repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def test_repeats_that_end_in_a_common_notice_are_found(spark):
    """Each pair of texts shares the words before a notice that all texts have."""
    rng = random.Random(9)
    notice, texts = some_words(rng, 40), []
    for _ in range(200):
        lead = some_words(rng, 15)
        texts += [" ".join(some_words(rng, 20) + lead + notice + some_words(rng, 20)) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    got = {(r["doc_id"], r["first_word"], r["last_word"]) for r in repeated_passages(docs).collect()}
    assert got == {(i, 20, 74) for i in range(400)}


def test_only_first_copies_of_passages_stay(spark):
    """Against plain Python, with overlapping passages, repeats inside a text, ids that are null and repeated rows."""
    rng = random.Random(11)
    base = some_words(rng, 300)
    texts = {0: None, 1: "", 2: " ".join(some_words(rng, 30)), 3: "again and " * 60}
    for _ in range(40):
        words = some_words(rng, rng.randint(0, 30))
        for _ in range(rng.randint(0, 3)):
            a = rng.randrange(250)
            words += base[a : a + rng.randint(30, 120)] + some_words(rng, rng.randint(0, 9))
        texts[len(texts)] = "  ".join(words) + "\n"
    seen, wanted, links = {}, {}, set()
    for i, text in texts.items():
        words, gone = (text or "").split(), set()
        for k in range(len(words) - 49):
            first = seen.setdefault(tuple(words[k : k + 50]), (i, k))
            if first != (i, k):
                gone |= set(range(k, k + 50))
                links.add((i, k, *first))
        wanted[i] = [w for k, w in enumerate(words) if k not in gone]
    rows = [*texts.items(), (5, texts[5]), (None, texts[6])]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    got = [r for r in drop_repeated_passages(docs).collect()]
    assert len(got) == len(rows)
    assert [r["text"] for r in got if r["doc_id"] is None] == [texts[6]]
    for r in got:
        if r["doc_id"] is not None:
            assert (r["text"] or "").split() == wanted[r["doc_id"]]
            assert (r["text"] is None) == (texts[r["doc_id"]] is None)
    copies = passage_copies(docs).collect()
    found = {
        (r["doc_id"], k, r["original_doc_id"], r["original_word"] + k - r["first_word"])
        for r in copies if not r["kept"] for k in range(r["first_word"], r["last_word"] - 48)
    }
    assert found == links
    assert drop_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def test_a_single_clean_text_has_no_repeats(spark):
    text = " ".join(f"word{i}" for i in range(100))
    assert repeated_passages(spark.createDataFrame([(1, text)], DOCS)).count() == 0


def test_alignment_forgives_edits():
    import numpy as np

    item = np.arange(20)
    edited = np.concatenate([[90, 91], item[:5], [77], item[6:12], item[13:], [92]])
    # 18 of 20 words are equal, one is replaced and one missing.
    assert align(edited, item) == (16, 21)


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(6)
    items = [some_words(rng, 30), some_words(rng, 12), ["one", "two"]]
    edited = list(items[0])
    edited[7], edited[20] = "zz", "zz"
    around = lambda middle: " ".join(some_words(rng, 40) + middle + some_words(rng, 40))
    texts = {
        1: around(items[0]),
        2: around([w.upper() + "!!" for w in edited]),
        3: around(items[0][:10]),
        4: around([]),
        5: None,
        6: "",
        7: " ".join(items[1]),
    }
    docs = spark.createDataFrame(list(texts.items()), DOCS)
    benchmark = spark.createDataFrame([*[(i, " ".join(x)) for i, x in enumerate(items)], (8, None), (9, "")], "item_id bigint, text string")
    for block in (1, 100):
        got = {(r["doc_id"], r["item_id"]): r for r in benchmark_matches(docs, benchmark, items_per_block=block).collect()}
        assert set(got) == {(1, 0), (2, 0), (7, 1)}
    assert got[1, 0]["score"] == 1 and 0.8 < got[2, 0]["score"] < 0.95
    assert (got[1, 0]["first_word"], got[1, 0]["last_word"]) == (40, 69)
    assert benchmark_matches(docs, benchmark.where("false")).count() == 0


def edited_copy(rng: random.Random, words: list[str], share: float) -> list[str]:
    """The words with some left out, replaced or followed by another."""
    out = []
    for word in words:
        other = f"x{''.join(rng.choices('abcdefgh', k=6))}"
        out += rng.choice([[], [other], [word, other]]) if rng.random() < share else [word]
    return out


def test_edited_short_items_are_found_as_by_full_alignment(spark):
    rng = random.Random(21)
    word = lambda: "".join(rng.choices("abcdefghijkl", k=5))
    items = [[word() for _ in range(rng.choice([12, 20, 40]))] for _ in range(300)]
    copies = [edited_copy(rng, item, rng.choice([0.15, 0.2])) for item in items]
    docs = [(i, " ".join([word() for _ in range(50)] + copy + [word() for _ in range(50)])) for i, copy in enumerate(copies)]
    number = {w: k for k, w in enumerate({w for x in (*items, *copies) for w in x})}
    numbers = lambda words: np.array([number[w] for w in words], dtype=np.int64)
    wanted = {i for i, (item, copy) in enumerate(zip(items, copies)) if align(numbers(copy), numbers(item))[0] >= 0.5 * len(item)}
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id bigint, text string")
    got = benchmark_matches(spark.createDataFrame(docs, "doc_id bigint, text string"), benchmark).collect()
    found = {r["doc_id"] for r in got if r["doc_id"] == r["item_id"]}
    assert len(wanted) > 250 and len(wanted & found) >= 0.99 * len(wanted)


def test_signs_beyond_ascii_hide_no_copy(spark):
    items = ["the quick brown fox jumps over the lazy dog again today", "敏捷的棕色狐狸跳过了懒狗，今天又来一次"]
    docs = ["so “the—quick—brown—fox—jumps…over’the”lazy—dog—again—today”", "他说：「敏捷的棕色狐狸跳过了懒狗。今天又来一次」！", "—…“”"]
    table = lambda texts, key: spark.createDataFrame(list(enumerate(texts)), f"{key} bigint, text string")
    got = benchmark_matches(table(docs, "doc_id"), table(items, "item_id")).collect()
    assert sorted((r["doc_id"], r["item_id"], r["score"]) for r in got) == [(0, 0, 1.0), (1, 1, 1.0)]


def test_recurring_lines_are_dropped(spark):
    rng = random.Random(8)
    rows = []
    for i in range(12):
        own = " ".join(some_words(rng, 9))
        rows.append((i, f"{own}\nPage {i} of the daily report by {own[:4]}\n\nAll rights reserved."))
    rows += [(20, None), (21, ""), (22, "Page 5 of another thing entirely here now")]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r["doc_id"]: r for r in drop_recurring_lines(docs).collect()}
    for i, text in rows[:12]:
        assert got[i]["text"] == text.split("\n")[0] + "\n" and got[i]["dropped_lines"] == 2
    assert (got[20]["text"], got[21]["text"], got[22]["dropped_lines"]) == (None, "", 0)
    templates = {r["template"] for r in recurring_lines(docs).collect()}
    assert templates == {"Page <*> of the daily report by <*>", "All rights reserved."}
    assert drop_recurring_lines(docs.where("false")).count() == 0


def test_lines_that_only_one_document_numbers_stay(spark):
    listed = "\n".join(f"Item {i} costs {i + 9}" for i in range(20))
    sold = [(i, f"Lot {i} sold for {i + 9}\nLot {i} sold for {i + 99}") for i in range(1, 11)]
    docs = spark.createDataFrame([(0, listed), *sold], DOCS)
    got = {r["doc_id"]: r for r in drop_recurring_lines(docs).collect()}
    assert got[0]["text"] == listed
    assert all(got[i]["dropped_lines"] == 2 for i, _ in sold)
    assert {(r["template"], r["docs"]) for r in recurring_lines(docs).collect()} == {("Lot <*> sold for <*>", 10)}


def test_short_sentences_with_a_common_opening_stay(spark):
    ends = "cold night,good idea,long way,fine day,dark room,new car,hard blow,red coat,bad joke,sad song,big lie,thin wall"
    texts = [f"It was a {end}" for end in ends.split(",")]
    got = drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    assert {r["doc_id"]: r["text"] for r in got} == dict(enumerate(texts))


def test_links_between_outer_members_of_a_crowded_bucket_are_found(spark):
    """Many edits of one text, made up for the test: most are too far from each other and from any centre."""
    rng = random.Random(5)
    base = [f"word{i}" for i in range(400)]

    def edited(words, n):
        words = list(words)
        for i in rng.sample(range(len(words)), n):
            words[i] = f"other{rng.randrange(10**6)}"
        return words

    outer = [edited(base, 20) for _ in range(150)]
    texts = [" ".join(words) for pair in ((w, edited(w, 6)) for w in outer) for words in pair]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(docs, 3, 85).collect()}
    assert all(groups[i] == groups[i + 1] for i in range(0, len(texts), 2))
    assert len(set(groups.values())) > 100


def test_barely_similar_pairs_in_a_large_cloud_are_found(spark):
    """Thousands of edits of one text, made up for the test: each is just similar enough to one other."""
    rng = random.Random(3)
    places, texts = range(1, 900, 3), []
    for _ in range(1000):
        edited = rng.sample(places, 28)
        common = {i: f"x{rng.randrange(10**9)}" for i in edited[:4]}
        for own in (edited[4:16], edited[16:]):
            changes = common | {i: f"x{rng.randrange(10**9)}" for i in own}
            texts.append(" ".join(changes.get(i, f"w{i}") for i in range(900)))
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs, 3, 85).collect()}
    assert [i for i in range(0, len(texts), 2) if groups[i] != groups[i + 1]] == []
    assert len(set(groups.values())) > 900
