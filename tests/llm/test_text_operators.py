"""Decontamination, tokens, near copies and the classifiers on small rows made up for these tests."""

import os
import random
import struct

import numpy as np
import pytest

from paymart.llm import decontamination, language, near_duplicates, quality, sentencepieces, toxicity

DOCS = "doc_id bigint, text string, lang string, hits string, score string, label string, weight string"


def docs_of(spark, texts, langs=None):
    rows = [(i, text, langs[i] if langs else None, *["own"] * 4) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def sentence(rng, syllables, words):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words))


# ---- benchmark passages


def test_benchmark_windows_are_found_with_their_place(spark):
    item = "What is, the NAME of one river that flows past nine towns and two castles?"
    texts = [f"Été: {item.upper()} ok " + "pad " * 20, "only short item here", "what is the name", None, ""]
    bench = spark.createDataFrame([(1, item), (2, "Short Item"), (3, None), (4, "?!")], "item_id bigint, text string")
    docs = docs_of(spark, texts)
    rows = {row["doc_id"]: row for row in decontamination.contamination_report(docs, bench).collect()}
    assert (rows[0]["n_words"], rows[0]["n_hit"], rows[0]["items"], rows[0]["contaminated"]) == (37, 15, ["1"], True)
    start, end = rows[0]["spans"][0]
    assert texts[0][start:end] == item.upper().rstrip("?")
    assert (rows[1]["n_hit"], rows[1]["items"]) == (2, ["2"])
    assert [rows[i]["n_hit"] for i in (2, 3, 4)] == [0, 0, 0]
    kept = decontamination.without_contaminated(docs, bench)
    assert kept.columns == docs.columns and {row["doc_id"] for row in kept.collect()} == {2, 3, 4}
    assert decontamination.without_contaminated(docs, bench.limit(0)).count() == 5


def test_any_share_of_hits_can_be_the_limit(spark):
    hits = spark.createDataFrame([((3, 10),), ((2, 10),), ((7, 140),), ((0, 0),)], "hits struct<n_hit: bigint, n_words: bigint>")
    found = hits.select(*(decontamination.contaminated(hits["hits"], share).alias(str(share)) for share in (0.3, 0.05))).collect()
    assert [tuple(row) for row in found] == [(True, True), (False, True), (False, True), (False, False)]


@pytest.mark.parametrize("most_words", [30, 150])
def test_a_benchmark_in_parts_finds_the_same_passages(spark, most_words):
    rng = random.Random(3)
    made_up = [sentence(rng, "ab", rng.choice([2, 5, 9, 60])) for _ in range(12)]
    bench = spark.createDataFrame([*enumerate(made_up), (None, "a b a"), (99, ""), (98, None)], "item_id int, text string")
    texts = [sentence(rng, "abc", 80) + " " + " ".join(rng.sample(made_up, 2)) for _ in range(10)] + [None, "", "?"]
    docs = docs_of(spark, texts)
    whole, parts = (
        sorted(decontamination.with_hits(docs, bench, 5, size).collect(), key=lambda row: row["doc"]["doc_id"])
        for size in (decontamination.MOST_WORDS, most_words)
    )
    assert whole == parts and sum(row["hits"]["n_hit"] for row in whole) > 100


# ---- tokens


def test_pieces_agree_with_the_original_library_and_decode(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["Hello,  world.\nNext line", "", " ", "naïve ² x². don't 北京 ́", "a" * 5000, None, "Hello,  world.\nNext line"]
    rows = {row["doc_id"]: row for row in sentencepieces.tokenised(docs_of(spark, texts), path).collect()}
    original = sentencepiece.SentencePieceProcessor(model_file=path)
    for i, text in enumerate(texts):
        if text is None:
            assert rows[i]["ids"] is None and rows[i]["n_tokens"] is None
        else:
            assert rows[i]["ids"] == original.encode(text) and rows[i]["restored"]


def unigram_model(byte_fallback):
    """A small unigram model made up for the test, in the format of the model files."""

    def field(number, value):
        if isinstance(value, float):
            return bytes([number << 3 | 5]) + struct.pack("<f", value)
        key = bytes([number << 3 & 127 | 128 | (0 if isinstance(value, int) else 2), number >> 4])
        return key + (bytes([value]) if isinstance(value, int) else bytes([len(value)]) + value)

    rng = random.Random(8)
    letters = "▁abcdefghijklmnopqrstuvwxyz.,"
    texts = {*letters, *("".join(rng.choices(letters[1:27], k=rng.randint(2, 4))) for _ in range(3000))}
    texts |= {f"▁{text}" for text in sorted(texts)[::3] if "▁" not in text}
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)]
    pieces += [(f"<0x{byte:02X}>", 0.0, 6) for byte in range(256)] if byte_fallback else []
    pieces += [(text, -rng.uniform(3, 12), 1) for text in sorted(texts)]
    body = b"".join(field(1, field(1, text.encode()) + field(2, score) + field(3, kind)) for text, score, kind in pieces)
    return body + field(2, field(3, 1) + field(35, int(byte_fallback))) + field(3, field(4, 0))


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_models_agree_with_the_original_library(byte_fallback):
    import sentencepiece

    model = unigram_model(byte_fallback)
    original, pieces = sentencepiece.SentencePieceProcessor(model_proto=model), sentencepieces.checked_pieces(model)
    rng = random.Random(9)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz.,    éß北京X", k=rng.randint(0, 300))) for _ in range(200)]
    texts += ["<s>", "a<unk>b", "x <0x41><0x42>"]
    for text, ids in zip(texts, pieces.encode(texts), strict=True):
        assert ids.tolist() == original.encode(text) and pieces.decode(ids) == original.decode(ids.tolist())


# ---- near copies


def test_sketches_estimate_how_similar_sets_are():
    rng = np.random.default_rng(4)
    common = np.unique(rng.integers(0, 2**62, 500))
    sets = [np.sort(rng.choice(common, size, False)) for size in (1, 20, 47, 48, 49, 300, 400, 450, 500)]
    guess = near_duplicates.estimated_similarity(sets, sets)
    true = np.array([[len(np.intersect1d(a, b)) / len(np.union1d(a, b)) for b in sets] for a in sets])
    assert np.allclose(guess[:4, :4], true[:4, :4]) and np.abs(guess - true).max() < 0.25
    assert (near_duplicates.linked(sets, sets) == (true >= 0.8)).all()


def similar(a, b):
    return bool(a and b) and 5 * len(a & b) >= 4 * len(a | b)


def expected_components(texts, words):
    sets = []
    for text in texts:
        found = (text or "").lower().split()
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if similar(sets[a], sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("block", [1500, 7])
def test_near_copies_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block)
    monkeypatch.setattr(near_duplicates, "LEADERS", 2)
    rng = random.Random(5)
    base = sentence(rng, ["ka", "lo", "mi", "tu"], 90).split()
    texts = [None, "", "  \n", "one two", "One  TWO", "one two three"]
    for _ in range(40):
        copy = list(base)
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(base[:50]) + " " + sentence(rng, ["re", "so"], 60) for _ in range(5)] + [texts[10], texts[11]]
    docs = docs_of(spark, texts)
    found = {row["doc_id"]: row["component_id"] for row in near_duplicates.near_duplicates(docs, words=4).collect()}
    assert [found[i] for i in range(len(texts))] == expected_components(texts, 4)


def test_one_of_each_group_stays_with_its_columns(spark):
    docs = docs_of(spark, ["a b c d e f", "A b c d e f", None, None]).unionByName(docs_of(spark, ["a b c d e f"]))
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(row["doc_id"] for row in kept.collect()) == [0, 2, 3]
    assert near_duplicates.without_near_duplicates(docs.limit(0)).count() == 0


def test_sets_without_a_partner_are_not_compared_in_full(monkeypatch):
    compared, overlaps = [], near_duplicates.overlaps

    def noted(left, right):
        compared.append(len(left))
        return overlaps(left, right)

    monkeypatch.setattr(near_duplicates, "overlaps", noted)
    sets = [np.arange(1000 * i, 1000 * i + 200) for i in range(5)]
    sets.append(sets[0][:190])
    found = near_duplicates.linked(sets, sets)
    assert np.argwhere(found & ~np.eye(6, dtype=bool)).tolist() == [[0, 5], [5, 0]] and found.diagonal().all()
    assert compared == [6, 2]


# ---- classifiers


def held_out_accuracy(rows, wanted):
    rows = [row for row in rows if row["held_out"]]
    return sum(row["predicted"] == wanted[row["doc_id"]] for row in rows) / len(rows)


def test_toxic_words_are_learned_and_clean_documents_stay(spark):
    rng = random.Random(1)
    toxic = [i % 4 == 0 for i in range(300)]
    texts = [sentence(rng, ["ba", "do", "ne", "ri"], 40) + (" you blarg blargish! blarg" if bad else "") for bad in toxic]
    docs = docs_of(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic)], "doc_id bigint, toxic int")
    model = toxicity.fit(docs, labels)
    scores = model.scored(docs).select("row.doc_id", toxicity.held_out("row.doc_id").alias("held_out"), "score").collect()
    assert len(scores) == 302 and all(0 <= row["score"] <= 1 for row in scores)
    rows = [{"doc_id": r["doc_id"], "held_out": r["held_out"], "predicted": r["score"] >= 0.7} for r in scores]
    assert held_out_accuracy([r for r in rows if r["doc_id"] < 300], toxic) > 0.95
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == 302


def test_texts_of_the_toxicity_sample_are_signed_once(spark, monkeypatch):
    plans, stored = {}, toxicity.stored

    def noted(df, job):
        plans[job] = df._jdf.queryExecution().optimizedPlan().toString()
        return stored(df, job)

    monkeypatch.setattr(toxicity, "stored", noted)
    docs = docs_of(spark, ["ba do ne", "ri sul", "", " "])
    labels = spark.createDataFrame([(i, 1) for i in range(4)], "doc_id bigint, toxic int")
    assert toxicity.fit(docs, labels).base == 1.0
    assert plans["toxicity-sample"].count("ArrowEvalPython") == 1


def test_quality_is_learned_from_bytes(spark):
    rng = random.Random(2)
    good = [i % 3 > 0 for i in range(240)]
    texts = [sentence(rng, ["ba", "do", "ne", "ri", "sul"], 60) for _ in good]
    texts = [text if ok else text.upper().replace(" ", "!! ") for text, ok in zip(texts, good, strict=True)]
    docs = docs_of(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(ok)) for i, ok in enumerate(good)], "doc_id bigint, quality int")
    network = quality.fit(docs, labels)
    scored = docs.select("doc_id", quality.held_out().alias("held_out"), quality.score(docs["text"], network).alias("score"))
    rows = [{**row.asDict(), "predicted": row["score"] >= 0.7} for row in scored.collect()]
    assert held_out_accuracy([row for row in rows if row["doc_id"] < 240], good) > 0.95
    assert quality.fit(docs, labels.where("quality = 1")) == 1.0


def test_chunks_cover_every_byte():
    for size in (0, 1, quality.CHUNK, quality.CHUNK + 1, 5000):
        rows = quality.chunks("x" * size)
        step = quality.CHUNK - quality.OVERLAP
        covered = {i * step + j for i, row in enumerate(rows) for j in range(len(row)) if row[j]}
        assert covered == set(range(size))


def test_languages_are_told_apart(spark):
    rng = random.Random(3)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ver"], "cc": ["ção", "nh", "eu"]}
    langs = [("aa", "bb", "cc")[i % 3] for i in range(120)]
    docs = docs_of(spark, [*(sentence(rng, syllables[name], 20) for name in langs), None, "123 ! ½ ²"], [*langs, None, "aa"])
    found = docs.select("doc_id", language.held_out().alias("held_out"), language.predicted(docs["text"], language.fit(docs)).alias("p"))
    rows = [{"doc_id": r["doc_id"], "held_out": r["held_out"], "predicted": r["p"]["lang"]} for r in found.collect()]
    assert held_out_accuracy([row for row in rows if row["doc_id"] < 120], langs) > 0.95
    assert {row["predicted"] for row in rows if row["doc_id"] >= 120} == {"und"}
    assert language.fit(docs.limit(0)) is None


def test_a_language_with_few_labelled_documents_keeps_its_own_grams(spark, monkeypatch):
    monkeypatch.setattr(language, "MOST_GRAMS", 1000)
    rng = random.Random(4)
    letters = {"aa": "abcdefgh", "bb": "abcdefgh", "cc": "abcdefgh", "rare": "qrstuvwx"}
    syllables = {name: ["".join(rng.choices(own, k=3)) for _ in range(60)] for name, own in letters.items()}
    langs = ["aa", "bb", "cc"] * 60 + ["rare"] * 15
    docs = docs_of(spark, [sentence(rng, syllables[name], 60) for name in langs], langs)
    new = docs_of(spark, [sentence(rng, syllables[name], 30) for name in ["rare", "aa"] * 20])
    found = new.select("doc_id", language.predicted(new["text"], language.fit(docs))["lang"].alias("lang")).collect()
    right = sum(row["lang"] == ("rare", "aa")[row["doc_id"] % 2] for row in found)
    assert right >= 38


def test_all_documents_stay_if_quality_cannot_be_learned(spark):
    docs = docs_of(spark, ["one text", "another text", None])
    labels = spark.createDataFrame([(i, 0) for i in range(3)], "doc_id bigint, quality int")
    assert quality.only_good(docs, labels.limit(0)).count() == 3
    assert quality.only_good(docs, labels).count() == 3


def test_languages_are_learned_behind_a_long_shared_opening(spark):
    rng = random.Random(5)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ver"]}
    opening = sentence(rng, ["pre", "fo", "xi"], 1200)
    langs = ["aa", "bb"] * 30
    docs = docs_of(spark, [f"{opening} {sentence(rng, syllables[name], 200)}" for name in langs], langs)
    new = docs_of(spark, [sentence(rng, syllables[name], 20) for name in langs])
    found = new.select("doc_id", language.predicted(new["text"], language.fit(docs))["lang"].alias("lang")).collect()
    assert len(opening) > 4000 and all(row["lang"] == langs[row["doc_id"]] for row in found)


def test_near_copies_that_share_an_id_or_have_none_leave_one(spark):
    texts = ["a b c d e f", "A b c d e f", "a  b c d e f", "g h i j k l", "G h i j k l", "m n o p q r"]
    docs = spark.createDataFrame(list(zip([7, 7, None, None, None, 7], texts, strict=True)), "doc_id bigint, text string")
    kept = near_duplicates.without_near_duplicates(docs).collect()
    assert sorted((row["doc_id"] or 0, row["text"].lower()) for row in kept) == [(0, texts[3]), (7, texts[0]), (7, texts[5])]


def test_passages_of_benchmark_items_without_an_id_are_found(spark):
    docs = docs_of(spark, ["some short item here", "nothing"])
    bench = spark.createDataFrame([(None, "short item"), (2, "item here")], "item_id bigint, text string")
    rows = {row["doc_id"]: row for row in decontamination.contamination_report(docs, bench).collect()}
    assert (rows[0]["n_hit"], rows[0]["items"], rows[0]["contaminated"]) == (3, ["2"], True)
    assert [row["doc_id"] for row in decontamination.without_contaminated(docs, bench).collect()] == [1]
