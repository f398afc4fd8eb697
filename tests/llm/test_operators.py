"""Corpus operators against brute-force versions, on small invented rows that include nulls, empty texts and copies."""

import os

import pyarrow as pa
import pytest

from tillcraft.llm import (boilerplate, byte_bpe, decontaminate, exact_dedup, language, near_dedup, repeats,
                           token_counts, token_files, toxicity)

LONG = " ".join(f"word{i % 97} and{i % 13}" for i in range(9000))  # more characters than one chunk
PASSAGE = "a passage of well over fifty bytes that several of these texts have in common, word for word"
TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog near the old river bank today"),
    (2, "The quick brown fox jumps over the lazy dog near the old river bank today"),
    (3, "the quick brown fox jumps over the lazy dog near the old river bank Today indeed"),
    (4, ""), (5, None), (6, "   \n\t "), (7, "one"), (8, "One"), (9, LONG), (10, f"before {PASSAGE} behind"),
    (11, f"{PASSAGE} é日本 <|endoftext|> it's 12   34\r\n"), (12, f"x{PASSAGE}"), (12, f"x{PASSAGE}"), (None, "one"),
]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns whose names the operators use inside must not get in their way.
    rows = [(i, t, "en", f"site{(i or 0) % 3}", 7) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def rows(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=str)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_copies(docs, empty):
    ids = {}
    for i, text in TEXTS:
        ids.setdefault(text or "", []).append(i)
    want = []
    for i, text in TEXTS:
        keep = max(x for x in ids[text or ""] if x is not None)
        want.append((i, keep, len(ids[text or ""]), i == keep))
    assert rows(exact_dedup.mark_exact_copies(docs), "doc_id", "keep_id", "group_size", "kept") == sorted(want, key=str)
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, 5, 6, 7, 8, 9, 10, 11, 12}
    assert exact_dedup.mark_exact_copies(empty).count() == 0


def test_trie_splits_edges():
    trie = exact_dedup.PatriciaTrie(largest=True)
    for owner, text in enumerate([b"abcde", b"abc", b"abxyz", b"", b"abcde", b"b"]):
        trie.insert(text, owner, 1)
    assert sorted(trie.items()) == [(b"", 3, 1), (b"abc", 1, 1), (b"abcde", 4, 2), (b"abxyz", 2, 1), (b"b", 5, 1)]


def test_near_duplicates(docs, empty):
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, words=2).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10, 11: 11, 12: 12, None: None} | {
        i: found[i] for i in (10, 11, 12)}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_a_large_group_is_dealt_over_tasks_without_losing_links(spark, monkeypatch):
    base = [f"w{i}" for i in range(60)]
    texts = [(k, " ".join([*base[:k % 50], f"changed{k}", *base[k % 50 + 1:]])) for k in range(80)]
    monkeypatch.setattr(near_dedup, "GROUP_SHINGLES", 1000)
    found = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), words=2)
    assert {r.component_id for r in found.collect()} == {0}


def test_families_dealt_over_tasks_keep_their_only_link(spark, monkeypatch):
    # Two families of near copies in each group, linked by one document of each alone.
    texts = []
    for group in range(16):
        window = lambda at: [f"g{group}w{i}" for i in range(at, at + 61)]
        family = [[f"first{k}", *window(0)[1:]] for k in range(20)] + [[*window(15)[:-1], f"last{k}"] for k in range(20)]
        texts += [(1000 * group + k, " ".join(words)) for k, words in enumerate([*family, window(5), window(10)])]
    monkeypatch.setattr(near_dedup, "GROUP_SHINGLES", 1300)
    found = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), words=2)
    assert {r.doc_id: r.component_id for r in found.collect()} == {k: k // 1000 * 1000 for k, _ in texts}


def test_repeated_passages(docs, empty):
    first = {}
    whole = [(i, (t or "").encode()) for i, t in TEXTS]
    for i, text in whole:
        for at in range(len(text) - 49 if i is not None else 0):
            first[text[at:at + 50]] = min(i, first.get(text[at:at + 50], i))
    want = []
    for i, text in whole:
        gone = bytearray(len(text))
        for at in range(len(text) - 49 if i is not None else 0):
            if first[text[at:at + 50]] < i:
                gone[at:at + 50] = b"x" * 50
        want.append((i, len(text), sum(map(bool, gone)), bytearray(b for b, g in zip(text, gone) if not g)))
    assert rows(repeats.remove_repeats(docs), "doc_id", "n_bytes", "n_removed", "kept") == sorted(want, key=str)
    assert repeats.remove_repeats(empty).count() == 0


def test_a_passage_of_many_documents_does_not_gather_in_one_task(spark):
    texts = [(i, f"{i * 7919 % 1000:03d} own words {i} {PASSAGE} {i} other words {i * 6101 % 1000:03d}") for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    cut = {r.doc_id: bytes(r.kept).decode() for r in repeats.remove_repeats(docs).collect()}
    assert cut[0] == texts[0][1] and not any(PASSAGE[1:-1] in cut[i] for i in range(1, 300))
    runs = repeats.repeated_runs(docs.selectExpr("doc_id id", "text", "hash(text) & 8388607 check"), 50)
    assert "hashpartitioning(code" not in runs._jdf.queryExecution().toString()


def test_benchmark_passages(spark, docs, empty):
    items = [(1, "QUICK brown fox jumps over the lazy dog near the old river"), (2, "one"), (3, None), (4, "..."), (5, "absent words")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_hit, r.item_ids) for r in decontaminate.find_benchmark_text(docs, bench).collect()}
    assert found[1] == found[3] == (12, ["1"]) and found[7] == found[None] == (1, ["2"]) and found[5] == found[9] == (0, [])
    cut = {r.doc_id: r.text for r in decontaminate.remove_benchmark_text(docs, bench).collect()}
    assert cut[1] == "The  bank today" and cut[7] == "" and cut[5] is None and cut[9] == LONG
    assert decontaminate.find_benchmark_text(empty, bench).count() == 0
    assert decontaminate.find_benchmark_text(docs, bench.limit(0)).filter("n_hit > 0").count() == 0


def test_byte_bpe_equals_the_rank_encoder_and_comes_back(docs, empty):
    import base64

    import tiktoken

    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, byte_bpe.read_ranks(path).splitlines())}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    encoder = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(docs, path)
    assert rows(encoded, "doc_id", "token_ids") == sorted(((i, encoder.encode_ordinary(t or "")) for i, t in TEXTS), key=str)
    assert rows(byte_bpe.decode_documents(encoded, path), "doc_id", "text") == sorted(((i, t or "") for i, t in TEXTS), key=str)
    assert byte_bpe.encode_documents(empty, path).count() == 0


def test_token_files_and_counts(docs, empty):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    files = token_files.write_token_files(docs, path, end_id=1, length=64)
    read = token_files.map_token_files(files, lambda ids, start: {"start": start, "ids": ids.tolist()},
                                       "doc_id bigint, start bigint, ids array<bigint>")
    want, start = [], 0
    for i, text in sorted((x for x in TEXTS if x[0] is not None), key=lambda x: x[0]):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((i, start, ids))
        start += len(ids)
    assert rows(read, "doc_id", "start", "ids") == sorted(want, key=str)
    path = tokenizer("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    want = [(i, len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for i, t in TEXTS]
    assert rows(token_counts.count_tokens(docs, path, chunk=5000), "doc_id", "n_bytes", "n_tokens") == sorted(want, key=str)
    assert token_counts.count_tokens(empty, path).count() == 0


def test_special_strings_are_matched_as_written(spark):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    # Made up for the test: special strings in upper and lower case, alone and inside words.
    texts = ["<|ENDOFTEXT|>", "A <|endoftext|> B", "x<|EndOfText|>Y Z", "<|StartOfText|>\tAnd <| More", "<", "|> Plain"]
    files = token_files.write_token_files(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, end_id=1)
    read = token_files.map_token_files(files, lambda ids, start: {"ids": ids.tolist()}, "doc_id bigint, ids array<bigint>")
    assert {r.doc_id: r.ids for r in read.collect()} == {
        i: [*plain.encode(t, add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}


def test_boilerplate_lines(spark):
    texts = [(i, f"own line {i}\nAll rights reserved\nlast", f"s{i % 6}") for i in range(12)] + [(20, None, "s1"), (21, "", None)]
    found = boilerplate.remove_boilerplate(spark.createDataFrame(texts, "doc_id long, text string, source string"), min_sites=6)
    got = {r.doc_id: (r.text, r.n_removed) for r in found.collect()}
    assert got == {**{i: (f"own line {i}", 2) for i in range(12)}, 20: (None, 0), 21: ("", 0)}


def test_boilerplate_in_odd_texts(spark):
    texts = [(i, f"own {i}\r\n\r\nAll rights reserved\r\n \t\r\nend {i}", f"s{i % 6}", "hash") for i in range(12)]
    texts.append((20, "\n".join(f"line {i}\nAll rights reserved\r" for i in range(60_000)), "s1", "hash"))
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string, cut string")
    found = {r.doc_id: r for r in boilerplate.remove_boilerplate(docs.withColumn("lines", docs.doc_id), min_sites=6).collect()}
    assert all(found[i].text == f"own {i}\r\n\r\n \t\r\nend {i}" for i in range(12))
    assert found[20].text == "\n".join(f"line {i}" for i in range(60_000))
    assert (found[20].n_lines, found[20].n_removed, found[20].cut, found[20].lines) == (120_000, 60_000, "hash", 20)


@pytest.mark.parametrize("sentence", ["Съешь ещё этих мягких булок, да выпей чаю. ", "天地玄黄,宇宙洪荒。日月盈昃、辰宿列张。", "ไทย ภาษา ก็ดี "])
def test_long_texts_of_any_script_are_counted_in_chunks(sentence):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    lengths = []

    def encode(text):
        lengths.append(len(text))
        return plain.encode(text, add_special_tokens=False).offsets

    text = sentence * 1500
    assert token_counts.chunked_count(text, encode, chunk=4000) == len(plain.encode(text, add_special_tokens=False).ids)
    assert max(lengths) < 6000


def test_benchmark_passages_are_cut_whatever_the_columns_are_called(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([("x", f"before {passage} behind", 3), ("y", None, 4)], "__hits string, text string, __words int")
    benchmark = spark.createDataFrame([("a", passage)], "item_id string, text string")
    assert rows(decontaminate.remove_benchmark_text(docs, benchmark), "*") == [("x", "before  behind", 3), ("y", None, 4)]


def test_learned_models_on_held_out_data(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = language.fit_language(docs.filter("doc_id % 4 != 0"))
    held = docs.filter("doc_id % 4 = 0").join(language.predict_language(docs, model), "doc_id")
    assert held.filter("lang = lang_pred").count() >= 0.97 * held.count()
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.filter("doc_id % 3 != 0")))
    held = scores.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    # About 300 toxic documents to learn from: rare expressions stay unknown, but clean documents are left alone.
    assert held.filter("score >= 0.7 and toxic = 0").count() <= 0.01 * held.filter("toxic = 0").count()
    assert held.filter("score >= 0.7 and toxic = 1").count() >= 0.5 * held.filter("toxic = 1").count()


def test_letters_are_packed_with_what_precedes_them():
    spelled = toxicity._Spellings(pa.array(["Ab, ab longerword", None, "", "zé", "longerword word"]))
    packed = lambda text: int.from_bytes(text.encode()[-8:], "big")
    words = ["ab", "longerword", "zé", "word"]
    letters = [(i, w.encode() + b" ", n) for i, w in enumerate(words) for n in range(1, len(w.encode()) + 1)]
    assert spelled.letters.tolist() == [int.from_bytes(w[max(0, n - 7):n + 1], "big") for _, w, n in letters]
    assert spelled.of_letter.tolist() == [i for i, *_ in letters]
    assert spelled.first.tolist() == [packed("a"), packed("ab a"), packed("ab l"), packed("z"), packed("l"), packed("ord w")]


def test_a_toxic_phrase_of_ordinary_words_is_found(spark):
    # Made up for the test: both classes have the same words, and only their order tells them apart.
    words = [f"w{i}" for i in range(40)]
    text = lambda i, phrase: " ".join([*(words[i * k % 40] for k in range(1, 9)), phrase, *(words[i * k % 37] for k in range(1, 9))])
    texts = [(i, text(i, "get lost" if i % 4 == 0 else "lost get")) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).filter("doc_id >= 300").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in found)


def test_rare_letter_sequences_count_when_the_model_is_too_large_for_a_task(spark, monkeypatch):
    # Made up for the test: the telling words are all rare.
    texts = [(i, f"common words and then {'vile' if i % 3 == 0 else 'nice'}{i % 50}x{i} here {i % 7}") for i in range(300)]
    docs = spark.createDataFrame([*texts, (300, None), (301, ""), (302, "vile7x7 unknownword")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(250)], "doc_id long, toxic int")

    def results():
        model = toxicity.fit_toxicity(docs, labels)
        scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
        return model.rare is None, scores, {r.doc_id for r in toxicity.drop_toxic(docs, model, 0.5).collect()}

    whole, scores, kept = results()
    monkeypatch.setattr(toxicity, "MODEL_ROWS", 200)
    split, joined_scores, joined_kept = results()
    assert whole and not split
    assert joined_scores == pytest.approx(scores, abs=1e-3) and joined_kept == kept and 0 < len(kept) < len(scores)


def test_a_vocabulary_remembers_a_bounded_number_of_pieces():
    bpe = byte_bpe.ByteBPE({bytes([b]): b for b in range(256)})
    for start in (0, 120_000):
        bpe.encode(pa.array([" ".join(f"w{i}" for i in range(start, start + 120_000))]))
    assert len(bpe.encode._known) <= 150_000


def test_a_language_of_many_copies_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_DOCS", 10)
    texts = [("the same text again", "en")] * 20_000 + [(f"the other text of number {i}", "en") for i in range(40)]
    texts += [(f"und der andere Satz {i}", "de") for i in range(40)] + [("12 34", "none")]
    model = language.fit_language(spark.createDataFrame(texts, "text string, lang string"))
    assert model.languages == ["de", "en"]


def test_languages_behind_a_shared_header(spark):
    # Made up for the test: every text begins with the same English words.
    header = "this file is part of the collection and may be copied by anyone who keeps this note in its place " * 5
    english = ["the old man walked to his home", "she said that they would come today", "there was nothing left of the house"]
    german = ["der alte Mann ging heute nach Hause", "sie sagte dass sie bald kommen", "von dem Haus war nichts mehr da"]
    texts = [(f"{header} {' '.join(said[(i + k) % 3] for k in range(12))} {i}", lang)
             for i in range(60) for said, lang in ((english, "en"), (german, "de"))]
    model = language.fit_language(spark.createDataFrame(texts, "text string, lang string"))
    found, _ = model.predict(pa.array(["the old man walked to his home today", "der Mann kommt bald nach Hause", "they said nothing"]))
    assert found.to_pylist() == ["en", "de", "en"]


def test_models_without_usable_labels(spark, docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none)).filter("score = 0.5").count() == len(TEXTS)
    found = language.predict_language(docs, language.fit_language(docs)).filter("doc_id in (4, 5, 6)").collect()
    assert {r.lang_pred for r in found} == {"und"}
