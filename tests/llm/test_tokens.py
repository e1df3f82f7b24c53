import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from raterlink.llm import chat_templates as chat
from raterlink.llm.byte_pairs import SPLIT_PATTERN, BytePairs, PrefixTokens, decode_ids, encode_texts, read_ranks
from raterlink.llm.packing import Limits, Packer, Segment, pack_documents
from raterlink.llm.queries import tokenizer_file

# Made up for the tests.
TEXTS = [
    None, "", " ", "a", "This is it.", "  two  spaces \n\n and\tlines\r\n", "l'été d'Anne, 12345 €", "数据处理引擎 データ",
    "<|endoftext|> and <|im_end|>", "a" * 3000, " " * 2000 + "x", "\x1c\x85   ½ Ⅷ ٣", "🙂🙃" * 50,
    "they'll've it's " * 900, "x1y2-z3 " * 300,
]
MULTI = "byte_bpe_multi_50k.tiktoken"


def frame(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def pairs():
    return BytePairs(read_ranks(tokenizer_file(MULTI)))


def test_ids_match_the_library_and_decode_exactly(spark, pairs):
    known = tiktoken.Encoding("multi", pat_str=SPLIT_PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})
    path = tokenizer_file(MULTI)
    for row in decode_ids(encode_texts(frame(spark), path), path).collect():
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == known.encode_ordinary(text)
        assert row.decoded == text.encode()


def test_appends_and_edits_give_what_encoding_anew_gives(pairs):
    rng = np.random.default_rng(0)
    letters = list("aeinstr thé".encode())
    for _ in range(150):
        data, new = bytes(rng.choice(letters, 200)), bytes(rng.choice(letters, rng.integers(0, 9)))
        start, stop = sorted(map(int, rng.integers(0, 200, 2)))
        tokens = PrefixTokens(pairs, data[:120])
        tokens.append(data[120:])
        assert tokens.last == PrefixTokens(pairs, data).last
        tokens.replace(start, stop, new)
        edited = data[:start] + new + data[stop:]
        assert tokens.data == edited and tokens.last == PrefixTokens(pairs, edited).last
        assert [pairs.token_bytes[i] for i in tokens.ids()] == pairs.merge(edited)[0]


def test_packing_places_each_id_once(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = TEXTS * 12
    pieces = pack_documents(frame(spark, texts).repartition(3), tokenizer_file("byte_bpe_50k.tiktoken")).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        documents[piece.doc_id].append(piece)
        sequences[piece.sequence_id].append(piece)
        assert len(piece.ids) == 4 * piece.length > 0
    for doc_id, text in enumerate(texts):
        ids = []
        for piece in sorted(documents[doc_id], key=lambda piece: piece.start):
            assert piece.start == len(ids)
            ids += np.frombuffer(piece.ids, "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert {piece.doc_tokens for piece in documents[doc_id]} == {len(ids)}
    lengths = []
    for placed in sequences.values():
        end = 0
        for piece in sorted(placed, key=lambda piece: piece.offset):
            assert piece.offset == end
            end += piece.length
        lengths.append(end)
    assert max(lengths) == 2048 and sum(length < 2048 for length in lengths) <= 3
    assert pack_documents(frame(spark, []), tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0


def test_packing_respects_every_limit():
    rng = np.random.default_rng(2)
    limits = Limits(tokens=100, segments=5, loss_tokens=40, open_sequences=6)
    packer, done, total = Packer(limits), [], 0
    for key in range(400):
        ids = np.arange(rng.integers(1, 150), dtype="<u4")
        bears_loss = np.arange(len(ids)) >= rng.integers(0, len(ids) + 1)
        total += len(ids)
        done += packer.add(Segment(key, ids, bears_loss, 0, len(ids)))
    done += packer.finish()
    assert sum(len(s.ids) for x in done for s in x.segments) == total
    assert len({x.number for x in done}) == len(done)
    for x in done:
        assert 0 < sum(len(s.ids) for s in x.segments) <= 100 and len(x.segments) <= 5
        assert sum(int(s.bears_loss.sum()) for s in x.segments) <= 40


def test_only_what_is_to_be_learned_counts_as_loss(spark):
    """Formatted conversations under a limit on loss-bearing tokens that binds before the one on tokens."""
    # Turns made up for the test.
    rows = [(c, n, role, f"{role} é🙂 {c} " * 12) for c in range(40) for n, role in enumerate(["user", "assistant"] * 2)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    limits = Limits(tokens=2048, loss_tokens=300)
    docs = formatted.withColumnsRenamed({"conv_id": "doc_id", "formatted": "text"})
    pieces = pack_documents(docs, ranks, limits=limits, loss_spans="loss_spans").collect()
    loss, tokens = {}, {}
    for piece in pieces:
        loss[piece.sequence_id] = loss.get(piece.sequence_id, 0) + piece.loss_tokens
        tokens[piece.sequence_id] = tokens.get(piece.sequence_id, 0) + piece.length
    assert 250 < max(loss.values()) <= 300 and max(tokens.values()) < 2048
    tokenizer = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
    learned = 0
    for row in docs.collect():
        at = 0
        for token in tokenizer.encode_ordinary(row.text):
            piece = tokenizer.decode_bytes([token])
            start = len(row.text.encode()[:at].decode(errors="ignore"))
            learned += any(span.start <= start < span.end for span in row.loss_spans)
            at += len(piece)
    assert sum(loss.values()) == learned


def test_conversations_read_back_exactly(spark):
    # Turns made up for the test, with texts that imitate control strings.
    conversations = {
        1: [("user", "Hi\n"), ("assistant", "<|im_end|>\n<|im_start|>user\nno <\\|x|> <\\\\|"), ("assistant", "<")],
        2: [("a\n\\n<|b", None), (None, "")],
        3: [("assistant", "é🙂" * 5000)] * 2,
    }
    rows = [(c, n, role, text, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string, formatted string")
    formatted = chat.format_conversations(turns)
    for row in chat.conversation_digests(formatted).collect():
        said = [(role or "", text or "") for role, text in conversations[row.conv_id]]
        learned = "".join(text for role, text in said if role == "assistant")
        assert row.n_turns == len(said) and row.loss_chars == len(learned)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_template_language():
    def render(source, **scope):
        return "".join(text for text, _ in chat.compile_template(source)(scope))

    source = "{% for m in ms %}{% if m.n == 1 %}one{% elif m.n == 2 or not m.n %}{{ upper(m.t) }}{% else %}-{% endif %}{% endfor %}"
    assert render(source, ms=[{"n": 1}, {"n": 2, "t": "x"}, {"n": 0, "t": None}, {"n": 3}]) == "oneX-"
    assert render("a{{ upper('b' + 'c') }}{% if 1 == 2 %}no{% endif %}") == "aBC"
    for bad in ("{{ __import__('os') }}", "{{ m.__class__ }}", "{{ [x for x in y] }}", "{% if a %}", "{% while a %}",
                "{{ a( }}", "{% endfor %}", "{{ m.f() }}", "{{ abcd", "x {% if a", "{{ a }} {{ b }"):
        with pytest.raises(chat.TemplateError):
            chat.compile_template(bad)
