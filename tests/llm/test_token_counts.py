"""Test the token-counting automaton against naive greedy longest-match tokenization."""

from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.token_counts import PieceCounter, count_tokens
from rollbook.llm.vocabularies import read_ranked_tokens
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_edge_case_documents
from tests.support import collect_rows

PIECES = st.sets(st.text("abc", min_size=1, max_size=4).map(str.encode), max_size=25)


def greedy_count(
    word: bytes, initial_vocab: set[bytes], continuation_vocab: set[bytes]
) -> int:
    pieces = []
    while word:
        vocab = continuation_vocab if pieces else initial_vocab
        matches = [word[:end] for end in range(1, len(word) + 1) if word[:end] in vocab]
        if not matches:
            return 0
        pieces.append(matches[-1])
        word = word.removeprefix(matches[-1])
    return len(pieces)


@settings(max_examples=400)
@given(
    PIECES, PIECES, st.lists(st.text("abc", max_size=12).map(str.encode), max_size=20)
)
def test_counts_match_greedy_tokenization(initial_vocab, continuation_vocab, words):
    initial_vocab, continuation_vocab = initial_vocab | {
        b"a",
        b"b",
    }, continuation_vocab | {b"a", b"c"}
    counter = PieceCounter(initial_vocab, continuation_vocab)
    assert list(map(counter.count, words)) == [
        greedy_count(word, initial_vocab, continuation_vocab) for word in words
    ]


def test_piece_list_with_unknown_and_very_long_words(spark, tmp_path):
    (tmp_path / "pieces.txt").write_text("un\nunder\n##d\n##do\n##able\n")
    counter = PieceCounter.from_piece_list(str(tmp_path / "pieces.txt"))
    docs_df = make_documents(
        spark, [(1, " undoable under\tUndo "), (2, "un" + "do" * 200_000)]
    )
    assert collect_rows(count_tokens(docs_df, counter)) == [
        (1, 3, 5, 1),
        (2, 1, 200_001, 0),
    ]
    assert count_tokens(docs_df.limit(0), counter).isEmpty()


def test_edge_case_rows_with_published_vocabulary(spark):
    continuation_vocab = set(read_ranked_tokens())
    initial_vocab = {token[1:] for token in continuation_vocab if token[:1] == b" "} | {
        bytes([n]) for n in range(256)
    }
    words_per_doc = [(text or "").encode().split() for _, text in EDGE_CASE_ROWS]
    piece_counts = {
        word: greedy_count(word, initial_vocab, continuation_vocab)
        for word in set().union(*words_per_doc)
    }
    result_df = count_tokens(
        make_edge_case_documents(spark).coalesce(1), PieceCounter.from_rank_file()
    )
    assert collect_rows(result_df.select("n_words", "n_tokens", "n_unknown")) == [
        (len(words), sum(map(piece_counts.get, words)), 0) for words in words_per_doc
    ]
