import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm.batches import iter_text_slices
from factorloom.llm.words import Words, letter_or_digit
from tests.llm import plain

TEXTS = st.lists(st.text("ab É😀\x00\xa0\t\n", max_size=40), min_size=1, max_size=5)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_words_and_hashes_match_regex_tokenizer(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    expected = [plain.words(text) for text in texts]
    actual = [words.word(i) for i in range(len(words))]
    assert actual == sum(expected, []) and words.counts.tolist() == list(
        map(len, expected)
    )
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(actual)) == len(set(zip(hashes, actual)))
    assert words.shapes().counts.tolist() == words.counts.tolist()


def test_shapes_collapse_letters_and_keep_digits_and_punctuation():
    shapes = Words.of(pa.array(["McFly-85, Élan ÜBER 漢字 (12)"])).shapes()
    assert [shapes.word(i) for i in range(len(shapes))] == [
        "AaAa-99,",
        "Aa",
        "A",
        "a",
        "(99)",
    ]


def test_letters_and_digits_are_split_at_typographic_punctuation():
    words = Words.of(pa.array(["“it’s”—né\xa01,2。漢"]), letter_or_digit)
    assert [words.word(i) for i in range(len(words))] == [
        "it",
        "s",
        "né",
        "1",
        "2",
        "漢",
    ]


def test_slices_are_bounded_without_splitting_texts():
    texts = ["x" * size for size in (0, 0, 0, 0, 0, 5000, 300, 300)]
    slices = [
        text_slice.to_pylist() for text_slice in iter_text_slices(pa.array(texts), 1200)
    ]
    assert sum(slices, []) == texts and list(map(len, slices)) == [4, 1, 1, 2]
