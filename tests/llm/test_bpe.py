import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sectionminer.llm import queries
from sectionminer.llm.bpe import build_lexicon, decode, encode
from sectionminer.llm.bpe_vocabulary import BpeVocabulary
from sectionminer.llm.transducer import Transducer, compile_transducer
from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm.corpus import read_sample_texts, create_texts_df


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def vocabulary() -> BpeVocabulary:
    return queries.load_tokenizer()


def make_edge_case_texts() -> list[str]:
    rng = random.Random(0)
    fragments = [*" \n\t\r\x00\x1c\x85\u00a0\u2003\u3000'''stdmlrveS1²٣!.é中😀\u0301"]
    fragments += ["  ", "the", "'ll", "aaa", "<|endoftext|>", "<|"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(6000)]
    code_points = [
        cp for cp in rng.sample(range(0x32000), 20_000) if not 0xD800 <= cp < 0xE000
    ]
    texts += [
        "".join(map(chr, code_points[start : start + 20]))
        for start in range(0, len(code_points), 20)
    ]
    return [
        *texts,
        "<|endof",
        "text|>",
        "a" * 5001,
        " " * 999,
        "=" * 777,
        "".join(rng.choices("etaoinsh", k=4000)),
    ]


@pytest.mark.parametrize("n_words", [0, 300, 100_000])
def test_encode_matches_reference_tokenizer_for_any_lexicon_size(
    spark, library, vocabulary, n_words
):
    texts = make_edge_case_texts()
    docs_df = create_texts_df(spark, texts).coalesce(2)
    decoded_df = decode(
        encode(docs_df, vocabulary, build_lexicon(docs_df, vocabulary, n_words)),
        vocabulary,
    )
    expected = [
        tuple(encoding.ids)
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert sorted(collect_rows(decoded_df)) == list(
        zip(range(len(texts)), texts, expected, texts, strict=True)
    )


def test_sample_documents_round_trip(spark, medium_data, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    texts = read_sample_texts(medium_data)
    ids = {
        doc_id: library.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            len(ids[doc_id]),
            sha256_hex(",".join(map(str, ids[doc_id]))),
            sha256_hex(texts[doc_id]),
        )
        for doc_id in texts
    ]
    assert_same_rows(queries.token_round_trip(spark, medium_data), expected)


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(
    spark, library, vocabulary
):
    rng = random.Random(1)
    id_pool = [
        *range(256),
        *rng.sample(range(50_256), 256),
        *[50_256, 50_257, 60_000] * 10,
    ]
    id_lists = [rng.choices(id_pool, k=n % 9) for n in range(2000)]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    encoded_df = create_df(
        spark, enumerate([*id_lists, None, [None, 64, -1]]), "n int, ids array<int>"
    ).coalesce(1)
    assert [
        text for _, _, text in collect_rows(decode(encoded_df, vocabulary).orderBy("n"))
    ] == [*expected, "", "a"]


def test_transducer_shares_suffixes_and_rejects_unknown_words(tmp_path):
    stems = {b"walk": 1, b"talk": 2}
    suffixes = {b"": [], b"ed": [7], b"ing": [8, 9]}
    entries = {
        stem + suffix: [stem_id, *suffix_ids]
        for stem, stem_id in stems.items()
        for suffix, suffix_ids in suffixes.items()
    }
    (tmp_path / "lexicon").write_bytes(compile_transducer(entries))
    transducer = Transducer(str(tmp_path / "lexicon"))
    # The start state, four states along "?alk", one each after "e", "i" and "in", one after a suffix, and the end state.
    assert transducer.n_states == 10

    words = [*entries, b"wal", b"walks", b"walkeded", b"", b"balk"]
    is_known, word_indices, ids = transducer.translate(pa.array(words))
    assert {
        words[i]: ids[word_indices == i].tolist() for i in np.flatnonzero(is_known)
    } == entries


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BpeVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
