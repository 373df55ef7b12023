import os

import pytest
import sentencepiece

from tests.llm.made_up import documents, frame
from walletflow.llm.token_counts import token_counts

ODD = ["<s> a </s><unk>", "  two  spaces ", "\n\n a\n b", "\t\ttabs\r\n;\r\n", "▁x▁ ▁", "a　b \U0001f600\U0001f600", "\x00 é",
       "no" * 5000, " ", "\n", "漢字" * 400, "<0x0A>", "x \n y\n"]


@pytest.mark.parametrize("most_frequent", [0, 50, 200_000])
def test_counts_equal_encoding_whole_texts(spark, most_frequent):
    rows = documents(6) + [(2_000_000 + i, t) for i, t in enumerate(ODD)]
    rows += rows[:5]  # repeated rows count each
    encoder = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = []
    for i, text in rows:
        n = len(encoder.encode(text or ""))
        expected.append((i, len((text or "").encode()), n, n > 100))
    found = token_counts(frame(spark, rows), limit=100, most_frequent=most_frequent).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_empty_table(spark):
    assert token_counts(frame(spark, documents()).limit(0)).count() == 0
