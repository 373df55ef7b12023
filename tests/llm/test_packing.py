import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tests.llm.made_up import documents, frame
from walletflow.llm import tokens
from walletflow.llm.packing import best_fit_packing
from walletflow.llm.token_output import best_fit_decreasing, packed_sequences


def all_ids(rows):
    """The ids by the other library that reads the same vocabulary."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, tokens.END_OF_TEXT] for i, t in rows}


def test_every_piece_has_a_place_and_few_sequences_are_used(spark):
    rows = documents(4)
    ids = all_ids(rows)
    found = best_fit_packing(frame(spark, rows), capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        part = np.array(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]], "<u4")
        assert len(part) == r["length"] and zlib.crc32(part) == r["ids_crc32"]
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, own in pieces.items():
        own.sort()
        assert [p[0] for p in own] == list(range(-(-len(ids[i]) // 256)))
        assert sum(p[2] for p in own) == len(ids[i]) and all(p[2] == 256 for p in own[1:])
    assert set(pieces) == set(ids)
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 256
    lengths = np.array([r["length"] for r in found])
    assert len(sequences) == len(best_fit_decreasing(lengths, 256))


def test_matrices_give_back_every_document(spark):
    rows = documents(5)
    found = packed_sequences(frame(spark, rows), capacity=128).collect()
    parts = defaultdict(dict)
    for r in found:
        matrix_row = np.frombuffer(r["ids"], "<u2")
        ends = r["cumulative_lengths"]
        assert len(matrix_row) == 128 and ends[-1] == r["n_tokens"] and not matrix_row[ends[-1] :].any()
        assert r["position_resets"] == ends[:-1]
        for k, doc_id in enumerate(r["doc_ids"]):
            parts[doc_id][r["starts"][k]] = matrix_row[ends[k] : ends[k + 1]].tolist()
    assert {i: sum((own[s] for s in sorted(own)), []) for i, own in parts.items()} == all_ids(rows)


def test_empty_table(spark):
    nothing = frame(spark, documents()).limit(0)
    assert best_fit_packing(nothing).count() == 0 and packed_sequences(nothing).count() == 0
