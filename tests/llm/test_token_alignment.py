"""Token links of two vocabularies against a token-by-token version."""

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from kinloom.llm.files import read_file
from kinloom.llm.token_alignment import align_tokenizers, byte_level_tokens, piece_tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")

# Made-up texts: other scripts, white space runs, one long run, special tokens' strings, and letters that only bytes can write.
TEXTS = ["The cat sat on the mat.", "The cat sat on the mat.", "", None, " leading  and   inner \n\n\t spaces ", "naïve café — 漢字かな 🙂 𓀀",
         "=" * 5000, "1234567 <|endoftext|> </s> <0x41>", "unbelievably unbelievable antidisestablishmentarianism", "Привет, мир! Привет!", " ", "\u0000​"]


@pytest.fixture(scope="module")
def vocabularies(spark):
    return read_file(spark, f"{FOLDER}/byte_bpe_50k.json"), read_file(spark, f"{FOLDER}/piece_bpe_32k.model")


def links_one_by_one(rows, definition, model):
    first, second = Tokenizer.from_str(definition.decode()), sentencepiece.SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    bytes_a, bytes_b = {i: t for t, i in byte_level_tokens(definition).items()}, piece_tokens(model)
    grouped, counts, best = [], Counter(), Counter()
    for _, text in rows:
        groups = []
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if b"".join(bytes_a[i] for i in a) == b"".join(bytes_b[i] for i in b) == f" {text}".encode():
            end_a = end_b = 0
            group = ([], [])
            while a or b:
                if end_a <= end_b and a:
                    end_a += len(bytes_a[a[0]])
                    group[0].append(a.pop(0))
                else:
                    end_b += len(bytes_b[b[0]])
                    group[1].append(b.pop(0))
                if end_a == end_b:
                    groups.append(group)
                    group = ([], [])
        grouped.append(groups)
        counts.update({(i, j) for g in groups for i in g[0] for j in g[1]})
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    for (key, _), groups in zip(rows, grouped):
        links = [(i, j) for g in groups for i in g[0] for j in g[1]]
        text = ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups)
        yield (key, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
               sum(counts[link] == best[link[0]] for link in links), sum(counts[link] for link in links), text)


def test_links_equal_those_found_one_by_one(spark, vocabularies):
    rows = [(None if i == 5 else i // 2, text) for i, text in enumerate(TEXTS * 2)]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_a int").repartition(3)
    found = align_tokenizers(documents, byte_level_tokens(vocabularies[0]), vocabularies[1])
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, links_one_by_one(rows, *vocabularies)))


def test_no_documents(spark, vocabularies):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokenizers(documents, byte_level_tokens(vocabularies[0]), vocabularies[1]).count() == 0


def test_groups_as_a_digest(spark, vocabularies):
    documents = spark.createDataFrame([("a", "one two"), ("b", None)], "doc_id string, text string")
    found = align_tokenizers(documents, byte_level_tokens(vocabularies[0]), vocabularies[1], groups_as=lambda g: str(g.count(b"|")))
    assert {r.doc_id: r.groups for r in found.collect()} == {"a": "2", "b": ""}
