"""The ready-made corpus jobs: their columns, and their results against plain Python on a small corpus."""

import re
import zlib
from hashlib import sha256

import pytest

from salesmart.llm import queries
from test_merkle import h, levels_of, siblings_of
from test_pii import plain_spans

SECRETS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
SCORES = "doc_id bigint, held_out boolean, score double, predicted int"
COLUMNS = {
    "secrets_in_documents": "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
    "linked_embeddings": "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    "page_texts": "page_id bigint, url string, text string, n_chars bigint",
    "document_shards": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    "toxicity_scores": SCORES,
    "quality_scores": SCORES,
    "near_duplicate_documents": "doc_id bigint, fingerprint string, component_id bigint",
    "benchmark_passages": "doc_id bigint, item_id bigint",
    "token_round_trip": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "whitened_embeddings": "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double",
    "personal_data": "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string",
    "tamper_checks": "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean",
}


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()
    return f"{data_root}/sf0.001", {r.doc_id: r for r in rows}


@pytest.mark.parametrize("name", COLUMNS)
def test_jobs_return_their_columns_for_every_row(spark, corpus, name):
    result = getattr(queries, name)(spark, corpus[0])
    expected = COLUMNS[name].split(", ")
    assert [f"{f.name} {f.dataType.simpleString()}" for f in result.schema.fields][: len(expected)] == expected
    ids = {r[0] for r in result.select(result.columns[0]).collect()}
    if "doc_id" in expected[0] and name != "benchmark_passages":
        assert ids == set(corpus[1])


def digest(spans: list[tuple[int, int, str, int]]) -> str:
    return sha256(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)).encode()).hexdigest()


def test_secrets_and_personal_data_equal_plain_patterns(spark, corpus):
    secrets = {r.doc_id: r for r in queries.secrets_in_documents(spark, corpus[0]).collect()}
    personal = {r.doc_id: r for r in queries.personal_data(spark, corpus[0]).collect()}
    for doc_id, row in corpus[1].items():
        text = row.text or ""
        spans = [
            (m.start(), order, kind, m.end()) for order, (kind, pattern, group, least) in enumerate(SECRETS)
            for m in re.finditer(pattern, text) if len(m[group]) >= least
        ]
        found = secrets[doc_id]
        assert found.base_sha256 == digest(spans) and found.n_hex == sum(kind == "hex" for *_, kind, _ in spans)
        spans = [(start, kind, ("email", "ip", "card", "phone")[kind], end) for start, kind, end in plain_spans(text)]
        found = personal[doc_id]
        assert found.base_sha256 == digest(spans) and found.n_email + found.n_ip + found.n_card + found.n_phone == len(spans)


def test_tampered_texts_are_found(spark, corpus):
    def leaf(r, text):
        return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.source, r.lang, r.n_chars, text)))

    branches: dict[str | None, list] = {}
    for doc_id in sorted(corpus[1]):
        branches.setdefault(corpus[1][doc_id].lang, []).append(corpus[1][doc_id])
    order = sorted(branches, key=lambda b: (b is not None, (b or "").encode()))
    trees = {b: levels_of([leaf(r, r.text) for r in branches[b]]) for b in order}
    top = levels_of([trees[b][-1][0] for b in order])
    expected = {}
    for place, b in enumerate(order):
        for at, r in enumerate(branches[b]):
            lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in r.text or "")
            whole = zlib.crc32(str(r.doc_id).encode()) % 3 or r.text is None or lower == r.text
            expected[r.doc_id] = (leaf(r, r.text), trees[b][-1][0], top[-1][0], h(siblings_of(trees[b], at), siblings_of(top, place)), bool(whole))
    found = {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in queries.tamper_checks(spark, corpus[0]).collect()}
    assert found == expected and not all(whole for *_, whole in found.values())
