"""Test each corpus query on sample, edge-case (using large-scale plans) and empty tables."""

import hashlib
import html
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import pytest

import corpus_pipeline
from crawlsieve.llm import queries, queries_sql
from tests.llm import brute_force
from tests.llm.corpus import CONFLICTING_COLUMNS, INSULTS, read_rows
from tests.support.compare import assert_same_rows


def parametrize_tables(query, tables=("awkward", "sample")):
    return pytest.mark.parametrize(
        ("query", "tables"), [(query, name) for name in tables]
    )


@pytest.fixture
def rows_of(table_dirs, tables):
    def read(name, *columns):
        return [
            tuple(row[c] for c in columns)
            for row in read_rows(table_dirs[tables], name)
        ]

    return read


@parametrize_tables(queries.text_duplicates)
def test_text_clusters_match_brute_force(query, rows_of, result):
    docs = rows_of("documents", "doc_id", "text")
    assert_same_rows(result, brute_force.cluster_texts(docs, "0.85"))


@parametrize_tables(corpus_pipeline.run, ["sample"])
def test_pipeline_outputs_filtered_mixture_of_complete_documents(
    query, rows_of, result
):
    texts = dict(rows_of("documents", "doc_id", "text"))
    encoding = brute_force.build_tiktoken_encoding()
    doc_counts = Counter(result["doc_id"].to_pylist())
    for row in result.to_pylist():
        assert row["token_ids"] == encoding.encode_ordinary(texts[row["doc_id"]])
    assert all(result["decode_exactly"].to_pylist()) and set(doc_counts.values()) == {
        1,
        2,
    }
    assert all(
        is_kept
        for *_, is_kept in brute_force.cluster_texts(
            [(i, texts[i]) for i in doc_counts], "0.8"
        )
    )
    toxic_ids = {
        doc_id for doc_id, label in rows_of("labels", "doc_id", "toxic") if label
    }
    assert len(toxic_ids & set(doc_counts)) < 0.25 * len(toxic_ids)


@parametrize_tables(queries.embedding_duplicates)
def test_embedding_clusters_match_brute_force(query, rows_of, result):
    embeddings = rows_of("embeddings", "vec_id", "embedding", "label")
    assert_same_rows(result, brute_force.cluster_vectors(embeddings))


@parametrize_tables(queries.source_mixture)
def test_each_source_meets_target_word_count(query, rows_of, result):
    docs = rows_of("documents", "doc_id", "source", "text")
    doc_sizes = [
        (doc_id, source, len(brute_force.split_words(text)))
        for doc_id, source, text in docs
    ]
    source_sizes = defaultdict(int)
    sampled_sizes = defaultdict(int)
    for _, source, size in doc_sizes:
        source_sizes[source] += size
    targets = brute_force.compute_source_targets(source_sizes)
    assert_same_rows(
        result.select(["doc_id", "source", "size", "source_size", "target"]),
        [(*row, source_sizes[row[1]], float(targets[row[1]])) for row in doc_sizes],
    )
    for row in result.to_pylist():
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    assert sampled_sizes == pytest.approx(targets, abs=0.501)


@parametrize_tables(queries.url_verdicts)
def test_longest_matching_rule_determines_url_verdict(query, rows_of, result):
    actual = [
        (
            row["page_id"],
            row["host"],
            row["path"],
            row["rule"],
            row["rule"] and row["verdict"],
        )
        for row in result.to_pylist()
    ]
    pages = rows_of("pages", "page_id", "url")
    expected = [
        (page_id, *brute_force.match_url_rule(url, queries.URL_RULES))
        for page_id, url in pages
    ]
    assert Counter(actual) == Counter(expected)
    for row in result.to_pylist():
        assert "".join(row["host_words"]) == "".join(
            filter(str.isalpha, row["host"].lower())
        )
        if row["rule"] is None:
            is_unwanted = re.search("casino|bets|ads-|spam|pills|adult", row["host"])
            assert row["verdict"] == ("block" if is_unwanted else "allow")


@parametrize_tables(queries.toxicity_scores)
def test_detects_held_out_toxic_documents(query, rows_of, result):
    assert_same_rows(
        result.select(["doc_id", "held_out"]),
        [
            (doc_id, doc_id is not None and zlib.crc32(b"%d" % doc_id) % 4 == 2)
            for (doc_id,) in rows_of("documents", "doc_id")
        ],
    )
    labels = dict(rows_of("labels", "doc_id", "toxic"))
    confusion_matrix = Counter()
    for row in result.to_pylist():
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        confusion_matrix[labels.get(row["doc_id"]), row["predicted"]] += row["held_out"]
    assert (
        confusion_matrix[1, 1]
        >= 0.7 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]


@parametrize_tables(queries.page_main_texts, ["sample"])
def test_main_text_matches_article_content(query, rows_of, result):
    expected = []
    for page_id, url, page in rows_of("pages", "page_id", "url", "html"):
        article = re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", "")
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(result, expected)


@parametrize_tables(queries.page_main_texts, ["awkward"])
def test_extracts_untruncated_text_for_every_page(query, rows_of, result):
    assert_same_rows(
        result.select(["page_id", "url"]), rows_of("pages", "page_id", "url")
    )
    texts = {
        row["page_id"]: (row["text"], row["n_chars"]) for row in result.to_pylist()
    }
    assert [texts[page_id] for page_id in (0, 13, 14)] == [
        ("é" * 600, 600),
        ("", 0),
        ("", 0),
    ]
    assert texts[16][0] == " ".join(["many more words"] * 20_000)


@pytest.mark.parametrize("tables", ["awkward", "sample"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.page_archive_round_trip, queries_sql.ARCHIVED_PAGES),
        (queries.nearest_embeddings, queries_sql.BEST_INNER_PRODUCTS),
    ],
    ids=["archive", "search"],
)
def test_query_matches_reference_sql(query, statement, table_dirs, tables, result):
    with duckdb.connect() as connection:
        for name in ("pages", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_dirs[tables]}/{name}.parquet'"
            )
        assert_same_rows(result, connection.sql(statement).to_arrow_table())


@parametrize_tables(queries.token_round_trip)
def test_tokens_match_tiktoken_and_round_trip(query, rows_of, result):
    encoding = brute_force.build_tiktoken_encoding()
    expected = []
    for doc_id, text in rows_of("documents", "doc_id", "text"):
        token_ids = encoding.encode_ordinary(text or "")
        digests = (
            hashlib.sha256(part.encode())
            for part in (" ".join(map(str, token_ids)), text or "")
        )
        expected.append(
            (doc_id, len(token_ids), *(digest.hexdigest() for digest in digests))
        )
    assert_same_rows(result, expected)


@parametrize_tables(queries.document_shards)
def test_slots_are_contiguous_and_rows_move_only_to_new_shard(query, rows_of, result):
    docs = [
        (i, (text or "").encode()) for i, text in rows_of("documents", "doc_id", "text")
    ]
    assert_same_rows(
        result.select(["doc_id", "size", "text_crc32", "law"]),
        [(doc_id, len(data) + 8, zlib.crc32(data), "key") for doc_id, data in docs],
    )
    slots_by_shard = defaultdict(list)
    shard_by_doc_id = {}
    for row in result.to_pylist():
        slots_by_shard[row["shard"]].append(row["slot"])
        assert row["grown_shard"] in (row["shard"], 24)
        assert shard_by_doc_id.setdefault(row["doc_id"], row["shard"]) == row["shard"]
    assert set(slots_by_shard) == set(range(24))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.source_mixture,
        queries.embedding_duplicates,
        queries.url_verdicts,
        queries.toxicity_scores,
        queries.page_main_texts,
        queries.page_archive_round_trip,
        queries.text_duplicates,
        queries.nearest_embeddings,
        queries.token_round_trip,
        queries.document_shards,
    ],
)
def test_empty_tables_return_no_rows(query, tables, result):
    assert result.num_columns and not result.num_rows


def test_pipeline_stages_preserve_columns_and_handle_edge_cases(
    spark, table_dirs, tmp_path
):
    data_dir = table_dirs["awkward"]
    stage_outputs = {}
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            *CONFLICTING_COLUMNS,
        ]
        stage(spark, docs_df, data_dir).write.parquet(f"{tmp_path}/{name}.parquet")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}.parquet")
        stage_outputs[name] = read_rows(tmp_path, name)

    def count_docs(rows):
        return Counter((row["doc_id"], row["text"]) for row in rows)

    input_rows = read_rows(data_dir, "documents")
    non_toxic = count_docs(
        row
        for row in input_rows
        if set(INSULTS).isdisjoint((row["text"] or "").split())
    )
    assert count_docs(stage_outputs["toxicity"]) == non_toxic
    clusters = brute_force.cluster_texts(list(non_toxic), "0.8")
    deduplicated = Counter(
        doc for doc, (*_, is_kept) in zip(non_toxic, clusters) if is_kept
    )
    assert count_docs(stage_outputs["near_duplicates"]) == deduplicated
    mixed = count_docs(stage_outputs["mixing"])
    assert set(mixed) <= set(deduplicated) and max(mixed.values()) == 2
    decode = brute_force.build_tiktoken_encoding().decode
    assert (
        Counter(
            (r["doc_id"], decode(r["token_ids"])) for r in stage_outputs["tokenization"]
        )
        == mixed
    )
    assert {
        row[name]
        for row in stage_outputs["tokenization"]
        for name in CONFLICTING_COLUMNS
    } == {"x"}
